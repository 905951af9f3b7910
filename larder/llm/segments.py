"""Find all maximal scoring segments in score sequences and estimate their statistical significance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from larder.llm.arrays import sizes_to_offsets


class _Candidate(NamedTuple):
    start: int
    end: int
    low: int
    high: int
    # Index of the nearest preceding candidate that starts at a lower prefix sum, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a (sequence, start, end, score) row per maximal segment, in linear time (Ruzzo and Tompa, 1999).

    A segment is maximal if all its proper subsegments score lower, and no longer segment with that property
    contains it. Scores must be integers, and only the positive ones are visited.
    """
    prefix_sums = sizes_to_offsets(scores)
    positions = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(offsets, positions, side="right") - 1
    candidates: list[_Candidate] = []
    positives = np.column_stack(
        [
            positions,
            prefix_sums[positions],
            prefix_sums[positions + 1],
            offsets[sequence_ids],
        ]
    )
    for position, low, high, sequence_start in positives.tolist():
        start = position
        prev_idx = (
            len(candidates) - 1
            if candidates and candidates[-1].start >= sequence_start
            else -1
        )
        while prev_idx >= 0 and (
            candidates[prev_idx].low >= low or candidates[prev_idx].high < high
        ):
            prev = candidates[prev_idx]
            if prev.low < low:
                start, low = prev.start, prev.low
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, position + 1, low, high, prev_idx))
    starts, ends, lows, highs, _ = np.array(candidates, np.int64).reshape(-1, 5).T
    sequence_ids = np.searchsorted(offsets, starts, side="right") - 1
    return np.column_stack(
        [
            sequence_ids,
            starts - offsets[sequence_ids],
            ends - offsets[sequence_ids],
            highs - lows,
        ]
    )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Gumbel distribution of the maximum segment score in background text (Karlin and Altschul, 1990).

    Segments occur at ``rate`` per token, and their scores fall off exponentially with ``decay`` from ``location``.
    """

    rate: float
    decay: float
    location: float = 0.0

    @classmethod
    def fit(
        cls, num_tokens: int, num_segments: int, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit the distribution to segments from background text, smoothed with one pseudo-segment of score 1.

        Sums of log-odds have a theoretical decay of 1, so a higher mean score shifts the location instead of
        lowering the decay.
        """
        mean = (total_score + 1) / (num_segments + 1)
        return cls(
            (num_segments + 1) / (num_tokens + 1),
            max(1 / mean, 1.0),
            max(mean - 1, 0.0),
        )

    def surprise(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, relative to background text of the same length."""
        log_expected = np.log(self.rate * token_counts) - self.decay * (
            scores - self.location
        )
        # Below this cutoff, the p-value equals the expected count to within rounding error.
        clipped = np.maximum(log_expected, -40)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
