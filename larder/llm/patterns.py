"""Histogram-based sequence packing: choose which piece lengths share a sequence (Krell et al., 2021).

Runtime depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# A pattern lists (length, piece count) pairs for one sequence. A plan lists (pattern, sequence count) pairs.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

_PRICING_STEPS = 24
_GRADIENT_STEPS = 60


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Build a packing plan with exactly ``histogram[n]`` pieces of each length n. The last index is the capacity.

    Repeat counts for the patterns that fill a sequence with up to three pieces are fitted to the histogram by
    non-negative least squares, then rounded. The remaining pieces are packed with best-fit decreasing.
    """
    patterns = enumerate_full_patterns(histogram)
    plan, residual = _round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples a >= b >= c of observed lengths that sum to the capacity, one per column. 0 means no piece."""
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    pattern_blocks = [np.empty((3, 0), np.int32)]
    for longest in np.flatnonzero(is_available):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_available[middle] & is_available[remaining - middle]]
        pattern_blocks.append(
            np.array(
                [np.full(len(middle), longest), middle, remaining - middle], np.int32
            )
        )
    return np.concatenate(pattern_blocks, axis=1)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the squared per-length residuals, measured in tokens.

    Uses column generation: only a working set of patterns is fitted at a time, extended with the highest-gain
    candidates for each length. This keeps the solution sparse, so the rounding error is small.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    repeats = np.zeros(patterns.shape[1])
    working_set = np.empty(0, np.intp)
    for _ in range(_PRICING_STEPS):
        weighted_residual = weights * (
            histogram
            - _count_pieces_by_length(
                patterns[:, working_set], repeats[working_set], len(histogram)
            )
        )
        gains = weighted_residual[patterns].sum(axis=0)
        is_selected = repeats > 0
        candidates = np.flatnonzero((gains > 1e-3) & ~is_selected)
        for lengths in patterns[:, candidates]:
            best_gain = np.zeros(len(histogram))
            best_pattern = np.full(len(histogram), -1)
            np.maximum.at(best_gain, lengths, gains[candidates])
            is_best = gains[candidates] == best_gain[lengths]
            best_pattern[lengths[is_best]] = candidates[is_best]
            is_selected[best_pattern[best_pattern >= 0]] = True
        working_set = np.flatnonzero(is_selected)
        repeats[working_set] = _projected_gradient_descent(
            patterns[:, working_set].astype(np.intp),
            repeats[working_set],
            histogram,
            weights,
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack pieces, longest first, into the fullest sequence they fit. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, Plan] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, pattern: Pattern, count: int) -> None:
        if count:
            bins_by_free_space[free_space].append((pattern, count))
            insort(free_spaces, free_space)

    add_bins(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = bins_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_sequence)
            add_bins(free_space, pattern, count - bins_used)
            add_bins(
                free_space - per_sequence * length,
                (*pattern, (length, per_sequence)),
                bins_used,
            )
            remaining -= bins_used * per_sequence
    return [
        (pattern, count)
        for plan in bins_by_free_space.values()
        for pattern, count in plan
        if pattern
    ]


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), num_lengths)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, using the Hessian's row sums for a safe step size per pattern."""
    step_sizes = 1 / (
        weights
        * _count_pieces_by_length(patterns, np.ones(len(repeats)), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        weighted_residual = weights * (
            histogram - _count_pieces_by_length(patterns, lookahead, len(histogram))
        )
        next_repeats = np.maximum(
            lookahead + step_sizes * weighted_residual[patterns].sum(axis=0), 0
        )
        repeats, lookahead = next_repeats, next_repeats + (
            next_repeats - repeats
        ) * step / (step + 3)
    return repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round counts down, then up by largest remainder while pieces remain. Return the plan and residual histogram."""
    active_indices = np.flatnonzero(repeats > 0)
    active_indices = active_indices[
        np.argsort(-(repeats[active_indices] % 1), kind="stable")
    ]
    active_patterns = [
        tuple(Counter(filter(None, lengths)).items())
        for lengths in patterns[:, active_indices].T.tolist()
    ]
    residual, counts = histogram.tolist(), Counter()
    for increments in (
        repeats[active_indices].astype(np.int64).tolist(),
        [1] * len(active_indices),
    ):
        for pattern, count in zip(active_patterns, increments):
            count = min(
                count,
                *(residual[length] // per_sequence for length, per_sequence in pattern)
            )
            counts[pattern] += count
            for length, per_sequence in pattern:
                residual[length] -= count * per_sequence
    return [(pattern, count) for pattern, count in counts.items() if count], np.array(
        residual
    )
