"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    GOLDEN_RATIO_64,
    bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking the byte values that belong to a word. Values of 128 and above are part of non-ASCII characters.
NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges into ``data``, a buffer of newline-terminated texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_BLANK) -> "Words":
        """Tokenize texts into runs of the bytes marked in ``alphabet``. A null text has no words."""
        empty, line_feed = (pa.scalar(text, texts.type) for text in ("", "\n"))
        data, text_offsets = bytes_and_offsets(
            pc.binary_join_element_wise(texts.fill_null(""), empty, line_feed)
        )
        padded = data.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(padded.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.frombuffer(padded, np.uint8),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.ends - self.starts)

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each word in ``selection`` (all by default), reading eight bytes at a time."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        hashes = (
            mix64(self._read(starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = concat_ranges(np.ones_like(extra_chunks), extra_chunks) * 8
        chunk_hashes = mix64(
            self._read(
                np.repeat(starts[long_words], extra_chunks) + chunk_offsets,
                np.repeat(lengths[long_words], extra_chunks) - chunk_offsets,
            )
        )
        hashes[long_words] += row_sums(
            mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
            sizes_to_offsets(extra_chunks),
            np.uint64,
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``size``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, size: int, current_size: int = 1) -> np.ndarray:
    """Hash each n-gram of ``size`` words, given the hashes of all n-grams of ``current_size`` words."""
    return _sliding_reduce(
        hashes,
        size,
        current_size,
        lambda left, right: mix64(left * GOLDEN_RATIO_64 + right),
    )


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    return _sliding_reduce(values, size, 1, np.minimum)


def _sliding_reduce(
    values: np.ndarray, size: int, current_size: int, combine
) -> np.ndarray:
    """Reduce each sliding window of length ``size`` in O(log size) passes by repeatedly doubling the window."""
    while current_size < size:
        step = min(current_size, size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
