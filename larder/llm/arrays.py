"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits: the golden ratio constant and the two SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with a bijective mixer. Each seed gives a different pseudorandom permutation."""
    values = values + np.uint64(seed * int(GOLDEN_RATIO_64) % 2**64)
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(31)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def totals_by_key(keys: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Return, for each element, the count or total weight of all elements with the same key."""
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(group_ids, weights).astype(np.int64)[group_ids]


def bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its offsets rebased to 0."""
    is_large_type = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_binary(array: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat ``dtype`` values and row offsets."""
    data, offsets = bytes_and_offsets(array)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat numeric values into a binary array, split into rows at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_structs(fields: dict) -> pa.Array:
    """Build a struct array from a mapping of field names to equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()
