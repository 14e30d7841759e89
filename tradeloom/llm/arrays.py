"""NumPy helpers for ragged arrays: many short sequences in one flat array, with ``offsets`` marking the boundaries."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return _prefix_sums(counts, np.int64)


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    return np.diff(_prefix_sums(values, dtype)[offsets])


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open span."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(sorted_keys.take(indices, mode="clip") == query_keys, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and value offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the sequences in an Arrow binary array without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN_GAMMA)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_MULTIPLIER)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_MULTIPLIER)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte span. Spans are read in 8-byte blocks, so most words need only one block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + mix64(remaining))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], tail_counts) - positions
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + sums(tail_hashes, counts_to_offsets(tail_counts), np.uint64)
    )
    return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each window ``hashes[start:end]``. The cost is independent of window length."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64)
    )
    totals = _prefix_sums(hashes * powers, np.uint64)
    return mix64((totals[ends] - totals[starts]) * inverse_powers[starts])


def _prefix_sums(values: np.ndarray, dtype: type) -> np.ndarray:
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals
