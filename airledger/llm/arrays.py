"""NumPy helpers for ragged arrays and hashing.

A ragged array is a flat array of values plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_from_segment_ids(
    sorted_segment_ids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Convert sorted segment ids to offsets. Inverse of ``segment_ids_from_offsets``."""
    return np.searchsorted(sorted_segment_ids, np.arange(num_segments + 1))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = offsets_from_sizes(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0, and hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def lookup_indices(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``sorted_keys``, or -1 if absent. A prefilter on the low bits rejects most misses."""
    bucket_mask = 2**18 - 1
    occupied = np.zeros(bucket_mask + 1, bool)
    occupied[sorted_keys.view(np.int64) & bucket_mask] = True
    candidates = np.flatnonzero(occupied[hashes.view(np.int64) & bucket_mask])
    positions = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidates]), len(sorted_keys) - 1
    )
    indices = np.full(len(hashes), -1, np.int32)
    indices[candidates] = np.where(
        sorted_keys[positions] == hashes[candidates], positions, -1
    )
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(np.ones(len(long_spans), np.int64), tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tail_chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(tail_chunks + mix64(byte_offsets)), offsets_from_sizes(tail_counts)
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` values per segment. A shorter, non-empty segment forms one window.

    Returns the window hashes, their offsets by segment and the start index of each window.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, sizes > 0)
    window_starts = concat_ranges(offsets[:-1], counts)
    window_offsets = offsets_from_sizes(counts)
    factors = mix64(np.arange(width)) | np.uint64(1)
    window_sums = hashes * factors[0]
    for step in range(1, width):
        window_sums[:-step] += hashes[step:] * factors[step]

    short_ids = np.flatnonzero((sizes > 0) & (sizes < width))
    terms = (
        hashes[concat_ranges(offsets[short_ids], sizes[short_ids])]
        * factors[concat_ranges(np.zeros_like(short_ids), sizes[short_ids])]
    )
    window_sums[offsets[short_ids]] = segment_sums(
        terms, offsets_from_sizes(sizes[short_ids])
    )
    return mix64(window_sums[window_starts]), window_offsets, window_starts


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers far faster than an array or a row per value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into values and offsets. Inverse of ``to_binary``; strings are read as UTF-8 bytes."""
    column = to_contiguous(column.cast(pa.large_binary()))
    _, offsets_buffer, data_buffer = column.buffers()
    if len(column) == 0 or data_buffer is None:
        return np.zeros(0, dtype), np.zeros(len(column) + 1, np.int64)
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array. Hashes become signed, since Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
