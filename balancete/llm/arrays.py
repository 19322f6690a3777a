"""Ragged array helpers for use within a task. Sequences are stored as one flat array plus their offsets (`bounds`)."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each sequence, or 0 for an empty one."""
    return np.diff(lengths_to_bounds(values)[bounds])


def to_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of an Arrow string or binary array. The array must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert each sequence to one Arrow binary value holding its raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binaries(
    binaries: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow binary array to values and bounds. Inverse of `to_binaries`."""
    data, bounds = to_buffer(binaries)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert each sequence to one Arrow list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and bounds, treating null lists as empty. Inverse of `to_lists`."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_bits(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence of booleans into one Arrow binary value, eight per byte."""
    byte_bounds = lengths_to_bounds((np.diff(bounds) + 7) // 8)
    padded = np.zeros(8 * byte_bounds[-1], bool)
    padded[concat_ranges(8 * byte_bounds[:-1], np.diff(bounds))] = flags
    return to_binaries(np.packbits(padded), byte_bounds)


def unpack_bits(binaries: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Unpack an Arrow binary array into a flat boolean array. Inverse of `pack_bits`."""
    data, byte_bounds = to_buffer(binaries)
    return np.unpackbits(data).view(bool)[
        concat_ranges(8 * byte_bounds[:-1], np.diff(bounds))
    ]


def to_gaps(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each sequence of 64-bit integers as one Arrow binary value of varints (seven bits per byte).

    Any values can be encoded; those that increase by small deltas take one or two bytes each.
    """
    deltas = np.diff(values, prepend=0)
    starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[starts] = values[starts]
    deltas = deltas.view(np.uint64)
    varint_bounds = lengths_to_bounds(
        np.searchsorted(
            np.array([128**size for size in range(10)], np.uint64), deltas | 1, "right"
        )
    )
    data = np.empty(varint_bounds[-1], np.uint8)
    positions = varint_bounds[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[positions] = deltas.astype(np.uint8) | has_more.view(np.uint8) << 7
        deltas = deltas[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binaries(data, varint_bounds[bounds])


def delta_decode(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded varints into values and bounds. Inverse of `to_gaps`."""
    data, byte_bounds = to_buffer(binaries)
    positions = np.flatnonzero(data < 128)
    deltas = data[positions].astype(np.int64)
    bounds = np.searchsorted(positions, byte_bounds)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        deltas[pending] = deltas[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    prefix_sums = lengths_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
