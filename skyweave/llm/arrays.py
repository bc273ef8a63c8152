"""NumPy and Arrow helpers for ragged arrays: many short lists stored as flat values plus offsets.

List ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists reduce to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and the inverse indices into that order."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], inverse


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each (row, column) pair of 31-bit integers. Return rows, columns and counts by pair order."""
    pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    starts = np.flatnonzero(run_starts(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column. The column must not contain nulls."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column containing the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_column(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`to_binary_column` into values and offsets."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_varint_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode lists of non-negative integers as a binary column. Seven bits per byte keeps small values short."""
    values = values.astype(np.uint64, copy=False)
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        pending = np.flatnonzero(has_continuation)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary_column(data, byte_offsets[offsets])


def from_varint_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`to_varint_column` into unsigned values and offsets."""
    data, byte_offsets = from_binary_column(column, np.uint8)
    end_positions = np.flatnonzero(data < 128)
    widths = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.uint64)
    for bytes_read in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > bytes_read)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
    return values, np.searchsorted(end_positions, byte_offsets)
