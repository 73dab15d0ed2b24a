"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_HEADER = struct.Struct("<QB")
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, with the count or total weight of each."""
    order = None if weights is None else np.argsort(keys)
    keys = np.sort(keys) if order is None else keys[order]
    offsets = find_run_offsets(keys)
    return keys[offsets[:-1]], (
        np.diff(offsets) if order is None else row_sums(weights[order], offsets)
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label and its indices in ascending order. Labels must be non-negative."""
    downcast_labels = labels.astype(np.min_scalar_type(int(labels.max(initial=0))))
    order = np.argsort(downcast_labels, kind="stable")
    offsets = find_run_offsets(downcast_labels[order]).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(labels[order[start]]), order[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress ascending ``keys`` and additional non-negative integer columns for a shuffle.

    Keys are delta-encoded. Each column is compressed one byte plane at a time (all first bytes,
    then all second bytes, etc.), which takes a fraction of the space of a row-oriented layout.
    """
    columns = (np.diff(keys, prepend=0), *columns)
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    chunks = [_HEADER.pack(len(keys), len(columns)), bytes(widths)]
    compressor = _COMPRESSOR.compressobj(len(keys) * sum(widths))
    for column, width in zip(columns, widths):
        for plane in column.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a matrix with one row per input array, keys first."""
    num_values, num_columns = _HEADER.unpack_from(packed)
    widths = packed[_HEADER.size : _HEADER.size + num_columns]
    decompressed = _DECOMPRESSOR.decompress(packed[_HEADER.size + num_columns :])
    planes = iter(
        np.frombuffer(decompressed, np.uint8).reshape(sum(widths), num_values)
    )
    value_bytes = np.zeros((num_columns, num_values, 8), np.uint8)
    for column_index, width in enumerate(widths):
        for byte_index in range(width):
            value_bytes[column_index, :, byte_index] = next(planes)
    columns = value_bytes.view("<i8").reshape(num_columns, num_values)
    np.cumsum(columns[0], out=columns[0])
    return columns
