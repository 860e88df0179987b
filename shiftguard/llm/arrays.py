"""Helpers for vectorized operations on variable-length values and for serializing arrays to binary columns."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniform 64-bit hashes with the bijective SplitMix64 step."""
    mixed = values.astype(np.uint64) + ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a byte array. Slices must be non-empty."""
    n_words = (ends - starts + 7) // 8
    word_idx = concat_ranges(0, n_words)
    positions = np.repeat(starts, n_words) + 8 * word_idx
    remaining_bytes = np.repeat(ends, n_words) - positions
    words = (
        sliding_uint64_view(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        splitmix64(words ^ splitmix64(remaining_bytes)),
        lengths_to_offsets(n_words)[:-1],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow binary array with ``lengths`` elements per row."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary or string array and each row's element count. Nulls count as empty."""
    binary = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.empty(0, dtype), np.empty(0, np.int64)
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with ``lengths`` elements per row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays into one zstd-compressed payload."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.tell().to_bytes(8, "little") + pa.Codec("zstd", 3).compress(
        buffer.getbuffer(), asbytes=True
    )


def deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize a payload written by :func:`serialize_arrays`."""
    decompressed = pa.Codec("zstd").decompress(
        memoryview(payload)[8:], int.from_bytes(payload[:8], "little"), asbytes=True
    )
    return dict(np.load(io.BytesIO(decompressed)))
