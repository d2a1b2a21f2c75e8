"""Binary serialization of integer arrays.

Long arrays are compressed one payload at a time. Short arrays do not benefit from compression, so
they are encoded in bulk as varints. The first byte of a payload identifies its encoding.
Only 64-bit inputs may contain negative values. All values are decoded as int64.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from playmart.llm.arrays import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    invert_permutation,
    concat_ranges,
    concat_rows,
)

COMPRESSION_THRESHOLD = 400

# The first byte of a payload is its array count, plus this marker if it is uncompressed.
_UNCOMPRESSED_MARKER = 64
# Header of each compressed array: length, bytes per value, and whether it is delta-encoded.
_HEADER_FORMAT = "<IB?"


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays by byte plane into one payload, delta-encoding sorted arrays first."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header, body = [bytes([len(columns)])], []
    for column in columns:
        values = np.ascontiguousarray(column).view(f"<u{column.itemsize}")
        is_sorted = bool(np.all(values[1:] >= values[:-1]))
        if is_sorted:
            values = np.diff(values, prepend=values.dtype.type(0))
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header.append(struct.pack(_HEADER_FORMAT, len(values), width, is_sorted))
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T[:width]:
            body.append(compressor.compress(plane.tobytes()))
            body.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*header, *body, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a payload written by `pack` into int64 arrays."""
    body_start = 1 + payload[0] * struct.calcsize(_HEADER_FORMAT)
    body = zstandard.ZstdDecompressor().decompressobj().decompress(payload[body_start:])
    planes = np.frombuffer(body, np.uint8)
    columns = []
    for size, width, is_sorted in struct.iter_unpack(
        _HEADER_FORMAT, payload[1:body_start]
    ):
        column = np.zeros(size, "<i8")
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8], planes = planes[:size], planes[size:]
        columns.append(np.cumsum(column) if is_sorted else column)
    return columns


def pack_each(*columns: Ragged) -> pa.Array:
    """Serialize ragged columns into one payload per row."""
    num_rows = len(columns[0].lengths)
    if (
        sum(len(column.values) for column in columns)
        >= COMPRESSION_THRESHOLD * num_rows
    ):
        rows = zip(*(column.rows() for column in columns))
        return pa.array([pack(*arrays) for arrays in rows], pa.binary())

    headers = np.column_stack(
        [
            np.full(num_rows, _UNCOMPRESSED_MARKER + len(columns)),
            *(c.lengths for c in columns),
        ]
    )
    parts = [Ragged(headers.ravel(), np.full(num_rows, headers.shape[1]))]
    parts += (Ragged(values.astype(np.int64), lengths) for values, lengths in columns)
    row_major_order = (
        np.arange(len(parts) * num_rows).reshape(len(parts), num_rows).T.ravel()
    )
    numbers = Ragged(
        concat_rows(parts).take(row_major_order).values, sum(p.lengths for p in parts)
    )
    encoded = _encode_varints(numbers.values.view(np.uint64))
    return to_binary_array(Ragged(encoded.values, numbers.total(encoded.lengths))).cast(
        pa.binary()
    )


def unpack_each(payloads: pa.Array) -> list[Ragged]:
    """Deserialize `pack_each` payloads in any mix of encodings. Empty input returns no columns."""
    data = to_ragged_bytes(payloads)
    is_uncompressed = data.values[data.offsets[:-1]] >= _UNCOMPRESSED_MARKER
    unpacked = [
        [Ragged(array, np.array([len(array)])) for array in unpack(payload)]
        for payload in payloads.filter(~is_uncompressed).to_pylist()
    ]
    if not is_uncompressed.any():
        return [concat_rows(parts) for parts in zip(*unpacked)]
    unpacked.append(_unpack_uncompressed(data.take(np.flatnonzero(is_uncompressed))))
    original_order = invert_permutation(np.argsort(is_uncompressed, kind="stable"))
    return [concat_rows(parts).take(original_order) for parts in zip(*unpacked)]


def _unpack_uncompressed(data: Ragged) -> list[Ragged]:
    numbers = Ragged(_decode_varints(data.values), data.total(data.values < 128))
    header_offsets = numbers.offsets[:-1]
    num_columns = numbers.values[0] - _UNCOMPRESSED_MARKER
    columns = []
    starts = header_offsets + 1 + num_columns
    for column_index in range(num_columns):
        lengths = numbers.values[header_offsets + 1 + column_index]
        columns.append(Ragged(numbers.values[concat_ranges(starts, lengths)], lengths))
        starts = starts + lengths
    return columns


def _encode_varints(numbers: np.ndarray) -> Ragged:
    """Encode as LEB128 varints: 7 bits per byte, low bits first, plus a continuation bit."""
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    sizes = 1 + np.searchsorted(limits, numbers, side="right")
    shifts = 7 * concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint64)
    encoded = Ragged(
        (np.repeat(numbers, sizes) >> shifts).astype(np.uint8) | 128, sizes
    )
    encoded.values[encoded.offsets[1:] - 1] &= 127
    return encoded


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(encoded < 128) + 1
    sizes = np.diff(ends, prepend=0)
    shifted = (encoded & 127).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return np.bitwise_or.reduceat(shifted, ends - sizes)
