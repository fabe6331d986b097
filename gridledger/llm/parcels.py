"""Encode and decode rows of integers as compact binary payloads, a batch at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from gridledger.llm.arrays import lengths_to_offsets, concat_ranges
from gridledger.llm.batches import texts_to_buffers, texts_from_buffers

# Flattened values, and the offsets that delimit each row.
RaggedArray = tuple[np.ndarray, np.ndarray]

# Below this size, the bytes saved are not worth the compression time.
_MIN_COMPRESSION_BYTES = 256
_PLAIN, _COMPRESSED = b"p", b"z"


def encode_payloads(columns: Sequence[RaggedArray]) -> pa.Array:
    """Encode one payload per row: the column count, per-column lengths, then the values, which must be non-negative."""
    num_rows = len(columns[0][1]) - 1
    headers = np.stack(
        [
            np.full(num_rows, len(columns)),
            *(np.diff(offsets) for _, offsets in columns),
        ],
        axis=1,
    )
    return compress_rows(
        [
            _encode_varints(*column)
            for column in [
                (headers.ravel(), np.arange(num_rows + 1) * headers.shape[1]),
                *columns,
            ]
        ]
    )


def decode_payloads(payloads: pa.Array | pa.ChunkedArray) -> list[RaggedArray]:
    data, row_offsets = texts_to_buffers(decompress_rows(payloads))
    varint_ends = np.flatnonzero(data < 0x80)
    values = data[varint_ends].astype(np.int64)
    widths = np.diff(varint_ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[varint_ends[pending] - bytes_read] & 0x7F
        )
        pending = pending[widths[pending] > bytes_read + 1]
        bytes_read = bytes_read + 1

    header_starts = np.searchsorted(varint_ends, row_offsets[:-1])
    columns = []
    starts = header_starts + 1 + values[0]
    for column in range(values[0]):
        lengths = values[header_starts + 1 + column]
        columns.append(
            (values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
        )
        starts += lengths
    return columns


def compress_rows(parts: Sequence[pa.Array]) -> pa.Array:
    """Concatenate each row's parts, and compress the rows that are large enough to benefit."""
    joined = pc.binary_join_element_wise(
        *parts, pa.scalar(b"", pa.large_binary())
    ).to_numpy(zero_copy_only=False)
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            (
                _PLAIN + row
                if len(row) < _MIN_COMPRESSION_BYTES
                else _COMPRESSED + compress(row)
            )
            for row in joined
        ]
    )


def decompress_rows(rows: pa.Array | pa.ChunkedArray) -> pa.Array:
    decompress, rows = zstandard.ZstdDecompressor().decompress, rows.to_numpy(
        zero_copy_only=False
    )
    decompressed = [
        decompress(row[1:]) if row.startswith(_COMPRESSED) else row[1:] for row in rows
    ]
    return pa.array(decompressed, pa.large_binary())


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode unsigned LEB128 varints: seven bits per byte, least significant first, plus a continuation bit."""
    values, widths = values.astype(np.uint64), np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return texts_from_buffers(data, starts[offsets], pa.large_binary())
