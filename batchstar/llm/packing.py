"""Pack non-negative integers into binary values, which Spark moves far faster than one row each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from batchstar.llm import texts as tx
from batchstar.llm.texts import RaggedArray


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialise equal-length columns to compressed Parquet bytes.

    Use long columns to amortise the fixed per-call overhead.
    """
    downcast = {
        str(i): c.astype(np.min_scalar_type(c.max(initial=0)))
        for i, c in enumerate(columns)
    }
    sink = pa.BufferOutputStream()
    encoding = {"use_dictionary": False, "column_encoding": "BYTE_STREAM_SPLIT"}
    pq.write_table(
        pa.table(downcast), sink, compression="zstd", write_statistics=False, **encoding
    )
    return sink.getvalue().to_pybytes()


def unpack_columns(packed: pa.BinaryScalar) -> list[np.ndarray]:
    return [column.astype(np.int64) for column in unpack_columns_narrow(packed)]


def unpack_columns_narrow(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Unpack columns in their downcast dtypes. Arithmetic on them may overflow."""
    table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
    return [column.to_numpy() for column in table.columns]


def to_raw_rows(rows: RaggedArray) -> pa.Array:
    """Serialise each row as its raw in-memory bytes. Supports any numeric dtype."""
    data = RaggedArray(rows.values.view(np.uint8), rows.offsets * rows.values.itemsize)
    return data.to_binary().cast(pa.binary())


def from_raw_rows(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> RaggedArray:
    data, offsets = tx.text_bytes(pa.chunked_array(column).combine_chunks())
    return RaggedArray(data.view(dtype), offsets // np.dtype(dtype).itemsize)


def pack_rows(rows: RaggedArray) -> pa.Array:
    """Varint-encode each row as one binary value, with no per-row overhead.

    Each byte holds seven data bits; the high bit marks the first byte of an integer.
    """
    values = rows.values
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = tx.sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    data[positions] = values.astype(np.uint8) | 128
    while len(pending := np.flatnonzero(values > 127)):
        values = values[pending] >> 7
        positions = positions[pending] + 1
        data[positions] = values.astype(np.uint8) & 127
    return to_raw_rows(RaggedArray(data, offsets[rows.offsets]))


def unpack_rows(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data, offsets = from_raw_rows(column, np.uint8)
    data = np.append(data, np.uint8(128))
    starts = np.flatnonzero(data > 127)[:-1]
    values = (data[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(data[1:][starts] < 128)
    byte_index = 1
    while len(pending):
        positions = starts[pending]
        values[pending] |= (
            data[byte_index:][positions].astype(np.int64) << 7 * byte_index
        )
        byte_index += 1
        pending = pending.compress(data[byte_index:][positions] < 128)
    return RaggedArray(values, np.searchsorted(starts, offsets))


def pack_sorted_rows(rows: RaggedArray) -> pa.Array:
    """Delta-encode rows and pack them with `pack_rows`. Rows must be ascending and non-empty."""
    deltas = np.diff(rows.values, prepend=0)
    starts = rows.offsets[:-1]
    deltas[starts] = rows.values[starts]
    return pack_rows(RaggedArray(deltas, rows.offsets))


def unpack_sorted_rows(column: pa.Array) -> RaggedArray:
    deltas = unpack_rows(column)
    deltas.values[deltas.offsets[1:-1]] -= deltas.reduce()[:-1]
    return RaggedArray(np.cumsum(deltas.values), deltas.offsets)
