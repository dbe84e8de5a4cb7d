"""Encode texts as SentencePiece ids and decode them again, without a shuffle.

The model is compiled once on the client that submits the job, then shipped to the executors.
See `piece_transducer` for the algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm.columns import nest_row, unnest_row
from batchstar.llm.piece_model import PieceModel
from batchstar.llm.piece_transducer import PieceTransducer
from batchstar.llm.texts import RaggedArray

# Larger slices have a higher share of duplicate words, which are encoded only once.
_SLICE_BYTES = 2**21
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Tokenise each full text, adding `piece_ids`, their count `n_pieces`, and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. It is false when normalisation is
    lossy (for example, a literal U+2581 becomes a space) or when a model without byte fallback
    emits its unknown piece. No BOS or EOS id is added.

    Null text is treated as empty and yields no pieces. Rows are encoded independently, so duplicate
    rows get identical ids. Empty input gives empty output. Runtime is linear in text length.
    """
    transducer = _get_transducer(model)

    def encode(texts: RaggedArray) -> pa.Array:
        ids = transducer.encode(texts)
        is_lossless = pc.equal(transducer.decode(ids).to_binary(), texts.to_binary())
        return pa.StructArray.from_arrays(
            [ids.to_lists(), is_lossless], ["ids", "is_same"]
        )

    encode_udf = tx.make_text_udf(
        encode, "ids array<int>, is_same boolean", _SLICE_BYTES
    )
    return unnest_row(
        nest_row(docs, encoded=encode_udf(F.col(text_column))),
        piece_ids=F.col("encoded.ids"),
        n_pieces=F.size("encoded.ids").cast("bigint"),
        round_trip=F.col("encoded.is_same"),
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each array of piece ids into `text_column`.

    Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and each
    invalid UTF-8 byte becomes U+FFFD. An empty array decodes to an empty string, and a null array
    to null.
    """
    transducer = _get_transducer(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in tx.slice_by_size(sizes, tx.SLICE_BYTES):
                ids = batch[chunk].flatten().fill_null(-1).to_numpy()
                texts = transducer.decode(
                    RaggedArray(ids, tx.sizes_to_offsets(sizes[chunk]))
                )
                yield pc.if_else(
                    batch[chunk].is_valid(), _decode_utf8(texts.to_binary()), None
                )

    return df.withColumn(text_column, F.arrow_udf(decode, "string")(ids_column))


def _decode_utf8(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (raw.decode(errors="surrogateescape") for raw in column.to_pylist())
        return pa.array([_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped])


@lru_cache(maxsize=2)
def _get_transducer(model: PieceModel) -> PieceTransducer:
    return PieceTransducer(model)
