"""Count and look up the words of many texts, shuffling word lists instead of individual words.

A chunk is one row representing many texts. It has a unique ID in `lot`, and its sorted, distinct
64-bit word hashes as bytes in `words`. These lists are split and grouped by hash range, and the
number of ranges grows with the word count. Words are deduplicated per chunk, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm.packing import (
    from_raw_rows,
    pack_rows,
    to_raw_rows,
    unpack_columns,
    unpack_rows,
)
from batchstar.llm.texts import RaggedArray

# Target number of words per hash range, summed across all chunks.
_RANGE_WORDS = 2**20


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices that reconstruct `values`."""
    inverse, distinct = pd.factorize(values, sort=True, size_hint=len(values) // 8)
    return distinct, inverse


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal `values`."""
    starts = np.flatnonzero(RaggedArray(values, np.array([0])).changes())
    return values[starts], np.diff(starts, append=len(values))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def get_chunk_words(lots: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_raw_rows(lots["words"], np.int64).values


def aggregate_word_counts(lots: DataFrame, n_words: int) -> DataFrame:
    """Sum the chunks' packed `counts` into a total `count` per `word`.

    `n_words` is the combined length of the chunks' word lists.
    """

    def sum_counts(word_lists: pa.Table) -> pa.Table:
        words, inverse = unique_with_inverse(get_chunk_words(word_lists))
        counts = np.bincount(inverse, unpack_rows(word_lists["counts"]).values)
        return pa.table({"word": words, "count": counts.astype(np.int64)})

    word_lists = _split_by_word_range(lots, n_words // _RANGE_WORDS + 1, "counts")
    return word_lists.groupBy("range").applyInArrow(
        sum_counts, "word bigint, count bigint"
    )


def join_word_entries(lots: DataFrame, lookup_df: DataFrame, n_words: int) -> DataFrame:
    """Attach the `lookup_df` values for each chunk's words. Use `entries` to read them.

    `lookup_df` has a unique `word` key and non-negative value columns. `n_words` is the total
    number of words in `lookup_df` and the chunks combined.
    """
    n_ranges = n_words // _RANGE_WORDS + 1
    value_columns = [name for name in lookup_df.columns if name != "word"]

    def look_up_words(word_lists: pa.Table, lookup: pa.Table) -> pa.Table:
        words, offsets = from_raw_rows(word_lists["words"], np.int64)
        indices = pd.Index(lookup["word"].to_numpy()).get_indexer(words)
        result = word_lists.select(["lot", "range"])
        for name in value_columns:
            values = np.append(lookup[name].to_numpy(), 0)[indices]
            result = result.append_column(name, pack_rows(RaggedArray(values, offsets)))
        return result

    hash_range = F.shiftright((F.shiftright("word", 32) + 2**31) * n_ranges, 32)
    fields = ", ".join(f"{name} binary" for name in value_columns)
    entries_df = (
        _split_by_word_range(lots, n_ranges)
        .groupBy("range")
        .cogroup(lookup_df.withColumn("range", hash_range).groupBy("range"))
        .applyInArrow(look_up_words, f"lot bigint, range bigint, {fields}")
        .groupBy("lot")
        .agg(
            F.sort_array(F.collect_list(F.struct("range", *value_columns))).alias(
                "entries"
            )
        )
    )
    return lots.join(entries_df.hint("merge"), "lot")


def entries(lot: pa.RecordBatch, name: str) -> np.ndarray:
    """Return the lookup column `name` for each word in a chunk, with 0 for unmatched words."""
    return unpack_rows(lot["entries"].flatten().field(name)).values


def _split_by_word_range(
    lots: DataFrame, n_ranges: int, *value_columns: str
) -> DataFrame:
    """Split `words` and `value_columns` by hash range, producing one row per `lot` and `range`."""

    def split_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            words = get_chunk_words(chunk)
            ranges, sizes = run_length_encode(((words >> 32) + 2**31) * n_ranges >> 32)
            offsets = tx.sizes_to_offsets(sizes)
            columns = {
                "lot": np.full(len(ranges), chunk["lot"][0].as_py()),
                "range": ranges,
                "words": to_raw_rows(RaggedArray(words, offsets)),
            }
            for name in value_columns:
                columns[name] = pack_rows(
                    RaggedArray(unpack_columns(chunk[name][0])[0], offsets)
                )
            yield pa.record_batch(columns)

    fields = ", ".join(f"{name} binary" for name in ("words", *value_columns))
    word_lists = lots.select("lot", "words", *value_columns)
    return word_lists.mapInArrow(split_chunks, f"lot bigint, range bigint, {fields}")
