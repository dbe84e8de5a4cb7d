"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Tokens are the
ASCII-lowercased words of a text, followed by one end token.

Words are clustered individually, with no limit on vocabulary size. Only words too rare to cluster
reliably are grouped into suffix buckets, which also assign classes to unseen words. Word counts,
bigram counts and class assignments are tables that scale with the corpus. Words are identified by
a 64-bit hash.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm import word_lists as wl
from batchstar.llm.packing import (
    from_raw_rows,
    pack_columns,
    to_raw_rows,
    unpack_columns,
    unpack_columns_narrow,
)
from batchstar.llm.texts import RaggedArray
from batchstar.llm.word_classes import run_exchange_clustering, assign_initial_classes
from batchstar.operators.numbering import assign_ids
from batchstar.runtime import stored, checkpoint_bucketed, checkpoint_with_metrics

# Maximum number of words sent to every task. The rest are looked up by join, with the same result.
SHIPPED_WORDS = 2**18

_END_TOKEN = 0
# The low bits of a word's hash are derived from its suffix and identify its suffix bucket.
_BUNDLES, _ENDING_BYTES = 512, 3
# Number of tokens a task pre-aggregates before the shuffle.
_COUNT_CHUNK_SIZE = 2**21
# Number of out-of-lexicon tokens a task batches into one vocabulary lookup.
_LOOKED_UP_TOGETHER = 2**20


@dataclass(frozen=True)
class Lexicon:
    """Task-local lookup of counts and labels for the end token and the most frequent words."""

    words: pd.Index
    counts: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """Model fitted by `train_class_model`. `vocabulary` holds every `word`, `count` and `class`."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    # The labels are class ids.
    lexicon: Lexicon
    bundle_classes: np.ndarray
    # log10 P(next class | class), and log10 of the smoothed token count of each class.
    transitions: np.ndarray
    class_sizes: np.ndarray


def train_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 64,
    min_count: int = 3,
    passes: int = 10,
    text_column: str = "text",
) -> ClassModel:
    """Count all tokens and bigrams in `docs`, then cluster the words over `passes` iterations.

    Words seen at least `min_count` times are clustered individually, the rest by suffix bucket.
    Word counts within a class use add-one smoothing, with one pseudocount per bucket for unseen
    words. Class transitions are smoothed in proportion to class size.

    Null text is treated as empty and yields only the end token. Duplicate rows are all counted.
    Empty input produces a model with an empty vocabulary.
    """
    if n_classes < 2 or min_count < 1:
        raise ValueError("give at least 2 classes and a positive min_count")
    chunks = _build_token_chunks(docs.select(F.col(text_column).alias("text")))
    n_tokens, n_chunk_words = (
        n or 0 for n in chunks.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    )
    word_counts = stored(wl.aggregate_word_counts(chunks, n_chunk_words))
    lexicon_min_count = _get_lexicon_min_count(word_counts)

    # Clustering units, in id order: the end token, the suffix buckets, then individual words.
    is_word = F.col("word") != _END_TOKEN
    is_frequent = is_word & (F.col("count") >= min_count)
    frequent_words, unit_metrics = checkpoint_with_metrics(
        _assign_unit_ids(word_counts.where(is_frequent), n_classes),
        size=F.count("*"),
        last=F.coalesce(F.max("unit"), F.lit(_BUNDLES)),
    )
    suffix_bucket = F.when(is_word, 1 + F.pmod("word", F.lit(_BUNDLES))).otherwise(0)

    chunks = chunks.select("lot", "words", "tokens")
    chunks = wl.join_word_entries(
        chunks,
        frequent_words.select("word", "unit"),
        n_chunk_words + unit_metrics["size"],
    )
    classes, bigram_counts = run_exchange_clustering(
        chunks, _units, n_tokens, unit_metrics["last"], n_classes, passes
    )
    classes = classes.withColumnRenamed("word", "unit")
    bucket_classes = assign_initial_classes(np.arange(1 + _BUNDLES), n_classes)
    for unit, class_id in classes.where(F.col("unit") <= _BUNDLES).collect():
        bucket_classes[unit] = class_id
    bucketed_words = word_counts.where(~is_frequent).withColumn(
        "class", _array_literal(bucket_classes, "int")[suffix_bucket]
    )
    vocabulary = stored(frequent_words.join(classes, "unit").drop("unit")).unionByName(
        bucketed_words
    )

    words_per_class = np.zeros(n_classes, np.int64)
    for class_id, n_words in vocabulary.groupBy("class").count().collect():
        words_per_class[class_id] = n_words
    # The end token gets its pseudocount even if it was never seen.
    class_sizes = (
        bigram_counts.sum(0)
        + np.append(0, words_per_class[1:])
        + np.bincount(bucket_classes, minlength=n_classes)
    )

    smoothed = bigram_counts + n_classes * class_sizes / class_sizes.sum()
    # Classes left empty by clustering are never looked up, so log10(0) is harmless.
    with np.errstate(divide="ignore"):
        transitions = np.log10(smoothed / smoothed.sum(1, keepdims=True))
    log_sizes = np.log10(np.maximum(class_sizes, 1))
    n_distinct = int(words_per_class.sum())
    lexicon = _build_lexicon(vocabulary, lexicon_min_count, "class")
    return ClassModel(
        vocabulary,
        n_tokens,
        n_distinct,
        lexicon,
        bucket_classes[1:],
        transitions,
        log_sizes,
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score the full text of each row, returning only its id and the following columns.

    - `n_tokens`: the token count; `n_known`: how many of those tokens were seen in training.
    - `score`: the text's log10 probability; `perplexity`: the inverse probability per token.
    - `base_score`: the log10 probability under a unigram baseline with add-one smoothing.

    Null text is treated as empty and has one token. Rows are scored independently, so null ids,
    duplicate ids and duplicate rows are allowed. Empty input returns no rows.
    """
    lexicon = model.lexicon
    # The last entries are placeholders for out-of-lexicon tokens, whose transitions are added later.
    transition_scores = np.pad(
        np.nan_to_num(model.transitions - model.class_sizes), (0, 1)
    )
    placeholder_class = len(transition_scores) - 1
    labels = np.append(lexicon.labels, placeholder_class).astype(
        np.min_scalar_type(placeholder_class)
    )
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)

    def score_lexicon_tokens(texts: RaggedArray) -> pa.Array:
        tokens = _tokenize(texts)
        indices = lexicon.words.get_indexer(tokens.values)
        classes = labels[indices]
        token_log_counts = log_counts[indices]
        rare_indices = np.flatnonzero(indices < 0)
        prev_classes = np.roll(classes, 1)
        offsets = np.searchsorted(rare_indices, tokens.offsets)
        partial_scores = {
            "tokens": tokens.sizes,
            "known": RaggedArray(token_log_counts > 0, tokens.offsets).reduce(),
            "log_counts": RaggedArray(token_log_counts, tokens.offsets).reduce(
                dtype=float
            ),
            "steps": RaggedArray(
                transition_scores[prev_classes, classes], tokens.offsets
            ).reduce(dtype=float),
            "rare": to_raw_rows(RaggedArray(tokens.values[rare_indices], offsets)),
            "before": to_raw_rows(RaggedArray(prev_classes[rare_indices], offsets)),
            "after": to_raw_rows(
                RaggedArray(np.roll(classes, -1)[rare_indices], offsets)
            ),
        }
        return pa.StructArray.from_arrays(
            list(partial_scores.values()), list(partial_scores)
        )

    schema = (
        "tokens bigint, known bigint, log_counts double, steps double, "
        "rare binary, before binary, after binary"
    )
    partial_scores = tx.make_text_udf(score_lexicon_tokens, schema)(F.col(text_column))
    rows = stored(
        docs.select(F.col(id_column).alias("id"), partial_scores.alias("sums")).select(
            F.monotonically_increasing_id().alias("row"), "id", "sums.*"
        )
    )
    rare_scores = _sum_rare_token_scores(rows, model, transition_scores)

    n_tokens = F.col("tokens")
    log_count_sum = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    score = log_count_sum + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))
    base_log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return rows.join(rare_scores, "row", "left").select(
        F.col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_count_sum - n_tokens * base_log_total).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: RaggedArray) -> RaggedArray:
    spans = tx.find_word_spans(texts)
    data = tx.lowercase_bytes(texts.values)
    hashes = tx.hash_spans(data, spans.starts, spans.ends)
    suffix_lengths = np.minimum(spans.ends - spans.starts, _ENDING_BYTES)
    suffixes = tx.sliding_uint64(data)[spans.ends - suffix_lengths] << (
        64 - 8 * suffix_lengths
    ).view(np.uint64)
    words = (hashes * _BUNDLES + tx.mix64(suffixes) % _BUNDLES).view(np.int64)
    offsets = spans.offsets + np.arange(len(spans.offsets))
    return RaggedArray(np.insert(words, spans.offsets[1:], _END_TOKEN), offsets)


def _sum_rare_token_scores(
    rows: DataFrame, model: ClassModel, steps: np.ndarray
) -> DataFrame:
    """Sum the `rare` token scores per `row`, using the adjacent classes in `before` and `after`."""
    placeholder_class = len(steps) - 1
    bucket_classes = model.bundle_classes

    def build_lookup_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in tx.iter_text_slices(
                batch["rare"], 8 * _LOOKED_UP_TOGETHER
            ):
                texts = batch[row_slice]
                rare_tokens = from_raw_rows(texts["rare"], np.int64)
                row_ids = texts["row"].to_numpy()
                words, indices = wl.unique_with_inverse(rare_tokens.values)
                prev_classes, next_classes = (
                    from_raw_rows(
                        texts[side], np.min_scalar_type(placeholder_class)
                    ).values
                    for side in ("before", "after")
                )
                chunk = {
                    "lot": row_ids[0],
                    "n_words": len(words),
                    "words": words.tobytes(),
                    "rows": pack_columns(row_ids, rare_tokens.sizes),
                    "tokens": pack_columns(indices, prev_classes, next_classes),
                }
                yield pa.RecordBatch.from_pylist([chunk])

    def score_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in wl.iter_rows(batches):
            row_ids, sizes = unpack_columns(chunk["rows"][0])
            indices, prev_classes, next_classes = unpack_columns(chunk["tokens"][0])
            counts = wl.entries(chunk, "count")
            offsets = tx.sizes_to_offsets(sizes)
            fallback_classes = bucket_classes[wl.get_chunk_words(chunk) % _BUNDLES]
            classes = np.where(
                counts > 0, wl.entries(chunk, "class"), fallback_classes
            )[indices]
            # Count a transition between two rare tokens once, at the second token.
            prev_classes = np.where(
                prev_classes == placeholder_class, np.roll(classes, 1), prev_classes
            )
            transition_sums = (
                steps[prev_classes, classes] + steps[classes, next_classes]
            )
            rare_scores = {
                "row": row_ids,
                "rare_known": RaggedArray(counts[indices] > 0, offsets).reduce(),
                "rare_logs": RaggedArray(np.log10(counts + 1)[indices], offsets).reduce(
                    dtype=float
                ),
                "rare_steps": RaggedArray(transition_sums, offsets).reduce(dtype=float),
            }
            yield pa.record_batch(rare_scores)

    unresolved_rows = rows.where(F.length("rare") > 0).select(
        "row", "rare", "before", "after"
    )
    schema = "lot bigint, n_words bigint, words binary, rows binary, tokens binary"
    n_chunk_words = F.coalesce(F.sum("n_words"), F.lit(0))
    chunks, metrics = checkpoint_with_metrics(
        unresolved_rows.mapInArrow(build_lookup_chunks, schema), words=n_chunk_words
    )
    chunks = wl.join_word_entries(
        chunks, model.vocabulary, metrics["words"] + model.n_distinct
    )
    schema = "row bigint, rare_known bigint, rare_logs double, rare_steps double"
    return chunks.mapInArrow(score_chunks, schema)


def _build_token_chunks(texts: DataFrame) -> DataFrame:
    """Batch whole texts into chunks of distinct `words`, `counts` and dictionary-encoded `tokens`."""

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_arrays = (
            _tokenize(tx.text_bytes(batch["text"][row_slice])).values
            for batch in batches
            for row_slice in tx.iter_text_slices(batch["text"])
        )
        for chunk_arrays in tx.batch_parts(token_arrays, _COUNT_CHUNK_SIZE):
            words, indices = wl.unique_with_inverse(np.concatenate(chunk_arrays))
            chunk = {
                "n_tokens": len(indices),
                "n_words": len(words),
                "words": words.tobytes(),
                "counts": pack_columns(np.bincount(indices)),
                "tokens": pack_columns(indices),
            }
            yield pa.RecordBatch.from_pylist([chunk])

    schema = (
        "n_tokens bigint, n_words bigint, words binary, counts binary, tokens binary"
    )
    chunks = texts.mapInArrow(encode_chunks, schema).withColumn(
        "lot", F.monotonically_increasing_id()
    )
    # Use one bucket per shuffle partition so that joins never shuffle the tokens.
    return checkpoint_bucketed(
        chunks, "lot", int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _assign_unit_ids(words: DataFrame, n_classes: int) -> DataFrame:
    """Assign `unit` ids, consecutive for the top words so that they start in different classes."""
    top_words = words.orderBy(F.desc("count"), "word").limit(n_classes - 1).collect()
    rank = F.array_position(
        _array_literal(np.array([row.word for row in top_words]), "bigint"),
        F.col("word"),
    )
    numbered = assign_ids(words, ["word"], "unit", after=_BUNDLES + len(top_words))
    return numbered.withColumn(
        "unit", F.when(rank > 0, _BUNDLES + rank).otherwise(F.col("unit"))
    )


def _units(lot: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit id of each word in a chunk, and the chunk's tokens as word indices."""
    words = wl.get_chunk_words(lot)
    word_units = wl.entries(lot, "unit")
    bucket_units = np.where(words == _END_TOKEN, 0, 1 + words % _BUNDLES)
    return (
        np.where(word_units > 0, word_units, bucket_units),
        unpack_columns_narrow(lot["tokens"][0])[0],
    )


def _get_lexicon_min_count(vocabulary: DataFrame) -> int:
    """Return the lowest power-of-two cutoff that fits `SHIPPED_WORDS`, without ranking the words."""
    words_by_power = np.zeros(64, np.int64)
    for power, n_words in (
        vocabulary.groupBy(F.length(F.bin("count")) - 1).count().collect()
    ):
        words_by_power[power] = n_words
    return 2 ** int(np.count_nonzero(np.cumsum(words_by_power[::-1]) > SHIPPED_WORDS))


def _build_lexicon(vocabulary: DataFrame, min_count: int, label: str) -> Lexicon:
    frequent_words = vocabulary.where(
        (F.col("word") == _END_TOKEN) | (F.col("count") >= min_count)
    )
    table = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    if not table.num_rows:
        table = pa.table({"word": [_END_TOKEN], "count": [0], label: [0]})
    return Lexicon(
        pd.Index(table["word"].to_numpy()),
        table["count"].to_numpy(),
        table[label].to_numpy(),
    )


def _array_literal(values: np.ndarray, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{kind}>")
