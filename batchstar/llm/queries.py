"""Queries that run each operator with its production settings over a full table.

The data directory contains `documents`, `labels` and `pages` as `NAME.parquet`. Tokeniser files are
read from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.llm.class_model import score_texts, train_class_model
from batchstar.llm.mixing import mix_sources, round_robin_weights
from batchstar.llm.near_duplicates import group_near_duplicates
from batchstar.llm.odd_sketches import Similarity
from batchstar.llm.piece_model import PieceModel, read_piece_model
from batchstar.llm.pieces import encode_pieces
from batchstar.llm.quality_classifier import score_quality, train_quality_classifier
from batchstar.llm.quality_rules import apply_quality_rules
from batchstar.llm.repeats import remove_repeats
from batchstar.llm.token_counts import count_tokens, read_vocabulary
from batchstar.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
WORD_PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return read_piece_model(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, holding out a quarter for testing."""
    return read_corpus_table(spark, data_dir, "labels").where(~_is_holdout(folds=4))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to the mix, with round-robin source weights 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("original", F.monotonically_increasing_id())
    mix = mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS), keep_unused=True)
    copies = F.count_if(F.col("copy") > 0)
    return (
        mix.groupBy("original", "doc_id", "size", "source_size", "target")
        .agg((F.col("size") * copies).alias("taken"), copies.alias("copies"))
        .drop("original")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's text and removed spans."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    longest_removed = F.coalesce(F.array_max("removed.words"), F.lit(0)).alias(
        "longest_removed_words"
    )
    return deduplicated.select(
        "doc_id", "text", "removed", "removed_words", longest_removed
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenisation."""
    vocabulary = read_vocabulary(
        _resolve_tokenizer_path(tokenizer_dir, WORD_PIECE_FILE)
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens", "n_unknown")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_classifier(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_holdout(folds=4).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule, if any."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages").drop("html"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "acceptance"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, Similarity(shingle_words=3, min_percent=85))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class model trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_holdout(folds=7)
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate lines and quality verdict."""
    verdicts = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_columns = "base_failed", "kept", "removed_lines", "removed_words"
    return verdicts.select("doc_id", *metric_columns, *verdict_columns)


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, load_piece_model(tokenizer_dir))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def _is_holdout(folds: int) -> Column:
    """Flag ids in the holdout fold, reproducibly across engines. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)
