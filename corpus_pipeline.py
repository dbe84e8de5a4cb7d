"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the `documents` schema. `run` writes each stage's output as Parquet to the shared
directory, so it can be inspected and losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.llm.columns import WORD_PATTERN
from batchstar.llm.mixing import mix_sources, round_robin_weights
from batchstar.llm.near_duplicates import drop_near_duplicates
from batchstar.llm.pieces import encode_pieces
from batchstar.llm.quality_classifier import score_quality, train_quality_classifier
from batchstar.llm.queries import (
    SOURCE_WEIGHTS,
    load_piece_model,
    read_corpus_table,
    read_training_labels,
)
from batchstar.llm.repeats import remove_repeats
from batchstar.runtime import stored
from batchstar.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    model = train_quality_classifier(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_documents(docs), model)
        .where("predicted = 1")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping the lowest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, dropping documents that lose all their words."""
    deduped_df = remove_repeats(_wrap_documents(docs, without_text=True))
    retained_df = deduped_df.where(
        (F.col("removed_words") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    restored_df = retained_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    )
    return restored_df.select("document.*").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources to round-robin weights of 1, 2, 3. Copies keep their ID."""
    return mix_sources(
        _wrap_documents(docs), round_robin_weights(SOURCE_WEIGHTS)
    ).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs, with a round-trip decoding check."""
    encoded_df = encode_pieces(docs, load_piece_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents and labels")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.corpus).write.parquet(
        args.output
    )


def _wrap_documents(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select operator inputs and nest the full row in `document` to avoid column name conflicts."""
    document = (
        F.struct("*").withField("text", F.lit("")) if without_text else F.struct("*")
    )
    return docs.select("doc_id", "text", "source", document.alias("document"))


if __name__ == "__main__":
    main()
