from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchstar.llm.pieces import decode_pieces
from batchstar.llm.queries import SCHEMAS, load_piece_model, read_corpus_table
from batchstar.runtime import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support import collect_rows


def write_corpus(spark, data_dir, rows, labels=()):
    docs = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    for name, records in (
        ("documents", docs),
        ("labels", [(*label, 0) for label in labels]),
    ):
        spark.createDataFrame(records, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {i: generate_text(i, 150) for i in range(90)}
    # Synthetic low-quality documents, half of which are labelled.
    low_quality = {
        100 + i: generate_text(100 + i, 150).replace(" ", "$$$ ") for i in range(40)
    }
    duplicates = {200: clean[0], 201: replace_random_words(clean[1], 1, 2)}
    passage = generate_text(999, 60)
    with_passage = {
        i: f"{generate_text(i, 80)} a{i} {passage} z{i} {generate_text(i + 50, 80)}"
        for i in (300, 301, 302)
    }
    excerpt = {400: " ".join(clean[2].split()[:70])}
    texts = clean | low_quality | duplicates | with_passage | excerpt
    rows = [(i, text, "abc"[i % 3]) for i, text in texts.items()]
    labels = [(i, int(i in clean)) for i in clean | low_quality if i % 2]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs_df = read_corpus_table(spark, data_dir, "documents")
    filtered_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = run_stages(
        spark, docs_df, data_dir
    )
    assert (
        dict(collect_rows(filtered_df, "doc_id", "text"))
        == clean | duplicates | with_passage | excerpt
    )
    assert (
        dict(collect_rows(deduplicated_df, "doc_id", "text"))
        == clean | with_passage | excerpt
    )
    expected_texts = (
        clean
        | with_passage
        | {i: with_passage[i].replace(f"{passage} ", "") for i in (301, 302)}
    )
    assert collect_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected_texts.items()
    ]

    source_counts = Counter(source for (source,) in collect_rows(mixed_df, "source"))
    assert source_counts == pytest.approx({"a": 15.5, "b": 31, "c": 46.5}, abs=7)
    sampled_rows = collect_rows(mixed_df, "doc_id", "text")
    assert set(sampled_rows) <= expected_texts.items()
    assert (
        collect_rows(decode_pieces(encoded_df, load_piece_model()), "doc_id", "text")
        == sampled_rows
    )
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == collect_rows(
        encoded_df
    )


def test_removes_short_duplicate_lines_and_drops_emptied_documents(spark, tmp_path):
    footer = generate_text(0, 9)
    texts = [f"a\n{footer}", f"b\n{footer}", footer]
    data_dir = write_corpus(
        spark, tmp_path, [(i, text, None) for i, text in enumerate(texts)]
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = corpus_pipeline.cut_repeated_text(spark, docs_df, data_dir)
    assert collect_rows(cleaned_df, "doc_id", "text") == [(0, texts[0]), (1, "b")]


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 150_000)])
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, *rows, (None, "no id", None)])
    user_columns = {
        name: F.lit("mine") for name in ("score", "removed", "size", "copy", "document")
    }
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumns(user_columns)
    *_, mixed_df, encoded_df = run_stages(spark, docs_df, data_dir)
    assert set(collect_rows(mixed_df, *user_columns)) == {("mine",) * len(user_columns)}
    assert encoded_df.count() == len(rows) + 1


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
