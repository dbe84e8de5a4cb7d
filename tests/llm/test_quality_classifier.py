from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchstar.llm import quality_classifier
from batchstar.llm.quality_classifier import (
    score_quality,
    text_statistics,
    train_quality_classifier,
)
from batchstar.llm.queries import quality_scores
from batchstar.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import (
    collect_by_id,
    collect_column,
    make_numbered_documents,
    generate_text,
)
from tests.support import make_df

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_text_statistics_match_expected_values(spark):
    docs_df = make_numbered_documents(spark, ["Go go GO!\n12345.", None, " "])
    text_stats, null_stats, blank_stats = collect_column(
        docs_df.withColumn("of", text_statistics(F.col("text"))), "of"
    )
    assert text_stats == pytest.approx(
        {
            "upper_share": 3 / 13,
            "digit_share": 5 / 13,
            "stop_share": 1 / 13,
            "symbol_share": 1 / 13,
            "words": 4,
            "word_length": 13 / 4,
            "line_length": 2,
            "short_word_share": 3 / 4,
            "distinct_word_share": 3 / 4,
            "top_word_share": 1 / 4,
            "stutter_share": 1 / 4,
        }
    )
    assert set(null_stats.values()) == set(blank_stats.values()) == {0}


def test_score_is_sigmoid_of_rule_weights(spark):
    rule = Condition("words", True, 1.0), Condition("words", False, 3.0)
    model = RuleEnsemble(-1.0, {rule: 2.0})
    scored_rows = collect_by_id(
        score_quality(make_numbered_documents(spark, ["a", "a b c", "a b c d"]), model)
    )
    assert [row["score"] for row in scored_rows] == pytest.approx(
        [0.26894, 0.73106, 0.26894], abs=1e-5
    )
    assert [row["predicted"] for row in scored_rows] == [0, 1, 0]
    assert str(model) == "-1.000\n+2.000 if words > 1 and words <= 3"


def test_fits_sparse_ensemble_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_labels(features):
        return (features["a"] > 0.3) & (features["b"] <= 0.6) | (features["c"] > 0.9)

    model = fit_rule_ensemble(
        train_features,
        compute_labels(train_features) ^ (rng.random(4000) < 0.05),
        penalty=5e-3,
    )
    test_df = spark.createDataFrame(
        pa.table(test_features | {"truth": compute_labels(test_features)})
    )
    is_correct = (model.probability(F.struct(*"abcd")) > 0.5) == F.col("truth")
    assert test_df.where(is_correct).count() > 0.98 * 4000
    assert len(model.weights) < 40


def test_quality_scores_query_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect_by_id(quality_scores(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    predictions = {row["doc_id"]: row["predicted"] for row in rows}
    labels_table = pq.read_table(f"{sample_dir}/labels.parquet")
    label_rows = labels_table.to_pylist()
    held_out_labels = [label for label in label_rows if is_held_out(label["doc_id"])]
    for quality in (0, 1):
        class_predictions = [
            predictions[label["doc_id"]]
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert class_predictions.count(quality) > 0.9 * len(class_predictions)

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    pq.write_table(
        pa.Table.from_pylist(label_rows, labels_table.schema),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == rows


def test_training_examples_are_capped_deduplicated_and_labelled(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_rule_ensemble", lambda _, labels, **__: labels
    )
    docs_df = make_numbered_documents(
        spark, [generate_text(seed, 20) for seed in range(5)]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        *((i, 0) for i in range(9, 99)),
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, label_rows)
    assert sorted(train_quality_classifier(docs_df.union(docs_df), labels_df)) == [
        False,
        True,
        True,
    ]
    assert len(train_quality_classifier(docs_df, labels_df, max_examples=2)) == 2


@pytest.mark.parametrize(
    "marks, score", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0), ([(0, 0), (1, 1)], 0.5)]
)
def test_insufficient_training_data_yields_constant_score(spark, marks, score):
    docs_df = make_numbered_documents(spark, ["some words", None])
    model = train_quality_classifier(docs_df, make_df(spark, LABEL_SCHEMA, marks))
    assert collect_column(score_quality(docs_df, model), "score") == pytest.approx(
        [score] * 2, abs=1e-6
    )
