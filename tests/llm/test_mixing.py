from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from batchstar.llm.mixing import mix_sources, weights_by_name, round_robin_weights
from batchstar.llm.queries import source_mix
from tests.llm.corpus import collect_by_id, make_documents, words
from tests.support import collect_rows


def make_sized_documents(spark, **sizes):
    rows = [
        (i, "w " * n, None if s == "null" else s)
        for i, (s, n) in enumerate(sizes.items())
    ]
    return make_documents(spark, rows)


def compute_mix_targets(docs, weighting, **options):
    mixed_df = mix_sources(docs, weighting, keep_unused=True, **options)
    return dict(collect_rows(mixed_df, "source", "target"))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(spark, null=18, é=18, a=18, Z=18, b=18)
    expected = {"Z": 10, "a": 20, "b": 30, "é": 10, None: 20}
    assert compute_mix_targets(docs, round_robin_weights([1, 2, 3])) == pytest.approx(
        expected
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, like_a_cluster):
    # c hits its cap immediately; b only after receiving its share of c's excess.
    targets = compute_mix_targets(
        make_sized_documents(spark, a=83, b=15, c=2), round_robin_weights([1, 2, 3])
    )
    assert targets == pytest.approx({"a": 49, "b": 45, "c": 6})


def test_unreachable_budget_fills_every_weighted_source_to_its_cap(spark):
    weighting = weights_by_name({"a": 1, None: 5, "empty": 1})
    targets = compute_mix_targets(
        make_sized_documents(spark, a=10, null=20, unnamed=30, empty=0),
        weighting,
        budget=10,
    )
    assert targets == pytest.approx({"a": 30, None: 60, "unnamed": 0, "empty": 0})


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    docs = make_documents(spark, [(i, "one two", "ab"[i % 2]) for i in range(4000)])
    weighting = weights_by_name({"a": 3, "b": 17})
    mixed_rows = collect_rows(mix_sources(docs, weighting), "doc_id", "copy")
    copies = Counter(doc_id for doc_id, _ in mixed_rows)
    for parity, rate in enumerate((0.3, 1.7)):
        counts = [copies[i] for i in range(parity, 4000, 2)]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / 2000 == pytest.approx(rate, abs=0.04)
    assert mixed_rows == [
        (i, copy + 1) for i in sorted(copies) for copy in range(copies[i])
    ]
    assert mixed_rows == collect_rows(
        mix_sources(docs.repartition(7), weighting), "doc_id", "copy"
    )
    assert mixed_rows != collect_rows(
        mix_sources(docs, weighting, seed=1), "doc_id", "copy"
    )


def test_duplicate_rows_are_counted_and_null_texts_have_zero_size(spark):
    docs = make_documents(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (None, None, "s"), (None, "", None)]
    )
    mixed_df = mix_sources(docs, round_robin_weights([1]), budget=2, keep_unused=True)
    expected = 2 * [(1, 2, 4, 1)] + 2 * [(1, 2, 4, 2)]
    expected += [(None, 0, 0, 0), (None, 0, 4, 1), (None, 0, 4, 2)]
    assert collect_rows(mixed_df, "doc_id", "size", "source_size", "copy") == expected


def test_source_of_identical_rows_meets_its_target(spark, like_a_cluster):
    docs = make_documents(
        spark, 2000 * [(None, "one two", "a"), (None, "one two", "b")]
    )
    weighting = weights_by_name({"a": 3, "b": 17})
    mixed_rows = collect_rows(mix_sources(docs, weighting), "source", "copy")
    counts_by_source = Counter(source for source, _ in mixed_rows)
    assert counts_by_source == pytest.approx({"a": 600, "b": 3400}, abs=80)
    assert mixed_rows == collect_rows(
        mix_sources(docs.repartition(7), weighting), "source", "copy"
    )


def test_accepts_custom_token_counts_as_sizes(spark):
    docs = make_sized_documents(spark, a=1, b=1).withColumn(
        "tokens", 10 + 20 * F.col("doc_id")
    )
    assert compute_mix_targets(
        docs, round_robin_weights([1]), size=F.col("tokens")
    ) == {"a": 20, "b": 20}


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        weights_by_name({"a": -1})


def test_query_meets_every_target_within_sampling_error(spark, sample_dir, sample_docs):
    rows_by_source = defaultdict(list)
    for doc, row in zip(
        sample_docs, collect_by_id(source_mix(spark, sample_dir)), strict=True
    ):
        assert row["size"] == len(words(doc["text"]))
        assert row["taken"] == row["size"] * row["copies"] <= 3 * row["size"]
        rows_by_source[doc["source"]].append(row)
    total = sum(rows[0]["source_size"] for rows in rows_by_source.values())
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        total
    )
    for rows in rows_by_source.values():
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        max_stddev = math.sqrt(sum(row["size"] ** 2 for row in rows)) / 2
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"]) < 4 * max_stddev
        )
