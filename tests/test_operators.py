"""Test the generic operators against brute-force results on synthetic, multi-partition data."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchstar.operators import pagerank, scd2
from batchstar.operators.components import connected_components
from batchstar.operators.dedup import flag_first_per_key
from batchstar.operators.numbering import assign_ids, number_rows
from batchstar.operators.quantiles import compute_exact_quantiles
from batchstar.operators.skew import salted_join, with_lag_lead
from batchstar.reports.queries import hospital_transfer_rank
from batchstar.sql_twins import get_reference_sql
from tests import plain
from tests.support import day, make_df, normalise_rows, collect_rows, run_sql

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


@pytest.fixture
def skewed():
    """Return (key, value) rows with distinct values, about half of them on one hot key."""
    rng = random.Random(0)
    return [
        (rng.choice([7, rng.randrange(40)]), value)
        for value in rng.sample(range(999), 300)
    ]


def max_partition_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_row_numbers_are_consecutive_and_ordered(spark, like_a_cluster, skewed):
    df = make_df(spark, KEY_VALUE_SCHEMA, skewed).repartition(5)
    numbered, row_count = number_rows(df, [F.desc("key"), "value"], "n", after=2**40)
    ordered = sorted(skewed, key=lambda row: (-row[0], row[1]))
    assert row_count == len(skewed)
    assert collect_rows(numbered) == normalise_rows(
        (*row, n) for n, row in enumerate(ordered, 2**40 + 1)
    )


def test_identical_rows_are_numbered_across_partitions(spark, like_a_cluster):
    duplicates = spark.range(400, numPartitions=8).select(F.lit(1).alias("key"))
    numbered = number_rows(duplicates, ["key"], "n").rows
    assert collect_rows(numbered, "n") == [(n,) for n in range(1, 401)]
    assert max_partition_share(numbered) <= 0.5


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, like_a_cluster):
    nondeterministic_expr = F.expr("java_method('java.lang.Math', 'random')")
    df = spark.range(200, numPartitions=4).withColumn("draw", nondeterministic_expr)
    numbered = number_rows(df, ["draw"], "n").rows
    before = collect_rows(numbered)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(numbered.where("n > 0")) == before


def test_assigned_ids_are_unique_and_independent_of_partitioning(spark, like_a_cluster):
    def compute_id_stats(num_partitions):
        df = assign_ids(
            spark.range(200_000, numPartitions=num_partitions), ["id"], "n", after=2**62
        )
        return df.agg(
            F.count_distinct("n"), F.min("n"), F.bit_xor(F.xxhash64("id", "n"))
        ).first()

    distinct_count, min_id, _ = baseline = compute_id_stats(3)
    assert distinct_count == 200_000 and min_id > 2**62
    assert compute_id_stats(7) == baseline


def test_flags_exactly_one_row_per_key_despite_duplicates(
    spark, like_a_cluster, skewed
):
    df = make_df(spark, KEY_VALUE_SCHEMA, skewed * 3).repartition(5)
    flagged = flag_first_per_key(df, ["key"], ["value"], "wins")
    assert collect_rows(flagged, *KEY_VALUE_SCHEMA) == normalise_rows(skewed * 3)
    min_by_key = dict(sorted(skewed, reverse=True))
    assert collect_rows(flagged.where("wins"), *KEY_VALUE_SCHEMA) == normalise_rows(
        min_by_key.items()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, skewed, how):
    left_df = make_df(spark, KEY_VALUE_SCHEMA, [*skewed, *[(None, 0)] * 20])
    labels = [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (999, "e")]
    right_df = make_df(spark, {"key": "bigint", "label": "string"}, labels)
    assert collect_rows(salted_join(left_df, right_df, ["key"], how)) == collect_rows(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    left_df = make_df(spark, KEY_VALUE_SCHEMA, [(7, value) for value in range(1000)])
    right_df = make_df(spark, {"key": "bigint"}, [(7,)])
    assert max_partition_share(left_df.join(right_df, "key")) == 1
    assert max_partition_share(salted_join(left_df, right_df, ["key"])) < 0.4


def test_lag_and_lead_cross_block_boundaries_of_a_hot_key(
    spark, like_a_cluster, skewed
):
    actual = with_lag_lead(
        make_df(spark, KEY_VALUE_SCHEMA, skewed),
        ["key"],
        ["value"],
        {"before": "value"},
        {"after": "value"},
    )
    expected = []
    for key in {key for key, _ in skewed}:
        values = sorted(value for row_key, value in skewed if row_key == key)
        expected += [
            (key, *row) for row in zip(values, [None, *values], [*values[1:], None])
        ]
    assert collect_rows(actual) == normalise_rows(expected)


def test_quantiles_are_exact(spark, like_a_cluster, skewed):
    rows = [
        *skewed,
        *[(7, 10**9 + n // 3) for n in range(300)],
        (50, -5),
        (50, 0),
        (50, -5),
    ]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    actual = compute_exact_quantiles(
        make_df(spark, KEY_VALUE_SCHEMA, [*rows, (7, None)]),
        ["key"],
        "value",
        quantiles,
    )
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        positions = [
            math.ceil(quantile * len(values)) for quantile in quantiles.values()
        ]
        expected.append((key, *[values[position - 1] for position in positions]))
    assert collect_rows(actual) == normalise_rows(expected)


def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, like_a_cluster
):
    chain = [(node, node + 1) for node in range(100, 160)]
    star = [(2**62, node) for node in range(-20, 20)]
    edges = [*chain, *star, (50, 51), (51, 50), (50, 50)]
    actual = connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges))
    expected = [
        (node, min(group), len(group))
        for node, group in plain.find_connected_components(edges).items()
    ]
    assert collect_rows(actual, "node", "smallest", "size") == normalise_rows(expected)


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 1 - damping) / len(nodes)),
        )
    )


def test_pagerank_solves_the_linear_system(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 3, 5), (2**62, 1, 2)]
    edges += [(1, 4, 1), (4, 5, 1), (5, 4, 1)]
    graph = make_df(
        spark, dict.fromkeys(["source", "target", "weight"], "bigint"), edges
    )
    scores = pagerank.pagerank(graph)
    assert dict(collect_rows(scores)) == pytest.approx(
        reference_pagerank(edges), abs=1e-10
    )


def test_hospital_rank_solves_the_linear_system(spark, data_dir):
    flows = run_sql(data_dir, get_reference_sql("hospital_transfer_flows"))
    edges = collect_rows(flows, "from_hospital_sk", "to_hospital_sk", "transfers")
    expected = [
        (
            node,
            sum(n for _, target, n in edges if target == node),
            pytest.approx(score, abs=1e-10),
        )
        for node, score in reference_pagerank(edges).items()
    ]
    assert collect_rows(hospital_transfer_rank(spark, data_dir)) == expected


@pytest.mark.parametrize("stand_in, openings", [("", [1, 3, 4]), (None, [1, 2, 3, 4])])
def test_scd2_versions_any_dimension_with_or_without_null_defaults(
    spark, stand_in, openings
):
    spec = scd2.Scd2Spec(key="ward_sk", entity="ward", tracked={"head": stand_in})
    rows = [
        ("east", head, day(n)) for n, head in enumerate([None, "", "Bo", None, None], 1)
    ]
    snapshots = make_df(
        spark, {"ward": "string", "head": "string", "seen": "date"}, rows
    )
    history = scd2.rebuild_history(snapshots, spec, as_of="seen")
    start_dates = list(map(day, openings))
    expected = zip(range(1, 5), start_dates, [*start_dates[1:], scd2.OPEN_END_DATE])
    assert collect_rows(history, "ward_sk", "valid_from", "valid_to") == list(expected)
