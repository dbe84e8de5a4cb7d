"""Connected components, for grouping directly or transitively linked records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.skew import broadcast_or_salted_join, join_aggregate
from batchstar.runtime import (
    CountedDataFrame,
    materialise,
    materialise_counted,
    checkpoint_with_count,
)


def build_star_edges(
    df: DataFrame, node_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Build edges `a`-`b` that connect all nodes with equal non-null `match_keys`.

    Every member of a group is linked to the smallest one: n - 1 edges instead of all pairs.
    """
    members = materialise(df.select(*match_keys, F.col(node_column).alias("a")))
    hubs = (
        members.groupBy(*match_keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("_greatest"))
        .where(F.col("b") < F.col("_greatest"))
    )
    edges = join_aggregate(members, hubs, match_keys)
    return edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked by the edges `a`-`b` with its component's `smallest` node and `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    minimum-rank node in its neighbourhood, nodes with equal labels merge, and self-loops are dropped.
    The graph shrinks by a constant fraction per iteration, so even a long chain needs O(log n)
    iterations.
    """
    graph = checkpoint_with_count(edges.where(F.col("a") != F.col("b")))
    label_maps: list[CountedDataFrame] = []
    while graph.size or not label_maps:
        label_maps.append(
            materialise_counted(
                _assign_component_labels(graph.rows, seed=len(label_maps))
            )
        )
        graph = checkpoint_with_count(_contract_edges(graph.rows, label_maps[-1]))

    # Compose the label mappings in reverse order to keep all but one of the joins small.
    labels, node_count = label_maps.pop()
    for label_map in reversed(label_maps):
        joined_df = broadcast_or_salted_join(
            label_map.rows, labels.toDF("name", "_final"), node_count, ["name"], "left"
        )
        labels = joined_df.select("node", F.coalesce("_final", "name").alias("name"))
        node_count = label_map.size
    labels = materialise(labels)
    components = labels.groupBy("name").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return broadcast_or_salted_join(labels, components, node_count, ["name"]).drop(
        "name"
    )


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-rank endpoint of its incident edges.

    The first iteration ranks nodes by value, which contracts `build_star_edges` stars in one step.
    """
    rank = F.xxhash64("_end", F.lit(seed)) if seed else F.col("_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        .select("node", F.explode(F.array("a", "b")).alias("_end"))
        .groupBy("node")
        .agg(F.min_by("_end", rank).alias("name"))
    )


def _contract_edges(edges: DataFrame, labels: CountedDataFrame) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = broadcast_or_salted_join(
            edges, labels.rows.toDF(endpoint, f"_{endpoint}"), labels.size, [endpoint]
        )
    return (
        edges.where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
        .distinct()
    )
