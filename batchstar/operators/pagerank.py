"""Weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.skew import broadcast_or_salted_join, join_aggregate
from batchstar.runtime import materialise, materialise_counted, checkpoint_with_metrics

_ITERATIONS_PER_JOB = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from `source` -> `target` edges with positive `weight`s.

    A node distributes its score in proportion to its edge weights; a dangling node distributes it
    evenly over all nodes. Scores sum to 1. Iteration stops when their L1 change over a batch of
    iterations is below `tolerance`.

    Each iteration is one join and one sum per node. It needs no global aggregate, so several
    iterations run as one job: dangling scores are routed through a virtual node instead, which
    scales all other scores by the same factor.
    """
    graph = materialise(
        edges.select("source", "target", F.col("weight").cast("double"))
    )
    endpoints = graph.select("source", "weight").union(
        graph.select("target", F.lit(0.0))
    )
    nodes, node_count = materialise_counted(
        endpoints.groupBy("source").agg(F.sum("weight").alias("sent"))
    )
    if not node_count:
        return nodes.toDF("node", "score")
    transitions = materialise(_build_transitions(graph, nodes, node_count))

    is_virtual = F.isnull("node.id")
    initial_score = F.when(is_virtual, 0.0).otherwise(1 / node_count)
    inflow = F.sum(F.col("score") * F.col("share"))
    scores = transitions.select("node", initial_score.alias("score")).distinct()
    for _ in range(
        math.ceil(math.log(tolerance / 2, max(damping, 0.5)) / _ITERATIONS_PER_JOB) + 1
    ):
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_ITERATIONS_PER_JOB):
            scores = (
                broadcast_or_salted_join(transitions, scores, node_count + 1, ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(inflow.alias("inflow"))
                .select(
                    "node",
                    (damping * F.col("inflow") + (1 - damping) * initial_score).alias(
                        "score"
                    ),
                )
            )
        comparison_df, metrics = checkpoint_with_metrics(
            scores.join(previous_scores, "node"),
            moved=F.sum(F.abs(F.col("score") - F.col("before"))),
            total=F.sum(F.when(~is_virtual, F.col("score"))),
        )
        scores = comparison_df.drop("before")
        if metrics["moved"] < tolerance:
            normalised_score = F.col("score") / metrics["total"]
            return (
                scores.where(~is_virtual)
                .select("node.id", normalised_score)
                .toDF("node", "score")
            )
    raise ArithmeticError(
        f"rounding keeps the scores from settling to within {tolerance}"
    )


def _build_transitions(
    graph: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return `node` -> `target` transition probabilities as `share`. The virtual node's id is null."""
    virtual_id, node_id = F.lit(None), F.col("source")
    transitions = (
        join_aggregate(graph, nodes, ["source"])
        .select("source", "target", (F.col("weight") / F.col("sent")).alias("share"))
        .union(nodes.select(node_id, virtual_id, (F.col("sent") == 0).cast("double")))
        .union(nodes.select(virtual_id, node_id, F.lit(1 / node_count)))
    )
    # Wrap ids in structs for null-safe joins: unlike bare nulls, null fields compare equal.
    source, target = (
        F.struct(F.col(endpoint).alias("id")) for endpoint in ("source", "target")
    )
    return transitions.select(source.alias("node"), target.alias("target"), "share")
