"""Find near duplicates in large groups ("crowds") of similar texts that mostly miss the threshold.

Pages generated from one template are a typical case. They share bands and have similar sketches,
so MinHash cannot separate them, and an all-pairs comparison would take quadratic time.

Rare shingles do separate them. If a text cannot reach the threshold on its common shingles alone,
any match must also share enough of its rare ones. Texts are therefore hash-partitioned into blocks,
and such a text is replicated only to blocks that contain enough of its rare shingles. The counts
are upper bounds on the overlap, so this pruning loses no edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm.linking import ResolvedMembers, block_fraction, build_spanning_edges
from batchstar.llm.odd_sketches import Similarity
from batchstar.llm.texts import make_text_udf
from batchstar.operators.skew import join_aggregate, salted_join
from batchstar.runtime import stored, checkpoint_with_metrics

# Maximum document frequency of a rare shingle, counted across all large groups.
RARE_HOLDERS = 32
# Fill blocks only partially to leave room for members replicated from other blocks.
_BLOCK_FILL_RATIO = 0.25


def settle_by_rare_shingles(
    crowds: DataFrame, sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> ResolvedMembers:
    """Return the members that cannot match on common shingles alone, with their verified edges.

    `crowds` holds each member's `group` and `node`. `sets` provides `n_shingles` and `sketch`, and
    `texts` provides `text`, both keyed by `node`.
    """
    text_bytes = F.octet_length("text")
    members, metrics = checkpoint_with_metrics(
        join_aggregate(texts, _with_min_candidate_size(crowds, sets), ["node"])
        .dropDuplicates(["node"])
        .withColumn("number", F.monotonically_increasing_id()),
        blocks=F.sum(block_fraction(text_bytes)),
    )
    primary_block = F.pmod(
        F.xxhash64("number"), F.lit(math.ceil(metrics["blocks"] / _BLOCK_FILL_RATIO))
    )

    def can_reach_threshold(rare_overlap: Column) -> Column:
        max_intersection = F.col("n_shingles") - F.col("n_rare") + rare_overlap
        min_union = (
            F.col("n_shingles")
            + F.greatest("smallest_partner", max_intersection)
            - max_intersection
        )
        return 100 * max_intersection >= similarity.min_percent * min_union

    candidate_blocks = F.filter(
        "blocks", lambda block: can_reach_threshold(block["count"])
    )["block"]
    resolved = stored(
        members.join(
            _count_rare_shingles_by_block(members, primary_block, similarity), "number"
        )
        .where(~can_reach_threshold(F.lit(0)))
        .select("node", candidate_blocks.alias("hosts"))
    )
    target_blocks = F.array_union(
        F.array(primary_block), F.coalesce("hosts", F.array())
    )
    replicated = members.join(resolved, "node", "left").select(
        F.explode(target_blocks).alias("group"),
        "node",
        F.lit(0).alias("centrality"),
        "sketch",
        "text",
    )
    return ResolvedMembers(
        resolved.select("node"),
        build_spanning_edges(replicated, text_bytes, similarity.by_full_sets),
    )


def _with_min_candidate_size(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets in `crowds`, each with the minimum set size across the groups it is in."""
    sets = sets.select("node", "n_shingles", "sketch")
    min_sizes = (
        crowds.join(sets, "node")
        .groupBy("group")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    by_node = join_aggregate(crowds, min_sizes, ["group"]).groupBy("node")
    return by_node.agg(F.min("smallest").alias("smallest_partner")).join(sets, "node")


def _count_rare_shingles_by_block(
    members: DataFrame, primary_block: Column, similarity: Similarity
) -> DataFrame:
    """Count each member's rare shingles in total (`n_rare`) and per containing block (`blocks`)."""
    shingles = make_text_udf(similarity.shingle_lists, "array<bigint>")(F.col("text"))
    member_shingles = members.select("number", shingles.alias("shingles")).select(
        "number", F.explode("shingles").alias("shingle")
    )
    rare_shingles = (
        member_shingles.groupBy("shingle")
        .count()
        .where(F.col("count") <= RARE_HOLDERS)
        .drop("count")
    )
    return (
        salted_join(member_shingles, rare_shingles, ["shingle"])
        .groupBy("shingle")
        .agg(
            F.collect_list("number").alias("holders"),
            F.collect_set(primary_block).alias("homes"),
        )
        .select(F.explode("holders").alias("number"), "homes")
        .select("number", F.explode("homes").alias("block"))
        .groupBy("number", "block")
        .count()
        .groupBy("number")
        # A member's primary block contains all of its rare shingles, so the maximum is the total.
        .agg(
            F.max("count").alias("n_rare"),
            F.collect_list(F.struct("block", "count")).alias("blocks"),
        )
    )
