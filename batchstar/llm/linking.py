"""Find connected components per group under a pairwise predicate, without materialising pairs.

Each task traverses a block of members, comparing one member against all unvisited ones, so members
already known to be connected are never compared. The traversal emits at most one edge per member.

A group too large for one task is hash-partitioned into blocks, with the same few pivots replicated
to each. Members that reach a pivot are connected across blocks, which resolves a large group of
similar members in linear time. The largest resulting component is the core. If many members remain
outside it, the caller may resolve some with a cheaper method. The remainder is compared against
every block, so no connection is lost; only that remainder costs more than linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.operators.skew import broadcast_or_salted_join, join_aggregate
from batchstar.runtime import materialise, materialise_counted, materialise_with_metrics


class ResolvedMembers(NamedTuple):
    """Members, keyed by `node`, that need no more comparisons because `links` covers their matches."""

    nodes: DataFrame
    links: DataFrame


# Takes a member index and candidate indices within a block; returns a mask of the matches.
MatchPredicate = Callable[[int, np.ndarray], np.ndarray]
TestFor = Callable[[pa.StructArray], MatchPredicate]
# Takes the `group` and `node` of all members of some groups; returns the members it resolved.
MemberResolver = Callable[[DataFrame], ResolvedMembers]

# Soft limits per block: bytes to bound memory use, members to bound run time.
BLOCK_BYTES = 2**21
BLOCK_MEMBERS = 2048
# A group counts as large (a "crowd") if its non-core members need more blocks than this.
LARGE_GROUP_BLOCKS = 3
_NUM_PIVOTS = 8
# Blocks are traversed in role order. A pivot's role is its negated centrality, so pivots sort first.
_CORE, _OPEN = 1, 2


def build_spanning_edges(
    members: DataFrame,
    size: Column,
    test_for: TestFor,
    resolver: MemberResolver | None = None,
) -> DataFrame:
    """Return edges `a`-`b` that span exactly the components the predicate forms within each group.

    `members` needs a non-null `group`, a `node` unique within its group, a `centrality`, and any
    columns the predicate uses. `size` is the size of those columns in bytes. Centrality is a
    non-negative estimate of a member's degree. It selects the pivots, so it affects only speed.
    """
    payload_columns = [
        name for name in members.columns if name not in ("group", "node")
    ]
    member = F.struct("node", *payload_columns).alias("member")
    members = materialise(
        members.select("group", member, block_fraction(size).alias("weight"))
    )
    block_counts = members.groupBy("group").agg(
        _required_block_count(F.lit(True)).alias("blocks")
    )
    oversized_groups, n_oversized = materialise_counted(
        block_counts.where("blocks > 1")
    )
    if not n_oversized:
        return _search(members.withColumn("role", F.lit(_OPEN)), [], test_for).drop(
            "group"
        )

    with_block_counts = broadcast_or_salted_join(
        members, oversized_groups, n_oversized, ["group"], "left"
    ).fillna(1, ["blocks"])
    oversized_group_members = with_block_counts.where("blocks > 1")
    pivots = (
        oversized_group_members.groupBy(
            "group", "blocks", _hash_bucket(F.lit(_NUM_PIVOTS))
        )
        .agg(F.max(F.struct("member.centrality", "member"))["member"].alias("member"))
        .select(
            "group", "member", _explode_range(F.lit(0), F.col("blocks")).alias("block")
        )
        .withColumn("role", -F.col("member.centrality"))
    )
    block_members = with_block_counts.select(
        "group", "member", _hash_bucket(F.col("blocks")), F.lit(_OPEN)
    )
    edges = materialise(_search(pivots.union(block_members), ["block"], test_for))
    cross_block_edges = _build_cross_block_edges(
        _with_roles(oversized_group_members, edges), test_for, resolver
    )
    return reduce(DataFrame.union, cross_block_edges, edges.drop("group"))


def block_fraction(size: Column) -> Column:
    """Return the fraction of a block's capacity used by a member of `size` bytes."""
    return F.greatest(size / BLOCK_BYTES, F.lit(1 / BLOCK_MEMBERS))


def _with_roles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `node`, and a `role` marking whether `edges` put the member in its group's core."""
    root_degrees = edges.groupBy("group", "b").count()
    core_roots = root_degrees.groupBy("group").agg(
        F.max(F.struct("count", "b"))["b"].alias("b")
    )
    core_roots = core_roots.join(members.select("group").distinct(), "group")
    core = (
        join_aggregate(edges, core_roots, ["group", "b"])
        .select(
            "group",
            F.explode(F.array("a", "b")).alias("node"),
            F.lit(_CORE).alias("role"),
        )
        .distinct()
    )
    labelled = members.withColumn("node", F.col("member.node")).join(
        core, ["group", "node"], "left"
    )
    return labelled.fillna(_OPEN, ["role"])


def _build_cross_block_edges(
    members: DataFrame, test_for: TestFor, resolver: MemberResolver | None
) -> list[DataFrame]:
    """Build the edges that connect non-core members to their group's core and to each other."""
    members = materialise(members)
    in_core = F.col("role") == _CORE
    is_large_group = F.col("rest_blocks") > LARGE_GROUP_BLOCKS
    block_counts = _required_block_count(in_core).alias(
        "core_blocks"
    ), _required_block_count(~in_core).alias("rest_blocks")
    unresolved_groups, metrics = materialise_with_metrics(
        members.groupBy("group").agg(*block_counts).where("rest_blocks > 0"),
        groups=F.count("*"),
        crowds=F.count_if(is_large_group),
    )
    if not metrics["groups"]:
        return []

    with_block_counts = broadcast_or_salted_join(
        members, unresolved_groups, metrics["groups"], ["group"]
    )
    if resolver and metrics["crowds"]:
        large_group_members = with_block_counts.where(is_large_group)
        resolved = resolver(large_group_members.select("group", "node"))
        remaining = with_block_counts.where(~is_large_group).unionByName(
            large_group_members.join(resolved.nodes, "node", "anti")
        )
        return [
            resolved.links,
            *_build_cross_block_edges(
                remaining.select(*members.columns), test_for, None
            ),
        ]

    # Pair each non-core block with every block. Core blocks get negative ids.
    primary_block = F.when(in_core, -1 - _hash_bucket(F.col("core_blocks"))).otherwise(
        _hash_bucket(F.col("rest_blocks"))
    )
    other_block = _explode_range(
        F.when(in_core, 0).otherwise(-F.col("core_blocks")), F.col("rest_blocks")
    )
    block_pairs = with_block_counts.select(
        "group",
        "member",
        "role",
        primary_block.alias("own"),
        other_block.alias("other"),
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return [_search(block_pairs, ["low", "high"], test_for).drop("group")]


def _required_block_count(condition: Column) -> Column:
    """Count the blocks needed for members meeting `condition`. Tiny blocks aren't worth splitting."""
    weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.ceil(F.least(weight, F.count_if(condition) / _NUM_PIVOTS))


def _hash_bucket(choices: Column) -> Column:
    return F.pmod(F.xxhash64("member.node"), choices)


def _explode_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("bigint"), end - 1))


def _search(members: DataFrame, block: Sequence[str], test_for: TestFor) -> DataFrame:
    """Within each block, emit an edge from each non-root member `a` to its component root `b`."""
    entries = F.sort_array(F.collect_list(F.struct("role", "member.*"))).alias(
        "entries"
    )
    blocks = members.repartition("group", *block).groupBy("group", *block).agg(entries)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["entries"].flatten()
            roles, roots = flat.field("role").to_numpy(), np.arange(len(flat))
            for start, end in pairwise(batch["entries"].offsets.to_pylist()):
                n_core = np.count_nonzero(roles[start:end] == _CORE)
                roots[start:end] = start + _find_component_roots(
                    end - start, n_core, test_for(flat[start:end])
                )
            non_roots = np.flatnonzero(roots != np.arange(len(flat)))
            groups = batch["group"].take(
                batch["entries"].value_parent_indices().take(non_roots)
            )
            endpoints = [
                flat.field("node").take(indices)
                for indices in (non_roots, roots[non_roots])
            ]
            yield pa.record_batch([groups, *endpoints], names=["group", "a", "b"])

    node = F.col("member.node")
    schema = members.select("group", node.alias("a"), node.alias("b")).schema
    return blocks.where(F.size("entries") > 1).mapInArrow(find_edges, schema)


def _find_component_roots(
    size: int, n_core: int, matches: MatchPredicate
) -> np.ndarray:
    """Return each member's root: the index of the first member in its connected component.

    If the block starts with core members, the others are compared only against those.
    """
    roots = np.arange(size)
    if n_core:
        core = np.arange(n_core)
        roots[[i for i in range(n_core, size) if matches(i, core).any()]] = 0
        return roots
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            is_match = matches(stack.pop(), unvisited)
            roots[unvisited[is_match]] = root
            stack += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return roots
