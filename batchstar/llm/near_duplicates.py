"""Group documents that are near duplicates, directly or transitively.

1. Compute each text's shingle set digest, MinHash bands and odd sketch in a single pass.
2. Deduplicate identical shingle sets, so exact copies add no further cost.
3. Treat sets that share a band as candidates, and filter them by sketch into small clusters.
4. Co-locate only the texts in each cluster to verify its edges against the full shingle sets.

No step materialises all pairs in a bucket or cluster, or caps its size; see `linking` and `crowds`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.llm.columns import (
    document_key,
    extract_document_id,
    nest_row,
    unnest_row,
)
from batchstar.llm.crowds import settle_by_rare_shingles
from batchstar.llm.linking import MemberResolver, build_spanning_edges
from batchstar.llm.odd_sketches import SIGNATURE_SCHEMA, Similarity
from batchstar.llm.texts import make_text_udf
from batchstar.operators.components import connected_components
from batchstar.operators.skew import join_aggregate
from batchstar.runtime import materialise


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows, returning only each row's integer id, `n_shingles`, `component_id` and `kept`.

    Shingles are word n-grams of the full ASCII-lowercased text; a text with too few words forms one
    shingle. `component_id` is the smallest id in the connected component, and `kept` is true if it
    equals the row's id. Every edge is verified. The false negative rate is below 1 in 100,000 for
    a pair right at the threshold, and far lower for more similar pairs.

    Null and empty texts have no shingles or edges. Matching uses only the text, so rows that share
    an id may be in different groups, and duplicate rows get identical results. Null ids sort last.
    Empty input returns no rows.
    """
    grouped = _with_cluster_representatives(docs, similarity, id_column, text_column)
    return grouped.select(
        extract_document_id(F.col("node")).alias(id_column),
        "n_shingles",
        extract_document_id(F.col("leader")).alias("component_id"),
        (F.col("node.rank") == F.col("leader.rank")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, the choice is arbitrary.
    """
    grouped = _with_cluster_representatives(docs, similarity, id_column, text_column)
    representatives = (
        grouped.where(F.col("node") == F.col("leader")).select("node").distinct()
    )
    rows = nest_row(docs, node=document_key(F.col(id_column), F.col(text_column)))
    return unnest_row(
        rows.dropDuplicates(["node"]).join(representatives, "node", "semi")
    )


def _with_cluster_representatives(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `node`, `n_shingles` and `leader`, the smallest node in its group."""
    text = F.col(text_column)
    texts = docs.select(
        document_key(F.col(id_column), text).alias("node"), text.alias("text")
    )
    signature = make_text_udf(similarity.signatures, SIGNATURE_SCHEMA)(F.col("text"))
    signatures = materialise(
        texts.select("node", signature.alias("of")).select("node", "of.*")
    )
    sets = materialise(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "bands", "sketch")
            ),
        )
    )

    resolver = partial(
        settle_by_rare_shingles, sets=sets, texts=texts, similarity=similarity
    )
    clusters = _find_candidate_clusters(sets, similarity, resolver)
    candidates = join_aggregate(texts, clusters, ["node"]).dropDuplicates(["node"])
    edges = build_spanning_edges(
        candidates, F.octet_length("text"), similarity.by_full_sets, resolver
    )

    representatives = (
        sets.join(connected_components(edges), "node", "left")
        .where(F.col("smallest").isNotNull() | (F.col("copies") > 1))
        .select("digest", F.coalesce("smallest", "node").alias("leader"))
    )
    rows = join_aggregate(
        signatures.select("node", "n_shingles", "digest"),
        representatives,
        ["digest"],
        "left",
    )
    return rows.withColumn("leader", F.coalesce("leader", "node"))


def _find_candidate_clusters(
    sets: DataFrame, similarity: Similarity, resolver: MemberResolver
) -> DataFrame:
    """Assign a `group` to each `node` that shares a band with another node with a similar sketch.

    `centrality` is the sum of a node's bucket sizes, which identifies the original of many copies.
    """
    band_members = sets.select(F.explode("bands").alias("group"), "node")
    shared_buckets = (
        band_members.groupBy("group")
        .agg(F.count("*").alias("centrality"))
        .where("centrality > 1")
    )
    candidates = materialise(join_aggregate(band_members, shared_buckets, ["group"]))
    sketches = sets.select("node", "sketch")
    edges = build_spanning_edges(
        candidates.join(sketches, "node"),
        F.length("sketch"),
        similarity.by_sketches,
        resolver,
    )
    return (
        connected_components(edges.distinct())
        .select("node", F.col("smallest").alias("group"))
        .join(
            candidates.groupBy("node").agg(F.sum("centrality").alias("centrality")),
            "node",
        )
        .join(sketches, "node")
    )
