"""Cluster spelling variants of a name before they become separate dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.operators.components import connected_components, build_star_edges
from batchstar.operators.numbering import number_rows


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each trimmed spelling in `column` to the most frequent spelling in its cluster.

    Spellings are linked if they differ by at most one insertion, deletion or substitution, ignoring
    case. Clusters are the connected components of the resulting graph.
    """
    counts = (
        df.groupBy(F.trim(column).alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .where(F.col("spelling") != "")
    )
    # Assign node ids in order of preference, so each cluster's smallest is its canonical spelling.
    spellings = number_rows(counts, [F.desc("row_count"), "spelling"], "node").rows
    clusters = connected_components(build_one_edit_edges(spellings))
    canonical = spellings.select(
        F.col("node").alias("smallest"), F.col("spelling").alias("leader")
    )
    return spellings.join(clusters.join(canonical, "smallest"), "node", "left").select(
        "spelling",
        "row_count",
        F.coalesce("leader", "spelling").alias("canonical_name"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges between `node`s whose `spelling`s are at most one edit apart, ignoring case.

    Null matches only null, and '' matches only ''.
    """
    spelling = F.col("spelling")
    blanks = spellings.where(~(spelling != "").eqNullSafe(True))
    blank_patterns = blanks.select("node", F.xxhash64(spelling.isNull()), F.lit(0))
    patterns = _generate_wildcard_patterns(spellings.where(spelling != "")).union(
        blank_patterns
    )
    return build_star_edges(patterns, "node", ["before", "after"])


def _generate_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Generate every pattern formed by substituting or inserting one wildcard in a spelling.

    For example, "cat" shares "c*t" with "cut" and "ca*t" with "cart". Two spellings share a pattern
    if and only if they are at most one edit apart, which avoids pairwise comparisons. A pattern is
    stored as a prefix hash (`before`) and a suffix hash (`after`). Both are cumulative XORs of
    (character, position) hashes, so the cost is linear in the length of the spelling.
    """
    characters = F.array_append(
        F.regexp_extract_all(F.lower("spelling"), F.lit("(?s)."), 0), ""
    )
    prefix_window = Window.partitionBy("node").orderBy("at")
    suffix_window = Window.partitionBy("node").orderBy(F.desc("at"))
    prefix_char_hash = F.xxhash64("character", "at")
    suffix_char_hash = F.xxhash64("character", "from_end")
    suffix_hashes = F.array("rest", F.col("rest").bitwiseXOR(suffix_char_hash))
    return (
        spellings.select("node", F.posexplode(characters).alias("at", "character"))
        .withColumn(
            "before",
            F.bit_xor(prefix_char_hash)
            .over(prefix_window)
            .bitwiseXOR(prefix_char_hash),
        )
        .withColumn("from_end", F.row_number().over(suffix_window))
        .withColumn("rest", F.bit_xor(suffix_char_hash).over(suffix_window))
        .select("node", "before", F.explode(suffix_hashes).alias("after"))
    )
