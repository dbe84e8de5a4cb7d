"""Skew-resistant deduplication that avoids shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each key in the given order.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each map task
    emits at most one row per key. A hot key therefore costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag_column: str
) -> DataFrame:
    """Keep all rows and set `flag_column` on exactly one per key: the first in the given order.

    Duplicates are retained, so a window group limit does not apply. Instead, rows are ranked per
    key within each input partition, and only each partition's first row is ranked globally.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) == 1
    )
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_finalist", is_first)
        .withColumn("_heat", F.when(F.col("_finalist"), -1).otherwise(F.col("_heat")))
        .withColumn(flag_column, F.col("_finalist") & is_first)
        .drop("_heat", "_finalist")
    )
