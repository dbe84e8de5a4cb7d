"""Helpers for tables loaded in daily batches."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect a column's distinct non-null dates, ascending. One entry per day keeps this small."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def max_date_literal(df: DataFrame, column: str = "batch_date") -> Column:
    """Return a column's latest date as a literal, which Spark can use for partition pruning."""
    return F.lit(df.agg(F.max(column)).first()[0]).cast("date")


def create_dates_df(
    spark: SparkSession, dates: Iterable[date], column: str
) -> DataFrame:
    """Create a DataFrame with one row per distinct date in `dates`."""
    date_array = F.array(*map(F.lit, sorted(set(dates)))).cast("array<date>")
    return spark.range(1, numPartitions=1).select(F.explode(date_array).alias(column))


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Shuffle rows so that a partitioned write produces few, well-sized files.

    Unlike `repartition`, a rebalance lets Spark split a large partition over many tasks.
    """
    return df.hint("rebalance", *partition_columns)
