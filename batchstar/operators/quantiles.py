"""Exact quantiles for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram buckets per unit of log(1 + value), giving a relative bucket width of about 1/4000.
_RESOLUTION = 4096


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Per non-null key, return the value at rank ceil(q * n) for each named quantile 0 < q <= 1.

    Spark's `percentile` holds every distinct value of a group in one task's memory. Instead, a
    logarithmic histogram locates the bucket containing each rank, and only the distinct values
    of those buckets are sorted. Null values are ignored.
    """
    numeric_value = F.col(value_column).cast("double")
    value_counts = (
        df.dropna(subset=[*keys, value_column])
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_bucket",
            F.floor(
                F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _RESOLUTION
            ),
        )
    )

    def reaches_quantile(rank_column: str, quantile: Fraction) -> Column:
        return (
            F.col(rank_column) * quantile.denominator
            >= F.col("_total") * quantile.numerator
        )

    group_window = Window.partitionBy(*keys)
    contains_quantile = [
        reaches_quantile("_through", q) & ~reaches_quantile("_before", q)
        for q in quantiles.values()
    ]
    buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_copies").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_bucket")))
        .withColumn("_before", F.col("_through") - F.col("_size"))
        .where(reduce(or_, contains_quantile))
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_column)
    aggregations = [
        F.min(
            F.when(reaches_quantile("_position", quantile), F.col(value_column))
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        value_counts.join(buckets, [*keys, "_bucket"])
        .withColumn(
            "_position", F.col("_before") + F.sum("_copies").over(bucket_window)
        )
        .groupBy(*keys)
        .agg(*aggregations)
    )
