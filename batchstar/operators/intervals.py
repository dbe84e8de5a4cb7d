"""Helpers to merge date intervals and compute daily totals without exploding each interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_previous_end(keys: Sequence[str], start: str, end: str) -> Column:
    """Return the maximum `end` of the key's preceding intervals, or null for its first interval."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    return F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))


def compute_daily_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per key and `day`, count the `open_spans` with start <= day < end and sum their measures.

    Each interval emits two deltas regardless of length: positive at its start, negative at its end.
    Deltas are aggregated by day first, so the running total processes one row per key and day.
    """
    measures = {"open_spans": F.lit(1), **(measures or {})}
    deltas = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("_sign")),
        F.struct(end.alias("day"), F.lit(-1).alias("_sign")),
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.where(start < end)
        .select(
            *keys,
            *[value.alias(name) for name, value in measures.items()],
            F.inline(deltas),
        )
        .groupBy(*keys, "day")
        .agg(*[F.sum(F.col(name) * F.col("_sign")).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(window) for name in measures})
        .withColumn("_last_day", F.date_sub(F.lead("day").over(window), 1))
        .where(F.col("open_spans") > 0)
        .select(
            *keys, F.explode(F.sequence("day", "_last_day")).alias("day"), *measures
        )
    )
