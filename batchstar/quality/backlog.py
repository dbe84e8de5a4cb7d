"""Daily load status check: each batch's progress, and whether today's batch has arrived."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.plans.facts import TableReader
from batchstar.reports.dashboard import build_summary_alerts
from batchstar.schemas import (
    DAILY_SUMMARY,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    PATIENT_FEED,
    PATIENT_RAW,
)


class LoadStatusReport(NamedTuple):
    """One row per batch up to the check date, and a stakeholder message for that date."""

    backlog: DataFrame
    message: str


def check_load_status(
    read: TableReader, check_date: date | None = None
) -> LoadStatusReport:
    """Report load status as of `check_date` (default today), without loading data or sending alerts."""
    check_date = check_date or date.today()
    alert = build_summary_alerts(read(DAILY_SUMMARY), check_date).first()
    if alert is None:
        message = f"There is no summary for {check_date}."
    else:
        message = alert.message or f"The summary for {check_date} is incomplete."
    return LoadStatusReport(compute_load_backlog(read, check_date), message)


def compute_load_backlog(read: TableReader, check_date: date) -> DataFrame:
    """Return each batch's per-layer row counts, last layer `reached` and preceding `missed_days`.

    A batch is `stale` if a layer has a later timestamp than the next one downstream. Every table is
    aggregated first, so the unpartitioned window processes only one row per date.
    """

    def aggregate_by_date(
        df: DataFrame, timestamp_col: Column | str, *extra_keys: str
    ) -> DataFrame:
        state = F.struct(
            F.max(timestamp_col).alias("time"), F.count("*").alias("rows")
        ).alias("state")
        filtered_df = df.where(F.col("batch_date") <= check_date)
        return (
            filtered_df.groupBy("batch_date", *extra_keys).agg(state).drop(*extra_keys)
        )

    summary_df = read(DAILY_SUMMARY).withColumnRenamed("report_date", "batch_date")
    layers = {
        "feed": aggregate_by_date(read(PATIENT_FEED), "delivered_at", "delivered_at"),
        "bronze": aggregate_by_date(read(PATIENT_RAW), "ingested_at"),
        "silver": aggregate_by_date(
            read(PATIENT_CLEAN), F.lit(None).cast("timestamp_ntz")
        ),
        "facts": aggregate_by_date(read(FACT_TREATMENT), "inserted_at"),
        "summary": aggregate_by_date(summary_df, "updated_at"),
    }
    labelled_dfs = [df.withColumn("layer", F.lit(name)) for name, df in layers.items()]
    latest_states = [
        F.max(F.when(F.col("layer") == name, F.col("state"))).alias(name)
        for name in layers
    ]
    timestamps = [F.col(f"{name}.time") for name in layers if name != "silver"]
    is_stale = reduce(
        or_, [upstream > downstream for upstream, downstream in pairwise(timestamps)]
    )
    previous_date = F.lag("batch_date").over(Window.orderBy("batch_date"))
    count_cols = dict(
        zip(layers, ("feed_rows", "bronze_rows", "silver_rows", "fact_rows"))
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("batch_date")
        .agg(*latest_states)
        .dropna(how="all", subset=list(count_cols))
        .select(
            "batch_date",
            *[
                F.zeroifnull(f"{layer}.rows").alias(name)
                for layer, name in count_cols.items()
            ],
            first_matching_label(
                {name: F.isnotnull(name) for name in reversed(layers)}
            ).alias("reached"),
            is_stale.eqNullSafe(True).alias("stale"),
            F.zeroifnull(F.date_diff("batch_date", previous_date) - 1).alias(
                "missed_days"
            ),
        )
    )
