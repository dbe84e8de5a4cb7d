"""Streaming aggregates: the daily summary from the facts, and weekly admissions from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.functions.dates import week_start
from batchstar.functions.measures import MONEY_TOTAL_TYPE, sum_money
from batchstar.plans.summary import merge_summary, reported_mean
from batchstar.schemas import DAILY_SUMMARY, Table
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.runner import start_stream
from batchstar.streaming.tally import IncrementalAggregate, update_aggregate

DAILY_AGGREGATE = IncrementalAggregate(
    members=Table(
        "gold",
        "counted_patients",
        {
            "patient_id": "bigint",
            "batch_date": "date",
            "source_file": "bigint",
            "facts": "bigint",
            "cost": MONEY_TOTAL_TYPE,
            "stay_days": "bigint",
        },
        partition_by="batch_date",
    ),
    totals=Table(
        "gold",
        "daily_totals",
        {
            "batch_date": "date",
            "facts": "bigint",
            "cost": MONEY_TOTAL_TYPE,
            "stay_days": "bigint",
            "patients": "bigint",
            "load_id": "bigint",
        },
    ),
    group=("batch_date",),
    member=("patient_id",),
    sums=("facts", "cost", "stay_days"),
    distinct="patients",
)

WEEKLY_ADMISSIONS = Table(
    "mart",
    "weekly_admissions",
    {
        "hospital": "string",
        "week_start": "date",
        "admissions": "bigint",
        "listings": "bigint",
    },
)

WEEKLY_AGGREGATE = IncrementalAggregate(
    members=Table(
        "mart",
        "counted_admissions",
        {
            "hospital": "string",
            "week_start": "date",
            "patient_id": "bigint",
            "admission_date": "date",
            "period": "int",
            "source_file": "bigint",
            "listings": "bigint",
        },
        partition_by="period",
    ),
    totals=Table(
        "mart", "weekly_totals", {**WEEKLY_ADMISSIONS.columns, "load_id": "bigint"}
    ),
    group=("hospital", "week_start"),
    member=("patient_id", "admission_date"),
    sums=("listings",),
    distinct="admissions",
)

# Admissions are partitioned into periods of this length, so a snapshot usually affects one or two.
_PERIOD_DAYS = 28


def stream_summary(
    warehouse: Warehouse, facts: TableStream, every: str | None = None
) -> StreamingQuery:
    """Keep each date's summary row in sync with its facts, including after a rerun."""
    warehouse.ensure(DAILY_SUMMARY, *DAILY_AGGREGATE.tables)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        per_patient_df = batch_df.groupBy(
            "batch_date", "patient_id", "source_file"
        ).agg(
            F.count("*").alias("facts"),
            sum_money("treatment_cost").alias("cost"),
            F.sum("stay_days").alias("stay_days"),
        )
        update_aggregate(
            warehouse, DAILY_AGGREGATE, per_patient_df, facts.list_files(), load_id
        )
        changed_df = warehouse.read(DAILY_AGGREGATE.totals).where(
            F.col("load_id") == load_id
        )
        summary_df = changed_df.select(
            F.col("batch_date").alias("report_date"),
            F.col("facts").alias("total_rows_processed"),
            F.col("cost").alias("total_treatment_cost"),
            reported_mean(F.col("stay_days"), F.nullifzero("facts")).alias(
                "avg_stay_days"
            ),
            F.col("patients").alias("unique_patients"),
        )
        merge_summary(warehouse, summary_df.fillna(0))

    return start_stream(warehouse, "summary", facts, process_batch, every)


def stream_admissions(
    warehouse: Warehouse, bronze: TableStream, every: str | None = None
) -> StreamingQuery:
    """Keep `WEEKLY_ADMISSIONS` in sync with bronze, counting each distinct admission once."""
    warehouse.ensure(WEEKLY_ADMISSIONS, *WEEKLY_AGGREGATE.tables)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        admission_date = F.col("admission_date")
        period = F.floor(F.unix_date(admission_date) / _PERIOD_DAYS).cast("int")
        per_admission_df = (
            batch_df.dropna(subset=["patient_id", "hospital", "admission_date"])
            .groupBy(
                F.trim("hospital").alias("hospital"),
                "patient_id",
                admission_date,
                "source_file",
            )
            .agg(F.count("*").alias("listings"))
            .withColumns({"week_start": week_start(admission_date), "period": period})
        )
        update_aggregate(
            warehouse, WEEKLY_AGGREGATE, per_admission_df, bronze.list_files(), load_id
        )
        totals_df = warehouse.read(WEEKLY_AGGREGATE.totals)
        warehouse.overwrite(WEEKLY_ADMISSIONS, totals_df.where("listings > 0"))

    return start_stream(warehouse, "admissions", bronze, process_batch, every)
