"""Streaming query entry points that take a Spark session and a data directory.

Each function streams all files of its source table into a scratch warehouse, waits until all
available data is processed, and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_PATIENT,
    DIMENSION_TABLES,
    FACT_TREATMENT,
    FEED_FILES,
    PATIENT_CLEAN,
    PATIENT_RAW,
    Table,
)
from batchstar.sources.folder import TableStream, stream_table
from batchstar.sources.scratch import ScratchWarehouse
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming import bronze, facts, patients, silver, totals


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads into bronze and return the table. A re-upload replaces the earlier file."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, FEED_FILES, bronze.stream_uploads
    )
    return warehouse.read(bronze.UPLOADED_RAW).drop("ingested_at")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and return the table. Newer rows update or delete older ones."""
    return _run_stream_to_completion(
        spark, data_dir, PATIENT_RAW, silver.stream_silver
    ).read(PATIENT_CLEAN)


def stream_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the patient dimension and return it. Dates may arrive out of order."""
    return _run_stream_to_completion(
        spark, data_dir, PATIENT_CLEAN, patients.stream_patients
    ).read(DIM_PATIENT)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the fact table and return each row's dimension keys and load status."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, PATIENT_CLEAN, facts.stream_facts, *DIMENSION_TABLES
    )
    return facts.get_load_statuses(warehouse)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact stream and return the daily summary."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, FACT_TREATMENT, totals.stream_summary
    )
    return warehouse.read(DAILY_SUMMARY).drop("updated_at")


def stream_weekly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bronze stream and return admission counts per hospital and week."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, PATIENT_RAW, totals.stream_admissions
    )
    return warehouse.read(totals.WEEKLY_ADMISSIONS)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: Table,
    start: Callable[[Warehouse, TableStream], StreamingQuery],
    *looked_up: Table,
) -> Warehouse:
    warehouse = ScratchWarehouse.of(spark, data_dir, borrow=looked_up)
    start(warehouse, stream_table(spark, data_dir, source)).awaitTermination()
    return warehouse
