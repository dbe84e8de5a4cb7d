"""Data quality queries. Each takes a Spark session and a table directory, e.g. a warehouse root."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchstar.plans.patients import PATIENT_VERSIONS
from batchstar.quality import bronze, feed, loads, silver, star
from batchstar.quality.backlog import check_load_status
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DATE,
    DIM_PATIENT,
    FACT_TREATMENT,
    FEED_FILES,
    GOLD_TABLES,
    LEGACY_DIM_HOSPITAL,
    LEGACY_DIM_PATIENT,
    PATIENT_CLEAN,
    PATIENT_FEED,
    PATIENT_RAW,
)
from batchstar.sources.folder import read_table, read_tables

log = logging.getLogger(__name__)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, padded and distinct values per delivery and field."""
    return feed.profile_fields(read_table(spark, data_dir, PATIENT_FEED))


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries pass the quality gate and which are unusable, short or late."""
    return feed.validate_deliveries(read_table(spark, data_dir, PATIENT_FEED))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and records with the wrong field count for each uploaded file."""
    return feed.detect_header_drift(read_table(spark, data_dir, FEED_FILES))


def redelivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed by a corrected delivery."""
    return feed.diff_deliveries(read_table(spark, data_dir, PATIENT_FEED))


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts from bronze through silver to the fact table."""
    return bronze.reconcile_row_counts(read_table(spark, data_dir, PATIENT_RAW))


def collapsed_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose visits are dropped when silver deduplicates by patient and batch."""
    return bronze.find_collapsed_visits(read_table(spark, data_dir, PATIENT_RAW))


def record_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows that have no record hash or were modified after loading."""
    return bronze.find_hash_failures(read_table(spark, data_dir, PATIENT_RAW))


def implausible_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows whose age, dates or cost are well-formed but implausible."""
    return silver.find_implausible_values(read_table(spark, data_dir, PATIENT_CLEAN))


def unresolved_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals, diseases and dates in silver that have no match in the stored dimensions."""
    reader = partial(read_table, spark, data_dir)
    return silver.find_unresolved_members(reader(PATIENT_CLEAN), reader)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in the gold tables and legacy dimensions."""
    tables = (*GOLD_TABLES, LEGACY_DIM_PATIENT, LEGACY_DIM_HOSPITAL)
    return star.count_primary_key_violations(
        {table: read_table(spark, data_dir, table) for table in tables}
    )


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    reader = partial(read_table, spark, data_dir)
    return star.find_orphan_keys(reader(FACT_TREATMENT), reader)


def patient_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid intervals, incorrect flags and redundant versions in the patient dimension."""
    return star.find_history_issues(
        read_table(spark, data_dir, DIM_PATIENT), PATIENT_VERSIONS
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily summary with the fact table."""
    return star.reconcile_summary(
        *read_tables(spark, data_dir, FACT_TREATMENT, DAILY_SUMMARY)
    )


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's row count, flagging volume anomalies and out-of-order loads."""
    return loads.detect_volume_anomalies(read_table(spark, data_dir, FACT_TREATMENT))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from discharge to a stay's first arrival in the warehouse, per hospital."""
    return loads.compute_reporting_delays(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE)
    )


def load_backlog_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each batch up to today, flagging stale data and missing batches."""
    backlog, message = check_load_status(partial(read_table, spark, data_dir))
    log.info(message)
    return backlog
