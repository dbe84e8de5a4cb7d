"""The silver layer: one cleaned row per patient and batch, and a quarantine for rejected rows.

Deduplication runs before validation. If a patient's latest record is missing a date, the patient
is excluded from the batch rather than represented by an outdated record.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.functions.parsing import code_or_default
from batchstar.operators.dedup import first_per_key, flag_first_per_key
from batchstar.schemas import PATIENT_CLEAN, PATIENT_RAW, Table
from batchstar.sources.warehouse import Warehouse

PATIENT_AND_BATCH = ("patient_id", "batch_date")
GENDER_CODES = ("M", "F")
UNKNOWN_GENDER = "U"

QUARANTINE = Table(
    "silver",
    "patient_quarantine",
    {**PATIENT_RAW.columns, "reason": "string"},
    partition_by="batch_date",
)


def _dedup_order() -> list[Column]:
    """Order by latest ingestion time. Rows from one load share it, so the other columns break ties."""
    tie_breakers = [
        c for c in PATIENT_RAW.columns if c not in (*PATIENT_AND_BATCH, "ingested_at")
    ]
    return [F.desc_nulls_first("ingested_at"), *map(F.asc_nulls_last, tie_breakers)]


def deduplicate_bronze(bronze: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest bronze row for each patient and batch, whether or not it is valid."""
    keyed_df = bronze.where(F.isnotnull("patient_id") & F.isnotnull("batch_date"))
    return first_per_key(keyed_df, PATIENT_AND_BATCH, [*_dedup_order(), *tie_breakers])


def has_both_dates() -> Column:
    return F.isnotnull("admission_date") & F.isnotnull("discharge_date")


def clean_records(deduplicated_df: DataFrame) -> DataFrame:
    """Filter deduplicated records to completed stays and normalise them to the silver schema."""
    cleaned_cols = {
        **{name: F.trim(name) for name in ("patient_name", "hospital", "disease")},
        "gender": code_or_default(F.col("gender"), GENDER_CODES, UNKNOWN_GENDER),
        "stay_days": F.date_diff("discharge_date", "admission_date"),
    }
    return (
        deduplicated_df.where(has_both_dates())
        .withColumns(cleaned_cols)
        .select(*PATIENT_CLEAN.columns)
    )


def build_silver(warehouse: Warehouse, *run_dates: date) -> int:
    """Overwrite each run date's silver partition from bronze; return the number of rows inserted."""
    warehouse.ensure(PATIENT_RAW, PATIENT_CLEAN)
    cleaned_df = clean_records(
        deduplicate_bronze(warehouse.read_partitions(PATIENT_RAW, run_dates))
    )
    return warehouse.replace_partitions(PATIENT_CLEAN, cleaned_df, clear=run_dates)


def get_rejected_records(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows rejected from silver, unchanged, with the first matching `reason`."""
    reason = first_matching_label(
        {
            "no_batch_date": F.isnull("batch_date"),
            "no_patient_id": F.isnull("patient_id"),
            "superseded": ~F.col("_wins"),
            "no_admission_date": F.isnull("admission_date"),
            "no_discharge_date": F.isnull("discharge_date"),
        }
    )
    flagged_df = flag_first_per_key(bronze, PATIENT_AND_BATCH, _dedup_order(), "_wins")
    return (
        flagged_df.withColumn("reason", reason)
        .where(F.isnotnull("reason"))
        .drop("_wins")
    )


def quarantine_rejects(warehouse: Warehouse, bronze: DataFrame) -> int:
    """Overwrite the quarantine partitions for the batches in `bronze`, which must be complete.

    Returns the number of rows written.
    """
    warehouse.ensure(QUARANTINE)
    batch_dates = [
        batch_date for (batch_date,) in bronze.select("batch_date").distinct().collect()
    ]
    return warehouse.replace_partitions(
        QUARANTINE, get_rejected_records(bronze), clear=batch_dates
    )
