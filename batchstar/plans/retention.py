"""Data retention: purge patients with no activity within the retention period."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.skew import broadcast_or_salted_join
from batchstar.plans.bronze import EXTRACTED_RECORDS
from batchstar.plans.silver import QUARANTINE
from batchstar.reports.stays import STAYS
from batchstar.runtime import (
    CountedDataFrame,
    run_concurrently,
    materialise_counted,
    materialise_with_metrics,
)
from batchstar.schemas import (
    DIM_PATIENT,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    PATIENT_RAW,
    Table,
)
from batchstar.sources.folder import is_folder, table_path
from batchstar.sources.warehouse import Warehouse, in_partitions
from batchstar.streaming.facts import PARKED_TREATMENTS
from batchstar.streaming.patients import PATIENT_OBSERVATIONS
from batchstar.streaming.silver import DEDUP_STATE

RETENTION_DAYS = 180

# Tables that record patient activity, as row count column -> (table, activity date column).
_LAYERS = {
    "bronze_rows": (PATIENT_RAW, "batch_date"),
    "silver_rows": (PATIENT_CLEAN, "batch_date"),
    "versions": (DIM_PATIENT, "valid_from"),
    "fact_rows": (FACT_TREATMENT, "batch_date"),
}
# Tables in which other jobs store copies of patient rows.
_AUXILIARY_PATIENT_TABLES = (
    EXTRACTED_RECORDS,
    QUARANTINE,
    DEDUP_STATE,
    PATIENT_OBSERVATIONS,
    PARKED_TREATMENTS,
    STAYS,
)


class PurgeResult(NamedTuple):
    """Each patient's pre-purge activity with an `erased` flag, and deleted row counts per table."""

    patients: DataFrame
    deleted: dict[str, int]


def summarise_patient_activity(warehouse: Warehouse) -> DataFrame:
    """Return the `last_seen` date and per-layer row counts for each patient ID, including null."""
    layer_dfs = [
        warehouse.read(table).select(
            "patient_id", F.col(date_col).alias("day"), F.lit(name).alias("of")
        )
        for name, (table, date_col) in _LAYERS.items()
    ]
    counts = [F.count_if(F.col("of") == name).alias(name) for name in _LAYERS]
    by_patient = reduce(DataFrame.union, layer_dfs).groupBy("patient_id")
    return by_patient.agg(F.max("day").alias("last_seen"), *counts)


def purge_patients(
    warehouse: Warehouse,
    as_of: date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> PurgeResult:
    """Delete all rows for patients last seen more than `retention_days` before `as_of`.

    `as_of` defaults to the latest date in the warehouse. Only affected partitions are rewritten,
    which removes their old files. Bronze is purged before the other layers because its rows may
    have null dates: if only those remained, a retry could not identify their patients as expired.
    The daily summary contains no patient identifiers and is left unchanged.
    """
    auxiliary_tables = [
        t
        for t in _AUXILIARY_PATIENT_TABLES
        if is_folder(warehouse.spark, table_path(warehouse.root, t))
    ]
    bronze_table, *downstream_tables = [table for table, _ in _LAYERS.values()]
    warehouse.ensure(bronze_table, *downstream_tables, *auxiliary_tables)
    activity_df, metrics = materialise_with_metrics(
        summarise_patient_activity(warehouse), newest=F.max("last_seen")
    )
    days_inactive = F.date_diff(F.lit(as_of or metrics["newest"]), "last_seen")
    is_expired = (days_inactive > retention_days).eqNullSafe(True)
    activity_df = activity_df.dropna(subset="patient_id").withColumn(
        "erased", is_expired
    )
    erased = materialise_counted(
        activity_df.where("erased").selectExpr("patient_id", "1 AS _erased")
    )

    deleted_counts = {}
    for tables in ([bronze_table, *auxiliary_tables], downstream_tables):
        delete_tasks = [
            partial(_delete_patient_rows, warehouse, table, erased) for table in tables
        ]
        deleted_counts |= zip(
            [table.name for table in tables],
            run_concurrently(warehouse.spark, *delete_tasks),
        )
    return PurgeResult(activity_df, deleted_counts)


def build_purge_report(warehouse: Warehouse, purge_result: PurgeResult) -> DataFrame:
    """Return each patient's deleted and remaining row counts after a purge."""
    pre_purge_df = purge_result.patients.select(
        "patient_id",
        "last_seen",
        "erased",
        sum(map(F.col, _LAYERS)).alias("deleted_rows"),
    )
    return (
        pre_purge_df.join(
            summarise_patient_activity(warehouse).drop("last_seen"),
            "patient_id",
            "left",
        )
        .fillna(0, list(_LAYERS))
        .withColumn("deleted_rows", F.col("deleted_rows") - sum(map(F.col, _LAYERS)))
    )


def _delete_patient_rows(
    warehouse: Warehouse, table: Table, erased: CountedDataFrame
) -> int:
    flagged_df = broadcast_or_salted_join(
        warehouse.read_whole(table), *erased, ["patient_id"], "left"
    )
    is_erased = F.isnotnull("_erased")
    deletes_by_partition = dict(
        flagged_df.where(is_erased)
        .groupBy(table.partition_by or "_erased")
        .count()
        .collect()
    )
    if deletes_by_partition and table.partition_by:
        retained_df = flagged_df.where(
            ~is_erased & in_partitions(table, deletes_by_partition)
        )
        warehouse.replace_partitions(table, retained_df, clear=deletes_by_partition)
    elif deletes_by_partition:
        warehouse.rewrite(table, flagged_df.where(~is_erased))
    return sum(deletes_by_partition.values())
