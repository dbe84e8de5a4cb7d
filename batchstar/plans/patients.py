"""The SCD Type 2 patient dimension, which tracks changes to name, age and gender."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.operators import scd2
from batchstar.plans.dimensions import backfill_keys
from batchstar.schemas import DIM_PATIENT, Table
from batchstar.sources.warehouse import Warehouse

# Source systems encode unknown values as null, '' or -1, so change detection treats them as equal.
PATIENT_VERSIONS = scd2.Scd2Spec(
    key="patient_sk",
    entity="patient_id",
    tracked={"patient_name": "", "age": -1, "gender": ""},
)

_VERSION = ["patient_sk", "patient_id", "valid_from"]

PATIENT_KEY_MAP = Table(
    "gold", "patient_key_map", {"removed_key": "bigint", "surviving_key": "bigint"}
)


def backfill_patient_keys(warehouse: Warehouse, table: Table = DIM_PATIENT) -> range:
    """Backfill surrogate keys, ordered by patient ID and start date; see `backfill_keys`."""
    tie_breakers = ("patient_name", "age", "gender", "patient_id", "valid_from")
    order_by = [
        F.coalesce("patient_id", F.lit(0)),
        F.coalesce("valid_from", F.lit(date(1900, 1, 1))),
        *map(F.asc_nulls_last, tie_breakers),
    ]
    return backfill_keys(warehouse, table, order_by)


def version_patients(
    warehouse: Warehouse, silver: DataFrame, *run_dates: date
) -> scd2.Scd2Changes:
    """Merge the run dates' silver rows into the patient dimension."""
    return Scd2MergeStep(warehouse, run_dates).apply(silver)


@dataclass
class Scd2MergeStep:
    """An SCD2 merge for the given run dates that computes its changes once and reuses them on retry.

    Closed versions are appended before the current versions are overwritten, so no version is ever
    missing and the step can be retried from any point. A single date can also be retried with a new
    instance. Multiple dates cannot, as a new instance would see versions from the later dates.
    """

    warehouse: Warehouse
    run_dates: Sequence[date]
    changes: scd2.Scd2Changes | None = None

    def apply(self, silver: DataFrame) -> scd2.Scd2Changes:
        if self.changes is None:
            self.changes = _plan_changes(self.warehouse, silver, self.run_dates)
            closed_df = self.changes.closed
        else:
            appended_df = self.warehouse.read(DIM_PATIENT).where(
                _is_closed_on(self.run_dates)
            )
            closed_df = self.changes.closed.join(appended_df, _VERSION, "anti")
        if self.changes.opened or self.changes.ended:
            self.warehouse.append(DIM_PATIENT, closed_df)
            self.warehouse.replace_partitions(DIM_PATIENT, self.changes.current)
        return self.changes


def _plan_changes(
    warehouse: Warehouse, silver: DataFrame, run_dates: Sequence[date]
) -> scd2.Scd2Changes:
    """Compute the run dates' SCD2 changes. A single scan checks if the dimension needs repair first."""
    warehouse.ensure(DIM_PATIENT)
    max_key, null_key_count, closed_count = (
        warehouse.read(DIM_PATIENT)
        .agg(
            F.max("patient_sk"),
            *map(F.count_if, (F.isnull("patient_sk"), _is_closed_on(run_dates))),
        )
        .first()
    )
    if closed_count:
        _rollback_partial_closures(warehouse, run_dates)
    if null_key_count:
        max_key = backfill_patient_keys(warehouse).stop - 1
    return scd2.apply_snapshots(
        warehouse.read_whole(DIM_PATIENT).where("is_current"),
        silver.where(F.col("batch_date").isin(*run_dates)),
        PATIENT_VERSIONS,
        as_of="batch_date",
        last_key=max_key or 0,
    )


def rollback_patient_changes(warehouse: Warehouse, *run_dates: date) -> None:
    """Remove the versions opened on the run dates and reopen those closed on them."""
    warehouse.ensure(DIM_PATIENT)
    _rollback_partial_closures(warehouse, run_dates)
    warehouse.rewrite(
        DIM_PATIENT,
        scd2.rollback_versions(warehouse.read_whole(DIM_PATIENT), run_dates),
    )


def _is_closed_on(run_dates: Sequence[date]) -> Column:
    """Return a predicate for versions closed on any of the run dates.

    On a date's first run, Parquet statistics let the scan skip all rows without reading them.
    """
    return ~F.col("is_current") & F.col("valid_to").isin(*run_dates)


def _rollback_partial_closures(warehouse: Warehouse, run_dates: Sequence[date]) -> None:
    """Remove closed duplicates of still-current versions left by an interrupted merge."""
    existing_df = warehouse.read_whole(DIM_PATIENT)
    duplicates_df = existing_df.where(_is_closed_on(run_dates)).join(
        existing_df.where("is_current"), _VERSION, "semi"
    )
    if not duplicates_df.isEmpty():
        retained_df = existing_df.where(~F.col("is_current")).join(
            duplicates_df, _VERSION, "anti"
        )
        warehouse.replace_partitions(DIM_PATIENT, retained_df, clear=[False])


def rebuild_patients(warehouse: Warehouse, silver: DataFrame) -> int:
    """Rebuild the dimension as if all of `silver` had been loaded in date order."""
    warehouse.ensure(DIM_PATIENT)
    history_df = scd2.rebuild_history(silver, PATIENT_VERSIONS, as_of="batch_date")
    return warehouse.rewrite(DIM_PATIENT, history_df)


def repair_patients(warehouse: Warehouse) -> int:
    """Restore a contiguous history for each patient; return the number of remaining versions.

    Facts may still reference removed keys, so their replacements are first saved to `PATIENT_KEY_MAP`.
    """
    warehouse.ensure(DIM_PATIENT, PATIENT_KEY_MAP)
    repaired_df, key_map_df = scd2.repair_history(
        warehouse.read_whole(DIM_PATIENT), PATIENT_VERSIONS
    )
    new_mappings_df = key_map_df.join(
        warehouse.read(PATIENT_KEY_MAP), key_map_df.columns, "anti"
    )
    warehouse.append(PATIENT_KEY_MAP, new_mappings_df)
    return warehouse.rewrite(DIM_PATIENT, repaired_df)
