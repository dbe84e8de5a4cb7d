"""Rebuild silver and gold from bronze, for example after a cleaning rule has changed."""

from __future__ import annotations

from functools import partial

from batchstar.operators.batches import collect_distinct_dates
from batchstar.plans.gold import StepListener, build_gold, log_step
from batchstar.plans.silver import build_silver
from batchstar.runtime import run_concurrently
from batchstar.schemas import (
    GOLD_TABLES,
    PATIENT_CLEAN,
    PATIENT_RAW,
    WAREHOUSE_TABLES,
    Table,
)
from batchstar.sources.warehouse import Warehouse


def backfill(warehouse: Warehouse, on_step: StepListener = log_step) -> None:
    """Fully rebuild silver and gold from all dated bronze batches in one pass.

    All dates are processed by the same few Spark jobs. Surrogate keys are regenerated, so gold must
    not be read until the backfill has finished. An interrupted backfill is safe to rerun. Dates no
    longer present in bronze are removed.
    """
    warehouse.ensure(*WAREHOUSE_TABLES)
    dates = collect_distinct_dates(warehouse.read(PATIENT_RAW))

    def clear_stale_data(table: Table) -> None:
        if table.partition_by == "batch_date":
            warehouse.clear_partitions(table, warehouse.partitions(table) - set(dates))
        elif not warehouse.read(table).isEmpty():
            warehouse.rewrite(table, warehouse.read(table).limit(0))

    derived_tables = (PATIENT_CLEAN, *GOLD_TABLES)
    run_concurrently(
        warehouse.spark, *[partial(clear_stale_data, table) for table in derived_tables]
    )
    on_step("silver", build_silver(warehouse, *dates))
    build_gold(warehouse, *dates, on_step=on_step)
