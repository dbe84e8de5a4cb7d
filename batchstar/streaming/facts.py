"""Streaming fact load from silver. Rows with unresolved dimension keys are parked for retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.plans import facts
from batchstar.plans.silver import PATIENT_AND_BATCH
from batchstar.schemas import (
    DIM_PATIENT,
    DIMENSION_TABLES,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    Table,
)
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.runner import MicroBatch, start_stream

# Stores full silver rows so they can be retried, along with any foreign keys that resolved.
PARKED_TREATMENTS = Table(
    "gold",
    "parked_treatments",
    {**PATIENT_CLEAN.columns, **dict.fromkeys(facts.FOREIGN_KEYS, "bigint")},
    partition_by="batch_date",
)


def stream_facts(
    warehouse: Warehouse, silver: TableStream, every: str | None = None
) -> StreamingQuery:
    """Store each silver row once: as a fact if all foreign keys resolve, otherwise as parked."""
    warehouse.ensure(*DIMENSION_TABLES, FACT_TREATMENT, PARKED_TREATMENTS)
    return start_stream(
        warehouse,
        "facts",
        silver,
        lambda batch_df, _: load_or_park_facts(warehouse, batch_df),
        every,
    )


def load_or_park_facts(warehouse: Warehouse, silver: DataFrame) -> None:
    """Load or park rows based on a read-only lookup against the current dimensions."""
    warehouse.ensure(*DIMENSION_TABLES, FACT_TREATMENT, PARKED_TREATMENTS)
    patient_ids_df = MicroBatch.of(silver.select(*PATIENT_AND_BATCH)).keys("patient_id")
    versions_df = warehouse.read(DIM_PATIENT).join(patient_ids_df, "patient_id", "semi")
    with_patient_key_df = facts.with_current_patient_key(silver, versions_df)
    batch = MicroBatch.of(
        facts.with_dimension_keys(with_patient_key_df, warehouse.read)
    )
    batch_df = batch.rows
    keys_df = batch.keys(*PATIENT_AND_BATCH)
    dates = batch.dates
    facts_df = facts.with_fact_ids(warehouse, facts.fact_rows(batch_df))
    # Write facts first: if the second write fails, a row is in both tables rather than in neither.
    warehouse.replace_keys(FACT_TREATMENT, keys_df, facts_df, dates)
    warehouse.replace_keys(
        PARKED_TREATMENTS, keys_df, batch_df.where(~facts.is_resolved()), dates
    )


def retry_parked(warehouse: Warehouse) -> None:
    """Retry the key lookup for parked rows after new dimension members have arrived."""
    warehouse.ensure(PARKED_TREATMENTS)
    load_or_park_facts(
        warehouse, warehouse.read(PARKED_TREATMENTS).select(*PATIENT_CLEAN.columns)
    )


def get_load_statuses(warehouse: Warehouse) -> DataFrame:
    """Return every processed row with its resolved keys and its `status`: loaded or parked."""
    columns = [*PATIENT_AND_BATCH, *facts.FOREIGN_KEYS, "treatment_cost", "stay_days"]
    loaded_df = warehouse.read(FACT_TREATMENT).select(
        *columns, F.lit("loaded").alias("status")
    )
    return loaded_df.union(
        warehouse.read(PARKED_TREATMENTS).select(*columns, F.lit("parked"))
    )
