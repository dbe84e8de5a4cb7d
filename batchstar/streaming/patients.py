"""SCD Type 2 patient history, maintained from a stream of possibly out-of-order silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.operators.numbering import greatest_key
from batchstar.operators.scd2 import revise_history
from batchstar.operators.skew import broadcast_if_small
from batchstar.plans.patients import PATIENT_VERSIONS
from batchstar.plans.silver import PATIENT_AND_BATCH
from batchstar.runtime import run_concurrently, materialise, materialise_with_metrics
from batchstar.schemas import DIM_PATIENT, PATIENT_CLEAN, Table
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.runner import MicroBatch, start_stream

# Includes rows that opened no version: they may open one if a late-arriving row precedes them.
PATIENT_OBSERVATIONS = Table(
    "gold",
    "patient_sightings",
    {
        name: PATIENT_CLEAN.columns[name]
        for name in (*PATIENT_AND_BATCH, *PATIENT_VERSIONS.tracked)
    },
    partition_by="batch_date",
)


def stream_patients(
    warehouse: Warehouse, silver: TableStream, every: str | None = None
) -> StreamingQuery:
    """Maintain the patient dimension as if all rows so far had been loaded in date order.

    The stream must be the dimension's only writer: it knows only the history it has processed.
    """
    warehouse.ensure(DIM_PATIENT, PATIENT_OBSERVATIONS)
    return start_stream(
        warehouse,
        "patients",
        silver,
        lambda batch_df, _: update_patient_history(warehouse, batch_df),
        every,
    )


def update_patient_history(warehouse: Warehouse, silver: DataFrame) -> None:
    """Rebuild the history of the patients in `silver`, from its earliest batch date onwards.

    On-time rows therefore read only their own date, and closed versions are only appended.
    Only changed versions are written: unchanged patients are skipped and new ones are appended.
    """
    batch = MicroBatch.of(silver.select(*PATIENT_OBSERVATIONS.columns))
    if not batch.size:
        return
    start_date = batch.dates[0]
    patient_ids_df = batch.keys("patient_id")
    dimension_df = warehouse.read_whole(DIM_PATIENT)
    affected_df = dimension_df.where(F.col("valid_to") >= start_date).join(
        patient_ids_df, "patient_id", "semi"
    )
    existing_df, max_surrogate_key, _ = run_concurrently(
        warehouse.spark,
        lambda: materialise(affected_df),
        lambda: greatest_key(dimension_df, "patient_sk"),
        lambda: warehouse.replace_keys(
            PATIENT_OBSERVATIONS,
            batch.keys(*PATIENT_AND_BATCH),
            batch.rows,
            batch.dates,
        ),
    )

    # A version opened before the start date represents all observations before that date.
    baseline_df = existing_df.withColumn("batch_date", F.col("valid_from")).select(
        *PATIENT_OBSERVATIONS.columns
    )
    in_rebuild_range = F.col("batch_date") >= start_date
    observations_df = (
        warehouse.read(PATIENT_OBSERVATIONS)
        .where(in_rebuild_range)
        .join(patient_ids_df, "patient_id", "semi")
        .unionByName(baseline_df.where(~in_rebuild_range))
    )
    revised_df = revise_history(
        existing_df, observations_df, PATIENT_VERSIONS, "batch_date", max_surrogate_key
    )
    _replace_changed_versions(warehouse, existing_df, revised_df)


def _replace_changed_versions(
    warehouse: Warehouse, existing_df: DataFrame, revised_df: DataFrame
) -> None:
    """Replace each version unless its surrogate key has exactly one identical row in each input."""
    version = F.struct(*DIM_PATIENT.columns)
    changed_df, metrics = materialise_with_metrics(
        existing_df.unionByName(revised_df)
        .groupBy("patient_sk")
        .agg(
            ((F.count("*") == 2) & (F.min(version) == F.max(version))).alias("is_same"),
            F.min("is_current").alias("least"),
            F.max("is_current").alias("most"),
        )
        .where(~F.col("is_same")),
        size=F.count("*"),
        least=F.min("least"),
        most=F.max("most"),
    )
    if metrics["size"]:
        keys_df = broadcast_if_small(changed_df.select("patient_sk"), metrics["size"])
        updates_df = revised_df.join(keys_df, "patient_sk", "semi")
        warehouse.replace_keys(
            DIM_PATIENT, keys_df, updates_df, within={metrics["least"], metrics["most"]}
        )
