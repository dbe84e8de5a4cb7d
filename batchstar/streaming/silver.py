"""Streaming upserts from bronze into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.plans.silver import PATIENT_AND_BATCH, clean_records, deduplicate_bronze
from batchstar.runtime import run_concurrently
from batchstar.schemas import PATIENT_CLEAN, PATIENT_RAW, Table
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.runner import MicroBatch, start_stream

# Top-ranked bronze row per key. Silver cannot be the state: it is trimmed and omits invalid rows.
DEDUP_STATE = Table("silver", "standing_winners", PATIENT_RAW.columns, "batch_date")


def stream_silver(
    warehouse: Warehouse, bronze: TableStream, every: str | None = None
) -> StreamingQuery:
    """Keep silver identical to the batch job's output for all bronze rows processed so far."""
    warehouse.ensure(PATIENT_CLEAN, DEDUP_STATE)
    return start_stream(
        warehouse,
        "silver",
        bronze,
        lambda batch_df, _: upsert_silver(warehouse, batch_df),
        every,
    )


def upsert_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Deduplicate incoming rows against the stored state, then upsert or delete silver rows.

    Ties go to the incoming row, because it may be a replay whose silver row was never written.
    Lower-ranked incoming rows are discarded, so they do not trigger a partition rewrite.
    """
    updates = MicroBatch.of(deduplicate_bronze(bronze))
    state_df = warehouse.read_partitions(DEDUP_STATE, updates.dates)
    if not state_df.isEmpty():
        existing_df = state_df.join(
            updates.keys(*PATIENT_AND_BATCH), list(PATIENT_AND_BATCH), "semi"
        )
        incoming_df = updates.rows.withColumn("is_new", F.lit(True))
        candidates_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        updates = MicroBatch.of(
            deduplicate_bronze(candidates_df, F.desc("is_new")).where("is_new")
        )

    keys_df = updates.keys(*PATIENT_AND_BATCH)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_keys(
            DEDUP_STATE, keys_df, updates.rows, updates.dates
        ),
        lambda: warehouse.replace_keys(
            PATIENT_CLEAN, keys_df, clean_records(updates.rows), updates.dates
        ),
    )
