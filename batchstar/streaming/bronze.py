"""Streaming ingestion of uploaded CSV files into bronze."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.operators.dedup import first_per_key
from batchstar.plans.bronze import SET_ASIDE_RECORDS, feed_record_hash
from batchstar.runtime import run_concurrently
from batchstar.schemas import FEED_FILES, PATIENT_RAW, Table
from batchstar.sources.uploads import read_uploads
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.runner import MicroBatch, start_stream

FILE_KEY = ("batch_date", "file_name")

# The standard bronze table, plus a column recording each row's source file.
UPLOADED_RAW = replace(
    PATIENT_RAW, columns={"file_name": "string", **PATIENT_RAW.columns}
)

# The latest upload of each file. Not derivable from bronze, since an upload may have no records.
LATEST_UPLOADS = Table(
    "landing",
    "latest_uploads",
    {name: dtype for name, dtype in FEED_FILES.columns.items() if name != "content"},
    partition_by="batch_date",
)


def stream_uploads(
    warehouse: Warehouse, uploads: TableStream, every: str | None = None
) -> StreamingQuery:
    """Keep bronze in sync with the latest upload of each file, regardless of arrival order."""
    warehouse.ensure(UPLOADED_RAW, SET_ASIDE_RECORDS, LATEST_UPLOADS)
    return start_stream(
        warehouse,
        "bronze",
        uploads,
        lambda batch_df, _: ingest_uploads(warehouse, batch_df),
        every,
    )


def ingest_uploads(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Replace each uploaded file's rows, unless a newer upload has already been ingested."""
    batch = MicroBatch.of(
        uploads.select(*LATEST_UPLOADS.columns, F.lit(True).alias("is_new"))
    )
    existing_df = warehouse.read_partitions(LATEST_UPLOADS, batch.dates)
    candidates_df = batch.rows.unionByName(existing_df, allowMissingColumns=True)
    # An upload that is both stored and incoming is a replay and must be written again.
    precedence = [F.desc(name) for name in ("delivered_at", "file_id", "is_new")]
    accepted = MicroBatch.of(
        first_per_key(candidates_df, FILE_KEY, precedence).where("is_new")
    )

    valid_df, oversized_df = read_uploads(
        uploads.join(accepted.keys("file_id"), "file_id", "semi")
    )
    hashed_df = valid_df.withColumn("record_hash", feed_record_hash())
    file_keys_df = accepted.keys(*FILE_KEY)
    dates = accepted.dates
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_keys(UPLOADED_RAW, file_keys_df, hashed_df, dates),
        lambda: warehouse.replace_keys(
            SET_ASIDE_RECORDS, file_keys_df, oversized_df, dates
        ),
        lambda: warehouse.replace_keys(
            LATEST_UPLOADS, file_keys_df, accepted.rows, dates
        ),
    )
