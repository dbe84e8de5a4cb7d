"""Helpers for running a micro-batch handler as a restartable stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchstar.operators.skew import broadcast_if_small
from batchstar.runtime import materialise_with_metrics
from batchstar.sources.folder import TableStream
from batchstar.sources.warehouse import Warehouse

# When estimating broadcast size, this many bytes of string data count as one extra row.
_NARROW_ROW_BYTES = 32


class MicroBatch(NamedTuple):
    """A micro-batch's checkpointed rows, row count and batch dates in ascending order."""

    rows: DataFrame
    size: int
    dates: list[date]

    @classmethod
    def of(cls, df: DataFrame) -> MicroBatch:
        df, metrics = materialise_with_metrics(
            df, size=F.count("*"), days=F.collect_set("batch_date")
        )
        return cls(df, metrics["size"], sorted(metrics["days"]))

    def keys(self, *columns: str) -> DataFrame:
        """Return the join keys, broadcast if small enough, to avoid shuffling the stored table."""
        keys_df = self.rows.select(*columns)
        estimated_size = self.size
        if string_columns := [
            name for name, dtype in keys_df.dtypes if dtype == "string"
        ]:
            string_bytes = keys_df.agg(
                F.sum(F.octet_length(F.concat_ws("", *string_columns)))
            ).first()[0]
            estimated_size += (string_bytes or 0) // _NARROW_ROW_BYTES
        return broadcast_if_small(keys_df, estimated_size)


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: TableStream,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch of `source` and its ID to `batch_handler`.

    With a `trigger_interval` such as "10 minutes", the stream runs until stopped. Otherwise it
    processes all available data and terminates. The checkpoint is stored alongside the tables,
    so starting a stream with the same name on the same warehouse resumes it.
    """
    writer = source.rows.writeStream.foreachBatch(batch_handler)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")
