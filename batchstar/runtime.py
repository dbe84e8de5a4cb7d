"""Spark runtime utilities: shared scratch space, checkpoints and concurrent actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchstar.sources.folder import hadoop_path

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


class CountedDataFrame(NamedTuple):
    """A checkpointed DataFrame and its row count."""

    rows: DataFrame
    size: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor can reach and which outlives them.

    Only a local session may leave the setting out. It then gets a new folder under
    `spark.sql.warehouse.dir`, which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{uuid.uuid4().hex}"
        )
        fs, fs_path = hadoop_path(spark, checkpoint_dir)
        fs.mkdirs(fs_path)
        fs.deleteOnExit(fs_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that executor loss cannot change the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str = "table") -> DataFrame:
    """Checkpoint `rows` by writing them to Parquet and reading them back.

    This is far smaller and faster than `materialise` for many narrow rows, and suits iterative
    jobs. A native checkpoint inherits its plan's size estimate, which joins multiply, so after a
    dozen iterations planning time is dominated by estimates with millions of digits.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Checkpoint `rows` as bucketed Parquet so iterations can group by `key` without a shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(min(num_buckets, _MAX_BUCKETS), key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` and compute aggregate metrics in the same pass."""
    return _observe_metrics(materialise, rows, aggregates)


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` as Parquet and compute aggregate metrics in the same pass."""
    return _observe_metrics(stored, rows, aggregates)


def materialise_counted(rows: DataFrame) -> CountedDataFrame:
    """Materialise `rows` and count them in the same pass."""
    materialised_df, metrics = materialise_with_metrics(rows, size=F.count("*"))
    return CountedDataFrame(materialised_df, metrics["size"])


def checkpoint_with_count(rows: DataFrame) -> CountedDataFrame:
    """Checkpoint `rows` as Parquet and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size=F.count("*"))
    return CountedDataFrame(checkpointed_df, metrics["size"])


def _observe_metrics(
    checkpoint_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint_fn(rows.observe(observation, *metric_exprs)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    A failure is raised only after all actions finish, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
