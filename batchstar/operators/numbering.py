"""Distributed row numbering and surrogate key generation."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.runtime import CountedDataFrame, materialise_with_metrics

# The number of interleaved id sequences, which is also the maximum parallelism.
_ID_BUCKETS = 2**16


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_column: str, after: int = 0
) -> CountedDataFrame:
    """Number all rows `after + 1`, `after + 2`, ... in the given order, as `output_column`.

    A global `row_number` would sort everything in one task. Instead, rows are range-partitioned and
    sorted in parallel, and each partition is offset by the row count of the preceding ones. Only
    one count per partition is collected. Ties are broken by input partition id, so even heavily
    duplicated rows spread over many partitions. The sorted rows are checkpointed, because keys
    must stay stable across task retries.
    """
    sort_columns = [*order, "_source"]
    aggregations = {"first_id": F.min("_id"), "size": F.count("*")}
    sorted_df, metrics = materialise_with_metrics(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_source")
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        last_range=F.max("_range"),
        **aggregations,
    )
    if metrics["last_range"]:
        partition_stats = sorted(
            sorted_df.groupBy("_range").agg(*aggregations.values()).collect()
        )
    else:
        partition_stats = [(0, metrics["first_id"] or 0, metrics["size"])]

    offsets = [0] * (partition_stats[-1][0] + 1)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count

    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    row_number = F.col("_id") + offset + F.lit(after)
    return CountedDataFrame(
        sorted_df.withColumn(output_column, row_number).drop("_range", "_id"),
        total_rows,
    )


def assign_ids(
    rows: DataFrame, key_columns: Sequence[str], output_column: str, after: int
) -> DataFrame:
    """Assign unique ids above `after` to rows with distinct `key_columns`, unordered and with gaps.

    Where ids need not be consecutive this is far cheaper than `number_rows`: one balanced shuffle
    and no checkpoint. Rows are hashed into buckets, and each bucket's ids increment by the bucket
    count. The ids depend only on the input rows, so they are stable across retries and reruns.
    """
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_columns))
        .cast("bigint")
        - 1
    )
    return (
        rows.withColumn("_lane", F.pmod(F.xxhash64(*key_columns), F.lit(_ID_BUCKETS)))
        .withColumn(
            output_column, index_in_bucket * _ID_BUCKETS + F.col("_lane") + 1 + after
        )
        .drop("_lane")
    )


def greatest_key(rows: DataFrame, key: str, default: int = 0) -> int:
    """Return the maximum value of `key`, or `default` if there is none."""
    return rows.agg(F.coalesce(F.max(key), F.lit(default))).first()[0]
