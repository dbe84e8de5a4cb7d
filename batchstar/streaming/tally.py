"""Incremental aggregation: running sums and an exact distinct member count per group.

Rerunning a date replaces its files, and a stream reads the replacements as new rows. The aggregate
therefore tracks each source file's contribution and retracts it once the file is deleted.

Each micro-batch only applies deltas to the totals. Stored members are read to detect additions and
removals, but only from affected partitions, and are shuffled only if the micro-batch is large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.skew import broadcast_if_small
from batchstar.runtime import materialise_counted, materialise_with_metrics
from batchstar.schemas import Table
from batchstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IncrementalAggregate:
    """The tables and columns that define an incrementally maintained aggregate.

    `members` has one row per `member` and `source_file`, with that member's `sums`.
    `totals` has one row per `group`, with its sums, its member count in the column named by
    `distinct`, and the `load_id` of the last micro-batch that updated it.
    """

    members: Table
    totals: Table
    group: tuple[str, ...]
    member: tuple[str, ...]
    sums: tuple[str, ...]
    distinct: str

    @cached_property
    def files(self) -> Table:
        """The table tracking which loads counted and retracted each source file, per partition."""
        partition_col = self.members.partition_by
        tracking_columns = dict.fromkeys(
            ("source_file", "counted_in", "withdrawn_in"), "bigint"
        )
        columns = {
            **tracking_columns,
            partition_col: self.members.columns[partition_col],
        }
        return Table(self.members.layer, f"{self.members.name}_files", columns)

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.members, self.totals, self.files


def update_aggregate(
    warehouse: Warehouse,
    aggregate: IncrementalAggregate,
    members_df: DataFrame,
    current_files_df: DataFrame,
    load_id: int,
) -> None:
    """Apply a micro-batch of members exactly once and retract files not in `current_files_df`.

    The totals are written atomically, so they show whether a load has been applied. A load that
    has not been applied first replaces any partial output from its previous attempt.
    """
    totals_df = warehouse.read(aggregate.totals)
    partition_col = aggregate.members.partition_by
    if totals_df.where(F.col("load_id") == load_id).isEmpty():
        batch_df, metrics = materialise_with_metrics(
            members_df, partitions=F.collect_set(partition_col)
        )
        prior_state = _register_files(
            warehouse, aggregate, batch_df, current_files_df, load_id
        )
        new_files_df = _read_load_files(
            warehouse, aggregate, "counted_in", load_id
        ).select("source_file")
        warehouse.replace_keys(
            aggregate.members, new_files_df, batch_df, metrics["partitions"]
        )

        deltas_df = _compute_member_deltas(
            warehouse, aggregate, batch_df, prior_state
        ).withColumn("load_id", F.lit(load_id))
        sums = [
            F.sum(name).alias(name) for name in (*aggregate.sums, aggregate.distinct)
        ]
        warehouse.rewrite(
            aggregate.totals,
            totals_df.union(deltas_df.select(*totals_df.columns))
            .groupBy(*aggregate.group)
            .agg(*sums, F.max("load_id").alias("load_id")),
        )

    retracted_files_df = _read_load_files(warehouse, aggregate, "withdrawn_in", load_id)
    if partitions := [
        value
        for (value,) in retracted_files_df.select(partition_col).distinct().collect()
    ]:
        empty_df = warehouse.spark.createDataFrame([], aggregate.members.ddl)
        warehouse.replace_keys(
            aggregate.members,
            retracted_files_df.select("source_file"),
            empty_df,
            partitions,
        )


def _read_load_files(
    warehouse: Warehouse,
    aggregate: IncrementalAggregate,
    load_id_col: str,
    load_id: int,
) -> DataFrame:
    return warehouse.read(aggregate.files).where(F.col(load_id_col) == load_id)


def _register_files(
    warehouse: Warehouse,
    aggregate: IncrementalAggregate,
    batch_df: DataFrame,
    current_files_df: DataFrame,
    load_id: int,
) -> tuple[DataFrame, set]:
    """Record which source files this load adds and retracts.

    Returns the previously counted files and the subset of their partitions that this load affects.
    """
    partition_col = F.col(aggregate.members.partition_by)
    is_prior_load = F.col("counted_in") < load_id
    withdrawn_in = F.col("withdrawn_in")
    prior_files_df = (
        warehouse.read(aggregate.files)
        .where(is_prior_load & (withdrawn_in.isNull() | (withdrawn_in == load_id)))
        .join(
            current_files_df.withColumn("is_present", F.lit(True)),
            "source_file",
            "left",
        )
        .withColumn("withdrawn_in", F.when(F.isnull("is_present"), load_id))
    )
    new_files_df = batch_df.select(
        "source_file", partition_col, F.lit(load_id).alias("counted_in")
    ).distinct()
    files_df, metrics = materialise_with_metrics(
        prior_files_df.unionByName(new_files_df, allowMissingColumns=True),
        size=F.count("*"),
        occupied=F.collect_set(F.when(is_prior_load, partition_col)),
        touched=F.collect_set(
            F.when(~is_prior_load | withdrawn_in.isNotNull(), partition_col)
        ),
    )
    warehouse.rewrite(aggregate.files, files_df)
    counted_files_df = files_df.where(is_prior_load).select(
        "source_file", partition_col, "withdrawn_in"
    )
    return broadcast_if_small(counted_files_df, metrics["size"]), {
        *metrics["occupied"]
    } & {*metrics["touched"]}


def _compute_member_deltas(
    warehouse: Warehouse,
    aggregate: IncrementalAggregate,
    batch_df: DataFrame,
    prior_state: tuple[DataFrame, set],
) -> DataFrame:
    """Return per-member deltas for the sums and the distinct count (1 if added, -1 if removed)."""
    files_df, partitions = prior_state
    key_columns = [*aggregate.group, *aggregate.member]
    sign = F.col("sign")
    signed_sums = [F.sum(sign * F.col(name)).alias(name) for name in aggregate.sums]
    distinct_delta = F.when(F.min(sign) == F.max(sign), F.max(sign)).otherwise(0)

    def aggregate_deltas(signed_df: DataFrame) -> DataFrame:
        return signed_df.groupBy(*key_columns).agg(
            *signed_sums, distinct_delta.alias(aggregate.distinct)
        )

    added_df = batch_df.withColumn("sign", F.lit(1))
    if not partitions:
        return aggregate_deltas(added_df)
    existing_df = warehouse.read_partitions(aggregate.members, partitions)
    existing_df = existing_df.join(
        files_df, ["source_file", aggregate.members.partition_by]
    )
    retracted_df = existing_df.where(F.isnotnull("withdrawn_in")).withColumn(
        "sign", F.lit(-1)
    )
    deltas_df, row_count = materialise_counted(
        aggregate_deltas(added_df.unionByName(retracted_df.drop("withdrawn_in")))
    )

    # Member keys may contain arbitrarily long strings, so broadcast only their hashes.
    key_hash = F.xxhash64(*key_columns).alias("hash")
    retained_df = (
        existing_df.where(F.isnull("withdrawn_in"))
        .select(*key_columns, key_hash)
        .join(broadcast_if_small(deltas_df.select(key_hash), row_count), "hash", "semi")
        .distinct()
    )
    adjusted_distinct_delta = F.when(
        F.isnull("hash"), F.col(aggregate.distinct)
    ).otherwise(0)
    return deltas_df.join(retained_df, key_columns, "left").withColumn(
        aggregate.distinct, adjusted_distinct_delta
    )
