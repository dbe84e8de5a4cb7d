"""The warehouse: Parquet tables in the Spark catalog, one database per layer.

Parquet tables do not support UPDATE, DELETE or MERGE. Every change is an INSERT INTO or an INSERT
OVERWRITE, and this module picks whichever writes the least data while remaining idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchstar.operators.batches import rebalance_for_write
from batchstar.runtime import run_concurrently
from batchstar.schemas import Table, ddl
from batchstar.sources.folder import (
    has_data_files,
    is_file,
    is_folder,
    make_folder,
    qualify_path,
    table_path,
)

# Dynamic partition overwrite replaces only the partitions being written, and swaps them in when
# the job commits. A write that fails before the commit leaves the existing rows in place.
_OVERWRITE_MODE = "'partitionOverwriteMode' = 'dynamic'"

# Each task writes one file per partition. Above this limit, a shuffle costs less than small files.
_UNCLUSTERED_PARTITION_LIMIT = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_ERROR_HINT = "take its rows over into a new warehouse"


class LayoutError(RuntimeError):
    """A table's location or layout does not match its declaration, so writing to it is unsafe."""


class Warehouse:
    """Tables stored under `root` and registered in the databases `<prefix><layer>`.

    A job calls `ensure` for the tables it uses, and each table supports one writer at a time.
    Writes match columns by name and return the row count. A stored table may have undeclared
    columns; these are filled with null when the input does not provide them.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its own directory.
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self._ready: set[Table] = set()

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"`{self.prefix}{table.layer}`.`{table.name}`"

    def ensure(self, *tables: Table) -> None:
        """Create any missing databases, tables and columns, preserving existing rows."""
        for table in tables:
            if table in self._ready:
                continue
            if self.spark.catalog.tableExists(self.name(table)):
                self._upgrade(table)
            else:
                self._create(table)
            if self._rewrite_was_interrupted(table):
                self._copy_from_staging(table)
            self._ready.add(table)

    def take_over(self, sources: Mapping[Table, DataFrame]) -> None:
        """Seed each empty table from its source DataFrame. Idempotent."""

        def seed_table(table: Table, df: DataFrame) -> None:
            is_new = not is_folder(self.spark, table_path(self.root, table))
            self.ensure(table)
            if is_new or self.read(table).isEmpty():
                is_date_partitioned = table.columns.get(table.partition_by) == "date"
                self.append(
                    table,
                    (
                        rebalance_for_write(df, table.partition_by)
                        if is_date_partitioned
                        else df
                    ),
                )

        run_concurrently(
            self.spark,
            *[partial(seed_table, table, df) for table, df in sources.items()],
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents, selecting its declared columns in order."""
        return self.read_whole(table).selectExpr(*table.columns)

    def read_whole(self, table: Table) -> DataFrame:
        """Read all stored columns, including undeclared ones, for jobs that write rows back."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def read_partitions(self, table: Table, partition_values: Collection) -> DataFrame:
        """Read the given partitions. Partition pruning skips file listing for the others."""
        return self.read(table).where(in_partitions(table, partition_values))

    def partitions(self, table: Table) -> set:
        """Return the partition values registered in the catalog; some partitions may be empty."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        value = F.substring_index("partition", "=", -1).try_cast(
            table.columns[table.partition_by]
        )
        return {row[0] for row in partitions_df.select(value).collect()}

    def append(self, table: Table, df: DataFrame) -> int:
        return self._insert(table, df, overwrite=False)[0]

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite an unpartitioned table that can be rebuilt from other tables."""
        return self._insert(table, df, overwrite=True)[0]

    def rewrite(self, table: Table, df: DataFrame) -> int:
        """Replace the entire table with `df`, which may read from the same table.

        Spark truncates an unpartitioned table before writing to it, so the new rows are staged
        first. If the process dies during the copy from staging, the next `ensure` completes it.
        """
        if table.partition_by:
            return self.replace_partitions(table, df, clear=self.partitions(table))
        self._conform(df, table).write.parquet(
            self._staging_path(table), mode="overwrite"
        )
        self._ready.discard(table)
        row_count = self._copy_from_staging(table)
        self._ready.add(table)
        return row_count

    def replace_partitions(
        self, table: Table, df: DataFrame, clear: Collection = ()
    ) -> int:
        """Overwrite each partition present in `df`, which may read from the same table.

        Partitions listed in `clear` are truncated if `df` has no rows for them.
        """
        row_count, written_partitions = self._insert(
            table, _cluster_if_needed(df, table, clear), overwrite=True
        )
        self.clear_partitions(table, set(clear) - written_partitions)
        return row_count

    def replace_keys(
        self, table: Table, keys_df: DataFrame, df: DataFrame, within: Collection
    ) -> None:
        """Replace all rows matching `keys_df` with `df`: an upsert that also deletes.

        `within` lists the partitions that the keys and new rows belong to. Only those containing
        a matching row are rewritten; the rest are appended to. The call is idempotent, even after
        a partial failure. Neither input may read from the target table.
        """
        partition_col = F.col(table.partition_by)
        df = self._conform(df, table)
        rewrite_partitions = set()
        if existing_partitions := set(within) & self.partitions(table):
            matched_df = self.read_partitions(table, existing_partitions).join(
                keys_df, keys_df.columns, "semi"
            )
            rewrite_partitions = {
                value
                for (value,) in matched_df.select(partition_col).distinct().collect()
            }
        if append_partitions := set(within) - rewrite_partitions:
            self.append(
                table,
                _cluster_if_needed(
                    df.where(partition_col.isin(append_partitions)),
                    table,
                    append_partitions,
                ),
            )
        if rewrite_partitions:
            unmatched_df = self.read_whole(table).join(keys_df, keys_df.columns, "anti")
            merged_df = df.unionByName(unmatched_df, allowMissingColumns=True)
            self.replace_partitions(
                table,
                merged_df.where(partition_col.isin(rewrite_partitions)),
                clear=rewrite_partitions,
            )

    def clear_partitions(self, table: Table, partition_values: Collection) -> None:
        """Truncate the given partitions."""
        if not partition_values:
            return
        empty_df = self.spark.table(self.name(table)).drop(table.partition_by).limit(0)
        nulls = ", ".join("NULL" for _ in empty_df.columns)
        for value in set(partition_values) & self.partitions(table):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} "
                f"PARTITION (`{table.partition_by}` = :value) SELECT {nulls} LIMIT 0",
                args={"value": value},
            )
            # Downstream file streams only trigger on new files, so write an empty one.
            path_value = _NULL_PARTITION if value is None else str(value).lower()
            partition_path = (
                f"{table_path(self.root, table)}/{table.partition_by}={path_value}"
            )
            empty_df.write.parquet(partition_path, mode="append")

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> tuple[int, set]:
        """Insert `df` and return the row count and the partition values written."""
        partition_col = (
            F.col(table.partition_by) if table.partition_by else F.lit(None).cast("int")
        )
        observation = Observation()
        self._conform(df, table).observe(
            observation,
            F.count("*").alias("size"),
            F.count(partition_col).alias("not_null"),
            F.collect_set(partition_col).alias("partitions"),
        ).write.insertInto(self.name(table), overwrite=overwrite)
        metrics = observation.get
        null_partition = {None} if metrics["not_null"] < metrics["size"] else set()
        return metrics["size"], set(metrics["partitions"]) | null_partition

    def _conform(self, df: DataFrame, table: Table) -> DataFrame:
        """Align `df` with the stored schema, adding the load timestamp column if it is missing."""
        if table.load_time and table.load_time not in df.columns:
            df = df.withColumn(table.load_time, F.localtimestamp())
        target_df = self.spark.table(self.name(table))
        input_columns = {*table.columns, *df.columns}
        select_exprs = [
            f"`{name}`" if name in input_columns else f"NULL AS `{name}`"
            for name in target_df.columns
        ]
        return df.selectExpr(*select_exprs).to(target_df.schema)

    def _create(self, table: Table) -> None:
        location = table_path(self.root, table)
        if is_file(self.spark, location):
            raise LayoutError(f"{location} is one file; {_LAYOUT_ERROR_HINT}")
        location_exists = is_folder(self.spark, location)
        has_partitions = table.partition_by and location_exists
        if has_partitions and has_data_files(self.spark, location):
            raise LayoutError(
                f"{location} is not partitioned as declared; {_LAYOUT_ERROR_HINT}"
            )
        columns = {
            **table.columns,
            **(self._undeclared_columns(table) if location_exists else {}),
        }
        # Path-based queries and streams should find an empty table rather than a missing path.
        make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{table.layer}` LOCATION :location",
            args={"location": f"{self.root}/{table.layer}.db"},
        )
        partition_clause = (
            f"OPTIONS ({_OVERWRITE_MODE}) PARTITIONED BY (`{table.partition_by}`)"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(columns)}) USING parquet "
            f"{partition_clause if table.partition_by else ''} LOCATION :location",
            args={"location": location},
        )
        if table.load_time:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} "
                f"ALTER COLUMN `{table.load_time}` SET DEFAULT localtimestamp()"
            )
        # Without a metastore, each session starts with an empty catalog even though files exist.
        if has_partitions:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _undeclared_columns(self, table: Table) -> dict[str, str]:
        """Return the undeclared columns found in the files of a table not yet in the catalog."""
        location = table_path(self.root, table)
        if not self.spark.read.schema(table.ddl).parquet(location).inputFiles():
            return {}
        file_dtypes = self.spark.read.parquet(location, mergeSchema=True).dtypes
        return {
            name: dtype
            for name, dtype in file_dtypes
            if name.lower() not in table.columns
        }

    def _upgrade(self, table: Table) -> None:
        name = self.name(table)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        if metadata.get("partition_columns", [None]) != [table.partition_by]:
            raise LayoutError(
                f"{name} is not partitioned as declared; {_LAYOUT_ERROR_HINT}"
            )
        locations = (metadata["location"], unquote(metadata["location"]))
        if table_path(self.root, table) not in [
            qualify_path(self.spark, path) for path in locations
        ]:
            raise LayoutError(
                f"{name} belongs to another warehouse; choose another prefix"
            )
        existing_columns = {column["name"] for column in metadata["columns"]}
        if missing_columns := {
            col: dtype
            for col, dtype in table.columns.items()
            if col not in existing_columns
        }:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(missing_columns)})")
        if table.partition_by:
            self.spark.sql(
                f"ALTER TABLE {name} SET SERDEPROPERTIES ({_OVERWRITE_MODE})"
            )

    def _staging_path(self, table: Table) -> str:
        return table_path(f"{self.root}/staging", table)

    def _copy_from_staging(self, table: Table) -> int:
        reader = self.spark.read.schema(self.spark.table(self.name(table)).schema)
        return self.overwrite(table, reader.parquet(self._staging_path(table)))

    def _rewrite_was_interrupted(self, table: Table) -> bool:
        return (
            not table.partition_by
            and is_file(self.spark, f"{self._staging_path(table)}/_SUCCESS")
            and not is_file(self.spark, f"{table_path(self.root, table)}/_SUCCESS")
            and self.read(table).isEmpty()
        )


def in_partitions(table: Table, partition_values: Collection) -> Column:
    """Build a predicate matching the given partition values, which may include null."""
    partition_col = F.col(table.partition_by)
    predicate = partition_col.isin(
        [value for value in partition_values if value is not None]
    )
    return predicate | partition_col.isNull() if None in partition_values else predicate


def _cluster_if_needed(
    df: DataFrame, table: Table, partitions: Collection
) -> DataFrame:
    exceeds_limit = len(partitions) > _UNCLUSTERED_PARTITION_LIMIT
    return rebalance_for_write(df, table.partition_by) if exceeds_limit else df
