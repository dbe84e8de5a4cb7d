"""A temporary warehouse for running a job without modifying its source tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.runtime import new_scratch_path
from batchstar.schemas import Table
from batchstar.sources.folder import hadoop_path, read_table
from batchstar.sources.warehouse import Warehouse, in_partitions


class ScratchWarehouse(Warehouse):
    """An initially empty warehouse with isolated databases, under the checkpoint directory."""

    def __init__(self, spark: SparkSession) -> None:
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        self._own_folder = new_scratch_path(spark, "warehouse")
        super().__init__(spark, self._own_folder, prefix)
        self._borrowed: dict[Table, DataFrame] = {}
        # For each copy-on-write table, the source rows that have not been overwritten yet.
        self._inherited: dict[Table, DataFrame] = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        copy: Iterable[Table] = (),
        borrow: Iterable[Table] = (),
    ) -> ScratchWarehouse:
        """Create a scratch warehouse backed by the tables in `data_dir`.

        Tables in `copy` are copy-on-write: appends and overwrites are stored in this warehouse,
        while untouched partitions are read from the source. Tables in `borrow` are read-only, and
        writing to them fails.
        """
        warehouse = cls(spark)
        warehouse._borrowed = {
            table: read_table(spark, data_dir, table) for table in borrow
        }
        warehouse._inherited = {
            table: read_table(spark, data_dir, table) for table in copy
        }
        warehouse.ensure(*warehouse._inherited)
        return warehouse

    def drop(self) -> None:
        """Drop this warehouse's databases and directory. Call only after reading its results."""
        for database in self.spark.catalog.listDatabases(f"{self.prefix}*"):
            self.spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
        fs, fs_path = hadoop_path(self.spark, self._own_folder)
        fs.delete(fs_path, True)

    def ensure(self, *tables: Table) -> None:
        super().ensure(*[table for table in tables if table not in self._borrowed])

    def read_whole(self, table: Table) -> DataFrame:
        if table in self._borrowed:
            return self._borrowed[table]
        scratch_df = super().read_whole(table)
        if table not in self._inherited:
            return scratch_df
        return scratch_df.unionByName(self._inherited[table], allowMissingColumns=True)

    def partitions(self, table: Table) -> set:
        partition_values = super().partitions(table)
        if table in self._inherited:
            source_partitions = (
                self._inherited[table].select(table.partition_by).distinct()
            )
            partition_values |= {value for (value,) in source_partitions.collect()}
        return partition_values

    def clear_partitions(self, table: Table, values: Collection) -> None:
        self._disinherit(table, values)
        super().clear_partitions(table, values)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> tuple[int, set]:
        row_count, written_partitions = super()._insert(table, df, overwrite)
        if overwrite and table.partition_by:
            self._disinherit(table, written_partitions)
        elif overwrite:
            self._inherited.pop(table, None)
        return row_count, written_partitions

    def _disinherit(self, table: Table, values: Collection) -> None:
        if values and table in self._inherited:
            is_replaced = F.coalesce(in_partitions(table, values), F.lit(False))
            self._inherited[table] = self._inherited[table].where(~is_replaced)
