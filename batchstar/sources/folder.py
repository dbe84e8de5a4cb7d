"""Read tables from a data directory, where each is stored as `NAME.parquet`.

A table may be a single file or a directory of files. A `Warehouse` root has the same layout, so
any reader of a data directory can also read a live warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from batchstar.schemas import Table, ddl

_SOURCE_FILE = "xxhash64(_metadata.file_path) AS source_file"


class TableStream(NamedTuple):
    """A stream of a table's rows, each tagged with a hash of its file path in `source_file`."""

    rows: DataFrame
    list_files: Callable[[], DataFrame]
    """Return the `source_file` of every file in the table at the time of the call."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    df = spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
    return df.selectExpr(*table.columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_trigger: int = 10_000,
) -> TableStream:
    """Read a table's existing and newly added files as a stream."""
    path = table_path(data_dir, table)
    if is_file(spark, path):
        # The file source treats a plain path as a directory, but a glob can match a single file.
        path = path.removesuffix("parquet") + "{parquet}"
    # Spark puts the partition column last, even if no partition exists when the stream starts.
    columns = dict(
        sorted(table.columns.items(), key=lambda item: item[0] == table.partition_by)
    )
    reader = spark.readStream.schema(ddl(columns)).options(
        maxFilesPerTrigger=max_files_per_trigger
    )
    # A rerun may replace a file before it is read. The replacement is picked up as a new file.
    stream_df = reader.options(ignoreMissingFiles=True).parquet(path)

    def list_files() -> DataFrame:
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return files.selectExpr(_SOURCE_FILE)

    return TableStream(stream_df.selectExpr(*table.columns, _SOURCE_FILE), list_files)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a possibly relative path to the fully qualified form that Spark's readers use."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.isFile(fs_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.isDirectory(fs_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains data files, ignoring its partition subdirectories."""
    fs, fs_path = hadoop_path(spark, path)
    files = fs.listFiles(fs_path, False)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def make_folder(spark: SparkSession, path: str) -> None:
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return a file's text, or an empty string if the file does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.isFile(fs_path):
        return ""
    with closing(fs.open(fs_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.create(fs_path, True)) as file:
        file.write(text.encode())


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path on any storage that Spark can read."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path
