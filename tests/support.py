"""Helpers for building test tables and comparing results with reference SQL queries."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from batchstar import schemas
from batchstar.operators import skew
from batchstar.schemas import Table
from batchstar.sources.warehouse import Warehouse
from batchstar.sql_twins import get_reference_sql

INPUT_TABLES = (
    schemas.PATIENT_FEED,
    schemas.UNCHECKED_FEED,
    schemas.FEED_FILES,
    *schemas.WAREHOUSE_TABLES,
    schemas.LEGACY_DIM_PATIENT,
    schemas.LEGACY_DIM_HOSPITAL,
    schemas.LEGACY_DIM_DATE,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def day(number: int) -> date:
    """Return the given day of January 2025, rolling over into other months if out of range."""
    return date(2024, 12, 31) + timedelta(days=number)


def stay(patient_id: int | None, batch: int | None = 10, **changes: object) -> dict:
    """Build a valid synthetic record with all bronze and silver columns, then apply `changes`."""
    return {
        "patient_id": patient_id,
        "patient_name": "Ann Example",
        "age": 40,
        "gender": "F",
        "hospital": "North",
        "disease": "Flu",
        "admission_date": day(1),
        "discharge_date": day(4),
        "stay_days": 3,
        "treatment_cost": Decimal(100),
        "ingested_at": datetime(2025, 2, 1),
        "batch_date": None if batch is None else day(batch),
        "record_hash": "hash",
    } | changes


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: Table | Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(getattr(schema, "columns", schema), rows)
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, list], files: int = 1
) -> str:
    """Write each input table as a Parquet directory. Tables not in `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir()
        for part in range(files):
            rows = rows_by_table.get(table, [])[part::files]
            pq.write_table(
                make_arrow_table(table.columns, rows),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_table_rows(data_dir: str | Path, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def normalise_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows as tuples, nulls last. Omit floats from the key so rounding cannot affect order."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by `normalise_rows`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    return normalise_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_df_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a tolerance for floats only."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(collect_rows(table), collect_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    assert_df_equal(actual, run_sql(data_dir, get_reference_sql(query_name)))


def write_csv(path: Path, records: Iterable[Mapping]) -> str:
    """Write records, such as those returned by `stay`, to a CSV feed file."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(schemas.FEED_FIELDS), extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)
    return str(path)


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through large-scale code paths: many tasks, shuffle joins and hot keys."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "HOT_KEY_ROWS", 5)
            patch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
            yield
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


class SimulatedOutage(Exception):
    """Raised by `FailingWarehouse` to simulate a write failure."""


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a crash by failing all inserts once `writes_left` is exhausted."""

    writes_left = math.inf

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> tuple[int, set]:
        self.writes_left -= 1
        if self.writes_left < 0:
            raise SimulatedOutage(f"outage before writing {table.name}")
        return super()._insert(table, df, overwrite)
