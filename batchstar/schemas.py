"""Warehouse table definitions: schemas, primary keys and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `key` is the primary key. Parquet cannot enforce it, so `quality.star` validates it.
    `load_time` names a column that defaults to the write timestamp.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    key: str | None = None
    load_time: str | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


def ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Feed record fields in file order, with their target types.
FEED_FIELDS = {
    "patient_id": "bigint",
    "patient_name": "string",
    "age": "int",
    "gender": "string",
    "hospital": "string",
    "disease": "string",
    "admission_date": "date",
    "discharge_date": "date",
    "treatment_cost": MONEY,
}

PATIENT_FEED = Table(
    "landing",
    "patient_feed",
    {
        **dict.fromkeys(FEED_FIELDS, "string"),
        "batch_date": "date",
        "delivered_at": "timestamp_ntz",
    },
)

UNCHECKED_FEED = Table("landing", "unchecked_feed", PATIENT_FEED.columns)

FEED_FILES = Table(
    "landing",
    "feed_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "batch_date": "date",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    key="file_id",
)

PATIENT_RAW = Table(
    "bronze",
    "patient_raw",
    {
        **FEED_FIELDS,
        "ingested_at": "timestamp_ntz",
        "batch_date": "date",
        "record_hash": "string",
    },
    partition_by="batch_date",
    load_time="ingested_at",
)

PATIENT_CLEAN = Table(
    "silver",
    "patient_clean",
    {
        "patient_id": "bigint",
        "patient_name": "string",
        "age": "int",
        "gender": "string",
        "hospital": "string",
        "disease": "string",
        "admission_date": "date",
        "discharge_date": "date",
        "stay_days": "int",
        "treatment_cost": MONEY,
        "batch_date": "date",
        "record_hash": "string",
    },
    partition_by="batch_date",
)

LEGACY_DIM_PATIENT = Table(
    "gold",
    "legacy_dim_patient",
    {
        "patient_sk": "bigint",
        "patient_id": "bigint",
        "patient_name": "string",
        "age": "int",
        "gender": "string",
        "valid_from": "date",
    },
    key="patient_sk",
)

# Partitioned by `is_current` so that a daily load rewrites the current versions and only appends
# to the expired ones, regardless of history size.
DIM_PATIENT = Table(
    "gold",
    "dim_patient",
    {**LEGACY_DIM_PATIENT.columns, "valid_to": "date", "is_current": "boolean"},
    partition_by="is_current",
    key="patient_sk",
)

DIM_HOSPITAL = Table(
    "gold",
    "dim_hospital",
    {"hospital_sk": "bigint", "hospital_name": "string"},
    key="hospital_sk",
)

LEGACY_DIM_HOSPITAL = Table(
    "gold", "legacy_dim_hospital", DIM_HOSPITAL.columns, key="hospital_sk"
)

DIM_DISEASE = Table(
    "gold",
    "dim_disease",
    {"disease_sk": "bigint", "disease_name": "string"},
    key="disease_sk",
)

DIM_DATE = Table(
    "gold",
    "dim_date",
    {
        "date_sk": "bigint",
        "date_value": "date",
        "day_of_week": "int",
        "month_num": "int",
        "quarter_num": "int",
        "year_num": "int",
    },
    key="date_sk",
)

LEGACY_DIM_DATE = Table("gold", "legacy_dim_date", DIM_DATE.columns, key="date_sk")

FACT_TREATMENT = Table(
    "gold",
    "fact_treatment",
    {
        "treatment_fact_id": "bigint",
        "patient_sk": "bigint",
        "hospital_sk": "bigint",
        "disease_sk": "bigint",
        "admission_date_sk": "bigint",
        "discharge_date_sk": "bigint",
        "patient_id": "bigint",
        "treatment_cost": MONEY,
        "stay_days": "int",
        "batch_date": "date",
        "inserted_at": "timestamp_ntz",
    },
    partition_by="batch_date",
    key="treatment_fact_id",
    load_time="inserted_at",
)

# Too small to partition at one row per day; an upsert rewrites the whole table.
DAILY_SUMMARY = Table(
    "gold",
    "daily_summary_report",
    {
        "report_date": "date",
        "total_rows_processed": "bigint",
        "total_treatment_cost": MONEY,
        "avg_stay_days": "decimal(18,2)",
        "unique_patients": "bigint",
        "updated_at": "timestamp_ntz",
    },
    key="report_date",
)

DIMENSION_TABLES = (DIM_PATIENT, DIM_HOSPITAL, DIM_DISEASE, DIM_DATE)
GOLD_TABLES = (*DIMENSION_TABLES, FACT_TREATMENT, DAILY_SUMMARY)
WAREHOUSE_TABLES = (PATIENT_RAW, PATIENT_CLEAN, *GOLD_TABLES)
