"""File exports for consumers outside the warehouse.

Each export writes to its own subdirectory, so overwriting a previous export does not affect
anything else in the destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.operators.batches import rebalance_for_write
from batchstar.operators.skew import salted_join
from batchstar.plans.facts import TableReader
from batchstar.schemas import (
    DIM_DATE,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FEED_FIELDS,
    MONEY,
    Table,
    ddl,
)
from batchstar.sources.feed import CSV_FORMAT, write_feed
from batchstar.sources.folder import table_path

# Patient names are deliberately not shared.
SHARED_TREATMENTS = Table(
    "share",
    "treatments",
    {
        "treatment_fact_id": "bigint",
        "batch_date": "date",
        "patient_id": "bigint",
        "age": "int",
        "gender": "string",
        "hospital_name": "string",
        "disease_name": "string",
        "admission_date": "date",
        "discharge_date": "date",
        "stay_days": "int",
        "treatment_cost": MONEY,
    },
    partition_by="batch_date",
    key="treatment_fact_id",
)

_FEED_EXPORT_NAME = "patient_feed.csv"


def flatten_star(facts: DataFrame, read: TableReader) -> DataFrame:
    """Denormalise the facts by left-joining every dimension. Unmatched keys yield nulls."""
    versions_df = read(DIM_PATIENT).drop("patient_id")
    flat_df = (
        salted_join(facts, versions_df, ["patient_sk"], "left")
        .join(read(DIM_HOSPITAL), "hospital_sk", "left")
        .join(read(DIM_DISEASE), "disease_sk", "left")
    )
    dates_df = read(DIM_DATE)
    for role in ("admission_date", "discharge_date"):
        role_dates_df = dates_df.select(
            F.col("date_sk").alias(f"{role}_sk"), F.col("date_value").alias(role)
        )
        flat_df = flat_df.join(role_dates_df, f"{role}_sk", "left")
    return flat_df


def export_star(facts: DataFrame, read: TableReader, destination: str) -> None:
    """Write the denormalised star schema as `SHARED_TREATMENTS`, partitioned by batch date."""
    flat_df = flatten_star(facts, read).select(*SHARED_TREATMENTS.columns)
    rebalance_for_write(flat_df, "batch_date").write.parquet(
        table_path(destination, SHARED_TREATMENTS),
        mode="overwrite",
        partitionBy="batch_date",
    )


def export_feed(silver: DataFrame, destination: str) -> None:
    """Write cleaned records as CSV files in the feed format, partitioned by batch date."""
    rebalanced_df = rebalance_for_write(silver, "batch_date")
    write_feed(
        rebalanced_df,
        f"{destination}/{_FEED_EXPORT_NAME}",
        "batch_date",
        mode="overwrite",
    )


def read_feed_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the files written by `export_feed`, failing on any that do not match the schema.

    CSV cannot distinguish '' from null, so both are read as null. No other string is treated as null.
    """
    reader = spark.read.schema(ddl({**FEED_FIELDS, "batch_date": "date"})).options(
        **CSV_FORMAT
    )
    return reader.csv(
        f"{destination}/{_FEED_EXPORT_NAME}",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
