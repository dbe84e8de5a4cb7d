"""Data quality checks on silver rows before they are loaded into the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.functions.labels import all_matching_labels
from batchstar.functions.measures import sum_money
from batchstar.plans.dimensions import DIMENSIONS
from batchstar.plans.facts import TableReader
from batchstar.reports.population import PLAUSIBLE_AGES


def find_implausible_values(silver: DataFrame, max_stay_days: int = 180) -> DataFrame:
    """Return one row per silver row and `issue`. The type checks in cleaning do not catch these."""
    issues = all_matching_labels(
        {
            "impossible_age": ~F.col("age").between(*PLAUSIBLE_AGES),
            "negative_stay": F.col("stay_days") < 0,
            "overlong_stay": F.col("stay_days") > max_stay_days,
            "future_discharge": F.col("discharge_date") > F.col("batch_date"),
            "cost_not_positive": F.col("treatment_cost") <= 0,
        }
    )
    return silver.select("patient_id", "batch_date", F.explode(issues).alias("issue"))


def find_unresolved_members(silver: DataFrame, reader: TableReader) -> DataFrame:
    """Find names and dates missing from the stored dimensions, with affected row counts and cost.

    The fact load silently drops these rows. Merging the dimensions first resolves all non-null
    values.
    """
    unmatched_dfs = [
        silver.groupBy(source)
        .agg(
            F.count("*").alias("silver_rows"),
            sum_money("treatment_cost").alias("total_cost"),
            F.min("batch_date").alias("first_batch_date"),
        )
        .join(reader(dimension.table), F.col(source) == F.col(dimension.member), "anti")
        .select(
            F.lit(source).alias("field_name"),
            F.col(source).cast("string").alias("value"),
            "*",
        )
        .drop(source)
        for dimension in DIMENSIONS
        for source in dimension.sources
    ]
    return reduce(DataFrame.unionByName, unmatched_dfs)
