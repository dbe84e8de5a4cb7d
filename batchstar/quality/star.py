"""Integrity checks for the gold star schema: keys, patient history and the stored summary."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.functions.labels import all_matching_labels, first_matching_label
from batchstar.functions.measures import MONEY_TOTAL_TYPE, sum_money, sum_if
from batchstar.operators.scd2 import OPEN_END_DATE, Scd2Spec
from batchstar.operators.skew import join_aggregate, with_lag_lead
from batchstar.plans.facts import FOREIGN_KEYS, TableReader
from batchstar.schemas import DIM_PATIENT, Table


def count_primary_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count null and duplicate primary keys, returning one row per table."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        is_duplicate = F.isnotnull(table.key) & (F.col("count") > 1)
        return (
            df.groupBy(table.key)
            .count()
            .agg(
                F.lit(table.name).alias("table_name"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
                sum_if(F.isnull(table.key), "count").alias("null_key_rows"),
                F.count_if(is_duplicate).alias("repeated_keys"),
                sum_if(is_duplicate, "count").alias("repeated_key_rows"),
            )
        )

    results = reduce(
        DataFrame.unionByName, [check_table(*entry) for entry in tables.items()]
    )
    return results.withColumn(
        "passed", F.col("null_key_rows") + F.col("repeated_keys") == 0
    )


def find_orphan_keys(facts: DataFrame, reader: TableReader) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row.

    The patient dimension is too large to broadcast, so only the distinct keys in use are joined
    to it. Typically few are missing, in which case the fact table itself is never shuffled.
    """
    unmatched_patients = (
        facts.select("patient_sk")
        .distinct()
        .join(
            reader(DIM_PATIENT).withColumn("known", F.lit(True)), "patient_sk", "left"
        )
        .where(F.isnull("known"))
        .select("patient_sk", F.lit(True).alias("unknown_patient"))
    )
    joined = join_aggregate(facts, unmatched_patients, ["patient_sk"], "left")
    orphan_conditions = {"patient_sk": F.col("unknown_patient")}
    for column, table in FOREIGN_KEYS.items():
        if column not in orphan_conditions:
            dimension_keys = reader(table).select(
                F.col(table.key).alias(f"known_{column}")
            )
            joined = joined.join(
                dimension_keys, F.col(column) == F.col(f"known_{column}"), "left"
            )
            orphan_conditions[column] = F.isnull(f"known_{column}")

    orphans = [
        F.when(
            cond,
            F.struct(
                F.lit(column).alias("key_column"), F.col(column).alias("key_value")
            ),
        )
        for column, cond in orphan_conditions.items()
    ]
    exploded = joined.select(
        "treatment_fact_id", F.inline(F.array(*orphans)), "batch_date"
    )
    return exploded.where(F.isnotnull("key_column"))


def find_history_issues(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one row per SCD2 version and `issue`: bad intervals or flags, redundant versions."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_current = F.col("is_current")
    duplicate_current = (
        dimension.where(is_current)
        .groupBy(spec.entity)
        .agg(
            F.max(spec.key).alias("top_current_key"),
            F.count("*").alias("current_versions"),
        )
        .where(F.col("current_versions") > 1)
    )
    versions = with_lag_lead(
        dimension,
        [spec.entity],
        ["valid_from", spec.key],
        previous={"previous_state": spec.state},
        following={"next_start": start},
    )
    issues = all_matching_labels(
        {
            "inverted": end < start,
            "zero_length": end == start,
            "gap": F.col("next_start") > end,
            "overlap": F.col("next_start") < end,
            "flag_mismatch": is_current != (end == OPEN_END_DATE),
            "extra_current": is_current & (F.col(spec.key) < F.col("top_current_key")),
            "no_change": spec.state == F.col("previous_state"),
        }
    )
    return join_aggregate(versions, duplicate_current, [spec.entity], "left").select(
        spec.key, F.explode(issues).alias("issue"), spec.entity
    )


def reconcile_summary(facts: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare the stored summary's row count and cost with the fact table for each date."""
    fact_totals = facts.groupBy(F.col("batch_date").alias("report_date")).agg(
        F.count("*").alias("fact_rows"), sum_money("treatment_cost").alias("fact_cost")
    )
    row_count_diff = F.col("total_rows_processed") - F.col("fact_rows")
    cost_diff = (F.col("total_treatment_cost") - F.col("fact_cost")).cast(
        MONEY_TOTAL_TYPE
    )
    status = first_matching_label(
        {
            "not_reported": F.isnull("reported"),
            "ok": (row_count_diff == 0) & (cost_diff == 0),
            "no_facts": F.col("fact_rows") == 0,
        },
        "differs",
    )
    return (
        fact_totals.join(
            summary.withColumn("reported", F.lit(True)), "report_date", "full"
        )
        .fillna(0, ["fact_rows", "fact_cost"])
        .select(
            *fact_totals.columns,
            row_count_diff.alias("rows_gap"),
            cost_diff.alias("cost_gap"),
            status.alias("status"),
        )
    )
