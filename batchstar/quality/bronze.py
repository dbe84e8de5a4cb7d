"""Bronze data quality checks and bronze-to-fact row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.plans.bronze import feed_record_hash
from batchstar.plans.silver import has_both_dates, deduplicate_bronze


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count each bronze batch's rows by outcome: dropped (by reason) or passed downstream."""
    bronze_counts_df = (
        bronze.where(F.isnotnull("batch_date"))
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.isnull("patient_id")).alias("no_id_rows"),
        )
    )
    in_silver = has_both_dates()
    is_fact = in_silver & F.isnotnull("hospital") & F.isnotnull("disease")
    is_negative_stay = F.col("discharge_date") < F.col("admission_date")
    deduplicated_counts_df = (
        deduplicate_bronze(bronze)
        .groupBy("batch_date")
        .agg(
            F.count_if(~in_silver).alias("no_date_rows"),
            F.count_if(in_silver).alias("silver_rows"),
            F.count_if(is_fact).alias("fact_rows"),
            F.count_if(is_negative_stay).alias("negative_stay_rows"),
        )
    )
    accounted_count = F.col("no_id_rows") + F.col("no_date_rows") + F.col("silver_rows")
    superseded_count = (F.col("bronze_rows") - accounted_count).alias("superseded_rows")
    return (
        bronze_counts_df.join(deduplicated_counts_df, "batch_date", "left")
        .fillna(0)
        .select(
            *bronze_counts_df.columns,
            superseded_count,
            *deduplicated_counts_df.drop("batch_date").columns,
        )
    )


def find_collapsed_visits(bronze: DataFrame) -> DataFrame:
    """Return the patients with multiple visits in one batch, which silver deduplicates to one."""
    return (
        bronze.dropna(subset=["patient_id", "batch_date", "admission_date"])
        .groupBy("batch_date", "patient_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct(F.struct("admission_date", F.trim("hospital"))).alias(
                "visits"
            ),
            F.count_distinct(F.trim("patient_name")).alias("distinct_names"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
        .where(F.col("visits") > 1)
    )


def find_hash_failures(bronze: DataFrame) -> DataFrame:
    """Return the rows that have no record hash or were modified after it was computed."""
    status = F.when(F.isnull("record_hash"), "missing").otherwise("mismatch")
    return (
        bronze.withColumn("expected_hash", feed_record_hash())
        .where(~F.col("record_hash").eqNullSafe(F.col("expected_hash")))
        .select(
            "patient_id",
            "batch_date",
            "record_hash",
            "expected_hash",
            status.alias("status"),
        )
    )
