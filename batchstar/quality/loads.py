"""Volume and timeliness checks for batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.operators.dedup import first_per_key
from batchstar.reports.stays import LISTING_ORDER, STAY_KEY, with_date


def detect_volume_anomalies(
    facts: DataFrame, lookback: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each batch's row count with the median of prior batches and flag out-of-order loads.

    The windows are unpartitioned, but process only one row per batch.
    """
    batches = facts.groupBy("batch_date").agg(
        F.count("*").alias("fact_rows"), F.min("inserted_at").alias("loaded_at")
    )
    window = Window.orderBy("batch_date")
    row_count = F.col("fact_rows")
    baseline = F.percentile(row_count, 0.5).over(window.rowsBetween(-lookback, -1))
    anomaly_rules = {
        "low": row_count * factor < baseline,
        "high": row_count > baseline * factor,
    }
    earliest_load_since = F.min("loaded_at").over(Window.orderBy(F.desc("batch_date")))
    return batches.select(
        "batch_date",
        "fact_rows",
        F.date_diff("batch_date", F.lag("batch_date").over(window)).alias(
            "days_since_previous"
        ),
        baseline.alias("baseline_rows"),
        first_matching_label(anomaly_rules, "normal").alias("status"),
        (earliest_load_since < F.col("loaded_at")).alias("loaded_late"),
    )


def compute_reporting_delays(
    facts: DataFrame, dates: DataFrame, late_after_days: int = 14
) -> DataFrame:
    """Summarise the days from discharge to a stay's first appearance in a batch, per hospital."""
    earliest_records = first_per_key(facts, STAY_KEY, LISTING_ORDER)
    delay_days = F.date_diff("batch_date", "discharge_date")
    return (
        with_date(earliest_records, dates, "discharge_date")
        .groupBy("hospital_sk")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(delay_days > late_after_days).alias("late_stays"),
            F.avg(delay_days).alias("avg_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
