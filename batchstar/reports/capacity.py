"""Hospital occupancy and length-of-stay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.measures import safe_divide
from batchstar.operators.intervals import compute_daily_totals, max_previous_end

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def compute_weekday_matrix(stays: DataFrame, dates: DataFrame) -> DataFrame:
    """Cross-tabulate dated stays by admission weekday (rows) and discharge weekday (columns)."""
    for role in ("admission", "discharge"):
        weekdays = dates.select(
            F.col("date_sk").alias(f"{role}_date_sk"),
            F.col("day_of_week").alias(f"{role}_weekday"),
        )
        stays = stays.join(weekdays, f"{role}_date_sk")
    discharge_counts = [
        F.count_if(F.col("discharge_weekday") == day_number).alias(day_name)
        for day_number, day_name in enumerate(WEEKDAYS, start=1)
    ]
    return stays.groupBy("admission_weekday").agg(
        F.count("*").alias("stays"),
        *discharge_counts,
        F.avg("stay_days").alias("avg_stay_days"),
    )


def compute_admission_trend(admissions: DataFrame) -> DataFrame:
    """Add rolling 7-day and year-to-date totals to the output of `stays.daily_admissions`."""
    by_day = Window.partitionBy("hospital_sk").orderBy(F.unix_date("admission_date"))
    by_year = Window.partitionBy("hospital_sk", F.year("admission_date")).orderBy(
        "admission_date"
    )
    total = F.sum("admissions")
    return admissions.withColumns(
        {
            "last_7_days": total.over(by_day.rangeBetween(-6, 0)),
            "previous_7_days": F.coalesce(
                total.over(by_day.rangeBetween(-13, -7)), F.lit(0)
            ),
            "year_to_date": total.over(by_year),
        }
    )


def compute_bed_census(stays: DataFrame) -> DataFrame:
    """Count distinct patients per hospital and night from dated stays.

    Each stay is first trimmed to remove overlap with the patient's earlier stays at that hospital.
    The stay count then equals the patient count, without exploding stays into one row per day.
    A patient has one stay per hospital and admission date, so the number of dates bounds the size
    of each window partition.
    """
    prev_end = max_previous_end(
        ["patient_id", "hospital_sk"], "admission_date", "discharge_date"
    )
    disjoint = stays.withColumn("first_night", F.greatest("admission_date", prev_end))
    census = compute_daily_totals(
        disjoint, ["hospital_sk"], F.col("first_night"), F.col("discharge_date")
    )
    return census.withColumnsRenamed({"day": "census_date", "open_spans": "patients"})


def compute_stay_percentiles(stays: DataFrame) -> DataFrame:
    """Compute exact median, p90 and p99 length of stay per hospital, ignoring negative lengths.

    The percentiles are taken from a histogram, which has one row per length rather than per stay.
    """
    histogram = (
        stays.where(F.col("stay_days") >= 0).groupBy("hospital_sk", "stay_days").count()
    )
    percentiles = F.percentile("stay_days", [0.5, 0.9, 0.99], F.col("count"))
    return histogram.groupBy("hospital_sk").agg(
        F.sum("count").alias("stays"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        percentiles[2].alias("p99_days"),
        F.max("stay_days").alias("max_days"),
    )


def compute_case_mix_ratio(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute each hospital's ratio of observed to expected bed days.

    Expected bed days are based on the mean length of stay per disease across all hospitals.
    """
    case_mix = (
        stays.where(F.col("stay_days") >= 0)
        .groupBy("hospital_sk", "disease_sk")
        .agg(F.count("*").alias("cases"), F.sum("stay_days").alias("days"))
    )
    disease_window = Window.partitionBy("disease_sk")
    avg_stay_days = F.sum("days").over(disease_window) / F.sum("cases").over(
        disease_window
    )
    return (
        case_mix.withColumn("expected", F.col("cases") * avg_stay_days)
        .groupBy("hospital_sk")
        .agg(
            F.sum("cases").alias("stays"),
            F.sum("days").alias("observed_days"),
            F.sum("expected").alias("expected_days"),
        )
        .join(hospitals, "hospital_sk", "left")
        .select(
            "hospital_sk", "hospital_name", "stays", "observed_days", "expected_days"
        )
        .withColumn(
            "stay_ratio", safe_divide(F.col("observed_days"), F.col("expected_days"))
        )
    )


def summarise_open_stays(bronze: DataFrame, long_after_days: int = 21) -> DataFrame:
    """Summarise admissions with no discharge recorded in the same batch, per batch and hospital.

    Silver requires a discharge date, so patients still in hospital are absent from the star schema.
    """
    days_open = F.date_diff("batch_date", "admission_date")
    return (
        bronze.where(
            F.isnotnull("patient_id") & F.isnotnull("hospital") & (days_open >= 0)
        )
        .groupBy(
            "batch_date",
            F.trim("hospital").alias("hospital"),
            "patient_id",
            "admission_date",
        )
        .agg(F.count("discharge_date").alias("discharges"))
        .where(F.col("discharges") == 0)
        .groupBy("batch_date", "hospital")
        .agg(
            F.count("*").alias("open_stays"),
            F.count_if(days_open > long_after_days).alias("long_stays"),
            F.avg(days_open).alias("avg_days_so_far"),
        )
    )
