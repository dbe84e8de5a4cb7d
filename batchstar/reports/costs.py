"""Treatment cost reports. A `stays` argument has one row per stay; see `stays.latest_stays`."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.functions.measures import (
    MONEY_TOTAL_TYPE,
    grouping_level,
    sum_money,
    safe_divide,
)
from batchstar.operators.numbering import number_rows
from batchstar.operators.quantiles import compute_exact_quantiles
from batchstar.operators.skew import join_aggregate, salted_join
from batchstar.reports.stays import latest_stays, with_date
from batchstar.runtime import materialise

# Age bands in years, with inclusive bounds.
AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 79), (80, 120))
# Thresholds for the unbilled ageing report, in days since discharge.
AGEING_DAYS = (30, 60, 90)


def _volume_and_cost_aggregates() -> list[Column]:
    return [
        F.count("*").alias("stays"),
        F.count_distinct("patient_id").alias("patients"),
        sum_money("treatment_cost").alias("total_cost"),
    ]


def compute_calendar_rollup(stays: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up stays, patients and cost by discharge month, quarter and year, with a grand total."""
    period_cols = ["year_num", "quarter_num", "month_num"]
    level = grouping_level(
        {0b000: "month", 0b001: "quarter", 0b011: "year", 0b111: "all"}
    )
    return (
        stays.join(dates, F.col("discharge_date_sk") == F.col("date_sk"))
        .rollup(*period_cols)
        .agg(level.alias("level"), *_volume_and_cost_aggregates())
        .select("level", *period_cols, "stays", "patients", "total_cost")
    )


def compute_hospital_disease_totals(
    stays: DataFrame, hospitals: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Compute a cube of stays, patients, cost and mean length of stay by hospital and disease name.

    Unmatched keys are grouped under a null name; `level` distinguishes these groups from subtotals.
    """
    group_cols = ["hospital_name", "disease_name"]
    level = grouping_level(
        {0b00: "both", 0b01: "hospital", 0b10: "disease", 0b11: "all"}
    )
    return (
        stays.join(hospitals, "hospital_sk", "left")
        .join(diseases, "disease_sk", "left")
        .cube(*map(F.col, group_cols))
        .agg(
            level.alias("level"),
            *_volume_and_cost_aggregates(),
            F.avg("stay_days").alias("avg_stay_days"),
        )
        .select(
            "level", *group_cols, "stays", "patients", "total_cost", "avg_stay_days"
        )
    )


def compute_cost_by_demographic(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Aggregate stays, patients and cost by age band and gender.

    Demographics come from the patient version that each stay was loaded with.
    """
    age_bands = {
        f"{low}-{high}": F.col("age").between(low, high) for low, high in AGE_BANDS
    }
    avg_cost = safe_divide(F.sum("treatment_cost"), F.count("treatment_cost"))
    demographics = patients.select("patient_sk", "age", "gender")
    return (
        salted_join(
            latest_stays(facts), demographics, ["patient_sk"], "left", drawn_from=facts
        )
        .groupBy(
            first_matching_label(age_bands, "unknown").alias("age_band"),
            F.coalesce("gender", F.lit("U")).alias("gender"),
        )
        .agg(*_volume_and_cost_aggregates(), avg_cost.alias("avg_cost"))
    )


def rank_diseases_by_cost(
    stays: DataFrame, diseases: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each hospital's `top_n` diseases by cost, with their share of its total cost."""
    hospital_window = Window.partitionBy("hospital_sk")
    position = F.row_number().over(
        hospital_window.orderBy(F.desc("total_cost"), "disease_sk")
    )
    cost_share = safe_divide(
        F.col("total_cost"), F.sum("total_cost").over(hospital_window)
    )
    return (
        stays.groupBy("hospital_sk", "disease_sk")
        .agg(sum_money("treatment_cost").alias("total_cost"))
        .withColumns({"position": position, "cost_share": cost_share})
        .where(F.col("position") <= top_n)
        .join(diseases, "disease_sk", "left")
        .select(
            "hospital_sk",
            "position",
            "disease_sk",
            "disease_name",
            "total_cost",
            "cost_share",
        )
    )


def find_cost_outliers(stays: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find billed stays whose cost exceeds Q3 + `iqr_multiplier` * IQR for their disease."""
    columns = [
        "treatment_fact_id",
        "patient_id",
        "hospital_sk",
        "disease_sk",
        "treatment_cost",
    ]
    billed_stays = materialise(
        stays.where(F.col("treatment_cost") > 0).select(*columns)
    )
    quartiles = compute_exact_quantiles(
        billed_stays,
        ["disease_sk"],
        "treatment_cost",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(
        "disease_sk", upper_fence.cast(MONEY_TOTAL_TYPE).alias("upper_fence")
    )
    return (
        join_aggregate(billed_stays, fences, ["disease_sk"])
        .where(F.col("treatment_cost") > F.col("upper_fence"))
        .select(*columns, "upper_fence")
    )


def compute_cost_deciles(stays: DataFrame) -> DataFrame:
    """Group patients into deciles by descending cost, with the cumulative share of total cost."""
    costs = stays.groupBy("patient_id").agg(sum_money("treatment_cost").alias("cost"))
    ranked, patient_count = number_rows(
        costs, [F.desc("cost"), "patient_id"], "position", after=-1
    )
    decile = (
        F.call_function("div", F.col("position") * 10, F.lit(max(patient_count, 1))) + 1
    )
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("patients"),
        sum_money("cost").alias("total_cost"),
        F.min("cost").alias("min_patient_cost"),
    )
    cum_window = Window.orderBy("decile")
    full_window = cum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("total_cost").over(cum_window), F.sum("total_cost").over(full_window)
    )
    return deciles.withColumn("cumulative_share", share)


def compute_unbilled_ageing(
    stays: DataFrame, dates: DataFrame, today: Column
) -> DataFrame:
    """Count stays whose latest record has a null cost, by hospital and days since discharge.

    Cost totals ignore nulls, so these stays represent revenue that no other metric captures.
    """
    is_unbilled = F.isnull("treatment_cost")
    age_days = F.date_diff(today, "discharge_date")
    overdue = [
        F.count_if(is_unbilled & (age_days > n)).alias(f"over_{n}_days")
        for n in AGEING_DAYS
    ]
    return (
        with_date(stays, dates, "discharge_date")
        .groupBy("hospital_sk")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(is_unbilled).alias("unbilled"),
            *overdue,
        )
        .where(F.col("unbilled") > 0)
    )
