"""Deduplicate snapshot facts into hospital stays.

Every batch repeats the recent stays, so the fact table has one row per stay for each batch that
included it. Analyses that count stays rather than snapshot rows should use this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.dedup import first_per_key
from batchstar.operators.skew import with_lag_lead
from batchstar.schemas import MONEY, Table
from batchstar.sources.warehouse import Warehouse

STAY_KEY = ("patient_id", "hospital_sk", "admission_date_sk")
LISTING_ORDER = ("batch_date", "treatment_fact_id")

STAYS = Table(
    "mart",
    "stays",
    {
        **dict.fromkeys(STAY_KEY, "bigint"),
        "first_batch_date": "date",
        "last_batch_date": "date",
        "fact_rows": "bigint",
        "disease_sk": "bigint",
        "stay_days": "int",
        "treatment_cost": MONEY,
        "first_cost": MONEY,
        "cost_revisions": "bigint",
    },
)


def latest_stays(facts: DataFrame) -> DataFrame:
    """Return the latest fact row for each stay."""
    return first_per_key(facts, STAY_KEY, [F.desc(name) for name in LISTING_ORDER])


def with_date(df: DataFrame, dates: DataFrame, role: str) -> DataFrame:
    """Look up the date for `<role>_sk` and add it as column `role`, dropping unmatched rows."""
    date_lookup = dates.select(
        F.col("date_sk").alias(f"{role}_sk"), F.col("date_value").alias(role)
    )
    return df.join(date_lookup, f"{role}_sk")


def dated_stays(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the stays with a known `admission_date` on or before a known `discharge_date`."""
    with_admission_date = with_date(latest_stays(facts), dates, "admission_date")
    stays = with_date(with_admission_date, dates, "discharge_date")
    return stays.where(F.col("admission_date") <= F.col("discharge_date"))


def daily_admissions(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count distinct stays per hospital and `admission_date` as `admissions`."""
    counts = facts.groupBy("hospital_sk", "admission_date_sk").agg(
        F.count_distinct("patient_id").alias("admissions")
    )
    return (
        with_date(counts, dates, "admission_date")
        .groupBy("hospital_sk", "admission_date")
        .agg(F.sum("admissions").alias("admissions"))
    )


def consolidate_stays(facts: DataFrame) -> DataFrame:
    """Return one row per stay with its latest values, batch date range and cost revisions."""
    cost = F.col("treatment_cost")
    # Sort unbilled rows last so that the lag of a billed row is the previous billed cost.
    lagged_df = with_lag_lead(
        facts,
        STAY_KEY,
        [cost.isNull(), *LISTING_ORDER],
        previous={"previous_cost": cost},
    )
    latest = F.max(F.struct(*LISTING_ORDER, "disease_sk", "stay_days", cost))
    first_billed = F.min(F.when(cost.isNotNull(), F.struct(*LISTING_ORDER, cost)))
    return lagged_df.groupBy(*STAY_KEY).agg(
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
        F.count("*").alias("fact_rows"),
        *[
            latest[name].alias(name)
            for name in ("disease_sk", "stay_days", "treatment_cost")
        ],
        first_billed["treatment_cost"].alias("first_cost"),
        F.count_if(cost != F.col("previous_cost")).alias("cost_revisions"),
    )


def publish_stays(warehouse: Warehouse, facts: DataFrame) -> int:
    """Overwrite the `STAYS` table and return the number of stays written."""
    warehouse.ensure(STAYS)
    return warehouse.overwrite(STAYS, consolidate_stays(facts))
