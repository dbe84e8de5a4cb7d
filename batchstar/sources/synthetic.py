"""Generate a synthetic patient feed of any size for demos and load tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Values that synthetic records are sampled from.
DISEASES = ("Diabetes", "Asthma", "Cancer", "Hypertension", "Heart Disease")
HOSPITALS = (
    "Central Hospital",
    "Hillside Hospital",
    "Lakeview Hospital",
    "Riverside Hospital",
)
GENDERS = ("M", "F")
GIVEN_NAMES = (
    "Alex",
    "Bina",
    "Chen",
    "Dara",
    "Emre",
    "Femi",
    "Gita",
    "Hari",
    "Iris",
    "Jun",
)
FAMILY_NAMES = (
    "Adler",
    "Basnet",
    "Costa",
    "Diaz",
    "Eze",
    "Fox",
    "Gurung",
    "Haas",
    "Ito",
    "Joshi",
)
AGE_RANGE = (20, 80)
COST_RANGE = (200, 5000)


def synthetic_feed(
    spark: SparkSession, today: date, num_records: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate one completed stay for each patient ID from 1 to `num_records`.

    Stays fall within the year ending on `today`. Values are derived from hashes of the ID and
    seed, so they are deterministic regardless of partitioning or retries.
    """

    def random_int(field: str, low: int, high: int | Column) -> Column:
        hash_value = F.xxhash64("id", F.lit(seed), F.lit(field))
        return (low + F.pmod(hash_value, F.lit(high) - low + 1)).cast("int")

    def random_choice(field: str, values: tuple[str, ...]) -> Column:
        return F.element_at(F.lit(list(values)), random_int(field, 1, len(values)))

    days_ago = random_int("admission", 0, 365)
    admission_date = F.date_sub(F.lit(today), days_ago)
    name = F.concat_ws(
        " ", random_choice("given", GIVEN_NAMES), random_choice("family", FAMILY_NAMES)
    )
    return spark.range(1, num_records + 1).select(
        F.col("id").alias("patient_id"),
        name.alias("patient_name"),
        random_int("age", *AGE_RANGE).alias("age"),
        random_choice("gender", GENDERS).alias("gender"),
        random_choice("hospital", HOSPITALS).alias("hospital"),
        random_choice("disease", DISEASES).alias("disease"),
        admission_date.alias("admission_date"),
        F.date_add(admission_date, random_int("discharge", 0, days_ago)).alias(
            "discharge_date"
        ),
        random_int("cost", *COST_RANGE).alias("treatment_cost"),
    )
