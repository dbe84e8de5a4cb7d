"""Export of pseudonymised, k-anonymous hospital stays for external consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from batchstar.operators.batches import rebalance_for_write
from batchstar.operators.skew import join_aggregate, salted_join
from batchstar.plans.silver import UNKNOWN_GENDER
from batchstar.reports.population import PLAUSIBLE_AGES
from batchstar.reports.stays import latest_stays
from batchstar.runtime import materialise_counted
from batchstar.schemas import MONEY, Table
from batchstar.sources.folder import table_path

RELEASED_STAYS = Table(
    "share",
    "released_stays",
    {
        "patient_token": "string",
        "hospital_sk": "bigint",
        "age_decade": "int",
        "gender": "string",
        "disease_sk": "bigint",
        "stay_days": "int",
        "treatment_cost": MONEY,
    },
)

_MAX_AGE_DECADE = 90


def export_anonymised_stays(
    facts: DataFrame,
    patients: DataFrame,
    destination: str,
    secret: str,
    min_patients: int = 5,
) -> dict[str, int]:
    """Write `RELEASED_STAYS` to a subdirectory of `destination`, overwriting any previous release.

    If fewer than `min_patients` share a hospital, age decade and gender, the hospital is suppressed.
    Those stays are regrouped by age decade and gender, and withheld if the group is still too small.
    A token is a hash of the secret and the patient ID, so it is stable across releases with the same
    secret. Rows are sorted by token so that their order does not leak IDs. Returns the number of
    stays per outcome.
    """
    if not secret:
        raise ValueError("without a secret, anyone could work out the patient ids")
    age = F.when(
        F.col("age").between(*PLAUSIBLE_AGES), F.least("age", F.lit(_MAX_AGE_DECADE))
    )
    versions_df = patients.select(
        "patient_sk", (age - age % 10).alias("age_decade"), "gender"
    )
    stays_df, total_count = materialise_counted(
        salted_join(
            latest_stays(facts), versions_df, ["patient_sk"], "left", drawn_from=facts
        )
        .fillna({"gender": UNKNOWN_GENDER})
        .select("patient_id", *list(RELEASED_STAYS.columns)[1:])
    )

    flagged_df = _with_k_anonymity_flag(
        stays_df, ["hospital_sk", "age_decade", "gender"], min_patients
    )
    no_hospital_df = flagged_df.where("NOT in_crowd").drop("in_crowd", "hospital_sk")
    no_hospital_df = _with_k_anonymity_flag(
        no_hospital_df, ["age_decade", "gender"], min_patients
    )
    token = F.sha2(
        F.concat(F.lit(f"{secret}|"), F.col("patient_id").cast("string")), 256
    )
    released_df = (
        flagged_df.unionByName(no_hospital_df, allowMissingColumns=True)
        .where("in_crowd")
        .withColumn("patient_token", token)
        .select(*RELEASED_STAYS.columns)
    )
    observation = Observation()
    no_hospital_count = F.count_if(F.isnull("hospital_sk"))
    sorted_df = rebalance_for_write(released_df, "patient_token").sortWithinPartitions(
        *released_df.columns
    )
    observed_df = sorted_df.observe(
        observation,
        F.count("*").alias("released"),
        no_hospital_count.alias("no_hospital"),
    )
    observed_df.write.parquet(table_path(destination, RELEASED_STAYS), mode="overwrite")
    return observation.get | {"withheld": total_count - observation.get["released"]}


def _with_k_anonymity_flag(
    stays_df: DataFrame, quasi_identifiers: Sequence[str], min_patients: int
) -> DataFrame:
    """Add `in_crowd`, true if at least `min_patients` share the row's quasi-identifiers (null-safe)."""
    stays_df = stays_df.withColumn("looks", F.struct(*quasi_identifiers))
    is_k_anonymous = (F.count_distinct("patient_id") >= min_patients).alias("in_crowd")
    return join_aggregate(
        stays_df, stays_df.groupBy("looks").agg(is_k_anonymous), ["looks"]
    ).drop("looks")
