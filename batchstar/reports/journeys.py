"""Patient journey reports: readmissions, episodes of care, transfers and disease co-occurrence.

Unless noted, functions take the output of `stays.dated_stays`. A placeholder patient ID can
cause heavy skew, so per-patient windows either run on daily aggregates or are split for hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.measures import sum_money
from batchstar.operators.intervals import max_previous_end
from batchstar.operators.pagerank import pagerank
from batchstar.operators.skew import salted_join, with_lag_lead
from batchstar.runtime import materialise


class DayWindow(NamedTuple):
    """An inclusive range of day offsets, `first` to `last`, relative to a stay's `anchor` date."""

    anchor: str
    first: int
    last: int


# Maximum days between a discharge and the next admission for them to count as continuous care.
TRANSFER_DAYS = 1
READMISSION_WINDOW = DayWindow("discharge_date", TRANSFER_DAYS + 1, 30)


def with_admission_counts(
    stays: DataFrame, day_windows: Mapping[str, DayWindow]
) -> DataFrame:
    """Add one column per named day window, counting the patient's admissions within it.

    If a patient has too many stays on one day for a single task, the join key is salted.
    """
    stays = materialise(stays)
    anchors = ("admission_date", "discharge_date")
    daily = (
        stays.select("patient_id", F.posexplode(F.array(*anchors)).alias("role", "day"))
        .groupBy("patient_id", "day")
        .agg(F.count_if(F.col("role") == 0).alias("admitted"))
    )
    window = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    joined = stays
    for anchor in anchors:
        count_cols = {
            name: F.coalesce(
                F.sum("admitted").over(window.rangeBetween(first, last)), F.lit(0)
            )
            for name, (window_anchor, first, last) in day_windows.items()
            if window_anchor == anchor
        }
        if count_cols:
            counts = (
                daily.withColumns(count_cols)
                .withColumnRenamed("day", anchor)
                .drop("admitted")
            )
            joined = salted_join(
                joined, counts, ["patient_id", anchor], drawn_from=stays
            )
    return joined


def compute_monthly_readmissions(stays: DataFrame) -> DataFrame:
    """Compute the share of stays followed by a readmission, per hospital and discharge month."""
    stays = stays.select(
        "patient_id", "hospital_sk", "admission_date", "discharge_date"
    )
    return (
        with_admission_counts(stays, {"returns": READMISSION_WINDOW})
        .groupBy(
            "hospital_sk", F.trunc("discharge_date", "month").alias("discharge_month")
        )
        .agg(
            F.count("*").alias("stays"),
            F.count_if(F.col("returns") > 0).alias("readmitted"),
        )
        .withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))
    )


def build_episodes(stays: DataFrame) -> DataFrame:
    """Merge each patient's overlapping and back-to-back stays, across hospitals, into episodes.

    Stays with the same admission date always share an episode, so they are pre-aggregated. Only
    hospital keys are collected into arrays, whose size is bounded by the hospital dimension.
    """
    daily = stays.groupBy("patient_id", "admission_date").agg(
        F.max("discharge_date").alias("end"),
        F.count("*").alias("stays"),
        F.collect_set("hospital_sk").alias("hospitals"),
        F.sum("treatment_cost").alias("cost"),
    )
    prev_end = max_previous_end(["patient_id"], "admission_date", "end")
    same_episode = F.date_diff("admission_date", prev_end) <= TRANSFER_DAYS
    window = Window.partitionBy("patient_id").orderBy("admission_date", "end")
    distinct_hospitals = F.array_distinct(F.flatten(F.collect_list("hospitals")))
    return (
        daily.withColumn(
            "opened_on", F.when(~same_episode.eqNullSafe(True), F.col("admission_date"))
        )
        .withColumn("episode_start", F.max("opened_on").over(window))
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            F.sum("stays").alias("stays"),
            F.size(distinct_hospitals).cast("bigint").alias("hospitals"),
            sum_money("cost").alias("total_cost"),
        )
    )


def compute_transfer_flows(stays: DataFrame) -> DataFrame:
    """Aggregate direct patient transfers by source and destination hospital."""
    order_by = ["admission_date", "discharge_date", "hospital_sk"]
    visits = materialise(stays.select("patient_id", *order_by, "treatment_cost"))
    next_stay = F.struct("hospital_sk", "admission_date", "treatment_cost")
    return (
        with_lag_lead(visits, ["patient_id"], order_by, following={"onward": next_stay})
        .where(F.col("onward.hospital_sk") != F.col("hospital_sk"))
        .where(F.date_diff("onward.admission_date", "discharge_date") <= TRANSFER_DAYS)
        .groupBy(
            F.col("hospital_sk").alias("from_hospital_sk"),
            F.col("onward.hospital_sk").alias("to_hospital_sk"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("patient_id").alias("patients"),
            sum_money("onward.treatment_cost").alias("onward_cost"),
        )
    )


def compute_transfer_centrality(stays: DataFrame) -> DataFrame:
    """Compute each hospital's PageRank in the transfer graph and its inbound transfer count."""
    flows = compute_transfer_flows(stays).select(
        "from_hospital_sk", "to_hospital_sk", "transfers"
    )
    edges = materialise(flows.toDF("source", "target", "weight"))
    inbound = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    return (
        pagerank(edges)
        .join(inbound, "node", "left")
        .select(
            F.col("node").alias("hospital_sk"),
            F.coalesce("received", F.lit(0)).alias("transfers_in"),
            "score",
        )
    )


def compute_disease_cooccurrence(facts: DataFrame) -> DataFrame:
    """Compute patient counts and lift for each pair of co-occurring diseases in the fact table.

    Patients are pre-aggregated by disease set. Set size is bounded by the disease dimension rather
    than by a patient's row count, and every generated pair appears in the result.
    """
    disease_sets = materialise(
        facts.groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("disease_sk")).alias("diseases"))
        .groupBy("diseases")
        .agg(F.count("*").alias("patients"))
    )
    remaining_diseases = F.slice("diseases", F.col("index") + 2, F.size("diseases"))
    pair_counts = (
        disease_sets.select(
            "*", F.posexplode("diseases").alias("index", "disease_sk_a")
        )
        .select(
            "disease_sk_a",
            F.explode(remaining_diseases).alias("disease_sk_b"),
            "patients",
        )
        .groupBy("disease_sk_a", "disease_sk_b")
        .agg(F.sum("patients").alias("patients_both"))
    )
    disease_counts = (
        disease_sets.select(F.explode("diseases").alias("disease_sk"), "patients")
        .groupBy("disease_sk")
        .agg(F.sum("patients"))
    )
    total_patients = disease_sets.agg(F.sum("patients").cast("double")).scalar()
    lift = (
        F.col("patients_both")
        * total_patients
        / F.col("patients_a")
        / F.col("patients_b")
    )
    return (
        pair_counts.join(
            disease_counts.toDF("disease_sk_a", "patients_a"), "disease_sk_a"
        )
        .join(disease_counts.toDF("disease_sk_b", "patients_b"), "disease_sk_b")
        .select(
            "disease_sk_a", "disease_sk_b", "patients_both", "patients_a", "patients_b"
        )
        .withColumn("lift", lift)
    )
