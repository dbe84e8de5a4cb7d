"""Identity resolution queries that take a Spark session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.identity.matching import find_probable_matches
from batchstar.identity.merges import (
    count_facts_per_member,
    merge_members,
    merge_patients,
)
from batchstar.identity.patients import find_exact_match_clusters
from batchstar.identity.spellings import cluster_spellings
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FACT_TREATMENT,
    PATIENT_RAW,
)
from batchstar.sources.folder import read_table, read_tables
from batchstar.sources.scratch import ScratchWarehouse


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of duplicate patient ids created by re-registration during a stay."""
    return find_exact_match_clusters(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_PATIENT)
    )


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probable duplicate patient id pairs that exact matching misses."""
    facts, patients = read_tables(spark, data_dir, FACT_TREATMENT, DIM_PATIENT)
    return find_probable_matches(
        facts, patients, known=find_exact_match_clusters(facts, patients)
    )


def hospital_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each hospital name in bronze to its canonical spelling."""
    return cluster_spellings(read_table(spark, data_dir, PATIENT_RAW), "hospital")


def disease_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each disease name in bronze to its canonical spelling."""
    return cluster_spellings(read_table(spark, data_dir, PATIENT_RAW), "disease")


def patient_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the patient merge and return each version with its original id and fact count."""
    modified_tables = [DIM_PATIENT, FACT_TREATMENT, DAILY_SUMMARY]
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=modified_tables)
    merge_patients(warehouse)
    original_versions = read_table(spark, data_dir, DIM_PATIENT)
    fact_counts = warehouse.read(FACT_TREATMENT).groupBy("patient_sk").count()
    return (
        warehouse.read(DIM_PATIENT)
        .join(
            original_versions.selectExpr("patient_sk", "patient_id AS old_patient_id"),
            "patient_sk",
        )
        .join(fact_counts, "patient_sk", "left")
        .select(
            *[
                "patient_sk",
                "patient_id",
                "old_patient_id",
                "valid_from",
                "valid_to",
                "is_current",
            ],
            F.zeroifnull("count").alias("fact_rows"),
        )
    )


def dimension_member_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the hospital and disease merge and return each member's mapping and fact counts."""
    modified_tables = [DIM_HOSPITAL, DIM_DISEASE, FACT_TREATMENT]
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=modified_tables)
    members = merge_members(warehouse)
    fact_counts = count_facts_per_member(warehouse.read(FACT_TREATMENT), "facts_after")
    return members.join(fact_counts, ["dimension", "member_sk"], "left").fillna(
        {"facts_after": 0}
    )
