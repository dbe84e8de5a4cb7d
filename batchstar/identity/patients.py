"""Exact matching of duplicate patient ids created by re-registration during a stay."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.operators.components import connected_components, build_star_edges
from batchstar.operators.skew import salted_join

_WHITESPACE_CHARS = " \t\u00a0"


def find_exact_match_clusters(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Cluster ids linked by `build_exact_match_edges`, using the smallest as `master_patient_id`."""
    return connected_components(build_exact_match_edges(facts, patients)).select(
        F.col("node").alias("patient_id"),
        F.col("smallest").alias("master_patient_id"),
        F.col("size").alias("cluster_size"),
    )


def build_exact_match_edges(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Build edges between patient ids with the same name, hospital and admission date.

    Name comparison ignores spaces, tabs and ASCII case.
    """
    normalised_name = F.translate(
        "patient_name", ascii_uppercase + _WHITESPACE_CHARS, ascii_lowercase
    )
    names = patients.select("patient_sk", normalised_name.alias("name")).where(
        F.col("name") != ""
    )
    admission_cols = ["hospital_sk", "admission_date_sk"]
    admissions = facts.select("patient_id", "patient_sk", *admission_cols).distinct()
    admissions_with_names = salted_join(
        admissions, names, ["patient_sk"], drawn_from=facts
    )
    return build_star_edges(
        admissions_with_names, "patient_id", ["name", *admission_cols]
    )
