"""Merge duplicate patient ids and dimension members across the star schema.

Each job records its merge mapping before applying it, and can be retried after failing at any point.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.identity.patients import build_exact_match_edges
from batchstar.identity.spellings import build_one_edit_edges
from batchstar.operators.batches import collect_distinct_dates
from batchstar.operators.components import connected_components
from batchstar.operators.dedup import flag_first_per_key
from batchstar.operators.numbering import number_rows
from batchstar.operators.scd2 import OPEN_END_DATE
from batchstar.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    with_lag_lead,
)
from batchstar.plans.dimensions import DISEASES, HOSPITALS, Dimension
from batchstar.plans.facts import read_full_facts
from batchstar.plans.summary import upsert_summary
from batchstar.runtime import (
    CountedDataFrame,
    run_concurrently,
    materialise_counted,
    materialise_with_metrics,
)
from batchstar.schemas import (
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FACT_TREATMENT,
    Table,
)
from batchstar.sources.warehouse import Warehouse

PATIENT_ID_MAP = Table(
    "gold", "patient_id_map", {"retired_id": "bigint", "kept_id": "bigint"}
)

MEMBER_MAP = Table(
    "gold",
    "member_map",
    {
        "dimension": "string",
        "member_sk": "bigint",
        "member_name": "string",
        "kept_sk": "bigint",
    },
)

NAME_DIMENSIONS = {"hospital": HOSPITALS, "disease": DISEASES}


def merge_patients(warehouse: Warehouse) -> int:
    """Remap each person's facts and versions to their smallest id; return the total retired id count.

    Merged facts are deduplicated per admission and batch, keeping the highest fact key. All versions
    are retained in a single timeline. Previously retired ids are merged again if later loads used them.
    """
    warehouse.ensure(DIM_PATIENT, FACT_TREATMENT, PATIENT_ID_MAP)
    edges = build_exact_match_edges(
        warehouse.read(FACT_TREATMENT), warehouse.read(DIM_PATIENT)
    )
    id_map = connected_components(edges.union(warehouse.read(PATIENT_ID_MAP)))
    id_map = materialise_counted(
        id_map.select("node", "smallest").toDF("patient_id", "_kept_id")
    )
    retired_ids = id_map.rows.toDF(*PATIENT_ID_MAP.columns).where(
        "retired_id <> kept_id"
    )
    retired_count = warehouse.rewrite(PATIENT_ID_MAP, retired_ids)
    if retired_count:
        run_concurrently(
            warehouse.spark,
            partial(_merge_facts, warehouse, id_map),
            partial(_merge_versions, warehouse, id_map),
        )
    return retired_count


def _merge_facts(warehouse: Warehouse, people: CountedDataFrame) -> None:
    """Remap and deduplicate the facts of merged patients.

    The summary is upserted first because a retry finds no affected dates once the facts are merged.
    """
    key = FACT_TREATMENT.key
    admission_cols = ["batch_date", "hospital_sk", "admission_date_sk"]
    facts = warehouse.read(FACT_TREATMENT).select(key, "patient_id", *admission_cols)
    matched_facts = broadcast_or_salted_join(facts, *people, ["patient_id"])
    changes, metrics = materialise_with_metrics(
        flag_first_per_key(
            matched_facts, ["_kept_id", *admission_cols], [F.desc(key)], "_stays"
        ).where("patient_id <> _kept_id OR NOT _stays"),
        size=F.count("*"),
        dates=F.collect_set("batch_date"),
    )
    changes = broadcast_if_small(
        changes.select(key, "_kept_id", "_stays"), metrics["size"]
    )
    merged_facts = (
        read_full_facts(warehouse, metrics["dates"])
        .join(changes, key, "left")
        .where(~F.col("_stays").eqNullSafe(False))
        .withColumn("patient_id", F.coalesce("_kept_id", "patient_id"))
    )
    upsert_summary(warehouse, merged_facts, *metrics["dates"])
    warehouse.replace_partitions(FACT_TREATMENT, merged_facts, clear=metrics["dates"])


def _merge_versions(warehouse: Warehouse, people: CountedDataFrame) -> None:
    versions = broadcast_or_salted_join(
        warehouse.read_whole(DIM_PATIENT), *people, ["patient_id"], "left"
    )
    remapped_versions = versions.where(F.isnotnull("_kept_id")).withColumn(
        "patient_id", F.col("_kept_id")
    )
    merged_versions = with_lag_lead(
        remapped_versions,
        ["patient_id"],
        ["valid_from", "patient_sk"],
        following={"_until": "valid_from"},
    ).withColumns(
        {
            "valid_to": F.coalesce("_until", F.lit(OPEN_END_DATE)),
            "is_current": F.isnull("_until"),
        }
    )
    unchanged_versions = versions.where(F.isnull("_kept_id"))
    warehouse.rewrite(
        DIM_PATIENT, unchanged_versions.unionByName(merged_versions.drop("_until"))
    )


def merge_members(warehouse: Warehouse) -> DataFrame:
    """Merge hospital or disease members that differ by case or one edit into the most referenced one.

    Returns every original member with its `facts_before` and its cluster's `kept_sk` and
    `kept_name`. Duplicate members are deleted last to preserve referential integrity.
    """
    warehouse.ensure(DIM_HOSPITAL, DIM_DISEASE, FACT_TREATMENT, MEMBER_MAP)
    clustering_jobs = [
        partial(_cluster_members, warehouse, *entry)
        for entry in NAME_DIMENSIONS.items()
    ]
    is_duplicate = F.col("member_sk") != F.col("kept_sk")
    members, metrics = materialise_with_metrics(
        reduce(DataFrame.union, run_concurrently(warehouse.spark, *clustering_jobs)),
        size=F.count_if(is_duplicate),
    )
    if not metrics["size"]:
        return members
    duplicates = members.where(is_duplicate)
    existing_map = warehouse.read(MEMBER_MAP)
    warehouse.append(
        MEMBER_MAP, duplicates.select(*existing_map.columns).exceptAll(existing_map)
    )

    key_maps = {
        dimension.table: duplicates.where(F.col("dimension") == label).select(
            "member_sk", "kept_sk"
        )
        for label, dimension in NAME_DIMENSIONS.items()
    }

    def remap_keys(facts: DataFrame) -> DataFrame:
        for table, key_map in key_maps.items():
            key, new_key = table.key, f"_{table.key}"
            facts = broadcast_or_salted_join(
                facts, key_map.toDF(key, new_key), metrics["size"], [key], "left"
            )
            facts = facts.withColumn(key, F.coalesce(new_key, key))
        return facts

    is_remapped = reduce(or_, [F.isnotnull(f"_{table.key}") for table in key_maps])
    dates = collect_distinct_dates(
        remap_keys(warehouse.read(FACT_TREATMENT)).where(is_remapped)
    )
    warehouse.replace_partitions(
        FACT_TREATMENT, remap_keys(read_full_facts(warehouse, dates)), clear=dates
    )
    for table, key_map in key_maps.items():
        retired_keys = key_map.select(F.col("member_sk").alias(table.key))
        warehouse.rewrite(
            table, warehouse.read_whole(table).join(retired_keys, table.key, "anti")
        )
    return members


def count_facts_per_member(facts: DataFrame, output_col: str) -> DataFrame:
    """Count facts per `dimension` and `member_sk`, returning the count in `output_col`."""
    keys = [
        F.col(dimension.table.key).alias(label)
        for label, dimension in NAME_DIMENSIONS.items()
    ]
    members = facts.select(*keys).unpivot(
        [], list(NAME_DIMENSIONS), "dimension", "member_sk"
    )
    return members.groupBy("dimension", "member_sk").agg(F.count("*").alias(output_col))


def _cluster_members(
    warehouse: Warehouse, label: str, dimension: Dimension
) -> DataFrame:
    key = dimension.table.key
    fact_counts = warehouse.read(FACT_TREATMENT).groupBy(key).count()
    members = (
        warehouse.read(dimension.table)
        .join(fact_counts, key, "left")
        .fillna({"count": 0})
    )
    members = members.select(key, dimension.member, "count").toDF(
        "key", "spelling", "facts"
    )
    # Assign node ids in order of preference, so each cluster's smallest is its canonical member.
    members = number_rows(
        members.dropna(subset="key"), [F.desc("facts"), "key"], "node"
    ).rows
    canonical = members.select("node", "key", "spelling").toDF(
        "smallest", "kept_sk", "kept_name"
    )
    return (
        members.join(
            connected_components(build_one_edit_edges(members)), "node", "left"
        )
        .withColumn("smallest", F.coalesce("smallest", "node"))
        .join(canonical, "smallest")
        .select(F.lit(label), "key", "spelling", "kept_sk", "kept_name", "facts")
        .toDF(*MEMBER_MAP.columns, "kept_name", "facts_before")
    )
