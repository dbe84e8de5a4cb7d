"""The treatment fact table: silver rows with names and dates replaced by dimension keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.operators.dimensions import look_up_key
from batchstar.operators.numbering import assign_ids, greatest_key
from batchstar.operators.scd2 import lookup_key_as_of
from batchstar.operators.skew import broadcast_if_small, join_aggregate
from batchstar.plans.dimensions import DIMENSIONS
from batchstar.plans.patients import PATIENT_VERSIONS
from batchstar.plans.summary import upsert_summary
from batchstar.runtime import materialise_with_metrics
from batchstar.schemas import DIM_PATIENT, DIMENSION_TABLES, FACT_TREATMENT, Table
from batchstar.sources.folder import read_small_file, write_small_file
from batchstar.sources.warehouse import Warehouse

TableReader = Callable[[Table], DataFrame]

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {"patient_sk": DIM_PATIENT} | {
    f"{source}_sk": dimension.table
    for dimension in DIMENSIONS
    for source in dimension.sources
}

_FACT_ID_BLOCK_SIZE = 10**11


def with_current_patient_key(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the surrogate key of each patient's current version, or null if there is none."""
    current_df = versions.where("is_current")
    return look_up_key(
        silver, "patient_id", current_df, "patient_id", "patient_sk", "patient_sk"
    )


def with_dimension_keys(silver: DataFrame, read: TableReader) -> DataFrame:
    """Add the hospital, disease and two date keys, null where the dimension has no match."""
    for dimension in DIMENSIONS:
        dimension_df = read(dimension.table)
        key_col = dimension.table.key
        for source in dimension.sources:
            silver = look_up_key(
                silver, source, dimension_df, dimension.member, key_col, f"{source}_sk"
            )
    return silver


def is_resolved() -> Column:
    """Return a predicate that is true when all five foreign keys are non-null."""
    return reduce(and_, map(F.isnotnull, FOREIGN_KEYS))


def with_fact_ids(
    warehouse: Warehouse, rows: DataFrame, replacing: Sequence[date] = ()
) -> DataFrame:
    """Assign IDs to new facts from a block that no other fact uses.

    The last allocated block is recorded in a marker file before its IDs are used, so the fact table
    (the largest table) is scanned for its maximum ID only if the marker is missing or partially
    written. A load `replacing` exactly the dates of the last block reuses that block and its IDs.
    """
    marker_path = f"{warehouse.root}/marks/fact_ids"
    key_col = FACT_TREATMENT.key
    block_dates = ",".join(map(str, sorted(set(replacing))))
    marker_match = re.fullmatch(
        r"(-?\d+) (\S*)\n", read_small_file(warehouse.spark, marker_path)
    )
    if not marker_match:
        id_offset = greatest_key(warehouse.read(FACT_TREATMENT), key_col)
    else:
        id_offset = int(marker_match[1]) + (
            0 if block_dates and block_dates == marker_match[2] else _FACT_ID_BLOCK_SIZE
        )
    write_small_file(warehouse.spark, marker_path, f"{id_offset} {block_dates}\n")
    return assign_ids(rows, ["batch_date", "patient_id"], key_col, id_offset)


def fact_rows(keyed_df: DataFrame) -> DataFrame:
    """Filter to rows with all foreign keys resolved and select the fact columns."""
    return keyed_df.where(is_resolved()).select(
        *FOREIGN_KEYS, "patient_id", "treatment_cost", "stay_days", "batch_date"
    )


def load_facts(warehouse: Warehouse, silver: DataFrame, *run_dates: date) -> int:
    """Overwrite each run date's facts, referencing the current patient versions."""
    warehouse.ensure(DIM_PATIENT)
    keyed_df = with_current_patient_key(silver, warehouse.read(DIM_PATIENT))
    return replace_facts(warehouse, keyed_df, *run_dates)


def replace_facts(warehouse: Warehouse, bound: DataFrame, *run_dates: date) -> int:
    """Overwrite each run date's facts from `bound`; return the number of rows inserted.

    `bound` holds silver rows with a `patient_sk`. Rows that fail any dimension lookup, such as those
    with a null hospital, are dropped. The warehouse adds the `inserted_at` timestamp.
    """
    warehouse.ensure(*DIMENSION_TABLES, FACT_TREATMENT)
    is_run_date = F.col("batch_date").isin(*run_dates)
    facts = fact_rows(with_dimension_keys(bound.where(is_run_date), warehouse.read))
    numbered_df = with_fact_ids(warehouse, facts, replacing=run_dates)
    return warehouse.replace_partitions(FACT_TREATMENT, numbered_df, clear=run_dates)


def read_full_facts(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Read the facts for `dates` with all stored columns, so they can be updated and rewritten."""
    return warehouse.read_whole(FACT_TREATMENT).where(F.col("batch_date").isin(*dates))


def misbound_facts(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the facts that do not reference the patient version valid on their batch date.

    Loads look up the current version, which is incorrect for late-arriving batches.
    `new_patient_sk` is the correct key, or null if no version covers the date.
    """
    fact_keys_df = facts.select(
        "treatment_fact_id",
        "patient_id",
        "batch_date",
        F.col("patient_sk").alias("old_patient_sk"),
    )
    as_of_df = lookup_key_as_of(
        fact_keys_df, patients, PATIENT_VERSIONS, "batch_date", "new_patient_sk"
    )
    return as_of_df.where(~F.col("old_patient_sk").eqNullSafe(F.col("new_patient_sk")))


def rebind_facts(warehouse: Warehouse) -> DataFrame:
    """Correct the facts' patient keys where a valid version exists; return all `misbound_facts`.

    Only partitions with corrections are rewritten.
    """
    warehouse.ensure(DIM_PATIENT, FACT_TREATMENT)
    is_fixable = F.isnotnull("new_patient_sk")
    misbound_df, fixable_metrics = materialise_with_metrics(
        misbound_facts(warehouse.read(FACT_TREATMENT), warehouse.read(DIM_PATIENT)),
        size=F.count_if(is_fixable),
        dates=F.collect_set(F.when(is_fixable, F.col("batch_date"))),
    )
    corrections_df = misbound_df.where(is_fixable).select(
        "treatment_fact_id", "new_patient_sk"
    )
    corrected_df = (
        read_full_facts(warehouse, fixable_metrics["dates"])
        .join(
            broadcast_if_small(corrections_df, fixable_metrics["size"]),
            "treatment_fact_id",
            "left",
        )
        .withColumn("patient_sk", F.coalesce("new_patient_sk", "patient_sk"))
    )
    warehouse.replace_partitions(
        FACT_TREATMENT, corrected_df, clear=fixable_metrics["dates"]
    )
    return misbound_df


def surplus_facts(facts: DataFrame) -> DataFrame:
    """Return the duplicate facts per patient and batch, each with the surviving `kept_fact_id`.

    Silver has one row per patient and batch, so duplicates come from a past lookup that fanned out.
    The fact with the highest patient key, then fact ID, survives, matching the current load logic.
    """
    grain = ["patient_id", "batch_date"]
    surviving_id = F.max(F.struct("patient_sk", "treatment_fact_id"))[
        "treatment_fact_id"
    ]
    duplicate_groups_df = (
        facts.groupBy(*grain)
        .agg(surviving_id.alias("kept_fact_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        join_aggregate(facts, duplicate_groups_df, grain)
        .where(F.col("treatment_fact_id") != F.col("kept_fact_id"))
        .select("treatment_fact_id", *grain, "treatment_cost", "kept_fact_id")
    )


def remove_surplus_facts(warehouse: Warehouse) -> DataFrame:
    """Delete and return the duplicate facts, recomputing the summary for the affected dates.

    The summary is updated first, because a retry after the delete could not identify those dates.
    """
    warehouse.ensure(FACT_TREATMENT)
    duplicates_df, metrics = materialise_with_metrics(
        surplus_facts(warehouse.read(FACT_TREATMENT)),
        size=F.count("*"),
        dates=F.collect_set("batch_date"),
    )
    ids_df = broadcast_if_small(
        duplicates_df.select("treatment_fact_id"), metrics["size"]
    )
    deduplicated_df = read_full_facts(warehouse, metrics["dates"]).join(
        ids_df, ids_df.columns, "anti"
    )
    upsert_summary(warehouse, deduplicated_df, *metrics["dates"])
    warehouse.replace_partitions(
        FACT_TREATMENT, deduplicated_df, clear=metrics["dates"]
    )
    return duplicates_df
