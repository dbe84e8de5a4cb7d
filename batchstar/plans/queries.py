"""Warehouse jobs exposed as functions that take a Spark session and a directory of tables.

The input directory is never modified. Each function runs its job in a scratch warehouse, which
copies only the partitions that change, and returns the job's output. To dry-run a job against a
live warehouse, pass the warehouse root as `data_dir`.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from batchstar.operators.batches import collect_distinct_dates
from batchstar.operators.numbering import greatest_key
from batchstar.plans import dimensions, exports, facts, patients, retention, silver
from batchstar.plans.backfill import backfill
from batchstar.plans.release import RELEASED_STAYS, export_anonymised_stays
from batchstar.runtime import run_concurrently, new_scratch_path
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DATE,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    DIMENSION_TABLES,
    FACT_TREATMENT,
    FEED_FIELDS,
    FEED_FILES,
    GOLD_TABLES,
    LEGACY_DIM_DATE,
    LEGACY_DIM_HOSPITAL,
    LEGACY_DIM_PATIENT,
    PATIENT_CLEAN,
    PATIENT_FEED,
    PATIENT_RAW,
    UNCHECKED_FEED,
    WAREHOUSE_TABLES,
    Table,
)
from batchstar.sources.folder import read_table, read_tables
from batchstar.sources.scratch import ScratchWarehouse
from batchstar.sources.warehouse import Warehouse
from batchstar.streaming.facts import (
    PARKED_TREATMENTS,
    load_or_park_facts,
    retry_parked,
)

_STAY_COLUMNS = ("admission_date", "discharge_date", "stay_days", "treatment_cost")


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows rejected from silver; return them with their rejection reasons."""
    warehouse = ScratchWarehouse(spark)
    silver.quarantine_rejects(warehouse, read_table(spark, data_dir, PATIENT_RAW))
    return warehouse.read(silver.QUARANTINE)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze; return all facts joined to their dimensions."""
    warehouse = ScratchWarehouse.of(spark, data_dir, borrow=[PATIENT_RAW])
    backfill(warehouse)
    return exports.flatten_star(warehouse.read(FACT_TREATMENT), warehouse.read).select(
        "patient_id",
        "batch_date",
        "patient_sk",
        "hospital_name",
        "disease_name",
        "admission_date",
        "stay_days",
        "treatment_cost",
    )


def name_dimensions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert silver's new hospitals and diseases; return both dimensions, new rows with `added_on`."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[DIM_HOSPITAL, DIM_DISEASE])
    silver_df = read_table(spark, data_dir, PATIENT_CLEAN)

    def merge_and_read(label: str, dimension: dimensions.Dimension) -> DataFrame:
        key_col = dimension.table.key
        inserted_df = dimensions.merge_dimension(warehouse, dimension, silver_df).rows
        members_df = warehouse.read(dimension.table).join(
            inserted_df.select(key_col, "added_on"), key_col, "left"
        )
        return members_df.select(
            F.lit(label).alias("dimension"),
            F.col(key_col).alias("member_sk"),
            F.col(dimension.member).alias("member_name"),
            "added_on",
        )

    hospitals_df, diseases_df = run_concurrently(
        spark,
        partial(merge_and_read, "hospital", dimensions.HOSPITALS),
        partial(merge_and_read, "disease", dimensions.DISEASES),
    )
    return hospitals_df.unionByName(diseases_df)


def date_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert silver's new admission and discharge dates; return the dimension, new rows flagged."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[DIM_DATE])
    silver_df = read_table(spark, data_dir, PATIENT_CLEAN)
    inserted_df = dimensions.merge_dimension(
        warehouse, dimensions.DATES, silver_df
    ).rows
    dates_df = warehouse.read(DIM_DATE).join(
        inserted_df.select("date_sk", "added_on"), "date_sk", "left"
    )
    return dates_df.select(*DIM_DATE.columns, F.isnotnull("added_on").alias("is_new"))


def patient_scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every silver batch to the patient dimension; return the dimension."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[DIM_PATIENT])
    silver_df = read_table(spark, data_dir, PATIENT_CLEAN)
    patients.version_patients(warehouse, silver_df, *collect_distinct_dates(silver_df))
    return warehouse.read(DIM_PATIENT)


def patient_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the patient dimension from silver alone and return it."""
    warehouse = ScratchWarehouse(spark)
    patients.rebuild_patients(warehouse, read_table(spark, data_dir, PATIENT_CLEAN))
    return warehouse.read(DIM_PATIENT)


def patient_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a contiguous history for each patient; return the repaired dimension."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[DIM_PATIENT])
    patients.repair_patients(warehouse)
    return warehouse.read(DIM_PATIENT)


def fact_treatment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every silver batch against the existing dimensions; return the fact table."""
    warehouse = ScratchWarehouse.of(
        spark, data_dir, copy=[FACT_TREATMENT], borrow=DIMENSION_TABLES
    )
    silver_df = read_table(spark, data_dir, PATIENT_CLEAN)
    facts.load_facts(warehouse, silver_df, *collect_distinct_dates(silver_df))
    return warehouse.read(FACT_TREATMENT).drop("inserted_at")


def parked_fact_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or park silver rows, update the dimensions and retry; return each row with its status."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=DIMENSION_TABLES)
    silver_df = read_table(spark, data_dir, PATIENT_CLEAN)
    load_or_park_facts(warehouse, silver_df)
    merge = partial(dimensions.merge_dimension, warehouse)
    max_loaded_id, *_ = run_concurrently(
        spark,
        partial(greatest_key, warehouse.read(FACT_TREATMENT), FACT_TREATMENT.key),
        lambda: patients.version_patients(
            warehouse, silver_df, *collect_distinct_dates(silver_df)
        ),
        *[partial(merge, dimension, silver_df) for dimension in dimensions.DIMENSIONS],
    )
    retry_parked(warehouse)

    status = F.when(F.col(FACT_TREATMENT.key) <= max_loaded_id, "loaded").otherwise(
        "retried"
    )
    loaded_df = exports.flatten_star(warehouse.read(FACT_TREATMENT), warehouse.read)
    parked_df = warehouse.read(PARKED_TREATMENTS).select(
        "patient_id",
        "batch_date",
        F.lit("parked").alias("status"),
        "stay_days",
        "treatment_cost",
    )
    detail_cols = "patient_sk", "hospital_name", "disease_name", *_STAY_COLUMNS
    loaded_df = loaded_df.select(
        "patient_id", "batch_date", status.alias("status"), *detail_cols
    )
    return loaded_df.unionByName(parked_df, allowMissingColumns=True)


def fact_version_rebind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key facts to the patient version valid on their batch date; return the mismatches found."""
    warehouse = ScratchWarehouse.of(
        spark, data_dir, copy=[FACT_TREATMENT], borrow=[DIM_PATIENT]
    )
    return facts.rebind_facts(warehouse)


def fact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the facts by patient and batch; return the deleted duplicates."""
    warehouse = ScratchWarehouse.of(
        spark, data_dir, copy=[FACT_TREATMENT, DAILY_SUMMARY]
    )
    return facts.remove_surplus_facts(warehouse)


def patient_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing keys in the legacy patient dimension; return it with new keys flagged."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[LEGACY_DIM_PATIENT])
    assigned_keys = patients.backfill_patient_keys(warehouse, LEGACY_DIM_PATIENT)
    return _mark_backfilled(warehouse, LEGACY_DIM_PATIENT, assigned_keys)


def hospital_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing keys in the legacy hospital dimension; return it with new keys flagged."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[LEGACY_DIM_HOSPITAL])
    assigned_keys = dimensions.backfill_member_keys(
        warehouse, LEGACY_DIM_HOSPITAL, "hospital_name"
    )
    return _mark_backfilled(warehouse, LEGACY_DIM_HOSPITAL, assigned_keys)


def date_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing keys in the legacy date dimension; return it with new keys flagged."""
    warehouse = ScratchWarehouse.of(spark, data_dir, copy=[LEGACY_DIM_DATE])
    assigned_keys = dimensions.backfill_member_keys(
        warehouse, LEGACY_DIM_DATE, "date_value"
    )
    return _mark_backfilled(warehouse, LEGACY_DIM_DATE, assigned_keys)


def legacy_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the legacy patient dimension's schema, append the `DIM_PATIENT` rows and return it."""
    warehouse = ScratchWarehouse(spark)
    warehouse.take_over(
        {LEGACY_DIM_PATIENT: read_table(spark, data_dir, LEGACY_DIM_PATIENT)}
    )
    upgraded_table = Table(
        LEGACY_DIM_PATIENT.layer, LEGACY_DIM_PATIENT.name, DIM_PATIENT.columns
    )
    warehouse.ensure(upgraded_table)
    _reopen_warehouse(warehouse).ensure(upgraded_table)
    warehouse.append(upgraded_table, read_table(spark, data_dir, DIM_PATIENT))
    return warehouse.read(upgraded_table)


def gold_share_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalised table; return the rows read back from it."""
    read = partial(read_table, spark, data_dir)
    destination = new_scratch_path(spark, "share")
    exports.export_star(read(FACT_TREATMENT), read, destination)
    return read_table(spark, destination, exports.SHARED_TREATMENTS)


def feed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV files in the feed format; return the records read back from them."""
    destination = new_scratch_path(spark, "export")
    exports.export_feed(read_table(spark, data_dir, PATIENT_CLEAN), destination)
    return exports.read_feed_export(spark, destination)


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse without cached table state, as the next run would."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)


def _mark_backfilled(
    warehouse: Warehouse, table: Table, assigned_keys: range
) -> DataFrame:
    is_backfilled = (F.col(table.key) >= assigned_keys.start).eqNullSafe(True)
    return warehouse.read(table).withColumn("backfilled", is_backfilled)
