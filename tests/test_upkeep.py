"""Tests for merge, purge and retry jobs, including reruns after a failure at any write."""

from __future__ import annotations

import uuid
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from batchstar.identity import merges
from batchstar.identity.queries import dimension_member_merge
from batchstar.operators.batches import collect_distinct_dates
from batchstar.plans import dimensions, patients, silver
from batchstar.plans.retention import purge_patients
from batchstar.quality.star import reconcile_summary
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    DIMENSION_TABLES,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    PATIENT_RAW,
)
from batchstar.sources.folder import read_table
from batchstar.sql_twins import get_reference_sql
from batchstar.streaming import facts
from tests import plain
from tests.support import (
    FailingWarehouse,
    SimulatedOutage,
    day,
    normalise_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture
def holding(spark, awkward_dir, tmp_path):
    """Return a factory that creates a FailingWarehouse seeded with the given edge-case tables."""

    def make_warehouse(*tables):
        warehouse = FailingWarehouse(
            spark, str(tmp_path), f"upkeep_{uuid.uuid4().hex}_"
        )
        warehouse.take_over(
            {table: read_table(spark, awkward_dir, table) for table in tables}
        )
        return warehouse

    return make_warehouse


def retry_with_injected_failures(warehouse, job, on_failure=lambda: None):
    for allowed_writes in count(1):
        warehouse.writes_left = allowed_writes
        try:
            return job(warehouse)
        except SimulatedOutage:
            on_failure()


def expected_merge_outcomes(data_dir):
    for label, dimension in merges.NAME_DIMENSIONS.items():
        names = dict(map(dict.values, read_table_rows(data_dir, dimension.table)))
        fact_counts = Counter(
            fact[dimension.table.key]
            for fact in read_table_rows(data_dir, FACT_TREATMENT)
        )
        edges = [
            (left_key, right_key)
            for left_key, a in names.items()
            for right_key, b in names.items()
            if a == b or (a and b and plain.within_one_edit(a.lower(), b.lower()))
        ]
        for key, component in plain.find_connected_components(edges).items():
            survivor_key = min(
                component, key=lambda member: (-fact_counts[member], member)
            )
            merged_count = (
                sum(fact_counts[member] for member in component)
                if key == survivor_key
                else 0
            )
            yield label, key, names[key], survivor_key, names[
                survivor_key
            ], fact_counts[key], merged_count


def test_duplicate_members_merge_into_most_referenced_member(spark, data_dir):
    assert collect_rows(dimension_member_merge(spark, data_dir)) == normalise_rows(
        expected_merge_outcomes(data_dir)
    )


def test_interrupted_member_merge_does_not_orphan_facts(holding, awkward_dir):
    warehouse = holding(DIM_HOSPITAL, DIM_DISEASE, FACT_TREATMENT)

    def assert_no_new_orphans():
        for table in (DIM_HOSPITAL, DIM_DISEASE):
            orphans_df = warehouse.read(FACT_TREATMENT).join(
                warehouse.read(table), table.key, "anti"
            )
            assert set(collect_rows(orphans_df, table.key)) == {(99,)}

    retry_with_injected_failures(warehouse, merges.merge_members, assert_no_new_orphans)
    assert_no_new_orphans()
    merged_members = [
        outcome[:4]
        for outcome in expected_merge_outcomes(awkward_dir)
        if outcome[1] != outcome[3]
    ]
    assert collect_rows(warehouse.read(merges.MEMBER_MAP)) == normalise_rows(
        merged_members
    )
    key_map = {
        (f"{label}_sk", key): new_key for label, key, _, new_key in merged_members
    }
    source_facts = read_table_rows(awkward_dir, FACT_TREATMENT)
    expected = [
        [key_map.get(item, item[1]) for item in fact.items()] for fact in source_facts
    ]
    assert collect_rows(warehouse.read(FACT_TREATMENT)) == normalise_rows(expected)

    warehouse.writes_left = 0
    merges.merge_members(warehouse)


def test_interrupted_patient_merge_remaps_facts_and_updates_summary(
    holding, awkward_dir
):
    warehouse = holding(DIM_PATIENT, FACT_TREATMENT, DAILY_SUMMARY)
    retry_with_injected_failures(warehouse, merges.merge_patients)
    cluster_rows = collect_rows(
        run_sql(awkward_dir, get_reference_sql("patient_identity_clusters"))
    )
    id_map = {
        patient_id: master_id
        for patient_id, master_id, _ in cluster_rows
        if patient_id != master_id
    }
    assert collect_rows(warehouse.read(merges.PATIENT_ID_MAP)) == normalise_rows(
        id_map.items()
    )

    expected = run_sql(awkward_dir, get_reference_sql("patient_identity_merge"))
    scd_columns = "patient_sk", "patient_id", "valid_to", "is_current"
    assert collect_rows(warehouse.read(DIM_PATIENT), *scd_columns) == collect_rows(
        expected, *scd_columns
    )

    expected_facts = read_table_rows(awkward_dir, FACT_TREATMENT)
    facts_df = warehouse.read(FACT_TREATMENT)
    affected_dates = {
        (fact["batch_date"],) for fact in expected_facts if fact["patient_id"] in id_map
    }
    for fact in expected_facts:
        fact["patient_id"] = id_map.get(fact["patient_id"], fact["patient_id"])
    assert set(collect_rows(facts_df)) < {
        tuple(fact.values()) for fact in expected_facts
    }
    reconciled_df = reconcile_summary(facts_df, warehouse.read(DAILY_SUMMARY)).where(
        "status = 'ok'"
    )
    assert affected_dates and affected_dates <= set(
        collect_rows(reconciled_df, "report_date")
    )


def test_interrupted_purge_removes_expired_patients_from_all_files(holding, tmp_path):
    date_columns = dict.fromkeys(
        [PATIENT_RAW, PATIENT_CLEAN, FACT_TREATMENT], "batch_date"
    )
    date_columns[DIM_PATIENT] = "valid_from"
    warehouse = holding(*date_columns)
    silver.quarantine_rejects(warehouse, warehouse.read(PATIENT_RAW))
    rows_before = {table: warehouse.read(table).collect() for table in date_columns}
    activity = [
        (row.patient_id, row[column])
        for table, column in date_columns.items()
        for row in rows_before[table]
    ]
    retained_ids = {None} | {
        patient_id for patient_id, activity_date in activity if activity_date == day(13)
    }

    retry_with_injected_failures(
        warehouse, lambda wh: purge_patients(wh, day(20), retention_days=7)
    )
    for table, rows in rows_before.items():
        remaining = collect_rows(warehouse.read(table))
        assert (
            remaining
            == normalise_rows(row for row in rows if row.patient_id in retained_ids)
            != normalise_rows(rows)
        )
    for path in tmp_path.rglob("part-*.parquet"):
        assert (
            set(pq.ParquetFile(path).read()["patient_id"].to_pylist()) <= retained_ids
        )
    warehouse.writes_left = 0
    assert set(
        purge_patients(warehouse, day(20), retention_days=7).deleted.values()
    ) == {0}


def test_interrupted_retry_does_not_lose_or_duplicate_parked_rows(
    spark, holding, awkward_dir
):
    warehouse = holding(*DIMENSION_TABLES)
    clean_df = read_table(spark, awkward_dir, PATIENT_CLEAN)
    facts.load_or_park_facts(warehouse, clean_df)
    initial_facts = set(collect_rows(warehouse.read(FACT_TREATMENT)))
    patients.version_patients(warehouse, clean_df, *collect_distinct_dates(clean_df))
    for dimension in dimensions.DIMENSIONS:
        dimensions.merge_dimension(warehouse, dimension, clean_df)

    retry_with_injected_failures(warehouse, facts.retry_parked)
    status_expr = (
        "if(hospital IS NULL OR disease IS NULL, 'parked', 'loaded') AS status"
    )
    expected_df = clean_df.selectExpr("patient_id", "batch_date", status_expr)
    assert collect_rows(
        facts.get_load_statuses(warehouse), *expected_df.columns
    ) == collect_rows(expected_df)
    final_facts = collect_rows(warehouse.read(FACT_TREATMENT))
    assert initial_facts < set(final_facts) and len(
        {fact[0] for fact in final_facts}
    ) == len(final_facts)
