"""Test that streams match batch results regardless of micro-batch boundaries and failures."""

from __future__ import annotations

import uuid
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from batchstar.plans import dimensions, patients
from batchstar.registry import STREAMS
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_PATIENT,
    DIMENSION_TABLES,
    FACT_TREATMENT,
    FEED_FILES,
    PATIENT_CLEAN,
)
from batchstar.sources.folder import read_table, stream_table
from batchstar.sql_twins import get_reference_sql
from batchstar.streaming import facts, queries, totals
from batchstar.streaming.patients import (
    PATIENT_OBSERVATIONS,
    update_patient_history,
    stream_patients,
)
from tests.support import (
    FailingWarehouse,
    assert_matches_reference_sql,
    assert_df_equal,
    day,
    make_df,
    collect_rows,
    run_sql,
    stay,
)


@pytest.fixture
def stumble_through(spark, awkward_dir, tmp_path):
    """Return a runner that streams the edge-case tables with injected write failures.

    The stream reads one file per trigger. Each restart allows one more write before failing.
    """

    def run_with_failures(stream_name, *lookup_tables):
        warehouse = FailingWarehouse(
            spark, str(tmp_path), f"stream_{uuid.uuid4().hex}_"
        )
        warehouse.take_over(
            {table: read_table(spark, awkward_dir, table) for table in lookup_tables}
        )
        source, start_stream = STREAMS[stream_name]
        for allowed_writes in count(1):
            warehouse.writes_left = allowed_writes
            stream_df = stream_table(
                spark, awkward_dir, source, max_files_per_trigger=1
            )
            try:
                start_stream(warehouse, stream_df).awaitTermination()
            except StreamingQueryException as error:
                assert "outage before writing" in str(error)
            else:
                assert allowed_writes > 2
                return warehouse

    return run_with_failures


def assert_is_history_in_date_order(dimension, data_dir):
    expected = run_sql(data_dir, get_reference_sql("patient_history_rebuild"))
    assert_df_equal(dimension.drop("patient_sk"), expected.drop_columns("patient_sk"))
    assert len(
        set(collect_rows(dimension.dropna(subset="patient_sk"), "patient_sk"))
    ) == len(expected)


def test_history_stream_matches_batch_rebuild_on_sample_data(spark, sample_dir):
    assert_is_history_in_date_order(
        queries.stream_patient_history(spark, sample_dir), sample_dir
    )


def test_silver_stream_recovers_from_failures(stumble_through, awkward_dir):
    stored = stumble_through("silver").read(PATIENT_CLEAN)
    assert_matches_reference_sql(stored, "stream_silver_upsert", awkward_dir)


def test_history_stream_recovers_from_failures(stumble_through, awkward_dir):
    assert_is_history_in_date_order(
        stumble_through("patients").read(DIM_PATIENT), awkward_dir
    )


def test_fact_stream_recovers_from_failures(stumble_through, awkward_dir):
    warehouse = stumble_through("facts", *DIMENSION_TABLES)
    assert_matches_reference_sql(
        facts.get_load_statuses(warehouse), "stream_fact_load", awkward_dir
    )
    ids = collect_rows(warehouse.read(FACT_TREATMENT), "treatment_fact_id")
    assert len(set(ids)) == len(ids) > 0


def test_summary_stream_recovers_from_failures(stumble_through, awkward_dir):
    stored = stumble_through("summary").read(DAILY_SUMMARY)
    actual = stored.dropna(subset="updated_at").drop("updated_at")
    assert_matches_reference_sql(actual, "stream_daily_summary", awkward_dir)


def test_admissions_stream_recovers_from_failures(stumble_through, awkward_dir):
    stored = stumble_through("admissions").read(totals.WEEKLY_ADMISSIONS)
    assert_matches_reference_sql(stored, "stream_weekly_admissions", awkward_dir)


def test_late_arriving_row_splits_version_and_preserves_surrogate_keys(
    spark, warehouse
):
    warehouse.ensure(PATIENT_CLEAN)
    for batch_rows in (
        [stay(1, 10), stay(1, 12), stay(1, 14, age=41)],
        [stay(1, 11, age=99)],
    ):
        warehouse.append(PATIENT_CLEAN, make_df(spark, PATIENT_CLEAN, batch_rows))
        silver_stream = stream_table(spark, warehouse.root, PATIENT_CLEAN)
        stream_patients(warehouse, silver_stream).awaitTermination()
    assert collect_rows(
        warehouse.read(DIM_PATIENT), "valid_from", "age", "patient_sk"
    ) == [
        (day(10), 40, 1),
        (day(11), 99, 3),
        (day(12), 40, 4),
        (day(14), 41, 2),
    ]


def test_parked_rows_load_once_dimension_lookups_resolve(spark, warehouse):
    silver_df = make_df(spark, PATIENT_CLEAN, [stay(1), stay(2, hospital=None)])
    warehouse.take_over({PATIENT_CLEAN: silver_df})
    silver_stream = stream_table(spark, warehouse.root, PATIENT_CLEAN)
    facts.stream_facts(warehouse, silver_stream).awaitTermination()
    assert collect_rows(facts.get_load_statuses(warehouse), "status") == [
        ("parked",),
        ("parked",),
    ]

    patients.version_patients(warehouse, silver_df, day(10))
    for dimension in dimensions.DIMENSIONS:
        dimensions.merge_dimension(warehouse, dimension, silver_df)
    facts.retry_parked(warehouse)
    statuses = collect_rows(facts.get_load_statuses(warehouse), "patient_id", "status")
    assert statuses == [(1, "loaded"), (2, "parked")]


def test_patient_stream_writes_only_changes(spark, warehouse):
    def update_and_list_files(*batch_rows):
        update_patient_history(warehouse, make_df(spark, PATIENT_CLEAN, batch_rows))
        return set(warehouse.read(DIM_PATIENT).inputFiles())

    warehouse.ensure(DIM_PATIENT, PATIENT_OBSERVATIONS)
    initial_files = update_and_list_files(*(stay(patient, 10) for patient in range(50)))
    assert update_and_list_files(stay(1, 11)) == initial_files
    assert update_and_list_files(stay(1, 12), stay(99, 12)) > initial_files
    assert warehouse.read(DIM_PATIENT).count() == 51


def test_fact_stream_looks_up_only_patients_in_the_micro_batch(
    spark, warehouse, monkeypatch
):
    all_patients = make_df(spark, PATIENT_CLEAN, map(stay, range(50)))
    patients.version_patients(warehouse, all_patients, day(10))
    original_lookup = facts.facts.with_current_patient_key
    looked_up_ids = []

    def lookup_spy(silver_df, versions):
        looked_up_ids.extend(collect_rows(versions, "patient_id"))
        return original_lookup(silver_df, versions)

    monkeypatch.setattr(facts.facts, "with_current_patient_key", lookup_spy)
    facts.load_or_park_facts(warehouse, all_patients.where("patient_id = 7"))
    assert looked_up_ids == [(7,)]
