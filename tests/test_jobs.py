"""Test the side effects of individual jobs on stored tables, beyond their query results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from batchstar.operators.scd2 import OPEN_END_DATE
from batchstar.plans import dimensions, exports, facts, patients, silver
from batchstar.plans.queries import fact_treatment_load
from batchstar.quality.star import reconcile_summary
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DATE,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    PATIENT_RAW,
)
from batchstar.sources.scratch import ScratchWarehouse
from tests.support import (
    assert_matches_reference_sql,
    day,
    make_df,
    normalise_rows,
    collect_rows,
    stay,
    read_table_rows,
)


def test_fact_load_assigns_unique_ids_and_preserves_ids_in_other_batches(
    spark, data_dir
):
    stored = fact_treatment_load(spark, data_dir)
    assert_matches_reference_sql(
        stored.drop("treatment_fact_id"), "facts_after_load", data_dir
    )

    batch_date_by_id = dict(collect_rows(stored, "treatment_fact_id", "batch_date"))
    assert len(batch_date_by_id) == stored.count() and None not in batch_date_by_id
    loaded_dates = {
        row["batch_date"] for row in read_table_rows(data_dir, PATIENT_CLEAN)
    }
    for fact in read_table_rows(data_dir, FACT_TREATMENT):
        if fact["batch_date"] not in loaded_dates:
            assert batch_date_by_id[fact["treatment_fact_id"]] == fact["batch_date"]


@pytest.mark.parametrize("skip_null, null_members", [(False, 2), (True, 0)])
def test_dimension_merge_is_idempotent_except_for_nulls(
    spark, warehouse, skip_null, null_members
):
    silver_df = make_df(
        spark, PATIENT_CLEAN, [stay(1, hospital=""), stay(2, hospital=None)]
    )
    hospitals = replace(dimensions.HOSPITALS, skip_null=skip_null)
    for _ in range(2):
        dimensions.merge_dimension(warehouse, hospitals, silver_df)
    names = collect_rows(warehouse.read(DIM_HOSPITAL), "hospital_name")
    assert names == [("",)] + [(None,)] * null_members


def test_silver_prunes_partitions_and_applies_window_group_limit_before_shuffle(
    warehouse, capsys
):
    warehouse.ensure(PATIENT_RAW)
    silver.deduplicate_bronze(
        warehouse.read_partitions(PATIENT_RAW, [day(10)])
    ).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle
    assert (
        "2025-01-10"
        in before_shuffle.split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_corrected_batch_is_removed_from_quarantine(spark, warehouse):
    invalid_rows = [stay(None, batch=10), stay(1, batch=11, discharge_date=None)]
    silver.quarantine_rejects(warehouse, make_df(spark, PATIENT_RAW, invalid_rows))
    silver.quarantine_rejects(
        warehouse, make_df(spark, PATIENT_RAW, [stay(1, batch=11)])
    )
    assert collect_rows(warehouse.read(silver.QUARANTINE), "reason") == [
        ("no_patient_id",)
    ]


def test_repair_maps_every_removed_key_and_is_idempotent(spark, awkward_dir):
    warehouse = ScratchWarehouse.of(spark, awkward_dir, copy=[DIM_PATIENT])
    patients.repair_patients(warehouse)
    repaired = warehouse.read(DIM_PATIENT).collect()
    patients.repair_patients(warehouse)
    assert collect_rows(warehouse.read(DIM_PATIENT)) == normalise_rows(repaired)

    expected_key_map = [
        (old["patient_sk"], new.patient_sk)
        for old in read_table_rows(awkward_dir, DIM_PATIENT)
        for new in repaired
        if new.patient_id == old["patient_id"]
        and new.valid_from <= old["valid_from"] < new.valid_to
        and new.patient_sk != old["patient_sk"]
    ]
    assert collect_rows(warehouse.read(patients.PATIENT_KEY_MAP)) == normalise_rows(
        expected_key_map
    )


def test_rebinding_updates_only_keys_with_a_matching_version(spark, awkward_dir):
    warehouse = ScratchWarehouse.of(
        spark, awkward_dir, [FACT_TREATMENT], borrow=[DIM_PATIENT]
    )
    new_sk_by_id = dict(
        collect_rows(
            facts.rebind_facts(warehouse), "treatment_fact_id", "new_patient_sk"
        )
    )
    expected = read_table_rows(awkward_dir, FACT_TREATMENT)
    for fact in expected:
        fact["patient_sk"] = (
            new_sk_by_id.get(fact["treatment_fact_id"]) or fact["patient_sk"]
        )
    assert collect_rows(warehouse.read(FACT_TREATMENT)) == normalise_rows(
        fact.values() for fact in expected
    )


def test_fact_deduplication_restores_grain_and_corrects_summary(spark, awkward_dir):
    warehouse = ScratchWarehouse.of(
        spark, awkward_dir, copy=[FACT_TREATMENT, DAILY_SUMMARY]
    )
    grain_keys = set(
        collect_rows(warehouse.read(FACT_TREATMENT), "patient_id", "batch_date")
    )
    affected_dates = set(
        collect_rows(facts.remove_surplus_facts(warehouse), "batch_date")
    )
    stored = warehouse.read(FACT_TREATMENT)
    assert collect_rows(stored, "patient_id", "batch_date") == normalise_rows(
        grain_keys
    )
    reconciled = reconcile_summary(stored, warehouse.read(DAILY_SUMMARY)).where(
        "status = 'ok'"
    )
    assert affected_dates and affected_dates <= set(
        collect_rows(reconciled, "report_date")
    )


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    for batch in (10, 11):
        exports.export_feed(
            make_df(spark, PATIENT_CLEAN, [stay(1, batch)]), str(tmp_path)
        )
    assert collect_rows(
        exports.read_feed_export(spark, str(tmp_path)), "batch_date"
    ) == [(day(11),)]
    assert (tmp_path / "notes.txt").exists()
