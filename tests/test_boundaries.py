"""Boundary tests for reports, audits and models, using synthetic rows and hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from batchstar.models import queries as models
from batchstar.plans import queries as plans
from batchstar.plans.release import RELEASED_STAYS, export_anonymised_stays
from batchstar.quality import queries as quality
from batchstar.reports import queries as reports
from batchstar.reports.dashboard import build_summary_alerts
from batchstar.schemas import (
    DAILY_SUMMARY,
    DIM_DATE,
    DIM_DISEASE,
    DIM_HOSPITAL,
    DIM_PATIENT,
    FACT_TREATMENT,
    PATIENT_CLEAN,
    PATIENT_FEED,
    PATIENT_RAW,
)
from batchstar.sources.folder import read_table
from tests.support import day, make_df, collect_rows, stay, write_tables


def make_fact(
    fact_id, patient, admitted=0, discharged=0, batch=0, cost=100, **overrides
):
    """Build a treatment fact row that uses day offsets as its date keys."""
    return {
        "treatment_fact_id": fact_id,
        "patient_sk": patient,
        "patient_id": patient,
        "hospital_sk": 1,
        "disease_sk": 1,
        "admission_date_sk": admitted,
        "discharge_date_sk": discharged,
        "stay_days": discharged - admitted,
        "treatment_cost": None if cost is None else Decimal(cost),
        "batch_date": day(batch),
    } | overrides


def timestamp_at_hour(hour):
    return datetime(2025, 2, 1, hour)


def make_delivery(batch, arrival_hour, usable_count):
    metadata = {
        "batch_date": day(batch),
        "delivered_at": timestamp_at_hour(arrival_hour),
    }
    valid_record = {
        "patient_id": "1",
        "admission_date": "2025-01-01",
        "discharge_date": "2025-01-02",
    }
    return [metadata] + [metadata | valid_record] * usable_count


@pytest.fixture
def run(spark, tmp_path):
    calendar = {DIM_DATE: [(offset, day(offset)) for offset in range(-200, 50)]}
    return lambda query, tables: query(spark, write_tables(tmp_path, calendar | tables))


def test_readmission_window_spans_days_2_to_30(run):
    gaps = 1, 2, 30, 31
    initial_stays = [make_fact(gap, gap, -3, 0, hospital_sk=gap) for gap in gaps]
    return_stays = [make_fact(100 + gap, gap, gap, gap, hospital_sk=99) for gap in gaps]
    rates = run(
        reports.readmission_rates, {FACT_TREATMENT: initial_stays + return_stays}
    )
    actual = collect_rows(rates.where("hospital_sk < 99"), "hospital_sk", "readmitted")
    assert actual == [(1, 0), (2, 1), (30, 1), (31, 0)]


def test_episode_spans_one_day_gap_but_splits_at_two(run):
    stays = [
        make_fact(1, 1, 1, 10),
        make_fact(2, 1, 2, 3),
        make_fact(3, 1, 11, 12),
        make_fact(4, 1, 14, 15),
    ]
    episodes = run(reports.care_episodes, {FACT_TREATMENT: stays})
    actual = collect_rows(
        episodes, "episode_start", "episode_end", "stays", "total_cost"
    )
    assert actual == [(day(1), day(12), 3, 300), (day(14), day(15), 1, 100)]


def test_cost_equal_to_upper_fence_is_not_an_outlier(run):
    costs = [0, None, 1, 10, 12, 14, 16, 20, 50, "50.01"]
    stays = [make_fact(key, key, cost=cost) for key, cost in enumerate(costs)]
    outliers = run(reports.cost_outliers, {FACT_TREATMENT: stays})
    assert collect_rows(outliers, "treatment_cost", "upper_fence") == [
        (Decimal("50.01"), 50)
    ]


def test_cost_model_holds_out_batches_under_56_days_old(run):
    stays = [
        make_fact(1, 1, batch=-56),
        make_fact(2, 2, batch=-55),
        make_fact(3, 3, batch=0, cost=None),
    ]
    scored = run(models.treatment_cost_model, {FACT_TREATMENT: stays})
    splits = [split for _, split in collect_rows(scored, "treatment_fact_id", "split")]
    assert splits == ["train", "test", "unbilled"]


def test_risk_model_splits_at_150_and_60_days(run):
    stays = [
        make_fact(days_ago, days_ago, -days_ago, -days_ago)
        for days_ago in (60, 61, 150, 151)
    ]
    scored = run(models.readmission_risk_model, {FACT_TREATMENT: stays})
    splits = [split for _, split in collect_rows(scored, "treatment_fact_id", "split")]
    assert splits == ["recent", "test", "test", "train"]


def test_forecast_training_cutoff_is_56_days_before_latest_batch(run):
    stays = [
        make_fact(1, 1, -56),
        make_fact(2, 2, -55),
        make_fact(3, 3, -55, hospital_sk=2),
    ]
    forecast = run(models.admission_forecast, {FACT_TREATMENT: stays})
    expected = [(1, day(offset), int(offset == -55)) for offset in range(-55, -27)]
    assert collect_rows(forecast, "hospital_sk", "forecast_date", "actual") == expected


def test_only_accepted_deliveries_set_the_baseline(run):
    cases = [
        (1, 100, None, "ok"),
        (2, 0, 100, "unusable"),
        (3, 0, 100, "unusable"),
        (4, 1, 100, "short"),
        (5, 50, 100, "ok"),
        (4, 400, 75, "late"),
        (4, 199, 400, "short"),
        (6, 49, 100, "short"),
    ]
    feed = [
        row
        for hour, case in enumerate(cases)
        for row in make_delivery(case[0], hour, case[1])
    ]
    verdicts = run(quality.delivery_gate, {PATIENT_FEED: feed})
    actual = collect_rows(
        verdicts, "delivered_at", "usable_records", "baseline_records", "verdict"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_values_are_implausible_only_beyond_their_limits(run):
    valid_rows = [
        stay(1, age=0, stay_days=0),
        stay(2, age=120, stay_days=180, discharge_date=day(10)),
    ]
    invalid_rows = [
        stay(3, age=121, stay_days=181),
        stay(4, stay_days=-1, discharge_date=day(11)),
    ]
    invalid_rows += [stay(5, age=None, treatment_cost=Decimal(0))]
    issues = run(
        quality.implausible_value_report, {PATIENT_CLEAN: valid_rows + invalid_rows}
    )
    assert collect_rows(issues, "patient_id", "issue") == [
        (3, "impossible_age"),
        (3, "overlong_stay"),
        (4, "future_discharge"),
        (4, "negative_stay"),
        (5, "cost_not_positive"),
    ]


def test_lookups_are_unresolved_unless_they_match_exactly(run):
    silver_rows = [
        stay(1),
        stay(2, hospital="north"),
        stay(2, 9, hospital="north", disease=None),
    ]
    tables = {
        PATIENT_CLEAN: silver_rows,
        DIM_HOSPITAL: [(1, "North")],
        DIM_DISEASE: [(1, "Flu"), (2,)],
    }
    expected = [
        ("disease", None, 1, 100, day(9)),
        ("hospital", "north", 2, 200, day(9)),
    ]
    assert collect_rows(run(quality.unresolved_lookup_report, tables)) == expected


def test_open_stay_report_excludes_discharged_and_flags_stays_over_21_days(run):
    open_stays = [
        stay(n, 30, admission_date=day(n), discharge_date=None) for n in (1, 8, 9, 31)
    ]
    report = run(
        reports.open_stay_report, {PATIENT_RAW: [*open_stays, *open_stays, stay(1, 30)]}
    )
    assert collect_rows(report) == [(day(30), "North", 2, 1, 21.5)]


def test_unbilled_ageing_uses_latest_record_per_stay(run):
    unbilled = [
        make_fact(days_ago, days_ago, -days_ago, -days_ago, cost=None)
        for days_ago in (30, 31, 60, 61, 90, 91)
    ]
    billed_later = [
        make_fact(1, 1, -99, -99, batch=-1, cost=None),
        make_fact(2, 1, -99, -99),
    ]
    ageing = run(
        reports.unbilled_stay_ageing, {FACT_TREATMENT: unbilled + billed_later}
    )
    assert collect_rows(ageing) == [(1, 7, 6, 5, 3, 1)]


def test_fact_deduplication_keeps_highest_patient_sk_then_fact_id(run):
    stays = [
        make_fact(1, 1, patient_sk=9),
        make_fact(2, 1, patient_sk=9),
        make_fact(3, 1),
        make_fact(4, 1, batch=1),
    ]
    removed = run(plans.fact_duplicate_removal, {FACT_TREATMENT: stays})
    assert collect_rows(removed, "treatment_fact_id", "kept_fact_id") == [
        (1, 2),
        (3, 2),
    ]


def test_backlog_reports_stale_layers_and_missed_days(run):
    tables = {
        PATIENT_FEED: make_delivery(1, 1, 5)
        + make_delivery(1, 3, 1)
        + make_delivery(99_999, 1, 1),
        PATIENT_RAW: [stay(1, 1, ingested_at=timestamp_at_hour(2))],
        PATIENT_CLEAN: [stay(1, 2)],
        FACT_TREATMENT: [make_fact(1, 1, batch=5, inserted_at=timestamp_at_hour(4))],
        DAILY_SUMMARY: [
            {"report_date": day(n), "updated_at": timestamp_at_hour(4)} for n in (3, 5)
        ],
    }
    assert collect_rows(run(quality.load_backlog_alert, tables)) == [
        (day(1), 2, 1, 0, 0, "bronze", True, 0),
        (day(2), 0, 0, 1, 0, "silver", False, 0),
        (day(5), 0, 0, 0, 1, "summary", False, 2),
    ]


def test_alert_defaults_to_current_date(spark):
    (today,) = spark.sql("SELECT current_date()").first()
    summary = [
        (report_date, 3, Decimal(1), Decimal(2))
        for report_date in (today, date(2000, 1, 1))
    ]
    expected = [(today, "Rows: 3, Total Cost: 1.00, Avg Stay: 2.00")]
    assert (
        collect_rows(build_summary_alerts(make_df(spark, DAILY_SUMMARY, summary)))
        == expected
    )


def test_anonymised_export_masks_hospital_before_suppressing_rows(spark, tmp_path):
    patients = {1: (90, 1), 2: (120, 1), 3: (49, 1), 4: (40, 2), 5: (50, 2)}
    stays = [
        make_fact(key, key, hospital_sk=hospital)
        for key, (_, hospital) in patients.items()
    ]
    tables = (
        make_df(spark, FACT_TREATMENT, [*stays, make_fact(6, 5, 1, 1, hospital_sk=2)]),
        make_df(
            spark,
            DIM_PATIENT,
            [(key, key, "", age, "F") for key, (age, _) in patients.items()],
        ),
    )
    # Dummy secrets, used only in this test.
    for secret in ("earlier", "later"):
        counts = export_anonymised_stays(*tables, str(tmp_path), secret, min_patients=2)
    assert counts == {"released": 4, "no_hospital": 2, "withheld": 2}
    tokens = [hashlib.sha256(f"later|{key}".encode()).hexdigest() for key in patients]
    released = read_table(spark, str(tmp_path), RELEASED_STAYS)
    expected = sorted(zip(tokens, [1, 1, None, None], [90, 90, 40, 40]))
    assert (
        collect_rows(released, "patient_token", "hospital_sk", "age_decade") == expected
    )
