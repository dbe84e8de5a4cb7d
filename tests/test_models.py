"""Test that the models beat naive baselines on held-out stays without data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchstar.models import queries
from batchstar.models.cost import predict_costs
from batchstar.models.forecast import forecast_admissions
from batchstar.models.readmission import predict_readmissions
from batchstar.models.segments import USAGE_FEATURES, segment_patients
from batchstar.operators.batches import max_date_literal
from batchstar.schemas import DIM_DATE, DIM_PATIENT, FACT_TREATMENT
from batchstar.sources.folder import read_table, read_tables
from batchstar.sql_twins import get_reference_sql
from tests.support import day, make_df, collect_rows, run_sql


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_cost_model_error_is_at_most_half_of_median_baseline(spark, sample_dir):
    stays = as_pandas(queries.treatment_cost_model(spark, sample_dir))
    actual = np.log(stays.treatment_cost.astype(float))
    is_test = stays.split == "test"
    error = (np.log(stays.predicted_cost) - actual)[is_test].abs().mean()
    baseline = (actual[stays.split == "train"].median() - actual)[is_test].abs().mean()
    assert error <= baseline / 2


def test_cost_model_scores_every_valid_stay_without_holdout_leakage(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, FACT_TREATMENT)
    factor = F.when(
        F.date_diff(max_date_literal(facts), "batch_date") < 4, 50
    ).otherwise(1)
    inflated = facts.withColumn("treatment_cost", F.col("treatment_cost") * factor)
    before, after = (
        dict(
            collect_rows(
                predict_costs(df, test_days=4), "treatment_fact_id", "predicted_cost"
            )
        )
        for df in (facts, inflated)
    )
    valid_filter = "stay_days >= 0 AND coalesce(treatment_cost, 1) > 0"
    stays = run_sql(
        awkward_dir, f"FROM ({get_reference_sql('latest_stays')}) WHERE {valid_filter}"
    )
    assert sorted(before) == sorted(stays["treatment_fact_id"].to_pylist())
    assert (
        all(0 < cost < np.inf for cost in before.values())
        and len(set(before.values())) > 1
    )
    assert after == pytest.approx(before)


def test_risk_ranks_readmitted_stays_higher(spark, sample_dir):
    scored = queries.readmission_risk_model(spark, sample_dir)
    labels = collect_rows(
        run_sql(sample_dir, get_reference_sql("readmitted_stays")),
        "treatment_fact_id",
        "returned",
    )
    assert collect_rows(scored, "treatment_fact_id", "readmitted") == labels

    stays = as_pandas(scored.where("split = 'test'"))
    risk_diffs = np.subtract.outer(
        *[stays.risk[stays.readmitted == label].values for label in (1, 0)]
    )
    roc_auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert roc_auc >= 0.6


def test_risk_ignores_later_stays(spark, sample_dir):
    facts, dates, patients = read_tables(
        spark, sample_dir, FACT_TREATMENT, DIM_DATE, DIM_PATIENT
    )
    earlier_dates = dates.where(
        F.date_diff(max_date_literal(facts), "date_value") > 100
    )
    earlier_facts = facts.join(
        earlier_dates, F.col("admission_date_sk") == F.col("date_sk"), "semi"
    )
    all_risks, earlier_risks = (
        dict(
            collect_rows(
                predict_readmissions(df, dates, patients), "treatment_fact_id", "risk"
            )
        )
        for df in (
            facts,
            earlier_facts.union(facts.withColumn("admission_date_sk", F.lit(-1))),
        )
    )
    assert 0 < len(earlier_risks) < len(all_risks)
    assert earlier_risks == pytest.approx(
        {key: all_risks[key] for key in earlier_risks}
    )


@pytest.mark.parametrize(
    "train_after_days", [8, 150], ids=["some history", "no history"]
)
def test_risk_model_scores_every_edge_case_stay(spark, awkward_dir, train_after_days):
    tables = read_tables(spark, awkward_dir, FACT_TREATMENT, DIM_DATE, DIM_PATIENT)
    stays = as_pandas(
        predict_readmissions(*tables, train_after_days, test_after_days=4)
    )
    assert len(stays) == len(run_sql(awkward_dir, get_reference_sql("dated_stays")))
    assert stays.risk.between(0, 1).all()


def test_forecast_beats_prior_year_mean_baseline(spark, large_dir):
    forecast = as_pandas(queries.admission_forecast(spark, large_dir))
    cutoff = forecast.forecast_date.min() - timedelta(days=1)
    latest_batch = run_sql(large_dir, "SELECT max(batch_date) FROM fact_treatment")
    assert collect_rows(latest_batch) == [(cutoff + timedelta(days=56),)]
    daily = run_sql(large_dir, get_reference_sql("daily_admissions")).to_pandas()
    history = daily[daily.admission_date <= cutoff]
    assert forecast.hospital_sk.value_counts().to_dict() == dict.fromkeys(
        history.hospital_sk, 28
    )
    admission_counts = dict(
        zip(zip(daily.hospital_sk, daily.admission_date), daily.admissions)
    )
    keys = zip(forecast.hospital_sk, forecast.forecast_date)
    assert list(forecast.actual) == [admission_counts.get(key, 0) for key in keys]

    totals = forecast.groupby("forecast_date")[["actual", "predicted"]].sum()
    mean = (
        history.admissions[history.admission_date > cutoff - timedelta(days=364)].sum()
        / 364
    )
    error = (totals.predicted - totals.actual).abs().mean()
    assert error <= 0.6 * (mean - totals.actual).abs().mean()


def test_forecast_follows_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    def seasonal_count(offset):
        return 1000 if day(offset).weekday() < 5 else 400

    history = [(1, day(n), seasonal_count(n) if n <= 0 else 5) for n in range(-200, 29)]
    history += [(2, day(n), seasonal_count(n) // 10) for n in range(-160, -146)]
    schema = {"hospital_sk": "bigint", "admission_date": "date", "admissions": "bigint"}
    admissions = make_df(spark, schema, [*history, (3, day(1), 1)])
    forecast = forecast_admissions(admissions, F.lit(day(0)))
    high_volume = [
        (1, day(n), 5, pytest.approx(seasonal_count(n), rel=0.01)) for n in range(1, 29)
    ]
    low_volume = [
        (2, day(n), 0, pytest.approx(seasonal_count(n) / 600, rel=0.1))
        for n in range(1, 29)
    ]
    assert collect_rows(forecast) == high_volume + low_volume


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, sample_dir):
    patients = as_pandas(queries.patient_segments(spark, sample_dir))
    points = np.log1p(patients[list(USAGE_FEATURES)].astype(float).values)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(patients.segment) == set(range(5))
    centroids = np.array(
        [points[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == patients.segment).mean() >= 0.95
    assert ((points - centroids[patients.segment]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()


def test_identical_patients_share_a_segment_and_negative_values_are_clipped(spark):
    stays = [
        {"patient_id": key, "stay_days": -2, "treatment_cost": None} for key in (1, 2)
    ]
    segments = segment_patients(make_df(spark, FACT_TREATMENT, stays))
    assert collect_rows(segments) == [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)]


def test_segment_usage_features_match_reference_sql_on_edge_cases(spark, awkward_dir):
    usage_sql = f"""
        SELECT patient_id, count(*), sum(greatest(stay_days, 0)), sum(greatest(treatment_cost, 0))
        FROM ({get_reference_sql("latest_stays")}) GROUP BY patient_id"""
    segments = queries.patient_segments(spark, awkward_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert collect_rows(segments.drop("segment")) == collect_rows(
        run_sql(awkward_dir, usage_sql)
    )
