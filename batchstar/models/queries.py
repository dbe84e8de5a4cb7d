"""Model entry points. Each takes a Spark session and a data directory, then trains and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.models.cost import predict_costs
from batchstar.models.forecast import forecast_admissions
from batchstar.models.readmission import predict_readmissions
from batchstar.models.segments import segment_patients
from batchstar.operators.batches import max_date_literal
from batchstar.reports.stays import daily_admissions, latest_stays
from batchstar.schemas import DIM_DATE, DIM_PATIENT, FACT_TREATMENT
from batchstar.sources.folder import read_table, read_tables

# Stays are reported weeks late, so the backtest ends well before the latest batch.
_BACKTEST_DAYS = 56


def treatment_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of each stay, including those not yet billed."""
    return predict_costs(read_table(spark, data_dir, FACT_TREATMENT))


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day readmission risk for each stay."""
    facts, dates, patients = read_tables(
        spark, data_dir, FACT_TREATMENT, DIM_DATE, DIM_PATIENT
    )
    return predict_readmissions(facts, dates, patients)


def admission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each hospital's daily admission forecast from eight weeks before the latest batch."""
    facts, dates = read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE)
    cutoff = F.date_sub(max_date_literal(facts), _BACKTEST_DAYS)
    return forecast_admissions(daily_admissions(facts, dates), cutoff)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five segments by healthcare utilisation."""
    return segment_patients(latest_stays(read_table(spark, data_dir, FACT_TREATMENT)))
