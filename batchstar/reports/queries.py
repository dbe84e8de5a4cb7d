"""Report entry points that take a Spark session and a data directory, such as a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchstar.operators.batches import collect_distinct_dates, max_date_literal
from batchstar.reports import capacity, costs, dashboard, journeys, population, stays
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
from batchstar.sources.folder import read_table, read_tables
from batchstar.sources.scratch import ScratchWarehouse


def kpi_cost_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total treatment cost by disease across all batches."""
    return dashboard.compute_cost_by_disease(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_DISEASE)
    )


def kpi_avg_stay_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean length of stay by hospital across all batches."""
    facts, hospitals = read_tables(spark, data_dir, FACT_TREATMENT, DIM_HOSPITAL)
    kpi_df = dashboard.compute_avg_stay_by_hospital(facts, hospitals)
    return kpi_df.withColumn("avg_stay_days", F.col("avg_stay_days").cast("double"))


def kpi_daily_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and discharges per calendar day across all batches."""
    return dashboard.compute_patient_flow(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE)
    )


def kpi_top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hospitals by patient count across all batches."""
    return dashboard.get_top_hospitals(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_HOSPITAL)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the four dashboard KPIs for the latest batch."""
    warehouse = ScratchWarehouse(spark)
    star_tables = read_tables(
        spark, data_dir, FACT_TREATMENT, DIM_HOSPITAL, DIM_DISEASE, DIM_DATE
    )
    dashboard.refresh_dashboard(warehouse, *star_tables)
    return dashboard.read_published_kpis(warehouse)


def daily_summary_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stakeholder alert for each loaded date that has a summary row."""
    summary, facts = read_tables(spark, data_dir, DAILY_SUMMARY, FACT_TREATMENT)
    return dashboard.build_summary_alerts(summary, *collect_distinct_dates(facts))


def stay_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table with one row per hospital stay, including its cost revisions."""
    warehouse = ScratchWarehouse(spark)
    stays.publish_stays(warehouse, read_table(spark, data_dir, FACT_TREATMENT))
    return warehouse.read(stays.STAYS)


def current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with their current attributes and version count."""
    return population.get_current_roster(read_table(spark, data_dir, DIM_PATIENT))


def patient_population_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient population by gender as of each past run date."""
    return population.compute_population_over_time(
        read_table(spark, data_dir, DIM_PATIENT)
    )


def patient_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending silver rows as new, changed or unchanged patients."""
    return population.classify_pending_changes(
        *read_tables(spark, data_dir, PATIENT_CLEAN, DIM_PATIENT)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients added, removed or changed between consecutive silver batches."""
    return population.diff_snapshots(read_table(spark, data_dir, PATIENT_CLEAN))


def calendar_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stays, patients and cost by discharge month, quarter and year."""
    return costs.compute_calendar_rollup(
        _stays(spark, data_dir), read_table(spark, data_dir, DIM_DATE)
    )


def hospital_disease_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays, cost and length of stay by hospital and disease, with all subtotals."""
    dimensions = read_tables(spark, data_dir, DIM_HOSPITAL, DIM_DISEASE)
    return costs.compute_hospital_disease_totals(_stays(spark, data_dir), *dimensions)


def cost_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays and cost by the patient's age band and gender when the stay was loaded."""
    return costs.compute_cost_by_demographic(
        *read_tables(spark, data_dir, FACT_TREATMENT, DIM_PATIENT)
    )


def top_diseases_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's top three diseases by cost, with their share of its total cost."""
    diseases = read_table(spark, data_dir, DIM_DISEASE)
    return costs.rank_diseases_by_cost(_stays(spark, data_dir), diseases)


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays that are high-cost outliers for their disease."""
    return costs.find_cost_outliers(_stays(spark, data_dir))


def patient_cost_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cost concentration by patient cost decile."""
    return costs.compute_cost_deciles(_stays(spark, data_dir))


def unbilled_stay_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital's unbilled stays and how long they have been outstanding."""
    facts, dates = read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE)
    return costs.compute_unbilled_ageing(
        stays.latest_stays(facts), dates, today=max_date_literal(facts)
    )


def open_stay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise open stays, which silver and gold exclude, by hospital and batch date."""
    return capacity.summarise_open_stays(read_table(spark, data_dir, PATIENT_RAW))


def weekday_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by admission weekday and discharge weekday."""
    dates = read_table(spark, data_dir, DIM_DATE)
    return capacity.compute_weekday_matrix(_read_dated_stays(spark, data_dir), dates)


def rolling_admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's daily admissions with trailing weekly and year-to-date totals."""
    facts, dates = read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE)
    return capacity.compute_admission_trend(stays.daily_admissions(facts, dates))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly inpatient count for each hospital."""
    return capacity.compute_bed_census(_read_dated_stays(spark, data_dir))


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of length of stay per hospital."""
    return capacity.compute_stay_percentiles(_stays(spark, data_dir))


def case_mix_adjusted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's actual bed days with those expected for its case mix."""
    hospitals = read_table(spark, data_dir, DIM_HOSPITAL)
    return capacity.compute_case_mix_ratio(_stays(spark, data_dir), hospitals)


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day readmission rates by hospital and discharge month."""
    return journeys.compute_monthly_readmissions(_read_dated_stays(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes of care."""
    return journeys.build_episodes(_read_dated_stays(spark, data_dir))


def hospital_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transfers between each pair of hospitals."""
    return journeys.compute_transfer_flows(_read_dated_stays(spark, data_dir))


def hospital_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's centrality as a destination in the transfer network."""
    return journeys.compute_transfer_centrality(_read_dated_stays(spark, data_dir))


def disease_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diseases that co-occur in the same patients, with their lift."""
    return journeys.compute_disease_cooccurrence(
        read_table(spark, data_dir, FACT_TREATMENT)
    )


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.latest_stays(read_table(spark, data_dir, FACT_TREATMENT))


def _read_dated_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.dated_stays(*read_tables(spark, data_dir, FACT_TREATMENT, DIM_DATE))
