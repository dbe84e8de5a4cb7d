"""The four dashboard KPIs and the daily stakeholder message.

The KPIs do not deduplicate their input. Across several batches, a stay counts once per batch it
appears in; within one batch, as in `refresh_dashboard`, it counts once. Keys that share a name are
aggregated together, and facts with no matching dimension row are excluded.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.measures import MONEY_TOTAL_TYPE, decimal_divide, sum_money
from batchstar.operators.batches import max_date_literal
from batchstar.runtime import run_concurrently
from batchstar.schemas import Table
from batchstar.sources.warehouse import Warehouse

COST_BY_DISEASE = Table(
    "mart",
    "cost_by_disease",
    {
        "disease_name": "string",
        "total_treatment_cost": MONEY_TOTAL_TYPE,
        "batch_date": "date",
    },
)
AVG_STAY_BY_HOSPITAL = Table(
    "mart",
    "avg_stay_by_hospital",
    {"hospital_name": "string", "avg_stay_days": "decimal(18,2)", "batch_date": "date"},
)
PATIENT_FLOW = Table(
    "mart",
    "patient_flow",
    {
        "date_value": "date",
        "admitted": "bigint",
        "discharged": "bigint",
        "batch_date": "date",
    },
)
TOP_HOSPITALS = Table(
    "mart",
    "top_hospitals",
    {
        "position": "int",
        "hospital_name": "string",
        "patients": "bigint",
        "batch_date": "date",
    },
)


def compute_cost_by_disease(facts: DataFrame, diseases: DataFrame) -> DataFrame:
    """Compute the fact row count and total cost per disease name."""
    totals_by_key = facts.groupBy("disease_sk").agg(
        F.count("*").alias("listings"), F.sum("treatment_cost").alias("cost")
    )
    return (
        totals_by_key.join(diseases, "disease_sk")
        .groupBy("disease_name")
        .agg(
            F.sum("listings").alias("fact_rows"),
            sum_money("cost").alias("total_treatment_cost"),
        )
    )


def compute_avg_stay_by_hospital(facts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute the fact row count and mean length of stay (unrounded decimal) per hospital name."""
    totals_by_key = facts.groupBy("hospital_sk").agg(
        F.count("*").alias("listings"), F.sum("stay_days").alias("days")
    )
    return (
        totals_by_key.join(hospitals, "hospital_sk")
        .groupBy("hospital_name")
        .agg(
            F.sum("listings").alias("fact_rows"),
            decimal_divide(F.sum("days"), F.sum("listings")).alias("avg_stay_days"),
        )
    )


def compute_patient_flow(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count admissions and discharges per calendar day in a single scan of the fact table."""
    events = F.posexplode(F.array("admission_date_sk", "discharge_date_sk"))
    is_admission = F.col("role") == 0
    totals_by_key = (
        facts.select(events.alias("role", "date_sk"))
        .groupBy("date_sk")
        .agg(
            F.count_if(is_admission).alias("in"), F.count_if(~is_admission).alias("out")
        )
    )
    return (
        totals_by_key.join(dates, "date_sk")
        .groupBy("date_value")
        .agg(F.sum("in").alias("admitted"), F.sum("out").alias("discharged"))
    )


def get_top_hospitals(
    facts: DataFrame, hospitals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` hospital names by distinct patient count, breaking ties by name."""
    order_by = [F.desc("patients"), F.asc_nulls_last("hospital_name")]
    top_rows = (
        facts.join(hospitals, "hospital_sk")
        .groupBy("hospital_name")
        .agg(F.count_distinct("patient_id").alias("patients"))
        .orderBy(*order_by)
        .limit(top_n)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def refresh_dashboard(
    warehouse: Warehouse,
    facts: DataFrame,
    hospitals: DataFrame,
    diseases: DataFrame,
    dates: DataFrame,
    batch_date: date | None = None,
) -> None:
    """Overwrite the four KPI tables with the results for one batch, by default the latest."""
    snapshot_date = F.lit(batch_date) if batch_date else max_date_literal(facts)
    snapshot = facts.where(F.col("batch_date") == snapshot_date)

    def publish(table: Table, kpi_df: DataFrame) -> None:
        warehouse.ensure(table)
        warehouse.overwrite(table, kpi_df.withColumn("batch_date", snapshot_date))

    run_concurrently(
        warehouse.spark,
        partial(publish, COST_BY_DISEASE, compute_cost_by_disease(snapshot, diseases)),
        partial(
            publish,
            AVG_STAY_BY_HOSPITAL,
            compute_avg_stay_by_hospital(snapshot, hospitals),
        ),
        partial(publish, PATIENT_FLOW, compute_patient_flow(snapshot, dates)),
        partial(publish, TOP_HOSPITALS, get_top_hospitals(snapshot, hospitals)),
    )


def read_published_kpis(warehouse: Warehouse) -> DataFrame:
    """Union the four KPI tables in long format: `kpi`, `label`, `value` and `batch_date`."""

    def read_kpi(kpi: str, table: Table, label_col: str, value_col: str) -> DataFrame:
        return warehouse.read(table).select(
            F.lit(kpi).alias("kpi"),
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast(MONEY_TOTAL_TYPE).alias("value"),
            "batch_date",
        )

    kpi_dfs = [
        read_kpi(
            "cost_by_disease", COST_BY_DISEASE, "disease_name", "total_treatment_cost"
        ),
        read_kpi(
            "avg_stay_by_hospital",
            AVG_STAY_BY_HOSPITAL,
            "hospital_name",
            "avg_stay_days",
        ),
        read_kpi("admitted", PATIENT_FLOW, "date_value", "admitted").where("value > 0"),
        read_kpi("discharged", PATIENT_FLOW, "date_value", "discharged").where(
            "value > 0"
        ),
        read_kpi("top_hospitals", TOP_HOSPITALS, "hospital_name", "patients"),
    ]
    return reduce(DataFrame.unionByName, kpi_dfs)


def build_summary_alerts(summary: DataFrame, *report_dates: date) -> DataFrame:
    """Build the stakeholder message for each report date (default: today) that has a summary row.

    This does not send anything. The message is null if any metric is null, which prevents
    incomplete reports from being sent.
    """

    def format_metric(label: str, column: str) -> Column:
        return F.concat(F.lit(label), F.col(column).cast("string"))

    message = F.concat(
        format_metric("Rows: ", "total_rows_processed"),
        format_metric(", Total Cost: ", "total_treatment_cost"),
        format_metric(", Avg Stay: ", "avg_stay_days"),
    )
    summary_rows = summary.where(
        F.col("report_date").isin(*report_dates or [F.current_date()])
    )
    return summary_rows.select("report_date", message.alias("message"))
