"""Patient population reports: current state, point-in-time history and changes between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label, concat_matching_labels
from batchstar.functions.measures import safe_divide
from batchstar.operators.intervals import compute_daily_totals
from batchstar.operators.scd2 import resolve_valid_periods
from batchstar.operators.skew import join_aggregate
from batchstar.plans.patients import PATIENT_VERSIONS
from batchstar.schemas import FEED_FIELDS

PLAUSIBLE_AGES = (0, 120)


def get_current_roster(patients: DataFrame) -> DataFrame:
    """Return each patient's current version, version count and first-seen date.

    If several versions are current, the one with the highest surrogate key is used.
    """
    version = F.struct("patient_sk", *PATIENT_VERSIONS.tracked, "valid_from")
    return (
        patients.groupBy("patient_id")
        .agg(
            F.max(F.when(F.col("is_current"), version)).alias("version"),
            F.count("*").alias("versions"),
            F.min("valid_from").alias("first_seen"),
        )
        .where(F.isnotnull("version"))
        .select("patient_id", "version.*", "versions", "first_seen")
    )


def compute_population_over_time(patients: DataFrame) -> DataFrame:
    """Compute patient count and mean plausible age by gender as of each `valid_from` date.

    Uses running totals that add a patient when a version starts and subtract them when it ends,
    so the work is not multiplied by the number of dates.
    """
    run_dates = patients.select(F.col("valid_from").alias("day")).distinct()
    end_date = run_dates.agg(F.date_add(F.max("day"), 1)).scalar()
    has_valid_age = F.col("age").between(*PLAUSIBLE_AGES)
    daily_totals = compute_daily_totals(
        resolve_valid_periods(patients, PATIENT_VERSIONS, carry=["gender", "age"]),
        ["gender"],
        F.col("valid_from"),
        F.least("valid_to", end_date),
        {
            "ages": F.when(has_valid_age, 1).otherwise(0),
            "years": F.when(has_valid_age, F.col("age")).otherwise(0),
        },
    )
    return daily_totals.join(run_dates, "day", "semi").select(
        F.col("day").alias("as_of_date"),
        "gender",
        F.col("open_spans").alias("patients"),
        safe_divide(F.col("years"), F.col("ages")).alias("avg_age"),
    )


def classify_pending_changes(silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Classify silver rows as new, changed or unchanged against the current versions.

    `strictly_changed` also flags a change between null and the default that replaces it in
    comparisons.
    """
    tracked = PATIENT_VERSIONS.tracked
    version = F.struct("patient_sk", *tracked, PATIENT_VERSIONS.state.alias("state"))
    current = (
        patients.where("is_current")
        .groupBy("patient_id")
        .agg(F.max(version).alias("stored"))
    )

    stored = F.col("stored")
    state = PATIENT_VERSIONS.state
    status = first_matching_label(
        {"new": stored.isNull(), "changed": state != stored["state"]}, "unchanged"
    )
    changed_cols = concat_matching_labels(
        {name: state[name] != stored["state"][name] for name in tracked}
    )
    strictly_changed = F.struct(*tracked) != F.struct(
        *[stored[name].alias(name) for name in tracked]
    )
    return silver.join(current, "patient_id", "left").select(
        "patient_id",
        "batch_date",
        stored["patient_sk"].alias("patient_sk"),
        status.alias("status"),
        F.when(stored.isNotNull(), changed_cols).alias("changed_columns"),
        F.when(stored.isNotNull(), strictly_changed).alias("strictly_changed"),
    )


def diff_snapshots(silver: DataFrame) -> DataFrame:
    """Return the patients added, removed or changed between consecutive silver batches.

    A single shuffle by patient detects all three: a row is an addition if the patient's previous
    row is not from the previous batch, and emits a removal if their next row is not from the next.
    """
    compare_cols = [name for name in FEED_FIELDS if name != "patient_id"]
    batch_window = Window.orderBy("batch_date")
    batches = (
        silver.select("batch_date")
        .distinct()
        .withColumn("earlier", F.lag("batch_date").over(batch_window))
        .withColumn("later", F.lead("batch_date").over(batch_window))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("batch_date")
    history_df = silver.withColumns(
        {
            "before": F.lag(F.struct("batch_date", *compare_cols)).over(patient_window),
            "next_seen": F.lead("batch_date").over(patient_window),
        }
    )

    in_previous_batch = F.col("before.batch_date").eqNullSafe(F.col("earlier"))
    changed_cols = concat_matching_labels(
        {name: ~F.col(name).eqNullSafe(F.col("before")[name]) for name in compare_cols}
    )
    upsert_event = F.struct(
        "batch_date",
        F.col("earlier").alias("previous_batch_date"),
        first_matching_label(
            {"added": ~in_previous_batch, "changed": changed_cols != ""}
        ).alias("change_type"),
        F.when(in_previous_batch, changed_cols).alias("changed_columns"),
    )
    removal_event = F.struct(
        F.col("later").alias("batch_date"),
        F.col("batch_date").alias("previous_batch_date"),
        F.when(~F.col("next_seen").eqNullSafe(F.col("later")), "removed").alias(
            "change_type"
        ),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    return (
        join_aggregate(history_df, batches, ["batch_date"])
        .select("patient_id", F.inline(F.array(upsert_event, removal_event)))
        .where(F.isnotnull("change_type") & F.isnotnull("previous_batch_date"))
        .select(
            "batch_date",
            "patient_id",
            "previous_batch_date",
            "change_type",
            "changed_columns",
        )
    )
