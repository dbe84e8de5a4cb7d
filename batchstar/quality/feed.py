"""Data quality checks that run on deliveries and uploads before they are loaded."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.functions.measures import sum_if
from batchstar.functions.parsing import parse_as, parse_columns, present
from batchstar.operators.skew import join_aggregate
from batchstar.plans.gate import Gate, usable_records
from batchstar.schemas import FEED_FIELDS
from batchstar.sources.uploads import parse_uploads, explode_records

DELIVERY_KEY = ("batch_date", "delivered_at")


def profile_fields(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable, padded and distinct values per delivery and field.

    Rows are pre-aggregated by value, so each distinct string is checked only once.
    """
    value_counts = (
        feed.unpivot(list(DELIVERY_KEY), list(FEED_FIELDS), "field_name", "text")
        .groupBy(*DELIVERY_KEY, "field_name", present(F.col("text")).alias("text"))
        .agg(F.count("*").alias("copies"))
    )
    text = F.col("text")
    is_unparseable = F.coalesce(
        *[
            F.when(F.col("field_name") == name, parse_as(text, data_type).isNull())
            for name, data_type in FEED_FIELDS.items()
            if data_type != "string"
        ]
    )
    return value_counts.groupBy(*DELIVERY_KEY, "field_name").agg(
        F.sum("copies").alias("total_rows"),
        sum_if(text.isNull(), "copies").alias("missing_rows"),
        sum_if(text.isNotNull() & is_unparseable, "copies").alias("unreadable_rows"),
        sum_if(text != F.trim(text), "copies").alias("padded_rows"),
        F.count(text).alias("distinct_values"),
        F.max(F.length(text)).alias("max_length"),
    )


def validate_deliveries(feed: DataFrame, gate: Gate = Gate()) -> DataFrame:
    """Apply the quality `gate` to each delivery, using only previously accepted ones as history.

    A delivery that passes is 'late' if a newer date was accepted first, and otherwise 'ok'. Each
    verdict depends on the earlier ones, so the per-delivery counts are evaluated sequentially.
    """
    parsed = feed.withColumns(parse_columns(FEED_FIELDS))
    counts = parsed.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("records"), usable_records().alias("usable_records")
    )
    deliveries = counts.toArrow().sort_by(
        [(name, "ascending") for name in reversed(DELIVERY_KEY)]
    )
    accepted_counts, baselines, verdicts = {}, [], []
    for delivery in deliveries.to_pylist():
        batch_date = delivery["batch_date"]
        usable_count = delivery["usable_records"]
        baseline, rejection_reason = gate.judge(
            batch_date, usable_count, accepted_counts
        )
        if not rejection_reason:
            accepted_counts[batch_date] = usable_count
        baselines.append(baseline)
        verdicts.append(
            rejection_reason or ("late" if batch_date < max(accepted_counts) else "ok")
        )
    results = deliveries.append_column(
        "baseline_records", pa.array(baselines, pa.float64())
    )
    results = results.append_column("verdict", pa.array(verdicts, pa.string()))
    schema = f"{counts.schema.toDDL()}, baseline_records double, verdict string"
    return feed.sparkSession.createDataFrame(results, schema)


def detect_header_drift(uploads: DataFrame) -> DataFrame:
    """Compare upload headers with the feed schema and count records with too few or many fields."""
    expected_header = F.lit(list(FEED_FIELDS))
    header = F.coalesce("header", F.array())
    status = first_matching_label(
        {
            "empty": F.isnull("header"),
            "ok": header == expected_header,
            "reordered": F.sort_array(header) == F.sort_array(expected_header),
        },
        "drifted",
    )
    extra_columns = F.filter(header, lambda name: ~name.isin(*FEED_FIELDS))
    files = parse_uploads(uploads).select(
        "file_id",
        status.alias("status"),
        F.array_join(F.array_except(expected_header, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        F.size(header).alias("width"),
        "records",
    )
    return (
        explode_records(files)
        .withColumn("fields", F.array_size("fields"))
        .groupBy("file_id", "status", "missing_columns", "extra_columns")
        .agg(
            F.count("fields").alias("records"),
            F.count_if(F.col("fields") < F.col("width")).alias("short_records"),
            F.count_if(F.col("fields") > F.col("width")).alias("long_records"),
        )
    )


def diff_deliveries(feed: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between a delivery and the one it replaces.

    Each row counts as new for its own delivery and as old for the next delivery of the same date,
    so one aggregation compares all pairs. Dates delivered only once are dropped before the shuffle.
    """
    batch_window = Window.partitionBy("batch_date").orderBy("delivered_at")
    deliveries = (
        feed.select(*DELIVERY_KEY)
        .distinct()
        .withColumn(
            "new_in",
            F.when(F.row_number().over(batch_window) > 1, F.col("delivered_at")),
        )
        .withColumn("old_in", F.lead("delivered_at").over(batch_window))
    )
    diff_sides = F.posexplode(F.array("old_in", "new_in")).alias("side", "delivered_at")
    return (
        join_aggregate(feed, deliveries, DELIVERY_KEY)
        .select("batch_date", diff_sides, *FEED_FIELDS)
        .where(F.isnotnull("delivered_at"))
        .groupBy(*DELIVERY_KEY, *FEED_FIELDS)
        .agg(
            F.count_if(F.col("side") == 0).alias("old_copies"),
            F.count_if(F.col("side") == 1).alias("new_copies"),
        )
        .where(F.col("old_copies") != F.col("new_copies"))
    )
