"""Recommended Spark session settings. Job results do not depend on them."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Load timestamps are stored without a time zone, so all writers should use the same one.
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily load generates more classes than the default cache holds, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no session JARs, and the per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "batchstar") -> SparkSession.Builder:
    """A builder with `SETTINGS`. Master, memory and `spark.checkpoint.dir` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
