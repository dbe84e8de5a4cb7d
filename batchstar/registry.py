"""Registry of all queries and streams, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchstar.identity import queries as identity
from batchstar.models import queries as models
from batchstar.plans import queries as plans
from batchstar.quality import queries as quality
from batchstar.reports import queries as reports
from batchstar.schemas import FACT_TREATMENT, FEED_FILES, PATIENT_CLEAN, PATIENT_RAW
from batchstar.streaming import bronze, facts, patients, silver, totals
from batchstar.streaming import queries as streaming

# The public functions of the `queries` modules. Each takes a Spark session and a table directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, quality, reports, identity, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its source table and the function that starts it.
STREAMS = {
    "bronze": (FEED_FILES, bronze.stream_uploads),
    "silver": (PATIENT_RAW, silver.stream_silver),
    "patients": (PATIENT_CLEAN, patients.stream_patients),
    "facts": (PATIENT_CLEAN, facts.stream_facts),
    "summary": (FACT_TREATMENT, totals.stream_summary),
    "admissions": (PATIENT_RAW, totals.stream_admissions),
}
