"""Column expressions that map named conditions to audit labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default` if none is true."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or '' if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
