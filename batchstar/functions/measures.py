"""Shared aggregates that keep null handling and rounding consistent across metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, ignoring nulls, or 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def decimal_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to 18 decimal places, for rounding without floating-point error."""
    return F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum `weight_col` where `condition` is true, as a `count_if` for pre-aggregated rows."""
    return F.coalesce(F.sum(F.when(condition, F.col(weight_col))), F.lit(0))


def grouping_level(names: dict[int, str]) -> Column:
    """Return the level name of a cube or rollup row, given a name for each `grouping_id`."""
    return F.coalesce(
        *[F.when(F.grouping_id() == level, name) for level, name in names.items()]
    )
