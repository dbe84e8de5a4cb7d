"""Insert-only dimensions of the star schema: hospitals, diseases and dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.functions.dates import calendar_attributes
from batchstar.operators.dimensions import unseen_members
from batchstar.operators.numbering import number_rows
from batchstar.runtime import CountedDataFrame
from batchstar.schemas import DIM_DATE, DIM_DISEASE, DIM_HOSPITAL, Table
from batchstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per `member`, populated from the silver `sources` columns.

    Null never matches an existing member, so every batch containing a null inserts a row for it,
    unless `skip_null` is set. Facts never reference these rows.
    """

    table: Table
    member: str
    sources: tuple[str, ...]
    attributes: Callable[[Column], dict[str, Column]] = lambda member: {}
    skip_null: bool = False


HOSPITALS = Dimension(DIM_HOSPITAL, "hospital_name", ("hospital",))
DISEASES = Dimension(DIM_DISEASE, "disease_name", ("disease",))
DATES = Dimension(
    DIM_DATE, "date_value", ("admission_date", "discharge_date"), calendar_attributes
)
DIMENSIONS = (HOSPITALS, DISEASES, DATES)


def backfill_keys(
    warehouse: Warehouse,
    table: Table,
    order_by: Sequence[Column | str],
    only: Column | None = None,
) -> range:
    """Fill null surrogate keys with consecutive values in `order_by` order.

    `only` optionally restricts the rows to backfill. New keys start after the current maximum to
    avoid collisions. Returns the range of assigned keys, which is usually empty; its `stop` is
    always the next available key.
    """
    existing_df = warehouse.read_whole(table)
    needs_key = F.isnull(table.key) if only is None else F.isnull(table.key) & only
    max_key_expr = F.coalesce(F.max(table.key), F.lit(0))
    max_key, missing_count = existing_df.agg(
        max_key_expr, F.count_if(needs_key)
    ).first()
    if missing_count:
        backfilled_df = number_rows(
            existing_df.where(needs_key), order_by, table.key, after=max_key
        ).rows
        warehouse.rewrite(
            table, existing_df.where(~needs_key).unionByName(backfilled_df)
        )
    return range(max_key + 1, max_key + missing_count + 1)


def backfill_member_keys(warehouse: Warehouse, table: Table, member_col: str) -> range:
    """Backfill surrogate keys in member order, skipping null members, which never match a lookup."""
    tie_breakers = [
        F.asc_nulls_last(name)
        for name in table.columns
        if name not in (table.key, member_col)
    ]
    return backfill_keys(
        warehouse, table, [member_col, *tie_breakers], only=F.isnotnull(member_col)
    )


def build_new_members(
    dimension: Dimension, existing_df: DataFrame, silver: DataFrame, after: int
) -> CountedDataFrame:
    """Build the new dimension rows from `silver`, assigning keys in `added_on` batch order."""
    member_col = dimension.member
    new_members_df = unseen_members(
        silver, dimension.sources, existing_df, member_col, "batch_date"
    )
    if dimension.skip_null:
        new_members_df = new_members_df.where(F.isnotnull(member_col))
    enriched_df = new_members_df.withColumns(dimension.attributes(F.col(member_col)))
    order_by = ["added_on", F.asc_nulls_last(member_col)]
    return number_rows(enriched_df, order_by, dimension.table.key, after)


def merge_dimension(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> CountedDataFrame:
    """Insert the members in `silver` that are missing from the dimension; return the new rows."""
    table = dimension.table
    warehouse.ensure(table)
    next_key = backfill_member_keys(warehouse, table, dimension.member).stop
    new_members = build_new_members(
        dimension, warehouse.read(table), silver, after=next_key - 1
    )
    if new_members.size:
        warehouse.append(table, new_members.rows)
    return new_members
