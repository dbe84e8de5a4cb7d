"""Skew-resistant joins and window functions.

The operators detect hot keys first and fall back to a plain join or window if there are none.
Hot key detection only affects partitioning; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchstar.operators.numbering import number_rows
from batchstar.runtime import materialise_counted

# A key with more rows than this is split into buckets of about this size.
HOT_KEY_ROWS = 100_000
# A narrow table is broadcast only if its measured row count is within this limit.
MAX_BROADCAST_ROWS = 500_000

_SAMPLES_PER_SALT_BUCKET = 50
# More salt buckets than shuffle tasks would only add replication on the other side of a join.
_MAX_SALT_BUCKETS = 100_000


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count `size` is within the limit."""
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with their salt bucket counts as `_pieces`.

    Row counts are estimated from a small sample, so detection costs a scan of the key columns and
    a minimal shuffle. Returns None if no key is hot.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / HOT_KEY_ROWS)
    bucket_count = F.least(
        F.ceil(F.count("*") / (fraction * HOT_KEY_ROWS)), F.lit(_MAX_SALT_BUCKETS)
    )
    hot_keys, hot_key_count = materialise_counted(
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(bucket_count.alias("_pieces"))
        .where(F.col("_pieces") > 1)
    )
    return broadcast_if_small(hot_keys, hot_key_count) if hot_key_count else None


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on `keys`, salting any hot keys in `rows`.

    The rows of a hot key are hashed into salt buckets, and the few matching rows of `other` are
    replicated to each bucket. Apart from `keys`, the two sides must not share column names.

    Hot key detection evaluates `rows` an extra time. This is avoided if `max_rows` gives a small
    upper bound on the row count, or `drawn_from` provides a source table to sample instead.
    """
    is_small = max_rows is not None and max_rows <= HOT_KEY_ROWS
    hot_keys = (
        None
        if is_small
        else find_hot_keys(rows if drawn_from is None else drawn_from, keys)
    )
    if hot_keys is None:
        return _join_preserving_column_order(rows, other, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _join_preserving_column_order(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    bucket_count = F.coalesce("_pieces", F.lit(1))
    rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), bucket_count))
    other = add_salt(
        other, F.explode(F.sequence(F.lit(0).cast("bigint"), bucket_count - 1))
    )
    return _join_preserving_column_order(rows, other, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _join_preserving_column_order(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on column names without moving the join keys to the front."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key) == F.col(other_key) for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    other: DataFrame,
    other_size: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table of at most `other_size` rows, broadcasting if small and salting otherwise."""
    if other_size <= MAX_BROADCAST_ROWS:
        return _join_preserving_column_order(rows, F.broadcast(other), keys, how)
    return salted_join(rows, other, keys, how)


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow per-key aggregate back to the rows it was computed from.

    Spark cannot know an aggregate's size in advance and would shuffle all rows on potentially
    low-cardinality keys. The summary is materialised and counted first to choose the join strategy.
    """
    return broadcast_or_salted_join(rows, *materialise_counted(summary), keys, how)


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    previous: Mapping[str, Column | str] | None = None,
    following: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add `lag` and `lead` columns over a window partitioned by non-null `keys`.

    `previous` and `following` map new column names to the lag and lead inputs. Rows of hot keys are
    numbered in parallel and split into blocks. Boundary rows are replicated into the adjacent
    block, so the results stay correct across block boundaries.
    """

    def apply_lag_lead(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = {
            name: F.lag(value).over(window) for name, value in (previous or {}).items()
        }
        leads = {
            name: F.lead(value).over(window)
            for name, value in (following or {}).items()
        }
        return df.withColumns(lags | leads)

    key_window = Window.partitionBy(*keys).orderBy(*order)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return apply_lag_lead(rows, key_window)

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("_position") + offset) / HOT_KEY_ROWS)

    numbered_df = number_rows(
        rows.join(hot_keys, list(keys), "semi"), [*keys, *order], "_position"
    ).rows
    block_ids = F.explode(
        F.array_distinct(F.array(get_block_id(-1), get_block_id(0), get_block_id(1)))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    skewed_df = (
        apply_lag_lead(numbered_df.withColumn("_block", block_ids), block_window)
        .where(F.col("_block") == get_block_id(0))
        .drop("_block", "_position")
    )
    non_skewed_df = rows.join(hot_keys, list(keys), "anti").select(*rows.columns)
    return apply_lag_lead(non_skewed_df, key_window).unionByName(skewed_df)
