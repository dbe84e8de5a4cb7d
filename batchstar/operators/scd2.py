"""Type 2 slowly changing dimensions.

A dimension row is a version of an entity, valid from `valid_from` (inclusive) to `valid_to`
(exclusive). A snapshot has at most one row per entity and date, so a window over an entity's
snapshots is bounded by the number of dates, regardless of skew in the raw data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.operators.dedup import first_per_key
from batchstar.operators.intervals import max_previous_end
from batchstar.operators.numbering import number_rows
from batchstar.operators.skew import find_hot_keys, join_aggregate, salted_join
from batchstar.runtime import materialise, materialise_with_metrics

OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class Scd2Spec:
    """Versioning configuration for an SCD2 dimension.

    `tracked` maps each column whose change opens a new version to the default that replaces null
    in comparisons. With a default of None, null equals only null.
    """

    key: str
    entity: str
    tracked: Mapping[str, object]

    @property
    def columns(self) -> list[str]:
        return [
            self.key,
            self.entity,
            *self.tracked,
            "valid_from",
            "valid_to",
            "is_current",
        ]

    @cached_property
    def state(self) -> Column:
        """A struct of the tracked columns with null defaults applied, used for change detection."""
        return F.struct(
            *[
                F.coalesce(name, F.lit(default)).alias(name)
                for name, default in self.tracked.items()
            ]
        )


@dataclass(frozen=True)
class Scd2Changes:
    """The result of applying snapshots to a dimension."""

    closed: DataFrame
    """Newly expired versions, including any both opened and closed by these snapshots."""
    current: DataFrame
    """All versions that are current afterwards."""
    keyed_snapshots: DataFrame
    """The snapshot rows, each with the key of the version that was current after its date."""
    opened: int
    """The number of new versions."""
    ended: int
    """The number of previously current versions that were expired."""


def apply_snapshots(
    current: DataFrame, snapshots: DataFrame, spec: Scd2Spec, as_of: str, last_key: int
) -> Scd2Changes:
    """Apply the snapshots of any number of dates to the `current` versions in one pass.

    The result, including surrogate keys, matches applying each date in ascending order: each
    current version that differs from its entity's row is expired, and an entity left without a
    current version gets a new one. New keys follow `last_key`, ordered by date, then entity.
    Entities absent from a snapshot are unchanged.

    The dimension is joined to the snapshots once and the result is checkpointed, so the changes stay
    stable after being written. Extra columns of `current` are preserved, and are null in new rows.
    """
    runs = _compute_state_runs(snapshots, spec, as_of)
    is_current = F.col("is_current")
    joined_df, metrics = materialise_with_metrics(
        _expire_current_versions(current, runs.where("_first"), spec, last_key),
        ended=F.count_if(~is_current),
    )
    matched_versions = (
        joined_df.where("_matches")
        .groupBy(spec.entity)
        .agg(F.max(spec.key).alias(spec.key), F.max("_from").alias("valid_from"))
    )
    new_runs = (
        runs.join(matched_versions.select(spec.entity, spec.key), spec.entity, "left")
        .where(F.isnull(spec.key) | ~F.col("_first"))
        .drop(spec.key, "_first")
    )
    keyed_runs, opened_count = number_rows(
        new_runs, ["valid_from", spec.entity], spec.key, last_key
    )

    existing_versions = joined_df.drop("_from", "_until", "_matches")
    versions = existing_versions.unionByName(
        _runs_to_versions(keyed_runs, spec), allowMissingColumns=True
    )
    run_starts = (
        keyed_runs.select(*matched_versions.columns)
        .union(matched_versions)
        .withColumnRenamed("valid_from", as_of)
    )
    return Scd2Changes(
        closed=versions.where(~is_current),
        current=versions.where(is_current),
        keyed_snapshots=_with_run_key(snapshots, run_starts, spec, as_of),
        opened=opened_count,
        ended=metrics["ended"],
    )


def revise_history(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, as_of: str, last_key: int
) -> DataFrame:
    """Recompute the history from the snapshots, as a replacement for `versions`.

    A version with an unchanged start date keeps its extra columns and its surrogate key, so
    foreign keys in fact tables remain valid.
    """
    join_keys = ["valid_from", spec.entity]
    existing_keys = versions.drop(*spec.tracked, "valid_to", "is_current")
    existing_keys = first_per_key(existing_keys, join_keys, [F.desc(spec.key)])
    runs = materialise(
        _compute_state_runs(snapshots, spec, as_of).join(
            existing_keys, join_keys, "left"
        )
    )
    new_runs = number_rows(
        runs.where(F.isnull(spec.key)), join_keys, spec.key, last_key
    ).rows
    return _runs_to_versions(
        runs.where(F.isnotnull(spec.key)).unionByName(new_runs), spec
    )


def rebuild_history(snapshots: DataFrame, spec: Scd2Spec, as_of: str) -> DataFrame:
    """Rebuild the dimension from all snapshots, with surrogate keys starting at 1."""
    runs = _compute_state_runs(snapshots, spec, as_of)
    return _runs_to_versions(
        number_rows(runs, ["valid_from", spec.entity], spec.key).rows, spec
    )


def _compute_state_runs(snapshots: DataFrame, spec: Scd2Spec, as_of: str) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an entity's state is unchanged.

    A run takes the values of its first row and starts at `valid_from`. `_until` is the start of
    the next run, or null for the last. `_first` marks the entity's earliest run.
    """
    entity_window = Window.partitionBy(spec.entity).orderBy("valid_from")
    return (
        snapshots.select(spec.entity, *spec.tracked, F.col(as_of).alias("valid_from"))
        .withColumn("_before", F.lag(spec.state).over(entity_window))
        .where(~spec.state.eqNullSafe(F.col("_before")))
        .withColumns(
            {
                "_first": F.isnull("_before"),
                "_until": F.lead("valid_from").over(entity_window),
            }
        )
        .drop("_before")
    )


def _runs_to_versions(keyed_runs: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Convert state runs with surrogate keys into dimension rows."""
    versions = keyed_runs.withColumns(
        {
            "valid_to": F.coalesce("_until", F.lit(OPEN_END_DATE)),
            "is_current": F.isnull("_until"),
        }
    )
    extra_columns = versions.drop(*spec.columns, "_first", "_until").columns
    return versions.select(*spec.columns, *[f"`{name}`" for name in extra_columns])


def _expire_current_versions(
    current: DataFrame, first_runs: DataFrame, spec: Scd2Spec, last_key: int
) -> DataFrame:
    """Return all `current` versions, expiring those that are superseded.

    A version expires at the start of its entity's first run or, if it `_matches` that run, at its
    end. Keys increment from 1, so `last_key` bounds the row count and a small value rules out skew.
    """
    incoming = first_runs.select(
        spec.entity,
        spec.state.alias("_state"),
        F.col("valid_from").alias("_from"),
        "_until",
    )
    state_matches = spec.state == F.col("_state")
    expiry_date = F.when(state_matches, F.col("_until")).otherwise(F.col("_from"))
    updates = {
        "valid_to": F.coalesce(expiry_date, "valid_to"),
        "is_current": expiry_date.isNull(),
        "_matches": state_matches,
    }
    joined_df = salted_join(current, incoming, [spec.entity], "left", max_rows=last_key)
    return joined_df.withColumns(updates).drop("_state")


def _with_run_key(
    df: DataFrame, run_starts: DataFrame, spec: Scd2Spec, as_of: str
) -> DataFrame:
    """Add each row's surrogate key by unioning with `run_starts` and forward-filling per entity."""
    entity_window = Window.partitionBy(spec.entity).orderBy(
        as_of, F.asc_nulls_first("_is_row")
    )
    return (
        df.withColumn("_is_row", F.lit(True))
        .unionByName(run_starts, allowMissingColumns=True)
        .withColumn(spec.key, F.last(spec.key, ignorenulls=True).over(entity_window))
        .where("_is_row")
        .drop("_is_row")
    )


def resolve_valid_periods(
    dimension: DataFrame, spec: Scd2Spec, carry: Sequence[str] = ()
) -> DataFrame:
    """Resolve a possibly inconsistent history into non-overlapping validity periods.

    Where versions overlap, the highest key takes precedence; empty and inverted intervals are
    ignored. The result has the entity, `valid_from`, `valid_to`, and the selected version's key and
    `carry` columns. Identical intervals are deduplicated first, so the cost per entity is bounded
    by its date range rather than its version count. Each period is compared only with its own group
    of overlapping intervals, which in a consistent history contains a single interval.
    """
    starts_group = ~(F.col("_from") < max_previous_end([spec.entity], "_from", "_to"))
    entity_window = Window.partitionBy(spec.entity).orderBy("_from", "_to")
    intervals = (
        dimension.where(F.col("valid_from") < F.col("valid_to"))
        .groupBy(
            spec.entity,
            F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"),
        )
        .agg(F.max(F.struct(spec.key, *carry)).alias("_version"))
        .withColumn("_stretch", starts_group)
        .withColumn("_stretch", F.count_if("_stretch").over(entity_window))
    )
    group_keys = [spec.entity, "_stretch"]
    group_window = Window.partitionBy(*group_keys).orderBy("valid_from")
    periods = (
        intervals.select(
            *group_keys, F.explode(F.array("_from", "_to")).alias("valid_from")
        )
        .withColumn("valid_to", F.lead("valid_from").over(group_window))
        .where(F.col("valid_from") < F.col("valid_to"))
    )
    return (
        periods.join(intervals, group_keys)
        .where(
            (F.col("_from") <= F.col("valid_from"))
            & (F.col("valid_to") <= F.col("_to"))
        )
        .groupBy(spec.entity, "valid_from", "valid_to")
        .agg(F.max("_version").alias("_version"))
        .select(spec.entity, "valid_from", "valid_to", "_version.*")
    )


def lookup_key_as_of(
    df: DataFrame, dimension: DataFrame, spec: Scd2Spec, as_of: str, output_column: str
) -> DataFrame:
    """Add the surrogate key valid on each row's date as `output_column`, or null if there is none.

    A range join compares each row with every period of its entity. For hot entities, the lookup
    runs once per distinct date instead and the results are joined back to the rows.
    """
    periods = resolve_valid_periods(dimension, spec).toDF(
        "_entity", "_from", "_to", output_column
    )
    hot_keys = find_hot_keys(df, [spec.entity])
    if hot_keys is not None:
        periods = materialise(periods)

    def join_periods(dated_df: DataFrame) -> DataFrame:
        day = F.col(as_of)
        join_conditions = [
            F.col(spec.entity) == F.col("_entity"),
            F.col("_from") <= day,
            day < F.col("_to"),
        ]
        return dated_df.join(periods, join_conditions, "left").drop(
            "_entity", "_from", "_to"
        )

    if hot_keys is None:
        return join_periods(df)
    skewed_df, non_skewed_df = (
        df.join(hot_keys, spec.entity, how) for how in ("semi", "anti")
    )
    key_lookup = join_periods(skewed_df.select(spec.entity, as_of).distinct())
    keyed_skewed_df = join_aggregate(
        skewed_df, key_lookup, [spec.entity, as_of], "left"
    )
    return (
        join_periods(non_skewed_df)
        .unionByName(keyed_skewed_df)
        .select(*df.columns, output_column)
    )


def repair_history(dimension: DataFrame, spec: Scd2Spec) -> tuple[DataFrame, DataFrame]:
    """Rebuild a contiguous history per entity using only the versions' start dates.

    Versions with the same start date are deduplicated to the highest key, and versions unchanged
    from their predecessor are dropped. Returns the repaired dimension and a map from each
    `removed_key` to the `surviving_key` that now covers its start date.
    """
    entity_window = Window.partitionBy(spec.entity).orderBy("valid_from")
    is_change = ~spec.state.eqNullSafe(F.lag(spec.state).over(entity_window))
    daily_versions = materialise(
        first_per_key(dimension, [spec.entity, "valid_from"], [F.desc(spec.key)])
        .withColumn("_change_key", F.when(is_change, F.col(spec.key)))
        .withColumn(
            "surviving_key", F.last("_change_key", ignorenulls=True).over(entity_window)
        )
    )
    next_valid_from = F.lead("valid_from").over(entity_window)
    retained_versions = daily_versions.where(F.isnotnull("_change_key")).withColumn(
        "_until", next_valid_from
    )
    retained_versions = retained_versions.drop("_change_key", "surviving_key")

    join_keys = [spec.entity, "valid_from"]
    surviving_keys = daily_versions.select(*join_keys, "surviving_key")
    key_map = (
        salted_join(dimension.select(*join_keys, spec.key), surviving_keys, join_keys)
        .where(F.col(spec.key) != F.col("surviving_key"))
        .select(F.col(spec.key).alias("removed_key"), "surviving_key")
    )
    return _runs_to_versions(retained_versions, spec), key_map


def rollback_versions(dimension: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Remove the versions opened on the given dates and reopen those closed on them."""
    should_reopen = F.col("valid_to").isin(*dates)
    return dimension.where(
        ~F.col("valid_from").isin(*dates).eqNullSafe(True)
    ).withColumns(
        {
            "valid_to": F.when(should_reopen, OPEN_END_DATE).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.when(should_reopen, True).otherwise(F.col("is_current")),
        }
    )
