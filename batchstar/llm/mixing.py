"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm.columns import (
    nest_row,
    deterministic_uniform,
    unnest_row,
    word_count,
)
from batchstar.operators.numbering import number_rows
from batchstar.operators.skew import broadcast_or_salted_join
from batchstar.runtime import materialise_counted, stored

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name, falling back to `default`. A None key matches the null source."""
    _validate_weights([*weights.values(), default])
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""
    _validate_weights(cycle)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources, [F.col("source").asc_nulls_last()], "turn", after=-1
        ).rows
        weight = F.lit([float(w) for w in cycle])[F.col("turn") % len(cycle)]
        return numbered.withColumn("weight", weight).drop("turn")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    keep_unused: bool = False,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents to the target source weights, returning one row per sampled copy.

    `budget` times the corpus token count is allocated to sources by weight. Each target is capped
    at `max_rate` times the source size, and the excess is redistributed by weight to sources below
    their cap. A source's sampling rate is its target divided by its size. Each document is emitted
    floor(rate) times, plus once if a hash of `seed`, id and text is below the rate's fractional part.

    Adds the document's `size` in tokens (its word count, unless `size` is given), its source's
    `source_size`, `target` and `rate`, and a 1-based `copy` number. With `keep_unused`, unsampled
    documents are emitted once, as copy 0.

    Null or empty text has size 0. Null is a valid source, and a source with no tokens has rate 0.
    Null and duplicate ids are allowed. Duplicate rows are all counted and sampled independently, so
    targets are met regardless of duplication. Empty input returns no rows.

    Only duplicate rows are shuffled, unless there are too many duplicates or sources to broadcast.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError("budget must not be negative, and max_rate must be positive")
    text = F.col(text_column)
    sized_docs = nest_row(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        key=F.struct(F.col(source_column).alias("source")),
        size=(
            word_count(text)
            if size is None
            else F.coalesce(size.cast("bigint"), F.lit(0))
        ),
        draw=deterministic_uniform(seed, id_column, text),
    )
    by_source = sized_docs.groupBy("key.source")
    totals = materialise_counted(by_source.agg(F.sum("size").alias("source_size")))
    rate = F.least(
        F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(max_rate)
    )
    rates = _with_token_targets(weighting(totals.rows), budget, max_rate).select(
        F.struct("source").alias("key"), "source_size", "target", rate.alias("rate")
    )

    base_copies = F.floor("rate")
    n_copies = (
        base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("int")
    ).cast("int")
    unused_copy_numbers = F.lit([0] if keep_unused else []).cast("array<int>")
    copy_numbers = F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)).otherwise(
        unused_copy_numbers
    )
    redrawn = _redraw_duplicates(sized_docs, seed)
    mixed = broadcast_or_salted_join(redrawn, rates, totals.size, ["key"]).withColumn(
        "copy", F.explode(copy_numbers)
    )
    return unnest_row(mixed, "size", "source_size", "target", "rate", "copy")


def _redraw_duplicates(rows: DataFrame, seed: int) -> DataFrame:
    """Regenerate duplicate `draw` values, whose rows would otherwise be sampled all or nothing.

    Rows are numbered in parallel. Identical rows get the same set of numbers in any partitioning.
    """
    duplicate_draws = materialise_counted(
        rows.groupBy("draw").count().where("count > 1")
    )
    if not duplicate_draws.size:
        return rows
    flagged = broadcast_or_salted_join(rows, *duplicate_draws, ["draw"], "left")
    is_duplicate = F.col("count").isNotNull()
    numbered = number_rows(
        stored(flagged.where(is_duplicate)), ["draw", "key", "size"], "number"
    ).rows
    redrawn = numbered.withColumn("draw", deterministic_uniform(seed, "draw", "number"))
    return (
        flagged.where(~is_duplicate)
        .select(*rows.columns)
        .union(redrawn.select(*rows.columns))
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Add `target` by water-filling: raise tokens per weight until uncapped sources take the rest."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_rate)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = next_tokens_per_weight


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative ones")
