"""Text column expressions, and helpers that nest input columns to avoid name collisions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null key that sorts by integer id, nulls last, with the text hash as tiebreaker."""
    rank = F.coalesce(doc_id.cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(rank.alias("rank"), F.xxhash64(text).alias("content"))


def extract_document_id(key: Column) -> Column:
    """Extract the original id from a `document_key`."""
    return F.nullif(key["rank"], F.lit(_NULL_ID_SENTINEL))


def nest_row(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all columns of `docs` in a `row` struct and add `working_columns` alongside it."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return docs.select(F.struct("*").alias("row"), *aliased)


def unnest_row(rows: DataFrame, *names: str, **computed_columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding or replacing the named and computed columns."""
    added = {name: F.col(name) for name in names} | computed_columns
    original = {name: F.col("row")[name] for name in rows.schema["row"].dataType.names}
    by_name = {name.lower(): column.alias(name) for name, column in original.items()}
    by_name |= {name.lower(): column.alias(name) for name, column in added.items()}
    return rows.select(*by_name.values())
