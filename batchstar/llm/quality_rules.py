"""Quality rules: frequency-based boilerplate removal per host, and per-document text metrics.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm.columns import WORD_PATTERN, let, nest_row, unnest_row, split_words
from batchstar.operators.skew import join_aggregate, salted_join
from batchstar.runtime import materialise, stored

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Any whitespace between words other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is boilerplate if it appears in more than this many of a host's documents,
    max_line_documents: int = 10
    # or in more than this fraction of them and in at least `min_line_documents`.
    max_line_share: float = 0.2
    min_line_documents: int = 3
    # Minimum word count per document, both before and after boilerplate removal.
    min_words: int = 50
    # Maximum percentage of a document's words in boilerplate and in repeated trigrams, respectively.
    max_removed_percent: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return every row with boilerplate lines removed from its text and quality flags added.

    Lines are compared by their words, ignoring case. Adds these columns:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`: see `text_measures`.
    - `base_failed`: the original text is too short or too repetitive.
    - `removed_lines`, `removed_words`: zero-based numbers and total word count of the removed lines.
    - `kept`: the document passes the base checks and retains enough text after boilerplate removal.

    Identical texts count as one document, so duplication alone does not make a text boilerplate,
    and duplicate rows get the same result. A null host is treated like any other host. A null text
    stays null; like an empty text, it has no words and fails. Empty input yields empty output. The
    cost is O(n log n) in the length of a text.
    """
    text = F.col(text_column)
    host_hash = F.xxhash64(host_column)
    page_hash = F.xxhash64(host_hash, text)
    lines = stored(
        _explode_lines(
            docs.select(
                host_hash.alias("host"), page_hash.alias("page"), text.alias("text")
            )
        )
    )
    removals = (
        join_aggregate(lines, _find_boilerplate_lines(lines, limits), ["line"])
        .groupBy("page")
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("gone"))
    )
    docs_with_metrics = nest_row(docs, page=page_hash, measures=text_measures(text))
    pages = lines.where(F.col("number") < 0)
    joined = salted_join(
        docs_with_metrics, removals, ["page"], "left", drawn_from=pages
    )

    empty_array = F.array().cast("array<int>")
    line_numbers = F.coalesce("gone.number", empty_array)
    word_counts = F.coalesce("gone.words", empty_array)
    removed_words = F.aggregate(
        word_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    metrics = {
        name: F.col("measures")[name]
        for name in joined.schema["measures"].dataType.names
    }
    n_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * removed_words > limits.max_removed_percent * n_words
    failed_after_removal = (
        n_words - removed_words < limits.min_words
    ) | exceeds_removal_limit
    return unnest_row(
        joined,
        **metrics,
        base_failed=base_failed,
        removed_lines=line_numbers,
        removed_words=removed_words,
        kept=~base_failed & ~failed_after_removal,
        **{text_column: _remove_lines(F.col("row")[text_column], line_numbers)},
    )


def text_measures(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: characters that indicate markup or spam.
    - `n_dup_lines`: non-blank lines that exactly duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted as longs with
    the hash in the high 32 bits and the position in the low 32 bits. Only n-grams with a duplicate
    hash are then compared as strings.
    """
    offsets = range(_WINDOW_WORDS)
    position_mask = 2**32 - 1

    def encode_ngram(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(words[pos + offset] for offset in offsets)), 32)
            + pos
        )

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(position_mask).cast("int")
        ngram = F.concat_ws(" ", *(words[pos + offset] for offset in offsets))
        return F.struct(ngram.alias("window"), pos.alias("at"))

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_ngram
    )
    candidates = _filter_duplicate_prefixes(codes, lambda code: F.shiftright(code, 32))
    duplicates = _filter_duplicate_prefixes(
        F.transform(candidates, decode_ngram), lambda entry: entry["window"]
    )
    positions = F.transform(
        duplicates, lambda entry: F.array(*(entry["at"] + offset for offset in offsets))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share a prefix with another element."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, has_duplicate)

    return let(F.sort_array(values), filter_sorted)


def _explode_lines(pages: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hash, line number and word count.

    Each page also gets an empty sentinel line numbered -1, so the aggregation that counts lines
    also counts the pages per host.
    """
    exploded = pages.select(
        "host",
        "page",
        F.posexplode(F.split(F.concat_ws("", F.lit("\n"), "text"), "\n")),
    )
    normalised = F.lower(
        F.trim(F.regexp_replace("col", _IRREGULAR_WHITESPACE_PATTERN, " "))
    )
    n_spaces = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    return (
        exploded.where((F.col("pos") == 0) | F.col("col").rlike(WORD_PATTERN))
        .withColumn("normal", normalised)
        .select(
            "host",
            "page",
            F.xxhash64("host", "normal").alias("line"),
            (F.col("pos") - 1).alias("number"),
            (n_spaces + 1).alias("words"),
        )
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return lines above the frequency limits. The count shuffles by line and page to avoid skew."""
    min_pages = min(limits.min_line_documents, limits.max_line_documents + 1)
    frequent_lines = materialise(
        lines.groupBy("host", "line")
        .agg(F.count_distinct("page").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    is_sentinel = F.col("line") == F.xxhash64("host", F.lit(""))
    host_totals = frequent_lines.where(is_sentinel).select(
        "host", F.col("pages").alias("host_pages")
    )
    max_pages = F.least(
        F.lit(limits.max_line_documents), F.col("host_pages") * limits.max_line_share
    )
    joined = join_aggregate(frequent_lines.where(~is_sentinel), host_totals, ["host"])
    return joined.where(F.col("pages") > max_pages).select("line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, let(F.split(text, "\n"), join_remaining)
    ).otherwise(text)
