"""Deduplicate lines, paragraphs and passages across the corpus.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across
the corpus. The first occurrence of each is kept; the others are removed by offset.

A unit is a line or paragraph. To catch passages pasted into the middle of a line, every n-gram of
`passage_words` words is also a unit. Shuffling all n-grams would cost one row per word, so each is
assigned a minimizer: the smallest hash among the shorter k-grams it contains. Consecutive n-grams
with the same minimizer, typically about twenty, form a segment. Equal n-grams have equal
minimizers, so a segment with a unique minimizer is skipped, and an exact duplicate of an earlier
segment is removed entirely. Only the n-grams of the remaining candidate segments are hashed
individually, and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchstar.llm import texts as tx
from batchstar.llm.columns import document_key, nest_row, unnest_row
from batchstar.llm.texts import RaggedArray, Spans

# Minimum number of newlines between two words that marks a unit boundary.
_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}
# Number of occurrences per chunk that a task compares map-side, before the shuffle.
_SETTLED_TOGETHER = 2**18

_DOCUMENT_KEY_COLUMNS = ["rank", "content"]
# `span` packs a start word index and a word count. With an end index instead of the count, the two
# halves would nearly cancel in the JVM's hash code, and building a set of spans would be quadratic.
# The boolean flags hold the results of the map-side comparison.
_UNIT_SCHEMA = (
    "digest bigint, rank bigint, content bigint, span bigint, is_later boolean"
)
_SEGMENT_SCHEMA = (
    "digest bigint, wording bigint, rank bigint, content bigint, span bigint, "
    "is_later boolean, is_suspect boolean"
)
_REMOVAL_RESULT_SCHEMA = (
    "text binary, removed array<struct<start: int, end: int, words: int>>"
)
_REMOVED_SPANS_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("start", "end", "words")])
)


def remove_repeats(
    docs: DataFrame,
    *,
    unit: Literal["line", "paragraph"] = "line",
    min_unit_words: int = 1,
    passage_words: int | None = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row with duplicates of earlier units removed from its text.

    Units are compared by their words, ignoring ASCII case. Lines or paragraphs shorter than
    `min_unit_words` are exempt; by default, none are. `passage_words=None` disables passage-level
    deduplication. An occurrence is earlier if it is in a document with a smaller integer id, or
    precedes the other without overlap in the same document.

    Adds `removed`, the removed spans as half-open `start` and `end` code point offsets into the
    original text with a `words` count each, and their total, `removed_words`. Each removal also
    drops the whitespace on one side of the span, whichever has fewer newlines.

    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text count
    as one document and get the same result. Null texts, empty texts and empty input are returned
    unchanged. Long texts are never truncated.
    """
    if unit not in _NEWLINES_BY_UNIT or min_unit_words < 1 or (passage_words or 1) < 1:
        raise ValueError(
            "unit must be 'line' or 'paragraph', and the word counts positive"
        )
    key = document_key(F.col(id_column), F.col(text_column))
    keyed = nest_row(
        docs, rank=key["rank"], content=key["content"], text=F.col(text_column)
    )
    keyed = keyed.withColumn("row", F.col("row").withField(text_column, F.lit("")))

    # Both joins below use all columns of `keyed`, so the texts are shuffled only once.
    unit_input = keyed
    if passage_words:
        extract_segments = partial(_extract_segments, passage_words=passage_words)
        segments = _map_deterministically(
            keyed.drop("row"), extract_segments, _SEGMENT_SCHEMA
        )
        unit_input = keyed.join(
            _find_duplicate_segments(segments), _DOCUMENT_KEY_COLUMNS, "left"
        )
    extract_units = partial(
        _units,
        breaks=_NEWLINES_BY_UNIT[unit],
        min_words=min_unit_words,
        passage_words=passage_words,
    )
    units = _map_deterministically(unit_input, extract_units, _UNIT_SCHEMA).withColumn(
        "is_later", _is_later_occurrence("digest")
    )
    duplicate_spans = (
        units.where("is_later")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("span").alias("spans"))
    )
    docs_with_spans = keyed.join(duplicate_spans, _DOCUMENT_KEY_COLUMNS, "left")

    deduplicated = docs_with_spans.mapInArrow(
        _remove_spans,
        StructType([keyed.schema["row"], *StructType.fromDDL(_REMOVAL_RESULT_SCHEMA)]),
    )
    removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    text_override = {text_column: F.col("text").cast("string")}
    return unnest_row(
        deduplicated, "removed", removed_words=removed_words, **text_override
    )


def _map_deterministically(docs: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Sort and map each partition. Salting depends on chunking, so retries need identical chunks."""
    return docs.sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS).mapInArrow(func, schema)


def _is_later_occurrence(*key_columns: str) -> Column:
    """Flag occurrences whose key appears in an earlier document or that were flagged map-side."""
    return F.col("is_later") | (
        F.rank().over(Window.partitionBy(*key_columns).orderBy(*_DOCUMENT_KEY_COLUMNS))
        > 1
    )


def _find_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Collect each document's exact duplicate (`copied`) and candidate (`suspect`) segments."""
    minimizer_window = Window.partitionBy("digest")
    is_later = F.col("is_later")
    is_candidate = F.bool_or("is_suspect").over(minimizer_window) | (
        F.count_if(~is_later).over(minimizer_window) > 1
    )
    return (
        segments.repartition("digest")
        .withColumn("is_later", _is_later_occurrence("digest", "wording"))
        .withColumn("is_suspect", is_candidate)
        .where("is_later OR is_suspect")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.collect_set(F.when(is_later, F.col("span"))).alias("copied"),
            F.collect_set(F.when(~is_later, F.col("span"))).alias("suspect"),
        )
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's minimizer (`digest`), text hash (`wording`) and span of n-gram starts."""
    kgram_words = (passage_words + 2) // 3
    window_size = passage_words - kgram_words + 1

    def build_occurrences(
        docs: pa.RecordBatch, texts: RaggedArray, words: Spans
    ) -> pa.RecordBatch:
        hashes = tx.hash_words(texts, words)
        kgram_starts = np.arange(len(hashes.values) - kgram_words + 1)
        minimizers = tx.hash_runs(
            hashes.values, kgram_starts, kgram_starts + kgram_words
        )
        width = 1
        while step := min(width, window_size - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        ngram_starts = tx.ragged_ranges(
            words.offsets[:-1], np.maximum(hashes.sizes - passage_words + 1, 0)
        )
        is_segment_start = RaggedArray(
            minimizers[ngram_starts.values], ngram_starts.offsets
        ).changes()
        first_starts = ngram_starts.values[is_segment_start]
        last_starts = ngram_starts.values[np.roll(is_segment_start, -1)]
        segment_hashes = tx.hash_runs(
            hashes.values, first_starts, last_starts + passage_words
        )
        return _build_occurrence_batch(
            docs,
            words,
            first_starts,
            last_starts + 1,
            digest=minimizers[first_starts],
            wording=segment_hashes,
        )

    for rows in _iter_sorted_chunks(
        build_occurrences(*part) for part in _iter_tokenized_slices(batches)
    ):
        starts, ends = _unpack_spans(rows["span"])
        group_starts = _find_group_starts(rows, "digest")
        is_later = _in_other_document(
            rows, _find_group_starts(rows, "digest", "wording")
        )
        # A segment of more than `passage_words` n-grams may contain duplicates within itself.
        is_candidate = (np.bincount(group_starts, ~is_later)[group_starts] > 1) | (
            ends - starts > passage_words
        )
        is_resolved = group_starts != np.arange(len(rows))
        yield _salt_for_shuffle(
            rows, is_resolved, is_later=is_later, is_suspect=is_candidate
        )


def _units(
    batches: Iterable[pa.RecordBatch],
    breaks: int,
    min_words: int,
    passage_words: int | None,
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of lines or paragraphs, n-grams of candidate segments and `copied` spans."""
    duplicate_batches = []

    def iter_occurrences(
        docs: pa.RecordBatch, texts: RaggedArray, words: Spans
    ) -> Iterator[pa.RecordBatch]:
        hashes = tx.hash_words(texts, words).values
        if passage_words:
            starts, ends = _find_marked_runs(
                _build_coverage_mask(docs["copied"], words, passage_words - 1), words
            )
            duplicate_batches.append(
                _build_occurrence_batch(
                    docs, words, starts, ends, digest=hashes[starts]
                )
            )
            starts = np.flatnonzero(_build_coverage_mask(docs["suspect"], words))
            ends = starts + passage_words
            yield _build_occurrence_batch(
                docs, words, starts, ends, digest=tx.hash_runs(hashes, starts, ends)
            )
        next_word_indices = np.searchsorted(
            words.starts, np.flatnonzero(texts.values == ord("\n"))
        )
        boundaries = np.union1d(
            np.flatnonzero(np.bincount(next_word_indices) >= breaks), words.offsets
        )
        has_min_words = np.diff(boundaries) >= min_words
        starts = boundaries[:-1][has_min_words]
        ends = boundaries[1:][has_min_words]
        digests = tx.hash_spans(hashes.view(np.uint8), 8 * starts, 8 * ends)
        yield _build_occurrence_batch(docs, words, starts, ends, digest=digests)

    for rows in _iter_sorted_chunks(
        batch
        for part in _iter_tokenized_slices(batches)
        for batch in iter_occurrences(*part)
    ):
        starts, ends = _unpack_spans(rows["span"])
        group_starts = _find_group_starts(rows, "digest")
        is_later = _in_other_document(rows, group_starts) | (
            starts >= ends[group_starts]
        )
        yield _salt_for_shuffle(rows, is_later, is_later=is_later)
    for rows in duplicate_batches:
        yield _salt_for_shuffle(
            rows, np.ones(len(rows), bool), is_later=np.ones(len(rows), bool)
        )


def _iter_sorted_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of occurrences, each sorted by all columns and deduplicated."""
    for chunk in tx.batch_parts(batches, _SETTLED_TOGETHER):
        rows = pa.concat_batches(chunk)
        rows = rows.sort_by([(name, "ascending") for name in rows.schema.names])
        yield rows.filter(
            _find_group_starts(rows, *rows.schema.names) == np.arange(len(rows))
        )


def _find_group_starts(rows: pa.RecordBatch, *key_columns: str) -> np.ndarray:
    """Return the start index of each row's group. Rows must be sorted by `key_columns`."""
    offsets = np.array([0, len(rows)])
    is_first = np.logical_or.reduce(
        [RaggedArray(rows[name].to_numpy(), offsets).changes() for name in key_columns]
    )
    return np.flatnonzero(is_first)[np.cumsum(is_first) - 1]


def _in_other_document(
    rows: pa.RecordBatch, reference_indices: np.ndarray
) -> np.ndarray:
    rank, content = (rows[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS)
    return (rank != rank[reference_indices]) | (content != content[reference_indices])


def _salt_for_shuffle(
    rows: pa.RecordBatch, is_resolved: np.ndarray, **flags: np.ndarray
) -> pa.RecordBatch:
    """Salt rows resolved map-side to avoid skew: only a hot key's first rows per chunk keep it."""
    columns = {name: rows[name].to_numpy() for name in rows.schema.names}
    doc_hashes = tx.mix64((columns["rank"] + columns["content"]).view(np.uint64))
    salt = tx.mix64(doc_hashes + columns["span"].view(np.uint64)).view(np.int64)
    return pa.record_batch(
        columns | {"digest": columns["digest"] ^ (salt * is_resolved)} | flags
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, texts, words in _iter_tokenized_slices(batches):
        continuation_bytes = np.flatnonzero(texts.values >> 6 == 0b10)
        keep_mask = np.ones(len(texts.values), bool)
        sizes = texts.sizes
        removed = [[] for _ in range(len(docs))]
        for start_word, end_word in zip(
            *_find_marked_runs(_build_coverage_mask(docs["spans"], words), words)
        ):
            row = np.searchsorted(words.offsets, start_word, "right") - 1
            start, stop = _byte_range_with_separator(
                texts, words, row, start_word, end_word
            )
            keep_mask[start:stop] = False
            sizes[row] -= stop - start
            byte_offsets = np.array([texts.offsets[row], start, stop])
            doc_start, start, stop = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            removed[row].append(
                (start - doc_start, stop - doc_start, end_word - start_word)
            )
        remaining_text = (
            RaggedArray(texts.values[keep_mask], tx.sizes_to_offsets(sizes))
            .to_binary()
            .cast(pa.binary())
        )
        text = pc.if_else(docs["text"].is_valid(), remaining_text, None)
        columns = [docs["row"], text, pa.array(removed, _REMOVED_SPANS_TYPE)]
        yield pa.record_batch(columns, names=["row", "text", "removed"])


def _byte_range_with_separator(
    texts: RaggedArray, words: Spans, row: int, start_word: int, end_word: int
) -> tuple[int, int]:
    """Return the byte range of a word span, including one adjacent word separator, if any."""
    start = words.starts[start_word]
    stop = words.ends[end_word - 1]
    candidates = []
    if end_word < words.offsets[row + 1]:
        candidates.append((start, words.starts[end_word]))
    if start_word > words.offsets[row]:
        candidates.append((words.ends[start_word - 1], stop))

    def count_newlines(span: tuple[int, int]) -> int:
        return np.count_nonzero(texts.values[slice(*span)] == ord("\n"))

    return min(candidates, key=count_newlines, default=(start, stop))


def _iter_tokenized_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray, Spans]]:
    for batch in batches:
        for rows in tx.iter_text_slices(batch["text"]):
            texts = tx.text_bytes(batch["text"][rows])
            yield batch[rows], texts, tx.find_word_spans(texts)


def _build_occurrence_batch(
    docs: pa.RecordBatch,
    words: Spans,
    starts: np.ndarray,
    ends: np.ndarray,
    **hashes: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    doc_starts = words.offsets[doc_indices]
    columns = {name: values.view(np.int64) for name, values in hashes.items()}
    columns |= {name: docs[name].take(doc_indices) for name in _DOCUMENT_KEY_COLUMNS}
    return pa.record_batch(
        columns | {"span": (starts - doc_starts) << 32 | (ends - starts)}
    )


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = np.divmod(spans.to_numpy(), 2**32)
    return starts, starts + lengths


def _build_coverage_mask(
    spans: pa.ListArray, words: Spans, end_padding: int = 0
) -> np.ndarray:
    """Flag the words covered by their document's spans, each extended by `end_padding` words."""
    doc_starts = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = _unpack_spans(spans.flatten())
    start_counts, end_counts = (
        np.bincount(doc_starts + positions, minlength=len(words.starts) + 1)
        for positions in (starts, ends + end_padding)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_marked_runs(mask: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each contiguous run of flagged words within a document."""
    boundaries = np.append(
        np.flatnonzero(RaggedArray(mask, words.offsets).changes()), len(mask)
    )
    is_marked = mask[boundaries[:-1]]
    return boundaries[:-1][is_marked], boundaries[1:][is_marked]
