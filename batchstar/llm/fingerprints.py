"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash marks a chunk boundary wherever the last few bytes hash below a threshold. Each
chunk becomes one character of a signature, so a local edit changes only a few characters. The
block size, roughly the chunk length, is a power of two derived from the text length. The
fingerprint format is `block size:signature:signature at twice the block size`.

Chunk lengths are limited to between a quarter of and four times the block size. This bounds the
signature length even for repetitive text, so it is never truncated and all parts have equal weight.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm.texts import RaggedArray

_WINDOW_BYTES = 7
_MAX_BLOCKS = 64
_CHUNK_SPREAD = 4
# The 64 digits of Base64.
_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)


def add_fingerprints(
    docs: DataFrame, *, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text, in one pass without a shuffle.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. Null text is treated as empty and yields `1::`. Fingerprints stay under 400 characters
    regardless of text length. Empty input returns no rows.
    """
    fingerprint_udf = tx.make_text_udf(_compute_fingerprints, "string")
    return docs.withColumn(output_column, fingerprint_udf(F.col(text_column)))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Similarity is 1 - edit distance / longer signature length, at the smallest common block size.
    Without a common block size, the texts differ more than twofold in length and the similarity
    is 0. Identical texts score 1, even if empty; unrelated texts score near 0.
    """
    a, b = F.split(first, ":"), F.split(second, ":")
    size_a = a[0].cast("bigint")
    size_b = b[0].cast("bigint")

    def edit_similarity(left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
        return 1 - F.levenshtein(left, right) / max_length

    return (
        F.when(size_a == size_b, edit_similarity(a[1], b[1]))
        .when(size_a * 2 == size_b, edit_similarity(a[2], b[1]))
        .when(size_a == size_b * 2, edit_similarity(a[1], b[2]))
        .when(size_a != size_b, 0.0)
    )


def _compute_fingerprints(texts: RaggedArray) -> pa.Array:
    powers = 2 ** np.arange(32)
    block_sizes = powers[np.searchsorted(powers * _MAX_BLOCKS, texts.sizes)]

    windows = tx.sliding_uint64(texts.values) & np.uint64(256**_WINDOW_BYTES - 1)
    rolling_hashes = ((windows * tx.GOLDEN_RATIO_64) >> 32).view(np.int64)
    hits = np.flatnonzero(rolling_hashes < np.repeat(2**32 // block_sizes, texts.sizes))
    row_indices = np.searchsorted(texts.offsets, hits, "right") - 1
    in_bounds = hits + _WINDOW_BYTES < texts.offsets[row_indices + 1]

    def build_signatures(sizes: np.ndarray) -> pa.Array:
        triggers = (
            hits[in_bounds & (rolling_hashes[hits] < 2**32 // sizes[row_indices])]
            + _WINDOW_BYTES
        )
        return _compute_signatures(texts, triggers, sizes)

    parts = (
        pa.array(block_sizes),
        build_signatures(block_sizes),
        build_signatures(2 * block_sizes),
    )
    return pc.binary_join_element_wise(*(part.cast(pa.string()) for part in parts), ":")


def _compute_signatures(
    texts: RaggedArray, triggers: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    def block_size_at(positions: np.ndarray) -> np.ndarray:
        return block_sizes[np.searchsorted(texts.offsets, positions, "right") - 1]

    candidate_boundaries = np.union1d(triggers, texts.offsets)
    gaps = (
        triggers
        - candidate_boundaries[np.searchsorted(candidate_boundaries, triggers) - 1]
    )
    valid_triggers = triggers[gaps * _CHUNK_SPREAD >= block_size_at(triggers)]

    boundaries = np.union1d(valid_triggers, texts.offsets)
    max_chunk_sizes = _CHUNK_SPREAD * block_size_at(boundaries[:-1])
    chunk_counts = -(-np.diff(boundaries) // max_chunk_sizes)
    chunk_indices = tx.ragged_ranges(np.zeros_like(chunk_counts), chunk_counts).values
    starts = np.repeat(boundaries[:-1], chunk_counts) + chunk_indices * np.repeat(
        max_chunk_sizes, chunk_counts
    )

    hashes = tx.hash_spans(
        texts.values, starts, np.append(starts, len(texts.values))[1:]
    )
    digits = np.frombuffer(_BASE64_ALPHABET.encode(), np.uint8)[hashes >> 58]
    return RaggedArray(digits, np.searchsorted(starts, texts.offsets)).to_binary()
