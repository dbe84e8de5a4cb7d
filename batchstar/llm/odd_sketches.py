"""Shingle sets, MinHash signatures, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash value flips one bit. Values shared by two sets
cancel in the XOR of their sketches, so its popcount reflects only the values that differ. Highly
similar sets have few of those, so a 64-byte sketch is nearly as accurate as 1 KB of MinHash values.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from batchstar.llm import texts as tx
from batchstar.llm.linking import MatchPredicate
from batchstar.llm.texts import RaggedArray

NUM_MINHASHES = 256
SKETCH_BITS = 512
SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
)

# Probability that a pair exactly at the threshold shares no LSH band. It is far lower for more
# similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# Prune a pair if its sketch estimate is more than this many standard errors below the threshold.
_MARGIN = 5.5


@dataclass(frozen=True)
class Similarity:
    """Defines near duplicates as texts whose word-shingle Jaccard similarity is >= `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must lie between 5 and 100"
            )

    @property
    def band_size(self) -> int:
        """The largest LSH band size that meets the recall target, minimising false positives."""
        threshold = self.min_percent / 100
        sizes = range(1, NUM_MINHASHES + 1)
        return max(
            size
            for size in sizes
            if (1 - threshold**size) ** (NUM_MINHASHES // size)
            <= _MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def min_estimate(self) -> float:
        """The minimum sketch similarity estimate that qualifies a pair for exact comparison."""
        threshold = self.min_percent / 100
        load = 8 * NUM_MINHASHES * (1 - threshold) / SKETCH_BITS
        minhash_variance = threshold * (1 - threshold) / NUM_MINHASHES
        sketch_variance = (
            SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_MINHASHES) ** 2
        )
        return threshold - _MARGIN * math.sqrt(minhash_variance + sketch_variance)

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text.

        A non-empty text with fewer than `shingle_words` words yields a single shingle.
        """
        words = tx.hash_words(texts, tx.find_word_spans(texts))
        widths = np.minimum(words.sizes, self.shingle_words)
        counts = (words.sizes - widths + 1) * (widths > 0)
        starts, offsets = tx.ragged_ranges(words.offsets[:-1], counts)
        hashes = tx.hash_runs(words.values, starts, starts + np.repeat(widths, counts))
        shingles = RaggedArray(hashes, offsets).sorted()
        return shingles.where(shingles.changes())

    def shingle_lists(self, texts: RaggedArray) -> pa.Array:
        sets = self.shingle_sets(texts)
        return RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()

    def signatures(self, texts: RaggedArray) -> pa.Array:
        """Compute each shingle set's size, 128-bit digest, LSH band hashes and odd sketch."""
        sets = self.shingle_sets(texts)
        halves = (
            RaggedArray(values, sets.offsets)
            for values in (sets.values, tx.mix64(sets.values))
        )
        digests = np.column_stack([half.reduce(dtype=np.uint64) for half in halves])

        minhashes = _compute_minhashes(sets)
        n_texts = len(minhashes)
        n_bands = NUM_MINHASHES // self.band_size
        banded = minhashes[:, : n_bands * self.band_size].reshape(
            n_texts * n_bands, self.band_size
        )
        bands = RaggedArray(
            banded.sum(axis=1).view(np.int64), np.arange(n_texts + 1) * n_bands
        )

        bit_indices = (minhashes % SKETCH_BITS).view(np.int64) + np.arange(n_texts)[
            :, None
        ] * SKETCH_BITS
        parities = np.bincount(bit_indices.ravel(), minlength=n_texts * SKETCH_BITS) & 1
        sketches = np.packbits(parities.astype(bool)).reshape(n_texts, -1)
        fields = (
            sets.sizes,
            _matrix_to_binary(digests),
            bands.to_lists(),
            _matrix_to_binary(sketches),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "digest", "bands", "sketch"]
        )

    def by_sketches(self, members: pa.StructArray) -> MatchPredicate:
        """Build a predicate that flags a member's candidate near duplicates using `sketch`."""
        sketches = _sketches_to_uint64(members.field("sketch"))
        meets_threshold = (
            estimate_similarity(np.arange(SKETCH_BITS + 1)) >= self.min_estimate
        )

        def is_match(index: int, candidates: np.ndarray) -> np.ndarray:
            return meets_threshold[
                np.bitwise_count(sketches[candidates] ^ sketches[index]).sum(axis=1)
            ]

        return is_match

    def by_full_sets(self, members: pa.StructArray) -> MatchPredicate:
        """Build a near-duplicate predicate that prefilters on `sketch`, then verifies on `text`."""
        sketch_filter = self.by_sketches(members)
        sets = self.shingle_sets(tx.text_bytes(members.field("text")))
        sizes = sets.sizes
        count_intersections = _make_intersection_counter(sets)

        def is_match(index: int, candidates: np.ndarray) -> np.ndarray:
            matches = sketch_filter(index, candidates)
            candidates = candidates[matches]
            intersection_sizes = count_intersections(index, candidates)
            union_sizes = sizes[index] + sizes[candidates] - intersection_sizes
            matches[matches] = (
                100 * intersection_sizes >= self.min_percent * union_sizes
            )
            return matches

        return is_match


def estimate_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of two sets from the Hamming distance of their sketches."""
    unsaturated = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(unsaturated), 0)


def _make_intersection_counter(
    sets: RaggedArray,
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a function that computes exact intersection sizes between a set and its candidates.

    Among near duplicates, most shingles are common to many sets and are compared as bitmaps.
    Shingles unique to one set are skipped. The few remaining ones go through a lookup table.
    """
    shingle_ids = pd.factorize(sets.values)[0]
    n_sets = len(sets.sizes)
    doc_freq = np.bincount(shingle_ids)
    is_common = doc_freq > max(n_sets // 8, 1)
    common = RaggedArray(shingle_ids, sets.offsets).where(is_common[shingle_ids])
    rare = RaggedArray(shingle_ids, sets.offsets).where(
        (~is_common & (doc_freq > 1))[shingle_ids]
    )

    membership = np.zeros((n_sets, 64 * (np.count_nonzero(is_common) // 64 + 1)), bool)
    membership[
        np.repeat(np.arange(n_sets), common.sizes), np.cumsum(is_common)[common.values]
    ] = True
    bitmaps = np.packbits(membership, axis=1).view(np.uint64)
    rare_sizes = rare.sizes
    in_query = np.zeros(len(doc_freq), bool)

    def count_intersections(index: int, candidates: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(bitmaps[candidates] & bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        query_shingles = rare.values[rare.offsets[index] : rare.offsets[index + 1]]
        if len(query_shingles):
            in_query[query_shingles] = True
            positions, offsets = tx.ragged_ranges(
                rare.offsets[candidates], rare_sizes[candidates]
            )
            counts += RaggedArray(in_query[rare.values[positions]], offsets).reduce()
            in_query[query_shingles] = False
        return counts

    return count_intersections


def _compute_minhashes(sets: RaggedArray) -> np.ndarray:
    """Compute `NUM_MINHASHES` values per set, hashing each permutation's minimum with its seed."""
    seeds = tx.mix64(
        np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64) * tx.GOLDEN_RATIO_64
    )
    is_nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][is_nonempty]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    shingles = sets.values.astype(np.uint32) | 1
    permuted = np.empty_like(shingles)
    minima = np.zeros((NUM_MINHASHES, len(is_nonempty)), np.uint32)
    for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
        row[is_nonempty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return tx.mix64(np.ascontiguousarray(minima.T) ^ seeds)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix).view(np.uint8)
    rows = RaggedArray(data.ravel(), np.arange(len(data) + 1) * data.shape[1])
    return rows.to_binary().cast(pa.binary())


def _sketches_to_uint64(sketches: pa.Array) -> np.ndarray:
    return tx.text_bytes(sketches).values.view(np.uint64).reshape(len(sketches), -1)
