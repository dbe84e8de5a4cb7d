from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchstar.llm import fingerprints
from batchstar.llm.fingerprints import add_fingerprints, fingerprint_similarity
from batchstar.llm.texts import GOLDEN_RATIO_64, hash_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_numbered_documents,
    generate_text,
)
from tests.support import make_df

PAIR_SCHEMA = {"doc_id": "bigint", "a": "string", "b": "string"}


def reference_fingerprint(text):
    """Compute the fingerprint of a single text byte by byte, without vectorisation."""
    data, block_size = (text or "").encode(), 1
    while 64 * block_size < len(data):
        block_size *= 2

    def compute_signature(size):
        boundaries, last_trigger = [0], 0
        for end in range(1, len(data) + 1):
            rolling_hash = (
                int.from_bytes(data[end - 7 : end], "little")
                * int(GOLDEN_RATIO_64)
                % 2**64
            )
            is_trigger = end >= 7 and rolling_hash < 2**64 // size
            is_content_boundary = is_trigger and 4 * (end - last_trigger) >= size
            if (
                is_content_boundary
                or end - boundaries[-1] == 4 * size
                or end == len(data)
            ):
                boundaries.append(end)
            last_trigger = end if is_trigger else last_trigger
        chunks = [
            np.frombuffer(data[start:end], np.uint8)
            for start, end in pairwise(boundaries)
        ]
        hashes = [
            hash_spans(chunk, np.array([0]), np.array([len(chunk)]))[0]
            for chunk in chunks
        ]
        return "".join(fingerprints._BASE64_ALPHABET[value >> 58] for value in hashes)

    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def collect_similarities(pairs_df):
    return collect_column(
        pairs_df.withColumn("likeness", fingerprint_similarity(F.col("a"), F.col("b"))),
        "likeness",
    )


def compare_pairs(spark, pairs):
    pairs_df = make_df(
        spark, PAIR_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    for name in "ab":
        pairs_df = add_fingerprints(pairs_df, text_column=name, output_column=name)
    return collect_similarities(pairs_df)


def test_fingerprints_match_reference_regardless_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ab " * 5000, "x" * 9000, generate_text(0, 100_000)]
    texts += [
        generate_text(seed, seed * seed) for seed in range(1, 30)
    ] + EDGE_CASE_TEXTS
    actual = collect_column(
        add_fingerprints(make_numbered_documents(spark, texts)), "fingerprint"
    )
    assert actual == [reference_fingerprint(text) for text in texts]
    assert actual[:2] == ["1::", "1::"]
    assert max(map(len, actual)) < 400


def test_similarity_uses_smallest_common_block_size(spark):
    cases = [
        ("4:abcd:xy", "4:abXd:xy", 0.75),
        ("4:abcd:xy", "8:xyz:q", 2 / 3),
        ("8:xyz:q", "4:abcd:xy", 2 / 3),
        ("4:abcd:xy", "16:abcd:xy", 0.0),
        ("1::", "1::", 1.0),
        ("1::", "1:a:a", 0.0),
        (None, "1::", None),
    ]
    pairs_df = make_df(
        spark, PAIR_SCHEMA, [(doc_id, a, b) for doc_id, (a, b, _) in enumerate(cases)]
    )
    assert collect_similarities(pairs_df) == pytest.approx(
        [expected for _, _, expected in cases]
    )


@pytest.mark.parametrize("place", [0, 0.4, 0.75])
def test_similarity_drops_in_proportion_to_edit_size_at_any_position(spark, place):
    def replace_quarter(text, seed):
        start = int(place * len(text))
        size = len(text) // 4
        return (
            text[:start]
            + generate_text(-seed, len(text.split()) // 4)
            + text[start + size :]
        )

    texts = [generate_text(1000 + seed, 40 * seed) for seed in range(1, 80)]
    similarities = compare_pairs(
        spark, [(text, replace_quarter(text, seed)) for seed, text in enumerate(texts)]
    )
    assert 0.66 < np.mean(similarities) < 0.78 and min(similarities) > 0.4


def test_unrelated_texts_have_low_similarity(spark):
    assert (
        max(
            compare_pairs(
                spark, pairwise(generate_text(seed, 500) for seed in range(200))
            )
        )
        < 0.25
    )
