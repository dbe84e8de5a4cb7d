from __future__ import annotations

from collections import Counter

import numpy as np

from batchstar.llm import packing, word_lists
from batchstar.llm.texts import RaggedArray, sizes_to_offsets
from tests.support import collect_rows


def make_ragged_array(rows):
    return RaggedArray(
        np.array(sum(rows, []), np.int64), sizes_to_offsets(np.array([*map(len, rows)]))
    )


def test_packing_round_trips_integers_of_every_bit_width():
    boundary_values = [2**bits + offset for bits in range(1, 63) for offset in (-1, 0)]
    rows = [[], [0], boundary_values[::-1], [], [2**63 - 1, 5], []]
    assert (
        packing.unpack_rows(packing.pack_rows(make_ragged_array(rows)))
        .to_lists()
        .to_pylist()
        == rows
    )
    rows = [sorted(row) for row in rows if row]
    packed = packing.pack_sorted_rows(make_ragged_array(rows))
    assert packing.unpack_sorted_rows(packed[1:]).to_lists().to_pylist() == rows[1:]


def test_aggregates_and_joins_words_at_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(word_lists, "_RANGE_WORDS", 1)
    word_batches = [
        [-(2**63), -(2**62) - 1, -1, 0, 2**62],
        [-(2**62), 0, 2**62 - 1, 2**63 - 1],
        [0],
    ]
    batches_df = spark.createDataFrame(
        [
            (
                batch_id,
                np.array(words, np.int64).tobytes(),
                packing.pack_columns(np.full(len(words), 200)),
            )
            for batch_id, words in enumerate(word_batches)
        ],
        "lot bigint, words binary, counts binary",
    )
    counts = Counter(200 * sum(word_batches, []))
    assert (
        dict(
            collect_rows(
                word_lists.aggregate_word_counts(batches_df, 7), "word", "count"
            )
        )
        == counts
    )

    del counts[-(2**63)], counts[0]
    counts[-(2**61) - 1] = 1
    lookup_df = spark.createDataFrame(counts.items(), "word bigint, count bigint")
    joined_batches = (
        word_lists.join_word_entries(batches_df, lookup_df, 15)
        .sort("lot")
        .toArrow()
        .to_batches()
    )
    actual = [
        word_lists.entries(row, "count").tolist()
        for row in word_lists.iter_rows(joined_batches)
    ]
    assert actual == [[counts[word] for word in words] for words in word_batches]
