from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from batchstar.llm import crowds, linking
from batchstar.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from batchstar.llm.odd_sketches import Similarity, estimate_similarity
from batchstar.llm.queries import near_duplicate_groups
from batchstar.llm.texts import text_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    replace_random_words,
    lower_words,
    make_numbered_documents,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_df_equal, collect_rows


def groups_by_brute_force(texts, similarity):
    width, sets = similarity.shingle_words, []
    for tokens in map(lower_words, texts):
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        sets.append({tuple(tokens[at : at + width]) for at in starts})
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and groups[i] != groups[j]
            and 100 * len(a & b) >= similarity.min_percent * len(a | b)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [(i, len(sets[i]), group, i == group) for i, group in enumerate(groups)]


def generate_near_duplicate_texts():
    """Families around the threshold, a chain of small edits, copies and odd texts, in no order."""
    draw = random.Random(5)
    texts = [
        replace_random_words(generate_text(i % 2, 200), i, draw.randint(1, 7))
        for i in range(240)
    ]
    texts.append(generate_text(9, 300))
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 1000 + step, 5))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n words",
        *(generate_text(100 + i, 60) for i in range(20)),
    ]
    texts += draw.sample(texts, 30)
    draw.shuffle(texts)
    return texts


def generate_templated_texts(count):
    """One template with other words of its own in each text, so that no two are quite near."""
    form = generate_text(1, 150)
    return [
        f"{form} {generate_text(10 + seed, 18 + seed % 12)}" for seed in range(count)
    ]


@pytest.fixture
def searches(monkeypatch):
    """The name of the test and the number of members, for every search of blocks."""
    search, seen = linking._search, []

    def watched(members, block, test_for):
        seen.append((test_for.__name__, members.count()))
        return search(members, block, test_for)

    monkeypatch.setattr(linking, "_search", watched)
    return seen


def test_the_query_matches_all_pairs(spark, sample_dir):
    expected = run_reference_sql("near_duplicate_groups", sample_dir)
    assert_df_equal(near_duplicate_groups(spark, sample_dir), expected)


def test_tangled_groups_match_all_pairs(spark):
    texts = generate_near_duplicate_texts()
    expected = groups_by_brute_force(texts, Similarity())
    assert (
        collect_rows(group_near_duplicates(make_numbered_documents(spark, texts)))
        == expected
    )


def test_no_link_is_lost_when_groups_are_split_into_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 10)
    texts = generate_near_duplicate_texts()
    similarity = Similarity(3, 85)
    expected = groups_by_brute_force(texts, similarity)
    assert (
        collect_rows(
            group_near_duplicates(make_numbered_documents(spark, texts), similarity)
        )
        == expected
    )


def test_copies_near_only_to_their_original_are_settled_by_pivots(
    spark, searches, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 100)
    original = generate_text(1, 300)
    texts = [replace_random_words(original, seed, 5) for seed in range(1000)]
    texts.insert(500, original)
    assert set(
        collect_column(
            group_near_duplicates(make_numbered_documents(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(size for test, size in searches if test == "by_full_sets") < 1.2 * len(
        texts
    )


def test_a_crowd_under_the_threshold_is_not_compared_block_by_block(
    spark, searches, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 100)
    forms = generate_templated_texts(3000)
    texts = forms + [f"{text} signed" for text in forms[:300]]
    grouped = group_near_duplicates(
        make_numbered_documents(spark, texts), Similarity(3, 85)
    )
    assert collect_column(grouped, "component_id") == [*range(3000), *range(300)]
    assert sum(size for test, size in searches if test == "by_full_sets") < 4 * len(
        texts
    )


@pytest.mark.parametrize("rare_holders", [2, 32])
def test_a_crowd_loses_no_link(spark, monkeypatch, rare_holders):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 40)
    monkeypatch.setattr(crowds, "RARE_HOLDERS", rare_holders)
    draw = random.Random(6)
    texts = generate_templated_texts(400)
    similarity = Similarity(3, 85)
    # Texts that keep some of another one's own words, and so lie on both sides of the threshold.
    for seed in range(1000, 1200):
        kept = draw.choice(texts).split()[: draw.randint(151, 170)]
        texts.append(" ".join([*kept, generate_text(seed, draw.randint(6, 16))]))
    expected = groups_by_brute_force(texts, similarity)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 550
    assert (
        collect_rows(
            group_near_duplicates(make_numbered_documents(spark, texts), similarity)
        )
        == expected
    )


def test_the_threshold_is_exact_and_long_texts_are_read_whole(spark):
    def span(start, end):
        return " ".join(f"w{number}" for number in range(start, end))

    head = span(10_000, 110_000)
    texts = [span(0, 100), span(0, 80), span(200, 300), span(200, 279)]
    texts += [
        head,
        f"{head} {span(200_000, 225_001)}",
        f"{head} {span(300_000, 325_000)}",
    ]
    grouped = group_near_duplicates(
        make_numbered_documents(spark, texts), Similarity(1, 80)
    )
    assert collect_column(grouped, "component_id") == [0, 0, 2, 3, 4, 5, 4]


def test_null_and_repeated_ids(spark):
    one, two, three = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (None, one),
        (5, one),
        (5, one),
        (5, replace_random_words(one, 0, 1)),
        (5, two),
        (None, three),
    ]
    docs = make_documents(spark, [*rows, (6, None), (7, None), (8, "")])
    expected = 4 * [(5, 5, True)] + [(number, number, True) for number in (6, 7, 8)]
    expected += [(None, 5, False), (None, None, True)]
    assert (
        collect_rows(group_near_duplicates(docs), "doc_id", "component_id", "kept")
        == expected
    )
    assert collect_column(drop_near_duplicates(docs), "doc_id") == [5, 5, 6, 7, 8, None]


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_pairs_at_the_threshold_share_a_band_and_are_estimated_closely(percent):
    similarity = Similarity(1, percent)
    texts = [
        " ".join(f"{pair}w{word}" for word in range(size))
        for pair in range(1500)
        for size in (100, percent)
    ]
    signed = similarity.signatures(text_bytes(pa.array(texts))).to_pylist()
    pairs = list(zip(signed[::2], signed[1::2]))
    assert all(set(a["bands"]) & set(b["bands"]) for a, b in pairs)
    sketches = [
        [int.from_bytes(one["sketch"], "big") for one in pair] for pair in pairs
    ]
    estimates = estimate_similarity(
        np.array([(a ^ b).bit_count() for a, b in sketches])
    )
    assert estimates.mean() == pytest.approx(percent / 100, abs=0.005)
    assert estimates.std() < 0.03
    assert estimates.min() > similarity.min_estimate > percent / 100 - 0.17
