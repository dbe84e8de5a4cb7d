from __future__ import annotations

import random

import pytest

from batchstar.llm import repeats
from batchstar.llm.queries import read_corpus_table, repeat_removal
from batchstar.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    replace_random_words,
    lower_words,
    make_numbered_documents,
    generate_text,
    words,
)
from tests.support import collect_rows


def reference_deduplicate_words(texts, min_unit_words, passage_words):
    """Return each text's words, dropping lines and passages that repeat an earlier occurrence."""
    first_seen, result = {}, []
    for doc_index, text in enumerate(texts):
        tokens, spans, position = lower_words(text), [], 0
        for line in (text or "").split("\n"):
            if (word_count := len(words(line))) >= min_unit_words:
                spans.append(("line", position, position + word_count))
            position += word_count
        spans += [
            ("run", position, position + passage_words)
            for position in range(len(tokens) - passage_words + 1)
        ]
        removed_positions = set()
        for kind, start, end in spans:
            first_doc_index, first_end = first_seen.setdefault(
                (kind, *tokens[start:end]), (doc_index, end)
            )
            if first_doc_index < doc_index or first_end <= start:
                removed_positions.update(range(start, end))
        result.append(
            [
                word
                for position, word in enumerate(words(text))
                if position not in removed_positions
            ]
        )
    return result


def assert_matches_brute_force(rows, texts, *thresholds):
    for row, text, expected in zip(
        rows, texts, reference_deduplicate_words(texts, *thresholds), strict=True
    ):
        assert words(row["text"]) == expected
        assert row["removed_words"] == len(words(text)) - len(expected)
        for span in reversed(row["removed"]):
            assert len(words(text[span["start"] : span["end"]])) == span["words"]
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text


@pytest.mark.parametrize("passage_words", [1, 7, 12])
def test_dense_repeat_removal_matches_brute_force(
    spark, like_a_cluster, monkeypatch, passage_words
):
    monkeypatch.setattr(repeats, "_SETTLED_TOGETHER", 1)
    rng = random.Random(passage_words)
    fragments = ["a ", "A ", "é\t", "😀  ", "b\n", "b \r\n\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)
    ]
    texts += ["z " * 100, "y z " * 9, *rng.sample(texts, 20), "z " * 100, "y z " * 9]
    texts += [
        replace_random_words(generate_text(seed % 3, 80), seed, seed % 4)
        for seed in range(60)
    ]
    result_df = remove_repeats(
        make_numbered_documents(spark, texts),
        min_unit_words=5,
        passage_words=passage_words,
    )
    assert_matches_brute_force(collect_by_id(result_df), texts, 5, passage_words)


def test_repeat_removal_query_matches_brute_force(spark, sample_dir, sample_docs):
    rows = collect_by_id(repeat_removal(spark, sample_dir))
    assert_matches_brute_force(rows, [doc["text"] for doc in sample_docs], 1, 50)


def test_removes_duplicate_lines_of_any_length(spark):
    lines = [generate_text(size, size) for size in (1, 2, 4, 9, 19)]
    texts = ["\n".join([f"a{i}", *lines, f"z{i}"]) for i in range(30)]
    result_df = remove_repeats(make_numbered_documents(spark, texts))
    assert collect_column(result_df, "text") == [
        texts[0],
        *(f"a{i}\nz{i}" for i in range(1, 30)),
    ]


def test_keeps_lines_shorter_than_min_unit_words(spark, sample_dir, sample_docs):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = collect_by_id(remove_repeats(docs_df, min_unit_words=20))
    assert_matches_brute_force(rows, [doc["text"] for doc in sample_docs], 20, 50)
    assert 0.05 < sum(row["removed_words"] > 0 for row in rows) / len(rows) < 0.3


def test_removes_inline_duplicate_passages_of_at_least_fifty_words(spark):
    long_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    texts = [
        f"a {long_passage} b {short_passage} c",
        f"d {long_passage.replace('b', 'B')} e\nf {short_passage} g",
    ]
    assert collect_column(
        remove_repeats(make_numbered_documents(spark, texts)), "text"
    ) == [texts[0], f"d e\nf {short_passage} g"]
    assert (
        collect_column(
            remove_repeats(make_numbered_documents(spark, texts), passage_words=None),
            "text",
        )
        == texts
    )


def test_removal_preserves_surrounding_line_breaks(spark):
    texts = [
        "x y",
        "x y\na",
        "b\nx y",
        "c\n\nx y\nd",
        "e\nx y\n\nf",
        " x  y ",
        "g x y\nh",
    ]
    result_df = remove_repeats(
        make_numbered_documents(spark, texts), min_unit_words=2, passage_words=2
    )
    assert collect_column(result_df, "text") == [
        "x y",
        "a",
        "b",
        "c\n\nd",
        "e\n\nf",
        "  ",
        "g\nh",
    ]


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    texts = ["a b\nc\n\nd e", "f\n \na\nb c\n\nd e\ng"]
    result_df = remove_repeats(
        make_numbered_documents(spark, texts), unit="paragraph", min_unit_words=1
    )
    assert collect_column(result_df, "text") == [texts[0], "f\n \nd e\ng"]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "x y\na"),
        (9, "x y\nb"),
        (9, "x y\nb"),
        (-4, "p q\nc"),
        (-4, "p q\nd"),
    ]
    result_df = remove_repeats(make_documents(spark, rows), min_unit_words=2)
    assert collect_rows(result_df, "doc_id", "removed_words") == [
        (-4, 0),
        (-4, 2),
        (9, 0),
        (9, 0),
        (None, 2),
    ]


def test_keeps_only_first_occurrence_of_frequent_passage_at_end_of_long_text(spark):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(1, 200_000)} {passage}",
        *(f"a{i} {passage} z{i}" for i in range(3000)),
    ]
    result_df = remove_repeats(make_numbered_documents(spark, texts))
    assert collect_column(result_df, "text") == [
        texts[0],
        *(f"a{i} z{i}" for i in range(3000)),
    ]


def test_truncates_single_word_repetition_to_one_passage(spark):
    (row,) = collect_by_id(
        remove_repeats(make_numbered_documents(spark, ["spam " * 1_000_000]))
    )
    assert (row["text"], row["removed_words"]) == ("spam " * 50, 999_950)


def test_reuses_shuffle_exchange_for_texts(spark, sample_dir, like_a_cluster, capsys):
    result_df = repeat_removal(spark, sample_dir)
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
