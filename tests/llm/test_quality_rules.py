from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from batchstar.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    text_measures,
)
from batchstar.llm.queries import quality_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    make_numbered_documents,
    generate_text,
    run_reference_sql,
    words,
)
from tests.support import assert_df_equal


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_despite_short_hash_collisions(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "#|\n", "b\n", "😀\t", " \n", "c ", "d "]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_text(1, 300_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    metrics_df = make_numbered_documents(spark, texts).withColumn(
        "of", text_measures(F.col("text"))
    )
    assert collect_column(metrics_df, "of") == [
        reference_metrics(text) for text in texts
    ]


def test_quality_rules_query_matches_reference_without_udfs(
    spark, sample_dir, sample_docs, capsys
):
    result_df = quality_rule_verdicts(spark, sample_dir)
    expected = run_reference_sql("text_measures", sample_dir)
    assert_df_equal(result_df.select(*expected.column_names), expected)

    def get_line_keys(doc):
        return [
            (doc["source"], *words(line.lower())) for line in doc["text"].split("\n")
        ]

    texts_by_key = defaultdict(set)
    for doc in sample_docs:
        for key in (doc["source"], *get_line_keys(doc)):
            texts_by_key[key].add(doc["text"])
    rows = collect_by_id(result_df)
    for row, doc in zip(rows, sample_docs, strict=True):
        max_doc_frequency = max(min(10, 0.2 * len(texts_by_key[doc["source"]])), 2)
        boilerplate_lines = [
            i
            for i, key in enumerate(get_line_keys(doc))
            if key[1:] and len(texts_by_key[key]) > max_doc_frequency
        ]
        assert row["removed_lines"] == boilerplate_lines
    assert any(row["removed_lines"] for row in rows)
    assert sum(row["kept"] for row in rows) > 0.95 * sum(
        not row["base_failed"] for row in rows
    )

    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_boilerplate_thresholds_apply_per_source(spark, like_a_cluster):
    variants = ["Sign in", " SIGN\t in\r", "sign in", "sign in\nsign in"]
    rows = [(i, f"{line}\n\nown {i}", None) for i, line in enumerate(variants)]
    rows += [(10 + i, f"sign in\n\nown {i}", "few") for i in range(3)]
    rows += [(20 + i, "one text\nstored often", "copies") for i in range(9)] + [
        (30, None, None)
    ]
    count_thresholds = QualityThresholds(max_line_documents=3, max_line_share=1)
    expected = [f"\nown {i}" for i in range(4)] + [text for _, text, _ in rows[4:]]
    assert (
        collect_column(
            apply_quality_rules(make_documents(spark, rows), count_thresholds), "text"
        )
        == expected
    )

    share_thresholds = QualityThresholds(max_line_documents=99, max_line_share=0.8)
    removed_counts = collect_column(
        apply_quality_rules(make_documents(spark, rows), share_thresholds),
        "removed_words",
    )
    assert removed_counts == [0] * 4 + [2] * 3 + [0] * 10


def test_rejects_short_repetitive_and_mostly_boilerplate_documents(spark):
    def make_unique_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    banner = make_unique_words("banner", 60)
    repeated_passage = make_unique_words("twice", 25)
    cases = [
        (make_unique_words("a", 49), True, False),
        (make_unique_words("b", 50), False, True),
        (
            f"{repeated_passage} {make_unique_words('c', 50)} {repeated_passage}",
            False,
            True,
        ),
        (
            f"{repeated_passage} {make_unique_words('d', 49)} {repeated_passage}",
            True,
            False,
        ),
        (f"{banner}\n{make_unique_words('e', 60)}", False, True),
        (f"{banner}\n{make_unique_words('f', 59)}", False, False),
        (f"menu\n{make_unique_words('g', 50)}", False, True),
        (f"menu\n{make_unique_words('h', 49)}", False, False),
    ]
    docs_df = make_numbered_documents(spark, [text for text, _, _ in cases])
    rows = collect_by_id(
        apply_quality_rules(docs_df, QualityThresholds(max_line_documents=1))
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        case[1:] for case in cases
    ]
