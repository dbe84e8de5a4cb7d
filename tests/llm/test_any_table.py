"""Contract tests: operators accept empty and edge-case input and preserve unrelated columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchstar.llm.class_model import score_texts, train_class_model
from batchstar.llm.fingerprints import add_fingerprints
from batchstar.llm.mixing import mix_sources, round_robin_weights
from batchstar.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from batchstar.llm.pieces import encode_pieces
from batchstar.llm.quality_classifier import score_quality, train_quality_classifier
from batchstar.llm.quality_rules import apply_quality_rules
from batchstar.llm.queries import URL_RULES, load_piece_model
from batchstar.llm.repeats import remove_repeats
from batchstar.llm.token_counts import Vocabulary, count_tokens
from batchstar.llm.url_filter import filter_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def classify(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return score_quality(docs, train_quality_classifier(docs, labels))


OPERATORS = {
    "mix": lambda docs: mix_sources(docs, round_robin_weights([1]), keep_unused=True),
    "repeats": remove_repeats,
    "tokens": lambda docs: count_tokens(
        docs, Vocabulary(frozenset([b"x"]), frozenset())
    ),
    "classifier": classify,
    "urls": lambda docs: filter_urls(docs, URL_RULES, url_column="text"),
    "groups": group_near_duplicates,
    "drop": drop_near_duplicates,
    "language": lambda docs: score_texts(docs, train_class_model(docs, passes=1)),
    "rules": apply_quality_rules,
    "fingerprints": add_fingerprints,
    "pieces": lambda docs: encode_pieces(docs, load_piece_model()),
}
# These operators return only the id and their own output columns.
SUMMARY_OPERATORS = "groups", "language"

INTERNAL_COLUMN_NAMES = (
    """row key node rank content group member page gone spans draw weight label id of
    statistics measures counts encoded ruling a.b `tick` _pieces""".split()
)
OUTPUT_COLUMN_NAMES = (
    """size Copy removed n_tokens SCORE host verdict kept n_words fingerprint piece_ids
    component_id""".split()
)


def collect_sorted_reprs(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        *2 * [(20, generate_text(1, 80))],
    ]
    docs = make_documents(spark, rows)
    baseline_df = OPERATORS[name](docs)
    assert baseline_df.count() == len(rows) - 2 * (name == "drop")

    extra_columns = [
        F.create_map(F.lit(n), F.lit(1)).alias(n)
        for n in (*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES)
    ]
    collision_df = OPERATORS[name](docs.select("*", *extra_columns))
    assert collect_sorted_reprs(
        collision_df.select(*baseline_df.columns)
    ) == collect_sorted_reprs(baseline_df)
    if name not in SUMMARY_OPERATORS:
        assert all(
            row[n] == {n: 1}
            for row in collision_df.collect()
            for n in INTERNAL_COLUMN_NAMES
        )

    empty_df = OPERATORS[name](make_documents(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_all_null_row(spark, name):
    assert (
        len(OPERATORS[name](make_documents(spark, [(None, None, None)])).collect()) == 1
    )
