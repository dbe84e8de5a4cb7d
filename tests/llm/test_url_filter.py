"""All URLs here are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchstar.llm.queries import URL_RULES, url_verdicts
from batchstar.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.corpus import collect_by_id
from tests.support import make_df


def make_pages(spark, urls):
    return make_df(spark, {"page_id": "bigint", "url": "string"}, enumerate(urls))


def run_url_filter(spark, urls, rules=URL_RULES, **options):
    return collect_by_id(
        filter_urls(make_pages(spark, urls), rules, **options), "page_id"
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/A?q=/x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com": ("example.com", "", None),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://NET/es/#://other": ("net", "/es/", "net/es/"),
        "://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = run_url_filter(spark, expected)
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == list(
        expected.values()
    )
    matched_verdicts = [row["verdict"] for row in rows if row["rule"]]
    assert matched_verdicts == [ALLOW, ALLOW, BLOCK, ALLOW, ALLOW, BLOCK, BLOCK]
    assert all(row["verdict"] in (ALLOW, BLOCK) for row in rows)


def test_blocks_on_tied_rules_and_allows_without_rules(spark):
    tied_rules = [UrlRule(ALLOW, "Example.org"), UrlRule(BLOCK, "example.org")]
    assert (
        run_url_filter(spark, ["http://example.org/"], tied_rules)[0]["verdict"]
        == BLOCK
    )
    (row,) = run_url_filter(spark, ["http://example.org/"], [])
    assert (row["log_ratio"], row["acceptance"], row["verdict"]) == (0, 0.5, ALLOW)


def test_log_ratios_match_reference_witten_bell_model(spark, like_a_cluster):
    rng, order = random.Random(1), 3
    hosts = "example.com", "www.example.com", "example.net", "example.org"
    paths = ["".join(rng.choices("ab/😀é", k=rng.randint(0, 9))) for _ in range(80)]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es'])}/{path}"
        for path in paths
    ]
    urls += [*urls[:10], "", "http://example.com/" + "ab" * 5000]
    result_df = filter_urls(make_pages(spark, urls), URL_RULES, order=order)
    rows = result_df.withColumn("calibrates", F.xxhash64("url") % 5 == 0).collect()

    def iter_character_contexts(url):
        padded = "\x02" * order + url + "\x03"
        for position in range(order, len(padded)):
            yield padded[position], [
                padded[position - size : position] for size in range(order + 1)
            ]

    ngram_counts = defaultdict(Counter)
    for url, verdict in {
        (r.url, r.verdict) for r in rows if r.rule and not r.calibrates
    }:
        for character, contexts in iter_character_contexts(url):
            for context in contexts:
                ngram_counts[verdict, context][character] += 1

    def log_likelihood(url, verdict):
        total = 0.0
        for character, contexts in iter_character_contexts(url):
            probability = 1 / 256
            for counts in filter(
                None, (ngram_counts[verdict, context] for context in contexts)
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    assert len(rows) == len(urls)
    for row in rows:
        log_ratio = log_likelihood(row.url, ALLOW) - log_likelihood(row.url, BLOCK)
        assert row.log_ratio == pytest.approx(log_ratio / (len(row.url) + 1), abs=1e-8)


def test_classifies_unmatched_urls_with_calibrated_probabilities(spark):
    rng = random.Random(2)
    terms = {
        ALLOW: "news garden recipe museum".split(),
        BLOCK: "casino bonus pills win".split(),
    }

    def generate_url(host, label):
        """Generate a URL whose path terms each have a 10% chance of coming from the other class."""
        path = "-".join(
            rng.choices(8 * terms[label] + terms[ALLOW] + terms[BLOCK], k=6)
        )
        return f"http://{host}/{path}/{rng.randint(0, 9)}"

    rules = [
        UrlRule((ALLOW, BLOCK)[i % 2], f"{rng.randrange(10**4)}.example")
        for i in range(40)
    ]
    matched_urls = [
        generate_url(rule.host, rule.verdict) for rule in rules for _ in range(25)
    ]
    expected_labels = rng.choices(list(terms), k=200)
    rows = run_url_filter(
        spark,
        [
            *(generate_url("x.example", label) for label in expected_labels),
            *matched_urls,
        ],
        rules,
    )
    assert (
        sum(row["verdict"] == label for row, label in zip(rows, expected_labels)) >= 190
    )
    assert not any(row["rule"] for row in rows[:200])
    assert sum(row["acceptance"] for row in rows[200:]) == pytest.approx(500, abs=30)


def test_url_verdicts_query_classifies_every_page(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    unmatched_outcomes = {
        (row.verdict, row.acceptance >= 0.5) for row in rows if row.rule is None
    }
    assert unmatched_outcomes == {(ALLOW, True), (BLOCK, False)}
