"""Allow or block URLs by rule, falling back to a character n-gram classifier if no rule matches.

URLs labelled by the rules train two character language models, one for allowed and one for blocked
URLs. Each interpolates Markov models up to a maximum order with Witten-Bell smoothing, so longer
contexts are weighted by how often they were observed. A URL's score is its log-likelihood ratio per
character under the two models. Platt scaling, fitted on held-out URLs, converts the score into the
probability that the URL is acceptable.

The models are DataFrames rather than in-memory objects, so they can grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.llm.columns import ascii_lower, nest_row, unnest_row
from batchstar.operators.skew import (
    broadcast_or_salted_join,
    join_aggregate,
    salted_join,
)
from batchstar.runtime import materialise, materialise_counted

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# URLs are padded with the "start of text" and "end of text" control characters.
_START, _END = "\x02", "\x03"
# Below order 0, back off to a uniform distribution over byte values.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# One of these folds is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5
_SCORE_DECIMALS = 3


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 5,
    min_acceptance: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Return every row with an allow or block `verdict` for its URL.

    Adds the URL's ASCII-lowercased `host` and its `path`; the longest matching `rule` as host plus
    path, or null; the per-character `log_ratio` and its calibrated `acceptance` probability; and
    the `verdict`. A matching rule sets the verdict. Otherwise the URL is allowed if `acceptance` is
    at least `min_acceptance`.

    Ties on rule length prefer the longer host, then a blocking rule. A null URL is treated as
    empty; like any URL without `://`, it has an empty host and path. URLs are deduplicated for
    training and are never truncated. If no URL matches a rule, all have acceptance 0.5. Empty input
    produces empty output.
    """
    if order < 0 or any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(
            "order must not be negative, and verdicts must be 'allow' or 'block'"
        )
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed = nest_row(
        pages, key=F.xxhash64(url), url=url, host=ascii_lower(host), path=path
    )
    with_rules = parsed.withColumn("ruling", _match_longest_rule(rules))

    label = F.col("ruling.verdict").alias("label")
    urls = materialise(with_rules.select("key", "url", label).distinct())
    is_holdout = F.pmod("key", F.lit(_CALIBRATION_FOLDS)) == 0
    ngrams = urls.select(
        "key", "label", F.explode(_char_ngrams(F.col("url"), order)).alias("gram")
    )
    train_ngrams = ngrams.withColumn("label", F.when(~is_holdout, F.col("label")))
    scores, n_scores = materialise_counted(
        join_aggregate(
            ngrams, _compute_log_likelihood_ratios(train_ngrams, order), ["gram"]
        ).groupBy("key", "label")
        # Aggregate as decimals so the result does not depend on summation order.
        .agg(
            F.avg(F.col("log_ratio").cast("decimal(15,9)"))
            .cast("double")
            .alias("log_ratio")
        )
    )
    slope, intercept = _fit_platt_scaling(
        scores.where(is_holdout & F.col("label").isNotNull())
    )

    acceptance = 1 / (1 + F.exp(-(F.col("log_ratio") * slope + intercept)))
    model_verdict = F.when(acceptance >= min_acceptance, ALLOW).otherwise(BLOCK)
    return unnest_row(
        broadcast_or_salted_join(with_rules, scores.drop("label"), n_scores, ["key"]),
        "host",
        "path",
        "log_ratio",
        acceptance=acceptance,
        rule=F.col("ruling.name"),
        verdict=F.coalesce("ruling.verdict", model_verdict),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the best rule for columns `host` and `path`, or null."""

    def get_precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        host = rule.host.encode().lower().decode()
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fields = F.lit(host + rule.path).alias("name"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=get_precedence, reverse=True)), no_match
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Return character n-grams of length `order + 1`, with start and end padding."""
    padded = F.concat(F.lit(_START * order), url, F.lit(_END))
    # The negative lookahead prevents a match from starting in the middle of a surrogate pair.
    return F.regexp_extract_all(
        padded, F.lit(rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{order + 1}}}))"), 1
    )


def _compute_log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the allow-to-block log-likelihood ratio of the last character of each `gram`."""
    verdicts = ALLOW, BLOCK
    count_exprs = [
        F.count_if(F.col("label") == verdict).alias(verdict) for verdict in verdicts
    ]
    ngram_counts = ngrams.groupBy("gram").agg(*count_exprs)
    suffixes = F.array(*(F.right("gram", F.lit(size + 1)) for size in range(order + 1)))
    by_suffix = materialise(ngram_counts).withColumn("ending", F.explode(suffixes))

    # Each window partition is bounded by the alphabet size: one suffix per next character.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_smoothing_terms(verdict: str) -> Column:
        """Return a suffix's discounted probability (`own`) and backoff weight (`rest`)."""
        n_continuations = F.count_if(F.col(verdict) > 0).over(context_window)
        total = F.sum(verdict).over(context_window) + n_continuations
        discounted_prob = F.col(verdict) / F.greatest(total, F.lit(1))
        backoff_weight = F.coalesce(F.try_divide(n_continuations, total), F.lit(1.0))
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("rest")
        ).alias(verdict)

    terms = (
        by_suffix.groupBy("ending")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in verdicts))
        .select("ending", *map(build_smoothing_terms, verdicts))
    )
    steps = F.sort_array(F.collect_list(F.struct(F.length("ending"), *verdicts))).alias(
        "steps"
    )
    backoff_chains = (
        salted_join(by_suffix.drop(*verdicts), terms, ["ending"])
        .groupBy("gram")
        .agg(steps)
    )

    def log_probability(verdict: str) -> Column:
        terms_by_order = F.col("steps")[verdict]
        return F.ln(
            F.aggregate(
                terms_by_order,
                F.lit(_UNSEEN_CHAR_PROBABILITY),
                lambda acc, x: x.own + x.rest * acc,
            )
        )

    log_ratio = log_probability(ALLOW) - log_probability(BLOCK)
    return backoff_chains.select("gram", log_ratio.alias("log_ratio"))


def _fit_platt_scaling(scores: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of the scores and return the slope and intercept.

    A mean log ratio cannot exceed a few hundred, which bounds the number of bins.
    """
    bins = scores.groupBy(F.round("log_ratio", _SCORE_DECIMALS)).agg(
        *(F.count_if(F.col("label") == verdict) for verdict in (ALLOW, BLOCK))
    )
    values, allowed, blocked = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    # Smoothed targets keep the coefficients finite when the classes are perfectly separable.
    targets = allowed * (1 - 1 / (allowed.sum() + 2)) + blocked / (blocked.sum() + 2)
    counts = allowed + blocked
    design = np.column_stack((values, np.ones(len(values))))

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    while True:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, (counts * probs - targets) @ design)
        candidate = min(
            (coefs - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(candidate) >= loss(coefs) - 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs = candidate
