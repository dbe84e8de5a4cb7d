"""Score text quality with a small rule ensemble trained on text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm.columns import nest_row, deterministic_uniform, unnest_row
from batchstar.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from batchstar.llm.texts import RaggedArray
from batchstar.runtime import checkpoint_with_count

# Character classes, each measured as a fraction of the bytes in a text's words.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "symbol_share": "!#$%&*+/<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "line_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
)
_SHORT_WORD_BYTES = 3


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Train a classifier on documents labelled 1 (good) or 0 in `labels`, using only their text.

    The rules are fitted on the statistics of at most `max_examples` labelled documents, sampled by
    a hash of their id. Only the statistics and labels are collected, and no text is shuffled.

    Null ids and null labels are ignored. Duplicate rows count once, and an id with both labels is
    an example of each class. With no negative examples (e.g. empty input), all texts score as good.
    """
    doc_id = F.col(id_column).alias("id")
    sample_key = deterministic_uniform(seed, "id")
    valid_labels = (
        labels.select(doc_id, (F.col(label_column) == 1).alias("label"))
        .dropna()
        .distinct()
    )
    valid_labels, n_labels = checkpoint_with_count(
        valid_labels.join(docs.select(doc_id).distinct(), "id")
    )
    # Prefilter on the sample key so that only likely candidates reach the single ranking task.
    candidates = valid_labels.where(
        sample_key * n_labels <= 2 * max_examples + 100
    ).orderBy(sample_key, "label")
    examples = (
        docs.select(doc_id, F.col(text_column).alias("text"))
        .join(F.broadcast(candidates.limit(max_examples)), "id")
        .select("id", "label", text_statistics(F.col("text")).alias("statistics"))
        .distinct()
        .orderBy(sample_key, "label", "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, examples["label"].to_numpy(), penalty=penalty, seed=seed
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and the 0/1 label `predicted`.

    `predicted` is 1 when `score >= threshold`. Null text is scored as empty text, whose statistics
    are all 0. Identical texts get identical scores. Empty input gives empty output. No shuffle is
    required.
    """
    with_stats = nest_row(docs, statistics=text_statistics(F.col(text_column)))
    scored = with_stats.withColumn("score", model.probability(F.col("statistics")))
    return unnest_row(
        scored, "score", predicted=(F.col("score") >= threshold).cast("int")
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column of the language-agnostic features listed in `STATISTICS`."""
    return tx.make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: RaggedArray) -> pa.Array:
    spans = tx.find_word_spans(texts)
    lengths = RaggedArray(spans.ends - spans.starts, spans.offsets)
    n_words, n_bytes = lengths.sizes, lengths.reduce()

    def count_chars(chars: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(chars.encode()))
        return texts.where(byte_mask.take(texts.values)).sizes

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    words = tx.hash_words(texts, spans)
    # After sorting a text's words, each run of equal hashes is one distinct word.
    run_starts = RaggedArray(np.arange(len(words.values)), spans.offsets).where(
        words.sorted().changes()
    )
    term_freqs = RaggedArray(
        np.diff(run_starts.values, append=len(words.values)), run_starts.offsets
    )
    stats = {
        name: count_chars(chars) / np.maximum(n_bytes, 1)
        for name, chars in _CHARACTER_CLASSES.items()
    } | {
        "words": n_words.astype(float),
        "word_length": per_word(n_bytes),
        "line_length": n_words / (count_chars("\n") + 1),
        "short_word_share": per_word(
            lengths.where(lengths.values <= _SHORT_WORD_BYTES).sizes
        ),
        "distinct_word_share": per_word(term_freqs.sizes),
        # Exclude the first occurrence so that a one-word text does not look repetitive.
        "top_word_share": per_word(np.maximum(term_freqs.reduce(np.maximum) - 1, 0)),
        "stutter_share": per_word(words.where(~words.changes()).sizes),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)
