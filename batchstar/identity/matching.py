"""Probabilistic record linkage for duplicate patient ids that exact name matching misses.

Names can be reordered, annotated, mistyped or blank, and dates can be off, so no single field is
decisive. Each rule blocks on a signature with two halves: person attributes and stay attributes.
Ids that agree on both halves are candidates, and the rarer each half is, the less likely the match
is a coincidence. Each candidate pair is then scored on differences in name, age and length of stay.

A block is skipped only if its signature is so common that even a perfect pair would score below
the threshold. The remaining large blocks are split across tasks and never truncated.

A listing (a stay record with its patient attributes) has many signatures, and at scale most of them
share a block with an unrelated patient. Listings are therefore shuffled instead of signatures, and
each task emits only the signatures that could be part of a match.
"""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchstar.operators.skew import find_hot_keys, join_aggregate, salted_join
from batchstar.reports.population import PLAUSIBLE_AGES
from batchstar.runtime import materialise, materialise_counted, checkpoint_with_count


class MatchRule(NamedTuple):
    """Columns that two stay records must agree on, in two halves assumed to be independent."""

    person: tuple[str, ...]
    stay: tuple[str, ...]
    weighs_names: bool = False
    """Whether name similarity is extra evidence, because `person` says almost nothing about names."""


_ADMISSION_COLUMNS = ("hospital_sk", "admission_date_sk")
_DISCHARGE_COLUMNS = ("hospital_sk", "disease_sk", "discharge_date_sk")
_STAY_COLUMNS = (*_ADMISSION_COLUMNS, "discharge_date_sk", "disease_sk")

# Two records agree on `word` if their names share any token, on `sound` if they share any Soundex
# code, and on `age_band` if their ages differ by at most one year.
MATCH_RULES = {
    "name_and_admission": MatchRule(("name",), _ADMISSION_COLUMNS),
    "name_age_and_admission": MatchRule(("name",), (*_ADMISSION_COLUMNS, "age")),
    "name_and_stay": MatchRule(("name",), _STAY_COLUMNS),
    "name_word_age_and_stay": MatchRule(("word", "age_band"), _STAY_COLUMNS),
    "age_gender_and_billed_stay": MatchRule(
        ("age_band", "gender", "bill"), _STAY_COLUMNS
    ),
    "name_sound_age_and_bill": MatchRule(
        ("sound", "age_band"), ("hospital_sk", "disease_sk", "bill")
    ),
    "similar_name_and_admission": MatchRule(
        ("age_band", "gender"), (*_ADMISSION_COLUMNS, "disease_sk"), True
    ),
    "similar_name_and_discharge": MatchRule(
        ("age_band", "gender"), _DISCHARGE_COLUMNS, True
    ),
}

# Each rule runs on records partitioned by the first of these keys that its columns fully cover.
_BLOCKING_KEYS = (
    ("name", *_ADMISSION_COLUMNS),
    (*_ADMISSION_COLUMNS, "disease_sk"),
    _DISCHARGE_COLUMNS,
    ("hospital_sk", "disease_sk", "bill"),
)
_BLOCK_COLUMNS = ("person", "stay", "rule")
# Columns used in pairwise comparisons.
_MEMBER_COLUMNS = ("patient_id", "words", "age", "stay_days")

# Approximate number of records whose signatures one task sorts.
RECORDS_PER_TASK = 100_000
# Blocks up to this size are prefiltered by name similarity. Larger ones are first scored as a whole.
SCREENED_MEMBERS = 500
# Approximate number of block members on each side of a comparison tile.
TILE_MEMBERS = 500
# Names beyond this edit distance have zero similarity. The cap keeps the cost linear in name length.
_MAX_EDIT_DISTANCE = 8
# Age or length-of-stay differences of at least this size double the likelihood of a coincidence.
_FAR_YEARS, _FAR_DAYS = 3, 7
# Maximum rows in the broadcast Bloom filter that selects which signature halves to count.
_BITMAP_ROWS = 2**18

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
}
# Matches a quoted nickname or a note in parentheses.
_ANNOTATION_PATTERN = r'"[^"]*+"|\([^()]*+\)'


def tokenize_name(name: Column) -> Column:
    """Split a name into sorted lowercase tokens, removing accents, nicknames and bracketed notes."""
    stripped = F.regexp_replace(
        F.lower(F.coalesce(name, F.lit(""))), _ANNOTATION_PATTERN, " "
    )
    normalised = F.translate(
        stripped,
        "".join(_ACCENT_FOLDING_MAP) + "'",
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.sort_array(F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{M}]+"), 0))


def find_probable_matches(
    facts: DataFrame,
    patients: DataFrame,
    known: DataFrame,
    duplicate_rate: float = 0.03,
    min_probability: float = 0.9,
) -> DataFrame:
    """Return probable duplicate id pairs with their match probability and best-scoring rule.

    `known` holds existing clusters, such as those from `find_exact_match_clusters`. Each is
    represented by its master id, so only new matches are returned. `duplicate_rate` is the prior
    probability that a stay is also recorded under a second id. `matched_patient_id` is the smaller
    id of a pair.
    """
    listings, listing_count = checkpoint_with_count(
        _build_stay_records(facts, patients, known)
    )
    candidate_dfs = [
        _find_candidates(listings, key, 1 + listing_count // RECORDS_PER_TASK)
        for key in _BLOCKING_KEYS
    ]
    candidates, candidate_count = materialise_counted(
        reduce(DataFrame.union, candidate_dfs).distinct()
    )
    candidates = candidates.withColumn("name", F.xxhash64(F.array_join("words", " ")))
    frequencies = materialise(
        _count_signature_halves(_build_signatures(listings, MATCH_RULES), candidates)
    )
    population = max(facts.agg(F.approx_count_distinct("patient_id")).first()[0], 1)

    def match_probability(chance_matches: Column) -> Column:
        return duplicate_rate / (duplicate_rate + chance_matches)

    # Expected number of other patients sharing both halves by chance, assuming independence.
    chance_matches = (F.col("same_stay") - 1) / population * (F.col("same_person") - 1)
    uses_name_similarity = _rule_uses_name_similarity()
    name_share = F.when(
        uses_name_similarity, F.least(F.col("same_name") / population, F.lit(1.0))
    )
    for hash_col in ("person", "stay", "name"):
        counts = frequencies.toDF(hash_col, f"same_{hash_col}")
        candidates = salted_join(
            candidates, counts, [hash_col], "left", max_rows=candidate_count
        )
    viable_candidates = materialise(
        candidates.withColumns(
            {"by_chance": chance_matches, "name_share": name_share.otherwise(1.0)}
        )
        .where(
            match_probability(F.col("by_chance") * F.col("name_share"))
            >= min_probability
        )
        .withColumn(
            "one", F.struct("patient_id", "words", "age", "stay_days", "name_share")
        )
        .select("rule", "person", "stay", "by_chance", "one")
        .distinct()
    )

    adjusted_chance_matches = F.col("by_chance") * _coincidence_factor(
        F.col("one"), F.col("other"), uses_name_similarity
    )
    best_match = F.max(F.struct("match_probability", "rule"))
    return (
        _pairs(viable_candidates, ["rule", "person", "stay"])
        .where(F.col("one.patient_id") > F.col("other.patient_id"))
        .withColumn("match_probability", match_probability(adjusted_chance_matches))
        .where(F.col("match_probability") >= min_probability)
        .groupBy(
            "one.patient_id", F.col("other.patient_id").alias("matched_patient_id")
        )
        .agg(
            best_match["match_probability"].alias("match_probability"),
            F.lit(list(MATCH_RULES))[best_match["rule"]].alias("evidence"),
        )
    )


def _pairs(members: DataFrame, block: list[str]) -> DataFrame:
    """Self-join each block into (`one`, `other`) pairs, splitting large blocks into square tiles."""
    bucket_counts = members.groupBy(*block).agg(
        F.ceil(F.count("*") / TILE_MEMBERS).alias("lots")
    )
    members = join_aggregate(
        members, bucket_counts.where("lots > 1"), block, "left"
    ).fillna({"lots": 1})
    bucket = F.pmod(F.xxhash64("one"), "lots")
    all_buckets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lots") - 1))
    right_df = members.select(
        *block, all_buckets.alias("x"), bucket.alias("y"), F.col("one").alias("other")
    )
    return members.select("*", bucket.alias("x"), all_buckets.alias("y")).join(
        right_df, [*block, "x", "y"]
    )


def name_similarity(words: Column, other_words: Column) -> Column:
    """Return 1 - (edit distance / longer length) for two names from `tokenize_name`.

    A mistyped first letter can change the token order, so the reversed order is also compared.
    """
    name = F.array_join(words, " ")
    other_name = F.array_join(other_words, " ")
    variants = other_name, F.array_join(F.reverse(other_words), " ")
    distance = F.least(
        *[
            F.nullif(F.levenshtein(name, v, _MAX_EDIT_DISTANCE), F.lit(-1))
            for v in variants
        ]
    )
    return F.zeroifnull(
        1 - F.try_divide(distance, F.greatest(F.length(name), F.length(other_name)))
    )


def _rule_uses_name_similarity() -> Column:
    return F.lit([rule.weighs_names for rule in MATCH_RULES.values()])[F.col("rule")]


def _name_match_strength(left: Column, right: Column) -> Column:
    return 2 * name_similarity(left["words"], right["words"]) - 1


def _coincidence_factor(
    left: Column, right: Column, uses_name_similarity: Column
) -> Column:
    """Return the multiplier that adjusts a block's chance-match estimate for a specific pair.

    Matching names are weighted by the frequency of the more common one. That evidence decays to
    zero at a similarity of 0.5, at or below which rules that use name similarity return null.
    """
    strength = _name_match_strength(left, right)
    name_factor = F.when(
        strength > 0, F.greatest(left["name_share"], right["name_share"]) ** strength
    )

    def gap_penalty(field: str, max_gap: int) -> Column:
        return 1 + F.least(
            F.zeroifnull(F.abs(left[field] / max_gap - right[field] / max_gap)),
            F.lit(1),
        )

    gap_factor = gap_penalty("age", _FAR_YEARS) * gap_penalty("stay_days", _FAR_DAYS)
    return F.when(uses_name_similarity, name_factor).otherwise(1.0) * gap_factor


def _build_stay_records(
    facts: DataFrame, patients: DataFrame, known: DataFrame
) -> DataFrame:
    """Return distinct stay records under their master id, joined to their patient attributes."""
    # A single string is much cheaper to shuffle than an array of tokens.
    name = F.array_join(tokenize_name(F.col("patient_name")), " ")
    demographics = patients.select(
        "patient_sk",
        name.alias("name"),
        F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age")).alias("age"),
        "gender",
    )
    master_id = F.coalesce("master_patient_id", "patient_id").alias("patient_id")
    stays = (
        join_aggregate(facts, known, ["patient_id"], "left")
        .select(master_id, "patient_sk", *_STAY_COLUMNS, "stay_days", "treatment_cost")
        .distinct()
    )
    return salted_join(stays, demographics, ["patient_sk"], drawn_from=facts).select(
        *["patient_id", "age", "gender", *_STAY_COLUMNS, "stay_days"],
        F.nullif("name", F.lit("")).alias("name"),
        F.when(F.col("treatment_cost") > 0, F.col("treatment_cost")).alias("bill"),
    )


def _build_signatures(listings: DataFrame, rule_names: Collection[str]) -> DataFrame:
    """Explode records into one row per signature: a `rule` with its `person` and `stay` hashes."""
    rules = {
        rule_id: MATCH_RULES[name]
        for rule_id, name in enumerate(MATCH_RULES)
        if name in rule_names
    }

    def explode_if_used(values: Column, *fields: str) -> Column:
        rule_ids = [
            rule_id for rule_id, rule in rules.items() if {*fields} & {*rule.person}
        ]
        return F.explode_outer(F.when(F.col("rule").isin(rule_ids), values))

    def rule_applies(rule_id: int, rule: MatchRule) -> Column:
        required_cols = [
            *rule.person,
            *rule.stay,
            *(["name"] if rule.weighs_names else []),
        ]
        not_null_checks = [F.col(name).isNotNull() for name in required_cols]
        return reduce(operator.and_, not_null_checks, F.col("rule") == rule_id)

    def hash_half(half: str) -> Column:
        hashes = {
            rule_id: F.xxhash64(*getattr(rule, half)) for rule_id, rule in rules.items()
        }
        return F.coalesce(
            *[
                F.when(F.col("rule") == rule_id, value)
                for rule_id, value in hashes.items()
            ]
        )

    return (
        listings.withColumn("words", F.split("name", " "))
        .withColumn("rule", F.explode(F.lit(list(rules))))
        .withColumn("word", explode_if_used(F.col("words"), "word", "sound"))
        .withColumn("sound", F.soundex("word"))
        .withColumn(
            "age_band", explode_if_used(F.array("age", F.col("age") + 1), "age_band")
        )
        .where(reduce(operator.or_, [rule_applies(*entry) for entry in rules.items()]))
        .withColumns({half: hash_half(half) for half in ("person", "stay")})
    )


def _get_blocking_key(rule: MatchRule) -> tuple[str, ...]:
    return next(key for key in _BLOCKING_KEYS if {*key} <= {*rule.person, *rule.stay})


def _find_candidates(
    listings: DataFrame, key: tuple[str, ...], num_partitions: int
) -> DataFrame:
    """Return the candidate block members for the rules whose blocking key is `key`."""
    rule_names = [
        name for name, rule in MATCH_RULES.items() if _get_blocking_key(rule) == key
    ]
    listings = listings.dropna(subset=key)

    def find_matchable_members(df: DataFrame) -> DataFrame:
        return _filter_matchable_members(
            _build_signatures(df.repartition(num_partitions, *key), rule_names), key
        )

    hot_keys = find_hot_keys(listings, key)
    if hot_keys is None:
        return find_matchable_members(listings)
    hot_key_candidates = _filter_multi_id_blocks(
        _build_signatures(listings.join(hot_keys, list(key), "semi"), rule_names)
    )
    return find_matchable_members(listings.join(hot_keys, list(key), "anti")).union(
        hot_key_candidates
    )


def _filter_matchable_members(
    signatures: DataFrame, partition_cols: tuple[str, ...]
) -> DataFrame:
    """Keep members whose block contains another id, with a similar name if the rule requires it.

    Blocks larger than `SCREENED_MEMBERS` skip the name check. The input is already partitioned by
    `partition_cols`, so no shuffle is needed.
    """
    block_window = Window.partitionBy(*_BLOCK_COLUMNS, *partition_cols)
    left = F.struct(*_MEMBER_COLUMNS)
    right = F.col("other")
    has_multiple_ids = F.min("patient_id").over(block_window) < F.max(
        "patient_id"
    ).over(block_window)
    needs_name_check = _rule_uses_name_similarity() & (
        F.count("*").over(block_window) <= SCREENED_MEMBERS
    )
    is_similar_pair = (left["patient_id"] > right["patient_id"]) & (
        _name_match_strength(left, right) > 0
    )
    return (
        signatures.withColumns(
            {"is_shared": has_multiple_ids, "is_screened": needs_name_check}
        )
        .where("is_shared")
        .withColumn(
            "others",
            F.collect_list(F.when(F.col("is_screened"), left)).over(block_window),
        )
        .withColumn("other", F.explode_outer("others"))
        .where(~F.col("is_screened") | is_similar_pair)
        .select(*_BLOCK_COLUMNS, F.inline(F.array(left, F.coalesce(right, left))))
    )


def _filter_multi_id_blocks(signatures: DataFrame) -> DataFrame:
    """Keep members whose block contains another id. Handles blocks too large for one task."""
    multi_id_blocks = (
        signatures.groupBy(*_BLOCK_COLUMNS)
        .agg((F.min("patient_id") < F.max("patient_id")).alias("is_shared"))
        .where("is_shared")
    )
    return join_aggregate(
        signatures.select(*_BLOCK_COLUMNS, *_MEMBER_COLUMNS),
        multi_id_blocks,
        _BLOCK_COLUMNS,
    ).drop("is_shared")


def _count_signature_halves(signatures: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count distinct ids across all signatures for each candidate person, stay and name hash.

    A Bloom filter of bounded size drops most other hashes before the shuffle, with no false negatives.
    """
    halves = F.explode(F.array("person", "stay")).alias("half")
    candidate_hashes = candidates.select(
        F.explode(F.array("person", "stay", "name")).alias("half")
    )
    slot = F.pmod("half", F.lit(_BITMAP_ROWS)).alias("slot")
    bitmask = F.expr(
        "shiftleft(1L, int(half >>> 58)) | shiftleft(1L, int((half >>> 52) & 63))"
    )
    bloom_filter = candidate_hashes.groupBy(slot).agg(F.bit_or(bitmask).alias("marked"))
    return (
        signatures.select("patient_id", halves)
        .select("*", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .where(F.col("marked").bitwiseAND(bitmask) == bitmask)
        .groupBy("half")
        .agg(F.count_distinct("patient_id"))
        .join(candidate_hashes.distinct(), "half")
    )
