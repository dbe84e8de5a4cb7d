"""Test identity resolution against brute-force results and known or injected duplicates."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from batchstar.identity import matching, queries
from batchstar.identity.matching import MATCH_RULES, name_similarity, tokenize_name
from batchstar.identity.spellings import cluster_spellings
from batchstar.runtime import materialise_counted
from batchstar.schemas import DIM_PATIENT, FACT_TREATMENT, PATIENT_RAW
from batchstar.sources.folder import read_tables
from batchstar.sql_twins import get_reference_sql
from tests import plain
from tests.support import (
    as_on_a_cluster,
    make_df,
    normalise_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_patient_clusters(spark, data_dir):
    names = {
        version["patient_sk"]: re.sub("[ \t\u00a0]", "", version["patient_name"] or "")
        for version in read_table_rows(data_dir, DIM_PATIENT)
    }
    groups = defaultdict(set)
    for fact in read_table_rows(data_dir, FACT_TREATMENT):
        if name := names.get(fact["patient_sk"], "").encode().lower():
            groups[name, fact["hospital_sk"], fact["admission_date_sk"]].add(
                fact["patient_id"]
            )
    components = plain.find_connected_components(
        ids for ids in groups.values() if len(ids) > 1
    )
    expected = [(patient, min(ids), len(ids)) for patient, ids in components.items()]
    assert expected
    assert collect_rows(
        queries.patient_identity_clusters(spark, data_dir)
    ) == normalise_rows(expected)


@pytest.mark.parametrize(
    "column, query",
    [
        ("hospital", queries.hospital_name_clusters),
        ("disease", queries.disease_name_clusters),
    ],
)
def test_spelling_clusters(spark, data_dir, column, query):
    counts = Counter(
        (row[column] or "").strip(" ") for row in read_table_rows(data_dir, PATIENT_RAW)
    )
    del counts[""]
    edges = [
        (a, b)
        for a in counts
        for b in counts
        if plain.within_one_edit(a.lower(), b.lower())
    ]
    expected = [
        (
            spelling,
            counts[spelling],
            min(group, key=lambda name: (-counts[name], name)),
            len(group),
        )
        for spelling, group in plain.find_connected_components(edges).items()
    ]
    assert collect_rows(query(spark, data_dir)) == normalise_rows(expected)


def test_matches_injected_duplicates_with_high_precision_and_recall(
    spark, tmp_path, monkeypatch
):
    """All patients and the corruptions applied to their duplicate records are synthetic."""
    monkeypatch.setattr(matching, "TILE_MEMBERS", 1)
    rng = random.Random(0)
    versions, treatments = [], []

    def add_patient(name, age, stay):
        key = len(versions)
        versions.append(
            {"patient_sk": key, "patient_name": name, "age": age, "gender": "F"}
        )
        treatments.append({"patient_sk": key, "patient_id": key, **stay})
        return key

    def make_random_stay():
        admitted = rng.randrange(60)
        return {
            "hospital_sk": rng.randrange(5),
            "disease_sk": rng.randrange(10),
            "admission_date_sk": admitted,
            "discharge_date_sk": admitted + rng.randrange(6),
            "treatment_cost": Decimal(rng.randrange(1, 10**6)),
        }

    words = ["".join(rng.choices("aeiklmnorstu", k=6)) + "e" for _ in range(400)]
    corruptions = [
        ("{family}, {given}", 0, {"treatment_cost": None, "discharge_date_sk": 99}),
        ('{given} "Nick" {family} (seen by\nthe night shift)', 30, {}),
        ("{given} {family}x", 1, {"treatment_cost": None}),
        ("", 1, {}),
        ("{given} {family}", 0, {"admission_date_sk": -1, "treatment_cost": None}),
        ("x{given} {family}x", 0, {"treatment_cost": None}),
        ("{given} {family}", 0, {"admission_date_sk": -1, "discharge_date_sk": 99}),
    ]
    injected_pairs = [set() for _ in corruptions]
    for i in range(3000):
        (given, family), age, stay = (
            rng.sample(words, 2),
            rng.randrange(90),
            make_random_stay(),
        )
        original_id = add_patient(f"{given} {family}", age, stay)
        if i < 140:
            pattern, age_offset, overrides = corruptions[i % len(corruptions)]
            name = pattern.format(given=given, family=family).replace("e", "É")
            duplicate_id = add_patient(name, age + age_offset, stay | overrides)
            injected_pairs[i % len(corruptions)].add((duplicate_id, original_id))
        elif i < 160:
            add_patient(f"{given} {family}".upper(), age, stay)
    for _ in range(1500):
        add_patient(
            rng.choice(["Unknown Patient", "Patient, Unknown", None]),
            None,
            make_random_stay(),
        )

    data_dir = write_tables(
        tmp_path, {DIM_PATIENT: versions, FACT_TREATMENT: treatments}
    )
    matches = queries.probabilistic_patient_matching(spark, data_dir)
    matched_pairs = set(collect_rows(matches, "patient_id", "matched_patient_id"))
    assert all(
        len(matched_pairs & pairs) >= 0.95 * len(pairs) for pairs in injected_pairs
    )
    assert len(matched_pairs.difference(*injected_pairs)) <= 0.05 * len(matched_pairs)


def test_prunes_non_matches_within_blocks_without_losing_matches(
    spark, tmp_path, monkeypatch
):
    """Synthetic patients share stays in groups of ten. Only the last is a misspelled duplicate."""
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(2000)]
    versions, treatments = [], []
    for key, name in enumerate([*names, f"x{names[0]}"]):
        block_id = key % 200
        patient = {
            "patient_name": name,
            "age": block_id // 2,
            "gender": "FM"[block_id % 2],
        }
        stay = {"hospital_sk": block_id, "admission_date_sk": 1, "discharge_date_sk": 2}
        versions.append({"patient_sk": key, **patient})
        treatments.append(
            {"patient_sk": key, "patient_id": key, "disease_sk": 3, **stay}
        )
    data_dir = write_tables(
        tmp_path, {DIM_PATIENT: versions, FACT_TREATMENT: treatments}
    )
    tables = read_tables(spark, data_dir, FACT_TREATMENT, DIM_PATIENT)
    known_links = make_df(
        spark, {"patient_id": "bigint", "master_patient_id": "bigint"}, []
    )
    materialised = []

    def materialise_spy(df):
        materialised.append(materialise_counted(df))
        return materialised[-1]

    monkeypatch.setattr(matching, "materialise_counted", materialise_spy)
    matches = collect_rows(matching.find_probable_matches(*tables, known_links))
    assert [match[:2] for match in matches] == [(2000, 0)]
    assert set(collect_rows(materialised[0].rows, "patient_id")) == {(0,), (2000,)}
    with as_on_a_cluster(spark):
        assert (
            collect_rows(matching.find_probable_matches(*tables, known_links))
            == matches
        )
    monkeypatch.setattr(matching, "SCREENED_MEMBERS", 3)
    assert collect_rows(matching.find_probable_matches(*tables, known_links)) == matches


def test_name_similarity_ignores_order_case_and_notes(spark):
    pairs = [
        ("Ann Lee", "LEE, Ánn (ward 3)"),
        ("Ann Lee", "Znn Lea"),
        ("Ann Lee", "Bo"),
        ("", ""),
    ]
    names = make_df(spark, {"a": "string", "b": "string"}, pairs)
    similarity = name_similarity(tokenize_name(names.a), tokenize_name(names.b))
    assert [row[0] for row in names.select(similarity).collect()] == pytest.approx(
        [1, 5 / 7, 0, 0]
    )


def test_long_spellings_are_compared_without_truncation(spark):
    note = "".join(random.Random(0).choices("abc😀 ", k=200_000)).strip()
    names = [note, note, f"{note[:150_000]}x{note[150_000:]}", f"y{note}y"]
    clusters = cluster_spellings(make_df(spark, {"name": "string"}, zip(names)), "name")
    assert collect_rows(clusters, "cluster_size", "canonical_name") == [
        (1, names[3]),
        (2, note),
        (2, note),
    ]


def test_matches_meet_probability_threshold_and_exclude_exact_links(
    spark, data_dir, sample_dir
):
    exact_links = collect_rows(
        run_sql(data_dir, get_reference_sql("patient_identity_clusters"))
    )
    merged_ids = {patient for patient, master, _ in exact_links if patient != master}
    matches = collect_rows(queries.probabilistic_patient_matching(spark, data_dir))
    assert matches or data_dir != sample_dir
    assert len({match[:2] for match in matches}) == len(matches)
    for patient, matched, probability, evidence in matches:
        assert patient > matched and merged_ids.isdisjoint([patient, matched])
        assert 0.9 <= probability <= 1 and evidence in MATCH_RULES
