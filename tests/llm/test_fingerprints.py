"""Tests that I-Match fingerprints match the reference and are robust to minor text changes."""

import random
from dataclasses import replace

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset
from tickloom.llm.fingerprints import (
    IMatchSettings,
    fit_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)

NARROW_IDF_SETTINGS = IMatchSettings(min_idf=0.3, max_idf=1.5)


@pytest.mark.parametrize("shared_terms", [10**6, 0], ids=["looked up", "joined"])
def test_fingerprints_match_brute_force_on_edge_cases(spark, shared_terms):
    rng = random.Random(1)
    settings = replace(NARROW_IDF_SETTINGS, subsets=200, shared_terms=shared_terms)
    vocabulary = corpora.words(rng, 400)
    texts = [
        "The " + ", ".join(rng.choices(vocabulary, k=40)).title() for _ in range(60)
    ]
    rows = corpora.with_edge_case_rows(
        [*texts, " ".join(rng.choices(vocabulary, k=200_000))]
    )
    rows += [rows[2]] * 30
    docs = corpora.documents(spark, rows).selectExpr("*", "7 AS fingerprint")
    lexicon = fit_lexicon(docs, settings)
    expected_terms = brute_force.build_lexicon([text for _, text in rows], settings)
    assert {
        row.term for row in lexicon.collect()
    } == expected_terms and "the" not in expected_terms

    result = with_fingerprint(docs, lexicon, settings)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        (
            doc_id,
            text,
            *corpora.CONFLICTING_COLUMNS,
            brute_force.fingerprint(text, expected_terms, settings),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("length", [60, 6000])
def test_similarity_decreases_with_fraction_of_changed_terms(spark, length):
    base_terms, new_terms = ([f"{prefix}{i}" for i in range(length)] for prefix in "ab")
    split_points = [length, length - length // 20, length // 2, 0]
    texts = [" ".join(base_terms[:split] + new_terms[split:]) for split in split_points]
    texts.insert(1, "RARE, " + " ".join(reversed(base_terms * 2)).upper())
    lexicon = corpora.documents(spark, enumerate(base_terms + new_terms)).selectExpr(
        "text AS term"
    )
    fingerprints_df = with_fingerprint(
        corpora.documents(spark, enumerate(texts)), lexicon
    )
    original = fingerprints_df.filter("doc_id = 0").first().fingerprint
    pairs_df = fingerprints_df.selectExpr("*", f"'{original}' AS original").sort(
        "doc_id"
    )
    identical, reordered, slightly_changed, half_changed, unrelated = (
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity("fingerprint", "original")
        ).collect()
    )
    assert (
        identical == reordered == 1 > slightly_changed > half_changed > unrelated == 0
    )
    assert len(original) < 1500


def test_fingerprint_plan_has_no_python_udf_join_or_explode(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'word' || id AS text")
    plan = (
        with_fingerprint(docs, fit_lexicon(docs))
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Join", "Generate")
    )


def test_rejects_too_many_subsets():
    with pytest.raises(ValueError, match="256 subsets"):
        IMatchSettings(subsets=257)
