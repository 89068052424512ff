"""Tests that phrase counts and collocations match brute force for any suffix tree partitioning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset
from tickloom.llm import collocations
from tickloom.llm.collocations import CollocationSettings, mine_collocations
from tickloom.llm.phrase_counts import PhraseSettings, count_phrases, partition_prefixes
from tickloom.llm.suffix_trees import Suffixes

SCHEMA = "lang string, text string"


def make_skewed_rows() -> list[tuple]:
    """Generate rows with a small, skewed vocabulary, one hot phrase and the edge-case texts."""
    rng = random.Random(3)
    vocabulary = [
        *corpora.words(rng, 30),
        "É",
        "é",
        "The",
        "the",
        "x\0y",
        *corpora.HASH_COLLISION_WORDS,
    ]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    separators = [" "] * 30 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?!", "\v", " : "]

    def make_text() -> str:
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(vocabulary, weights, k=150)
        )

    rows = [
        (rng.choice(["en", "en", "fr", "", "und", None]), make_text())
        for _ in range(150)
    ]
    return [
        *rows,
        *[("en", text) for text in corpora.EDGE_CASE_TEXTS] * 10,
        ("fr", "la " * 20_000),
    ]


@pytest.mark.parametrize(
    "phrases",
    [PhraseSettings(), PhraseSettings(group_suffixes=120), PhraseSettings(4, 3, 4000)],
    ids=["default", "tiny budget", "four words"],
)
def test_collocations_match_brute_force(spark, phrases):
    rows = make_skewed_rows()
    settings = CollocationSettings(phrases, top=60)
    expected = brute_force.collocations(rows, settings)
    assert to_multiset(
        mine_collocations(corpora.table(spark, rows, SCHEMA), settings)
    ) == to_multiset(expected)
    assert sum(row[1] == 60 for row in expected) > 1


def test_phrase_counts_match_brute_force(spark):
    rows = make_skewed_rows()
    counts_df = count_phrases(
        corpora.table(spark, rows, SCHEMA), PhraseSettings(3, 1, 1000)
    )
    assert to_multiset(counts_df) == to_multiset(
        (lang, " ".join(phrase), len(phrase), count)
        for lang, lang_counts in brute_force.phrase_counts(rows, 3).items()
        for phrase, count in lang_counts.items()
    )


def test_prefixes_are_extended_until_groups_fit_size_limit(spark):
    rows = [(b"en", text or "") for _, text in make_skewed_rows()[:-1]]
    df = corpora.table(spark, rows, "lang binary, text string")
    plan = partition_prefixes(df, PhraseSettings(group_suffixes=1000))
    suffixes = Suffixes.of(
        pa.record_batch(list(map(list, zip(*rows))), ["lang", "text"]), 3
    )
    groups, prefix_lengths = plan.groups(suffixes, task=0)
    assert set(prefix_lengths) == {1, 2, 3, 4}
    is_split = prefix_lengths == 4
    assert np.bincount(groups[~is_split]).max() <= 1000
    assert np.array_equal(plan.groups(suffixes, task=1)[0] != groups, is_split)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark, monkeypatch):
    n, word_freq = 3 * 10**12 + 1, 7 * 10**13 + 3
    counts = {
        "": 10**15,
        "x": word_freq,
        "y": word_freq,
        "z": word_freq + 1,
        "x y": 2 * n,
        "y z": 2 * n,
        "x y z": n,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    df = corpora.table(spark, rows, "lang string, text string, n_words int, count long")
    counts_df = df.selectExpr("lang", "text AS phrase", "n_words", "count")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    score = 10**6 * n * n // (word_freq * 2 * n)
    assert to_multiset(mine_collocations(df)) == to_multiset(
        [("en", 1, "x y z", n, word_freq, 2 * n, 10**15, score)]
    )
