"""Tests that winnowing finds the same benchmark matches as a brute-force scan."""

import random

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, documents
from tickloom.llm.decontamination import (
    find_benchmark_hits,
    contamination,
    drop_contaminated,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window_words", "shortest"), [(10, "Rare-Word"), (7, "b a b b a")]
)
def test_contamination_matches_brute_force(spark, window_words, shortest):
    rng = random.Random(8)
    passage = corpora.words(rng, 40)
    filler = corpora.words(rng, 60_000)
    # A two-word vocabulary produces hash ties in every sliding window.
    ab_texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    items = [
        (1, " ".join(passage)),
        (12, " ".join(passage[25:])),
        (2, shortest),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (5, "a " * 30),
        (6, "b a a b a b b b a a b"),
        (None, "x y z"),
        items[0],
    ]
    texts = [
        ", ".join(passage[i : i + n]).upper()
        for i in (0, 13, 29)
        for n in (6, 7, 9, 10, 11)
    ]
    texts += [" ".join(passage[i : i + 10]) for i in range(30)]
    texts += [
        *ab_texts,
        "a " * 50,
        "rare word; RARE_word",
        "w x y z",
        " ".join(filler + passage[:10]),
    ]
    rows = corpora.with_edge_case_rows(texts)
    actual = contamination(
        documents(spark, rows), corpora.table(spark, items, ITEM_SCHEMA), window_words
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.compute_contamination(rows, items, window_words)
    )


def test_drops_only_contaminated_rows_without_python_udfs(spark, capsys):
    docs = documents(
        spark, [(1, "the secret answer"), (1, "a secret"), (None, "Secret answer!")]
    )
    items = corpora.table(spark, [(1, "secret answer")], ITEM_SCHEMA)
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        docs.filter("text = 'a secret'")
    )
    assert drop_contaminated(docs, corpora.table(spark, [], ITEM_SCHEMA)).count() == 3
    find_benchmark_hits(docs, items).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1 and "Python" not in plan and "InArrow" not in plan
