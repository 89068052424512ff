"""Tests for deobfuscating and detecting toxic text. Insults and obfuscations are synthetic."""

import math
import random
from dataclasses import replace

import pytest

from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tickloom.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
)

INSULTS = ["idiot", "stupid", "worthless", "loser"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(11)
    vocabulary = corpora.words(rng, 300)
    texts = []
    labels = []
    for doc_id in range(300):
        is_toxic = doc_id % 4 == 0
        texts.append(
            " ".join(rng.choices(vocabulary, k=40) + rng.sample(INSULTS, 2) * is_toxic)
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [(0, 0), (1, None), (None, 1), (300, 0), (301, 0), (9999, 1)]
    docs = documents(spark, corpora.with_edge_case_rows(texts))
    return fit_toxicity(
        docs, corpora.table(spark, labels, LABEL_SCHEMA), ToxicitySettings(250)
    )


def test_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    expected = {
        "You 1d10t!": "you idiot!",
        "s t u p i d, w.o.r.t.h.l.e.s.s": "stupid, worthless",
        "stuuuupid looooser": "stupid loser",
        "w0rth|e$$ 1o5er $tup!d": "worthless loser stupid",
        "1 d 1 0 t\nid*ot": "idiot\nidiot",
        "Call 555 1234 at 3 pm, or not!": "call 555 1234 at 3 pm, or not!",
        None: "",
    }
    deobfuscated = documents(spark, enumerate(expected)).select(
        "text", model.restored("text")
    )
    assert dict(deobfuscated.collect()) == expected


def test_drops_obfuscated_toxic_documents_and_keeps_clean_ones(spark, model):
    long_text = " ".join(corpora.words(random.Random(12), 100, "bdfgkmv") * 1000)
    clean = corpora.with_edge_case_rows(["a kind word", long_text])
    toxic = [
        (100, "STUPID 1d10t"),
        (101, long_text + " l o s e r, worthlesssss"),
        (None, "idiot loser"),
    ]
    docs = documents(spark, clean + toxic)
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and to_multiset(
        filtered.select("doc_id", "text")
    ) == to_multiset(clean)
    scores = dict(docs.select("text", model.score("text")).collect())
    assert (
        0 < scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) <= 1
    )


def test_model_trained_without_toxic_examples_drops_nothing(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    fitted_model = fit_toxicity(
        docs, corpora.table(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert drop_toxic(docs, fitted_model).count() == 2


def test_every_labelled_document_is_counted(spark):
    docs = spark.range(30_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "int(id % 100 = 0) AS toxic",
        "if(id % 100 = 0, 'idiot', 'kind') AS text",
    )
    fitted_model = fit_toxicity(
        docs.drop("toxic"), docs.drop("text"), ToxicitySettings(steps=0)
    )
    assert sum(fitted_model.grams["count"].to_pylist()) == 300 * len(
        "idiot "
    ) + 29_700 * len("kind ")
    assert fitted_model.bias == pytest.approx(math.log(300.5 / 29_701))


def test_distributed_training_matches_local_training(spark):
    texts = ["kind", "kind words", "idiot", "loser idiot", "kind"] * 40
    labels = [(doc_id, int("idiot" in text)) for doc_id, text in enumerate(texts)]
    tables = documents(spark, enumerate(texts)), corpora.table(
        spark, labels, LABEL_SCHEMA
    )
    settings = ToxicitySettings(steps=4)
    local = fit_toxicity(*tables, settings)
    distributed = fit_toxicity(*tables, replace(settings, local_entries=0))
    assert local.weights.any() and list(distributed.terms) == list(local.terms)
    assert [distributed.bias, *distributed.weights] == pytest.approx(
        [local.bias, *local.weights]
    )
