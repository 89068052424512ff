"""Tests that hash collisions between words do not affect operators with exact results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.llm import brute_force, corpora
from tests.llm.corpora import HASH_COLLISION_WORDS, to_multiset, documents
from tests.llm.test_tokens import make_tiktoken_encoding
from tickloom.llm import batches, byte_bpe
from tickloom.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from tickloom.llm.maxent import Shape
from tickloom.llm.near_duplicates import NearDuplicateSettings, near_duplicate_classes
from tickloom.llm.queries import BYTE_RANKS, tokenizer_file
from tickloom.llm.word_index import WordIndex


@pytest.fixture(autouse=True)
def forced_collisions(monkeypatch):
    """Force collisions by restricting hashes to eight distinct values.

    The library is pickled by value, so the patch also applies inside Spark tasks.
    """
    scramble = batches.scramble
    monkeypatch.setattr(
        batches, "scramble", lambda values: scramble(values) & np.uint64(7 << 61)
    )


def make_collision_rows() -> list[tuple]:
    rng = random.Random(9)
    shared_text = corpora.random_text(rng, 60)
    collision_text = " a b c d ".join([*HASH_COLLISION_WORDS, ""])
    texts = [
        *HASH_COLLISION_WORDS,
        collision_text,
        shared_text,
        shared_text + " more",
        corpora.random_text(rng, 60),
    ]
    return list(enumerate(texts))


def test_word_index_returns_first_exact_match():
    known = [
        word.encode()
        for word in ["", *corpora.words(random.Random(1), 50), HASH_COLLISION_WORDS[0]]
    ] * 2
    queries = [*known, HASH_COLLISION_WORDS[1].encode(), b"absent"]
    positions = WordIndex(pa.array(known)).find(pa.array(queries).dictionary_encode())
    assert list(positions) == [
        known.index(word) if word in known else -1 for word in queries
    ]


def test_hash_collisions_do_not_create_near_duplicates(spark):
    clusters = near_duplicate_classes(
        documents(spark, make_collision_rows()), NearDuplicateSettings(85)
    )
    assert to_multiset(clusters) == to_multiset(
        brute_force.near_duplicate_clusters(make_collision_rows(), 85)
    )


def test_unseen_words_are_out_of_vocabulary(spark):
    rows = make_collision_rows()
    settings = LanguageModelSettings(Shape(weight_bits=13), steps=1)
    model = fit_language_model(documents(spark, rows[::3]), settings)
    expected = brute_force.unigram_scores(
        *([text for _, text in r] for r in (rows[::3], rows))
    )
    scored = sorted(score_documents(documents(spark, rows), model).collect())
    assert [row[1:4] for row in scored] == list(map(approx, expected))


def test_token_ids_match_tiktoken_despite_collisions(spark):
    vocabulary = byte_bpe.ByteVocabulary.load(tokenizer_file(BYTE_RANKS))
    reference = make_tiktoken_encoding(vocabulary.ranks)
    docs = documents(spark, make_collision_rows())
    # The last text is deliberately invalid UTF-8.
    texts = docs.select("text").union(spark.sql("SELECT string(X'61FF62')"))
    expected = [*(text for _, text in make_collision_rows()), "a�b"]
    encoded = byte_bpe.encode(texts, vocabulary).select("ids")
    assert to_multiset(encoded) == to_multiset(
        [reference.encode_ordinary(text)] for text in expected
    )
