"""The language model is normalized, learns word order, and is independent of partitioning."""

import math
import random
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents
from tickloom.llm import maxent as maxent_module
from tickloom.llm.batches import lengths_to_offsets
from tickloom.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    fit_and_score,
    fit_language_model,
    score_documents,
)
from tickloom.llm.maxent import ClassTree, MaxEnt, Shape, aligned_zeros
from tickloom.llm.vocabulary import Vocabulary

SETTINGS = LanguageModelSettings(Shape(weight_bits=17), steps=3, shared_words=200)
CYCLE_WORDS = [f"w{number}" for number in range(40)]


def make_training_rows() -> list[tuple]:
    rng = random.Random(13)
    texts = [
        " ".join((CYCLE_WORDS * 3)[rng.randrange(40) :] + corpora.words(rng, 9))
        for _ in range(120)
    ]
    return corpora.with_edge_case_rows([*texts, " ".join(CYCLE_WORDS * 2000)])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(documents(spark, make_training_rows()), SETTINGS)


@pytest.fixture(scope="module")
def maxent(model) -> MaxEnt:
    return MaxEnt(model.shape, ClassTree(model.vocabulary.leaves.masses), model.weights)


def reference_decisions(
    maxent: MaxEnt, leaves: list[int]
) -> Iterator[tuple[np.ndarray, float, bool]]:
    """Yield (weight indices, right-branch probability, is_right) for each tree decision in a text."""
    tree = maxent.tree
    shape = maxent.shape
    masses = np.diff(maxent.tree.before)
    contexts = maxent.contexts(np.array(leaves), np.array([0, len(leaves)]))
    for leaf, features in zip(leaves, contexts.T):
        low = 0
        high = len(masses)
        split = tree.following[-1]
        level = 0
        while high - low > 1:
            active_features = (
                features
                if level < shape.class_levels
                else features[: len(shape.word_features)]
            )
            indices = (active_features ^ tree.codes[split]) % len(maxent.weights)
            right_mass = masses[split + 1 : high].sum() * math.exp(
                math.fsum(maxent.weights[indices])
            )
            yield indices, right_mass / (
                right_mass + masses[low : split + 1].sum()
            ), leaf > split
            low, high = (split + 1, high) if leaf > split else (low, split + 1)
            split = tree.following[2 * split + (leaf > split)]
            level = level + 1


def reference_log_prob(maxent: MaxEnt, leaves: list[int]) -> float:
    return sum(
        math.log(p if is_right else 1 - p)
        for _, p, is_right in reference_decisions(maxent, leaves)
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    rows = [*make_training_rows(), (500, "W1 unseen\fw2 É")]
    expected = brute_force.unigram_scores(
        *([row[1] for row in r] for r in (rows[:-1], rows))
    )
    expected_by_id = dict(zip((row[0] for row in rows), expected))
    scored = score_documents(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert model.vocabulary.n_distinct > len(model.vocabulary.leaves.words)
    for row in scored:
        assert (row.n_tokens, row.n_known, row.base_score) == approx(
            expected_by_id[row.doc_id], rel=1e-10
        )
        assert -np.inf < row.score < 0


def test_scores_match_reference_tree_traversal(spark, model, maxent):
    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(
        token for _, text in make_training_rows() for token in tokenize(text)
    )
    leaves = model.vocabulary.leaves
    leaf_by_word = {
        word: leaf
        for leaf, word in enumerate(leaves.words.to_pylist(), len(leaves.initials))
    }

    def find_leaf(word: bytes) -> int:
        prefix = int.from_bytes(word[:2].ljust(2, b"\0"))
        return leaf_by_word.get(word, max(0, bisect_right(leaves.initials, prefix) - 1))

    masses = Counter(range(len(leaves.initials)))
    for word, count in counts.items():
        masses[find_leaf(word)] += count + 1
    texts = [make_training_rows()[3][1], "W1 unseen\fw2 É", *corpora.EDGE_CASE_TEXTS]
    for row in score_documents(documents(spark, enumerate(texts)), model).collect():
        words = tokenize(texts[row.doc_id])
        within_leaf_log_prob = sum(
            math.log((counts[word] + 1) / masses[find_leaf(word)]) for word in words
        )
        expected = (
            reference_log_prob(maxent, list(map(find_leaf, words)))
            + within_leaf_log_prob
        )
        assert row.score == approx(expected / math.log(10), rel=1e-5)


def test_derivatives_match_reference_sums_and_finite_differences(maxent):
    rng = np.random.default_rng(3)
    texts = [
        rng.integers(len(maxent.tree.depths), size=n).tolist() for n in (30, 1, 12)
    ]
    actual, expected = (
        np.zeros((len(maxent.weights), 2), dtype) for dtype in ("f4", "f8")
    )
    maxent.add_derivatives(np.concatenate(texts), np.array([0, 30, 31, 43]), actual)
    for text in texts:
        for indices, prob, is_right in reference_decisions(maxent, text):
            np.add.at(expected, indices, [is_right - prob, prob * (1 - prob)])
    np.testing.assert_allclose(actual, expected, atol=1e-5)

    delta = 1e-5 * rng.normal(size=len(actual))
    log_prob_plus, log_prob_minus = (
        sum(
            reference_log_prob(replace(maxent, weights=maxent.weights + x), text)
            for text in texts
        )
        for x in (delta, -delta)
    )
    assert (log_prob_plus - log_prob_minus) / 2 == approx(
        actual[:, 0] @ delta, rel=1e-4
    )


def random_maxent(n_leaves: int, weight_std: float) -> MaxEnt:
    weights = np.random.default_rng(5).normal(0, weight_std, 1 << 17).astype(np.float32)
    return MaxEnt(SETTINGS.shape, ClassTree(1 / np.arange(1, n_leaves + 1)), weights)


def test_tree_path_is_traversed_once_per_distinct_leaf(monkeypatch):
    maxent = random_maxent(50, 0.3)
    original_take = maxent_module._take
    lookup_sizes = []

    def counting_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if values is maxent.tree.following:
            lookup_sizes.append(indices.size)
        return original_take(values, indices)

    monkeypatch.setattr(maxent_module, "_take", counting_take)
    maxent.log10_chances(np.arange(20_000) % 50, np.array([0, 20_000]))
    assert 0 < sum(lookup_sizes) <= maxent.tree.depths.sum()


@pytest.mark.parametrize("n_leaves, spread", [(1, 0.3), (50, 0.3), (50, 40.0)])
def test_handles_arbitrary_chunk_boundaries_and_extreme_logits(
    monkeypatch, n_leaves, spread
):
    maxent = random_maxent(n_leaves, spread)
    rng = np.random.default_rng(7)
    texts = [
        (rng.zipf(1.3, n) % n_leaves).tolist() for n in (1, 2, 60, 1, 1, 3, 90, 5, 1)
    ]
    decisions = [
        decision for text in texts for decision in reference_decisions(maxent, text)
    ]
    expected, actual = (
        np.zeros((len(maxent.weights), 2), dtype) for dtype in ("f8", "f4")
    )
    for indices, prob, is_right in decisions:
        np.add.at(expected, indices, [is_right - prob, prob * (1 - prob)])
    maxent_f64 = replace(maxent, weights=maxent.weights.astype(float))
    per_text_log_probs = [
        maxent_f64.log10_chances(np.array(text), np.array([0, len(text)]))
        for text in texts
    ]

    monkeypatch.setattr(maxent_module, "_CHUNK_TOKENS", 5)
    monkeypatch.setattr(maxent_module, "_HASHED_AT_ONCE", 4)
    batch = np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    maxent.add_derivatives(*batch, actual)
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    assert maxent.log10_chances(*batch) == approx(
        np.concatenate(per_text_log_probs), rel=1e-5, abs=1e-6
    )


def test_leaves_are_encoded_as_packed_int32(spark, model):
    leaves = model.vocabulary.leaves
    leaf_by_word = {
        word: leaf
        for leaf, word in enumerate(leaves.words.to_pylist(), len(leaves.initials))
    }
    packed = model.vocabulary.encode(documents(spark, [(1, "W1 w2")])).first().leaves
    assert np.frombuffer(packed, np.int32).tolist() == [
        leaf_by_word[b"w1"],
        leaf_by_word[b"w2"],
        leaf_by_word[b""],
    ]


def test_training_word_order_scores_higher_than_reversed(spark, model):
    texts = [" ".join(CYCLE_WORDS), " ".join(reversed(CYCLE_WORDS))]
    forward, backward = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    assert forward.base_score == approx(backward.base_score)
    assert forward.score > 0.5 * forward.base_score > backward.score


def test_next_word_probabilities_sum_to_one(maxent):
    n_leaves = len(maxent.tree.depths)
    texts = np.column_stack([np.full(n_leaves, n_leaves - 5), np.arange(n_leaves)])
    log_probs = maxent.log10_chances(texts.ravel(), 2 * np.arange(n_leaves + 1))[1::2]
    assert (10**log_probs).sum() == approx(1, rel=1e-5)


def test_weights_are_independent_of_task_count(spark, model):
    docs = documents(spark, make_training_rows()).repartition(7)
    repartitioned_model = fit_language_model(docs, replace(SETTINGS, task_tokens=400))
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-3)


def test_fit_and_score_matches_separate_calls(spark, model):
    docs = documents(spark, [*make_training_rows(), (500, "w1 w2 unseen")])
    fitted_model, scored = fit_and_score(
        docs, ~F.col("doc_id").eqNullSafe(500), SETTINGS
    )
    np.testing.assert_allclose(fitted_model.weights, model.weights, atol=1e-3)
    assert_same_rows(scored, score_documents(docs, fitted_model))


def test_repeated_words_get_leaves_grouped_by_language(spark):
    texts = ["the a the c the e", "le b le d le f"] * 2 + ["the b the once"]
    leaves = Vocabulary.of(documents(spark, enumerate(texts)), 100).leaves
    leaf_order = b" ".join(filter(None, leaves.words.to_pylist()))
    assert leaf_order in (b"a c e the b d f le", b"b d f le a c e the")


def test_training_steps_grow_with_corpus_size():
    assert [LanguageModelSettings().steps_for(n) for n in (0, 10**6, 10**12)] == [
        1,
        7,
        70,
    ]


def test_aligned_zeros_is_cache_line_aligned():
    for shape in [(16,), (1 << 17,), (1 << 20, 2)]:
        zeros = aligned_zeros(*shape)
        assert (zeros.shape, zeros.dtype, zeros.ctypes.data % 128) == (
            shape,
            np.float32,
            0,
        )
        assert not zeros.any()
