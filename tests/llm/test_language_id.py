"""Tests for language identification and span segmentation, using three synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
from pytest import approx

from tests.llm import corpora
from tickloom.llm.language_id import viterbi_decode, fit_language_identifier

ALPHABETS = {"north": "aeikstnr", "south": "aeoulmnr", "east": "аеикстнр"}
EXAMPLE_SCHEMA = "text string, lang string"


def test_viterbi_finds_optimal_label_sequence():
    offsets = np.array([0, 0, 6, 7, 7, 12, 18, 18])

    def score_path(scores: np.ndarray, labels: tuple) -> float:
        switches = sum(a != b for a, b in pairwise(labels))
        return sum(row[label] for row, label in zip(scores, labels)) - 1.5 * switches

    for seed in range(10):
        scores = np.random.default_rng(seed).normal(0, 2, (18, 3))
        labels = viterbi_decode(scores, offsets, 1.5)
        for a, b in pairwise(offsets):
            best = max(
                score_path(scores[a:b], path)
                for path in product(range(3), repeat=b - a)
            )
            assert score_path(scores[a:b], tuple(labels[a:b])) == approx(best)


def test_segments_mixed_text_at_language_boundaries(spark):
    rng = random.Random(14)

    def make_text(lang: str, n_words: int) -> str:
        return " ".join(corpora.words(rng, n_words, ALPHABETS[lang]))

    examples = [(make_text(lang, 300), lang) for lang in ALPHABETS for _ in range(10)]
    examples += [
        examples[0],
        (None, "north"),
        ("123", "mute"),
        (make_text("south", 50), None),
    ]
    identifier = fit_language_identifier(corpora.table(spark, examples, EXAMPLE_SCHEMA))
    assert identifier.languages == sorted(ALPHABETS)

    segments = [
        "İ " + make_text("north", 30) + " kist",
        "loum " + make_text("south", 90),
        make_text("east", 1),
    ]
    texts = [
        ". ".join(segments),
        make_text("north", 40_000).upper(),
        make_text("east", 1),
        "日本語",
    ]
    docs = corpora.documents(spark, corpora.with_edge_case_rows(texts))
    predictions = dict(docs.select("text", identifier.identify("text")).collect())
    mixed, long_doc, single_word, unseen_script = (predictions[text] for text in texts)
    spans = [(texts[0][span.start : span.end], span.lang) for span in mixed.spans]
    assert spans == list(zip(segments, ALPHABETS))
    assert mixed.lang == "south" and 0.6 < mixed.score < 0.85
    assert (long_doc.lang, long_doc.score, single_word.lang) == (
        "north",
        approx(1),
        "east",
    )
    assert unseen_script.lang in ALPHABETS
    for text, result in predictions.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert result.lang in ALPHABETS if has_letter else result == ("und", 0, [])
        assert 0 <= result.score <= 1
    digits_only_df = corpora.documents(spark, [(1, "123")]).select(
        identifier.identify("text")
    )
    assert digits_only_df.first()[0].lang == "und"


def test_language_is_undetermined_without_labeled_examples(spark):
    docs = corpora.table(spark, [("some text", None)], EXAMPLE_SCHEMA)
    assert docs.select(fit_language_identifier(docs).identify("text")).first()[0] == (
        "und",
        0,
        [],
    )
