"""The toxicity and language ID jobs match word-by-word reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
from pytest import approx

from tests.llm import corpora
from tickloom.llm import queries
from tickloom.llm.batches import span_hashes
from tickloom.llm.deobfuscation import Deobfuscator
from tickloom.llm.language_id import SCRIPT_RANGES, fit_language_identifier


def split_words(text: str) -> list[str]:
    return [
        "".join(run) for is_word, run in groupby(text.lower(), str.isalpha) if is_word
    ]


@cache
def term_hash(letters: str, is_stem: bool) -> int:
    hashes = span_hashes(
        np.array([*map(ord, letters)]), np.array([0]), np.array([len(letters)])
    )
    return (hashes + is_stem).view(np.int64).item()


def test_toxicity_matches_logistic_regression_on_deobfuscated_terms(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = queries.fit_on_training_labels(docs, sample_dir)
    weights = dict(zip(model.terms.tolist(), model.weights))
    deobfuscate = Deobfuscator(model.grams)
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert any(weights.values()) and len(scored) == docs.count()
    for doc in docs.collect():
        words = set(split_words(deobfuscate([doc.text])[0]))
        terms = Counter(term_hash(word, False) for word in words)
        terms += Counter(
            term_hash(word[:n], True) for word in words for n in (4, 5) if word[n:]
        )
        margin = sum(
            weights.get(term, 0) * count.bit_length() for term, count in terms.items()
        )
        prob = 1 / (1 + math.exp(-model.bias - margin))
        assert scored[doc.doc_id][2:] == (approx(prob, abs=1e-9), prob >= 0.5)


def extract_ngrams(word: str) -> list[int]:
    padded, ngrams = f" {word} ", []
    for start in range(len(padded)):
        state = 1
        for letter in padded[start : start + 4]:
            state = ((state ^ state >> 15) + ord(letter)) * 0x9E3779B1 % 2**32
            ngrams.append(state >> 15)
    return ngrams


@cache
def script_of(letter: str) -> str | None:
    matches = (
        name
        for name, ranges in SCRIPT_RANGES.items()
        for a, b in ranges
        if a <= ord(letter) <= b
    )
    return next(matches, None)


def test_languages_match_reference_viterbi_decoding(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    ngram_counts = defaultdict(Counter)
    script_counts = defaultdict(Counter)
    for doc in docs:
        if doc.lang is not None and zlib.crc32(b"%d" % doc.doc_id) % 5:
            for word in split_words(doc.text):
                ngram_counts[doc.lang].update(extract_ngrams(word))
                script_counts[doc.lang][script_of(word[0])] += 1
    totals = {lang: ngram_counts[lang].total() for lang in sorted(ngram_counts)}

    @cache
    def get_log_probs(ngram: int) -> np.ndarray:
        freqs = np.array(
            [ngram_counts[lang][ngram] / total for lang, total in totals.items()]
        )
        return np.log(freqs + 0.01 * freqs.mean()) if freqs.any() else freqs

    @cache
    def score_word(word: str) -> np.ndarray:
        uses_script = [
            script_counts[x][script_of(word[0])] >= 0.01 * script_counts[x].total()
            for x in totals
        ]
        scores = sum(map(get_log_probs, extract_ngrams(word))) / 4
        return np.where(uses_script, scores, -1e4) if any(uses_script) else scores

    def identify(words: list[str]) -> tuple[str, float]:
        paths = [(0.0, b"")] * len(totals)
        for word in words:
            best_score, states = max(paths)
            predecessors = (max(path, (best_score - 15, states)) for path in paths)
            transitions = enumerate(zip(predecessors, score_word(word)))
            paths = [
                (total + score, states + bytes([i]))
                for i, ((total, states), score) in transitions
            ]
        labels = list(max(paths)[1])
        letter_counts = np.bincount(labels, list(map(len, words)))
        dominant = letter_counts.argmax()
        lang_scores = sum(
            score_word(word) for word, label in zip(words, labels) if label == dominant
        )
        prob = 1 / np.exp(lang_scores - lang_scores[dominant]).sum()
        return list(totals)[dominant], approx(
            prob * letter_counts[dominant] / letter_counts.sum(), abs=1e-4
        )

    rows = queries.document_languages(spark, sample_dir).collect()
    actual = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    words_by_id = {doc.doc_id: split_words(doc.text) for doc in docs}
    assert actual == {
        doc_id: identify(words) if words else ("und", 0)
        for doc_id, words in words_by_id.items()
    }


def test_letter_count_ties_are_broken_by_language_name(spark):
    examples = corpora.table(
        spark, [("abc", "west"), ("где", "east")], "text string, lang string"
    )
    docs = corpora.documents(spark, enumerate(["abc где", "где abc"]))
    predictions = docs.select(
        fit_language_identifier(examples).identify("text")
    ).collect()
    assert [row[0][:2] for row in predictions] == [("east", 0.5)] * 2
