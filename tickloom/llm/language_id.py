"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using hashed character
n-grams. Viterbi decoding then finds the word labels that maximise the total score, minus a penalty
for each language switch. Training is a single aggregation, and inference is a map-only scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.batches import (
    Words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tickloom.llm.tables import text_or_empty
from tickloom.operators.joins import fetch_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of widely used scripts. All other letters are grouped into one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
_NGRAM_ORDERS = 4
_NGRAM_HASH_BITS = 17
_N_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# A language is a candidate for a script if at least this fraction of its words use the script.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the cross-language mean used to smooth each language's n-gram frequencies.
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"
_RESULT_TYPE = f"struct<lang: string, score: double, spans: {_SPANS_TYPE}>"


class _Alphabet:
    """Code point lookup tables shared by training and inference."""

    def __init__(self):
        self.is_letter = batches.letter_table()
        self.scripts = np.zeros(len(self.is_letter), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                self.scripts[first : last + 1] = script_id

    def words(self, texts: list[str]) -> Words:
        # U+0130 is the only letter that expands when lowercased, which would shift later offsets.
        lowered = [text.replace("İ", "i").lower() for text in texts]
        return batches.tokenize_letters(lowered, self.is_letter)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(keys)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes, indices


def _hash_ngrams(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of the selected words, padded with a space on each side.

    Returns the bucket ids, with one row per n-gram order, and the word offsets. Positions where
    the n-gram would run past the padded word get the sentinel `_N_NGRAM_BUCKETS`.
    """
    lengths = words.ends[word_indices] - words.starts[word_indices] + 2
    offsets = lengths_to_offsets(lengths)
    symbols = words.symbols[concat_ranges(words.starts[word_indices] - 1, lengths)]
    symbols[offsets[:-1]] = symbols[offsets[1:] - 1] = ord(" ")
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
    ngrams = np.empty((_NGRAM_ORDERS, len(symbols)), np.uint32)
    hashes = np.ones_like(symbols)
    for shift, row in enumerate(ngrams):
        hashes = ((hashes ^ hashes >> 15) + np.roll(symbols, -shift)) * np.uint32(
            0x9E3779B1
        )
        row[:] = np.where(
            remaining > shift, hashes >> (32 - _NGRAM_HASH_BITS), _N_NGRAM_BUCKETS
        )
    return ngrams, offsets


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label for each row of `scores`, with a `penalty` for each label switch.

    `offsets` delimits the sequences. They are sorted by descending length and decoded as a batch,
    so each time step operates on one contiguous slice of the array.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    n_active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    steps = lengths_to_offsets(n_active)
    rows = offsets[longest_first][
        concat_ranges(0 * n_active, n_active)
    ] + parent_indices(steps)
    totals = scores[rows]
    for prev_start, start, count in zip(
        steps.tolist(), steps[1:].tolist(), n_active[1:].tolist()
    ):
        prev_scores = totals[prev_start : prev_start + count]
        relative_scores = prev_scores - prev_scores.max(axis=1, keepdims=True)
        totals[start : start + count] += np.maximum(
            relative_scores, -penalty, out=relative_scores
        )
    forward = np.empty_like(totals.T, order="C")
    forward[:, rows] = totals.T

    # Backtrack, keeping each label until its score is more than the penalty below the best.
    is_break = forward < forward.max(axis=0) - penalty
    is_break[:, offsets[1:][lengths > 0] - 1] = True
    breaks = np.where(is_break, np.arange(len(scores), dtype=np.int32), -1)
    breaks = np.maximum.accumulate(breaks, axis=1)
    labels = np.empty(len(scores), np.int64)
    last = len(scores) - 1
    while last >= 0:
        label = forward[:, last].argmax()
        prev_break = breaks[label, last - 1] if last else -1
        labels[prev_break + 1 : last + 1], last = label, prev_break
    return labels


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: n-gram log probabilities and a script mask, with one column per language."""

    languages: list[str]
    log_chances: np.ndarray
    written_in: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 15.0) -> Column:
        """Return a struct of the text's dominant `lang`, a `score` from 0 to 1, and its `spans`.

        Spans are character ranges `[start, end)`. `lang` is the language whose spans contain the
        most letters, with ties broken alphabetically. `score` is its fraction of the letters times
        its probability over those spans. Null texts and texts without letters return `und` with
        score 0, as do all texts if the model has no languages.
        """
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                _RESULT_TYPE
            )
        chunk_bytes = (1 << 23) // max(4, len(self.languages))
        return batches.map_texts(
            text,
            lambda: partial(self._label, _Alphabet(), switch_penalty),
            _RESULT_TYPE,
            chunk_bytes,
        )

    def _word_scores(self, alphabet: _Alphabet, words: Words) -> np.ndarray:
        codes, unique_indices = _factorize(words.hashes())
        ngrams, offsets = _hash_ngrams(words, unique_indices)
        log_probs = sum(self.log_chances.take(row, axis=0) for row in ngrams)
        scores = np.add.reduceat(log_probs, offsets[:-1]) / np.float32(_NGRAM_ORDERS)
        candidates = self.written_in[
            alphabet.scripts[words.symbols[words.starts[unique_indices]]]
        ]
        scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
        return np.where(candidates, scores, np.float32(_EXCLUDED_SCORE)).take(
            codes, axis=0
        )

    def _label(self, alphabet: _Alphabet, penalty: float, chunk: pa.Array) -> pa.Array:
        texts = batches.to_python_strings(chunk)
        words = alphabet.words(texts)
        shape = (len(texts), len(self.languages))
        scores = self._word_scores(alphabet, words)
        text_ids = parent_indices(words.offsets)
        labels = viterbi_decode(scores, words.offsets, penalty)

        keys = text_ids * shape[1] + labels
        letter_counts = np.bincount(
            keys, words.ends - words.starts, np.prod(shape)
        ).reshape(shape)
        main_lang = letter_counts.argmax(axis=1)
        n_letters = letter_counts.sum(axis=1)
        is_main = labels == main_lang[text_ids]
        logits = np.array(
            [np.bincount(text_ids, row * is_main, len(texts)) for row in scores.T]
        )
        odds = np.exp(logits - logits.max(axis=0))
        main_prob = odds[main_lang, np.arange(len(texts))] / odds.sum(axis=0)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        span_offsets = np.append(batches.run_starts(keys), len(keys))
        first_words = span_offsets[:-1]
        last_words = span_offsets[1:] - 1
        text_starts = (
            1 + lengths_to_offsets([len(t) + 1 for t in texts])[text_ids[first_words]]
        )
        spans = batches.struct_array(
            start=words.starts[first_words] - text_starts,
            end=words.ends[last_words] - text_starts,
            lang=lang_names.take(labels[first_words]),
        )
        return batches.struct_array(
            lang=lang_names.take(np.where(n_letters > 0, main_lang, shape[1])),
            score=main_prob * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
            spans=batches.list_array(first_words.searchsorted(words.offsets), spans),
        )


def _count(
    languages: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and words per script, for each language.

    Yields the nonzero entries of the count matrix by flat index. Script rows follow n-gram rows.
    """
    alphabet, n_langs = _Alphabet(), len(languages)
    counts = np.zeros((_N_NGRAM_BUCKETS + 1 + _N_SCRIPTS) * n_langs, np.int64)
    for chunk in batches.pieces(rows, 1 << 20):
        words = alphabet.words(batches.to_python_strings(chunk["text"]))
        lang_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()[
            parent_indices(words.offsets)
        ]
        codes, unique_indices = _factorize(words.hashes().view(np.int64) + lang_ids)
        lang_ids = lang_ids[unique_indices].astype(np.int64)
        word_counts = np.bincount(codes)
        ngrams, offsets = _hash_ngrams(words, unique_indices)
        word_ids = parent_indices(offsets)
        for row in ngrams:
            np.add.at(counts, row * n_langs + lang_ids[word_ids], word_counts[word_ids])
        script_ids = alphabet.scripts[
            words.symbols[words.starts[unique_indices]]
        ].astype(np.int64)
        np.add.at(
            counts,
            (_N_NGRAM_BUCKETS + 1 + script_ids) * n_langs + lang_ids,
            word_counts,
        )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the full `text` of every row with a non-null `lang`.

    Rows are not deduplicated, null texts contribute nothing, and languages without any letters are
    dropped. Raises if there are more than `MAX_LANGUAGES` languages. Other columns are ignored.
    """
    examples = docs.select(F.col("lang").cast("string"), text_or_empty()).where(
        "lang IS NOT NULL"
    )
    distinct_langs = fetch_small(
        examples.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(distinct_langs["lang"].to_pylist())
    partial_counts = examples.mapInArrow(
        partial(_count, languages), "cell long, count long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((_N_NGRAM_BUCKETS + 1 + _N_SCRIPTS, len(languages)))
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()

    seen_langs = np.flatnonzero(counts.any(axis=0))
    ngram_counts = counts[:_N_NGRAM_BUCKETS, seen_langs]
    script_counts = counts[_N_NGRAM_BUCKETS + 1 :, seen_langs]
    freqs = ngram_counts / ngram_counts.sum(axis=0)
    smoothed = freqs + _SMOOTHING * freqs.sum(axis=1, keepdims=True) / max(
        len(seen_langs), 1
    )
    # N-grams unseen in every language and the sentinel row stay zero, so they don't affect scores.
    log_probs = np.zeros((_N_NGRAM_BUCKETS + 1, len(seen_langs)), np.float32)
    np.log(smoothed, out=log_probs[:-1], where=smoothed > 0)
    script_mask = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    script_mask[~script_mask.any(axis=1)] = True
    return LanguageIdentifier(
        [languages[i] for i in seen_langs], log_probs, script_mask
    )
