"""Character 5-gram model of words, stored as a cost table whose size is independent of the corpus.

The alphabet has 32 symbols: a word boundary, a to z, and five buckets for all other letters.
N-grams are packed into integers with five bits per symbol. Costs are negative log probabilities
in units of 1/8 nat.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    letter_table,
    list_array,
    map_texts,
    lengths_to_offsets,
    to_python_strings,
)

ORDER = 5
SYMBOL_BITS = 5
N_SYMBOLS = 1 << SYMBOL_BITS
BOUNDARY = 0
COST_UNITS_PER_NAT = 8

_HISTORY_MASK = N_SYMBOLS ** (ORDER - 1) - 1


def symbol_table() -> np.ndarray:
    """Build the code point to symbol lookup for lowercase text. Non-letters map to `BOUNDARY`."""
    symbols = (27 + np.arange(0x110000, dtype=np.int32) % 5).astype(
        np.uint8
    ) * letter_table()
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into code points and offsets, appending a newline to each text."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


def advance_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift the next symbol into each history. A word boundary resets the history."""
    return ((histories << SYMBOL_BITS | symbols) & _HISTORY_MASK) * (
        symbols != BOUNDARY
    )


def histories_at(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the history preceding each position in `symbols`, which must end with a boundary."""
    histories = np.zeros(len(positions), np.int32)
    for lag in range(ORDER - 1, 0, -1):
        histories = advance_histories(
            histories, symbols.take(positions - lag, mode="wrap")
        )
    return histories


def _extract_ngrams(table: np.ndarray, words: pa.Array) -> pa.ListArray:
    codes, offsets = code_points(to_python_strings(words))
    symbols = table.take(codes)
    ngrams = histories_at(symbols, np.arange(len(symbols))) << SYMBOL_BITS | symbols
    return list_array(offsets, ngrams)


def count_ngrams(docs: DataFrame) -> pa.Table:
    """Count the occurrences of each character n-gram within the words of `text`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    word_counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    ngrams = map_texts(
        "word", lambda: partial(_extract_ngrams, symbol_table()), "array<int>"
    )
    weighted_ngrams = word_counts.select(F.explode(ngrams).alias("gram"), "count")
    return weighted_ngrams.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()


def _quantize_costs(probs: np.ndarray) -> np.ndarray:
    return np.rint(-COST_UNITS_PER_NAT * np.log(probs)).clip(0, 255).astype(np.uint8)


def cost_table(ngram_counts: pa.Table) -> np.ndarray:
    """Compute each n-gram's last-symbol cost from `count_ngrams`, with Witten-Bell smoothing."""
    ngrams = ngram_counts["gram"].to_numpy()
    counts = ngram_counts["count"].to_numpy()
    probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
    for history_length in range(ORDER):
        histories, row_indices = np.unique(
            (ngrams >> SYMBOL_BITS) % N_SYMBOLS**history_length, return_inverse=True
        )
        count_matrix = np.bincount(
            row_indices << SYMBOL_BITS | ngrams % N_SYMBOLS,
            counts,
            len(histories) << SYMBOL_BITS,
        )
        count_matrix = count_matrix.reshape(-1, N_SYMBOLS)
        n_continuations = np.count_nonzero(count_matrix, axis=1, keepdims=True)
        smoothed = count_matrix + n_continuations * probs[histories % len(probs)]
        smoothed /= smoothed.sum(axis=1, keepdims=True)
        if history_length == ORDER - 1:
            probs = _quantize_costs(probs)
            smoothed = _quantize_costs(smoothed)
        # Unseen histories back off to the next lower-order distribution.
        probs = np.tile(probs, (N_SYMBOLS if history_length else 1, 1))
        probs[histories] = smoothed
    probs[BOUNDARY, BOUNDARY] = 0
    return probs.ravel()
