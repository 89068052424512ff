"""Build a training corpus vocabulary and map its words to language model outputs.

The full word counts stay in a table. Each word seen at least twice gets a dedicated output, or
*leaf*, up to the number that tasks can hold in memory. The remaining words are bucketed into shared
leaves by their two-byte prefix. A shared leaf's probability is split by exact word counts, which
are looked up with a join. This keeps the vocabulary unbounded and prevents frequent words from
becoming hot keys. Counts are keyed by the word itself, never by a hash.

Leaves are sorted by the `habitat` column, which identifies the most frequent word (top word) of the
texts in which a word usually occurs. This groups words by language without labels, so that
adjacent leaves form classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    pieces,
    run_starts,
    run_sums,
    spaced_words,
)
from tickloom.llm.tables import most_frequent, checkpoint_to_parquet
from tickloom.llm.word_index import WordIndex

_ENCODED_SCHEMA = "leaves binary, log_counts double, rare array<binary>"
_WORD_PREFIX_SQL = "int(conv(hex(rpad(word, 2)), 16, 10))"
_SORT_BATCH_SIZE = 1 << 14


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the tokens and per-text offsets, using an empty token as the end-of-text marker."""
    word_arrays, n_words = [pa.array([b""])], []
    for words in map(spaced_words, pieces([texts])):
        word_arrays.append(words.spelled())
        n_words.append(np.diff(words.offsets))
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    offsets = lengths_to_offsets(np.concatenate(n_words))
    token_ids = np.insert(encoded.indices.to_numpy()[1:], offsets[1:], 0)
    offsets += np.arange(len(offsets))
    return pa.DictionaryArray.from_arrays(token_ids, encoded.dictionary), offsets


def _prefixes(words: pa.Array, n_bytes: int) -> np.ndarray:
    """Return the first `n_bytes` of each word, zero-padded, as a big-endian integer."""
    data, offsets = flat_bytes(words)
    positions = offsets[:-1, None] + np.arange(n_bytes)
    prefix_bytes = np.append(data, np.uint8(0))[
        np.where(positions < offsets[1:, None], positions, -1)
    ]
    return prefix_bytes @ 256 ** np.arange(n_bytes)[::-1]


def _top_word_prefixes(tokens: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """Return the top word's prefix for each text at `offsets`, taking the largest on ties."""
    token_ids = tokens.indices.to_numpy()[offsets[0] : offsets[-1]]
    pairs, counts = np.unique(
        parent_indices(offsets) << 32 | token_ids, return_counts=True
    )
    text_ids = pairs >> 32
    prefixes = np.zeros(len(offsets) - 1, np.int64)
    max_counts = np.maximum.reduceat(
        counts, text_ids.searchsorted(np.arange(len(prefixes)))
    )
    top_indices = np.flatnonzero(counts == max_counts[text_ids])
    top_words = tokens.dictionary.take(pairs[top_indices] & 0xFFFFFFFF)
    np.maximum.at(prefixes, text_ids[top_indices], _prefixes(top_words, 7))
    return prefixes


def _count_by_top_word(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(rows, 1 << 24):
        tokens, offsets = _tokenize(batch["text"])
        chunks = pairwise([*run_starts(offsets[:-1] // _SORT_BATCH_SIZE), len(batch)])
        chunk_prefixes = [
            _top_word_prefixes(tokens, offsets[start : end + 1])
            for start, end in chunks
        ]
        prefixes, prefix_ids = np.unique(
            np.concatenate(chunk_prefixes), return_inverse=True
        )
        pairs = np.repeat(prefix_ids << 32, np.diff(offsets))
        pairs |= tokens.indices.to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        columns = [
            tokens.dictionary.take(pairs & 0xFFFFFFFF),
            prefixes[pairs >> 32],
            counts,
        ]
        yield pa.record_batch(columns, ["word", "habitat", "count"])


@dataclass(frozen=True)
class Leaves:
    """Model outputs: the shared leaves, followed by one dedicated leaf for each of `words`.

    `initials` holds the starting prefix of each shared leaf. A leaf's mass is the sum of its words'
    add-one smoothed counts. In a shared leaf, all unseen words together count as one extra word.
    """

    initials: np.ndarray
    words: pa.Array
    masses: np.ndarray


def _encode(leaves: Leaves, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = WordIndex(leaves.words)
    n_shared = len(leaves.initials)
    log_counts = np.append(np.log10(leaves.masses[n_shared:]), 0.0)
    for batch in pieces(rows, 1 << 22):
        tokens, offsets = _tokenize(batch["text"])
        word_ids = index.find(tokens)
        leaf_ids = (word_ids + n_shared).astype(np.int32)
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = tokens.take(rare_indices).dictionary_decode()
        leaf_ids[rare_indices] = leaves.initials[1:].searchsorted(
            _prefixes(rare_words, 2), "right"
        )
        yield (
            batch.drop_columns("text")
            .append_column(
                "leaves", binary_array(leaf_ids, offsets * leaf_ids.itemsize)
            )
            .append_column(
                "log_counts", pa.array(run_sums(log_counts[word_ids], offsets))
            )
            .append_column(
                "rare", list_array(rare_indices.searchsorted(offsets), rare_words)
            )
        )


@dataclass(frozen=True)
class Vocabulary:
    """Per-word training `counts`, total and distinct token counts, and the model's `leaves`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    leaves: Leaves

    @classmethod
    def of(cls, texts_df: DataFrame, max_words: int) -> Vocabulary:
        """Count the tokens in all non-null `text`, collecting at most `max_words` to the driver."""
        schema = "word binary, habitat long, count long"
        partial_counts_df = (
            texts_df.select("text")
            .mapInArrow(_count_by_top_word, schema)
            .repartition("word")
        )
        pair_counts_df = partial_counts_df.groupBy("word", "habitat").agg(
            F.sum("count").alias("n")
        )
        # Pack the count above a 16-bit hash of `habitat`, so a single max() finds the mode.
        habitat_mode = F.expr(
            "max(shiftleft(n, 16) | xxhash64(habitat) & 65535) & 65535 AS habitat"
        )
        counts_df = checkpoint_to_parquet(
            pair_counts_df.groupBy("word").agg(F.sum("n").alias("count"), habitat_mode)
        )

        frequent_words = most_frequent(
            counts_df.filter("count > 1"), max_words
        ).toArrow()
        frequent_words = frequent_words.sort_by(
            [("habitat", "ascending"), ("word", "ascending")]
        )
        words = frequent_words["word"].combine_chunks()
        word_masses = frequent_words["count"].to_numpy() + 1.0
        totals_df = counts_df.groupBy(F.expr(_WORD_PREFIX_SQL)).agg(
            F.sum("count"), F.count("*")
        )
        prefixes, n_tokens, n_words = np.array(
            sorted(totals_df.collect()) or [(0, 0, 0)]
        ).T
        dedicated_masses = np.bincount(
            prefixes.searchsorted(_prefixes(words, 2)), word_masses, len(prefixes)
        )
        leaves = Leaves(
            prefixes,
            words,
            np.append(1.0 + n_tokens + n_words - dedicated_masses, word_masses),
        )
        return cls(
            counts_df.drop("habitat"), int(n_tokens.sum()), int(n_words.sum()), leaves
        )

    def encode(self, texts_df: DataFrame) -> DataFrame:
        """Replace the non-null `text` column with `leaves`, the leaf ids of its tokens.

        Leaf ids are 32-bit integers packed into one binary value, which Spark transfers and stores
        as a unit. `rare` lists the tokens that map to shared leaves, and `log_counts` sums the
        log10 of the other tokens' add-one smoothed counts.
        """
        schema = f"{texts_df.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}"
        return texts_df.mapInArrow(partial(_encode, self.leaves), schema)
