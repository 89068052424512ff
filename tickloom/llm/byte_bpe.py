"""Byte-level BPE: encode with a fold of Spark higher-order functions, decode by concatenation.

The fold is expensive, so it runs over distinct words. The first pass counts words, then a bounded
number of frequent words are encoded once and broadcast. The second pass looks up their token ids
and encodes rare words inline. Only distinct words are shuffled.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.batches import (
    Words,
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.merging import merge_pairs
from tickloom.llm.tables import (
    let,
    limit_arrow_batches,
    most_frequent,
    stored_briefly,
    text_or_empty,
    with_literal,
)
from tickloom.llm.word_index import WordIndex
from tickloom.llm.word_splitting import character_kinds, split_words

# The fold is quadratic in word length, so longer words use a heap-based merge instead.
MAX_FOLDED_WORD_BYTES = 256

_POSITION_BITS = MAX_FOLDED_WORD_BYTES.bit_length()
_SLOT_SHIFT = 7
_WORDS_PER_FOLD_TASK = 50_000
_COUNTED_BYTES = 1 << 21
_RUNS_TYPE = "array<struct<rare_word: binary, known_ids: array<int>>>"


@dataclass(frozen=True)
class ByteVocabulary:
    """Mapping from token bytes to rank. A token's rank is also its id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, rank_file: str | PathLike) -> ByteVocabulary:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{rank_file} does not have a token for every byte")
        return cls(ranks)

    def pieces(self) -> list[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]

    @cached_property
    def _slot_mask(self) -> int:
        """Mask covering all id bits, so a bucket and a left id uniquely determine the right id."""
        return (1 << max(self.ranks.values()).bit_length()) - 1

    def pair_ranks(self) -> pa.MapArray:
        """Build the rank lookup literal: `[bucket][left]` is the merge rank of `(left, right)`.

        Spark map lookups are linear scans, so the pairs are hash-bucketed into many small maps.
        """
        candidate_pairs = (
            (
                self.ranks.get(token[:split_pos], -1),
                self.ranks.get(token[split_pos:], -1),
                rank,
            )
            for token, rank in self.ranks.items()
            for split_pos in range(1, len(token))
        )
        pairs = np.fromiter(
            (pair for pair in candidate_pairs if min(pair) >= 0), (np.int32, 3)
        )
        buckets = (pairs[:, 0] << _SLOT_SHIFT ^ pairs[:, 1]) & self._slot_mask
        order = buckets.argsort(kind="stable")
        offsets = (
            buckets[order].searchsorted(np.arange(self._slot_mask + 2)).astype(np.int32)
        )
        return pa.MapArray.from_arrays(offsets, pairs[order, 0], pairs[order, 2])

    def fold_merges(self, word: Column, pair_ranks: Column) -> Column:
        """Encode a non-empty binary `word` as token ids, merging pairs by rank, leftmost first.

        The accumulator holds the ids, between two null sentinels, and the rank of each adjacent
        pair, so a merge looks up only the two pairs that it creates.
        """

        def lookup_rank(left: Column, right: Column) -> Column:
            bucket = (
                F.shiftleft(left, _SLOT_SHIFT)
                .bitwiseXOR(right)
                .bitwiseAND(self._slot_mask)
            )
            return pair_ranks[bucket][left]

        def splice(
            values: Column,
            prefix_length: Column,
            suffix_start: Column,
            *replacements: Column,
        ) -> Column:
            suffix = F.slice(values, suffix_start, MAX_FOLDED_WORD_BYTES)
            return F.concat(
                F.slice(values, 1, prefix_length), F.array(*replacements), suffix
            )

        def init_state(ids: Column) -> Column:
            ranks = F.transform(
                F.slice(ids, 2, F.size(ids)), lambda id_, i: lookup_rank(ids[i], id_)
            )
            return F.struct(ids.alias("ids"), ranks.alias("ranks"))

        def merge_pair(ids: Column, ranks: Column, best_pair: Column) -> Column:
            merged_id = F.shiftright(best_pair, _POSITION_BITS)
            pos = best_pair.bitwiseAND((1 << _POSITION_BITS) - 1)
            new_ranks = lookup_rank(ids[pos - 1], merged_id), lookup_rank(
                merged_id, ids[pos + 2]
            )
            return F.struct(
                splice(ids, pos, pos + 3, merged_id).alias("ids"),
                splice(ranks, pos - 1, pos + 3, *new_ranks).alias("ranks"),
            )

        def apply_next_merge(state: Column, _: Column) -> Column:
            def merge_if_found(best_pair: Column) -> Column:
                return F.when(best_pair.isNull(), state).otherwise(
                    merge_pair(state.ids, state.ranks, best_pair)
                )

            sort_keys = F.transform(
                state.ranks, lambda r, i: F.shiftleft(r, _POSITION_BITS).bitwiseOR(i)
            )
            return let(F.array_min(sort_keys), merge_if_found)

        byte_ids = F.expr(
            f"array({', '.join(str(self.ranks[bytes([b])]) for b in range(256))})"
        )
        ids = F.transform(
            F.split(F.decode(word, "ISO-8859-1"), ""), lambda c: byte_ids[F.ascii(c)]
        )
        sentinel = F.array(F.lit(None).cast("int"))
        return F.aggregate(
            F.array_repeat(F.lit(0), F.length(word) - 1),
            let(F.concat(sentinel, ids, sentinel), init_state),
            apply_next_merge,
            lambda state: F.slice(state.ids, 2, F.size(state.ids) - 2),
        )


@dataclass(frozen=True)
class _PreTokenizer:
    """Splits texts into words that are short enough for `fold_merges`."""

    ranks: dict[bytes, int]
    kinds: np.ndarray

    def __call__(self, texts: pa.Array) -> Words:
        data, starts, ends, offsets = words = split_words(texts, self.kinds)
        oversized = np.flatnonzero(ends - starts > MAX_FOLDED_WORD_BYTES)
        if not len(oversized):
            return words
        word_bounds = np.append(starts, len(data))
        token_starts = [
            starts[i] + self._token_starts(data[starts[i] : ends[i]].tobytes())
            for i in oversized
        ]
        all_bounds = np.union1d(word_bounds, np.concatenate(token_starts))
        return Words(
            data,
            all_bounds[:-1],
            all_bounds[1:],
            np.searchsorted(all_bounds, word_bounds[offsets]),
        )

    def _token_starts(self, word: bytes) -> np.ndarray:
        return np.flatnonzero(
            [1] if word in self.ranks else merge_pairs(word, self.ranks)[1]
        )

    def count_words(self, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, _COUNTED_BYTES):
            word_chunks = map(self, batches.pieces([batch["text"]]))
            words = pa.chunked_array(
                binary_array(w.symbols, np.append(0, w.ends)) for w in word_chunks
            )
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _packed_types(vocabulary: ByteVocabulary) -> dict[str, type]:
    """Return the dtypes used to serialize word lengths, word bytes, token counts and token ids."""
    id_type = np.min_scalar_type(max(vocabulary.ranks.values())).type
    return {"n_bytes": np.uint16, "bytes": np.uint8, "n_ids": np.uint16, "ids": id_type}


def _pack(
    types: dict[str, type], rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        data, offsets = batches.flat_bytes(batch["word"])
        columns = (
            np.diff(offsets),
            data,
            batch["ids"].value_lengths(),
            batch["ids"].flatten(),
        )
        arrays = map(np.asarray, columns, types.values())
        yield pa.record_batch(
            [[zlib.compress(array, 1)] for array in arrays], list(types)
        )


def _broadcast_encodings(
    vocabulary: ByteVocabulary, encoded_words: DataFrame
) -> Broadcast:
    """Broadcast the vocabulary tokens, followed by `encoded_words`.

    Tokens come first because a word that is already a token bypasses merging.
    """
    types = _packed_types(vocabulary)
    tokens = {
        "word": list(vocabulary.ranks),
        "ids": [[id_] for id_ in vocabulary.ranks.values()],
    }
    chunks = next(_pack(types, [pa.record_batch(tokens)])).to_pylist()
    serialized = encoded_words.mapInArrow(
        partial(_pack, types), ", ".join(f"{name} binary" for name in types)
    )
    chunks += [row.asDict() for row in serialized.collect()]
    return encoded_words.sparkSession.sparkContext.broadcast(chunks)


class _KnownWordEncoder:
    """Converts a task's texts to segments: an optional rare word, then the ids of known words."""

    def __init__(
        self, split: _PreTokenizer, types: dict[str, type], encodings: Broadcast
    ):
        n_bytes, data, self.lengths, self.ids = (
            np.frombuffer(
                b"".join(zlib.decompress(chunk[name]) for chunk in encodings.value),
                dtype,
            )
            for name, dtype in types.items()
        )
        self.split = split
        self.index = WordIndex(binary_array(data, lengths_to_offsets(n_bytes)))
        self.first_ids = lengths_to_offsets(self.lengths).astype(np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self.split(texts)
        entries = self.index.find(words.spelled().dictionary_encode())
        is_rare = entries < 0
        n_ids = np.where(is_rare, 0, self.lengths[entries]).astype(np.int64)
        ids = self.ids[concat_ranges(self.first_ids[entries], n_ids)].astype(np.int32)

        segment_offsets = np.union1d(np.flatnonzero(is_rare), words.offsets)
        segment_starts = segment_offsets[:-1]
        n_bytes = np.where(
            is_rare[segment_starts],
            words.ends[segment_starts] - words.starts[segment_starts],
            0,
        )
        rare_bytes = words.symbols[concat_ranges(words.starts[segment_starts], n_bytes)]
        segments = batches.struct_array(
            rare_word=binary_array(rare_bytes, lengths_to_offsets(n_bytes)),
            known_ids=list_array(lengths_to_offsets(n_ids)[segment_offsets], ids),
        )
        return list_array(np.searchsorted(segment_offsets, words.offsets), segments)


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, max_broadcast_words: int = 2_000_000
) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without special tokens.

    At most `max_broadcast_words` encoded words are collected and broadcast; this limit does not
    affect the output. Every row is encoded, including duplicates, regardless of its other columns.
    Null or empty text yields no ids, and pairs of equal rank merge left to right. Invalid UTF-8 is
    encoded as U+FFFD. An existing `ids` column is replaced, and empty input yields empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    pre_tokenizer = _PreTokenizer(vocabulary.ranks, character_kinds())
    pair_ranks = vocabulary.pair_ranks()
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        pre_tokenizer.count_words, "word binary, count long"
    )
    with stored_briefly(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ) as counts:
        frequent_words = most_frequent(counts, max_broadcast_words).select("word")
        repartitioned = frequent_words.repartition(
            1 + frequent_words.count() // _WORDS_PER_FOLD_TASK
        )
        encode_word = partial(vocabulary.fold_merges, F.col("word"))
        encoded_words = with_literal(
            repartitioned, "ids", pair_ranks, lambda ranks: let(ranks, encode_word)
        )
        encodings = _broadcast_encodings(vocabulary, encoded_words)

    def encode_segments(ranks: Column) -> Column:
        def encode_segment(segment: Column) -> Column:
            combined_ids = F.concat(
                vocabulary.fold_merges(segment.rare_word, ranks), segment.known_ids
            )
            return F.when(F.length(segment.rare_word) > 0, combined_ids).otherwise(
                segment.known_ids
            )

        return F.transform("ids", encode_segment)

    encoder_factory = partial(
        _KnownWordEncoder, pre_tokenizer, _packed_types(vocabulary), encodings
    )
    segmented_docs = docs.withColumn(
        "ids", batches.map_texts("text", encoder_factory, _RUNS_TYPE)
    )
    return with_literal(
        segmented_docs,
        "ids",
        pair_ranks,
        lambda ranks: F.flatten(let(ranks, encode_segments)),
    )


def concat_pieces(
    rows: DataFrame, bytes_by_id: Sequence[bytes], into: str
) -> DataFrame:
    """Add a binary column `into` that concatenates the `bytes_by_id` entries for each row's `ids`.

    The result is null if `ids` is null. An out-of-range id raises an error.
    """

    def concat_bytes(lookup_table: Column) -> Column:
        parts = F.transform("ids", lambda id_: lookup_table[id_])
        return F.array_join(parts, "").cast("binary")

    # `array_join` only accepts strings, but it does not validate or modify their bytes.
    return with_literal(
        rows, into, pa.array(bytes_by_id).view(pa.string()), concat_bytes
    )


def decode(
    rows: DataFrame, vocabulary: ByteVocabulary, into: str = "decoded"
) -> DataFrame:
    """Add a column `into` with each row's `ids` decoded to bytes."""
    return concat_pieces(rows, vocabulary.pieces(), into)


def pack_ids(
    rows: DataFrame, vocabulary: ByteVocabulary, into: str = "packed"
) -> DataFrame:
    """Add a column `into` with `ids` serialized as little-endian uint32, as trainers expect."""
    bytes_by_id = [
        id_.to_bytes(4, "little") for id_ in range(max(vocabulary.ranks.values()) + 1)
    ]
    return concat_pieces(rows, bytes_by_id, into)
