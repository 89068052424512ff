"""Count tokens for a SentencePiece BPE model without producing token ids.

A text's token count is its number of initial symbols minus the merges made by `merge_pairs`. No
merge can span two characters that are never adjacent in a vocabulary piece, so texts are split at
those points into short parts, and each task merges each distinct part once. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickloom.llm.batches import binary_array, flat_bytes, map_texts, run_sums
from tickloom.llm.merging import merge_pairs

# The marker that SentencePiece substitutes for a space.
_SPACE_MARK = "▁"

_MAX_CACHED_PARTS = 1 << 19
_PIECE_BYTES = 1 << 22


@dataclass(frozen=True)
class PieceVocabulary:
    """The merge rank of each piece, and a lookup table of byte pairs adjacent in any piece."""

    ranks: dict[str, int]
    joinable: np.ndarray

    @classmethod
    def load(cls, model_file: str | PathLike) -> PieceVocabulary:
        """Load a BPE model, which must have byte fallback and normalize nothing but spaces."""
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        probe = " A  ﬁ\tＡ "
        if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{model_file} normalises text, which is not supported")
        if sum(map(model.is_byte, ids)) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        pieces = [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids]
        _, ranks = np.unique(
            [-model.get_score(i) for i in normal_ids], return_inverse=True
        )

        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = (
            True  # UTF-8 continuation bytes: never split inside a character.
        )
        for piece in map(str.encode, pieces):
            joinable[list(piece[:-1]), list(piece[1:])] = True
        return cls(dict(zip(pieces, ranks.tolist())), joinable)

    def count_part(self, part: bytes) -> int:
        """Count tokens as symbols minus merges. Out-of-vocabulary characters count once per byte."""
        word = part.decode(errors="replace")
        n_merges, ends = merge_pairs(word, self.ranks)
        extra_bytes = sum(
            len(symbol.encode()) - 1
            for start, symbol in enumerate("" if word.isascii() else word)
            if ends[start] == start + 1 and symbol not in self.ranks
        )
        return len(word) + extra_bytes - n_merges


class _TokenCounter:
    """Per-task token counter."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.separable = ~vocabulary.joinable.ravel()
        self.count_part = lru_cache(_MAX_CACHED_PARTS)(vocabulary.count_part)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(
            pc.replace_substring(texts, _SPACE_MARK, " "), before=b" "
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = binary_array(data, boundaries).dictionary_encode()
        counts = np.fromiter(
            map(self.count_part, parts.dictionary.to_pylist()), np.int64
        )
        totals = run_sums(
            counts[parts.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )
        # The model prepends a space only to non-empty texts.
        return pa.array(np.where(np.diff(offsets) > 1, totals, 0).astype(np.int64))


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` excluding BOS and EOS tokens.

    Each row is counted independently, regardless of other columns or duplicate rows. Null and empty
    texts have zero tokens, and strings such as `<s>` are treated as plain text. Pairs of equal rank
    merge left to right. Any existing `n_tokens` is replaced, and empty input produces empty output.
    """
    n_tokens = map_texts(
        "text", lambda: _TokenCounter(vocabulary), "long", _PIECE_BYTES
    )
    return docs.withColumn("n_tokens", n_tokens)
