"""Word-level suffixes truncated to a fixed depth, and suffix trees for counting them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import batches

# Delimiters that end a piece of text (phrases never cross these), and those that only end a word.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD_ENDS = b" \t"

_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(_PIECE_ENDS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_PIECE_ENDS + _WORD_ENDS))


class Suffixes(NamedTuple):
    """Dictionary-encoded word suffixes.

    `paths` has one column per suffix: an index into `langs`, followed by indices into `words`.
    Suffixes are padded with the empty word past the end of their piece.
    """

    langs: pa.Array
    words: pa.Array
    paths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> Suffixes:
        """Build one suffix per word from a batch of `lang` and `text`, lowercasing ASCII only."""
        data, offsets = batches.flat_bytes(batch["text"], before=b"\n")
        in_word = _IS_WORD_BYTE[data]
        starts, ends = batches.true_runs(in_word)
        word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
        lengths = np.append(ends - starts, 0)
        n_words = len(starts)
        words = batches.binary_array(
            word_bytes, batches.lengths_to_offsets(lengths)
        ).dictionary_encode()
        langs = batch["lang"].dictionary_encode()

        # The leading delimiter has no preceding word, so it maps to index -1 and makes the appended
        # empty word its own successor.
        next_word = np.arange(1, n_words + 2)
        next_word[
            starts.searchsorted(np.flatnonzero(_IS_PIECE_DELIMITER[data])) - 1
        ] = n_words
        paths = [
            np.repeat(langs.indices.to_numpy(), np.diff(starts.searchsorted(offsets)))
        ]
        positions = np.arange(n_words)
        for _ in range(depth):
            paths.append(words.indices.to_numpy()[positions])
            positions = next_word[positions]
        return cls(langs.dictionary, words.dictionary, np.array(paths))

    def take(self, indices: np.ndarray) -> Suffixes:
        return self._replace(paths=self.paths.take(indices, axis=1))

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of each suffix's language and first word, then first two words, etc."""
        lang_hashes = batches.hash_values(self.langs)
        word_hashes = batches.hash_values(self.words)
        hashes = lang_hashes[self.paths[0]]
        for word_ids in self.paths[1:]:
            hashes = batches.scramble(hashes + word_hashes[word_ids])
            yield hashes

    def phrases(self, n_words: int) -> pa.Array:
        """Return the first `n_words` words of each suffix, joined by spaces."""
        words = [self.words.take(word_ids) for word_ids in self.paths[1 : n_words + 1]]
        return pc.binary_join_element_wise(
            *words or [pa.repeat(b"", self.paths.shape[1])], b" "
        )


class TreeLevel(NamedTuple):
    """The nodes `n_words` below the language level, each with an example suffix and total count."""

    n_words: int
    examples: np.ndarray
    totals: np.ndarray


def build_tree_levels(
    paths: np.ndarray, counts: np.ndarray | None = None
) -> Iterator[TreeLevel]:
    """Build the tree of `paths` top-down, then yield its levels bottom-up with summed counts."""
    nodes = np.zeros(paths.shape[1], np.int64)
    parents = []
    for symbols in paths:
        nodes, edges = pd.factorize(nodes << 31 | symbols)
        parents.append(edges >> 31)

    child_examples = np.arange(paths.shape[1])
    totals = counts
    for n_words in reversed(range(len(paths))):
        examples = np.empty(len(parents[n_words]), np.int64)
        examples[nodes] = child_examples
        totals = np.bincount(nodes, totals).astype(np.int64)
        yield TreeLevel(n_words, examples, totals)
        nodes, child_examples = parents[n_words], examples
