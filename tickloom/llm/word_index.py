"""Vectorised exact-match lookup in a large, static word list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import hash_values


class WordIndex:
    """A sorted hash index of words that resolves collisions by comparing bytes."""

    def __init__(self, words: pa.Array):
        hashes = hash_values(words)
        self.words = words
        self.order = hashes.argsort(kind="stable").astype(np.int32)
        self.hashes = hashes[self.order]
        collisions = self.order[1:][self.hashes[1:] == self.hashes[:-1]][::-1]
        self.behind_others = dict(
            zip(words.take(collisions).to_pylist(), collisions.tolist())
        )

    def find(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return the index of each word's first occurrence in the list, or -1 if not found."""
        distinct = words.dictionary
        hashes = hash_values(words.dictionary)
        sort_order = hashes.argsort()
        slots = self.hashes.searchsorted(hashes[sort_order])
        candidates = np.flatnonzero(slots < len(self.hashes))
        candidates = candidates[
            self.hashes[slots[candidates]] == hashes[sort_order[candidates]]
        ]
        query_ids = sort_order[candidates]
        match_ids = self.order[slots[candidates]]

        word_ids = np.full(len(distinct), -1)
        word_ids[query_ids] = match_ids
        is_collision = pc.not_equal(
            self.words.take(match_ids), distinct.take(query_ids)
        )
        for query_id in query_ids[is_collision.to_numpy(zero_copy_only=False)]:
            word_ids[query_id] = self.behind_others.get(distinct[query_id].as_py(), -1)
        return word_ids[words.indices.to_numpy()]
