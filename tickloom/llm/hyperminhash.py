"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

The high bits of a shingle's hash select a bucket. A 16-bit register encodes the bucket's minimum
remainder like a float: the number of leading zeros, then the ten bits after the leading one.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.batches import (
    Words,
    parent_indices,
    run_starts,
    scramble,
    spaced_words,
    span_hashes,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

# Number of remainder bits used; small enough for a double to represent the value exactly.
_REMAINDER_BITS = 52


def _shingle_bounds(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index of each word, and the start and end word indices of each shingle.

    A non-empty text with fewer than `shingle_size` words forms a single shingle.
    """
    text_idx = parent_indices(words.offsets)
    starts = np.arange(len(text_idx))
    text_ends = words.offsets[text_idx + 1]
    starts = starts[
        (starts + shingle_size <= text_ends) | (starts == words.offsets[text_idx])
    ]
    return text_idx, starts, np.minimum(starts + shingle_size, text_ends[starts])


def exact_shingle_sets(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free IDs, and the per-text offsets."""
    text_idx, starts, ends = _shingle_bounds(words, shingle_size)
    word_ids = words.spelled().dictionary_encode().indices.to_numpy() + np.int64(1)
    shingle_ids = word_ids[starts]
    for step in range(1, shingle_size):
        next_word_ids = np.where(
            starts + step < ends, word_ids.take(starts + step, mode="clip"), 0
        )
        shingle_ids, _ = pd.factorize(shingle_ids << 32 | next_word_ids)
    keys = np.sort(text_idx[starts] << 32 | shingle_ids)
    keys = keys[run_starts(keys)]
    return keys & 0xFFFFFFFF, keys.searchsorted(np.arange(len(words.offsets)) << 32)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = spaced_words(texts)
    text_idx, starts, ends = _shingle_bounds(words, shingle_size)
    hashes = span_hashes(words.hashes(), starts, ends)
    offsets = starts.searchsorted(words.offsets)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_idx = run_starts(text_idx[starts], hashes)
    return hashes[distinct_idx], distinct_idx.searchsorted(offsets)


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per sorted set of hashes. Empty buckets have a register of 0."""
    row = parent_indices(offsets)
    bucket = hashes >> np.uint64(64 - BUCKET_BITS)
    min_idx = run_starts(row, bucket)
    remainder = (
        hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _REMAINDER_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(remainder, 1))
    leading_zeros = _REMAINDER_BITS - bit_length
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers[row[min_idx], bucket[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


class Banding:
    """Splits registers into the widest LSH bands that miss at most `max_miss_rate` of similar pairs."""

    def __init__(self, threshold: float, max_miss_rate: float):
        self.width = max(
            (
                w
                for w in range(1, 33)
                if (1 - threshold**w) ** (BUCKETS // w) <= max_miss_rate
            ),
            default=1,
        )
        # Densification: fill each empty bucket from the first non-empty one in its own probe order,
        # so that short texts do not collide on empty buckets (Shrivastava, 2017).
        probe_priority = scramble(
            np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)
        ).reshape(BUCKETS, -1)
        np.fill_diagonal(probe_priority, 0)
        self.lenders = probe_priority.argsort(axis=0).astype(np.uint8)
        self.places = self.lenders.argsort(axis=0).astype(np.uint8)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit band keys for each row of registers."""
        min_ranks = [
            self.places[row > 0].min(axis=0, initial=BUCKETS - 1) for row in registers
        ]
        source_buckets = np.take_along_axis(self.lenders, np.array(min_ranks), axis=0)
        densified = (
            np.take_along_axis(registers, source_buckets, axis=1)
            | source_buckets.astype(np.uint64) << 16
        )
        hashes = scramble(densified | np.arange(BUCKETS, dtype=np.uint64) << 32)
        bands = hashes[:, : BUCKETS - BUCKETS % self.width].reshape(
            len(hashes), -1, self.width
        )
        return bands.sum(axis=2).view(np.int64)


class Sketches:
    """HyperMinHash registers for a collection of sets with known cardinalities."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self.registers = registers
        self.filled = np.packbits(registers > 0, axis=1).view(np.uint64)
        # Per-set probability of each leading-zero count in a register.
        bounds = 2.0 ** -np.arange(BUCKET_BITS, BUCKET_BITS + 32)
        self.zero_chances = np.diff(
            np.exp(np.outer(cardinalities, np.log1p(-bounds))), axis=1
        )

    def estimate(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates and the number of buckets used for each."""
        n_occupied = np.bitwise_count(self.filled[candidates] | self.filled[query]).sum(
            axis=1, dtype=int
        )
        mismatches = np.packbits(
            self.registers[candidates] != self.registers[query], axis=1
        )
        n_matches = n_occupied - np.bitwise_count(mismatches.view(np.uint64)).sum(
            axis=1, dtype=int
        )
        same_zeros_prob = self.zero_chances[candidates] @ self.zero_chances[query]
        return (
            n_matches - same_zeros_prob * BUCKETS / 2**MANTISSA_BITS
        ) / n_occupied, n_occupied

    def may_reach(
        self, threshold: float, n_stddevs: float, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of estimates at most `n_stddevs` standard deviations below `threshold`."""
        estimates, n_occupied = self.estimate(query, candidates)
        margin = (
            n_stddevs * math.sqrt(threshold * (1 - threshold)) / np.sqrt(n_occupied)
        )
        return estimates >= threshold - margin - 1 / n_occupied
