"""A hashed maximum-entropy language model on NumPy batches (Goodman, 2001; Mikolov et al., 2011).

The model uses a hierarchical softmax over the vocabulary (Morin and Bengio, 2005). Its outputs are
the ordered *leaves* of a binary tree. Each class is a contiguous range of leaves, split into two
subclasses of roughly equal mass. A leaf's probability is the product of the decision probabilities
on its path, so a token costs about one decision per bit of information, at any vocabulary size.

A decision's logit is the log ratio of the two masses plus one hashed weight for each n-gram or
skip-gram feature of the history. With all weights at zero, this reduces to the unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import run_starts, scramble

_BEGIN = np.uint64(1 << 63)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
# The weights of four consecutive decisions share a cache line, which stays cached for a chunk.
_LINE_LEVELS = 4
_CHUNK_TOKENS = 4096
_HASHED_AT_ONCE = 8192
_ALIGNMENT = 128


def aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate cache-aligned float32 zeros, so no block of weights spans two cache lines."""
    n_bytes = math.prod(shape) * np.float32().nbytes
    buffer = np.zeros(n_bytes + _ALIGNMENT, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _ALIGNMENT :][:n_bytes]
        .view(np.float32)
        .reshape(shape)
    )


@dataclass(frozen=True)
class Shape:
    """Model size and features. All features hash into one table of `2 ** weight_bits` weights.

    Each feature is a tuple of lags identifying the previous tokens it combines. `word_features` use
    those tokens' leaf ids and apply to every decision. `class_features` group the leaves into
    `classes` contiguous buckets of equal mass, so they generalise to rare histories, and apply
    only to the first `class_levels` decisions.
    """

    weight_bits: int = 23
    word_features: tuple[tuple[int, ...], ...] = ((1,), (1, 2))
    class_features: tuple[tuple[int, ...], ...] = ((1,), (2,), (3,))
    classes: int = 256
    class_levels: int = 7


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range, using NumPy's cheapest bounds handling."""
    return values.take(places, mode="wrap")


def _lag_symbols(
    symbols: np.ndarray, reach: int, starts: np.ndarray, distance: int
) -> np.ndarray:
    """Lag `symbols[reach:]` by `distance`, padding with `_BEGIN` at the text offsets `starts`."""
    lagged = symbols[reach - distance : len(symbols) - distance].astype(np.uint64)
    pad_indices = np.add.outer(starts, np.arange(distance))
    lagged[pad_indices[(pad_indices >= 0) & (pad_indices < len(lagged))]] = _BEGIN
    return lagged


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Interleave left and right children to keep them in leaf order, which speeds up searches."""
    return np.column_stack([left, right]).ravel()


class ClassTree:
    """A binary class tree over leaves with positive `masses`. Node `k` splits after leaf `k`."""

    def __init__(self, masses: np.ndarray):
        self.before = cum_mass = np.append(0, masses.cumsum())
        self.depths = np.zeros(len(masses), np.int16)
        self.log_odds = np.zeros(len(masses), np.float32)
        self.codes = np.zeros(len(masses), np.int32)
        # The child on side `s` of node `k` is stored at `2 * k + s`. The root is stored last.
        self.following = np.zeros(2 * len(masses) + 1, np.int32)

        # Classes still to split: their leaf range `[low, high)`, slot in `following`, and code.
        low, high, slot, code = np.array([[0], [len(masses)], [-1], [0]])
        level = 0
        while (can_split := high - low > 1).any():
            low, high, slot, code = (
                values[can_split] for values in (low, high, slot, code)
            )
            midpoint = (cum_mass[low] + cum_mass[high]) / 2
            split = cum_mass.searchsorted(midpoint)
            split -= cum_mass[split] - midpoint > midpoint - cum_mass[split - 1]
            split = split.clip(low + 1, high - 1)
            if level % _LINE_LEVELS == 0:
                code = (scramble(split.astype(np.uint64)) >> 38).view(
                    np.int64
                ) << _LINE_LEVELS | 1
            node, level = split - 1, level + 1
            self.following[slot], self.codes[node] = node, code
            left_mass = cum_mass[split] - cum_mass[low]
            right_mass = cum_mass[high] - cum_mass[split]
            self.log_odds[node] = np.log(right_mass / left_mass)
            low, high = _interleave(low, split), _interleave(split, high)
            left_code = code + code % (1 << _LINE_LEVELS)
            slot, code = _interleave(2 * node, 2 * node + 1), _interleave(
                left_code, left_code + 1
            )
            self.depths[low] = level
        self.ranks = np.empty(len(masses), np.int32)
        self.ranks[self.depths.argsort(kind="stable")] = np.arange(len(masses))

    def paths(self, leaves: np.ndarray) -> np.ndarray:
        """Return the nodes on the paths to `leaves` of equal depth, with one row per level."""
        nodes = np.empty((self.depths[leaves[0]], len(leaves)), np.int64)
        nodes[:1] = self.following[-1]
        for parent, child in pairwise(nodes):
            child[:] = _take(self.following, parent + parent + (leaves > parent))
        return nodes

    def in_order(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices that sort `leaves` by depth and id, and the offsets of equal-id runs."""
        keys = _take(self.ranks, leaves).astype(np.int64) << 32 | np.arange(len(leaves))
        keys.sort()
        return keys & 0xFFFFFFFF, np.append(run_starts(keys >> 32), len(keys))


class Decisions(NamedTuple):
    """The binary decisions for `tokens` of equal tree depth, with one row per level.

    `cells` holds each feature's weight indices. `signs` is 1 for the left branch and -1 for the
    right, so `logits * signs` gives the log odds against the branch taken.
    """

    tokens: np.ndarray
    cells: list[np.ndarray]
    logits: np.ndarray
    signs: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. Methods take token leaf ids (`leaves`) and per-text `offsets`."""

    shape: Shape
    tree: ClassTree
    weights: np.ndarray

    def _hashed(self, feature: int, history: list[np.ndarray]) -> np.ndarray:
        context = np.array([feature + 1], np.uint64)
        for symbols in history:
            context = scramble(context * _MIXER + symbols)
        return context >> np.uint64(64 - self.shape.weight_bits)

    def contexts(self, leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return context hashes of shape `(n_features, n_tokens)`, with word features first."""
        shape, cum_mass = self.shape, self.tree.before
        features = shape.word_features + shape.class_features
        max_lag = max(map(max, features))
        contexts = np.empty((len(leaves), len(features)), np.uint32).T
        padded = np.append(np.zeros(max_lag, leaves.dtype), leaves)
        for start in range(0, len(leaves), _HASHED_AT_ONCE):
            end = min(start + _HASHED_AT_ONCE, len(leaves))
            words = padded[start : end + max_lag].astype(np.int64)
            classes = (_take(cum_mass, words) * (shape.classes / cum_mass[-1])).astype(
                np.int64
            )
            text_starts = (
                offsets[slice(*offsets.searchsorted([start - max_lag, end]))] - start
            )
            for feature, lags in enumerate(features):
                symbols = words if feature < len(shape.word_features) else classes
                history = [
                    _lag_symbols(symbols, max_lag, text_starts, lag) for lag in lags
                ]
                contexts[feature, start:end] = self._hashed(feature, history)
        return contexts

    def _choices(self, leaves: np.ndarray, offsets: np.ndarray) -> Iterator[Decisions]:
        """Yield the decisions for all tokens in chunks.

        Tokens are sorted by leaf, so each path is traversed once per distinct leaf and adjacent
        tokens reuse their classes' weights while those are still in the CPU cache.
        """
        tree = self.tree
        token_contexts = self.contexts(leaves, offsets).T
        tokens, run_offsets = tree.in_order(leaves)
        unique_leaves = leaves[tokens[run_offsets[:-1]]].astype(np.int64)
        for low, high in pairwise(
            [*run_starts(tree.depths[unique_leaves]), len(unique_leaves)]
        ):
            nodes = tree.paths(unique_leaves[low:high])
            codes = _take(tree.codes, nodes).astype(np.int64) & (len(self.weights) - 1)
            signs = 1 - 2 * (unique_leaves[low:high] > nodes).astype(np.float32)
            per_leaf = codes, _take(tree.log_odds, nodes), signs
            bounds = run_offsets[low : high + 1]
            for start in range(bounds[0], bounds[-1], _CHUNK_TOKENS):
                end = min(start + _CHUNK_TOKENS, bounds[-1])
                left, right = bounds.searchsorted([start + 1, end])
                counts = np.diff(bounds[left - 1 : right + 1].clip(start, end))
                per_token = (
                    arr[:, left - 1 : right].repeat(counts, axis=1) for arr in per_leaf
                )
                chunk = tokens[start:end]
                contexts = token_contexts.take(chunk, axis=0).T.astype(
                    np.int64, order="C"
                )
                yield self._weighed(chunk, contexts, *per_token)

    def _weighed(
        self,
        tokens: np.ndarray,
        contexts: np.ndarray,
        codes: np.ndarray,
        log_odds: np.ndarray,
        signs: np.ndarray,
    ) -> Decisions:
        n_word_features = len(self.shape.word_features)
        class_codes = codes[: self.shape.class_levels]
        weight_indices = [context ^ codes for context in contexts[:n_word_features]]
        weight_indices += [
            context ^ class_codes for context in contexts[n_word_features:]
        ]
        logits = log_odds.astype(self.weights.dtype, copy=False)
        for indices in weight_indices:
            logits[: len(indices)] += _take(self.weights, indices)
        return Decisions(tokens, weight_indices, logits, signs)

    def log10_chances(self, leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf, given earlier tokens in its text."""
        losses = np.zeros(len(leaves))
        for tokens, _, logits, signs in self._choices(leaves, offsets):
            signed_logits = logits * signs
            # Take a single log per token, falling back to logaddexp if the product overflows.
            with np.errstate(over="ignore"):
                loss = np.log((1 + np.exp(signed_logits)).prod(axis=0), dtype=float)
            if (is_inf := np.isinf(loss)).any():
                loss[is_inf] = np.logaddexp(
                    0, signed_logits[:, is_inf], dtype=float
                ).sum(axis=0)
            losses[tokens] = loss
        return -losses / np.log(10)

    def add_derivatives(
        self, leaves: np.ndarray, offsets: np.ndarray, sums: np.ndarray
    ) -> None:
        """Add each weight's log-likelihood gradient and curvature to its row of `sums`."""
        # View the two columns as complex numbers to update both in one pass over memory.
        complex_sums = sums.view(np.complex64).ravel()
        for _, weight_indices, logits, signs in self._choices(leaves, offsets):
            with np.errstate(over="ignore"):
                probs = np.exp(np.multiply(logits, signs, out=logits), out=logits)
            probs += 1
            np.divide(1, probs, out=probs)
            derivatives = np.empty(probs.shape, np.complex64)
            derivatives.real, derivatives.imag = signs * (probs - 1), probs * (
                1 - probs
            )
            for indices in weight_indices:
                np.add.at(
                    complex_sums, indices.ravel(), derivatives[: len(indices)].ravel()
                )
