"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy channel model.

Each text is represented as a lattice in which a character can be kept, replaced by a look-alike
letter, or deleted. Viterbi decoding finds the path through the whole text that minimizes the sum of
the channel cost and the character language model cost.

After an unambiguous boundary or four unambiguous letters, all paths share the same history. The
lattice splits there into short, independent *lanes*, which are decoded in batches of thousands.
The search is exact (no beam): a candidate is pruned only if a bound proves it cannot beat the input.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import concat_ranges, run_starts, true_runs
from tickloom.llm.character_model import (
    SYMBOL_BITS,
    BOUNDARY,
    COST_UNITS_PER_NAT,
    ORDER,
    N_SYMBOLS,
    advance_histories,
    code_points,
    cost_table,
    histories_at,
    symbol_table,
)

# Leetspeak characters mapped to the letters they can represent.
LOOK_ALIKES = {
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "|": "il",
}
# Characters used to space out the letters of a word. An asterisk can also act as a separator.
SEPARATORS = " -./_"

# One representative per character class. The model's symbols come first, in symbol order.
_CHAR_CLASSES = "\nabcdefghijklmnopqrstuvwxyzáâãäå -" + "".join(LOOK_ALIKES)
_GAP = _CHAR_CLASSES.index(" ")
_TIGHT_GAP = _CHAR_CLASSES.index("-")
_STEP_TYPES = list(product(_CHAR_CLASSES, range(3), (False, True)))
_CANDIDATE_BITS = 3
_PATH_BITS = 28
_LANES_PER_BATCH = 4096
_CHOICES_PER_BATCH = 16384
_BOUND_PASSES = 3


def candidate_substitutions(
    char: str, repeat_level: int, is_suspicious: bool
) -> Iterator[tuple[str, float]]:
    """Yield `(replacement, channel cost in nats)` for a character, starting with the identity.

    `repeat_level` is 1 for the second of two equal characters and 2 for repeats in a longer run.
    `is_suspicious` marks a gap in a sequence of single characters, or a look-alike next to a letter.
    A hyphen represents any gap of one non-space separator, and a space represents all other gaps.
    """
    if char in " -":
        yield char, 3.0 if is_suspicious else 0.0
        yield "", 0.0 if is_suspicious else 12.0 if char == " " else 6.0
    elif char in LOOK_ALIKES:
        yield char, 7.0 if is_suspicious else 0.0 if char == "!" else 3.5
        # A long run of asterisks is at most one repeated vowel, not many different vowels.
        if (char, repeat_level) != ("*", 2):
            yield from ((letter, 1.0) for letter in LOOK_ALIKES[char])
        if char == "*" or repeat_level:
            yield "", 1.0 if char == "*" else 3.5
    else:
        yield char, 0.0
        if repeat_level and char.isalpha():
            yield "", 8.0 if repeat_level == 1 else 0.5


class Lattice(NamedTuple):
    """The text position (`places`) and `_STEP_TYPES` index (`kinds`) of each decoding step.

    A run of separators is one step. So is a run of equal characters from the third one onward.
    """

    places: np.ndarray
    kinds: np.ndarray

    def steps(self) -> list[list[tuple[str, float]]]:
        """Return the `candidate_substitutions` for each step."""
        return [
            list(candidate_substitutions(*_STEP_TYPES[step_type]))
            for step_type in self.kinds
        ]


class Deobfuscator:
    """Deobfuscates the texts of one task using the character n-gram model in `ngrams`."""

    def __init__(self, ngrams: pa.Table):
        self.costs = cost_table(ngrams)
        self.sorts = symbol_table()
        self.is_letter = self.sorts != BOUNDARY

        # An arc is a (step type, candidate index) pair.
        output_codes, channel_costs = np.zeros(
            (2, len(_STEP_TYPES), 1 << _CANDIDATE_BITS), np.int64
        )
        self.n_readings = np.zeros(len(_STEP_TYPES), np.uint8)
        for step_type, args in enumerate(_STEP_TYPES):
            for i, (char, nats) in enumerate(candidate_substitutions(*args)):
                output_codes[step_type, i], channel_costs[step_type, i] = (
                    ord(char or "\0"),
                    nats * COST_UNITS_PER_NAT,
                )
                self.n_readings[step_type] += 1
        self.meant = output_codes.ravel()
        self.channel = channel_costs.ravel()
        self.symbols, self.is_heard = self.sorts[self.meant], self.meant > 0
        is_alternative = np.arange(1, 1 << _CANDIDATE_BITS) < self.n_readings[:, None]
        self.surcharge = (
            channel_costs[:, 1:].min(axis=1, where=is_alternative, initial=255)
            - channel_costs[:, 0]
        )

        # Lower bounds on a symbol's cost when only the last 1, 2, 3 or 4 symbols are known.
        self.floors = [self.costs.reshape(N_SYMBOLS, -1).min(axis=0)]
        while len(self.floors) < ORDER - 1:
            self.floors.insert(0, self.floors[0].reshape(N_SYMBOLS, -1).min(axis=0))

        for char in [*SEPARATORS, *LOOK_ALIKES]:
            self.sorts[ord(char)] = (
                _GAP if char in SEPARATORS else _CHAR_CLASSES.index(char)
            )

    def lattice(self, codes: np.ndarray) -> Lattice:
        """Build the lattice for lowercase code points, which must end with a newline."""
        classes = self.sorts.take(codes)
        is_repeat = np.append(False, codes[1:] == codes[:-1])
        is_gap = classes == _GAP
        classes += is_gap & (codes != ord(" ")) & ~np.roll(is_gap, -1)
        is_repeat &= classes != BOUNDARY
        positions = np.flatnonzero(
            ~(
                is_gap & np.roll(is_gap, 1)
                | is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
            )
        )
        classes = classes.take(positions)
        is_repeat = is_repeat.take(positions)
        repeat_level = is_repeat.view(np.uint8) + (
            is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
        )

        is_gap = (classes == _GAP) | (classes == _TIGHT_GAP)
        is_look_alike = classes > _TIGHT_GAP
        is_letter = (classes != BOUNDARY) & (classes < _GAP)
        is_exclamation = (classes == _CHAR_CLASSES.index("!")) & ~np.roll(is_letter, -1)
        is_leet = (
            is_look_alike
            & ~is_exclamation
            & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
        )
        is_word_char = is_letter | is_look_alike & ~is_exclamation
        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        is_isolated |= is_exclamation & np.roll(is_gap, 1)
        is_letter_gap = is_gap & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
        is_suspicious = is_leet | is_letter_gap & (
            np.roll(is_letter_gap, 2) | np.roll(is_letter_gap, -2)
        )
        # The model covers letters outside a-z poorly, so treat a normal gap next to one as a boundary.
        is_non_ascii = is_letter & (classes > _CHAR_CLASSES.index("z"))
        classes[
            is_gap
            & ~is_suspicious
            & (np.roll(is_non_ascii, 1) | np.roll(is_non_ascii, -1))
        ] = BOUNDARY
        return Lattice(
            positions, (classes * np.int16(3) + repeat_level) * 2 + is_suspicious
        )

    def _savings(self, observed: np.ndarray, choices: np.ndarray) -> np.ndarray:
        """Return the maximum model cost saving and affected span of an edit at each of `choices`.

        An edit affects the cost of its own symbol and the next four in the word, at best reducing
        them to their lower bounds. Multiple edits save at most the sum of their maximum savings.
        """
        history = histories_at(observed, choices)
        symbol = observed.take(choices)
        max_saving = self.costs.take(history << SYMBOL_BITS | symbol).astype(np.int16)
        in_word = np.ones(len(choices), bool)
        span = np.zeros_like(max_saving)
        for distance, lower_bounds in enumerate(self.floors, 1):
            history = advance_histories(history, symbol)
            symbol = observed.take(choices + distance, mode="clip")
            ngram = history << SYMBOL_BITS | symbol
            max_saving += (
                self.costs.take(ngram)
                - lower_bounds.take(ngram & len(lower_bounds) - 1)
            ) * in_word
            span += in_word
            in_word &= symbol != BOUNDARY
        return np.array([max_saving, span])

    def _lanes(
        self, step_types: np.ndarray, observed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the steps where an edit may lower the cost, and their lanes' starts and lengths.

        An edit is pruned if its minimum loss cancels the maximum gain of the other edits in its
        lane. Pruning splits lanes into shorter ones with tighter bounds, so it runs in several passes.
        """
        choices = np.flatnonzero(self.n_readings[step_types] > 1)
        batches = np.array_split(choices, 1 + len(choices) // _CHOICES_PER_BATCH)
        max_saving, span = np.hstack(
            [self._savings(observed, batch) for batch in batches]
        )
        gains = max_saving - self.surcharge[step_types[choices]]
        ends = choices + span
        for _ in range(_BOUND_PASSES):
            lane = (choices > np.append(-1, ends)[:-1]).cumsum()
            lane_gain = np.bincount(lane, np.maximum(gains, 0)).take(lane)
            viable = np.flatnonzero(lane_gain + np.minimum(gains, 0) > 0)
            choices = choices.take(viable)
            gains = gains.take(viable)
            ends = ends.take(viable)
        is_lane_start = choices > np.append(-1, ends)[:-1]
        return (
            choices,
            choices[is_lane_start],
            ends[np.roll(is_lane_start, -1)] + 1 - choices[is_lane_start],
        )

    def decode(self, step_types: np.ndarray) -> np.ndarray:
        """Return the candidate index at each step of the lowest-cost path."""
        observed = self.symbols[:: 1 << _CANDIDATE_BITS][step_types]
        choices, starts, lengths = self._lanes(step_types, observed)
        n_viable = np.ones(len(step_types), np.uint8)
        best_path = np.zeros(len(step_types), np.uint8)
        n_viable[choices], longest_first = (
            self.n_readings[step_types[choices]],
            (-lengths).argsort(),
        )
        for offset in range(0, len(starts), _LANES_PER_BATCH):
            batch = longest_first[offset : offset + _LANES_PER_BATCH]
            history = histories_at(observed, starts[batch])
            for step_idx, candidate_idx in self._viterbi(
                step_types, n_viable, starts[batch], lengths[batch], history
            ):
                best_path[step_idx] = candidate_idx
        return best_path

    def _viterbi(
        self,
        step_types: np.ndarray,
        n_viable: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        history: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(step indices, candidate indices)` along the lowest-cost path of each lane.

        Lanes must be sorted by descending length, and each must end in a single history.
        """
        n_lanes = len(starts) - np.bincount(lengths).cumsum()
        lane = np.arange(len(starts))
        cost = np.zeros(len(starts), np.int64)
        backpointers = []
        for step, n_active in enumerate(n_lanes[:-1]):
            step_idx = (starts[:n_active] + step).take(
                lane[: lane.searchsorted(n_active)]
            )
            step_type = step_types.take(step_idx)
            n_candidates = n_viable.take(step_idx)
            parent = np.arange(len(step_type)).repeat(n_candidates)
            path_idx = np.arange(len(parent))
            arc_offset = (
                (step_type << _CANDIDATE_BITS)
                + n_candidates
                - n_candidates.cumsum(dtype=np.int64)
            )
            arc = arc_offset.take(parent) + path_idx

            lane = lane.take(parent)
            history = history.take(parent)
            cost = cost.take(parent)
            symbol = self.symbols.take(arc)
            is_emitted = self.is_heard.take(arc)
            cost += (
                self.channel.take(arc)
                + self.costs.take(history << SYMBOL_BITS | symbol) * is_emitted
            )
            history = np.where(is_emitted, advance_histories(history, symbol), history)

            # Pack the path index into the low bits of the sort keys and costs.
            sorted_keys = np.sort(
                (lane << SYMBOL_BITS * (ORDER - 1) | history) << _PATH_BITS | path_idx
            )
            state_starts = run_starts(sorted_keys >> _PATH_BITS)
            best = sorted_keys & (1 << _PATH_BITS) - 1
            if len(state_starts) < len(best):
                best = np.minimum.reduceat(
                    cost.take(best) << _PATH_BITS | best, state_starts
                )
                best &= (1 << _PATH_BITS) - 1
            lane = lane.take(best)
            history = history.take(best)
            cost = cost.take(best)
            backpointers.append(
                (parent << _CANDIDATE_BITS | arc & (1 << _CANDIDATE_BITS) - 1).take(
                    best
                )
            )

        parent = np.empty(0, np.int64)
        for step in reversed(range(len(backpointers))):
            pointers = backpointers.pop()
            pointers = np.append(
                pointers.take(parent),
                pointers[len(pointers) + len(parent) - n_lanes[step] :],
            )
            yield starts[: len(pointers)] + step, pointers & (1 << _CANDIDATE_BITS) - 1
            parent = pointers >> _CANDIDATE_BITS

    def __call__(self, texts: list[str]) -> list[str]:
        """Return the lowest-cost decoding of each text, in lowercase.

        When paths of equal cost merge, ties are broken by the lowest encoded history, then by the
        order of `candidate_substitutions`. Each text is decoded independently.
        """
        if not texts:
            return []
        codes, offsets = code_points([text.lower() for text in texts])
        positions, step_types = self.lattice(codes)
        best_path = self.decode(step_types)
        changed = np.flatnonzero(best_path)
        arcs = step_types[changed] << _CANDIDATE_BITS | best_path[changed]
        codes = codes.copy()
        codes[positions[changed]] = self.meant[arcs]
        delete_starts = positions[changed] + self.is_heard[arcs]
        delete_idx = concat_ranges(
            delete_starts, positions[changed + 1] - delete_starts
        )
        decoded = np.delete(codes, delete_idx).tobytes().decode("utf-32-le")
        offsets -= delete_idx.searchsorted(offsets)
        return [decoded[start : end - 1] for start, end in pairwise(offsets.tolist())]
