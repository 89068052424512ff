"""Tests that the decoder finds the minimum-cost path. All insults and obfuscations are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.llm import corpora
from tickloom.llm.character_model import COST_UNITS_PER_NAT, code_points, count_ngrams
from tickloom.llm.deobfuscation import Deobfuscator

SYMBOLS = " abcdefghijklmnopqrstuvwxyz"
WORDS = (
    corpora.words(random.Random(4), 400, SYMBOLS[1:]) + ["stupid", "idiot", "ass"] * 64
)


@pytest.fixture(scope="module")
def restore(spark) -> Deobfuscator:
    return Deobfuscator(
        count_ngrams(corpora.documents(spark, [(1, " ".join(WORDS)), (2, None)]))
    )


def encode_ngram(gram: str) -> int:
    return sum(
        SYMBOLS.index(symbol) << 5 * i for i, symbol in enumerate(reversed(gram))
    )


def path_cost(deobfuscator: Deobfuscator, path: list[tuple[str, float]]) -> float:
    cost = COST_UNITS_PER_NAT * sum(nats for _, nats in path)
    for word in "".join(c if c.isalpha() or not c else " " for c, _ in path).split():
        padded = f"    {word} "
        cost += sum(
            int(deobfuscator.costs[encode_ngram(padded[i : i + 5])])
            for i in range(len(word) + 1)
        )
    return cost


def test_costs_match_witten_bell_smoothing(restore):
    counts = Counter()
    for word, count in Counter(WORDS).items():
        for end, length in product(range(5, len(word) + 6), range(1, 6)):
            counts[f"    {word} "[end - length : end]] += count
    for gram in [
        "    s",
        "tupid",
        "upid ",
        "stuup",
        "qqqqq",
        " ass ",
        "xidio",
        "  idz",
    ]:
        prob = 1 / 32
        for history in (gram[start:4] for start in range(4, -1, -1)):
            if freqs := [counts[history + c] for c in SYMBOLS if counts[history + c]]:
                prob = (counts[history + gram[4]] + len(freqs) * prob) / (
                    sum(freqs) + len(freqs)
                )
        assert restore.costs[encode_ngram(gram)] == round(
            -COST_UNITS_PER_NAT * math.log(prob)
        )


def test_decoder_matches_exhaustive_search(restore):
    rng = random.Random(5)
    parts = [*"stupido  .*1!5$0,", "uu", "ooo", "stup", "idiot", "55"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(400)]
    for text in texts:
        lattice = restore.lattice(code_points([text])[0])
        steps = lattice.steps()
        path = [
            step[choice] for step, choice in zip(steps, restore.decode(lattice.kinds))
        ]
        assert path_cost(restore, path) == min(
            path_cost(restore, p) for p in product(*steps)
        )
    assert restore(texts * 20) == [restore([text])[0] for text in texts] * 20


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("stuupid idioot", "stupid idiot"),
        ("455", "ass"),
        ("stu pid", "stupid"),
        ("st.up.id", "stupid"),
        ("s/t/u/p/i/d", "stupid"),
        ("s  t  u  p  i  d", "stupid"),
        ("s*t*u*p*i*d", "stupid"),
        ("5 t u p ! d", "stupid"),
        ("st" + "u" * 5000 + "pid", "stupid"),
        ("idiot, " + "1 " * 3 + "\n\n\n\n\n2024", "idiot, 111 \n\n\n\n\n2024"),
        ("Straße 日本語 ====== ", "straße 日本語 ====== "),
        ("", ""),
    ],
    ids=lambda text: text[:16],
)
def test_restores_obfuscated_text(restore, written, meant):
    assert restore([written]) == [meant]
