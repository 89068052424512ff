"""Suffix arrays and repeated-span detection match brute-force sorting and searching."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, documents
from tickloom.llm.repeated_spans import (
    RepeatSettings,
    salted_segments,
    cut_repeated_bytes,
    remove_repeated_text,
)
from tickloom.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tickloom.llm.tables import select_keyed_text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 200, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffixes_are_sorted_to_the_given_depth(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert list(common_prefix_lengths(text, suffix_array, depth)) == [0, *expected_lcp]


@pytest.mark.parametrize(
    "chosen", [RepeatSettings(), RepeatSettings(12, crowded_segments=3)]
)
def test_repeated_spans_match_brute_force(spark, chosen):
    rng = random.Random(9)
    passage = corpora.random_text(rng, 60)
    long_text = corpora.random_text(rng, 60_000)
    digits = "".join(rng.choices("0123456789", k=400))
    texts = [
        passage,
        long_text + passage + long_text[:500],
        "y" * 100,
        "z" * 101,
        "abc" * 35,
        "é" * 400,
    ]
    texts += [
        corpora.random_text(rng, 9) + passage[i : i + 90 + i] + str(i)
        for i in range(0, 60, 3)
    ]
    texts += [
        digits,
        digits[:99],
        digits[300:],
        digits[200:300] + digits[:100],
        digits[:60],
    ]
    texts += [digits[60:120], digits[:100] + "-" + digits[200:300]]
    texts += ["".join(rng.choices("01", k=rng.randrange(300))) for _ in range(20)]
    rows = corpora.with_edge_case_rows(texts)
    result = cut_repeated_bytes(documents(spark, rows), chosen).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), kept_bytes)
        for doc_id, size, spans, kept_bytes in result
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.remove_repeated_spans(rows, chosen.min_bytes)
    )


def test_skewed_passage_is_salted_and_still_removed_exactly(spark):
    rng = random.Random(4)
    footer = corpora.random_text(rng, 40)
    rows = [
        (i, corpora.random_text(rng, rng.randrange(30)) + footer) for i in range(120)
    ]
    docs = documents(spark, rows).repartition(12)
    sampling_settings = RepeatSettings(scout_share=0.3)

    def get_max_group_size(repeat_settings: RepeatSettings) -> int:
        unsalted = salted_segments(select_keyed_text(docs), repeat_settings).filter(
            "salt = 0"
        )
        return unsalted.groupBy("anchor").count().agg({"count": "max"}).first()[0]

    assert (
        get_max_group_size(RepeatSettings(scout_share=0.0))
        == 12
        > get_max_group_size(sampling_settings)
    )
    expected = [
        (doc_id, kept_bytes)
        for doc_id, _, _, kept_bytes in brute_force.remove_repeated_spans(rows, 100)
    ]
    assert to_multiset(
        cut_repeated_bytes(docs, sampling_settings).select("doc_id", "kept")
    ) == to_multiset(expected)


def test_removal_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    # The shared span starts and ends inside a multi-byte UTF-8 character.
    first, second = "é0123456789è", "ĩ0123456789ê"
    docs = documents(spark, [(1, first), (2, second), (3, first), (4, None), (5, "")])
    deduplicated = remove_repeated_text(docs, RepeatSettings(10))
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(1, first), (2, "ĩê"), (4, None), (5, "")]
    )


def test_duplicate_doc_ids_keep_one_copy_of_shared_passage(spark):
    docs = documents(spark, [(1, "a0123456789"), (1, "b0123456789")])
    rows = cut_repeated_bytes(docs, RepeatSettings(10)).collect()
    assert sorted(len(row.kept) for row in rows) == [1, 11]
