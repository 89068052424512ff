"""Near-duplicate clusters match a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, documents
from tickloom.llm import components
from tickloom.llm.components import connected_components, spanning_links
from tickloom.llm.hyperminhash import Banding, Sketches, compute_registers, shingle_sets
from tickloom.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(3)
    base, long_doc, chain, borderline = (
        corpora.words(rng, count) for count in (150, 50_000, 400, 24)
    )
    texts = [base, long_doc, long_doc[:-900], [word.upper() for word in base]]
    for _ in range(60):
        variant = list(base)
        for index in rng.sample(range(len(base)), rng.randint(1, 4)):
            variant[index] = "changed"
        texts.append(variant)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        borderline,
        borderline[:21],
        borderline[:18],
        ["two", "words"],
        ["TWO\t", "words"],
        ["words", "two"],
    ]
    rng.shuffle(texts)
    return corpora.with_edge_case_rows(map(" ".join, texts))


@pytest.mark.parametrize("block_documents", [1024, 8, 3])
def test_clusters_match_brute_force_for_any_block_size(spark, block_documents):
    rows = make_near_duplicate_rows()
    settings = NearDuplicateSettings(85, block_documents=block_documents)
    clusters = near_duplicate_classes(documents(spark, rows), settings)
    assert to_multiset(clusters) == to_multiset(
        brute_force.near_duplicate_clusters(rows, 85)
    )


def test_pages_that_share_only_a_template_are_not_compared(spark, monkeypatch):
    rng, candidate_counts = random.Random(8), []
    template = corpora.random_text(rng, 180)
    pages = [f"{template} {corpora.random_text(rng, 22)}" for _ in range(60)]
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[:5])]))

    def counting_spanning_links(members, *args):
        candidate_counts.append(members.count())
        return spanning_links(members, *args)

    monkeypatch.setattr(components, "spanning_links", counting_spanning_links)
    settings = NearDuplicateSettings(85, block_shingles=1000)
    clusters = near_duplicate_classes(documents(spark, rows), settings)
    assert to_multiset(clusters) == to_multiset(
        brute_force.near_duplicate_clusters(rows, 85)
    )
    assert candidate_counts == [10]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = corpora.random_text(random.Random(4), 80)
    rows = [
        (5, text),
        (5, text),
        (5, text + " more"),
        (7, text),
        (None, text),
        (None, "own"),
    ]
    docs = documents(spark, [*rows, (8, None), (9, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "node")) == to_multiset(
        (id_, "node") for id_ in (5, None, 8, 9)
    )


def test_estimates_approximate_jaccard_similarity():
    words = corpora.words(random.Random(5), 40_004)
    shifts = [0, 1000, 5000, 20_000]
    hashes, offsets = shingle_sets(
        pa.array([" ".join(words[s : s + 20_004]) for s in shifts]), 5
    )
    sketches = Sketches(compute_registers(hashes, offsets), np.diff(offsets))
    estimates, _ = sketches.estimate(0, np.arange(4))
    assert estimates == pytest.approx(
        [(20_000 - s) / (20_000 + s) for s in shifts], abs=0.08
    )


def test_bias_correction_cancels_random_collisions():
    hashes = np.sort(
        np.random.default_rng(6).integers(0, 2**64, (1000, 3000), np.uint64)
    )
    registers = compute_registers(hashes.ravel(), np.arange(1001) * 3000)
    sketches = Sketches(registers, np.full(1000, 3000))
    other_indices = np.arange(100, 1000)
    corrected = np.mean([sketches.estimate(i, other_indices)[0] for i in range(100)])
    uncorrected = np.mean(
        [registers[i] == registers[other_indices] for i in range(100)]
    )
    assert abs(corrected) < 0.1 * uncorrected


def test_short_texts_do_not_collide_on_empty_buckets():
    registers = compute_registers(*shingle_sets(pa.array(["one", "two", "one"]), 5))
    keys, other_keys, duplicate_keys = map(set, Banding(0.8, 1e-5).keys(registers))
    assert keys == duplicate_keys and not keys & other_keys


def test_connected_components_of_long_shuffled_chain(spark):
    order = random.Random(7).sample(range(200), 200)
    edges = [*zip(order, order[1:]), (500, 501), (501, 500), (600, 600)]
    actual = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert to_multiset(actual) == to_multiset(
        [*((node, 0) for node in range(1, 200)), (501, 500)]
    )
