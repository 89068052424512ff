"""Tests that the pigeonhole join finds each similar pair once, regardless of partitioning."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset
from tickloom.llm import range_join
from tickloom.llm.embedding_duplicates import (
    PigeonholeSettings,
    embedding_classes,
    grid_cells,
)


def make_duplicate_rows() -> list[tuple]:
    rng, vectors = np.random.default_rng(10), []
    for size, noise in [(80, 0.15), (40, 0.01), *[(4, 0.14)] * 30]:
        vectors += (rng.normal(size=21) + noise * rng.normal(size=(size, 21))).tolist()
    vectors += [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.15)]
    vectors += [vectors[0]] * 5 + [
        [x * scale for x in vectors[1]] for scale in (1e-200, 1e200)
    ]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [2.0],
        [-1.0],
    ] * 2
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (id_, vector, "b" if id_ % 7 == 0 else "a") for id_, vector in zip(ids, vectors)
    ]
    return [
        *rows,
        rows[3],
        (None, vectors[5], "a"),
        *[(i, vectors[0], None) for i in (900, 901)],
    ]


@pytest.mark.parametrize(
    "settings",
    [
        PigeonholeSettings(block_vectors=100),
        PigeonholeSettings(subspace_dimensions=4, cell_vectors=4, block_vectors=16),
    ],
)
def test_clusters_match_brute_force(spark, settings):
    rows = make_duplicate_rows()
    df = corpora.table(
        spark, rows, "vec_id long, embedding array<double>, label string"
    )
    assert to_multiset(embedding_classes(df, settings)) == to_multiset(
        brute_force.embedding_clusters(rows, 0.98)
    )


def test_high_dimensional_float32_vectors_respect_cosine_threshold(spark):
    rng, vectors = np.random.default_rng(11), []
    for cosine in [0.9799, 0.9801] * 20:
        base, orthogonal = np.linalg.qr(rng.normal(size=(768, 2))).Q.T
        vectors += [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    vectors = [*np.float32(vectors).tolist(), [0.0, 1.0], [-0.0, 1.0]]
    rows = [(id_, vector, 7) for id_, vector in enumerate(vectors)]
    df = corpora.table(spark, rows, "vec_id long, embedding array<float>, label int")
    actual = embedding_classes(df).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.embedding_clusters(rows, 0.98)
    )
    assert sum(row.n_links for row in actual) == 2 * 20 + 2


def make_lattice_points(dimensions: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return points on a coarse lattice, their adjacency matrix and the search radius.

    The radius is far from every pairwise distance, which avoids borderline matches.
    """
    coords = np.rint(
        np.random.default_rng(dimensions).normal(0, 5, (600, dimensions))
    ).astype(int)
    sq_distances = ((coords[:, None] - coords) ** 2).sum(axis=2)
    sq_radius = np.sort(sq_distances, axis=None)[2 * len(coords)] + 0.5
    return (
        (300 * coords).astype(np.int16),
        sq_distances < sq_radius,
        int(300 * np.sqrt(sq_radius)),
    )


@pytest.mark.parametrize("leaf_points", [2, 7, 1000])
@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_radius_clusters_match_connected_components(
    monkeypatch, dimensions, leaf_points
):
    monkeypatch.setattr(range_join, "_WALKS_AT_ONCE", 5000 if dimensions > 3 else 500)
    points, adjacency, radius = make_lattice_points(dimensions)
    labels, prev_labels = np.arange(len(points)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(points)).min(axis=1),
            labels,
        )
    cluster_ids = range_join.cluster_within_radius(points, radius, leaf_points)
    assert np.array_equal(
        cluster_ids[:, None] == cluster_ids, labels[:, None] == labels
    )


@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_points_within_radius_share_a_grid_cell(dimensions):
    points, adjacency, radius = make_lattice_points(dimensions)
    in_cell = np.zeros((len(points), 64), bool)
    in_cell[grid_cells(points, 6, radius)] = True
    shares_cell = in_cell @ in_cell.T
    assert shares_cell[adjacency].all() and not shares_cell.all()
