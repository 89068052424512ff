"""K-means with distance bounds produces the same codes as standard k-means, with fewer scans."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset
from tickloom.llm.nearest_entries import (
    BOUNDS_DTYPE,
    N_GROUPS,
    CodebookHistory,
    squared_errors,
)
from tickloom.llm.vector_codes import (
    QuantizationSettings,
    compress_vectors,
    restore_vectors,
)

SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], settings: QuantizationSettings
) -> None:
    vectors = corpora.table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS code", "'none' AS error"
    )
    codes, codebooks = compress_vectors(vectors, settings)
    extended_rows = [(*row, *corpora.CONFLICTING_COLUMNS) for row in rows]
    expected_codes, expected_codebooks = brute_force.vector_codes(
        extended_rows, settings
    )
    assert to_multiset(codes) == to_multiset(expected_codes)
    assert np.array_equal(codebooks, expected_codebooks)


def test_handles_malformed_rows_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate((rng.integers(-2, 3, (400, 8)) / 1024).tolist(), -7))
    rows += [
        (500, None),
        (501, [1.0, None]),
        (502, [nan] * 8),
        (503, [-inf] * 8),
        (504, []),
    ]
    rows += [rows[0]] * 200 + [(None, [-1e-9] * 8), (-7, [-0.5] * 3), (505, [0.3] * 9)]
    assert_matches_reference_kmeans(spark, rows, QuantizationSettings(entries=21))


def test_quantization_errors_are_exact_beyond_double_precision(spark):
    jitter = np.random.default_rng(2).integers(0, 3, (60, 8)) / 1024
    rows = list(enumerate((jitter + [[300_000], [-300_000]] * 30).tolist()))
    assert_matches_reference_kmeans(
        spark, rows, QuantizationSettings(parts=2, entries=5, steps=2)
    )
    with pytest.raises(ValueError, match="lower the scale"):
        compress_vectors(corpora.table(spark, [(1, [1e30] * 4)], SCHEMA))


@pytest.mark.parametrize("vector", [[0.25, -1.0, 0.5, 3.0], []])
def test_round_trip_is_lossless_with_fewer_rows_than_centroids(spark, vector):
    rows = [(1, vector), (2, vector[::-1])]
    compressed = compress_vectors(
        corpora.table(spark, rows, SCHEMA), QuantizationSettings(steps=1)
    )
    assert to_multiset(
        restore_vectors(compressed).select("vec_id", "embedding")
    ) == to_multiset(rows)


@given(st.integers(0, 10**6), st.integers(1, 40), st.sampled_from([2, 6, 1000]))
def test_bounds_never_prune_the_nearest_centroid(seed, n_centroids, value_range):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, value_range, (50, 2))
    bounds = np.zeros(50, BOUNDS_DTYPE)
    step_sizes = rng.choice([0, 1, value_range // 5], (8, n_centroids, 1))
    shifts = step_sizes * rng.integers(-1, 2, (8, n_centroids, 2))
    history = rng.integers(0, value_range, (n_centroids, 2)) + shifts.cumsum(axis=0)
    for step, centroids in enumerate(history):
        CodebookHistory(history[: step + 1]).assign(points, bounds)
        nearest = squared_errors(points[:, None], centroids).argmin(axis=1)
        assert list(bounds["entry"]) == list(nearest)


def test_oscillating_centroids_do_not_trigger_rescans():
    """Cumulative drift is several times the centroid spacing, but net displacement stays small."""
    centroids = np.arange(0, 3200, 100)[:, None]
    history = np.array([centroids + 20 * (step % 2) for step in range(30)])
    points = centroids + 5
    bounds = np.zeros(len(centroids), BOUNDS_DTYPE)
    scans = [
        CodebookHistory(history[: step + 1]).assign(points, bounds)
        for step in range(30)
    ]
    assert scans == [len(points) * N_GROUPS] + [0] * 29
    assert not bounds["lower_stamp"].any()
