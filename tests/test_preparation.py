"""Check quantiles, normalisers and fold assignment against brute-force references."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force
from tests.compare import assert_same_rows
from tickloom.functions.matrices import select_elements
from tickloom.functions.normal import normal_quantile
from tickloom.operators.feature_sets import ALL_FEATURES
from tickloom.operators.folds import FOLD_SEEDS, hash_fold, shuffled_folds
from tickloom.operators.quantiles import approximate_knots, exact_knots
from tickloom.operators.scaling import FeatureMap, Normalizer
from tickloom.plans import context_sql, preparation, profiles, tick_features_sql
from tickloom.schema import BUCKET_SCHEMA, DOUBLES, build_schema
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import local_table


def make_edge_case_matrix(n_rows: int) -> np.ndarray:
    """Return a matrix with Gaussian, mostly zero, constant, integer and heavy-tailed columns."""
    rng = np.random.default_rng(n_rows)
    normal = rng.normal(size=n_rows)
    ints = rng.integers(0, 9, n_rows)
    return np.column_stack(
        [normal, np.maximum(normal - 1, 0), 0 * normal + 3, ints, 1e4**normal]
    )


def to_features_df(spark, matrix):
    df = local_table(
        spark, [[row] for row in matrix.tolist()], build_schema(features=DOUBLES)
    )
    return df.repartition(3)


def collect_knots(knots_df) -> np.ndarray:
    return np.array([row.knots for row in sorted(knots_df.collect())])


@pytest.mark.parametrize(
    ("n_rows", "cell_rows"), [(1, 99), (2, 99), (57, 99), (4321, 300)]
)
def test_exact_knots(spark, n_rows, cell_rows):
    matrix = make_edge_case_matrix(n_rows)
    knots = collect_knots(
        exact_knots(to_features_df(spark, matrix), cell_rows=cell_rows)
    )
    expected = np.quantile(matrix, np.linspace(0, 1, min(n_rows, 2000)), axis=0).T
    np.testing.assert_allclose(knots, expected, rtol=1e-10, atol=1e-10)


def test_empty_input_returns_no_knots(spark):
    empty_df = to_features_df(spark, np.empty((0, 5)))
    assert exact_knots(empty_df).isEmpty() and approximate_knots(empty_df).isEmpty()


def test_approximate_knots_are_within_rank_error(spark):
    matrix = make_edge_case_matrix(30_000)
    for knots, values in zip(
        collect_knots(approximate_knots(to_features_df(spark, matrix))), matrix.T
    ):
        brute_force.assert_within_rank_error(knots, np.linspace(0, 1, 2000), values)
        assert (knots[0], knots[-1]) == (values.min(), values.max())


def test_approximate_knots_of_every_feature(spark, odd_dir):
    rows = brute_force.read_rows(context_sql.dense_features_sql("train"), odd_dir)
    knots = (
        preparation.approx_quantile_knots(spark, odd_dir)
        .toPandas()
        .sort_values("knot_no")
    )
    assert len(knots) == len(rows) * len(ALL_FEATURES)
    for name, group in knots.groupby("feature"):
        brute_force.assert_within_rank_error(
            group.knot, group.level, [row[name] for row in rows]
        )


def test_approximate_tick_quantiles(spark, odd_dir):
    ticks = brute_force.read_rows(f"({tick_features_sql.BOOK_TICK_MEASURES})", odd_dir)
    estimates = (
        profiles.approx_tick_quantiles(spark, odd_dir).toPandas().sort_values("pct")
    )
    assert len(estimates) == len({tick["stock_id"] for tick in ticks}) * 3 * 5
    for (stock_id, measure), group in estimates.groupby(["stock_id", "measure"]):
        values = [
            t[measure]
            for t in ticks
            if t["stock_id"] == stock_id and t[measure] is not None
        ]
        assert set(group.n_values) == {len(values)}
        brute_force.assert_within_rank_error(group.estimate, group.pct / 100, values)


@given(st.floats(1e-10, 1 - 1e-10))
def test_normal_quantile(level):
    assert normal_quantile(np.array([level]))[0] == approx(
        NormalDist().inv_cdf(level), abs=1e-12
    )


@given(st.lists(st.integers(-5, 5), min_size=1, max_size=30).map(sorted))
def test_tied_knots_use_mean_quantile_level(knots):
    values = np.arange(-6, 6.1, 0.25)
    scores = FeatureMap(0, np.array(knots, float), lo=-1, hi=1, decimals=None)(values)
    assert scores == approx(
        [brute_force.normal_score(value, knots) for value in values], abs=1e-9
    )
    assert np.all(np.diff(scores) >= 0)


def test_training_features_are_rank_normalized(spark, odd_dir, tmp_path):
    rows = brute_force.read_indexed_rows(
        context_sql.dense_features_sql("train"), odd_dir
    )
    result = preparation.normalize_training_features(spark, odd_dir, tmp_path).collect()
    actual = brute_force.index_by_bucket(result)
    assert len(result) == len(rows)
    for index, name in enumerate(ALL_FEATURES):
        decimals = (Decimal(row[name]) for row in rows.values())
        values = [
            float(value.quantize(Decimal("1e-9"), ROUND_HALF_UP)) for value in decimals
        ]
        scores = np.array(
            [brute_force.normal_score(value, sorted(values)) for value in values]
        )
        expected = 2 * (scores - scores.min()) / (np.ptp(scores) or 1) - 1
        assert [actual[key].features[index] for key in rows] == approx(
            expected, abs=1e-6
        ), name
    assert spark.read.parquet(str(tmp_path / "normalizers")).count() == len(
        ALL_FEATURES
    )


def test_scoring_features_use_saved_normalizers(spark, odd_dir):
    normalizers = brute_force.read_rows("saved_normalizers", odd_dir)
    rows = brute_force.read_indexed_rows(
        context_sql.dense_features_sql("test"), odd_dir
    )
    actual = brute_force.index_by_bucket(
        preparation.normalize_scoring_features(spark, odd_dir).collect()
    )
    assert actual.keys() == rows.keys()
    for key, row in rows.items():
        expected = brute_force.normalize_row(row, normalizers)
        assert actual[key].features == approx(
            [expected[name] for name in ALL_FEATURES], abs=1e-6
        )
        assert actual[key].stock_id_idx == (row["stock_id_idx"] or 0)


def test_missing_saved_normalizer_raises(spark, sample_dir):
    normalizers_df = MarketData(spark, sample_dir).table("saved_normalizers")
    with pytest.raises(ValueError, match="trade_size_sum"):
        Normalizer.load(
            normalizers_df.where("feature != 'trade_size_sum'"), ALL_FEATURES
        )


def test_shuffled_folds_are_balanced_random_and_independent_of_partitioning(spark):
    df = spark.range(2003).selectExpr("id % 7 AS stock_id", "id div 7 AS time_id")
    assignments = [
        np.array([row.fold for row in sorted(shuffled_folds(df, seed).collect())])
        for seed in FOLD_SEEDS.values()
    ]
    for folds in assignments:
        assert sorted(Counter(folds).items()) == [
            (1, 401),
            (2, 401),
            (3, 401),
            (4, 400),
            (5, 400),
        ]
        assert 0.14 < np.mean(folds[1:] == folds[:-1]) < 0.26
    assert all(0.14 < np.mean(a == b) < 0.26 for a, b in combinations(assignments, 2))
    assert_same_rows(shuffled_folds(df.repartition(11), 1024), shuffled_folds(df, 1024))


def test_assigns_folds_to_usable_rows_for_every_model_family(spark, odd_dir):
    labels = brute_force.index_by_bucket(
        brute_force.read_rows(context_sql.USABLE_LABELS, odd_dir)
    )
    folds = preparation.assign_folds(spark, odd_dir).toPandas()
    assert set(folds.family) == set(FOLD_SEEDS)
    for _, group in folds.groupby("family"):
        assert sorted(zip(group.stock_id, group.time_id)) == sorted(labels)
        assert np.ptp(group.fold.value_counts()) <= 1


def test_hash_fold_matches_known_values(spark):
    df = local_table(spark, [(0, time_id) for time_id in range(1, 6)], BUCKET_SCHEMA)
    assert [row[0] for row in df.select(hash_fold()).collect()] == [2, 2, 2, 2, 4]


def test_select_elements_preserves_source_order_without_lambda(spark):
    arrays = [([0.0, None, 2.0, 3.0, 4.0],), (None,)]
    df = local_table(spark, arrays, build_schema(features=DOUBLES))
    selected_df = df.select(select_elements("features", list("abcde"), list("eab")))
    assert [row[0] for row in selected_df.collect()] == [[0.0, None, 4.0], None]
    assert "lambda" not in selected_df.columns[0]
