"""Tests for normaliser pipeline stages and per-fold fitting."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests import brute_force, markets
from tests.test_preparation import to_features_df, make_edge_case_matrix
from tickloom.functions.matrices import to_matrix
from tickloom.models.stages import (
    QuantileNormalizer,
    RangeScaler,
    fold_pipelines,
    normalizing_pipeline,
)
from tickloom.operators.feature_sets import ALL_FEATURES
from tickloom.operators.quantiles import out_of_fold_knots
from tickloom.plans import context_sql, preparation
from tickloom.plans.preparation_sql import hashed_fold
from tickloom.schema import DOUBLES, INT, build_schema
from tickloom.sources.storage import local_table


def make_folds_df(spark, folds, matrix):
    rows = zip(map(int, folds), matrix.tolist())
    return local_table(
        spark, rows, build_schema(fold=INT, features=DOUBLES)
    ).repartition(3)


def reference_normalize(
    train_matrix: np.ndarray, matrix: np.ndarray, max_knots=2000
) -> np.ndarray:
    columns = []
    for train_values, values in zip(train_matrix.T, matrix.T):
        quantiles = np.quantile(train_values, np.linspace(0, 1, max_knots))
        knots = sorted(train_values if len(train_values) <= max_knots else quantiles)
        lo, hi = (
            brute_force.normal_score(x, knots)
            for x in (min(train_values), max(train_values))
        )
        scores = np.array([brute_force.normal_score(x, knots) for x in values])
        columns.append(2 * (scores - lo) / (hi - lo or 1) - 1)
    return np.transpose(columns)


@pytest.mark.parametrize(("n_rows", "cell_rows"), [(2, 99), (3210, 300)])
def test_knots_exclude_held_out_fold(spark, n_rows, cell_rows):
    """Cover a fold of outliers (fold 2) and an empty fold (fold 5)."""
    folds = np.arange(n_rows) ** 2 % 7 % 4 + 1
    matrix = make_edge_case_matrix(n_rows) + 1000 * (folds == 2)[:, None]
    knot_rows = out_of_fold_knots(
        make_folds_df(spark, folds, matrix), cell_rows=cell_rows
    ).collect()
    assert len(knot_rows) == 5 * matrix.shape[1]
    for fold, feature_no, knots in knot_rows:
        train_values = matrix[folds != fold, feature_no]
        expected = np.quantile(
            train_values, np.linspace(0, 1, min(len(train_values), 2000))
        )
        np.testing.assert_allclose(knots, expected, rtol=1e-9, atol=1e-9)


def test_reloaded_pipeline_fits_and_reloaded_model_transforms_unseen_rows(
    spark, tmp_path
):
    train = make_edge_case_matrix(90)
    test = np.vstack([make_edge_case_matrix(20), [1e30] * 5, [-1e30] * 5])
    stages = [
        QuantileNormalizer(maxKnots=30, decimals=15, outputCol="scores"),
        RangeScaler(inputCol="scores", outputCol="scaled", bounds=[0, 4]),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "plan"))
    model = Pipeline.load(str(tmp_path / "plan")).fit(to_features_df(spark, train))
    model.save(str(tmp_path / "model"))
    test_df = local_table(spark, zip(test.tolist()), build_schema(features=DOUBLES))
    actual = PipelineModel.load(str(tmp_path / "model")).transform(test_df).toArrow()
    assert actual.equals(model.transform(test_df).toArrow())
    expected = 2 * reference_normalize(train, test, max_knots=30) + 2
    np.testing.assert_allclose(to_matrix(actual["scaled"]), expected, atol=1e-6)


def test_fitting_all_folds_matches_single_fold_fit(spark):
    df = make_folds_df(spark, np.arange(70) % 5 + 1, make_edge_case_matrix(70))
    actual = fold_pipelines(df)[3]
    expected = normalizing_pipeline().fit(df.filter("fold != 3"))
    for actual_stage, expected_stage in zip(
        actual.stages, expected.stages, strict=True
    ):
        assert actual_stage.state.to_pylist() == expected_stage.state.to_pylist()
    with pytest.raises(ValueError, match="no rows"):
        RangeScaler().fit(df.limit(0))


def test_held_out_rows_are_normalised_using_training_folds(spark, odd_dir):
    subquery = f"(SELECT *, {hashed_fold('time_id')} AS fold FROM {context_sql.dense_features_sql('train')})"
    rows = brute_force.read_rows(
        f"{subquery} WHERE target > 0 ORDER BY stock_id, time_id", odd_dir
    )
    precision = Decimal("1e-9")
    folds = np.array([row["fold"] for row in rows])
    matrix = np.float64(
        [
            [
                Decimal(str(row[name])).quantize(precision, ROUND_HALF_UP)
                for name in ALL_FEATURES
            ]
            for row in rows
        ]
    )
    result = preparation.normalize_within_folds(spark, odd_dir).toArrow()
    result = result.sort_by([("stock_id", "ascending"), ("time_id", "ascending")])
    assert result["fold"].to_pylist() == list(folds)
    assert result["n_fit_rows"].to_pylist() == [sum(folds != fold) for fold in folds]
    for fold_mask in (folds == fold for fold in set(folds)):
        expected = reference_normalize(matrix[~fold_mask], matrix[fold_mask])
        np.testing.assert_allclose(
            to_matrix(result["features"])[fold_mask], expected, atol=1e-6
        )


def test_single_fold_yields_null_features(spark, tmp_path):
    market = markets.make_edge_case_market() | {
        "train_targets": [(1, 3, 0.1), (2, 3, 0.2), (2, 4, None)]
    }
    rows = preparation.normalize_within_folds(
        spark, markets.write(tmp_path, market)
    ).collect()
    assert [(row.n_fit_rows, row.features) for row in rows] == [(0, None)] * 2
