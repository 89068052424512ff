"""Check saved-model scoring and backtests against row-by-row reference forecasts."""

import csv
from fractions import Fraction
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import brute_force, markets
from tests.brute_force import index_by_bucket
from tickloom.models.ensemble import BLEND_WEIGHTS, SavedModels
from tickloom.models.linear import LeastSquaresFactors
from tickloom.models.trees import Forest
from tickloom.plans import context_sql, evaluation
from tickloom.plans.splits import load_listed_features
from tickloom.schema import TREE_NODE_SCHEMA
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import materialize

FAMILIES = list(BLEND_WEIGHTS)


@pytest.fixture(scope="module")
def requested(odd_dir):
    return brute_force.fold_forecasts(odd_dir, "test")


@pytest.fixture(scope="module")
def history(odd_dir) -> pd.DataFrame:
    """Return the usable labels with each model family's mean forecast and the default blend."""
    forecasts = brute_force.fold_forecasts(odd_dir, "train")
    labels = index_by_bucket(brute_force.read_rows(context_sql.USABLE_LABELS, odd_dir))
    pdf = pd.DataFrame(
        row | {family: np.mean(forecasts[key][family]) for family in FAMILIES}
        for key, row in labels.items()
    )
    return pdf.assign(blend=pdf[FAMILIES] @ [0.2, 0.4, 0.4])


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_backtest_errors(spark, odd_dir, history):
    rows = evaluation.saved_model_backtest(spark, odd_dir).collect()
    assert [row.model for row in rows] == [*FAMILIES, "blend"]
    for model, n_rows, rmspe, rmse in rows:
        assert n_rows == len(history)
        assert rmspe == approx(brute_force.rmspe(history.target, history[model]))
        assert rmse == approx(np.sqrt(np.mean((history.target - history[model]) ** 2)))


def test_errors_by_stock(spark, odd_dir, history):
    errors_df = evaluation.forecast_error_by_stock(spark, odd_dir)
    actual = {row.stock_id: row for row in errors_df.collect()}
    sq_errors = (history.blend / history.target - 1) ** 2
    assert actual.keys() == set(history.stock_id)
    for stock, group in history.groupby("stock_id"):
        assert actual[stock].rmspe == approx(
            brute_force.rmspe(group.target, group.blend)
        )
        assert actual[stock].mean_ratio == approx(np.mean(group.blend / group.target))
        assert actual[stock].error_share == approx(
            sq_errors[group.index].sum() / sq_errors.sum()
        )


def test_fitted_blend_is_no_worse_than_grid_search(spark, odd_dir, history, tmp_path):
    def score(weights) -> float:
        return brute_force.rmspe(history.target, history[FAMILIES].to_numpy() @ weights)

    fitted = evaluation.fit_blend_weights(spark, odd_dir, tmp_path).first()
    weights = list(evaluation.load_blend_weights(spark, tmp_path).values())
    assert min(weights) >= 0 and sum(weights) == approx(1)
    assert (fitted.rmspe, fitted.default_rmspe) == approx(
        (score(weights), score([0.2, 0.4, 0.4]))
    )
    grid = [(a, b, 50 - a - b) for a, b in product(range(51), repeat=2) if a + b <= 50]
    assert fitted.rmspe <= min(score(np.divide(point, 50)) for point in grid) + 1e-12


def test_linear_baseline_matches_least_squares_fit(spark, odd_dir):
    query = f"{context_sql.listed('train')} WHERE target > 0"
    pdf = pd.DataFrame(brute_force.read_rows(query, odd_dir))
    inputs = pdf[context_sql.VOLATILITY_NAMES].fillna(0).assign(one=1).to_numpy()
    coefficients = np.linalg.lstsq(
        inputs / pdf[["target"]].to_numpy(), np.ones(len(pdf))
    )[0]
    actual = index_by_bucket(
        evaluation.weighted_linear_baseline(spark, odd_dir).collect()
    )
    predictions = [actual[key].prediction for key in zip(pdf.stock_id, pdf.time_id)]
    assert len(actual) == len(pdf) and predictions == approx(
        inputs @ coefficients, abs=1e-8
    )


def test_least_squares_handles_collinear_and_empty_inputs(spark):
    df = spark.range(1, 9).selectExpr(
        "id / 2 a", "id / 2 b", "0D c", "double(id) target"
    )
    factors = LeastSquaresFactors.of(df, ["a", "b", "c"])
    assert factors.best_coefficients() == approx([1, 1, 0])
    assert factors.rmspe(factors.best_mixture()) == approx(0.5)
    assert list(
        LeastSquaresFactors.of(df.limit(0), ["a", "b"]).best_coefficients()
    ) == [0, 0]


@pytest.fixture(scope="module")
def tiny_target_dir(tmp_path_factory) -> str:
    """Write a dataset in which a single near-zero label (1e-11) dominates the sample weights."""
    market = markets.make_signal_market()
    market["train_targets"][20] = (*market["train_targets"][20][:2], 1e-11)
    return markets.write(tmp_path_factory.mktemp("tiny"), market)


def exact_least_squares(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return coefficients minimising squared relative error, via exact Gauss-Jordan elimination."""
    to_fractions = np.vectorize(Fraction)
    ratios = to_fractions(inputs / targets[:, None])
    system = np.column_stack([ratios.T @ ratios, ratios.sum(axis=0)])
    for pivot in range(len(system)):
        row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], row)
        system[pivot] = row
    return system[:, -1].astype(float)


def test_linear_fit_is_stable_with_near_zero_target(spark, tiny_target_dir):
    query = f"{context_sql.listed('train')} WHERE target > 0"
    pdf = pd.DataFrame(brute_force.read_rows(query, tiny_target_dir))
    inputs = pdf[context_sql.VOLATILITY_NAMES].fillna(0).assign(one=1).to_numpy()
    expected = inputs @ exact_least_squares(inputs, pdf.target.to_numpy())
    actual = index_by_bucket(
        evaluation.weighted_linear_baseline(spark, tiny_target_dir).collect()
    )
    predictions = [actual[key].prediction for key in zip(pdf.stock_id, pdf.time_id)]
    assert predictions == approx(expected, rel=1e-5)


def test_out_of_fold_factors_are_stable_with_near_zero_target(
    spark, tiny_target_dir, tmp_path
):
    report = evaluation.cross_validation_report(
        spark, tiny_target_dir, tmp_path
    ).collect()
    oof_pdf = pd.read_parquet(tmp_path / "out_of_fold")
    ratios = oof_pdf.prediction / oof_pdf.factor / oof_pdf.target
    for row in report:
        train_ratios = ratios[oof_pdf.fold != row.fold]
        assert row.factor == approx(
            train_ratios.sum() / (train_ratios**2).sum(), rel=1e-9, abs=0
        )


def test_all_families_are_scored_in_one_pass_after_one_join(spark, odd_dir):
    data = MarketData(spark, odd_dir)
    features_df = materialize(load_listed_features(data, "test"))
    forecasts_df = SavedModels(data).fold_forecasts(features_df, FAMILIES)
    plan = forecasts_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("Join [time_id")) == (1, 1)


def nodes(*splits) -> pd.DataFrame:
    """Build one decision stump per split, with leaf values 1 (left) and 10 (right)."""
    rows = []
    for tree, split in enumerate(splits):
        rows.append((1, tree, 0, *split, 7, 3, 1.0, 0.0))
        rows += [
            (1, tree, n, "leaf", "", 0, [], False, -1, -1, 0, x)
            for n, x in ((7, 1), (3, 10))
        ]
    return pd.DataFrame(rows, columns=TREE_NODE_SCHEMA.names)


@pytest.mark.parametrize(("missing_left", "at_gap"), [(True, 1), (False, 10)])
def test_splits_route_ties_left_and_missing_values_in_default_direction(
    missing_left, at_gap
):
    numeric = Forest.from_nodes(nodes(("numeric", "x", 2.0, [], missing_left)), ["x"])
    category = Forest.from_nodes(
        nodes(("category", "stock_id_idx", 0, [0, 2], missing_left)), []
    )
    values = np.array([0, 2, 3, 500, np.nan])
    assert numeric.predict(np.zeros(5), values[:, None]).tolist() == [
        1,
        1,
        10,
        10,
        at_gap,
    ]
    assert category.predict(values, np.zeros((5, 0))).tolist() == [1, 1, 10, 10, at_gap]


def test_split_on_unknown_feature_raises():
    with pytest.raises(ValueError, match="unknown features"):
        Forest.from_nodes(nodes(("numeric", "y", 2.0, [], True)), ["x"])
