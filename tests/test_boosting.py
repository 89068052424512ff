"""Check boosting, pruning and refitting against reference formulas on synthetic data with known effects."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from tests import brute_force
from tickloom.models.boosting import (
    BoostingSettings,
    FoldBooster,
    TreeTrainingData,
    steps_to_model,
)
from tickloom.models.forecasts import with_held_out_forecast
from tickloom.models.pruning import Node, prune_tree
from tickloom.models.refit import RefitSettings, refit_leaves
from tickloom.models.validation import RmspeEvaluator
from tickloom.schema import BUCKET_SCHEMA, DOUBLE, DOUBLES, INT, build_schema
from tickloom.sources.storage import local_table

FEATURE_NAMES = ["noise", "x", "y"]
SCHEMA = build_schema(
    BUCKET_SCHEMA, fold=INT, target=DOUBLE, stock_id_idx=INT, features=DOUBLES
)
SETTINGS = BoostingSettings(
    trees=5,
    learning_rate=0.5,
    max_depth=5,
    max_leaves=9,
    l2_penalty=50_000,
    feature_share=1,
    min_leaf_rows=3,
    stage_trees=2,
    partition_rows=400,
)


def make_rows_with_missing_values() -> list[dict]:
    """Generate rows where null x behaves like high x, null y like low y, and a null stock like stock 1."""
    rng, rows = np.random.default_rng(5), []
    for i in range(900):
        x, y = (
            rng.choice([rng.integers(-9, 9) / 7, None], p=[0.8, 0.2]) for _ in range(2)
        )
        stock_idx = rng.choice([0, 1, 2, None])
        signal = (
            2
            + (stock_idx in (1, None))
            + 3 * (x is None or x > 0)
            + 2 * (y is not None and y > 0)
        )
        inputs = {"stock_id_idx": stock_idx, "noise": rng.normal(), "x": x, "y": y}
        rows.append(
            {"fold": i % 5 + 1, "target": signal * rng.lognormal(-6, 0.05)} | inputs
        )
    return [*rows, rows[0] | {"stock_id_idx": 4}, rows[0] | {"noise": None}]


ROWS = make_rows_with_missing_values()


@pytest.fixture(scope="module")
def data(spark) -> TreeTrainingData:
    rows = [
        (
            0,
            time_id,
            row["fold"],
            row["target"],
            row["stock_id_idx"],
            [row[name] for name in FEATURE_NAMES],
        )
        for time_id, row in enumerate(ROWS)
    ]
    return TreeTrainingData.of(
        local_table(spark, rows, SCHEMA), FEATURE_NAMES, SETTINGS
    )


@pytest.fixture(scope="module")
def steps(data) -> list:
    return FoldBooster(data, 1, SETTINGS).all_steps()


def test_exported_nodes_reproduce_fitted_tree_forecasts(steps):
    """Errors computed from binned rows during training match a plain traversal of the exported trees."""
    forecasts = np.zeros(len(ROWS))
    targets, folds = (
        np.array([row[name] for row in ROWS]) for name in ("target", "fold")
    )
    for step in steps:
        (tree,) = brute_force.group_trees_by_fold(step.nodes.to_pylist())[1]
        forecasts += [brute_force.find_leaf(tree, row)["leaf_value"] for row in ROWS]
        errors = [
            brute_force.rmspe(targets[mask], forecasts[mask])
            for mask in (folds != 1, folds == 1)
        ]
        assert [step.train_rmspe, step.valid_rmspe] == approx(errors, rel=1e-9)
    assert set(steps_to_model(steps)["kind"].to_pylist()) == {
        "numeric",
        "category",
        "leaf",
    }


def test_each_tree_reduces_validation_error(steps):
    errors = [
        brute_force.best_constant_rmspe(
            [row["target"] for row in ROWS if row["fold"] == 1]
        )
    ]
    errors += [step.valid_rmspe for step in steps]
    assert np.all(np.diff(errors) < 0) and errors[-1] < 0.1


def test_splits_learn_missing_value_direction(steps):
    splits = steps[0].nodes.to_pandas().sort_values("gain").groupby("feature").last()
    assert (splits.missing_left["x"], splits.missing_left["y"]) == (False, True)
    assert splits.threshold["x"] == splits.threshold["y"] == approx(1 / 14)
    stock_split = splits.loc["stock_id_idx"]
    assert stock_split.missing_left == (1 in stock_split.left_categories)


def test_leaves_respect_max_leaves_and_match_reference_values(steps):
    trees = brute_force.group_trees_by_fold(steps_to_model(steps).to_pylist())[1]
    leaves = [
        node for tree in trees for node in tree.values() if node["kind"] == "leaf"
    ]
    assert pd.DataFrame(leaves).groupby("tree").size().max() == SETTINGS.max_leaves
    train_rows = [row for row in ROWS if row["fold"] != 1]
    expected = brute_force.refitted(
        trees, train_rows, SETTINGS.learning_rate, SETTINGS.l2_penalty
    )
    assert [leaf["leaf_value"] for leaf in leaves] == approx(
        [leaf[-1] for leaf in expected]
    )


def test_learns_stock_effect_with_fewer_rows_than_stocks(spark):
    df = spark.range(60).selectExpr(
        "0L AS stock_id",
        "id AS time_id",
        "int(id % 5 + 1) AS fold",
        "array(1, 5, 2)[id % 3] / 1e3 AS target",
        "int(id % 3 * 55) AS stock_id_idx",
        "array(0D) AS features",
    )
    settings = replace(SETTINGS, trees=2, learning_rate=1.0, l2_penalty=1.0)
    data = TreeTrainingData.of(df, ["x"], settings)
    forest = data.forest(steps_to_model(FoldBooster(data, 2, settings).all_steps()))
    assert RmspeEvaluator().evaluate(with_held_out_forecast(df, {2: forest})) < 1e-6


def test_settings_reject_models_too_large_to_load():
    with pytest.raises(ValueError, match="nodes"):
        BoostingSettings(max_depth=12, max_leaves=4096)


def test_pruning_keeps_splits_by_gain_then_node_id():
    """Node 5 has the highest gain, but its parent, node 2, loses the tie-break to node 1."""
    tree = {node_id: Node(node_id, leaf_value=1.0) for node_id in range(9)}
    for node_id, left, gain in [(0, 1, 1.0), (1, 3, 2.0), (2, 5, 2.0), (5, 7, 9.0)]:
        tree[node_id] = Node(
            node_id, "numeric", left_node=left, right_node=left + 1, gain=gain
        )
    leaves = [
        [n.node for n in prune_tree(tree, limit) if n.kind == "leaf"]
        for limit in (1, 3, 9)
    ]
    assert leaves == [[0], [2, 3, 4], [3, 4, 6, 7, 8]]


@pytest.mark.parametrize("block_leaves", [512, 20])
def test_block_refit_matches_sequential_refit(spark, data, steps, block_leaves):
    nodes = steps_to_model(steps)
    nodes = pa.concat_tables(
        [nodes, nodes.set_column(0, "fold", [np.int32([4] * len(nodes))])]
    )
    settings = RefitSettings(0.3, 1e6, block_leaves)
    refitted = refit_leaves(
        spark.createDataFrame(nodes), data.rows, FEATURE_NAMES, settings
    )
    leaves = refitted.where("kind = 'leaf'").select(
        "fold", "tree", "node", "n_rows", "leaf_value"
    )
    expected = [
        leaf
        for fold, trees in brute_force.group_trees_by_fold(nodes.to_pylist()).items()
        for leaf in brute_force.refitted(
            trees, [r for r in ROWS if r["fold"] != fold], 0.3, 1e6
        )
    ]
    np.testing.assert_allclose(sorted(leaves.collect()), expected, rtol=0, atol=1e-14)
