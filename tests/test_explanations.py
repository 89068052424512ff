"""Check tree feature contributions and network feature reliance against reference implementations."""

import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from tests import brute_force, markets
from tickloom.models import reliance
from tickloom.models.contributions import with_contributions
from tickloom.models.ensemble import SavedModels
from tickloom.models.layers import ACTIVATIONS, init_dense_layer
from tickloom.models.networks import EmbeddingDesign, Network
from tickloom.models.reliance import feature_reliance
from tickloom.models.trees import Forest
from tickloom.plans import context_sql, explanations
from tickloom.schema import DOUBLE, DOUBLES, INT, TREE_NODE_SCHEMA, build_schema
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import local_table

INPUT_SCHEMA = build_schema(target=DOUBLE, stock_id_idx=INT, features=DOUBLES)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    tables = dict.fromkeys(markets.make_edge_case_market(), [])
    return markets.write(
        tmp_path_factory.mktemp("empty"), tables, models_from=sample_dir
    )


def leaf(node_id: int, value: float) -> tuple:
    return (1, 0, node_id, "leaf", "", 0.0, [], False, -1, -1, 0.0, value)


def forest(*nodes: tuple) -> Forest:
    return Forest.from_nodes(
        pd.DataFrame(nodes, columns=TREE_NODE_SCHEMA.names), ["a", "b"]
    )


def test_contributions_match_hand_computed_values(spark):
    b_split = (1, 0, 0, "numeric", "b", 1.0, [], False, 1, 2, 1.0, 0.0)
    stock_split = (1, 0, 2, "category", "stock_id_idx", 0.0, [3], True, 3, 4, 1.0, 0.0)
    two_split_forest = forest(
        b_split, leaf(1, 0.0), stock_split, leaf(3, 4.0), leaf(4, 16.0)
    )
    forests = [two_split_forest, forest(leaf(0, 2.0))]
    rows = [(1, 3, [0, 1]), (2, 3, [0, 2]), (3, None, [0, None]), (4, 7, [0, 2])]
    contributions = with_contributions(
        local_table(spark, rows, INPUT_SCHEMA).repartition(7), forests
    )
    assert [row[1:] for row in sorted(contributions.collect())] == [
        (1.0, 4.0, [0.0, 0.0, -3.0]),
        (3.0, 4.0, [-2.0, 0.0, 1.0]),
        (3.0, 4.0, [-2.0, 0.0, 1.0]),
        (9.0, 4.0, [4.0, 0.0, 1.0]),
    ]


def test_reliance_matches_brute_force_ablation(spark, odd_dir):
    normalizers = brute_force.read_rows(
        "saved_normalizers ORDER BY feature_no", odd_dir
    )
    train_rows = brute_force.read_indexed_rows(
        context_sql.dense_features_sql("train"), odd_dir
    ).values()
    labeled_rows = [row for row in train_rows if 0 < (row["target"] or 0) < np.inf]
    features = pd.DataFrame(
        brute_force.normalize_row(row, normalizers) for row in labeled_rows
    )
    stock_idx = np.array([row["stock_id_idx"] or 0 for row in labeled_rows])
    saved_models = SavedModels(MarketData(spark, odd_dir))
    networks = {
        family: saved_models.load(family).values()
        for family in ("embedding", "autoencoder")
    }

    def compute_rmspe(family: str, inputs: pd.DataFrame) -> float:
        forecasts = [
            network.predict(stock_idx, inputs.to_numpy())
            for network in networks[family]
        ]
        return brute_force.rmspe(
            [row["target"] for row in labeled_rows], np.mean(forecasts, axis=0)
        )

    rows = explanations.network_feature_reliance(spark, odd_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 2 * 176
    for family, feature, *metrics in rows:
        baseline = compute_rmspe(family, features)
        ablated = compute_rmspe(
            family, features.assign(**{feature: features[feature].mean()})
        )
        assert metrics == approx(
            [len(labeled_rows), baseline, ablated, ablated - baseline], abs=1e-7
        )


def test_constant_feature_has_zero_reliance(spark):
    rng = np.random.default_rng(3)
    design = EmbeddingDesign(n_stocks=2, n_features=2)
    families = {
        "embedding": [Network(design.initial_weights(rng, 0.003), design.activations)]
    }
    df = local_table(
        spark, [(0.003, 1, [0.1, x]) for x in rng.normal(size=999)], INPUT_SCHEMA
    )
    constant, varying = sorted(
        feature_reliance(df, families, ["constant", "varying"]).collect()
    )
    assert (constant.n_rows, constant.increase) == (999, 0.0)
    assert varying.increase != 0


def random_network(
    activation: str, hidden: tuple = (24, 40, 8), seed: int = 0
) -> Network:
    """Build a randomly initialized network for two stocks and three features."""
    rng = np.random.default_rng(seed)
    weights = init_dense_layer(rng, "layer0", 2, 4)
    for layer, shape in enumerate(pairwise((7, *hidden, 1)), start=1):
        weights |= init_dense_layer(rng, f"layer{layer}", *shape)
    weights = {
        name: array + rng.normal(0, 0.05, array.shape)
        for name, array in weights.items()
    }
    return Network(weights, ["identity", *[activation] * len(hidden), "sigmoid"])


def random_inputs(n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate targets, stock indexes and three features, the first of which is constant."""
    rng = np.random.default_rng(1)
    features = np.column_stack([np.full(n_rows, 0.25), rng.normal(0, 0.3, (n_rows, 2))])
    return rng.uniform(0.4, 0.8, n_rows), rng.integers(0, 2, n_rows), features


def reference_ablation_errors(networks, target, stock_idx, features) -> list[float]:
    """Return the baseline RMSPE, then the RMSPE with each feature in turn replaced by its mean."""
    variants = [
        np.where(np.arange(3) == col_idx, features.mean(axis=0), features)
        for col_idx in range(-1, 3)
    ]
    forecasts = (
        np.mean([net.predict(stock_idx, x) for net in networks], axis=0)
        for x in variants
    )
    return [brute_force.rmspe(target, forecast) for forecast in forecasts]


@pytest.mark.parametrize("hidden", [(), (24, 40, 8)])
@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_only_rounding_sensitive_rows_use_double_precision(
    monkeypatch, activation, hidden
):
    networks, (target, stock_idx, features) = [
        random_network(activation, hidden)
    ], random_inputs(2000)
    target[[5, 1500]] = 0.01
    float64_inputs = []
    original_fn = reliance.forecasts_without
    monkeypatch.setattr(
        reliance,
        "forecasts_without",
        lambda *args: float64_inputs.append(args[2]) or original_fn(*args),
    )
    batch = pa.record_batch([target, stock_idx, features.tolist()], INPUT_SCHEMA.names)
    squared_errors = reliance._squared_errors(
        batch, networks, features.mean(axis=0), quick=True
    )
    assert np.array_equal(np.vstack(float64_inputs), features[[5, 1500]])
    expected = reference_ablation_errors(networks, target, stock_idx, features)
    assert list(np.sqrt(squared_errors / 2000)) == approx(expected, abs=1e-7)


@pytest.mark.parametrize("least_target", [0.4, 1e-6])
def test_reliance_matches_brute_force_ablation_on_large_input(spark, least_target):
    networks = [random_network("silu"), random_network("selu", seed=1)]
    target, stock_idx, features = random_inputs(12_000)
    target[0] = least_target
    df = local_table(
        spark, zip(target.tolist(), stock_idx.tolist(), features.tolist()), INPUT_SCHEMA
    )
    report = sorted(
        feature_reliance(df, {"mixed": networks}, ["a", "b", "c"]).collect()
    )
    baseline, *ablated = reference_ablation_errors(
        networks, target, stock_idx, features
    )
    assert [row.base_rmspe for row in report] == approx([baseline] * 3, rel=1e-12)
    assert [row.rmspe for row in report] == approx(ablated, abs=1e-7)
    assert (report[0].n_rows, report[0].increase) == (12_000, 0.0)


def test_explanations_are_empty_without_requests(spark, empty_dir):
    assert explanations.explain_tree_forecasts(spark, empty_dir).isEmpty()


def test_reliance_reports_null_errors_for_all_features_without_labels(spark, empty_dir):
    rows = explanations.network_feature_reliance(spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, None, None, None)] * 2 * 176
