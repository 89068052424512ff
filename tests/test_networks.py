"""Tests for the neural network architectures and their data-parallel training."""

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tickloom.models import descent
from tickloom.models.attentive import AttentiveDesign, sparsemax
from tickloom.models.descent import (
    DescentSettings,
    _LocalTrainer,
    _TrainingArrays,
    train_folds,
)
from tickloom.models.factorized import FactorizedDesign
from tickloom.models.layers import SELU_FLOOR, SELU_SCALE, selu, silu
from tickloom.models.networks import AutoencoderDesign, EmbeddingDesign, Network
from tickloom.models.weight_arrays import FittedDesign
from tickloom.schema import BUCKET_SCHEMA, DOUBLE, DOUBLES, INT, build_schema
from tickloom.sources.storage import local_table

DESIGNS = [
    design_cls(n_stocks=5, n_features=6)
    for design_cls in (
        EmbeddingDesign,
        AutoencoderDesign,
        AttentiveDesign,
        FactorizedDesign,
    )
]


def random_case(design):
    rng = np.random.default_rng(1)
    initial = design.initial_weights(rng, 0.3)
    weights = {
        name: array + rng.normal(0, 0.1, array.shape) for name, array in initial.items()
    }
    return rng, weights, rng.integers(0, 5, 20), rng.normal(0, 0.3, (20, 6))


def reconstruction_loss(weights, index) -> float:
    standardized = (index[:, None] - 2) / (5 / 12**0.5)
    latent, _ = silu(standardized @ weights["layer0"] + weights["layer0_bias"])
    logits = latent @ weights["decoder"] + weights["decoder_bias"]
    return np.mean(
        np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(index)), index]
    )


@pytest.mark.parametrize("design", DESIGNS, ids=lambda design: design.family)
def test_gradients_match_finite_differences(design):
    rng, weights, index, features = random_case(design)
    grad_output = rng.normal(size=len(index))

    def compute_loss(params) -> float:
        aux_loss = reconstruction_loss(params, index) if "decoder" in params else 0
        return design.forward(index, features, params, {})[0] @ grad_output + aux_loss

    grads = {name: np.zeros_like(array) for name, array in weights.items()}
    design.forward(index, features, weights, grads)[1](grad_output)
    for name, w in weights.items():
        eps = rng.normal(0, 1e-7, w.shape)
        delta = compute_loss(weights | {name: w + eps}) - compute_loss(
            weights | {name: w - eps}
        )
        assert 2 * np.sum(grads[name] * eps) == approx(delta, rel=1e-3, abs=1e-14), name


@pytest.mark.parametrize("design", DESIGNS, ids=lambda design: design.family)
def test_export_round_trip_preserves_predictions(design):
    _, weights, index, features = random_case(design)
    exported_pdf = design.export(weights).to_pandas().sample(frac=1, random_state=0)
    if "unit" in exported_pdf:
        model = Network.from_units(exported_pdf)
    else:
        model = FittedDesign.from_arrays(exported_pdf, type(design))
    assert model.predict(index, features) == approx(
        design.forward(index, features, weights, {})[0]
    )


def test_sparsemax_matches_known_values():
    mask, _ = sparsemax(np.array([[1.0, 0.8, -1.0], [5.0, 0.0, 0.0], [2.0, 2.0, 2.0]]))
    assert mask == approx(np.array([[0.6, 0.4, 0], [1, 0, 0], [1 / 3] * 3]))


def test_training_keeps_best_epoch_and_is_independent_of_fan_in(spark):
    rng = np.random.default_rng(2)
    inputs = rng.normal(0, 0.2, (900, 6))
    folds = np.arange(900) % 5 + 1
    target = 0.003 * np.exp(3 * inputs[:, 0] + rng.normal(0, 0.2, 900))
    rows = zip(
        [0] * 900,
        range(900),
        folds.tolist(),
        target.tolist(),
        [0] * 900,
        inputs.tolist(),
    )
    schema = build_schema(
        BUCKET_SCHEMA, fold=INT, target=DOUBLE, stock_id_idx=INT, features=DOUBLES
    )
    design = EmbeddingDesign(1, 6)
    settings = DescentSettings(max_epochs=30, patience=2, learning_rate=0.01)

    df = local_table(spark, rows, schema)
    tree_settings = replace(settings, fan_in=2, max_epochs=2)
    ((fold, weights, curve),) = train_folds(df, 5, [3], design, settings)
    ((_, _, tree_curve),) = train_folds(df, 5, [3], design, tree_settings)

    held_out = folds == fold
    errors = [epoch.valid_rmspe for epoch in curve]
    forecast = design.forward(np.zeros(180, int), inputs[held_out], weights, {})[0]
    assert brute_force.rmspe(target[held_out], forecast) == approx(
        min(errors), rel=1e-4
    )
    assert min(errors) < 0.5 * brute_force.best_constant_rmspe(target)
    assert len(errors) == np.argmin(errors) + 1 + settings.patience
    assert np.array(tree_curve) == approx(np.array(curve[:2]), rel=1e-3)


def test_epoch_collects_one_weight_set_per_fold_regardless_of_shard_count(
    spark, monkeypatch
):
    df = spark.range(120).selectExpr(
        "0L AS stock_id",
        "id AS time_id",
        "int(id % 5 + 1) AS fold",
        "(1 + id % 7) / 1e3 AS target",
        "0 AS stock_id_idx",
        "array(id % 7 / 7) AS features",
    )
    tables, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df), "toArrow", lambda x: tables.append(to_arrow(x)) or tables[-1]
    )
    list(train_folds(df, 6, [3], EmbeddingDesign(1, 1), DescentSettings(max_epochs=1)))
    assert [table["trained"].to_pylist() for table in tables] == [[96], [96]]


def test_map_in_arrow_is_called_once_regardless_of_epoch_count(spark, monkeypatch):
    df = spark.range(4).selectExpr(
        "0L AS stock_id",
        "id AS time_id",
        "int(id % 2 + 1) AS fold",
        "(1 + id) / 1e3 AS target",
        "0 AS stock_id_idx",
        "array(id / 4) AS features",
    )
    calls, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *x: calls.append(x) or map_in_arrow(*x)
    )
    settings = DescentSettings(max_epochs=2)
    ((_, _, curve),) = train_folds(df, 6, [1], EmbeddingDesign(1, 1), settings)
    assert (len(curve), len(calls)) == (2, 1)


def test_concurrent_folds_do_not_block_and_match_single_job_training(
    spark, monkeypatch
):
    df = spark.range(120).selectExpr(
        "0L AS stock_id",
        "id AS time_id",
        "int(id % 5 + 1) AS fold",
        "(1 + id % 7) / 1e3 AS target",
        "0 AS stock_id_idx",
        "array(id % 7 / 7) AS features",
    )
    train_args = (
        df,
        2,
        [1, 2],
        AttentiveDesign(1, 1),
        DescentSettings(max_epochs=2, batch_size=16),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    single_job_results = list(train_folds(*train_args))
    second_fold_done = threading.Event()
    run_epoch = descent._run_epoch

    def block_first_fold(spark, shards, trainer, runs, epoch):
        assert runs[0].fold == 2 or second_fold_done.wait(300)
        return run_epoch(spark, shards, trainer, runs, epoch)

    monkeypatch.setattr(descent, "_run_epoch", block_first_fold)
    results = train_folds(*train_args, tasks_per_core=2)
    for (fold, weights, curve), expected in zip(
        results, single_job_results[::-1], strict=True
    ):
        second_fold_done.set()
        assert (fold, curve) == (expected[0], expected[2])
        np.testing.assert_equal(weights, expected[1])


def test_optimizer_matches_reference_adam_exactly():
    design = EmbeddingDesign(1, 6)
    rng = np.random.default_rng(4)
    block = np.hstack([np.zeros((12, 2)), rng.uniform(0.1, 0.5, (12, 7))]).astype(
        np.float32
    )
    data = _TrainingArrays.unpack([block[:5], block[5:]])
    weights = design.initial_weights(rng, 0.3)
    shapes = {name: array.shape for name, array in weights.items()}
    trainer = _LocalTrainer(design, shapes, DescentSettings(batch_size=4))
    params = np.concatenate(
        [array.ravel() for array in weights.values()], dtype=np.float32
    )
    trained_params, _ = trainer.descend(
        data, np.arange(12), params, 0.01, np.random.default_rng(5)
    )

    m = v = np.zeros_like(params)
    for step, batch in enumerate(
        np.random.default_rng(5).permutation(12).reshape(3, 4), start=1
    ):
        grad = np.zeros_like(params)
        target = block[batch, 2]
        inputs = np.zeros(4, int), block[batch, 3:]
        pred, backward = design.forward(
            *inputs, trainer.unflatten(params), trainer.unflatten(grad)
        )
        errors = pred / target - 1
        backward(errors / (math.sqrt(4 * float(errors @ errors)) + 1e-12) / target)
        m = m + 0.1 * (grad - m)
        v = v + 0.001 * (grad * grad - v)
        step_size = 0.01 * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        params = params - step_size * m / (np.sqrt(v) + 1e-8)
    assert np.array_equal(trained_params, params)


def test_activations_match_reference_formulas_exactly():
    x = np.float32([-200, -80, -3.5, -1e-3, 0, 1e-3, 0.7, 200])
    grad = x[::-1] + 1
    sigmoid = 1 / (1 + np.exp(np.minimum(-x, 80)))
    y, backward = silu(x)
    assert np.array_equal(
        [y, backward(grad)], [x * sigmoid, grad * (sigmoid + y * (1 - sigmoid))]
    )
    y, backward = selu(x)
    negative_branch = (np.exp(np.minimum(x, 0)) - 1) * SELU_FLOOR
    assert np.array_equal(y, np.where(x > 0, SELU_SCALE * x, negative_branch))
    assert np.array_equal(
        backward(grad), grad * np.where(x > 0, SELU_SCALE, y + SELU_FLOOR)
    )


@pytest.mark.parametrize("kind", [EmbeddingDesign, FactorizedDesign])
def test_stock_indicators_get_no_gradient(kind):
    design = kind(n_stocks=5, n_features=6)
    _, weights, index, features = random_case(design)
    grads = {name: np.zeros_like(array) for name, array in weights.items()}
    assert (
        design.forward(index, features, weights, grads)[1](np.ones(len(index))).size
        == 0
    )
    assert all(grad.any() for grad in grads.values())
