"""Check that the attentive network skips unnecessary work without changing forecasts or gradients."""

import numpy as np
import pytest

from tickloom.models import attentive
from tickloom.models.attentive import AttentiveDesign


def random_case(steps: int) -> tuple:
    design = AttentiveDesign(n_stocks=5, n_features=6, steps=steps)
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 5, 20), rng.normal(0, 0.3, (20, 6))
    return design, inputs, design.initial_weights(rng, 0.3)


def test_gate_inputs_are_contiguous(monkeypatch):
    (design, inputs, weights), gate_inputs, sigmoid = (
        random_case(2),
        [],
        attentive.sigmoid,
    )
    monkeypatch.setattr(
        attentive, "sigmoid", lambda x: gate_inputs.append(x) or sigmoid(x)
    )
    design.forward(*inputs, weights, {})
    assert [x.flags.c_contiguous for x in gate_inputs] == [True] * 12


@pytest.mark.parametrize("n_rows", [0, 1, 40])
def test_sparsemax_exactly_matches_cumsum_reference(n_rows):
    scores = (
        np.random.default_rng(2)
        .normal(0, 0.1, (n_rows, 177))
        .round(2)
        .astype(np.float32)
    )
    cumulative_sums = -np.sort(-scores, axis=1).cumsum(axis=1)
    threshold = ((cumulative_sums - 1) / np.arange(1, 178, dtype=np.float32)).max(
        axis=1, keepdims=True
    )
    assert np.array_equal(
        attentive.sparsemax(scores)[0], np.maximum(scores - threshold, 0)
    )


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_backward_computes_only_stock_and_weight_gradients(steps):
    (design, inputs, weights), rng = random_case(steps), np.random.default_rng(3)
    grad_output = rng.normal(size=20)
    grads = {name: np.zeros_like(x) for name, x in weights.items()}
    assert design.forward(*inputs, weights, grads)[1](grad_output).shape == (20,)
    for name, array in weights.items():
        perturbation = rng.normal(0, 1e-7, array.shape)
        loss_plus, loss_minus = (
            design.forward(*inputs, weights | {name: array + x}, {})[0] @ grad_output
            for x in (perturbation, -perturbation)
        )
        expected = pytest.approx(loss_plus - loss_minus, rel=1e-3, abs=1e-14)
        assert 2 * np.sum(grads[name] * perturbation) == expected, name


def sparse_mask_case(steps: int, stock_score: float) -> tuple:
    """Build a 177-input network whose masks select from 20 inputs, mimicking trained masks."""
    design = AttentiveDesign(n_stocks=5, n_features=176, steps=steps)
    rng = np.random.default_rng(4)
    weights = design.initial_weights(rng, 0.3)
    candidates = rng.choice(177, 30, replace=False)
    for step in range(1, steps + 1):
        weights[f"attend{step}"] *= 10
        weights[f"attend{step}_bias"][rng.choice(candidates, 20, replace=False)] = 2
        weights[f"attend{step}_bias"][0] = stock_score
    return design, (rng.integers(0, 5, 60), rng.normal(0, 0.3, (60, 176))), weights


def test_sparsemax_receives_only_active_inputs(monkeypatch):
    (design, inputs, weights), captured_scores, sparsemax = (
        sparse_mask_case(2, 0),
        [],
        attentive.sparsemax,
    )
    monkeypatch.setattr(
        attentive,
        "sparsemax",
        lambda *args: captured_scores.append(args[0]) or sparsemax(*args),
    )
    design.forward(*inputs, weights, {})
    assert [scores.shape[1] <= 20 for scores in captured_scores] == [True, True]


@pytest.mark.parametrize("steps", [1, 2, 3])
@pytest.mark.parametrize("stock_score", [0, 2])
def test_input_pruning_preserves_forecasts_and_gradients(
    steps, stock_score, monkeypatch
):
    design, inputs, weights = sparse_mask_case(steps, stock_score)

    def run_forward_backward() -> np.ndarray:
        grads = {name: np.zeros_like(x) for name, x in weights.items()}
        forecast, backward = design.forward(*inputs, weights, grads)
        backward(np.linspace(-1, 1, len(forecast)))
        return np.concatenate([forecast, *(grad.ravel() for grad in grads.values())])

    def select_all_inputs(scores: np.ndarray) -> tuple:
        return np.arange(scores.shape[1]), None

    pruned_result = run_forward_backward()
    monkeypatch.setattr(attentive, "_in_play", select_all_inputs)
    np.testing.assert_allclose(
        pruned_result, run_forward_backward(), rtol=1e-9, atol=1e-15
    )


@pytest.mark.parametrize("n_rows", [0, 1, 8, 300])
@pytest.mark.parametrize("spread", [0, 0.01, 0.1, 1, 100])
def test_input_pruning_keeps_all_inputs_with_nonzero_weight(n_rows, spread):
    scores = (
        np.random.default_rng(5)
        .normal(0, spread, (n_rows, 177))
        .round(2)
        .astype(np.float32)
    )
    (columns, threshold), mask = attentive._in_play(scores), np.zeros_like(scores)
    mask[:, columns] = attentive.sparsemax(scores[:, columns], threshold)[0]
    assert np.array_equal(mask, attentive.sparsemax(scores)[0])
