"""A TabNet-style network in which each decision step selects a few input features per row.

The design follows Arik and Pfister, "Attentive Interpretable Tabular Learning" (AAAI 2021). Inputs
are already normalised, so it omits batch normalisation, whose statistics would vary across
partitions.

Learned masks are 0 for nearly all inputs, so each step computes only on the active columns: those
that at least one row in the batch may select. The others contribute exactly 0 to its sums and
gradients. Arrays are column-major, so each half of a layer and each active column is contiguous.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.models.layers import (
    LayerOutput,
    Weights,
    dense,
    init_dense_layer,
    init_output_layer,
    sigmoid,
)
from tickloom.models.weight_arrays import FittedDesign
from tickloom.operators.scaling import MAX_SCORE

# Scales a residual sum so that its variance matches that of a single branch.
_BRANCH = 0.5**0.5
# Number of top-scoring columns in a batch used to get a lower bound on each row's cutoff.
_LEADING = 32
# Scores within this margin below the bound stay active, as rounding may give them nonzero weight.
_MARGIN = 1e-3
# Matrix products with fewer columns are barely faster and round differently from wide ones.
_MIN_COLUMNS = 16
_ALL = slice(None)


def _sparsemax_threshold(scores: np.ndarray) -> np.ndarray:
    """Return the per-row threshold t for which max(scores - t, 0) sums to 1."""
    # Transpose to one row per rank: adding whole rows is much faster than a row-wise `cumsum`.
    totals = np.sort(np.ascontiguousarray(scores), axis=1).T[::-1].copy()
    for previous, current in pairwise(totals):
        current += previous
    totals -= 1
    totals /= np.arange(1, len(totals) + 1, dtype=scores.dtype)[:, None]
    return totals.max(axis=0)[:, None]


def _in_play(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted active column indices and the per-row cutoffs.

    The active columns include every column with a nonzero `sparsemax` weight in any row. Adding
    columns can only raise a cutoff, so any score below the top columns' cutoff gets weight 0.
    """
    gaps = (scores.max(axis=1, keepdims=True) - scores).min(axis=0, initial=np.inf)
    ranked_columns = np.argsort(gaps)
    cutoff = _sparsemax_threshold(scores[:, ranked_columns[:_LEADING]])
    is_active = ~(scores < cutoff - _MARGIN).all(axis=0)
    if is_active[ranked_columns[_LEADING:]].any():
        cutoff = _sparsemax_threshold(scores[:, is_active])
    is_active[ranked_columns[:_MIN_COLUMNS]] = True
    return np.flatnonzero(is_active), cutoff


def _scatter_columns(values: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """Scatter `values` into the given `columns` of a zero matrix with `width` columns."""
    result = np.zeros((len(values), width), values.dtype)
    result[:, columns] = values
    return result


def sparsemax(
    scores: np.ndarray, cutoff: np.ndarray | None = None, widen: Callable = np.asarray
) -> LayerOutput:
    """Compute sparse weights that sum to 1 per row (Martins and Astudillo, 2016).

    If `scores` holds only the active columns, `widen` scatters them back to full width, so that
    the rounding of a row's sum does not depend on which columns other rows select.
    """
    mask = scores - (_sparsemax_threshold(scores) if cutoff is None else cutoff)
    np.maximum(mask, np.zeros_like(mask), out=mask)

    def backward(grad: np.ndarray) -> np.ndarray:
        support = (mask > 0).astype(mask.dtype)
        mean = widen(grad * support).sum(axis=1, keepdims=True) / support.sum(
            axis=1, keepdims=True
        )
        return (grad - mean) * support

    return mask, backward


def _matmul_column_major(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `x @ matrix`, where `x` and the result are column-major."""
    return (np.ascontiguousarray(matrix).T @ x.T).T


def _append_bias_column(x: np.ndarray) -> np.ndarray:
    """Return row-major `x` plus a column of ones, so one matmul gives weight and bias gradients."""
    x_with_bias = np.empty((len(x), x.shape[1] + 1), x.dtype)
    x_with_bias[:, :-1], x_with_bias[:, -1] = x, 1
    return x_with_bias


def _attention_mask(
    attention: np.ndarray,
    prior: np.ndarray | None,
    name: str,
    weights: Weights,
    grads: Weights,
) -> tuple[np.ndarray, np.ndarray, Callable]:
    """Return the active columns, their mask and the backward function.

    The backward function takes the gradients of the mask and of the full-width prior, accumulates
    into the latter in place, and returns the gradient of `attention`.
    """
    scores = _matmul_column_major(attention, weights[name])
    scores += weights[f"{name}_bias"]
    weighted = scores if prior is None else prior * scores
    columns, cutoff = _in_play(weighted)
    widen = partial(_scatter_columns, columns=columns, width=scores.shape[1])
    mask, mask_backward = sparsemax(weighted[:, columns], cutoff, widen)
    scores = scores[:, columns]

    def backward(d_mask: np.ndarray, d_prior: np.ndarray) -> np.ndarray:
        grad = mask_backward(d_mask)
        if prior is not None:
            d_prior[:, columns] += grad * scores
            grad *= prior[:, columns]
        d_layer = _append_bias_column(attention).T @ grad
        grads[name][:, columns] += d_layer[:-1]
        grads[f"{name}_bias"][columns] += d_layer[-1]
        return _matmul_column_major(grad, weights[name].T[columns])

    return columns, mask, backward


def _glu_layer(
    x: np.ndarray,
    name: str,
    weights: Weights,
    grads: Weights,
    columns: np.ndarray | slice = _ALL,
    learned: int | None = None,
) -> LayerOutput:
    """Apply a gated linear unit, whose second half gates the first. See `dense` for `learned`.

    `x` holds only the inputs in `columns`; the others are treated as 0.
    """
    matrix = weights[name][columns]
    x_with_bias = _append_bias_column(x)
    linear = (
        np.asfortranarray(x_with_bias[:, :-1] @ matrix)
        if columns is _ALL
        else _matmul_column_major(x, matrix)
    )
    linear += weights[f"{name}_bias"]
    width = linear.shape[1] // 2
    value = linear[:, :width]
    gate = sigmoid(linear.T[width:])[0].T

    def backward(grad: np.ndarray) -> np.ndarray:
        d_linear = np.empty_like(linear)
        d_value = d_linear[:, :width]
        d_gate = d_linear[:, width:]
        np.multiply(grad, value, out=d_gate)
        d_gate *= gate
        d_gate *= np.subtract(1, gate, out=d_value)
        np.multiply(grad, gate, out=d_value)
        d_layer = x_with_bias.T @ d_linear
        grads[name][columns] += d_layer[:-1]
        grads[f"{name}_bias"] += d_layer[-1]
        return _matmul_column_major(d_linear, matrix[:learned].T)

    return value * gate, backward


def _feature_transformer(
    x: np.ndarray, step: int, weights: Weights, grads: Weights, **first
) -> LayerOutput:
    """Apply two shared and two step-specific GLU layers, with skip connections."""
    x, first_backward = _glu_layer(x, "shared0", weights, grads, **first)
    backward_fns = []
    for name in ("shared1", f"step{step}_0", f"step{step}_1"):
        branch, branch_backward = _glu_layer(x, name, weights, grads)
        x += branch
        x *= _BRANCH
        backward_fns.append(branch_backward)

    def backward(grad: np.ndarray) -> np.ndarray:
        for branch_backward in reversed(backward_fns):
            grad = grad * _BRANCH
            grad += branch_backward(grad)
        return first_backward(grad)

    return x, backward


@dataclass(frozen=True)
class AttentiveDesign:
    """Architecture of the attentive network.

    `relaxation` controls feature reuse across steps. At 1, a fully used input is excluded from
    later steps.
    """

    n_stocks: int
    n_features: int
    decision_width: int = 17
    attention_width: int = 16
    steps: int = 2
    relaxation: float = 2.0

    family = "attentive"

    def initial_weights(self, rng: np.random.Generator, baseline: float) -> Weights:
        n_inputs = 1 + self.n_features
        width = self.decision_width + self.attention_width
        weights = {"stock": rng.normal(0, 0.1, self.n_stocks)}
        weights |= init_dense_layer(rng, "shared0", n_inputs, 2 * width, gain=4.0)
        weights |= init_dense_layer(rng, "shared1", width, 2 * width)
        for step in range(self.steps + 1):
            weights |= init_dense_layer(rng, f"step{step}_0", width, 2 * width)
            weights |= init_dense_layer(rng, f"step{step}_1", width, 2 * width)
            if step:
                weights |= init_dense_layer(
                    rng, f"attend{step}", self.attention_width, n_inputs, gain=0.02
                )
        return weights | init_output_layer(rng, "output", self.decision_width, baseline)

    def _left(self, columns: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the factor by which a step's mask scales each input's prior."""
        prior_scale = np.full(
            (len(mask), 1 + self.n_features), self.relaxation, mask.dtype, order="F"
        )
        prior_scale[:, columns] = self.relaxation - mask
        return prior_scale

    def forward(
        self, stock_index, features, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        split = self.decision_width
        x = np.column_stack([weights["stock"][stock_index], features * MAX_SCORE])
        state, initial_backward = _feature_transformer(
            x / MAX_SCORE, 0, weights, grads, learned=_MIN_COLUMNS
        )
        prior, decision, tape = None, 0, []
        for step in range(1, self.steps + 1):
            attention = state[:, split:]
            columns, mask, mask_backward = _attention_mask(
                attention, prior, f"attend{step}", weights, grads
            )
            x_active = x[:, columns]
            state, state_backward = _feature_transformer(
                mask * x_active, step, weights, grads, columns=columns
            )
            step_output = np.maximum(state[:, :split], 0)
            tape.append(
                (
                    step,
                    prior,
                    columns,
                    x_active,
                    mask,
                    step_output,
                    mask_backward,
                    state_backward,
                )
            )
            decision = decision + step_output
            if step < self.steps:
                prior_scale = self._left(columns, mask)
                prior = prior_scale if prior is None else prior * prior_scale
        decision = np.ascontiguousarray(decision)
        forecast, output_backward = dense(decision, "output", weights, grads, "sigmoid")

        def backward(grad: np.ndarray) -> np.ndarray:
            """Return the gradient of the scalar stock embedding, the only trainable input."""
            d_decision = np.asfortranarray(output_backward(grad[:, None]))
            d_attention = np.zeros_like(state[:, split:])
            d_stock = 0
            d_prior = np.zeros(x.shape, x.dtype, order="F")
            for (
                step,
                prior,
                columns,
                x_active,
                mask,
                step_output,
                mask_backward,
                state_backward,
            ) in tape[::-1]:
                d_masked = state_backward(
                    np.hstack([d_decision * (step_output > 0), d_attention])
                )
                if columns[0] == 0:
                    d_stock = d_stock + d_masked[:, 0] * mask[:, 0]
                d_mask = np.multiply(d_masked, x_active, out=d_masked)
                if step < self.steps:
                    d_mask -= (d_prior if prior is None else d_prior * prior)[
                        :, columns
                    ]
                if 1 < step < self.steps:
                    d_prior *= self._left(columns, mask)
                d_attention = mask_backward(d_mask, d_prior)
            d_initial = initial_backward(
                np.hstack([np.zeros_like(d_decision), d_attention])
            )
            d_stock += d_initial[:, 0] / MAX_SCORE
            np.add.at(grads["stock"], stock_index, d_stock)
            return d_stock

        return forecast[:, 0], backward

    def export(self, weights: Weights) -> pa.Table:
        return FittedDesign(self, weights).to_arrays()
