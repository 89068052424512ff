"""A factorization machine (Rendle, ICDM 2010) on one-hot encoded stocks and normalised features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.models.layers import (
    LayerOutput,
    Weights,
    dense,
    one_hot_encode,
    init_output_layer,
    sigmoid,
)
from tickloom.models.weight_arrays import FittedDesign


@dataclass(frozen=True)
class FactorizedDesign:
    """Linear terms plus pairwise interactions weighted by dot products of learned latent vectors.

    A sigmoid keeps the forecast positive; at typical volatility values it is nearly exponential.
    """

    n_stocks: int
    n_features: int
    factors: int = 16

    family = "factorized"

    def initial_weights(self, rng: np.random.Generator, baseline: float) -> Weights:
        n_inputs = self.n_stocks + self.n_features
        vectors = rng.normal(0, 0.01, (n_inputs, self.factors))
        return {"vectors": vectors} | init_output_layer(
            rng, "linear", n_inputs, baseline
        )

    def forward(
        self, stock_index, matrix, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        x = np.hstack(
            [one_hot_encode(stock_index, self.n_stocks, matrix.dtype), matrix]
        )
        vectors, x_squared = weights["vectors"], x * x
        linear, linear_backward = dense(x, "linear", weights, grads, learned=0)
        factor_sums = x @ vectors
        interactions = (
            (factor_sums * factor_sums).sum(axis=1)
            - x_squared @ (vectors * vectors).sum(axis=1)
        ) / 2
        forecast, sigmoid_backward = sigmoid(linear[:, 0] + interactions)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = sigmoid_backward(grad)[:, None]
            grads["vectors"] += (
                x.T @ (grad * factor_sums) - (x_squared.T @ grad) * vectors
            )
            return linear_backward(grad)

        return forecast, backward

    def export(self, weights: Weights) -> pa.Table:
        return FittedDesign(self, weights).to_arrays()
