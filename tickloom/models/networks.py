"""Feed-forward networks that concatenate a learned stock embedding with the normalised features.

Layer 0 produces the embedding. Networks are stored as a table with one row per unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.matrices import from_matrix
from tickloom.models.layers import (
    LayerOutput,
    Weights,
    dense,
    one_hot_encode,
    init_dense_layer,
    init_output_layer,
)
from tickloom.operators.joins import fetch_small

MAX_UNITS = 50_000
CODE_WIDTH = 16
HIDDEN_WIDTHS = (128, 64, 32, 16)


def _regressor_forward(
    embedding: np.ndarray,
    matrix: np.ndarray,
    activations: Sequence[str],
    weights: Weights,
    grads: Weights,
) -> LayerOutput:
    """Run the forward pass from layer 1. The backward pass returns the embedding's gradient."""
    x = np.hstack([embedding, matrix])
    backward_fns = []
    for layer in range(1, len(activations)):
        learned = embedding.shape[1] if layer == 1 else None
        x, layer_backward = dense(
            x, f"layer{layer}", weights, grads, activations[layer], learned
        )
        backward_fns.append(layer_backward)

    def backward(grad: np.ndarray) -> np.ndarray:
        grad = grad[:, None]
        for layer_backward in reversed(backward_fns):
            grad = layer_backward(grad)
        return grad

    return x[:, 0], backward


@dataclass(frozen=True)
class Network:
    """A fitted network. If layer 0 has one input, the stock index is numeric rather than one-hot."""

    weights: Weights
    activations: Sequence[str]

    @classmethod
    def from_units(cls, units: pd.DataFrame) -> Network:
        weights, activations = {}, []
        for layer, rows in units.sort_values("unit").groupby("layer"):
            weights[f"layer{layer}"] = np.column_stack(list(rows["weights"]))
            weights[f"layer{layer}_bias"] = rows["bias"].to_numpy()
            (activation,) = set(rows["activation"])
            activations.append(activation)
        return cls(weights, activations)

    def to_units(self, family: str) -> pa.Table:
        def build_layer_table(layer: int, activation: str) -> pa.Table:
            bias = self.weights[f"layer{layer}_bias"].astype(float)
            columns = {
                "family": [family] * len(bias),
                "layer": np.full(len(bias), layer, np.int32),
                "unit": np.arange(len(bias), dtype=np.int32),
                "activation": [activation] * len(bias),
                "bias": bias,
                "weights": from_matrix(self.weights[f"layer{layer}"].T.astype(float)),
            }
            return pa.table(columns)

        return pa.concat_tables(
            build_layer_table(*layer) for layer in enumerate(self.activations)
        )

    def stock_codes(self, stock_index: np.ndarray) -> np.ndarray:
        """Return the learned embedding for each stock index."""
        n_inputs = len(self.weights["layer0"])
        stock_input = (
            stock_index[:, None]
            if n_inputs == 1
            else one_hot_encode(stock_index, n_inputs, float)
        )
        return dense(stock_input, "layer0", self.weights, {}, self.activations[0])[0]

    def predict(self, stock_index: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        embeddings = self.stock_codes(stock_index)
        return _regressor_forward(
            embeddings, matrix, self.activations, self.weights, {}
        )[0]


def load_networks(units_df: DataFrame, family: str) -> dict[int, Network]:
    """Load the networks of one model family from a unit table, keyed by fold."""
    table = fetch_small(
        units_df.where(units_df["family"] == family), MAX_UNITS, "network units"
    )
    return {
        int(fold): Network.from_units(rows)
        for fold, rows in table.to_pandas().groupby("fold")
    }


def _init_regressor(
    rng: np.random.Generator, n_features: int, baseline: float
) -> Weights:
    weights = {}
    for layer, shape in enumerate(
        pairwise((CODE_WIDTH + n_features, *HIDDEN_WIDTHS)), start=1
    ):
        weights |= init_dense_layer(rng, f"layer{layer}", *shape)
    return weights | init_output_layer(
        rng, f"layer{len(HIDDEN_WIDTHS) + 1}", HIDDEN_WIDTHS[-1], baseline
    )


@dataclass(frozen=True)
class EmbeddingDesign:
    """Architecture that learns an independent embedding vector for each stock index."""

    n_stocks: int
    n_features: int

    family = "embedding"
    activations = ("identity", "silu", "selu", "selu", "selu", "sigmoid")

    def initial_weights(self, rng: np.random.Generator, baseline: float) -> Weights:
        embedding_weights = init_dense_layer(
            rng, "layer0", max(self.n_stocks, 2), CODE_WIDTH, gain=0.001
        )
        return embedding_weights | _init_regressor(rng, self.n_features, baseline)

    def forward(
        self, stock_index, matrix, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        stock_input = one_hot_encode(stock_index, len(weights["layer0"]), matrix.dtype)
        embedding, embedding_backward = dense(
            stock_input, "layer0", weights, grads, learned=0
        )
        forecast, regressor_backward = _regressor_forward(
            embedding, matrix, self.activations, weights, grads
        )
        return forecast, lambda grad: embedding_backward(regressor_backward(grad))

    def export(self, weights: Weights) -> pa.Table:
        return Network(weights, self.activations).to_units(self.family)


@dataclass(frozen=True)
class AutoencoderDesign:
    """Architecture that embeds the stock index with a jointly trained denoising autoencoder."""

    n_stocks: int
    n_features: int
    noise: float = 0.03

    family = "autoencoder"
    activations = ("silu", "silu", "silu", "silu", "silu", "sigmoid")

    @property
    def _centre_and_spread(self) -> tuple[float, float]:
        return (self.n_stocks - 1) / 2, self.n_stocks / 12**0.5

    def initial_weights(self, rng: np.random.Generator, baseline: float) -> Weights:
        encoder = init_dense_layer(rng, "layer0", 1, CODE_WIDTH, gain=0.3)
        decoder = init_dense_layer(rng, "decoder", CODE_WIDTH, self.n_stocks)
        return encoder | decoder | _init_regressor(rng, self.n_features, baseline)

    def forward(
        self, stock_index, matrix, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        mean, std = self._centre_and_spread
        stock_input = (stock_index[:, None] - mean) / std
        if rng is not None:
            stock_input += rng.normal(0, self.noise, stock_input.shape)
        embedding, encoder_backward = dense(
            stock_input.astype(matrix.dtype), "layer0", weights, grads, "silu"
        )
        forecast, regressor_backward = _regressor_forward(
            embedding, matrix, self.activations, weights, grads
        )

        def backward(grad: np.ndarray) -> np.ndarray:
            """Backpropagate, adding the gradient of the mean cross-entropy reconstruction loss."""
            logits, decoder_backward = dense(embedding, "decoder", weights, grads)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            labels = one_hot_encode(stock_index, self.n_stocks, matrix.dtype)
            logits_grad = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels
            ) / len(labels)
            return encoder_backward(
                regressor_backward(grad) + decoder_backward(logits_grad)
            )

        return forecast, backward

    def export(self, weights: Weights) -> pa.Table:
        """Export a unit table without the decoder, fusing the index standardisation into layer 0."""
        mean, std = self._centre_and_spread
        kernel = weights["layer0"].astype(float) / std
        encoder = {
            "layer0": kernel,
            "layer0_bias": weights["layer0_bias"] - mean * kernel[0],
        }
        return Network(weights | encoder, self.activations).to_units(self.family)
