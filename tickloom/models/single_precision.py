"""Repeated forward passes of a network over the same rows, each with one input perturbed.

The passes run in place in single precision. Each layer's buffer has one row per unit, plus a final
row of ones for the next layer's bias term. Activation scales and offsets are fused into the
adjacent weights to minimise passes over memory.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tickloom.models.layers import SELU_FLOOR, SELU_SCALE
from tickloom.models.networks import Network


def _sigmoid(x: np.ndarray, spare: np.ndarray, zeros: np.ndarray) -> None:
    np.exp(x, out=x)
    x += 1
    np.divide(1, x, out=x)


def _silu(x: np.ndarray, spare: np.ndarray, zeros: np.ndarray) -> None:
    np.exp(x, out=spare)
    spare += 1
    x /= spare


def _selu(x: np.ndarray, spare: np.ndarray, zeros: np.ndarray) -> None:
    # NumPy compares against an array several times faster than against a scalar.
    np.minimum(x, zeros, out=spare)
    x -= spare
    x *= SELU_SCALE / SELU_FLOOR
    x += np.exp(spare, out=spare)


class _ActivationForm(NamedTuple):
    """An activation function decomposed as `outer * core(inner * x) + offset`."""

    core: Callable[[np.ndarray, np.ndarray, np.ndarray], None]
    inner: float = 1.0
    outer: float = 1.0
    offset: float = 0.0


_FORMS = {
    "identity": _ActivationForm(lambda x, spare, zeros: None),
    "sigmoid": _ActivationForm(_sigmoid, inner=-1.0),
    "silu": _ActivationForm(_silu, inner=-1.0, outer=-1.0),
    "selu": _ActivationForm(_selu, outer=SELU_FLOOR, offset=-SELU_FLOOR),
}


class PerturbedForwardPass:
    """Forward pass from the pre-activations of layer 1 to those of the output layer."""

    def __init__(self, network: Network):
        self.forms = [_FORMS[name] for name in (*network.activations[1:-1], "identity")]
        self.layers, self.last_bias = [], 0.0
        for layer, (previous_form, form) in enumerate(
            zip(self.forms, self.forms[1:]), start=2
        ):
            kernel = network.weights[f"layer{layer}"].T
            bias = network.weights[
                f"layer{layer}_bias"
            ] + previous_form.offset * kernel.sum(axis=1)
            if layer == len(self.forms):
                self.last_bias = bias[0]
                bias = np.zeros_like(bias)
            fused_weights = form.inner * np.column_stack(
                [previous_form.outer * kernel, bias]
            )
            self.layers.append(fused_weights.astype(np.float32, order="C"))

    def last_sums(
        self, preactivations: np.ndarray, input_weights: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Return the output layer's pre-activations for each perturbation.

        Pass `k` starts from `preactivations + outer(shifts[k], input_weights[k])` at layer 1.
        A row gets exactly the same result in every pass where its shift is 0.
        """
        n_rows = len(preactivations)
        widths = [preactivations.shape[1], *map(len, self.layers)]
        baseline = (self.forms[0].inner * preactivations.T).astype(
            np.float32, order="C"
        )
        # Zero-pad the inner dimension to 2 so that NumPy dispatches the outer products to BLAS.
        columns = np.zeros((len(input_weights), widths[0], 2), np.float32)
        rows = np.zeros((len(shifts), 2, n_rows), np.float32)
        columns[:, :, 0], rows[:, 0] = self.forms[0].inner * input_weights, shifts

        inputs = [np.ones((width + 1, n_rows), np.float32) for width in widths]
        activations = [layer_input[:-1] for layer_input in inputs]
        scratch, zeros = np.zeros((2, max(widths), n_rows), np.float32)
        steps = [
            (
                form.core,
                (x, scratch[: len(x)], zeros[: len(x)]),
                layer,
                layer_input,
                layer_output,
            )
            for form, x, layer, layer_input, layer_output in zip(
                self.forms, activations, self.layers, inputs, activations[1:]
            )
        ]
        results = np.empty((len(shifts), n_rows))
        for column, row, result in zip(columns, rows, results):
            np.matmul(column, row, out=activations[0])
            activations[0] += baseline
            for activation_fn, operands, layer, layer_input, layer_output in steps:
                activation_fn(*operands)
                np.matmul(layer, layer_input, out=layer_output)
            result[:] = activations[-1][0]
        return results + self.last_bias
