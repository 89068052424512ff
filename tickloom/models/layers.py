"""NumPy layers and activation functions for the neural networks.

Each returns its output and a backward function that maps the output gradient to the input gradient.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
LayerOutput = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]

# SELU's slope for positive inputs and the magnitude of its lower bound (Klambauer et al., 2017).
SELU_SCALE, SELU_FLOOR = 1.050700987, 1.758099341


def identity(x: np.ndarray) -> LayerOutput:
    return x, lambda grad: grad


def sigmoid(x: np.ndarray) -> LayerOutput:
    y = -x
    if not y.max(initial=0) <= 80:
        y = np.minimum(y, 80)
    np.exp(y, out=y)
    y += 1
    np.divide(1, y, out=y)
    return y, lambda grad: grad * y * (1 - y)


def silu(x: np.ndarray) -> LayerOutput:
    gate, _ = sigmoid(x)
    y = x * gate

    def backward(grad: np.ndarray) -> np.ndarray:
        derivative = 1 - gate
        derivative *= y
        derivative += gate
        return grad * derivative

    return y, backward


def selu(x: np.ndarray) -> LayerOutput:
    # NumPy compares against an array several times faster than against a scalar.
    zeros = np.zeros_like(x)
    y = np.exp(np.minimum(x, zeros))
    y -= 1
    y *= SELU_FLOOR
    y += SELU_SCALE * np.maximum(x, zeros)

    def backward(grad: np.ndarray) -> np.ndarray:
        # Multiply by a 0/1 mask to avoid the branch mispredictions of `np.where`.
        positive_mask = (x > 0).astype(y.dtype)
        derivative = y + SELU_FLOOR
        derivative *= 1 - positive_mask
        derivative += SELU_SCALE * positive_mask
        return grad * derivative

    return y, backward


ACTIVATIONS = {"identity": identity, "sigmoid": sigmoid, "silu": silu, "selu": selu}


def init_dense_layer(
    rng: np.random.Generator, name: str, n_inputs: int, n_units: int, gain=1.0
) -> Weights:
    """Initialise a dense layer whose output standard deviation is `gain` times that of its inputs."""
    kernel = rng.normal(0, gain / n_inputs**0.5, (n_inputs, n_units))
    return {name: kernel, f"{name}_bias": np.zeros(n_units)}


def init_output_layer(
    rng: np.random.Generator, name: str, n_inputs: int, baseline: float
) -> Weights:
    """Initialise a single sigmoid unit to output about `baseline`, so training need not learn it."""
    baseline = min(baseline, 0.99)
    return init_dense_layer(rng, name, n_inputs, 1, 0.1) | {
        f"{name}_bias": np.log([baseline / (1 - baseline)])
    }


def dense(
    x: np.ndarray,
    name: str,
    weights: Weights,
    grads: Weights,
    activation: str = "identity",
    learned: int | None = None,
) -> LayerOutput:
    """Apply a fully connected layer. The backward pass accumulates its gradients in `grads`.

    Set `learned` to return gradients for only the first `learned` inputs, when the rest do not
    depend on trainable weights.
    """
    preactivations = x @ weights[name]
    preactivations += weights[f"{name}_bias"]
    y, activation_backward = ACTIVATIONS[activation](preactivations)

    def backward(grad: np.ndarray) -> np.ndarray:
        grad = activation_backward(grad)
        grads[name] += x.T @ grad
        grads[f"{name}_bias"] += grad.sum(axis=0)
        return grad @ weights[name][:learned].T

    return y, backward


def one_hot_encode(stock_index: np.ndarray, width: int, dtype) -> np.ndarray:
    """Encode each stock index as a one-hot row of length `width`."""
    encoded = np.zeros((len(stock_index), width), dtype)
    encoded[np.arange(len(stock_index)), stock_index] = 1
    return encoded
