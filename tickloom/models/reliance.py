"""Network feature importance by mean ablation: the error when a feature is replaced by its mean."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import to_matrix, to_vector
from tickloom.models.layers import ACTIVATIONS, dense
from tickloom.models.networks import Network
from tickloom.models.single_precision import PerturbedForwardPass
from tickloom.operators.buckets import aggregate
from tickloom.operators.joins import fetch_small
from tickloom.schema import DOUBLE, LONG, STRING, build_schema
from tickloom.session import shuffle_partitions
from tickloom.sources.storage import local_table

# Chunk sizes small enough for a layer's outputs to fit in the CPU cache.
_ROWS_AT_ONCE = 120
_SINGLE_ROWS_AT_ONCE = 720
# Single precision may change a row's relative error by up to `_TOLERANCE`. Rounding errors cancel
# across rows, so an RMSPE over at least `_MANY_ROWS` rows changes by at most about 1% of that.
_TOLERANCE = 4e-6
_MANY_ROWS = 10_000

_SUMS_SCHEMA = build_schema(
    family=STRING, feature=STRING, n_rows=LONG, base=DOUBLE, held=DOUBLE
)


def feature_means(df: DataFrame, width: int) -> np.ndarray:
    """Return the mean of each of the `width` features. Means of constant features are exact."""
    means_df = (
        df.select(F.posexplode("features").alias("place", "x"))
        .groupBy("place")
        .agg(F.expr("if(min(x) = max(x), min(x), avg(x)) AS mean"))
    )
    return to_vector(fetch_small(means_df, width, "features").sort_by("place")["mean"])


def _first_layer_preactivations(
    network: Network, stock_index: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    inputs = np.hstack([network.stock_codes(stock_index), matrix])
    return dense(inputs, "layer1", network.weights, {})[0]


def forecasts_without(
    network: Network, stock_index: np.ndarray, matrix: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return the baseline forecasts, then the forecasts with each feature in turn set to its mean.

    Changing one input shifts layer 1's pre-activations along that input's weights, so the matrix
    multiplication for this layer, the widest, runs only once.
    """

    def complete_forward_pass(preactivations: np.ndarray) -> np.ndarray:
        x, _ = ACTIVATIONS[network.activations[1]](preactivations)
        for layer, activation in enumerate(network.activations[2:], start=2):
            x, _ = dense(x, f"layer{layer}", network.weights, {}, activation)
        return x[:, 0]

    preactivations = _first_layer_preactivations(network, stock_index, matrix)
    shifts = map(np.outer, (means - matrix).T, network.weights["layer1"][-len(means) :])
    return np.array(
        [
            complete_forward_pass(preactivations),
            *(complete_forward_pass(preactivations + shift) for shift in shifts),
        ]
    )


def _approximate_forecasts(
    networks: Sequence[Network],
    stock_index: np.ndarray,
    matrix: np.ndarray,
    means: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the ensemble mean of `forecasts_without` and estimate each row's rounding error.

    Only the ablation deltas are computed in single precision. The baseline forecast is computed in
    both precisions, and the difference gives the rounding error estimate.
    """
    shifts = np.vstack([np.zeros(len(matrix)), (means - matrix).T])
    forecasts = np.zeros(shifts.shape)
    squared_roundoff = np.zeros(len(matrix))
    for network in networks:
        exact = network.predict(stock_index, matrix)
        preactivations = _first_layer_preactivations(network, stock_index, matrix)
        input_weights = np.vstack(
            [
                np.zeros(preactivations.shape[1]),
                network.weights["layer1"][-len(means) :],
            ]
        )
        with np.errstate(over="ignore", invalid="ignore"):
            logits = PerturbedForwardPass(network).last_sums(
                preactivations, input_weights, shifts
            )
            approx, _ = ACTIVATIONS[network.activations[-1]](logits)
            forecasts += exact + (approx - approx[0])
            squared_roundoff += np.square(approx[0] - exact)
    min_roundoff = np.finfo(np.float32).eps * np.abs(forecasts).max(axis=0)
    return forecasts / len(networks), np.maximum(
        np.sqrt(squared_roundoff), min_roundoff
    ) / len(networks)


def _iter_chunks(row_indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        row_indices[start : start + size] for start in range(0, len(row_indices), size)
    )


def _squared_errors(
    batch: pa.RecordBatch, networks: Sequence[Network], means: np.ndarray, quick: bool
) -> np.ndarray:
    """Sum the squared relative errors of the ensemble mean of `forecasts_without`.

    If `quick` is set, use single precision and fall back to double precision for rows whose
    rounding error exceeds the tolerance, such as those with a tiny target.
    """
    stock_index = to_vector(batch["stock_id_idx"])
    target = to_vector(batch["target"])
    matrix = to_matrix(batch["features"])
    total = np.zeros(1 + len(means))
    is_scored = np.zeros(len(batch), bool)
    for chunk in _iter_chunks(
        np.arange(len(batch) if quick else 0), _SINGLE_ROWS_AT_ONCE
    ):
        forecasts, roundoff = _approximate_forecasts(
            networks, stock_index[chunk], matrix[chunk], means
        )
        is_scored[chunk] = is_close = roundoff <= _TOLERANCE * target[chunk]
        total += np.square(1 - forecasts[:, is_close] / target[chunk[is_close]]).sum(
            axis=1
        )
    for chunk in _iter_chunks(np.flatnonzero(~is_scored), _ROWS_AT_ONCE):
        inputs = stock_index[chunk], matrix[chunk], means
        forecasts = np.mean(
            [forecasts_without(network, *inputs) for network in networks], axis=0
        )
        total += np.square(1 - forecasts / target[chunk]).sum(axis=1)
    return total


def feature_reliance(
    df: DataFrame, families: Mapping[str, Sequence[Network]], features: Sequence[str]
) -> DataFrame:
    """Compute `base_rmspe`, the mean-ablated `rmspe` and the `increase` per family and feature.

    `df` must have a positive `target`, a `stock_id_idx`, and normalised `features` in the networks'
    input order. It is scanned for the row count, the means and the errors, and each task emits only
    partial sums. For empty input, `n_rows` is 0 and the errors are null.

    With 10,000 rows or more, ablation deltas are computed in single precision, which affects `rmspe`
    and `increase` around the eighth decimal place. `base_rmspe` always uses double precision.
    """
    means = feature_means(df, len(features))
    use_float32 = df.count() >= _MANY_ROWS
    keys = list(product(families, features))

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        error_sums = np.zeros((len(families), 1 + len(features)))
        for batch in batches:
            n_rows += len(batch)
            error_sums += [
                _squared_errors(batch, networks, means, use_float32)
                for networks in families.values()
            ]
        baseline = error_sums[:, 0].repeat(len(features))
        ablated = error_sums[:, 1:].ravel()
        columns = [*zip(*keys), [n_rows] * len(keys), baseline, ablated]
        yield pa.record_batch(columns, _SUMS_SCHEMA.names)

    # Scoring a row costs far more than shuffling it, so size-based partitioning gives too few tasks.
    inputs_df = df.select("target", "stock_id_idx", "features")
    repartitioned_df = inputs_df.repartition(shuffle_partitions(df.sparkSession))
    partial_sums_df = repartitioned_df.mapInArrow(sum_partition_errors, _SUMS_SCHEMA)
    zeros_df = local_table(
        df.sparkSession, [(*key, 0, 0.0, 0.0) for key in keys], _SUMS_SCHEMA
    )
    agg_exprs = {
        "n_rows": F.sum("n_rows"),
        "base_rmspe": F.expr("sqrt(try_divide(sum(base), sum(n_rows)))"),
        "rmspe": F.expr("sqrt(try_divide(sum(held), sum(n_rows)))"),
    }
    report_df = aggregate(
        partial_sums_df.union(zeros_df), ["family", "feature"], agg_exprs
    )
    return report_df.withColumn("increase", F.col("rmspe") - F.col("base_rmspe"))
