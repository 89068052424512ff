"""Decompose tree forecasts into per-feature contributions along each row's decision paths.

A node's expected value is the mean leaf value of the rows that pass through it. At each split, the
change in expected value is attributed to the split feature.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, to_matrix, to_vector
from tickloom.models.trees import MAX_NODES, Forest
from tickloom.operators.joins import fetch_small


def count_leaf_visits(df: DataFrame, forests: Sequence[Forest]) -> list[np.ndarray]:
    """Count the rows that end in each node, per forest. Tasks emit only their partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_forest = [
            np.zeros(len(forest.values), np.int64) for forest in forests
        ]
        for batch in batches:
            stock_index = to_vector(batch["stock_id_idx"])
            matrix = to_matrix(batch["features"])
            for forest, node_counts in zip(forests, counts_by_forest):
                for levels in forest.paths(stock_index, matrix):
                    np.add.at(node_counts, levels[-1].ravel(), 1)
        counts = np.concatenate(counts_by_forest)
        visited_leaves = np.flatnonzero(counts)
        yield pa.record_batch(
            {"leaf": visited_leaves, "n_rows": counts[visited_leaves]}
        )

    partial_counts_df = df.select("stock_id_idx", "features").mapInArrow(
        count_partition, "leaf long, n_rows long"
    )
    leaf_counts_df = partial_counts_df.groupBy("leaf").agg(
        F.sum("n_rows").alias("n_rows")
    )
    totals = fetch_small(leaf_counts_df, MAX_NODES, "leaves")
    end_offsets = np.cumsum([len(forest.values) for forest in forests])
    visits = np.zeros(end_offsets[-1], np.int64)
    visits[to_vector(totals["leaf"])] = to_vector(totals["n_rows"])
    return np.split(visits, end_offsets[:-1])


def node_worth(forest: Forest, visits: np.ndarray) -> np.ndarray:
    """Return each node's expected value: the mean leaf value of its rows, or 0 if it has none."""
    return forest.subtree_sums(visits * forest.values) / np.maximum(
        forest.subtree_sums(visits), 1
    )


def _forecast_and_contributions(
    forest: Forest, node_means: np.ndarray, stock_index: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return each row's forecast, followed by the stock index and feature contributions."""
    split_inputs = forest.tested_inputs(matrix.shape[1])
    n_inputs = matrix.shape[1] + 1
    chunks = []
    for levels in forest.paths(stock_index, matrix):
        forecasts = forest.values.take(levels[-1]).sum(axis=1)
        contributions = np.zeros(len(forecasts) * n_inputs)
        row_offsets = np.arange(len(forecasts))[:, None] * n_inputs
        for parents, children in pairwise(levels):
            deltas = node_means.take(children) - node_means.take(parents)
            np.add.at(
                contributions,
                (row_offsets + split_inputs.take(parents)).ravel(),
                deltas.ravel(),
            )
        chunks.append(np.column_stack([forecasts, contributions.reshape(-1, n_inputs)]))
    return np.vstack(chunks)


def with_contributions(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Replace `stock_id_idx` and `features` with `prediction`, `baseline` and `contributions`.

    All three are averaged over the forests. `baseline` is the mean prediction over `df`, and adding
    a row's `contributions` (stock index first) to it gives that row's prediction.
    `df` is scanned twice and never shuffled, so it should be materialized.
    """
    node_means = list(map(node_worth, forests, count_leaf_visits(df, forests)))
    baseline = np.mean(
        [means[forest.roots].sum() for forest, means in zip(forests, node_means)]
    )

    @F.arrow_udf("prediction double, baseline double, contributions array<double>")
    def explain_udf(stock_index: pa.Array, features: pa.Array) -> pa.Array:
        inputs = to_vector(stock_index), to_matrix(features)
        total = sum(
            _forecast_and_contributions(*model, *inputs)
            for model in zip(forests, node_means)
        )
        mean = total / len(forests)
        columns = [mean[:, 0], np.full(len(mean), baseline), from_matrix(mean[:, 1:])]
        return pa.StructArray.from_arrays(
            columns, ["prediction", "baseline", "contributions"]
        )

    explained_df = df.withColumn("features", explain_udf("stock_id_idx", "features"))
    return explained_df.select("*", "features.*").drop("stock_id_idx", "features")
