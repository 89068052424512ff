"""Refit the leaf values of existing trees, equivalent to boosting them sequentially on new data.

A leaf's residuals depend on all earlier trees, so a naive refit scans the data once per tree.
However, each earlier leaf only reduces a leaf's weighted residual by its own value times the total
weight of the rows they share. A single aggregation of these shared weights is therefore enough to
solve a whole block of trees exactly, for all folds. Between blocks, the running forecasts are
materialised to shared storage.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, to_matrix, to_vector
from tickloom.functions.metrics import optimal_scale_factor
from tickloom.models.boosting import fetch_nodes
from tickloom.models.pruning import NODE_ARROW_SCHEMA
from tickloom.models.trees import Forest
from tickloom.operators.folds import FOLDS
from tickloom.sources.storage import materialized


@dataclass(frozen=True)
class RefitSettings:
    """Leaf values are `learning_rate * sum(weight * residual) / (sum(weight) + l2_penalty)`.

    Each pass refits trees with up to `block_leaves` leaves per fold; this does not affect results.
    """

    learning_rate: float = 0.01
    l2_penalty: float = 1.0
    block_leaves: int = 512


def _extract_inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return to_vector(batch["stock_id_idx"]), to_matrix(batch["features"])


def _accumulate_leaf_sums(
    sums: np.ndarray, forest: Forest, fold: int, batch: pa.RecordBatch
) -> None:
    """Add a batch's per-leaf statistics to `sums` in place.

    Each row holds the weight that a leaf shares with each leaf up to and including itself. The
    last two columns hold its weighted residual sum and its row count.
    """
    target = to_vector(batch["target"])
    weight = 1 / target**2
    residual = target - to_matrix(batch["forecasts"])[:, fold - 1]
    leaf_indices = forest.leaf_numbers(*_extract_inputs(batch))
    for tree, leaves in enumerate(leaf_indices.T, 1):
        pair_indices = leaves[:, None] * sums.shape[1] + leaf_indices[:, :tree]
        np.add.at(sums.reshape(-1), pair_indices.ravel(), weight.repeat(tree))
        sums[:, -2] += np.bincount(leaves, weight * residual, len(sums))
        sums[:, -1] += np.bincount(leaves, None, len(sums))


def _init_sums(forests: Mapping[int, Forest]) -> dict[int, np.ndarray]:
    leaf_counts = {fold: forest.is_leaf.sum() for fold, forest in forests.items()}
    return {
        fold: np.zeros((n_leaves, n_leaves + 2))
        for fold, n_leaves in leaf_counts.items()
    }


def _partial_leaf_sums(
    forests: Mapping[int, Forest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = _init_sums(forests)
    for batch in batches:
        for fold, forest in forests.items():
            if len(train_batch := batch.filter(to_vector(batch["fold"]) != fold)):
                _accumulate_leaf_sums(sums[fold], forest, fold, train_batch)
    for fold, fold_sums in sums.items():
        cells = np.flatnonzero(fold_sums)
        folds = np.full_like(cells, fold)
        yield pa.record_batch(
            {"fold": folds, "cell": cells, "total": fold_sums.take(cells)}
        )


def _block_sums(df: DataFrame, forests: Mapping[int, Forest]) -> dict[int, np.ndarray]:
    partial_sums_df = df.mapInArrow(
        partial(_partial_leaf_sums, forests), "fold long, cell long, total double"
    )
    merged = partial_sums_df.groupBy("fold", "cell").sum("total").toArrow()
    (folds, cells, totals), sums = map(to_vector, merged.columns), _init_sums(forests)
    for fold, fold_sums in sums.items():
        fold_sums.put(cells[folds == fold], totals[folds == fold])
    return sums


def _solve_leaf_values(sums: np.ndarray, settings: RefitSettings) -> np.ndarray:
    shared_weights = sums[:, :-2]
    residuals = sums[:, -2]
    values = np.zeros(len(sums))
    for leaf in np.flatnonzero(sums[:, -1]):
        step = settings.learning_rate * (
            residuals[leaf] - shared_weights[leaf] @ values
        )
        values[leaf] = step / (shared_weights[leaf, leaf] + settings.l2_penalty)
    return values


def _update_forecasts(df: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def add_predictions(
        forecasts: pa.Array, stock_index: pa.Array, features: pa.Array
    ) -> pa.Array:
        totals = to_matrix(forecasts).copy()
        inputs = (to_vector(stock_index), to_matrix(features))
        for fold, forest in forests.items():
            totals[:, fold - 1] += forest.predict(*inputs)
        return from_matrix(totals)

    return df.withColumn(
        "forecasts", add_predictions("forecasts", "stock_id_idx", "features")
    )


def refit_leaves(
    nodes_df: DataFrame,
    df: DataFrame,
    feature_names: Sequence[str],
    settings: RefitSettings,
) -> DataFrame:
    """Return `nodes_df` with refitted leaf values and each leaf's row count as `n_rows`.

    `df` must be materialised and contain valid rows with `fold`, `target`, `stock_id_idx` and a
    `features` array matching `feature_names`. Each fold's trees are fitted on the other folds to
    minimise relative error. Boosting starts from the optimal constant forecast, which is added to
    the first tree's leaves. Leaves without rows contribute no update.
    """
    nodes = (
        fetch_nodes(nodes_df)
        .to_pandas()
        .sort_values(["fold", "tree", "node"], ignore_index=True)
    )
    nodes = nodes.assign(leaf_value=0.0, n_rows=0)
    leaves = nodes[nodes["kind"] == "leaf"]
    trees_per_block = max(
        1, settings.block_leaves // leaves.groupby(["fold", "tree"]).size().max()
    )

    def build_forests(block: pd.Index) -> dict[int, Forest]:
        by_fold = nodes.loc[block].groupby("fold")
        return {
            int(fold): Forest.from_nodes(fold_nodes, feature_names)
            for fold, fold_nodes in by_fold
        }

    factors = df.agg(
        F.array(*(optimal_scale_factor(f"if(fold = {k}, NULL, 1)") for k in FOLDS))
    ).first()
    base_scores = [factor or 0.0 for factor in factors[0]]
    df = df.withColumn("forecasts", F.lit(base_scores))
    previous_forests = None
    with ExitStack() as stack:
        for block in nodes.groupby(nodes["tree"] // trees_per_block).groups.values():
            if previous_forests:
                with stack.pop_all():
                    df = stack.enter_context(
                        materialized(_update_forecasts(df, previous_forests))
                    )
            for fold, sums in _block_sums(df, build_forests(block)).items():
                leaf_index = (
                    nodes.loc[block].query(f"fold == {fold} and kind == 'leaf'").index
                )
                nodes.loc[leaf_index, "leaf_value"] = _solve_leaf_values(sums, settings)
                nodes.loc[leaf_index, "n_rows"] = sums[:, -1].astype(np.int64)
            previous_forests = build_forests(block)

    first_tree_leaves = leaves[leaves["tree"] == 0]
    nodes.loc[first_tree_leaves.index, "leaf_value"] += np.take(
        base_scores, first_tree_leaves["fold"] - 1
    )
    schema = NODE_ARROW_SCHEMA.append(pa.field("n_rows", pa.int64()))
    return nodes_df.sparkSession.createDataFrame(pa.Table.from_pandas(nodes, schema))
