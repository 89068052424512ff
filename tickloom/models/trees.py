"""Scoring and feature importance for tree ensembles stored as a node table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import fetch_small

# Enough for five folds of 2,500 full trees of depth 7.
MAX_NODES = 4_000_000

# Number of (row, tree) pairs traversed per chunk, small enough to fit in the CPU cache.
_WALKS_AT_ONCE = 32_768


@dataclass(frozen=True)
class Forest:
    """One fold's trees stored as flat arrays for vectorised, level-by-level traversal.

    Every split is normalised to one rule: go right if a column exceeds a threshold. The columns are
    the features with missing values as -inf, the features with missing values as +inf, and one flag
    per categorical split. A leaf's children point to the leaf itself.
    """

    roots: np.ndarray
    children: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    category_flags: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, feature_names: Sequence[str]) -> Forest:
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        is_numeric, is_categorical, is_leaf = (
            nodes["kind"] == k for k in ("numeric", "category", "leaf")
        )
        feature_indices = pd.Index(feature_names).get_indexer(nodes["feature"])
        unknown = sorted(set(nodes["feature"][is_numeric & (feature_indices < 0)]))
        if unknown:
            raise ValueError(f"the trees split on unknown features: {unknown}")

        get_node_indices = pd.MultiIndex.from_frame(nodes[["tree", "node"]]).get_indexer
        child_keys = [
            pd.MultiIndex.from_frame(nodes[["tree", col]])
            for col in ("left_node", "right_node")
        ]
        children = np.column_stack(
            [
                np.where(is_leaf, nodes.index, get_node_indices(keys))
                for keys in child_keys
            ]
        )
        roots = np.flatnonzero(nodes["node"] == 0)
        numeric_columns = feature_indices + np.where(
            nodes["missing_left"], 0, len(feature_names)
        )
        flag_columns = 2 * len(feature_names) + is_categorical.cumsum() - 1
        return cls(
            roots=roots,
            children=children.ravel(),
            columns=np.select(
                [is_numeric, is_categorical], [numeric_columns, flag_columns]
            ),
            thresholds=np.where(is_categorical, 0.5, nodes["threshold"]),
            values=nodes["leaf_value"].to_numpy(),
            category_flags=_category_flags(nodes[is_categorical]),
            depth=_compute_depth(roots, children, is_leaf.to_numpy()),
        )

    def _descend(self, stock_index: np.ndarray, matrix: np.ndarray) -> list[np.ndarray]:
        unknown_category = len(self.category_flags) - 2
        flag_rows = np.where(
            np.isnan(stock_index), -1, np.minimum(stock_index, unknown_category)
        )
        is_missing = np.isnan(matrix)
        inputs = np.hstack(
            [
                np.where(is_missing, -np.inf, matrix),
                np.where(is_missing, np.inf, matrix),
                self.category_flags[flag_rows.astype(int)],
            ]
        )
        row_offsets = np.arange(len(inputs))[:, None] * inputs.shape[1]
        levels = [np.tile(self.roots, (len(inputs), 1))]
        for _ in range(self.depth):
            nodes = levels[-1]
            goes_right = inputs.take(
                row_offsets + self.columns.take(nodes)
            ) > self.thresholds.take(nodes)
            levels.append(self.children.take(2 * nodes + goes_right))
        return levels

    def paths(
        self, stock_index: np.ndarray, matrix: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield decision paths per chunk of rows, as one (row, tree) node index array per level."""
        chunk_size = max(1, _WALKS_AT_ONCE // len(self.roots))
        for start in range(0, len(matrix), chunk_size):
            yield self._descend(
                stock_index[start : start + chunk_size],
                matrix[start : start + chunk_size],
            )

    def predict(self, stock_index: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        leaf_chunks = (levels[-1] for levels in self.paths(stock_index, matrix))
        return np.concatenate(
            [self.values.take(leaf_nodes).sum(axis=1) for leaf_nodes in leaf_chunks]
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.children[::2] == np.arange(len(self.values))

    def leaf_numbers(self, stock_index: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf index per tree, numbered across the forest in (tree, node) order."""
        leaf_nodes = np.concatenate(
            [levels[-1] for levels in self.paths(stock_index, matrix)]
        )
        return (self.is_leaf.cumsum() - 1).take(leaf_nodes)

    def tested_inputs(self, n_features: int) -> np.ndarray:
        """Return the input that each split tests: 0 for the stock index, 1 and up for features."""
        return np.where(self.columns < 2 * n_features, self.columns % n_features + 1, 0)

    def subtree_sums(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum `leaf_values` over the leaves of each node's subtree."""
        left, right = self.children.reshape(-1, 2).T
        is_leaf, sums = self.is_leaf, leaf_values
        for _ in range(self.depth):
            sums = np.where(is_leaf, leaf_values, sums[left] + sums[right])
        return sums


def _category_flags(splits: pd.DataFrame) -> np.ndarray:
    """Build a lookup table of whether each category index goes right at each split.

    The last two rows handle higher, unlisted indices and nulls, respectively.
    """
    max_category = max(
        (max(categories, default=0) for categories in splits["left_categories"]),
        default=0,
    )
    flags = np.ones((max_category + 3, len(splits)), dtype=bool)
    for split, categories in enumerate(splits["left_categories"]):
        flags[categories, split] = False
    flags[-1] = ~splits["missing_left"]
    return flags


def _compute_depth(roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray) -> int:
    splits = roots[~is_leaf[roots]]
    for depth in range(len(is_leaf)):
        if not len(splits):
            return depth
        next_level = np.unique(children[splits])
        splits = next_level[~is_leaf[next_level]]
    raise ValueError("the tree nodes form a cycle")


def load_forests(
    nodes_df: DataFrame, feature_names: Sequence[str]
) -> dict[int, Forest]:
    """Load each fold's forest from a node table. `feature_names` gives the feature array order."""
    nodes = fetch_small(nodes_df.drop("gain"), MAX_NODES, "tree nodes").to_pandas()
    return {
        int(fold): Forest.from_nodes(group, feature_names)
        for fold, group in nodes.groupby("fold")
    }


def rank_inputs(
    nodes_df: DataFrame, input_names: Sequence[str], divisor: float
) -> DataFrame:
    """Rank inputs by `score`, their total split gain divided by `divisor`. `rank_no` starts at 1."""
    zero_gains_df = nodes_df.sparkSession.range(1).select(
        F.explode(F.lit(list(input_names))), F.lit(0.0)
    )
    return (
        nodes_df.where(
            F.col("feature").isin(list(input_names)) & (F.col("kind") != "leaf")
        )
        .selectExpr("feature AS feat", "gain")
        .union(zero_gains_df)
        .groupBy("feat")
        .agg((F.sum("gain") / divisor).alias("score"))
        .selectExpr("*", "row_number() OVER (ORDER BY score DESC, feat) AS rank_no")
    )
