"""Gradient-boosted trees that minimise relative error, fitted sequentially on the residuals.

For each tree, per-bin histograms give the splits that best fit the current residuals. One more
pass then sums the weights and residuals per leaf. Those sums determine the split gains, the best
splits within the leaf limit, the L2-regularised leaf values, and the error metrics.

The running forecast is checkpointed to the shared folder after every stage of trees. Boosting can
therefore resume from any model, stop after any tree, and survive executor loss without restarting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
)
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.matrices import concat_blocks, to_matrix, to_vector
from tickloom.models.binning import MAX_BINS, BinnedTree, Bins
from tickloom.models.blocks import (
    in_blocks,
    in_first_layout,
    occupied_bins,
    with_constant_forecast,
    with_draws,
    with_trees_added,
)
from tickloom.models.growth import Grower
from tickloom.models.pruning import NODE_ARROW_SCHEMA, Node, prune_tree, node_table
from tickloom.models.splits import OfferedInputs
from tickloom.models.trees import MAX_NODES, Forest
from tickloom.models.validation import repartition_for_training
from tickloom.operators.folds import N_FOLDS
from tickloom.operators.joins import fetch_small, lookup_stock
from tickloom.schema import BUCKET_KEY, TREE_NODE_SCHEMA
from tickloom.sources.storage import Location, cached, materialize, materialized

EMPTY_NODE_TABLE = NODE_ARROW_SCHEMA.empty_table()

_MAX_TASK_PARTITIONS = 6


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are those of a full production fit.

    Each tree's splits are chosen on a `row_share` sample of the training rows and a `feature_share`
    sample of the inputs, with at least `min_leaf_rows` sampled rows per child. Leaf values use all
    training rows: `learning_rate * sum(weight * residual) / (sum(weight) + l2_penalty)`.

    Progress is checkpointed every `stage_trees` trees. Rows are sampled in partitions of
    `partition_rows`, regardless of cluster size.
    """

    trees: int = 2500
    learning_rate: float = 0.01
    max_depth: int = 7
    max_leaves: int = 80
    l2_penalty: float = 1.0
    row_share: float = 0.6
    feature_share: float = 0.3
    min_leaf_rows: int = 20
    max_bins: int = 64
    stage_trees: int = 25
    partition_rows: int = 250_000
    seed: int = 55384

    def __post_init__(self):
        n_nodes = (
            N_FOLDS * self.trees * (2 * min(self.max_leaves, 2**self.max_depth) - 1)
        )
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"the models could have {n_nodes:,} nodes; at most {MAX_NODES:,} load"
            )
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"there can be 2 to {MAX_BINS} bins, not {self.max_bins}")


@dataclass(frozen=True)
class TreeTrainingData:
    """Materialized training rows with their feature bins and per-fold totals.

    `rows` holds the usable rows with the bucket key, `fold`, `target`, `stock_id_idx` and
    `features`. Inside a `shared` context, `held` maps a partition count to their cached blocks.
    """

    rows: DataFrame
    names: Sequence[str]
    bins: Bins
    fold_totals: Sequence[Row]
    held: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, names: Sequence[str], settings: BoostingSettings
    ) -> TreeTrainingData:
        """Materialize `df` and fit bins for its features, which are listed in `names`."""
        df = materialize(
            df.select(*BUCKET_KEY, "fold", "target", "stock_id_idx", "features")
        )
        agg_exprs = (
            "count(*) n_rows",
            "sum(1 / target) ratios",
            "sum(1 / target / target) squares",
        )
        fold_totals = sorted(df.groupBy("fold").agg(*map(F.expr, agg_exprs)).collect())
        return cls(df, names, Bins.fit(df, len(names), settings.max_bins), fold_totals)

    def extended(
        self, per_stock_df: DataFrame, names: Sequence[str], settings: BoostingSettings
    ) -> TreeTrainingData:
        """Return a copy with the `names` columns of `per_stock_df` appended as features.

        `per_stock_df` should be materialized. Existing features are not rewritten or sorted again.
        """
        df = lookup_stock(
            self.rows, per_stock_df.select("stock_id", F.array(*names).alias("added"))
        )
        new_features_df = df.withColumn("features", concat_blocks({"added": names}))
        bins = self.bins.followed_by(
            Bins.fit(new_features_df, len(names), settings.max_bins)
        )
        df = df.withColumn(
            "features", concat_blocks({"features": self.names, "added": names})
        )
        return TreeTrainingData(
            df.drop("added"), [*self.names, *names], bins, self.fold_totals
        )

    def forest(self, nodes: pa.Table) -> Forest:
        return Forest.from_nodes(nodes.to_pandas(), self.names)

    def partitions(self, settings: BoostingSettings) -> int:
        n_rows = sum(total.n_rows for total in self.fold_totals)
        return max(1, math.ceil(n_rows / settings.partition_rows))

    def blocks(self, n_partitions: int, forecast: Column) -> DataFrame:
        """Add `forecast`, bin the features, and repartition the rows into training blocks."""
        binned_df = self.rows.withColumns(
            {"forecast": forecast, "bins": self.bins.of_features()}
        )
        return in_blocks(
            repartition_for_training(binned_df.drop("features"), n_partitions),
            self.bins,
        )

    @contextmanager
    def shared(self, settings: BoostingSettings) -> Iterator[TreeTrainingData]:
        """Yield a copy with cached blocks, so new models share one binning pass and shuffle."""
        n_partitions = self.partitions(settings)
        with cached(self.blocks(n_partitions, F.lit(0.0)).drop("forecast")) as blocks:
            yield replace(self, held={n_partitions: blocks})


class BoostingStep(NamedTuple):
    """A new tree and the model's RMSPE after adding it; None for an empty train or validation set."""

    nodes: pa.Table
    train_rmspe: float | None
    valid_rmspe: float | None


def count_trees(nodes: pa.Table) -> int:
    return pc.max(nodes["tree"]).as_py() + 1 if len(nodes) else 0


def fetch_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect a node table to the driver, raising if it has more than `MAX_NODES` rows."""
    return fetch_small(
        nodes_df.select(*NODE_ARROW_SCHEMA.names), MAX_NODES, "tree nodes"
    ).cast(NODE_ARROW_SCHEMA)


def steps_to_model(steps: Sequence[BoostingStep]) -> pa.Table:
    return pa.concat_tables(
        [EMPTY_NODE_TABLE, *(step.nodes for step in steps)]
    ).combine_chunks()


@dataclass(frozen=True)
class FoldBooster:
    """Trains boosted trees on the rows outside `fold` and validates on the rows in it.

    `at_once` is the number of concurrent fits sharing the cluster. It does not affect results.
    """

    data: TreeTrainingData
    fold: int
    settings: BoostingSettings
    at_once: int = 1

    def steps(self, init_model: pa.Table = EMPTY_NODE_TABLE) -> Iterator[BoostingStep]:
        """Yield boosting steps indefinitely. Close the generator to release its tables.

        Boosting continues from `init_model`. If that is empty, it starts from the best constant
        forecast, which is added to the first tree's leaf values.
        """
        base_score = 0.0 if len(init_model) else self._best_constant()
        next_blocks = self._first_blocks(init_model, base_score)
        tree_ids = count(count_trees(init_model))
        occupied = None

        with ExitStack() as checkpoints:
            while True:
                with next_blocks as blocks:
                    if occupied is None:
                        occupied = occupied_bins(blocks, self.data.bins, self.fold)
                    stage = []
                    for tree_id in islice(tree_ids, self.settings.stage_trees):
                        nodes, errors = self._tree(blocks, stage, tree_id, occupied)
                        stage.append(
                            BinnedTree.of(nodes, self.data.bins, self.data.names)
                        )
                        step = BoostingStep(
                            node_table(self.fold, tree_id, nodes), *errors
                        )
                        yield (
                            _shift_leaf_values(step, base_score)
                            if tree_id == 0
                            else step
                        )
                    with checkpoints.pop_all():
                        updated_blocks = with_trees_added(blocks, self.data.bins, stage)
                        checkpoint_df = checkpoints.enter_context(
                            materialized(updated_blocks)
                        )
                next_blocks = cached(in_first_layout(checkpoint_df, self._partitions))

    def all_steps(self) -> list[BoostingStep]:
        """Train all `settings.trees` trees and return their steps."""
        with closing(self.steps()) as steps:
            return list(islice(steps, self.settings.trees))

    def stopped_early(self, patience: int) -> tuple[list[BoostingStep], int]:
        """Boost until the validation error has not improved for `patience` consecutive trees.

        Returns all steps and the number of trees in the best model.
        """
        history, best_n_trees = [], 0
        with closing(self.steps()) as steps:
            while len(history) < min(best_n_trees + patience, self.settings.trees):
                history.append(next(steps))
                if (
                    not best_n_trees
                    or history[-1].valid_rmspe < history[best_n_trees - 1].valid_rmspe
                ):
                    best_n_trees = len(history)
        return history, best_n_trees

    def grown_to(
        self,
        tree_counts: Sequence[int],
        checkpoint_dir: Location,
        init_model: pa.Table = EMPTY_NODE_TABLE,
    ) -> Iterator[pa.Table]:
        """Boost from `init_model`, yielding the model at each of the ascending `tree_counts`.

        New trees are saved to `checkpoint_dir` after each stage. Trees already there are reused.
        """
        saved_nodes = (
            fetch_nodes(checkpoint_dir.read(TREE_NODE_SCHEMA))
            if checkpoint_dir.children()
            else EMPTY_NODE_TABLE
        )
        model = pa.concat_tables([init_model, saved_nodes])
        with closing(self.steps(model)) as steps:
            for n_trees in tree_counts:
                while (remaining := n_trees - count_trees(model)) > 0:
                    new_nodes = steps_to_model(
                        list(islice(steps, min(remaining, self.settings.stage_trees)))
                    )
                    nodes_df = checkpoint_dir.spark.createDataFrame(new_nodes).coalesce(
                        1
                    )
                    (checkpoint_dir / f"up_to={count_trees(new_nodes)}").publish(
                        nodes_df.write.parquet
                    )
                    model = pa.concat_tables([model, new_nodes])
                yield model.filter(pc.less(model["tree"], n_trees))

    @cached_property
    def _partitions(self) -> int:
        return self.data.partitions(self.settings)

    @property
    def _tasks(self) -> int:
        """Just enough tasks to keep the cores busy, as task startup costs as much as a histogram."""
        cores = self.data.rows.sparkSession.sparkContext.defaultParallelism
        min_tasks = max(2, math.ceil(self._partitions / _MAX_TASK_PARTITIONS))
        return min(self._partitions, max(min_tasks, math.ceil(cores / self.at_once)))

    @cached_property
    def _training_totals(self) -> list[Row]:
        return [total for total in self.data.fold_totals if total.fold != self.fold]

    def _best_constant(self) -> float:
        if not (totals := self._training_totals):
            raise ValueError("training needs usable rows in at least two folds")
        return sum(total.ratios for total in totals) / sum(
            total.squares for total in totals
        )

    def _first_blocks(
        self, init_model: pa.Table, base_score: float
    ) -> AbstractContextManager[DataFrame]:
        """Initialise the blocks with the forecast of `init_model`, or `base_score` if it is empty."""
        if not len(init_model) and self._partitions in self.data.held:
            return nullcontext(
                with_constant_forecast(self.data.held[self._partitions], base_score)
            )
        forecast = (
            _forecast_column(self.data.forest(init_model))
            if len(init_model)
            else F.lit(base_score)
        )
        return cached(self.data.blocks(self._partitions, forecast))

    def _offered(self, tree_id: int, occupied: np.ndarray) -> OfferedInputs:
        """Sample a tree's candidate inputs. The stock needs at least as many rows as categories."""
        bins = self.data.bins
        stock_position = len(self.data.names)
        n_inputs = stock_position + (
            1 < len(bins.stocks) <= sum(t.n_rows for t in self._training_totals)
        )
        shuffled = np.random.default_rng([self.settings.seed, tree_id]).permutation(
            n_inputs
        )
        sampled = set(
            shuffled[: max(1, round(self.settings.feature_share * n_inputs))].tolist()
        )
        feature_indices = sorted(sampled - {stock_position})
        return OfferedInputs(
            bins, self.data.names, feature_indices, stock_position in sampled, occupied
        )

    def _tree(
        self,
        blocks: DataFrame,
        stage: Sequence[BinnedTree],
        tree_id: int,
        occupied: np.ndarray,
    ) -> tuple[list[Node], list[float | None]]:
        """Fit the next tree after those in `stage`; return its nodes and train/validation RMSPE."""
        if not self._training_totals:
            return [Node(0)], [None, None]
        inputs = self._offered(tree_id, occupied)
        settings = self.settings
        seed = int(np.random.default_rng([tree_id, settings.seed]).integers(2**62)) + 1
        examples = with_draws(blocks, self.fold, settings.row_share, seed)
        grower = Grower(inputs, stage, settings.max_depth, settings.min_leaf_rows)
        return _finalize_tree(
            *grower.fit(examples, self._partitions, self._tasks), settings
        )


def _forecast_column(forest: Forest) -> Column:
    """Return a column that applies the forest to `stock_id_idx` and `features`."""

    @F.arrow_udf("double")
    def predict_udf(stock_index: pa.Array, features: pa.Array) -> pa.Array:
        return pa.array(forest.predict(to_vector(stock_index), to_matrix(features)))

    return predict_udf("stock_id_idx", "features")


def _finalize_tree(
    nodes: list[Node], node_stats: np.ndarray, settings: BoostingSettings
) -> tuple[list[Node], list[float | None]]:
    """Compute gains, prune and set leaf values; return the nodes and train/validation RMSPE."""
    splits = [node for node in nodes if node.kind != "leaf"]
    for split in reversed(splits):
        node_stats[split.node] = (
            node_stats[split.left_node] + node_stats[split.right_node]
        )

    n_rows, weights, residuals, squared_errors = node_stats.T
    optimal_values = residuals[0] / (weights[0] + settings.l2_penalty)
    loss_reduction = optimal_values * residuals[0]
    for split in splits:
        gain = (
            loss_reduction[split.left_node]
            + loss_reduction[split.right_node]
            - loss_reduction[split.node]
        )
        nodes[split.node] = split._replace(gain=gain) if gain > 0 else Node(split.node)

    pruned_tree = prune_tree(dict(enumerate(nodes)), settings.max_leaves)
    values = settings.learning_rate * optimal_values
    leaf_ids = [n.node for n in pruned_tree if n.kind == "leaf"]
    sse = (squared_errors - 2 * values * residuals + values**2 * weights)[
        :, leaf_ids
    ].sum(axis=1)
    errors = [
        math.sqrt(max(x, 0) / n) if n else None for x, n in zip(sse, n_rows[:, 0])
    ]
    return [
        n._replace(leaf_value=values[n.node]) if n.kind == "leaf" else n
        for n in pruned_tree
    ], errors


def _shift_leaf_values(step: BoostingStep, offset: float) -> BoostingStep:
    nodes = step.nodes
    values = pc.add(
        nodes["leaf_value"], pc.if_else(pc.equal(nodes["kind"], "leaf"), offset, 0.0)
    )
    return step._replace(
        nodes=nodes.drop(["leaf_value"]).append_column("leaf_value", values)
    )
