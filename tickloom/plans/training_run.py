"""Five-fold training of any model family into one output folder, resumable per fold.

Each family has its own subfolder, containing:

    models/fold=N      the model trained with fold N held out
    stock_dictionary   the stock index mapping used by the models
    normalizers        the fitted feature normalizers (not for trees)
    epochs/fold=N      training and validation RMSPE per epoch (not for trees)
    progress/N         tree checkpoints per completed stage, for resuming an interrupted fit
    out_of_fold        out-of-fold predictions for every row with a valid label
    fold_report        per-fold RMSPE and the unweighted mean
"""

import logging
import math
import threading
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.models.boosting import BoostingSettings, FoldBooster, TreeTrainingData
from tickloom.models.descent import DescentSettings, train_folds
from tickloom.models.ensemble import DESIGNS, SavedModels
from tickloom.models.forecasts import with_held_out_forecast
from tickloom.models.validation import cv_report
from tickloom.operators.encoding import count_stock_indexes, index_stocks
from tickloom.operators.feature_sets import (
    ALL_FEATURES,
    TREE_FEATURES,
    dense_inputs,
    tree_inputs,
)
from tickloom.operators.folds import FOLD_SEEDS, FOLDS, shuffled_folds
from tickloom.operators.joins import distinct_stocks
from tickloom.operators.scaling import Normalizer, fit_normalizers, normalize
from tickloom.plans.splits import load_listed_features
from tickloom.schema import BUCKET_KEY, EPOCH_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources.inputs import TRAIN_TABLES, MarketData
from tickloom.sources.outputs import (
    Folder,
    claim_folder,
    load_or_build,
    output_folder,
    save,
)
from tickloom.sources.storage import Location, local_table, materialize

log = logging.getLogger(__name__)

OUT_OF_FOLD_COLUMNS = [*BUCKET_KEY, "fold", "target", "prediction"]
# Smaller tasks keep all cores busy, but the shard is transferred again for each task. This only
# pays off for architectures whose per-row training cost far exceeds the transfer cost.
_TASKS_PER_CORE = {"attentive": 4}


class TrainingRun:
    """Trains model families on one input folder, sequentially or concurrently.

    Features and normalizers are computed lazily, at most once, and shared across families.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: Folder = None,
        feature_store: Folder = None,
    ):
        self.spark = spark
        self.data = MarketData(spark, data_dir)
        self.root = output_folder(spark, output_dir)
        self.feature_store = feature_store
        self.models = SavedModels(self.data, self.root.uri)
        self._features_lock = threading.Lock()
        self._normalizers_lock = threading.Lock()

    def folder(self, name: str, settings: object) -> Location:
        """Return an output subfolder reserved for this run's inputs and the given settings."""
        input_fingerprint = self.data.fingerprint(*TRAIN_TABLES, "stock_dictionary")
        return claim_folder(
            self.root / name, inputs=input_fingerprint, settings=settings
        )

    def _family_folder(self, family: str, settings: object) -> Location:
        folder = self.folder(family, settings)
        save(self.dictionary, folder / "stock_dictionary")
        return folder

    @cached_property
    def dictionary(self) -> DataFrame:
        """The stock index mapping, read from the input folder or else built from the labelled stocks."""
        if self.data.locate("stock_dictionary").exists():
            return self.data.table("stock_dictionary")
        return materialize(
            index_stocks(distinct_stocks(self.data.table("train_targets")))
        )

    @cached_property
    def n_stocks(self) -> int:
        return count_stock_indexes(self.dictionary)

    @property
    def features(self) -> DataFrame:
        with self._features_lock:
            return self._features

    @cached_property
    def _features(self) -> DataFrame:
        return load_listed_features(self.data, "train", self.feature_store)

    @cached_property
    def _dense(self) -> DataFrame:
        return materialize(dense_inputs(self.features, self.dictionary))

    @cached_property
    def _normalizers(self) -> DataFrame:
        return materialize(fit_normalizers(self._dense, ALL_FEATURES))

    def partitions(self, rows_per_partition: int) -> int:
        """Return the number of partitions needed for the rows with valid labels."""
        return max(1, math.ceil(self.data.usable_labels().count() / rows_per_partition))

    def _in_folds(self, df: DataFrame, seed: int) -> DataFrame:
        """Filter to rows with valid labels and assign each a `fold`."""
        return df.join(
            shuffled_folds(self.data.usable_labels().select(*BUCKET_KEY), seed),
            BUCKET_KEY,
        )

    def _normalized(self, folder: Location, seed: int) -> DataFrame:
        with self._normalizers_lock:
            dense_df = self._dense
            normalizers_df = load_or_build(
                folder / "normalizers", lambda: self._normalizers
            )
        return normalize(
            self._in_folds(dense_df, seed),
            Normalizer.load(normalizers_df, ALL_FEATURES),
        )

    def tree_rows(self, settings: BoostingSettings) -> TreeTrainingData:
        """Build tree inputs and fold assignments for the rows with valid labels."""
        training_df = self._in_folds(
            tree_inputs(self.features, self.dictionary), FOLD_SEEDS["trees"]
        )
        return TreeTrainingData.of(training_df, TREE_FEATURES, settings)

    def trees(self, settings: BoostingSettings) -> DataFrame:
        """Train the boosted trees and return their out-of-fold predictions."""
        folder = self._family_folder("trees", settings)

        def train(output_path: str) -> None:
            pending_folds = _get_pending_folds(folder)

            def fit_fold(fold: int) -> None:
                checkpoint_dir = folder / "progress" / str(fold)
                booster = FoldBooster(
                    training_data, fold, settings, at_once=len(pending_folds)
                )
                (nodes,) = booster.grown_to([settings.trees], checkpoint_dir)
                save_trees(nodes, folder, fold)

            with self.tree_rows(settings).shared(settings) as training_data:
                run_concurrently(self.spark, fit_fold, pending_folds)
            self._write_out_of_fold(training_data.rows, "trees", output_path)

        return load_or_cross_validate(folder, train)

    def network(self, family: str, settings: DescentSettings) -> DataFrame:
        """Train an architecture from `DESIGNS` and return its out-of-fold predictions."""
        folder = self._family_folder(family, settings)

        def train(output_path: str) -> None:
            architecture = DESIGNS[family](self.n_stocks, len(ALL_FEATURES))
            n_shards = self.partitions(settings.shard_rows)
            # A model that substitutes for the networks is evaluated on the embedding network's folds.
            seed = FOLD_SEEDS.get(family, FOLD_SEEDS["embedding"])
            training_df = materialize(self._normalized(folder, seed))
            pending_folds = _get_pending_folds(folder)
            tasks_per_core = _TASKS_PER_CORE.get(family, 1)
            fold_results = train_folds(
                training_df,
                n_shards,
                pending_folds,
                architecture,
                settings,
                tasks_per_core,
            )
            for fold, weights, history in fold_results:
                epochs_df = local_table(self.spark, history, EPOCH_SCHEMA)
                save(epochs_df, folder / "epochs" / f"fold={fold}")
                model_df = self.spark.createDataFrame(architecture.export(weights))
                save(model_df.coalesce(1), _model_location(folder, fold))
            self._write_out_of_fold(training_df, family, output_path)

        return load_or_cross_validate(folder, train)

    def _write_out_of_fold(self, df: DataFrame, family: str, output_path: str) -> None:
        predictions_df = with_held_out_forecast(df, self.models.load(family))
        predictions_df.select(*OUT_OF_FOLD_COLUMNS).write.parquet(output_path)


def _model_location(folder: Location, fold: int) -> Location:
    return folder / "models" / f"fold={fold}"


def save_trees(nodes: pa.Table, folder: Location, fold: int) -> None:
    """Write one fold's node table to the model family's folder for `SavedModels` to load."""
    nodes_df = folder.spark.createDataFrame(nodes.drop(["fold"]).combine_chunks())
    _model_location(folder, fold).publish(nodes_df.coalesce(1).write.parquet)


def _get_pending_folds(folder: Location) -> list[int]:
    return [fold for fold in FOLDS if not _model_location(folder, fold).exists()]


def load_or_cross_validate(
    folder: Location, train_fn: Callable[[str], None]
) -> DataFrame:
    """Load out-of-fold predictions, running `train_fn(path)` if missing, and save the fold report."""
    out_of_fold_df = (folder / "out_of_fold").publish(train_fn).read()
    for row in (
        save(cv_report(out_of_fold_df), folder / "fold_report")
        .sort("fold")
        .take(len(FOLDS))
    ):
        log.info("%s: %s", folder.name, row.asDict())
    return out_of_fold_df
