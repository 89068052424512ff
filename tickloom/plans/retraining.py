"""Update saved tree models on labelled data without retraining them from scratch.

Models are loaded from the input folder's `saved_trees`, or from `model_dir`, the output folder of
another job. Rows are assigned to folds by hashing their bucket key, and each fold's model is
trained on the other folds.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.metrics import is_valid_target
from tickloom.models.boosting import (
    BoostingSettings,
    FoldBooster,
    TreeTrainingData,
    count_trees,
    fetch_nodes,
)
from tickloom.models.ensemble import SavedModels
from tickloom.models.forecasts import with_held_out_forecast
from tickloom.models.pruning import prune_trees
from tickloom.models.refit import RefitSettings, refit_leaves
from tickloom.models.validation import cv_report
from tickloom.operators.feature_sets import TREE_FEATURES, tree_inputs
from tickloom.operators.folds import FOLDS, hash_fold
from tickloom.plans.splits import load_listed_features
from tickloom.plans.training_run import (
    OUT_OF_FOLD_COLUMNS,
    load_or_cross_validate,
    save_trees,
)
from tickloom.schema import BUCKET_KEY
from tickloom.session import run_concurrently
from tickloom.sources.inputs import TRAIN_TABLES, MarketData
from tickloom.sources.outputs import Folder, load_or_build, output_folder, save
from tickloom.sources.storage import Location, materialize


def _claim_output_folder(
    models: SavedModels, output_dir: Folder, settings: object
) -> Location:
    fingerprint = models.data.fingerprint(*TRAIN_TABLES, "stock_dictionary")
    lineage = {
        "inputs": fingerprint,
        "models": models.fingerprint(["trees"]),
        "settings": settings,
    }
    return output_folder(models.data.spark, output_dir, **lineage)


def _load_training_rows(models: SavedModels, feature_store: Folder) -> DataFrame:
    features_df = load_listed_features(models.data, "train", feature_store)
    inputs_df = tree_inputs(features_df, models.dictionary("trees"))
    return inputs_df.filter(is_valid_target()).withColumn("fold", hash_fold())


def _load_trees_by_fold(models: SavedModels) -> dict[int, pa.Table]:
    nodes = fetch_nodes(models.table("trees"))
    if (folds := sorted(nodes["fold"].unique().to_pylist())) != list(FOLDS):
        raise ValueError(f"the saved trees models have folds {folds}, not 1 to 5")
    return {fold: nodes.filter(pc.equal(nodes["fold"], fold)) for fold in FOLDS}


def continue_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    feature_store: Folder = None,
    further_trees: int = 50,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Continue boosting the five saved models, adding `further_trees` trees in two stages.

    Returns out-of-fold predictions before, halfway through and after boosting for each row with a
    valid target. Each stage writes an `added=N` folder that scoring jobs can use as `model_dir`,
    including `trees/fold_report`; the final stage also writes `trees/out_of_fold`. New trees are
    checkpointed in `progress`, so an interrupted run, or a later run requesting more trees, resumes
    from there. `settings` controls how trees are grown, but not how many.
    """
    models = SavedModels(MarketData(spark, data_dir), model_dir)
    root = _claim_output_folder(models, output_dir, settings)
    stages = {"mid_prediction": further_trees // 2, "prediction": further_trees}
    folders = {name: root / f"added={n_added}" for name, n_added in stages.items()}

    def boost_and_predict() -> DataFrame:
        base_trees = _load_trees_by_fold(models)
        data = TreeTrainingData.of(
            _load_training_rows(models, feature_store), TREE_FEATURES, settings
        )

        def boost_fold(fold: int) -> None:
            tree_counts = [
                count_trees(base_trees[fold]) + n_added for n_added in stages.values()
            ]
            checkpoint_dir = root / "progress" / str(fold)
            snapshots = FoldBooster(data, fold, settings).grown_to(
                tree_counts, checkpoint_dir, base_trees[fold]
            )
            for nodes, folder in zip(snapshots, folders.values(), strict=True):
                save_trees(nodes, folder / "trees", fold)

        def with_forecast(df: DataFrame, name: str) -> DataFrame:
            stage_models = (
                SavedModels(models.data, folders[name].uri)
                if name in folders
                else models
            )
            scored_df = with_held_out_forecast(df, stage_models.load("trees"))
            return scored_df.withColumnRenamed("prediction", name)

        for folder in folders.values():
            save(models.dictionary("trees"), folder / "trees" / "stock_dictionary")
        run_concurrently(spark, boost_fold, FOLDS)
        columns = ["start_prediction", *stages]
        return reduce(with_forecast, columns, data.rows).select(
            *BUCKET_KEY, "fold", "target", *columns
        )

    out_of_fold = load_or_build(
        folders["prediction"] / "trees" / "out_of_fold", boost_and_predict
    )
    for name, folder in ({"start_prediction": root / "added=0"} | folders).items():
        fold_report = cv_report(out_of_fold.withColumn("prediction", F.col(name)))
        save(fold_report, folder / "trees" / "fold_report")
    return out_of_fold


def prune_and_refit_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    feature_store: Folder = None,
    max_leaves: int = 80,
    settings: RefitSettings = RefitSettings(),
) -> DataFrame:
    """Prune each saved tree to its best `max_leaves` leaves, then refit and return those leaves.

    Scoring jobs can use the output folder as `model_dir`. Out-of-fold errors are saved in
    `trees/fold_report`.
    """
    models = SavedModels(MarketData(spark, data_dir), model_dir)
    root = _claim_output_folder(models, output_dir, (max_leaves, settings))
    folder = root / "trees"

    def refit_and_predict(predictions_path: str) -> None:
        pruned_nodes = prune_trees(models.table("trees"), max_leaves)
        df = materialize(_load_training_rows(models, feature_store))
        nodes = load_or_build(
            folder / "nodes",
            lambda: refit_leaves(pruned_nodes, df, TREE_FEATURES, settings),
        )
        writer = nodes.drop("n_rows").repartition("fold").write.partitionBy("fold")
        (folder / "models").publish(writer.parquet)
        save(models.dictionary("trees"), folder / "stock_dictionary")
        forecasts = with_held_out_forecast(
            df, SavedModels(models.data, root.uri).load("trees")
        )
        forecasts.select(*OUT_OF_FOLD_COLUMNS).write.parquet(predictions_path)

    load_or_cross_validate(folder, refit_and_predict)
    leaves = (folder / "nodes").read().filter("kind = 'leaf'")
    return leaves.select("fold", "tree", "node", "n_rows", "leaf_value")


def compact_saved_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
) -> DataFrame:
    """Run `prune_and_refit_trees` with 16 leaves per tree and a learning rate of 0.1.

    Intended for models with about 100 trees.
    """
    settings = RefitSettings(learning_rate=0.1)
    return prune_and_refit_trees(
        spark, data_dir, output_dir, model_dir, None, 16, settings
    )
