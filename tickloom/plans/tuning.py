"""Early stopping, hyperparameter search and leakage-free cross-validation for boosted trees."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.metrics import is_valid_target
from tickloom.models.boosting import (
    BoostingSettings,
    FoldBooster,
    TreeTrainingData,
    steps_to_model,
)
from tickloom.models.forecasts import with_held_out_forecast
from tickloom.operators.context import context_stats
from tickloom.operators.feature_sets import (
    TREE_MOMENT_FEATURES,
    TREE_STOCK_FEATURES,
    moment_tree_inputs,
)
from tickloom.operators.folds import FOLDS, N_FOLDS, hash_fold
from tickloom.plans.training_run import (
    OUT_OF_FOLD_COLUMNS,
    TrainingRun,
    load_or_cross_validate,
)
from tickloom.schema import BOOLEAN, DOUBLE, DOUBLES, INT, LONG, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.outputs import Folder, load_or_build, save
from tickloom.sources.storage import local_table, materialize

EARLY_STOPPING = BoostingSettings(trees=100, learning_rate=0.15)

_FITS_AT_ONCE = 10


def boosted_trees_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    feature_store: Folder = None,
    settings: BoostingSettings = EARLY_STOPPING,
    patience: int = 10,
) -> DataFrame:
    """Train with early stopping, validating on one of five folds, and return the RMSPE per round.

    The model from the best round is saved in `early_stopping/model`.
    """
    run = TrainingRun(spark, data_dir, output_dir, feature_store)
    folder = run.folder("early_stopping", (settings, patience))

    def train_and_evaluate() -> DataFrame:
        steps, best_round = FoldBooster(
            run.tree_rows(settings), FOLDS[0], settings
        ).stopped_early(patience)
        save(
            spark.createDataFrame(steps_to_model(steps[:best_round])).coalesce(1),
            folder / "model",
        )
        return local_table(
            spark,
            [
                (n, step.train_rmspe, step.valid_rmspe, n == best_round)
                for n, step in enumerate(steps, 1)
            ],
            build_schema(
                round_no=INT, train_rmspe=DOUBLE, valid_rmspe=DOUBLE, is_best=BOOLEAN
            ),
        )

    return load_or_build(folder / "errors", train_and_evaluate)


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    feature_store: Folder = None,
    settings: BoostingSettings = BoostingSettings(),
    depths: Sequence[int] = (3, 5, 7),
    feature_percents: Sequence[int] = (30, 60),
) -> DataFrame:
    """Grid-search tree depth and feature fraction with cross-validation, and flag the best pair."""
    run = TrainingRun(spark, data_dir, feature_store=feature_store)
    param_grid = sorted(product(depths, feature_percents))

    def evaluate_trial(trial: tuple[tuple[int, int], int]) -> float | None:
        (depth, feature_percent), fold = trial
        trial_settings = replace(
            settings, max_depth=depth, feature_share=feature_percent / 100
        )
        return (
            FoldBooster(training_data, fold, trial_settings, _FITS_AT_ONCE)
            .all_steps()[-1]
            .valid_rmspe
        )

    with run.tree_rows(settings).shared(settings) as training_data:
        errors = run_concurrently(
            spark, evaluate_trial, product(param_grid, FOLDS), _FITS_AT_ONCE
        )
    n_rows = training_data.rows.count()
    errors_by_params = [
        errors[start : start + N_FOLDS] for start in range(0, len(errors), N_FOLDS)
    ]
    mean_errors = [
        fmean(error for error in fold_errors if error is not None)
        for fold_errors in errors_by_params
    ]
    best_params = param_grid[mean_errors.index(min(mean_errors))]
    return local_table(
        spark,
        [
            (*params, n_rows, *scores, params == best_params)
            for params, *scores in zip(param_grid, errors_by_params, mean_errors)
        ],
        build_schema(
            max_depth=INT,
            feature_percent=INT,
            n_rows=LONG,
            fold_rmspe=DOUBLES,
            mean_rmspe=DOUBLE,
            is_best=BOOLEAN,
        ),
    )


def leak_free_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    feature_store: Folder = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return out-of-fold tree predictions from cross-validation grouped by `time_id`.

    Shuffled folds give optimistic scores because the model trains on other stocks at the time ids
    it is validated on. Here each time id belongs to one fold, and per-stock statistics use only
    training rows. The metrics are saved in `leak_free/fold_report`.
    """
    run = TrainingRun(spark, data_dir, output_dir, feature_store)

    def train(output_path: str) -> None:
        features_df = materialize(
            run.features.withColumn("fold", hash_fold(["time_id"]))
        )
        time_stats_df = materialize(context_stats(features_df, "time_id"))
        labelled_df = features_df.filter(is_valid_target())

        def fit_and_predict(fold: int) -> DataFrame:
            stock_stats_df = context_stats(
                labelled_df.filter(f"fold != {fold}"), "stock_id"
            )
            fold_data = shared_data.extended(
                materialize(stock_stats_df), TREE_STOCK_FEATURES, settings
            )
            model = fold_data.forest(
                steps_to_model(
                    FoldBooster(fold_data, fold, settings, len(folds)).all_steps()
                )
            )
            return with_held_out_forecast(
                fold_data.rows.filter(f"fold = {fold}"), {fold: model}
            )

        folds = [
            row.fold for row in labelled_df.select("fold").distinct().take(N_FOLDS)
        ]
        if len(folds) > 1:
            inputs_df = moment_tree_inputs(labelled_df, time_stats_df, run.dictionary)
            shared_data = TreeTrainingData.of(inputs_df, TREE_MOMENT_FEATURES, settings)
            predictions_df = reduce(
                DataFrame.union, run_concurrently(spark, fit_and_predict, folds)
            )
        else:
            predictions_df = labelled_df.withColumn(
                "prediction", F.lit(None).cast("double")
            )
        predictions_df.select(*OUT_OF_FOLD_COLUMNS).write.parquet(output_path)

    return load_or_cross_validate(run.folder("leak_free", settings), train)
