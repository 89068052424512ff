"""Evaluate baseline forecasts and backtest saved models on labelled historical data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.metrics import blend, rmse, rmspe, is_valid_target
from tickloom.models.ensemble import BLEND_WEIGHTS, SavedModels
from tickloom.models.linear import LeastSquaresFactors
from tickloom.models.trees import rank_inputs
from tickloom.models.validation import cv_report, model_errors
from tickloom.operators.buckets import aggregate, book_volatility
from tickloom.operators.feature_sets import TREE_INPUTS
from tickloom.operators.feeds import VOLATILITY_FEATURES
from tickloom.operators.folds import N_FOLDS, hash_fold
from tickloom.plans.splits import load_listed_features, compute_listed_statistics
from tickloom.schema import BUCKET_KEY, DOUBLE, LONG, STRING, build_schema
from tickloom.sources.csv import write_importance
from tickloom.sources.inputs import TRAIN_TABLES, MarketData
from tickloom.sources.outputs import Folder, load_or_build, output_folder, save
from tickloom.sources.storage import local_table, materialize


def _labelled_volatility(data: MarketData) -> DataFrame:
    current_rv = book_volatility(data.book("train")).select(*BUCKET_KEY, "rv")
    return data.usable_labels().join(current_rv, BUCKET_KEY)


def naive_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the no-change volatility forecast and the best constant forecast.

    The constant's errors are derived from the label moments, so both are computed in one pass.
    """
    best_constant = "avg(1 / target) / avg(1 / target / target)"
    metrics = {
        "n_rows": F.count("*"),
        "rv_rmspe": rmspe("rv"),
        "rv_rmse": rmse("rv"),
        "constant_rmspe": F.expr(
            "sqrt(var_pop(1 / target) / avg(1 / target / target))"
        ),
        "constant_rmse": F.expr(
            f"sqrt(var_pop(target) + pow(avg(target) - {best_constant}, 2))"
        ),
    }
    return aggregate(
        _labelled_volatility(MarketData(spark, data_dir)), [], metrics
    ).selectExpr(
        "stack(2, 'current_rv', n_rows, rv_rmspe, rv_rmse,"
        " 'best_constant', n_rows, constant_rmspe, constant_rmse) AS (model, n_rows, rmspe, rmse)"
    )


def _sum_of_other_folds(column: str) -> Column:
    by_fold = Window.orderBy("fold")
    windows = by_fold.rowsBetween(-N_FOLDS, -1), by_fold.rowsBetween(1, N_FOLDS)
    return sum(F.coalesce(F.sum(column).over(window), F.lit(0.0)) for window in windows)


def cross_validation_report(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Cross-validate the `factor * rv` baseline and save its predictions to `out_of_fold`."""
    data = MarketData(spark, data_dir)
    input_fingerprints = data.fingerprint("train_targets", "book_train")
    folder = output_folder(spark, output_dir, inputs=input_fingerprints)
    labelled_df = materialize(
        _labelled_volatility(data).withColumn("fold", hash_fold())
    )
    fold_sums = labelled_df.groupBy("fold").agg(
        F.expr("sum(rv / target) AS ratios"),
        F.expr("sum(pow(rv / target, 2)) AS squares"),
    )
    # Subtracting a fold's sum from the total risks catastrophic cancellation if one tiny target
    # dominates both.
    sum_ratios, sum_squares = (
        _sum_of_other_folds(name) for name in ("ratios", "squares")
    )
    fold_factors = F.broadcast(
        fold_sums.select("fold", F.try_divide(sum_ratios, sum_squares).alias("factor"))
    )
    forecasts = labelled_df.join(fold_factors, "fold").selectExpr(
        *BUCKET_KEY, "fold", "target", "factor", "factor * rv AS prediction"
    )
    return cv_report(save(forecasts, folder / "out_of_fold"), "factor")


def weighted_linear_baseline(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Fit a linear model on the eight volatilities to minimise RMSPE and return its forecasts.

    The fitted coefficients are saved to `coefficients`.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))
    valid_df = compute_listed_statistics(data, "train", VOLATILITY_FEATURES).filter(
        is_valid_target()
    )
    train_df = materialize(valid_df.fillna(0, VOLATILITY_FEATURES)).withColumn(
        "intercept", F.lit(1.0)
    )
    terms = ["intercept", *VOLATILITY_FEATURES]
    coefficients = dict(
        zip(terms, LeastSquaresFactors.of(train_df, terms).best_coefficients().tolist())
    )
    coefficients_df = local_table(
        spark, coefficients.items(), build_schema(term=STRING, coefficient=DOUBLE)
    )
    save(coefficients_df, folder / "coefficients")
    return train_df.select(
        *BUCKET_KEY, "target", blend(coefficients).alias("prediction")
    )


def _backtest(
    models: SavedModels, feature_store: Folder, weights: Mapping
) -> DataFrame:
    train_features = load_listed_features(models.data, "train", feature_store)
    return models.blended_forecasts(train_features, weights).filter(is_valid_target())


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: Folder = None,
    feature_store: Folder = None,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Compute error metrics on the labelled rows for each saved model family and their blend."""
    models = SavedModels(MarketData(spark, data_dir), model_dir)
    forecasts = _backtest(models, feature_store, weights)
    return model_errors(forecasts, [*weights, "blend"])


def forecast_error_by_stock(
    spark: SparkSession,
    data_dir: str,
    model_dir: Folder = None,
    feature_store: Folder = None,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Compute the saved blend's error, bias and share of total error for each stock."""
    models = SavedModels(MarketData(spark, data_dir), model_dir)
    forecasts = _backtest(models, feature_store, weights)
    metrics = {
        "n_rows": F.count("*"),
        "rmspe": rmspe("blend"),
        "rmse": rmse("blend"),
        "mean_ratio": F.expr("avg(blend / target)"),
    }
    squared_error = "n_rows * rmspe * rmspe"
    error_share = (
        f"try_divide({squared_error}, sum({squared_error}) OVER ()) AS error_share"
    )
    return aggregate(forecasts, ["stock_id"], metrics).selectExpr("*", error_share)


def fit_blend_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    feature_store: Folder = None,
) -> DataFrame:
    """Fit blend weights for the saved model families to minimise RMSPE on the labelled rows.

    The weights are saved to `blend_weights`; use `load_blend_weights` to read them for scoring.
    """
    data = MarketData(spark, data_dir)
    models = SavedModels(data, model_dir)
    families = list(BLEND_WEIGHTS)
    input_fingerprints = data.fingerprint(*TRAIN_TABLES, "stock_dictionary")
    folder = output_folder(
        spark,
        output_dir,
        inputs=input_fingerprints,
        models=models.fingerprint(families),
    )
    columns = [*(f"w_{family}" for family in families), "rmspe", "default_rmspe"]

    def fit() -> DataFrame:
        least_squares = LeastSquaresFactors.of(
            _backtest(models, feature_store, BLEND_WEIGHTS), families
        )
        default_weights = list(BLEND_WEIGHTS.values())
        best_weights = min(
            least_squares.best_mixture().tolist(),
            default_weights,
            key=least_squares.rmspe,
        )
        values = [
            *best_weights,
            least_squares.rmspe(best_weights),
            least_squares.rmspe(default_weights),
        ]
        row = [
            least_squares.n_rows,
            *(value if least_squares.n_rows else None for value in values),
        ]
        return local_table(
            spark, [row], build_schema(n_rows=LONG, **dict.fromkeys(columns, DOUBLE))
        )

    return load_or_build(folder / "blend_weights", fit)


def load_blend_weights(spark: SparkSession, folder: Folder) -> dict[str, float]:
    """Load the weights that `fit_blend_weights` saved in `folder`, keyed by model family."""
    row = (output_folder(spark, folder) / "blend_weights").read().first()
    return {family: row[f"w_{family}"] for family in BLEND_WEIGHTS}


def saved_tree_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
) -> DataFrame:
    """Rank the tree inputs by their gain in the saved models, and write `importance.csv`.

    To match the scale of earlier rankings, the mean gain across folds is divided by the number
    of folds a second time.
    """
    models = SavedModels(MarketData(spark, data_dir), model_dir)
    folder = output_folder(spark, output_dir, models=models.fingerprint(["trees"]))
    ranking = rank_inputs(models.table("trees"), TREE_INPUTS, divisor=N_FOLDS**2)
    (folder / "importance.csv").publish(partial(write_importance, ranking))
    return ranking
