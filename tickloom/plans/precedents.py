"""Prediction intervals and nearest-neighbour forecasts based on labelled historical data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.metrics import optimal_scale_factor, is_valid_target
from tickloom.models.ensemble import BLEND_WEIGHTS, SavedModels
from tickloom.models.intervals import with_intervals
from tickloom.operators.buckets import book_volatility
from tickloom.operators.neighbours import build_time_profiles, find_nearest_profiles
from tickloom.plans.splits import load_listed_features
from tickloom.schema import BUCKET_KEY, SPLITS
from tickloom.session import run_concurrently
from tickloom.sources.inputs import MarketData
from tickloom.sources.outputs import Folder
from tickloom.sources.storage import materialize


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    model_dir: Folder = None,
    feature_store: Folder = None,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
    percent: int = 90,
) -> DataFrame:
    """Return each request's blended forecast with a prediction interval.

    Intervals target `percent` coverage and are calibrated per stock on the saved models' errors
    over the labelled history. They are too narrow if the models were trained on that same history.
    """
    data = MarketData(spark, data_dir)
    models = SavedModels(data, model_dir)

    def score_split(split: str) -> DataFrame:
        features_df = load_listed_features(data, split, feature_store)
        return materialize(
            models.blended_forecasts(features_df, weights).drop(*weights)
        )

    history, requests = run_concurrently(spark, score_split, SPLITS)
    calibration_df = history.filter(is_valid_target()).filter("blend > 0")
    forecasts = requests.selectExpr(*BUCKET_KEY, "row_id", "blend AS target")
    return with_intervals(
        forecasts,
        calibration_df.selectExpr("stock_id", "target / blend ratio"),
        percent,
    )


def similar_moment_forecast(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Forecast each request from its stock's labels at the most similar training time ids.

    Time ids are compared by the realized volatilities of all stocks. `target` minimises the
    relative error over the stock's `n_labels` valid labels at the nearest `neighbours`, and is null
    if there are no such labels.
    """
    data = MarketData(spark, data_dir)
    requests = data.spine("test")

    def build_split_profiles(split: str) -> DataFrame:
        df = build_time_profiles(book_volatility(data.book(split)), "rv")
        return materialize(
            df if split == "train" else df.join(requests, "time_id", "semi")
        )

    train_df, test_df = run_concurrently(spark, build_split_profiles, SPLITS)
    labels = data.usable_labels().withColumnRenamed("time_id", "past_id")
    return (
        requests.join(
            find_nearest_profiles(test_df, train_df, neighbours), "time_id", "left"
        )
        .withColumn("neighbours", F.coalesce("neighbours", F.array()))
        .withColumn("past_id", F.explode_outer("neighbours"))
        .join(labels, ["stock_id", "past_id"], "left")
        .groupBy(*BUCKET_KEY, "row_id", "neighbours")
        .agg(
            F.expr("int(count(target)) AS n_labels"),
            optimal_scale_factor("1").alias("target"),
        )
    )
