"""Statistics across buckets, stocks and clusters, and the model inputs that include them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import context
from tickloom.operators.feature_sets import ALL_FEATURES, dense_inputs, tree_inputs
from tickloom.operators.features import with_feature_columns
from tickloom.operators.feeds import VOLATILITY_FEATURES
from tickloom.operators.joins import lookup_stock
from tickloom.plans.splits import load_listed_features, compute_listed_statistics
from tickloom.schema import BUCKET_KEY
from tickloom.sources.inputs import TRAIN_TABLES, MarketData
from tickloom.sources.outputs import Folder, output_folder, save


def _context_stats(data: MarketData, split: str, key: str) -> DataFrame:
    return context.context_stats(
        compute_listed_statistics(data, split, VOLATILITY_FEATURES), key
    )


def stock_context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev and skewness of eight volatilities per stock over labelled buckets."""
    return _context_stats(MarketData(spark, data_dir), "train", "stock_id")


def time_context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev and skewness of eight volatilities across stocks per time id."""
    return _context_stats(MarketData(spark, data_dir), "train", "time_id")


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 176 features per labelled bucket in `ALL_FEATURES` order, preserving nulls."""
    features = context.with_context(
        load_listed_features(MarketData(spark, data_dir), "train")
    )
    return features.select(*BUCKET_KEY, "target", "features")


def named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `context_features` with one column per feature, for SQL and external training."""
    return with_feature_columns(context_features(spark, data_dir), ALL_FEATURES)


def tree_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock index and 103 `TREE_FEATURES` per labelled bucket, preserving nulls."""
    data = MarketData(spark, data_dir)
    inputs = tree_inputs(
        load_listed_features(data, "train"), data.table("stock_dictionary")
    )
    return inputs.select(*BUCKET_KEY, "target", "stock_id_idx", "features")


def dense_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock index and 176 network features per labelled bucket, filling nulls with 0."""
    data = MarketData(spark, data_dir)
    inputs = dense_inputs(
        load_listed_features(data, "train"), data.table("stock_dictionary")
    )
    return inputs.select(*BUCKET_KEY, "target", "stock_id_idx", "features")


def scoring_context_from_training(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Compute context features per request, independent of which other time ids are requested.

    Per-stock statistics come from the training split and are saved to `stock_context`.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))
    stock_stats = save(
        _context_stats(data, "train", "stock_id"), folder / "stock_context"
    )
    time_stats = _context_stats(data, "test", "time_id")
    enriched_requests = lookup_stock(
        data.spine("test").join(time_stats, "time_id", "left"), stock_stats
    )
    return enriched_requests.select(
        *BUCKET_KEY, "row_id", *context.TIME_CONTEXT, *context.STOCK_CONTEXT
    )


def _statistics_with_clusters(data: MarketData) -> DataFrame:
    bucket_stats = compute_listed_statistics(data, "train", context.CLUSTER_FEATURES)
    return lookup_stock(bucket_stats, data.table("stock_clusters"))


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volatility and liquidity per stock cluster and time id."""
    return context.cluster_means(_statistics_with_clusters(MarketData(spark, data_dir)))


def cluster_features(
    spark: SparkSession, data_dir: str, clusters: Sequence[int] = (0, 1, 2, 3, 4)
) -> DataFrame:
    """Return each labelled bucket with its stock's cluster and all cluster means at its time id."""
    data = MarketData(spark, data_dir)
    means = context.cluster_pivot(_statistics_with_clusters(data), clusters)
    buckets = lookup_stock(data.spine("train"), data.table("stock_clusters"))
    return buckets.join(means, "time_id", "left").select(
        *BUCKET_KEY, "cluster", *means.columns[1:]
    )
