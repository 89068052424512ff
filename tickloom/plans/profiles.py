"""Data profiling and exploratory reports for ticks, features and stocks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import statistics
from tickloom.functions.matrices import name_at
from tickloom.functions.measures import time_slice
from tickloom.functions.metrics import is_valid_target
from tickloom.operators import comovement
from tickloom.operators.buckets import aggregate
from tickloom.operators.context import with_context
from tickloom.operators.feature_sets import ALL_FEATURES
from tickloom.operators.feeds import BOOK, TRADE
from tickloom.operators.joins import distinct_stocks, stock_bloom_filter, salted_join
from tickloom.operators.ticks import BEST_QUOTES, distinct_ticks, wap_returns
from tickloom.plans.splits import union_splits, load_listed_features
from tickloom.schema import BUCKET_KEY, CLUSTER_SCHEMA
from tickloom.sources.inputs import MarketData
from tickloom.sources.outputs import Folder, load_or_build, output_folder, save
from tickloom.sources.storage import materialize


def minute_volatility_profile(
    spark: SparkSession, data_dir: str, slices: int = 10
) -> DataFrame:
    """Summarise each stock's realized volatility by time slice within the ten-minute bucket."""
    book = MarketData(spark, data_dir).book("train").select(*BEST_QUOTES)
    ticks = wap_returns(distinct_ticks(book)).withColumn("slice_no", time_slice(slices))
    slice_aggs = {
        "n_ticks": F.count("*"),
        "rv": statistics.realized_volatility("log_return_wap1"),
    }
    stock_aggs = {
        "n_ticks": F.sum("n_ticks"),
        "n_buckets": F.count("*"),
        "mean_rv": F.avg("rv"),
        "std_rv": F.stddev_samp("rv"),
    }
    slice_stats = aggregate(ticks, [*BUCKET_KEY, "slice_no"], slice_aggs)
    return aggregate(slice_stats, ["stock_id", "slice_no"], stock_aggs)


def stock_tick_summary(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("stock_id",),
    spec: statistics.Spec = BOOK.statistics,
) -> DataFrame:
    """Compute order-book statistics over all training ticks, grouped by `keys` (default: stock)."""
    ticks = BOOK.measure(MarketData(spark, data_dir).book("train"))
    if set(keys) <= set(BUCKET_KEY):
        # Each bucket belongs to a single group, so counting first ticks avoids a distinct count.
        n_buckets = F.expr("count_if(previous IS NULL)")
    else:
        n_buckets = F.count_distinct(*BUCKET_KEY)
    return aggregate(
        ticks,
        keys,
        {"n_buckets": n_buckets} | statistics.build_aggregates(spec, "book"),
    )


def cluster_trade_activity(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Aggregate stock count, trade count, share volume and traded value per cluster and time id.

    The cluster mapping is neither collected nor broadcast, so it can be arbitrarily large (e.g. a
    whole market's option series). Partitions of stocks without a cluster are still pruned.
    """
    data = MarketData(spark, data_dir)
    clusters = data.table("stock_clusters").filter("cluster IS NOT NULL")
    ticks = TRADE.measure(data.trades(split).filter(stock_bloom_filter(clusters)))
    bucket_aggs = {"n_trades": F.count("*")} | {
        x: statistics.total(x) for x in ("size", "amount")
    }
    bucket_totals = materialize(aggregate(ticks, BUCKET_KEY, bucket_aggs))
    joined_df = salted_join(bucket_totals, clusters, ["stock_id"], "time_id")
    cluster_aggs = {"n_stocks": F.count("*")} | {
        name: F.sum(name) for name in bucket_aggs
    }
    return aggregate(joined_df, ["cluster", "time_id"], cluster_aggs)


def approx_tick_quantiles(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("price_spread1", "total_volume", "log_return_wap1"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    error: float = 0.001,
) -> DataFrame:
    """Estimate each stock's spread, depth and return percentiles within rank error `error`."""
    probabilities = [percent / 100 for percent in percents]
    accuracy = math.ceil(2 / error)
    quantile_aggs = {
        name: F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("at"),
        )
        for name in measures
    }
    ticks = BOOK.measure(MarketData(spark, data_dir).book("train"))
    return (
        aggregate(ticks, ["stock_id"], quantile_aggs)
        .unpivot("stock_id", list(measures), "measure", "sketch")
        .select("*", F.posexplode("sketch.at").alias("place", "estimate"))
        .withColumn("pct", F.lit(list(percents))[F.col("place")])
        .select("stock_id", "measure", "pct", "sketch.n_values", "estimate")
    )


def _unpivot_features(data: MarketData, split: str) -> DataFrame:
    """Unpivot to one row per listed bucket and feature, with index `feature_no` and value `x`."""
    features_df = with_context(load_listed_features(data, split))
    return features_df.selectExpr("*", "posexplode(features) AS (feature_no, x)")


def _aggregate_by_feature(values: DataFrame, columns: dict) -> DataFrame:
    stats = aggregate(values, ["feature_no"], columns)
    return stats.select(name_at(ALL_FEATURES, "feature_no").alias("feature"), *columns)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics per feature and split to help detect drift."""
    data = MarketData(spark, data_dir)
    columns = {
        "n_values": F.count("x"),
        "n_nulls": F.expr("count_if(x IS NULL)"),
        "mean": F.avg("x"),
        "std": F.stddev_samp("x"),
        "min_value": F.min("x"),
        "max_value": F.max("x"),
    }
    return union_splits(
        spark,
        lambda split: _aggregate_by_feature(_unpivot_features(data, split), columns),
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the 176 features with the target, skipping nulls and invalid targets."""
    values = _unpivot_features(MarketData(spark, data_dir), "train").filter(
        is_valid_target()
    )
    columns = {
        "n_rows": F.count("x"),
        "correlation": statistics.correlation("x", "target"),
    }
    return _aggregate_by_feature(values, columns)


def stock_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between stocks' labels over their shared time ids."""
    return comovement.pair_correlations(
        MarketData(spark, data_dir).usable_labels(), "target"
    )


def learn_stock_clusters(
    spark: SparkSession, data_dir: str, output_dir: Folder = None, k: int = 5
) -> DataFrame:
    """Cluster stocks by their correlations, and save the map as `stock_clusters.parquet`."""
    data = MarketData(spark, data_dir)
    folder = output_folder(
        spark, output_dir, inputs=data.fingerprint("train_targets"), k=k
    )

    def fit_clusters() -> DataFrame:
        stocks = distinct_stocks(data.usable_labels())
        profiles = comovement.correlation_profiles(
            stocks, stock_correlation(spark, data_dir)
        )
        return comovement.cluster_profiles(profiles, k)

    assignments = load_or_build(folder / "cluster_members", fit_clusters)
    save(assignments.select(*CLUSTER_SCHEMA.names), folder / "stock_clusters.parquet")
    return assignments
