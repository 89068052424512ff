"""Context features: volatility statistics aggregated by stock, time id and stock cluster."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import concat_blocks
from tickloom.functions.statistics import Spec, build_aggregates, statistic_names
from tickloom.operators.buckets import aggregate
from tickloom.operators.feeds import TICK_FEATURES, VOLATILITY_FEATURES
from tickloom.operators.joins import lookup_stock

_KEYS = ("time_id", "stock_id")
_MOMENTS = ("mean", "std", "skew")

CONTEXT_STATISTICS = dict.fromkeys(VOLATILITY_FEATURES, _MOMENTS)
TIME_CONTEXT = statistic_names(CONTEXT_STATISTICS, "time_id")
STOCK_CONTEXT = statistic_names(CONTEXT_STATISTICS, "stock_id")

# The volatility and liquidity features that are averaged over each cluster.
CLUSTER_FEATURES = [
    "book_log_return_wap1_rv",
    "book_total_volume_mean",
    "trade_size_sum",
    "trade_order_count_sum",
    "book_price_spread1_mean",
    "book_bid_spread_mean",
    "book_ask_spread_mean",
    "book_volume_imbalance_mean",
    "book_bid_ask_spread_mean",
]


def context_stats(df: DataFrame, key: str) -> DataFrame:
    """Compute `n_buckets` and each volatility's mean, std and skew per `stock_id` or `time_id`."""
    return aggregate(
        df,
        [key],
        {"n_buckets": F.count("*")} | build_aggregates(CONTEXT_STATISTICS, key),
    )


def attach_context(
    df: DataFrame,
    time_stats: DataFrame,
    stock_stats: DataFrame,
    spec: Spec = CONTEXT_STATISTICS,
) -> DataFrame:
    """Join the time id and stock statistics and append them to each row's 128 `features`."""
    time_cols = statistic_names(spec, "time_id")
    stock_cols = statistic_names(spec, "stock_id")
    time_df = time_stats.selectExpr(
        "time_id", f"array({', '.join(time_cols)}) AS of_time"
    )
    stock_df = stock_stats.selectExpr(
        "stock_id", f"array({', '.join(stock_cols)}) AS of_stock"
    )
    blocks = {"features": TICK_FEATURES, "of_time": time_cols, "of_stock": stock_cols}
    return (
        lookup_stock(df.join(time_df, "time_id", "left"), stock_df)
        .withColumn("features", concat_blocks(blocks))
        .drop("of_time", "of_stock", *VOLATILITY_FEATURES)
    )


def attach_time_context(df: DataFrame, time_stats: DataFrame) -> DataFrame:
    """Join only the time id statistics and append them to each row's 128 `features`."""
    time_df = time_stats.select("time_id", F.array(*TIME_CONTEXT).alias("of_time"))
    features = concat_blocks({"features": TICK_FEATURES, "of_time": TIME_CONTEXT})
    joined_df = df.join(time_df, "time_id", "left")
    return joined_df.withColumn("features", features).drop(
        "of_time", *VOLATILITY_FEATURES
    )


def with_context(df: DataFrame) -> DataFrame:
    """Compute the 48 context statistics from a feature table and append them to its `features`."""
    return attach_context(
        df, context_stats(df, "time_id"), context_stats(df, "stock_id")
    )


def with_contexts(
    df: DataFrame, fill_values: Sequence[float | None]
) -> tuple[DataFrame, dict]:
    """Append context statistics for each fill value for missing volatilities, in one join step.

    Also returns a mapping from each fill value to the indices of its 176 values in `features`.
    """
    alias_maps = [
        {f"{name}_{i}": name for name in VOLATILITY_FEATURES}
        for i in range(len(fill_values))
    ]
    imputed_cols = {
        alias: F.coalesce(name, F.lit(fill_value))
        for fill_value, alias_map in zip(fill_values, alias_maps)
        for alias, name in alias_map.items()
    }

    def build_spec(names: Iterable[str]) -> Spec:
        return dict.fromkeys(names, _MOMENTS)

    def get_feature_names(names: Iterable[str]) -> list[str]:
        return TICK_FEATURES + [
            x for key in _KEYS for x in statistic_names(build_spec(names), key)
        ]

    imputed_df = df.withColumns(imputed_cols)
    spec = build_spec(imputed_cols)
    all_names = get_feature_names(imputed_cols)
    stats = [aggregate(imputed_df, [key], build_aggregates(spec, key)) for key in _KEYS]
    feature_indices = [
        list(map(all_names.index, get_feature_names(alias_map)))
        for alias_map in alias_maps
    ]
    return attach_context(df, *stats, spec), dict(zip(fill_values, feature_indices))


def cluster_means(
    df: DataFrame, feature_cols: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Compute `n_stocks` and each feature's mean per time id and non-null `cluster`."""
    agg_exprs = {"n_stocks": F.count("*")} | {
        name: F.avg(name) for name in feature_cols
    }
    return aggregate(
        df.filter("cluster IS NOT NULL"), ["time_id", "cluster"], agg_exprs
    )


def cluster_pivot(
    df: DataFrame,
    clusters: Sequence[int],
    feature_cols: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """Pivot per-cluster feature means into `{feature}_c{cluster}` columns, one row per time id."""
    agg_exprs = {
        f"{name}_c{cluster}": F.expr(f"avg(if(cluster = {int(cluster)}, {name}, NULL))")
        for name in feature_cols
        for cluster in clusters
    }
    return aggregate(df, ["time_id"], agg_exprs)
