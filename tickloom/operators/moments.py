"""Mergeable per-stock statistics that update incrementally, without rereading old buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.buckets import aggregate
from tickloom.operators.context import STOCK_CONTEXT
from tickloom.operators.feeds import VOLATILITY_FEATURES
from tickloom.schema import DOUBLE, LONG, STRING, build_schema

MOMENT_KEY = ["stock_id", "feature"]
MOMENT_SCHEMA = build_schema(
    stock_id=LONG,
    feature=STRING,
    n_buckets=LONG,
    **dict.fromkeys(["n", "mean", "m2", "m3", "lowest", "highest"], DOUBLE),
)


def _aggregate_per_feature(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return aggregate(
        df, MOMENT_KEY, {name: F.expr(sql) for name, sql in agg_exprs.items()}
    )


def stock_moments(df: DataFrame) -> DataFrame:
    """Compute count, mean, central moment sums, min and max per stock and volatility feature."""
    return _aggregate_per_feature(
        df.unpivot("stock_id", VOLATILITY_FEATURES, "feature", "x"),
        n_buckets="count(*)",
        n="double(count(x))",
        mean="avg(x)",
        m2="var_pop(x) * count(x)",
        m3="coalesce(skewness(x), 0) * pow(var_pop(x), 1.5) * count(x)",
        lowest="min(x)",
        highest="max(x)",
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the `stock_moments` of two sets of buckets into the moments of their union."""
    window = "OVER (PARTITION BY stock_id, feature)"
    mean_shift = f"mean - try_divide(sum(n * mean) {window}, sum(n) {window}) AS shift"
    return _aggregate_per_feature(
        left.unionByName(right).selectExpr("*", mean_shift),
        n_buckets="sum(n_buckets)",
        n="sum(n)",
        mean="try_divide(sum(n * mean), sum(n))",
        m2="sum(m2 + n * shift * shift)",
        m3="sum(m3 + 3 * m2 * shift + n * shift * shift * shift)",
        lowest="min(lowest)",
        highest="max(highest)",
    )


def context_from_moments(moments: DataFrame) -> DataFrame:
    """Derive the `context_stats` columns from the moments, with one row per stock."""
    mean_std_skew = (
        "mean",
        "if(n < 2, NULL, sqrt(m2 / (n - 1)))",
        "CASE WHEN n < 3 THEN NULL WHEN lowest = highest THEN 0D"
        " ELSE n * sqrt(n - 1) / (n - 2) * try_divide(m3, pow(m2, 1.5)) END",
    )
    columns = [
        F.expr(f"max(if(feature = '{feature}', {stat_expr}, NULL))")
        for feature in VOLATILITY_FEATURES
        for stat_expr in mean_std_skew
    ]
    aggregations = {"n_buckets": F.max("n_buckets")} | dict(zip(STOCK_CONTEXT, columns))
    return aggregate(moments, ["stock_id"], aggregations)
