"""Aggregate tick measures by bucket, tail window and time slice."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.measures import tail_filter, time_slice
from tickloom.functions.statistics import (
    Spec,
    build_aggregates,
    partial_volatility,
    realized_volatility,
)
from tickloom.operators.feeds import Feed
from tickloom.operators.slices import merged_summary
from tickloom.operators.ticks import BEST_QUOTES, distinct_ticks, wap_returns
from tickloom.schema import BUCKET_KEY, BUCKET_SECONDS, SEQUENCE_COLUMN


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates in `columns`."""
    return df.groupBy(*keys).agg(*columns.values()).toDF(*keys, *columns)


def summarize(df: DataFrame, keys: Sequence[str], spec: Spec, prefix: str) -> DataFrame:
    """Group by `keys` and compute each entry of `spec` as `{prefix}_{column}_{statistic}`."""
    return aggregate(df, keys, build_aggregates(spec, prefix))


def bucket_volatility(ticks: DataFrame) -> DataFrame:
    """Compute `n_ticks`, `last_second` and top-of-book `rv` per bucket from deduplicated ticks."""
    agg_exprs = {
        "n_ticks": F.count("*"),
        "last_second": F.max("seconds_in_bucket"),
        "rv": realized_volatility("log_return_wap1"),
    }
    return aggregate(wap_returns(ticks), BUCKET_KEY, agg_exprs)


def book_volatility(book: DataFrame) -> DataFrame:
    """Compute `bucket_volatility` from a raw order book, reading only top-of-book quotes."""
    required_cols = [
        name for name in book.columns if name in (*BEST_QUOTES, SEQUENCE_COLUMN)
    ]
    return bucket_volatility(distinct_ticks(book.select(*required_cols)))


def _zero_fill_stats(stats: DataFrame, feed: Feed, start: int = 0) -> DataFrame:
    return stats.fillna(0, feed.statistic_names(start)) if feed.zero_fill else stats


def bucket_stats(measured: DataFrame, feed: Feed) -> DataFrame:
    """Compute the feed's statistics over each full bucket."""
    return _zero_fill_stats(
        summarize(measured, BUCKET_KEY, feed.statistics, feed.name), feed
    )


def tail_stats(measured: DataFrame, feed: Feed, tail_seconds: int = 300) -> DataFrame:
    """Compute the feed's statistics over each bucket's last `tail_seconds`, omitting empty windows.

    Measures are computed on the full bucket, so the first return uses a tick before the window.
    """
    start = BUCKET_SECONDS - tail_seconds
    tail_df = measured.filter(tail_filter(tail_seconds))
    return _zero_fill_stats(
        summarize(tail_df, BUCKET_KEY, feed.statistics, feed.prefix(start)), feed, start
    )


def _explode_tails(measured: DataFrame, start_seconds: Sequence[int]) -> DataFrame:
    """Explode each tick into one row per `start_second` at or before it."""
    exploded_df = measured.selectExpr(
        "*", f"explode(array({', '.join(map(str, start_seconds))})) start_second"
    )
    return exploded_df.filter("seconds_in_bucket >= start_second")


def _half_aggregates(feed: Feed) -> dict[str, Column]:
    midpoint = BUCKET_SECONDS // 2
    predicates = (f"seconds_in_bucket < {midpoint}", f"seconds_in_bucket >= {midpoint}")
    agg_exprs = [
        partial_volatility(name, predicate)
        for name in feed.returns.values()
        for predicate in predicates
    ]
    return dict(zip(feed.half_names, agg_exprs))


def half_volatilities(measured: DataFrame, feed: Feed) -> DataFrame:
    """Compute half-bucket volatilities in wide format, with null for a half without ticks."""
    return aggregate(measured, BUCKET_KEY, _half_aggregates(feed))


def tail_summaries(measured: DataFrame, feed: Feed, **extras: Column) -> DataFrame:
    """Aggregate each bucket's ticks into one row for the full bucket and one per tail window.

    The full bucket is treated as a window starting at second 0, so a single aggregation covers all
    windows and stays narrow enough for whole-stage code generation. Each row's statistics are
    packed into one array column, `feed.block`, to keep downstream schemas narrow too. The
    full-bucket row also holds the half-bucket volatilities and the additional aggregates `extras`.
    """
    stat_exprs = list(build_aggregates(feed.statistics, feed.name).values())
    if feed.zero_fill:
        stat_exprs = [F.coalesce(expr, F.lit(0.0)) for expr in stat_exprs]
    bucket_aggs = _half_aggregates(feed) | extras
    agg_exprs = {"statistics": F.array(stat_exprs).cast("array<double>")} | bucket_aggs
    window_stats = aggregate(
        _explode_tails(measured, feed.starts), [*BUCKET_KEY, "start_second"], agg_exprs
    )
    block_exprs = [
        f"if(start_second = {s}, statistics, NULL) AS {feed.block(s)}"
        for s in feed.starts
    ]
    bucket_exprs = [
        f"if(start_second = 0, {name}, NULL) AS {name}" for name in bucket_aggs
    ]
    return window_stats.selectExpr(*BUCKET_KEY, *block_exprs, *bucket_exprs)


def summary_parts(measured: DataFrame, feed: Feed) -> DataFrame:
    """Compute the feed's statistics arrays and half-bucket volatilities for `merge_parts`."""
    return (merged_summary if feed.slice_seconds else tail_summaries)(measured, feed)


def merge_parts(*dfs: DataFrame) -> DataFrame:
    """Merge the columns of all inputs into one row per bucket, with null for missing values.

    This implements a multi-way full outer join as a union and a single aggregation.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    value_cols = [name for name in union_df.columns if name not in BUCKET_KEY]
    return aggregate(
        union_df,
        BUCKET_KEY,
        {name: F.first(name, ignorenulls=True) for name in value_cols},
    )


def bucket_summary(raw_ticks: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate raw ticks into statistics arrays and half-bucket volatilities per bucket."""
    return merge_parts(summary_parts(feed.measure(raw_ticks), feed))


def _volatility_by_series(measured: DataFrame, feed: Feed, group_col: str) -> DataFrame:
    rv_exprs = {
        label: realized_volatility(name) for label, name in feed.returns.items()
    }
    wide_df = aggregate(
        measured, [*BUCKET_KEY, group_col], {"n_ticks": F.count("*")} | rv_exprs
    )
    long_df = wide_df.unpivot(
        [*BUCKET_KEY, group_col, "n_ticks"], list(rv_exprs), "series", "rv"
    )
    return long_df.select(*BUCKET_KEY, "series", group_col, "n_ticks", "rv")


def slice_volatility(measured: DataFrame, feed: Feed, num_slices: int = 2) -> DataFrame:
    """Compute `n_ticks` and `rv` per bucket, return series and non-empty slice (`slice_no`)."""
    sliced_df = measured.withColumn("slice_no", time_slice(num_slices))
    return _volatility_by_series(sliced_df, feed, "slice_no")


def tail_volatility(
    measured: DataFrame, feed: Feed, start_seconds: Sequence[int]
) -> DataFrame:
    """Compute `n_ticks` and `rv` per bucket, return series and non-empty tail (`start_second`).

    Ticks are pre-aggregated by the latest window start at or before them, then rolled up by window.
    """
    start_exprs = ", ".join(
        f"if(seconds_in_bucket >= {start}, {start}, NULL)" for start in start_seconds
    )
    sliced_df = measured.withColumn(
        "seconds_in_bucket", F.expr(f"greatest(NULL, {start_exprs})")
    )
    slice_stats = _volatility_by_series(sliced_df, feed, "seconds_in_bucket")
    agg_exprs = {"n_ticks": F.sum("n_ticks"), "rv": realized_volatility("rv")}
    return aggregate(
        _explode_tails(slice_stats, start_seconds),
        [*BUCKET_KEY, "series", "start_second"],
        agg_exprs,
    )
