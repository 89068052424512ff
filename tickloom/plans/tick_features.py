"""Jobs that compute per-tick measures, bucket statistics and the 128 tick features.

Each job reads the ticks selected by its `scope`: by default, all stocks in the training split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.measures import row_id
from tickloom.functions.statistics import count_distinct_seconds
from tickloom.operators import buckets, features, order_flow
from tickloom.operators.feeds import BOOK, FEEDS, TRADE, TRADE_BY_SIZE, Feed
from tickloom.operators.joins import restrict_to_stocks
from tickloom.operators.late import union_in_arrival_order
from tickloom.schema import BUCKET_KEY, TICK_KEY
from tickloom.sources.inputs import BUCKET_LISTS, MarketData, with_file_sequence


@dataclass(frozen=True)
class TickScope:
    """Selects ticks from the `train` or `test` split, optionally filtered to `stock_ids`.

    With `file_order`, every row counts as a tick, and file order breaks ties within a second.
    """

    split: str = "train"
    stock_ids: Sequence[int] | None = None
    file_order: bool = False


def _read_raw_ticks(
    spark: SparkSession, data_dir: str, scope: TickScope, feed: Feed
) -> DataFrame:
    ticks_df = MarketData(spark, data_dir).table(
        f"{feed.name}_{scope.split}", scope.stock_ids
    )
    return with_file_sequence(ticks_df) if scope.file_order else ticks_df


def _compute_tick_measures(
    spark: SparkSession, data_dir: str, scope: TickScope, feed: Feed
) -> DataFrame:
    return feed.measure(_read_raw_ticks(spark, data_dir, scope, feed))


def _select_with_row_id(df: DataFrame, *columns) -> DataFrame:
    return df.select(*BUCKET_KEY, row_id().alias("row_id"), *columns)


def book_tick_measures(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute weighted average prices, log returns, spreads and volumes per order-book snapshot."""
    measure_columns = [name for name in BOOK.statistics if name not in TICK_KEY]
    return _compute_tick_measures(spark, data_dir, scope, BOOK).select(
        *TICK_KEY, *measure_columns
    )


def trade_tick_measures(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the amount, price per order, log return and inter-arrival time of each trade."""
    measure_columns = ["amount", "size_div_order_count", "log_return", "seconds_diff"]
    return _compute_tick_measures(spark, data_dir, scope, TRADE).select(
        *TICK_KEY, *measure_columns
    )


def realized_volatility(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the realized volatility of the top-of-book weighted average price per bucket."""
    return _select_with_row_id(
        buckets.book_volatility(_read_raw_ticks(spark, data_dir, scope, BOOK)),
        "n_ticks",
        "rv",
    )


def book_bucket_stats(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the 39 order-book statistics per bucket. Undefined statistics are null."""
    return buckets.bucket_stats(
        _compute_tick_measures(spark, data_dir, scope, BOOK), BOOK
    )


def trade_bucket_stats(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the 22 trade statistics per bucket. Undefined statistics are filled with 0."""
    return buckets.bucket_stats(
        _compute_tick_measures(spark, data_dir, scope, TRADE), TRADE
    )


def book_tail_stats(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 300,
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute order-book statistics over each bucket's trailing window, nearest the forecast period."""
    return buckets.tail_stats(
        _compute_tick_measures(spark, data_dir, scope, BOOK), BOOK, seconds
    )


def trade_tail_stats(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 300,
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute trade statistics over each bucket's trailing window, nearest the forecast period."""
    return buckets.tail_stats(
        _compute_tick_measures(spark, data_dir, scope, TRADE), TRADE, seconds
    )


def half_bucket_volatility(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute realized volatility per half-bucket for both book levels and for trades."""
    book_df, trades_df = (
        buckets.slice_volatility(
            _compute_tick_measures(spark, data_dir, scope, feed), feed
        )
        for feed in (BOOK, TRADE)
    )
    return book_df.unionByName(trades_df).withColumnRenamed("slice_no", "half")


def tail_volatility_ladder(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[int] = (100, 200, 300, 400, 500),
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute each bucket's volatility over several trailing windows, to help choose a window length."""
    book_df, trades_df = (
        buckets.tail_volatility(
            _compute_tick_measures(spark, data_dir, scope, feed), feed, starts
        )
        for feed in (BOOK, TRADE)
    )
    return book_df.unionByName(trades_df)


def _volatility_change(
    spark: SparkSession, data_dir: str, scope: TickScope, feed: Feed
) -> DataFrame:
    half_volatilities_df = buckets.half_volatilities(
        _compute_tick_measures(spark, data_dir, scope, feed), feed
    )
    changes_df = features.with_changes(half_volatilities_df, [feed])
    has_second_half = f"{feed.half_names[-1]} IS NOT NULL"
    return changes_df.filter(has_second_half).select(*BUCKET_KEY, *feed.change_names)


def book_volatility_change(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the change in order-book volatility from each bucket's first half to its second."""
    return _volatility_change(spark, data_dir, scope, BOOK)


def trade_volatility_change(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the change in trade volatility from each bucket's first half to its second."""
    return _volatility_change(spark, data_dir, scope, TRADE)


def book_features(
    spark: SparkSession,
    data_dir: str,
    tails: Sequence[int] = (300,),
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute the 82 order-book features per bucket, as an array in `BOOK.feature_names` order.

    Each entry in `tails` is a trailing window length in seconds and contributes 39 statistics.
    """
    feed = replace(BOOK, tails=tuple(tails))
    return _select_with_row_id(
        features.feed_features(_read_raw_ticks(spark, data_dir, scope, feed), feed),
        "features",
    )


def trade_features(
    spark: SparkSession,
    data_dir: str,
    tails: Sequence[int] = (300,),
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute the 46 trade features per bucket, backward compatible with existing models."""
    feed = replace(TRADE, tails=tuple(tails))
    features_df = features.feed_features(
        _read_raw_ticks(spark, data_dir, scope, feed), feed
    )
    return features.with_feature_columns(
        _select_with_row_id(features_df, "features"), feed.feature_names
    )


def corrected_trade_features(
    spark: SparkSession,
    data_dir: str,
    tails: Sequence[int] = (300,),
    scope: TickScope = TickScope(),
) -> DataFrame:
    """Compute the 46 trade features for new models, with shares per order and no cross-bucket carry-over."""
    feed = replace(TRADE_BY_SIZE, tails=tuple(tails))
    features_df = features.feed_features(
        _read_raw_ticks(spark, data_dir, scope, feed), feed, carry_over=False
    )
    return features.with_feature_columns(
        _select_with_row_id(features_df, "features"), feed.feature_names
    )


def feature_table(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute the 128 book and trade features per bucket, in `TICK_FEATURES` order.

    Stocks come from the split's bucket list, which is not needed if `scope.stock_ids` is set.
    """
    tick_dfs = [_read_raw_ticks(spark, data_dir, scope, feed) for feed in FEEDS]
    if scope.stock_ids is None:
        bucket_list_df = MarketData(spark, data_dir).table(BUCKET_LISTS[scope.split])
        tick_dfs = restrict_to_stocks(bucket_list_df, *tick_dfs)
    return _select_with_row_id(features.feature_table(*tick_dfs), "features")


def file_order_feature_table(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Compute `feature_table` for feeds stored in arrival order, allowing multiple ticks per second."""
    return feature_table(spark, data_dir, TickScope(split, file_order=True))


def sequenced_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `book_features` for the training book, treating late snapshots as additional ticks.

    Ticks within a second are ordered by arrival. `shared_seconds` counts the seconds in a bucket
    that have more than one tick.
    """
    data = MarketData(spark, data_dir)
    measures_df = BOOK.measure(
        union_in_arrival_order(data.book("train"), data.table("book_late"))
    )
    repeated_second_expr = (
        "if(seconds_in_bucket = previous.seconds_in_bucket, seconds_in_bucket, NULL)"
    )
    summaries_df = buckets.tail_summaries(
        measures_df, BOOK, shared_seconds=count_distinct_seconds(repeated_second_expr)
    )
    features_df = features.with_changes(buckets.merge_parts(summaries_df), [BOOK])
    return features_df.select(
        *BUCKET_KEY, "shared_seconds", features.feature_vector([BOOK])
    )


def order_flow_features(
    spark: SparkSession, data_dir: str, scope: TickScope = TickScope()
) -> DataFrame:
    """Compute order-flow imbalance and effective spread per bucket from each trade's prevailing quote."""
    if scope.file_order:
        raise ValueError(
            "two feeds' files do not tell which quote of a second a trade followed"
        )
    book_df, trades_df = (
        _read_raw_ticks(spark, data_dir, scope, feed) for feed in FEEDS
    )
    return order_flow.bucket_flow(order_flow.match_quotes(book_df, trades_df))
