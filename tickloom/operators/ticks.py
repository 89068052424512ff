"""Clean and deduplicate raw rows into ticks, and compute per-tick measures.

A tick is a distinct row whose second lies within its bucket. A feed has at most one tick per
bucket and second, unless a `sequence` column orders them. The raw feed may contain any number of
duplicates of a tick.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import measures as m
from tickloom.schema import BUCKET_KEY, SEQUENCE_COLUMN, TICK_KEY

BEST_QUOTES = [*TICK_KEY, "bid_price1", "ask_price1", "bid_size1", "ask_size1"]


def valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows within their bucket's time range and replace non-finite prices with null."""
    price_cols = [name for name, dtype in raw_df.dtypes if dtype in ("float", "double")]
    return raw_df.filter(m.in_bucket()).withColumns(
        {name: m.finite_or_null(name) for name in price_cols}
    )


def pack_ticks(raw_df: DataFrame, column: str) -> DataFrame:
    """Return valid rows as the bucket key plus a struct `column` of the remaining fields."""
    value_cols = [name for name in raw_df.columns if name not in TICK_KEY]
    return valid_rows(raw_df).select(
        *BUCKET_KEY, F.struct("seconds_in_bucket", *value_cols).alias(column)
    )


def collect_bucket_ticks(raw_df: DataFrame) -> DataFrame:
    """Return one row per bucket with its distinct `ticks` (at most 600, one per second).

    Map-side aggregation deduplicates before the shuffle, so heavily repeated ticks cause no skew.
    """
    return (
        pack_ticks(raw_df, "tick")
        .groupBy(*BUCKET_KEY)
        .agg(F.collect_set("tick").alias("ticks"))
    )


def explode_ticks(buckets: DataFrame, column: str = "ticks") -> DataFrame:
    """Explode tick arrays to one row per tick, with the preceding tick in the `previous` struct."""
    sorted_ticks = buckets.selectExpr(*BUCKET_KEY, f"sort_array({column}) AS ticks")
    # Zipping the array with a copy shifted by one leaves a trailing pair whose tick is null.
    pairs_expr = "arrays_zip(ticks, concat(array(NULL), ticks))"
    tick_pairs = sorted_ticks.selectExpr(
        *BUCKET_KEY, f"inline_outer({pairs_expr}) AS (tick, previous)"
    )
    return tick_pairs.filter("tick IS NOT NULL").select(
        *BUCKET_KEY, "tick.*", "previous"
    )


def sequenced_ticks(raw_df: DataFrame) -> DataFrame:
    """Deduplicate a table with a `sequence` column and add each tick's `previous` tick.

    These buckets are unbounded in size, so they use one shuffle and a sort that can spill instead
    of being collected into arrays. Sorting makes duplicates adjacent, so the first occurrence
    has the preceding distinct tick as its `previous`.
    """
    order_cols = ["seconds_in_bucket", SEQUENCE_COLUMN]
    tick = F.struct(*(name for name in raw_df.columns if name not in BUCKET_KEY))
    previous = F.lag(tick).over(Window.partitionBy(*BUCKET_KEY).orderBy(*order_cols))
    is_duplicate = " AND ".join(f"{name} <=> previous.{name}" for name in order_cols)
    return (
        valid_rows(raw_df)
        .withColumn("previous", previous)
        .filter(f"NOT ({is_duplicate})")
    )


def distinct_ticks(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw ticks and add `previous`, which is null for the first tick in a bucket.

    This takes one shuffle, and downstream per-bucket aggregations reuse its partitioning.
    `dropDuplicates` followed by a lag window would shuffle every tick twice.
    """
    return (
        sequenced_ticks(raw_df)
        if SEQUENCE_COLUMN in raw_df.columns
        else explode_ticks(collect_bucket_ticks(raw_df))
    )


def wap_returns(ticks: DataFrame, levels: tuple[int, ...] = (1,)) -> DataFrame:
    """Add `wapN` and `log_return_wapN` for the given book levels."""
    ticks_with_wap = ticks.withColumns(
        {f"wap{level}": m.wap(level) for level in levels}
    )
    return ticks_with_wap.withColumns(
        {
            f"log_return_wap{level}": m.log_return(
                f"wap{level}", m.wap(level, "previous")
            )
            for level in levels
        }
    )


def book_measures(ticks: DataFrame) -> DataFrame:
    """Add weighted prices, log returns, spreads and volumes to distinct order-book ticks."""
    return wap_returns(ticks, levels=(1, 2)).withColumns(
        {
            "wap_balance": m.wap_balance(),
            "price_spread1": m.price_spread(1),
            "price_spread2": m.price_spread(2),
            "bid_spread": m.depth_spread("bid"),
            "ask_spread": m.depth_spread("ask"),
            "bid_ask_spread": m.bid_ask_spread(),
            "total_volume": m.total_volume(),
            "volume_imbalance": m.volume_imbalance(),
        }
    )


def trade_measures(ticks: DataFrame, numerator: str = "price") -> DataFrame:
    """Add amount, per-order ratio, log return and inter-arrival time to distinct trade ticks."""
    return ticks.withColumns(
        {
            "amount": m.trade_amount(),
            "size_div_order_count": m.per_order_ratio(numerator),
            "log_return": m.log_return("price", "previous.price"),
            "seconds_diff": m.seconds_diff(),
        }
    )
