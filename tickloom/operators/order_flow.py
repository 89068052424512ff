"""Match trades to prevailing quotes to measure order flow imbalance and effective spread."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.buckets import aggregate
from tickloom.operators.ticks import collect_bucket_ticks
from tickloom.schema import BUCKET_KEY, TICK_KEY

# Spark orders NaN above infinity, so the upper bounds exclude both.
_IS_VALID_QUOTE = (
    "bid_price1 > 0 AND bid_price1 <= ask_price1 AND ask_price1 < double('inf')"
)
_IS_VALID_TRADE = "price > 0 AND price < double('inf') AND size > 0"


def match_quotes(book: DataFrame, trades: DataFrame) -> DataFrame:
    """Join each distinct trade to the `mid` of its bucket's latest quote at or before its second.

    `mid` is null before a bucket's first quote. Crossed quotes, prices that are not finite and
    positive, and trades without a positive size are dropped.

    The as-of join uses a union and forward fill, so each trade matches at most one quote.
    Duplicates are combined before the only shuffle, which leaves at most 1,200 events per bucket.
    """
    quotes = book.filter(_IS_VALID_QUOTE).selectExpr(
        *TICK_KEY, "(bid_price1 + ask_price1) / 2 AS mid"
    )
    valid_trades = trades.filter(_IS_VALID_TRADE).select(*TICK_KEY, "price", "size")
    buckets = collect_bucket_ticks(
        quotes.unionByName(valid_trades, allowMissingColumns=True)
    )
    # The range frame includes the whole current second, so a trade matches a same-second quote.
    as_of_window = Window.partitionBy(*BUCKET_KEY).orderBy("seconds_in_bucket")
    return (
        buckets.select(*BUCKET_KEY, F.inline("ticks"))
        .select(
            *TICK_KEY,
            "price",
            "size",
            F.last("mid", ignorenulls=True).over(as_of_window).alias("mid"),
        )
        .filter("price IS NOT NULL")
    )


def bucket_flow(matched_trades: DataFrame) -> DataFrame:
    """Aggregate the output of `match_quotes` into order flow metrics per bucket.

    Shares traded above the mid count as `buy_size`, those below it as `sell_size`, and those at it
    as neither. `flow_imbalance` is their difference over their sum, null if both are 0.
    `effective_spread` is twice the relative distance from the mid, averaged over matched shares.
    """
    buy_size, sell_size = (f"sum(if(price {op} mid, size, 0))" for op in "><")
    weighted_spread = "sum(size * (2 * abs(price - mid) / mid))"
    matched_size = "sum(if(mid IS NULL, 0, size))"
    aggregations = {
        "n_trades": F.count("*"),
        "n_matched": F.count("mid"),
        "buy_size": F.expr(buy_size),
        "sell_size": F.expr(sell_size),
        "flow_imbalance": F.expr(
            f"try_divide({buy_size} - {sell_size}, {buy_size} + {sell_size})"
        ),
        "effective_spread": F.expr(f"try_divide({weighted_spread}, {matched_size})"),
    }
    return aggregate(matched_trades, BUCKET_KEY, aggregations)
