"""Column expressions for per-tick measures and changes between consecutive ticks.

Null operands, division by zero and logarithms of non-positive numbers all return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schema import BUCKET_SECONDS


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, NULL)")


def row_id() -> Column:
    """Build the bucket identifier used in forecast files: `{stock_id}-{time_id}`."""
    return F.concat_ws("-", "stock_id", "time_id")


def in_bucket(bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Check whether `seconds_in_bucket` is within the bucket's bounds."""
    return F.expr(f"seconds_in_bucket >= 0 AND seconds_in_bucket < {bucket_seconds}")


def tail_filter(
    tail_seconds: int = 300, bucket_seconds: int = BUCKET_SECONDS
) -> Column:
    """Check whether the tick falls in the last `tail_seconds` of its bucket."""
    return F.expr(f"seconds_in_bucket >= {bucket_seconds - tail_seconds}")


def time_slice(n_slices: int = 2, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Return the zero-based index of the tick's equal-width time slice, or -1 if out of range."""
    slice_index = F.expr(
        f"int(bigint(seconds_in_bucket) * {n_slices} div {bucket_seconds})"
    )
    return F.when(in_bucket(bucket_seconds), slice_index).otherwise(-1)


def wap(level: int, struct_col: str | None = None) -> Column:
    """Compute a book level's weighted average price, weighting by the opposite side's size.

    Quotes are read from the fields of `struct_col` if given, otherwise from top-level columns.
    """
    bid, ask = (
        f"{struct_col}.{side}" if struct_col else side for side in ("bid", "ask")
    )
    return F.expr(
        f"try_divide({bid}_price{level} * {ask}_size{level}"
        f" + {ask}_price{level} * {bid}_size{level},"
        f" {bid}_size{level} + {ask}_size{level})"
    )


def wap_balance() -> Column:
    """Compute the level 1 WAP minus the level 2 WAP."""
    return wap(1) - wap(2)


def price_spread(level: int) -> Column:
    """Compute the bid-ask spread at a book level, relative to the mid price."""
    ask = f"ask_price{level}"
    bid = f"bid_price{level}"
    return F.expr(f"try_divide({ask} - {bid}, ({ask} + {bid}) / 2)")


def depth_spread(side: str) -> Column:
    """Compute the price gap between levels 1 and 2 on the `bid` or `ask` side."""
    return F.expr(
        {"bid": "bid_price1 - bid_price2", "ask": "ask_price2 - ask_price1"}[side]
    )


def bid_ask_spread() -> Column:
    """Sum the bid and ask depth spreads. For ask minus bid, see `price_spread`."""
    return depth_spread("bid") + depth_spread("ask")


def total_volume() -> Column:
    """Sum the bid and ask sizes across both levels."""
    return F.expr("bid_size1 + bid_size2 + ask_size1 + ask_size2")


def volume_imbalance() -> Column:
    """Compute total ask size minus total bid size."""
    return F.expr("ask_size1 + ask_size2 - bid_size1 - bid_size2")


def trade_amount() -> Column:
    """Compute the trade's notional value."""
    return F.expr("price * size")


def per_order_ratio(numerator: str = "price") -> Column:
    """Divide `price` or `size` by `order_count`. Existing models were trained on the price ratio."""
    return F.try_divide(numerator, "order_count")


def log_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute the log return between consecutive ticks."""
    return F.ln(price) - F.ln(previous_price)


def seconds_diff() -> Column:
    """Compute the seconds elapsed since the tick in the `previous` struct column."""
    return F.expr("seconds_in_bucket - previous.seconds_in_bucket")
