"""The tick features in DuckDB SQL, written from their definitions and not from the jobs' code.

The functions take and return table expressions, so that other `*_sql` modules can build on them.
"""

BUCKET_KEY_SQL = "stock_id, time_id"
ROW_ID = "stock_id || '-' || time_id AS row_id"
PRICE_COLUMNS = ("bid_price1", "ask_price1", "bid_price2", "ask_price2")
SIZE_COLUMNS = ("bid_size1", "ask_size1", "bid_size2", "ask_size2")

_FORMULAS = {
    "count": "count({x})",
    "mean": "avg({x})",
    "std": "stddev_samp({x})",
    "sum": "coalesce(sum({x}::DOUBLE), 0)",
    "abs_sum": "coalesce(sum(abs({x}::DOUBLE)), 0)",
    "rv": "sqrt(coalesce(sum({x}::DOUBLE * {x}), 0))",
    "max_sub_min": "(max({x}) - min({x}))::DOUBLE",
}
_STATISTICS = {
    "book": (
        (["time_id"], ["count"]),
        (["wap1", "wap2"], ["mean", "std", "max_sub_min"]),
        (["log_return_wap1", "log_return_wap2"], ["mean", "std", "abs_sum", "rv"]),
        (["wap_balance"], ["mean", "std", "abs_sum"]),
        (
            ["price_spread1", "price_spread2", "bid_spread", "ask_spread"],
            ["sum", "mean", "std"],
        ),
        (["bid_ask_spread"], ["mean", "std", "abs_sum"]),
        (["total_volume"], ["sum", "mean", "std"]),
        (["volume_imbalance"], ["mean", "std", "abs_sum"]),
    ),
    "trade": (
        (["time_id"], ["count"]),
        (["price"], ["mean", "std", "max_sub_min"]),
        (["log_return"], ["mean", "std", "abs_sum", "rv"]),
        (["size", "order_count"], ["sum", "max_sub_min"]),
        (["amount"], ["sum", "mean", "std", "max_sub_min"]),
        (["size_div_order_count"], ["mean", "std"]),
        (["seconds_diff"], ["mean", "std", "abs_sum", "rv"]),
    ),
}
_RETURN_COLUMNS = {
    "book": ("log_return_wap1", "log_return_wap2"),
    "trade": ("log_return",),
}
_TICK_ORDER_WINDOW = (
    f"OVER (PARTITION BY {BUCKET_KEY_SQL} ORDER BY seconds_in_bucket, arrival)"
)


def finite_or_null(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} END"


def _log_return(x: str) -> str:
    log = f"ln(CASE WHEN {x} > 0 THEN {x} END)"
    return f"{log} - lag({log}) {_TICK_ORDER_WINDOW}"


def ticks(table: str, prices: tuple = PRICE_COLUMNS) -> str:
    cleaned = ", ".join(f"{finite_or_null(name)} AS {name}" for name in prices)
    return f"""(SELECT DISTINCT * REPLACE ({cleaned}) FROM {table}
        WHERE seconds_in_bucket BETWEEN 0 AND 599)"""


def _ticks_with_arrival_order(table: str, prices: tuple, arrival: str) -> str:
    return ticks(f"(SELECT *, {arrival} AS arrival FROM {table})", prices)


def book_measures(table: str, arrival: str = "0") -> str:
    per_level = ", ".join(
        f"""(bid_price{n} * ask_size{n} + ask_price{n} * bid_size{n})
            / nullif(bid_size{n} + ask_size{n}, 0) AS wap{n},
        (ask_price{n} - bid_price{n})
            / nullif((ask_price{n} + bid_price{n}) / 2, 0) AS price_spread{n}"""
        for n in (1, 2)
    )
    return f"""(SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, wap1, wap2,
        {_log_return("wap1")} AS log_return_wap1, {_log_return("wap2")} AS log_return_wap2,
        wap1 - wap2 AS wap_balance, price_spread1, price_spread2,
        bid_price1 - bid_price2 AS bid_spread, ask_price2 - ask_price1 AS ask_spread,
        (bid_price1 - bid_price2) + (ask_price2 - ask_price1) AS bid_ask_spread,
        {" + ".join(SIZE_COLUMNS)} AS total_volume,
        ask_size1 + ask_size2 - bid_size1 - bid_size2 AS volume_imbalance
        FROM (SELECT *, {per_level} FROM {_ticks_with_arrival_order(table, PRICE_COLUMNS, arrival)}))"""


def trade_measures(table: str, numerator: str = "price", arrival: str = "0") -> str:
    return f"""(SELECT *, price * size AS amount,
        {numerator} / nullif(order_count, 0) AS size_div_order_count,
        {_log_return("price")} AS log_return,
        seconds_in_bucket - lag(seconds_in_bucket) {_TICK_ORDER_WINDOW} AS seconds_diff
        FROM {_ticks_with_arrival_order(table, ("price",), arrival)})"""


def _formulas(feed: str, prefix: str) -> dict[str, str]:
    fill = "coalesce({}, 0)" if feed == "trade" else "{}"
    return {
        f"{prefix}_{measure}_{statistic}": fill.format(
            _FORMULAS[statistic].format(x=measure)
        )
        for measures, statistics in _STATISTICS[feed]
        for measure in measures
        for statistic in statistics
    }


def statistics(
    feed: str, measured: str, start: int = 0, key: str = BUCKET_KEY_SQL
) -> str:
    formulas = _formulas(feed, f"{feed}_last_{start}" if start else feed)
    columns = ", ".join(f"{formula} AS {name}" for name, formula in formulas.items())
    return f"""(SELECT {key}, {columns} FROM {measured}
        WHERE seconds_in_bucket >= {start} GROUP BY ALL)"""


def volatility(book: str) -> str:
    return f"""(SELECT {BUCKET_KEY_SQL}, count(*) AS n_ticks, max(seconds_in_bucket) AS last_second,
        {_FORMULAS["rv"].format(x="log_return_wap1")} AS rv
        FROM {book_measures(book)} GROUP BY ALL)"""


def _volatility_change_sql(feed: str, measured: str, within: str = "stock_id") -> str:
    """Each second half against the half with ticks that precedes it `within` a stock or bucket."""
    halves = ", ".join(
        f"{_FORMULAS['rv'].format(x=x)} AS {x}" for x in _RETURN_COLUMNS[feed]
    )
    changes = ", ".join(
        f"""{x} - lag({x}) OVER halves AS {feed}_{x}_rv_diff,
        ({x} - lag({x}) OVER halves) / (lag({x}) OVER halves + 1e-6) AS {feed}_{x}_rv_pct_change"""
        for x in _RETURN_COLUMNS[feed]
    )
    return f"""(SELECT {BUCKET_KEY_SQL}, {changes}
        FROM (SELECT {BUCKET_KEY_SQL}, seconds_in_bucket // 300 AS half, {halves} FROM {measured} GROUP BY ALL)
        WINDOW halves AS (PARTITION BY {within} ORDER BY time_id, half) QUALIFY half = 1)"""


def feed_features(
    feed: str, measured: str, within: str = "stock_id", starts: tuple = (300,)
) -> str:
    tails = [
        f"LEFT JOIN {statistics(feed, 'measured', start)} USING ({BUCKET_KEY_SQL})"
        for start in starts
    ]
    return f"""(WITH measured AS MATERIALIZED {measured}
        SELECT * FROM {statistics(feed, "measured")}
        LEFT JOIN {_volatility_change_sql(feed, "measured", within)} USING ({BUCKET_KEY_SQL}) {" ".join(tails)})"""


def feature_names(feed: str, starts: tuple = (300,)) -> list[str]:
    changes = [
        f"{feed}_{x}_rv_{kind}"
        for x in _RETURN_COLUMNS[feed]
        for kind in ("diff", "pct_change")
    ]
    tails = [
        name for start in starts for name in _formulas(feed, f"{feed}_last_{start}")
    ]
    return [*_formulas(feed, feed), *changes, *tails]


BOOK_NAMES = feature_names("book")
TICK_NAMES = BOOK_NAMES + feature_names("trade")


def packed(names: list[str]) -> str:
    return f"[{', '.join(f'{name}::DOUBLE' for name in names)}] AS features"


def market_features(split: str, starts: tuple = (300,), arrival: str = "0") -> str:
    book, trades = (
        feed_features(feed, measures(f"{feed}_{split}", arrival=arrival), starts=starts)
        for feed, measures in (("book", book_measures), ("trade", trade_measures))
    )
    return f"(SELECT * FROM {book} LEFT JOIN {trades} USING ({BUCKET_KEY_SQL}))"


_BOOK = book_measures("book_train")
_TRADES = trade_measures("trade_train")
_LOG_RETURN_SERIES = f"""(
    SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, 'wap1' AS series, log_return_wap1 AS r FROM {_BOOK}
    UNION ALL SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, 'wap2', log_return_wap2 FROM {_BOOK}
    UNION ALL SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, 'trade', log_return FROM {_TRADES})"""

BOOK_TICK_MEASURES = f"SELECT * FROM {_BOOK}"
TRADE_TICK_MEASURES = f"""SELECT {BUCKET_KEY_SQL}, seconds_in_bucket,
    amount, size_div_order_count, log_return, seconds_diff FROM {_TRADES}"""
REALIZED_VOLATILITY = (
    f"SELECT {BUCKET_KEY_SQL}, {ROW_ID}, n_ticks, rv FROM {volatility('book_train')}"
)
BOOK_BUCKET_STATS = f"SELECT * FROM {statistics('book', _BOOK)}"
TRADE_BUCKET_STATS = f"SELECT * FROM {statistics('trade', _TRADES)}"
BOOK_TAIL_STATS = f"SELECT * FROM {statistics('book', _BOOK, 300)}"
TRADE_TAIL_STATS = f"SELECT * FROM {statistics('trade', _TRADES, 300)}"
HALF_BUCKET_VOLATILITY = f"""SELECT {BUCKET_KEY_SQL}, series, seconds_in_bucket // 300 AS half,
    count(*) AS n_ticks, sqrt(coalesce(sum(r * r), 0)) AS rv FROM {_LOG_RETURN_SERIES} GROUP BY ALL"""
TAIL_VOLATILITY_LADDER = f"""SELECT {BUCKET_KEY_SQL}, series, start_second,
    count(*) AS n_ticks, sqrt(coalesce(sum(r * r), 0)) AS rv
    FROM (SELECT *, unnest([100, 200, 300, 400, 500]) AS start_second FROM {_LOG_RETURN_SERIES})
    WHERE seconds_in_bucket >= start_second GROUP BY ALL"""
BOOK_VOLATILITY_CHANGE = f"SELECT * FROM {_volatility_change_sql('book', _BOOK)}"
TRADE_VOLATILITY_CHANGE = f"SELECT * FROM {_volatility_change_sql('trade', _TRADES)}"
BOOK_FEATURES = f"SELECT {BUCKET_KEY_SQL}, {ROW_ID}, {packed(BOOK_NAMES)} FROM {feed_features('book', _BOOK)}"
TRADE_FEATURES = f"SELECT {BUCKET_KEY_SQL}, {ROW_ID}, * EXCLUDE ({BUCKET_KEY_SQL}) FROM {feed_features('trade', _TRADES)}"
CORRECTED_TRADE_FEATURES = f"""SELECT {BUCKET_KEY_SQL}, {ROW_ID}, * EXCLUDE ({BUCKET_KEY_SQL})
    FROM {feed_features("trade", trade_measures("trade_train", "size"), within=BUCKET_KEY_SQL)}"""
FEATURE_TABLE = f"""SELECT {BUCKET_KEY_SQL}, {ROW_ID}, {packed(TICK_NAMES)} FROM {market_features("train")}
    WHERE stock_id IN (SELECT stock_id FROM train_targets)"""
FILE_ORDER_FEATURE_TABLE = f"""SELECT {BUCKET_KEY_SQL}, {ROW_ID}, {packed(TICK_NAMES)}
    FROM {market_features("train", arrival="row_number() OVER ()")}
    WHERE stock_id IN (SELECT stock_id FROM train_targets)"""
_BOOK_WITH_LATE_TICKS = (
    "(SELECT * FROM book_train UNION BY NAME SELECT * FROM book_late)"
)
_ARRIVAL_ORDER = "row_number() OVER (ORDER BY received_at NULLS FIRST, delivery_id)"
SEQUENCED_BOOK_FEATURES = f"""SELECT {BUCKET_KEY_SQL}, shared_seconds, {packed(BOOK_NAMES)}
    FROM {feed_features("book", book_measures(_BOOK_WITH_LATE_TICKS, _ARRIVAL_ORDER))}
    JOIN (SELECT {BUCKET_KEY_SQL}, count_if(n > 1)::INT AS shared_seconds
        FROM (SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, count(*) AS n FROM {ticks(_BOOK_WITH_LATE_TICKS)} GROUP BY ALL)
        GROUP BY ALL) USING ({BUCKET_KEY_SQL})"""
ORDER_FLOW_FEATURES = f"""WITH quotes AS (
        SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, (bid_price1 + ask_price1) / 2 AS mid
        FROM {ticks("book_train")} WHERE bid_price1 > 0 AND bid_price1 <= ask_price1
    ), trades AS (SELECT * FROM {ticks("trade_train", ("price",))} WHERE price > 0 AND size > 0)
    SELECT {BUCKET_KEY_SQL}, count(*) AS n_trades, count(mid) AS n_matched,
        coalesce(sum(size) FILTER (price > mid), 0)::BIGINT AS buy_size,
        coalesce(sum(size) FILTER (price < mid), 0)::BIGINT AS sell_size,
        (buy_size - sell_size) / nullif(buy_size + sell_size, 0) AS flow_imbalance,
        sum(2 * abs(price - mid) / mid * size)
            / sum(size) FILTER (mid IS NOT NULL) AS effective_spread
    FROM trades ASOF LEFT JOIN quotes USING ({BUCKET_KEY_SQL}, seconds_in_bucket) GROUP BY {BUCKET_KEY_SQL}"""
