"""DuckDB SQL queries for the expected output of each tick stream after all input is processed."""

from tickloom.plans.context_sql import MOMENT_FORMULAS
from tickloom.plans.stores_sql import MERGE_LATE_BOOK_TICKS
from tickloom.plans.tick_features_sql import (
    BUCKET_KEY_SQL,
    TICK_NAMES,
    TRADE_BUCKET_STATS,
    market_features,
    packed,
    ticks,
    volatility,
)

STREAM_BOOK_LANDING = f"SELECT * FROM {ticks('book_test')}"
STREAM_REALIZED_VOLATILITY = f"SELECT * FROM {volatility('book_train')}"
STREAM_MARKET_VOLATILITY = f"""SELECT time_id, count(*) AS n_stocks,
    {", ".join(f"{formula.format(x='rv')} AS {name}" for name, formula in MOMENT_FORMULAS.items())}
    FROM (SELECT *, avg(rv) OVER (PARTITION BY time_id) AS rv_centre
        FROM {volatility("book_train")})
    GROUP BY time_id"""
STREAM_TRADE_STATS = TRADE_BUCKET_STATS
STREAM_FEATURE_TABLE = (
    f"SELECT {BUCKET_KEY_SQL}, {packed(TICK_NAMES)} FROM {market_features('test')}"
)
STREAM_LATE_TICK_UPSERT = f"""SELECT {BUCKET_KEY_SQL}, replaced, added, old.rv AS rv_before, new.rv AS rv_after
    FROM (SELECT {BUCKET_KEY_SQL}, count(held) AS replaced, count(*) - count(held) AS added
        FROM (SELECT DISTINCT {BUCKET_KEY_SQL}, seconds_in_bucket FROM {ticks("book_late")})
        LEFT JOIN (SELECT DISTINCT {BUCKET_KEY_SQL}, seconds_in_bucket, 1 AS held FROM book_train)
            USING ({BUCKET_KEY_SQL}, seconds_in_bucket)
        GROUP BY ALL)
    LEFT JOIN {volatility("book_train")} old USING ({BUCKET_KEY_SQL})
    JOIN {volatility(f"({MERGE_LATE_BOOK_TICKS})")} new USING ({BUCKET_KEY_SQL})"""
