"""DuckDB reference queries that fully recompute the incrementally maintained tables."""

from tickloom.plans.context_sql import SPINES, group_statistics, listed
from tickloom.plans.tick_features_sql import (
    BOOK_NAMES,
    BUCKET_KEY_SQL,
    PRICE_COLUMNS,
    ROW_ID,
    SIZE_COLUMNS,
    TICK_NAMES,
    book_measures,
    feature_names,
    feed_features,
    market_features,
    packed,
    ticks,
)

MERGE_LATE_BOOK_TICKS = f"""
    SELECT {BUCKET_KEY_SQL}, seconds_in_bucket, {", ".join(PRICE_COLUMNS + SIZE_COLUMNS)}, delivery_id
    FROM ({ticks("book_train")} UNION ALL BY NAME {ticks("book_late")})
    QUALIFY row_number() OVER (PARTITION BY {BUCKET_KEY_SQL}, seconds_in_bucket
        ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1"""
REFRESH_BOOK_FEATURES = f"""SELECT {BUCKET_KEY_SQL}, late IS NOT NULL AS has_late_ticks, {packed(BOOK_NAMES)}
    FROM {feed_features("book", book_measures(f"({MERGE_LATE_BOOK_TICKS})"))}
    LEFT JOIN (SELECT DISTINCT {BUCKET_KEY_SQL}, true AS late FROM {ticks("book_late")}) USING ({BUCKET_KEY_SQL})"""
BUILD_FEATURE_STORE = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, {BUCKET_KEY_SQL}, {ROW_ID}, {packed(TICK_NAMES)}
    FROM {market_features(split)} WHERE stock_id IN (SELECT stock_id FROM {spine})"""
    for split, spine in SPINES.items()
)
_TAIL_STARTS = (500, 400, 300)
_CHOSEN_NAMES = feature_names("book", _TAIL_STARTS) + feature_names(
    "trade", _TAIL_STARTS
)
BUILD_CHOSEN_FEATURES = f"""SELECT {BUCKET_KEY_SQL}, {ROW_ID}, {packed(_CHOSEN_NAMES)}
    FROM {market_features("test", _TAIL_STARTS)}
    WHERE stock_id IN (SELECT stock_id FROM stock_dictionary)"""
_TRAIN_AND_TEST_FEATURES = f"({listed('train')} UNION ALL BY NAME {listed('test')})"
UPDATE_STOCK_CONTEXT = (
    f"SELECT * FROM {group_statistics(_TRAIN_AND_TEST_FEATURES, 'stock_id')}"
)
