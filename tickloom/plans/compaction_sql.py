"""DuckDB reference query for the compaction job, run against the original tables."""

from tickloom.plans.stores_sql import MERGE_LATE_BOOK_TICKS
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL

_CURRENT_TICKS_SQL = {"book_train": MERGE_LATE_BOOK_TICKS} | {
    table: f"""SELECT DISTINCT {BUCKET_KEY_SQL}, seconds_in_bucket, NULL AS delivery_id
    FROM {table} WHERE seconds_in_bucket BETWEEN 0 AND 599"""
    for table in ("book_test", "trade_train", "trade_test")
}

COMPACT_MARKET = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, stock_id, count(*) AS n_ticks, count(delivery_id) AS n_late
    FROM ({ticks_sql}) GROUP BY stock_id"""
    for table, ticks_sql in _CURRENT_TICKS_SQL.items()
)
