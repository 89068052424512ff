"""DuckDB SQL for the ingestion summaries and data quality checks."""

from tickloom.plans.context_sql import SPINES
from tickloom.plans.tick_features_sql import (
    BUCKET_KEY_SQL,
    PRICE_COLUMNS,
    ROW_ID,
    SIZE_COLUMNS,
    finite_or_null,
)

_SECONDS_IN_RANGE = "seconds_in_bucket BETWEEN 0 AND 599"
_TRADE_VALUE_COLUMNS = ("price", "size", "order_count")


def _with_duplicate_counts(table: str) -> str:
    return f"(SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"


def _any_column_matches(columns: tuple, predicate: str) -> str:
    return f"coalesce({' OR '.join(f'{finite_or_null(col)} {predicate}' for col in columns)}, false)"


def _ingestion_summary_sql(
    feed: str, price_columns: tuple, **sum_columns: tuple
) -> str:
    sum_exprs = ", ".join(
        f"sum(if({_SECONDS_IN_RANGE}, {' + '.join(f'coalesce({col}, 0)' for col in columns)}, 0))::BIGINT {alias}"
        for alias, columns in sum_columns.items()
    )
    return " UNION ALL ".join(
        f"""SELECT '{split}' AS split, stock_id, sum(copies)::BIGINT AS rows_read,
        sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (NOT {_SECONDS_IN_RANGE}) AS rejected_rows,
        count(*) FILTER ({_SECONDS_IN_RANGE}) AS kept_rows,
        count(DISTINCT time_id) FILTER ({_SECONDS_IN_RANGE}) AS buckets,
        count(*) FILTER ({_SECONDS_IN_RANGE} AND {_any_column_matches(price_columns, "IS NULL")}) AS null_price_rows, {sum_exprs}
        FROM {_with_duplicate_counts(f"{feed}_{split}")} GROUP BY stock_id"""
        for split in SPINES
    )


def _quality_violations_sql(
    table: str, value_columns: tuple, crossed_predicate: str
) -> str:
    rules = {
        "out_of_range": f"NOT {_SECONDS_IN_RANGE}",
        "missing": _any_column_matches(value_columns, "IS NULL"),
        "non_positive": _any_column_matches(value_columns, "<= 0"),
        "crossed": f"coalesce({crossed_predicate}, false)",
    }
    count_exprs = ", ".join(
        f"count(*) FILTER ({rule}) AS {name}" for name, rule in rules.items()
    )
    return f"""SELECT '{table}' AS source, stock_id, sum(copies)::BIGINT AS n_rows,
        sum(copies - 1)::BIGINT AS repeated_rows, {count_exprs},
        count(*) FILTER (NOT ({" OR ".join(rules.values())})) AS clean
        FROM {_with_duplicate_counts(table)} GROUP BY stock_id"""


def _bucket_coverage_sql(split: str) -> str:
    return f"""SELECT '{split}' AS split, stock_id, count(l) AS listed,
        count(l) FILTER (b IS NULL) AS listed_without_book,
        count(b) FILTER (t IS NULL) AS book_without_trades,
        count(t) FILTER (b IS NULL) AS trades_without_book,
        count(b) FILTER (l IS NULL) AS book_not_listed,
        stock_id IN (SELECT stock_id FROM stock_dictionary) AS in_dictionary
        FROM (SELECT * FROM (SELECT {BUCKET_KEY_SQL}, 1 AS l FROM {SPINES[split]})
            NATURAL FULL JOIN (SELECT DISTINCT {BUCKET_KEY_SQL}, 1 AS b FROM book_{split} WHERE {_SECONDS_IN_RANGE})
            NATURAL FULL JOIN (SELECT DISTINCT {BUCKET_KEY_SQL}, 1 AS t FROM trade_{split} WHERE {_SECONDS_IN_RANGE}))
        GROUP BY stock_id"""


INGEST_BOOK_TICKS = _ingestion_summary_sql(
    "book", PRICE_COLUMNS, total_size=SIZE_COLUMNS
)
INGEST_TRADE_TICKS = _ingestion_summary_sql(
    "trade", ("price",), total_size=("size",), total_orders=("order_count",)
)
LOAD_BUCKET_LISTS = f"""SELECT 'train' AS split, {BUCKET_KEY_SQL}, {ROW_ID}, target FROM {SPINES["train"]}
    UNION ALL SELECT 'test', {BUCKET_KEY_SQL}, row_id, NULL FROM {SPINES["test"]}"""
EXTRACT_LISTED_STOCKS = """SELECT stock_id,
    (SELECT count(*) FROM book_train WHERE stock_id = listed.stock_id) AS book_rows,
    (SELECT count(*) FROM trade_train WHERE stock_id = listed.stock_id) AS trade_rows,
    (SELECT count(DISTINCT time_id) FROM book_train WHERE stock_id = listed.stock_id) book_buckets,
    (SELECT count(DISTINCT time_id) FROM trade_train WHERE stock_id = listed.stock_id) trade_buckets
    FROM (SELECT DISTINCT stock_id FROM train_targets) listed"""
TICK_QUALITY_REPORT = " UNION ALL ".join(
    _quality_violations_sql(f"{feed}_{split}", value_columns, crossed_predicate)
    for feed, value_columns, crossed_predicate in (
        (
            "book",
            PRICE_COLUMNS + SIZE_COLUMNS,
            f"{finite_or_null('bid_price1')} > {finite_or_null('ask_price1')}",
        ),
        ("trade", _TRADE_VALUE_COLUMNS, "false"),
    )
    for split in SPINES
)
BUCKET_COVERAGE_REPORT = " UNION ALL ".join(map(_bucket_coverage_sql, SPINES))
