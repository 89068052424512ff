"""DuckDB SQL for the exact profiling reports on ticks, features and stocks."""

from tickloom.plans.context_sql import ALL_NAMES, USABLE_LABELS, listed, with_context
from tickloom.plans.tick_features_sql import (
    BUCKET_KEY_SQL,
    book_measures,
    packed,
    statistics,
    trade_measures,
)


def unpivot_features(relation: str, id_columns: str = BUCKET_KEY_SQL) -> str:
    return f"""(SELECT {id_columns}, unnest({ALL_NAMES}) AS feature, unnest(features) AS x,
        generate_subscripts(features, 1) AS place
        FROM (SELECT {id_columns}, {packed(ALL_NAMES)} FROM {relation}))"""


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


_BOOK = book_measures("book_train")

MINUTE_VOLATILITY_PROFILE = f"""SELECT stock_id, slice_no, sum(n)::BIGINT AS n_ticks,
    count(*) AS n_buckets, avg(rv) AS mean_rv, stddev_samp(rv) AS std_rv
    FROM (SELECT {BUCKET_KEY_SQL}, seconds_in_bucket // 60 AS slice_no, count(*) AS n,
        sqrt(coalesce(sum(log_return_wap1 ** 2), 0)) AS rv FROM {_BOOK} GROUP BY ALL)
    GROUP BY ALL"""
STOCK_TICK_SUMMARY = f"""SELECT *
    FROM {statistics("book", _BOOK, key="stock_id, count(DISTINCT time_id) AS n_buckets")}"""
FEATURE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, feature, count(x) AS n_values, count(*) - count(x) AS n_nulls,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
    FROM {unpivot_features(with_context(listed(split)))} GROUP BY feature"""
    for split in ("train", "test")
)
FEATURE_TARGET_CORRELATION = f"""SELECT feature, count(x) AS n_rows,
    {_correlation("x", "CASE WHEN x IS NOT NULL THEN target END")} AS correlation
    FROM {unpivot_features(with_context(listed("train")), "target")}
    WHERE target > 0 GROUP BY feature"""
STOCK_CORRELATION = f"""SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS n_times,
    {_correlation("a.target", "b.target")} AS correlation
    FROM {USABLE_LABELS} a JOIN {USABLE_LABELS} b ON a.time_id = b.time_id AND a.stock_id < b.stock_id
    GROUP BY ALL"""
CLUSTER_TRADE_ACTIVITY = f"""SELECT cluster, time_id, count(DISTINCT stock_id) AS n_stocks,
        count(*) AS n_trades, coalesce(sum(size::DOUBLE), 0) AS size,
        coalesce(sum(amount), 0) AS amount
    FROM {trade_measures("trade_train")} JOIN stock_clusters USING (stock_id)
    WHERE cluster IS NOT NULL GROUP BY ALL"""
