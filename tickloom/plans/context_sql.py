"""DuckDB reference queries for context statistics, cluster features and model inputs."""

from tickloom.plans.tick_features_sql import (
    BUCKET_KEY_SQL,
    TICK_NAMES,
    finite_or_null,
    market_features,
    packed,
)

VOLATILITY_NAMES = [
    f"{feed}{window_suffix}_{measure}_rv"
    for window_suffix in ("", "_last_300")
    for feed, measure in (
        ("book", "log_return_wap1"),
        ("book", "log_return_wap2"),
        ("trade", "log_return"),
        ("trade", "seconds_diff"),
    )
]
SPINES = {
    "train": f"(SELECT DISTINCT {BUCKET_KEY_SQL}, {finite_or_null('target')} AS target FROM train_targets)",
    "test": f"(SELECT DISTINCT {BUCKET_KEY_SQL}, row_id FROM test_requests)",
}
USABLE_LABELS = f"(SELECT * FROM {SPINES['train']} WHERE target > 0)"
MOMENT_FORMULAS = {
    "mean": "avg({x})",
    "std": "stddev_samp({x})",
    "skew": """CASE WHEN count({x}) < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0
        ELSE count({x}) / (count({x}) - 1) / (count({x}) - 2)
            * sum(pow({x} - {x}_centre, 3)) / pow(stddev_samp({x}), 3) END""",
}
ALL_NAMES = TICK_NAMES + [
    f"{key}_{x}_{statistic}"
    for key in ("time_id", "stock_id")
    for x in VOLATILITY_NAMES
    for statistic in MOMENT_FORMULAS
]
TREE_NAMES = [
    name
    for name in ALL_NAMES
    if name in VOLATILITY_NAMES
    or not (
        name.endswith("_skew") or name.startswith(("book_last_300_", "trade_last_300_"))
    )
]
_CLUSTER_FEATURE_NAMES = [
    "book_log_return_wap1_rv",
    "book_total_volume_mean",
    "trade_size_sum",
    "trade_order_count_sum",
    "book_price_spread1_mean",
    "book_bid_spread_mean",
    "book_ask_spread_mean",
    "book_volume_imbalance_mean",
    "book_bid_ask_spread_mean",
]


def listed(split: str) -> str:
    return f"(SELECT * FROM {SPINES[split]} LEFT JOIN {market_features(split)} USING ({BUCKET_KEY_SQL}))"


def group_statistics(relation: str, key: str) -> str:
    mean_exprs = ", ".join(
        f"avg({x}) OVER (PARTITION BY {key}) AS {x}_centre" for x in VOLATILITY_NAMES
    )
    agg_exprs = ", ".join(
        f"{formula.format(x=x)} AS {key}_{x}_{statistic}"
        for x in VOLATILITY_NAMES
        for statistic, formula in MOMENT_FORMULAS.items()
    )
    return f"""(SELECT {key}, count(*) AS n_buckets, {agg_exprs}
        FROM (SELECT *, {mean_exprs} FROM {relation}) GROUP BY {key})"""


def with_context(relation: str) -> str:
    return f"""(WITH own AS MATERIALIZED {relation} SELECT * FROM own
        JOIN {group_statistics("own", "time_id")} USING (time_id)
        JOIN {group_statistics("own", "stock_id")} USING (stock_id))"""


def _fill_nulls_with_zero(relation: str, columns: list[str]) -> str:
    fill_exprs = ", ".join(f"coalesce({x}, 0) AS {x}" for x in columns)
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {relation})"


def dense_features_sql(split: str) -> str:
    return _fill_nulls_with_zero(
        with_context(_fill_nulls_with_zero(listed(split), TICK_NAMES)), ALL_NAMES
    )


STOCK_CONTEXT_STATS = f"SELECT * FROM {group_statistics(listed('train'), 'stock_id')}"
TIME_CONTEXT_STATS = f"SELECT * FROM {group_statistics(listed('train'), 'time_id')}"
CONTEXT_FEATURES = f"SELECT {BUCKET_KEY_SQL}, target, {packed(ALL_NAMES)} FROM {with_context(listed('train'))}"
NAMED_FEATURES = f"""SELECT {BUCKET_KEY_SQL}, target, {", ".join(ALL_NAMES)}
    FROM {with_context(listed("train"))}"""
TREE_FEATURE_SET = f"""SELECT {BUCKET_KEY_SQL}, target, stock_id_idx, {packed(TREE_NAMES)}
    FROM {with_context(listed("train"))} LEFT JOIN stock_dictionary USING (stock_id)"""
DENSE_FEATURE_SET = f"""SELECT {BUCKET_KEY_SQL}, target, coalesce(stock_id_idx, 0) AS stock_id_idx,
    {packed(ALL_NAMES)} FROM {dense_features_sql("train")} LEFT JOIN stock_dictionary USING (stock_id)"""
SCORING_CONTEXT_FROM_TRAINING = f"""SELECT * FROM {SPINES["test"]}
    JOIN (SELECT * EXCLUDE (n_buckets) FROM {group_statistics(listed("test"), "time_id")})
        USING (time_id)
    LEFT JOIN (SELECT * EXCLUDE (n_buckets) FROM ({STOCK_CONTEXT_STATS})) USING (stock_id)"""
CLUSTER_MEANS = f"""SELECT time_id, cluster, count(*) AS n_stocks,
    {", ".join(f"avg({x}) AS {x}" for x in _CLUSTER_FEATURE_NAMES)}
    FROM {listed("train")} JOIN stock_clusters USING (stock_id)
    WHERE cluster IS NOT NULL GROUP BY ALL"""
_CLUSTER_PIVOT_COLUMNS = ", ".join(
    f"max({x}) FILTER (cluster = {cluster_id}) AS {x}_c{cluster_id}"
    for x in _CLUSTER_FEATURE_NAMES
    for cluster_id in range(5)
)
CLUSTER_FEATURES = f"""SELECT * EXCLUDE (target) FROM {SPINES["train"]}
    LEFT JOIN stock_clusters USING (stock_id)
    LEFT JOIN (SELECT time_id, {_CLUSTER_PIVOT_COLUMNS} FROM ({CLUSTER_MEANS}) GROUP BY ALL)
        USING (time_id)"""
