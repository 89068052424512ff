"""Check tick features against small hand-computed cases and verify their query plans."""

from dataclasses import replace
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_rows
from tests.markets import make_quote
from tickloom.functions.measures import time_slice
from tickloom.functions.statistics import sample_skew
from tickloom.operators.buckets import book_volatility, bucket_summary, summarize
from tickloom.operators.carry import carry_forward
from tickloom.operators.feature_sets import ALL_FEATURES, TREE_INPUTS
from tickloom.operators.features import (
    feature_table,
    feed_features,
    with_feature_columns,
)
from tickloom.operators.feeds import BOOK, TICK_FEATURES, TRADE
from tickloom.operators.joins import broadcast_if_small, restrict_to_stocks
from tickloom.plans import profiles, tick_features
from tickloom.schema import (
    BOOK_PRICES,
    BOOK_SCHEMA,
    BUCKET_SCHEMA,
    DOUBLE,
    TRADE_SCHEMA,
    build_schema,
)
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import local_table

PRICES = (0.99, 1.01, 0.98, 1.03)
QUOTES = [
    (0, 1, 0, *PRICES, 100, 100, 300, 200),
    (0, 1, 299, *PRICES, 300, 100, 200, 300),
    (0, 1, 300, *PRICES, 100, 300, 200, 300),
    (0, 2, 0, *PRICES, 100, 100, 300, 200),
]
TRADES = [
    (0, 1, 10, 1.0, 10, 1),
    (0, 1, 200, 2.0, 20, 2),
    (0, 1, 300, 8.0, 30, 4),
    (0, 1, 599, 4.0, 40, 2),
    (0, 2, 400, 1.0, 5, 1),
    (0, 2, 500, 2.0, 5, 1),
    (0, 3, 100, 1.0, 7, 1),
    (0, 5, 0, 1.0, 1, 1),
    (0, 5, 300, 2.0, 1, 1),
]


def collect_by_time_id(features, feature_names):
    return {
        row.time_id: row
        for row in with_feature_columns(features, feature_names).collect()
    }


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_counts():
    feature_sets = (
        BOOK.feature_names,
        TRADE.feature_names,
        TICK_FEATURES,
        ALL_FEATURES,
        TREE_INPUTS,
    )
    assert [len(set(names)) for names in feature_sets] == [82, 46, 128, 176, 104]


def test_book_features_match_hand_computed_values(spark):
    rows = collect_by_time_id(
        feed_features(local_table(spark, QUOTES, BOOK_SCHEMA), BOOK), BOOK.feature_names
    )
    assert rows[1].book_log_return_wap1_rv == approx(0.011175, abs=1e-6)
    assert rows[1].book_last_300_log_return_wap1_rv == approx(0.01, abs=1e-6)
    assert rows[1].book_log_return_wap1_rv_diff == approx(0.005013, abs=1e-6)
    assert rows[1].book_bid_ask_spread_mean == approx(0.03)
    assert rows[1].book_price_spread1_std == 0
    single_tick_row = rows[2]
    assert (single_tick_row.book_log_return_wap1_rv, single_tick_row.book_wap1_std) == (
        0,
        None,
    )
    assert single_tick_row.book_last_300_time_id_count is None


def test_trade_features_match_hand_computed_values(spark):
    trades = local_table(spark, TRADES, TRADE_SCHEMA)
    rows = collect_by_time_id(feed_features(trades, TRADE), TRADE.feature_names)
    assert rows[1].trade_log_return_rv_pct_change == approx(1.236066, abs=1e-6)
    assert rows[1].trade_seconds_diff_rv == approx(368.104605)
    assert rows[1].trade_size_div_order_count_mean == 1.5
    assert rows[2].trade_log_return_rv_diff == approx(-0.856777, abs=1e-6)
    assert (rows[3].trade_price_std, rows[3].trade_last_300_price_std) == (0, None)
    assert rows[5].trade_log_return_rv_pct_change == approx(log(2) / 1e-6)
    no_carry_rows = collect_by_time_id(
        feed_features(trades, TRADE, carry_over=False), TRADE.feature_names
    )
    assert no_carry_rows[2].trade_log_return_rv_diff is None


def test_trade_only_bucket_is_dropped_but_its_stats_carry_forward(spark):
    book = local_table(spark, QUOTES[3:], BOOK_SCHEMA)
    trades = local_table(spark, TRADES, TRADE_SCHEMA)
    rows = collect_by_time_id(feature_table(book, trades), TICK_FEATURES)
    assert list(rows) == [2]
    assert rows[2].trade_log_return_rv_diff == approx(-0.856777, abs=1e-6)


def test_custom_tail_windows_are_named_by_start_second(spark):
    feed = replace(TRADE, tails=(450, 100))
    trades = local_table(spark, TRADES, TRADE_SCHEMA)
    row = collect_by_time_id(
        feed_features(trades, feed, carry_over=False), feed.feature_names
    )[1]
    assert (row.trade_last_150_time_id_count, row.trade_last_500_time_id_count) == (
        3,
        1,
    )
    assert row.trade_log_return_rv_diff == approx(0.856777, abs=1e-6)


def test_time_slices(spark):
    seconds = spark.sql(
        "SELECT explode(array(-1, 0, 299, 300, 599, 600)) AS seconds_in_bucket"
    )
    assert [row[0] for row in seconds.select(time_slice()).collect()] == [
        -1,
        0,
        0,
        1,
        1,
        -1,
    ]


@pytest.mark.parametrize(
    ("values", "skew"),
    [("1, 2, 10, NULL", 1.652317), ("0.1, 0.1, 0.1", 0), ("1, 2", None)],
)
def test_sample_skew(spark, values, skew):
    df = spark.sql(
        f"SELECT explode(CAST(array({values}) AS array<double>)) AS x"
    ).repartition(3)
    assert df.agg(sample_skew("x")).first()[0] == approx(skew, abs=1e-6)


def test_aggregation_spec_accepts_names_and_functions(spark):
    trades = local_table(spark, TRADES, TRADE_SCHEMA)
    row = summarize(trades, ["stock_id"], {"size": ("sum", F.median)}, "all").first()
    assert row.asDict() == {"stock_id": 0, "all_size_sum": 119, "all_size_median": 7}


def test_summary_supports_grouping_keys_that_split_buckets(spark, sample_dir):
    group_keys = ["seconds_in_bucket"]
    agg_spec = {"time_id": ["count"]}
    summary = profiles.stock_tick_summary(spark, sample_dir, group_keys, agg_spec)
    assert summary.filter("n_buckets != book_time_id_count").isEmpty()


def test_volatility_is_invariant_to_row_order_duplicates_and_price_scale(
    spark, odd_dir
):
    book = MarketData(spark, odd_dir).book("train")
    scaled = book.withColumns({name: F.col(name) * 64 for name in BOOK_PRICES})
    assert_same_rows(
        book_volatility(scaled.union(scaled).repartition(7)), book_volatility(book)
    )


def test_heavily_duplicated_ticks_are_counted_once(spark):
    ticks = local_table(
        spark, [make_quote(1, 1, 0), make_quote(1, 1, 9, mid=2.0)], BOOK_SCHEMA
    )
    duplicated_ticks = ticks.selectExpr(
        "*", "explode(sequence(1, 100000))"
    ).repartition(5)
    row = book_volatility(duplicated_ticks).first()
    assert (row.n_ticks, row.rv) == (2, approx(log(2)))


@pytest.mark.parametrize("since", [-50, 0, 2**62])
def test_carry_forward_across_time_ranges(spark, since):
    rng = np.random.default_rng(3)
    time_ids = np.unique(
        np.r_[rng.integers(-50, 50, 60), 2**60 + rng.integers(0, 99, 60)]
    ).tolist()
    rows = [
        (stock_id, time_id, rng.random() if rng.random() < non_null_rate else None)
        for stock_id, non_null_rate in ((1, 0.9), (2, 0.03), (3, 0))
        for time_id in time_ids
    ]
    expected, last_values = {}, {}
    for stock_id, time_id, value in rows:
        if time_id >= since:
            expected[stock_id, time_id] = last_values.get(stock_id)
        if value is not None:
            last_values[stock_id] = value
    df = local_table(spark, rows, build_schema(BUCKET_SCHEMA, x=DOUBLE))
    result = carry_forward(df, ["x"], F.col("time_id") >= since)
    assert {(row.stock_id, row.time_id): row.x for row in result.collect()} == expected


def test_ticks_are_scanned_and_shuffled_once_without_python_udfs(spark, sample_dir):
    summary = bucket_summary(MarketData(spark, sample_dir).book("train"), BOOK)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan and "partial_collect_set" in plan


def test_volatility_scan_prunes_level_two_columns_and_pushes_down_filter(
    spark, sample_dir, capsys
):
    plan = get_explain_output(
        tick_features.realized_volatility(spark, sample_dir), capsys
    )
    assert "price2" not in plan
    assert "GreaterThanOrEqual(seconds_in_bucket,0)" in plan


def test_feature_jobs_accept_split_stock_filter_and_tail_windows(spark, odd_dir):
    scope = tick_features.TickScope("test", stock_ids=[55, 77])
    default_rows = tick_features.feature_table(spark, odd_dir, scope).collect()
    extended_rows = tick_features.book_features(
        spark, odd_dir, [300, 100], scope
    ).collect()
    assert {row.stock_id for row in default_rows} == {55, 77}
    assert {len(row.features) for row in extended_rows} == {82 + 39}
    assert {r.row_id: r.features[:82] for r in extended_rows} == {
        r.row_id: r.features[:82] for r in default_rows
    }


def test_only_small_tables_are_broadcast(spark):
    def has_broadcast_hint(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(5), max_rows=5))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(6), max_rows=5))


def test_restrict_to_stocks_join_fallback_matches_filter(spark, odd_dir):
    data = MarketData(spark, odd_dir)
    labels = data.table("train_targets")
    ticks = data.book("train").select(*BUCKET_SCHEMA.names)
    (filtered,), (joined,) = (
        restrict_to_stocks(labels, ticks, max_values=n) for n in (99, 2)
    )
    assert_same_rows(joined, filtered)
    assert filtered.count() < ticks.count()
