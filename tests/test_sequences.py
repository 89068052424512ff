"""Tests for ordering feeds with multiple ticks per second, using synthetic quotes and trades."""

from datetime import UTC, datetime
from math import log

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pytest import approx

from tests import markets
from tests.compare import assert_same_rows, executed_plan
from tests.markets import make_quote
from tickloom.operators.buckets import book_volatility
from tickloom.operators.feeds import BOOK, TICK_FEATURES
from tickloom.operators.late import union_in_arrival_order
from tickloom.plans import tick_features
from tickloom.sources.inputs import MarketData


def test_ticks_in_same_second_preserve_file_order(spark, tmp_path):
    """Use two 1,500-tick buckets whose file and row group boundaries fall within a second."""
    rng = np.random.default_rng(8)
    keys = [
        (1, time_id, int(s))
        for time_id in (1, 2)
        for s in np.sort(rng.integers(0, 600, 1500))
    ]
    prices = rng.choice([1.0, 1.001, 1.003, 0.998], len(keys)).tolist()
    feeds = {
        "book_train": [make_quote(*key, price) for key, price in zip(keys, prices)],
        "trade_train": [(*key, price, 5, 1) for key, price in zip(keys, prices)],
    }
    for name, rows in feeds.items():
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            table = markets.to_arrow(name, rows[part * 1000 :][:1000])
            pq.write_table(table, tmp_path / f"{name}.parquet" / f"{part}.parquet", 130)
    data_dir = markets.write(tmp_path, {"train_targets": [(1, 1, 0.1)]})

    ticks = pd.DataFrame(keys, columns=["stock", "time", "second"]).assign(
        log=np.log(prices)
    )
    diffs = ticks.groupby("time")[["log", "second"]].diff()
    rows = tick_features.file_order_feature_table(spark, data_dir).collect()
    assert len(rows) == 2
    for row in rows:
        in_bucket = ticks.time == row.time_id
        in_tail = ticks.second >= 300
        expected = {
            "book_time_id_count": 1500,
            "book_log_return_wap1_rv": (diffs.log[in_bucket] ** 2).sum() ** 0.5,
            "book_last_300_log_return_wap2_abs_sum": diffs.log[in_bucket & in_tail]
            .abs()
            .sum(),
            "trade_log_return_std": diffs.log[in_bucket].std(),
            "trade_seconds_diff_mean": diffs.second[in_bucket].mean(),
        }
        actual = dict(zip(TICK_FEATURES, row.features))
        assert {name: actual[name] for name in expected} == approx(expected, rel=1e-9)


def test_late_snapshots_are_ordered_by_arrival_time_then_delivery_id(spark, tmp_path):
    def make_late(mid: float, delivery_id: int, hour: int) -> tuple:
        return (
            *make_quote(1, 1, 64, mid),
            delivery_id,
            datetime(2024, 1, 1, hour, tzinfo=UTC),
        )

    book = [make_quote(1, 1, 64, 1.0)] * 2 + [make_quote(1, 1, 599, 16.0)]
    late = [
        make_late(8.0, 2, 9),
        make_late(4.0, 1, 9),
        make_late(2.0, 3, 8),
        make_late(8.0, 4, 9),
    ] * 2
    data_dir = markets.write(tmp_path, {"book_train": book, "book_late": late})
    (row,) = tick_features.sequenced_book_features(spark, data_dir).collect()
    actual = dict(zip(BOOK.feature_names, row.features))
    assert (row.shared_seconds, actual["book_time_id_count"]) == (1, 6)
    assert actual["book_log_return_wap1_rv"] == approx(2 * log(2))


def test_sequenced_features_match_book_features_without_late_snapshots(spark, tmp_path):
    market = {
        "book_train": markets.make_edge_case_market()["book_train"],
        "book_late": [],
    }
    data_dir = markets.write(tmp_path, market)
    actual_df = tick_features.sequenced_book_features(spark, data_dir).where(
        "shared_seconds = 0"
    )
    expected_df = tick_features.book_features(spark, data_dir)
    assert_same_rows(actual_df.drop("shared_seconds"), expected_df.drop("row_id"))


def test_book_is_shuffled_only_once(spark, odd_dir):
    data = MarketData(spark, odd_dir)
    ticks_df = union_in_arrival_order(data.book("train"), data.table("book_late"))
    plan = executed_plan(book_volatility(ticks_df))
    assert "Exchange" not in plan[: plan.index("Union")]
