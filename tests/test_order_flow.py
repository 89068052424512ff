"""Tests for matching trades to prevailing quotes, using synthetic valid and invalid ticks."""

from math import inf, nan

from pytest import approx

from tests.brute_force import index_by_bucket
from tickloom.operators.order_flow import bucket_flow, match_quotes
from tickloom.plans.tick_features import order_flow_features
from tickloom.schema import BOOK_SCHEMA, TRADE_SCHEMA
from tickloom.sources.storage import local_table


def make_quote(
    time_id: int, second: int, bid: float | None, ask: float | None
) -> tuple:
    return (1, time_id, second, bid, ask, *[None] * 6)


def trade(
    time_id: int, second: int, price: float | None, size: int | None = 1
) -> tuple:
    return (1, time_id, second, price, size, None)


def run_match_quotes(spark, quotes: list[tuple], trades: list[tuple]):
    book_df = local_table(spark, quotes, BOOK_SCHEMA)
    return match_quotes(book_df, local_table(spark, trades, TRADE_SCHEMA))


def test_trade_matches_latest_valid_quote_in_same_bucket(spark):
    invalid_prices = [
        (5.0, 4.0),
        (0.0, 4.0),
        (4.0, inf),
        (4.0, nan),
        (nan, nan),
        (None, 4.0),
    ]
    quotes = [
        make_quote(1, -1, 9.0, 9.0),
        make_quote(1, 10, 1.0, 3.0),
        make_quote(1, 20, 3.0, 3.0),
    ]
    quotes += [
        make_quote(1, sec, *prices)
        for sec, prices in enumerate(invalid_prices, start=21)
    ]
    trades = [trade(1, sec, 1.0) for sec in (9, 10, 19, 20, 599, 600)] + [
        trade(2, 30, 1.0)
    ]
    rows = (
        run_match_quotes(spark, quotes * 2, trades * 3)
        .orderBy("time_id", "seconds_in_bucket")
        .collect()
    )
    assert [row.mid for row in rows] == [None, 2.0, 2.0, 3.0, 3.0, None]


def test_invalid_trades_are_dropped(spark):
    invalid_values = [
        (None, 1),
        (nan, 1),
        (inf, 1),
        (0.0, 1),
        (1.0, 0),
        (1.0, -1),
        (1.0, None),
    ]
    trades = [trade(1, sec, *values) for sec, values in enumerate(invalid_values)]
    assert bucket_flow(
        run_match_quotes(spark, [make_quote(1, 0, 1.0, 1.0)], trades)
    ).isEmpty()


def test_order_flow_matches_known_values(spark):
    quotes = [
        make_quote(1, 5, 1.0, 3.0),
        make_quote(2, 0, 1.0, 3.0),
        make_quote(4, 0, 1.0, 3.0),
    ]
    trades = [trade(1, 0, 9.0, 99), trade(1, 5, 3.0, 30), trade(1, 6, 1.5, 10)]
    trades += [trade(1, 7, 2.0, 60), trade(2, 1, 2.0), trade(3, 1, 2.0)]
    rows = index_by_bucket(
        bucket_flow(run_match_quotes(spark, quotes, trades)).collect()
    )
    assert {time_id: row[2:] for (_, time_id), row in rows.items()} == {
        1: approx((4, 3, 30, 10, 0.5, 0.35)),
        2: (1, 1, 0, 0, None, 0.0),
        3: (1, 0, 0, 0, None, None),
    }


def test_order_flow_shuffles_once_and_reads_only_top_of_book_prices(
    spark, sample_dir, capsys
):
    order_flow_features(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)
    assert not any(
        token in plan for token in ("Join", "Python", "price2", "size1", "order_count")
    )
