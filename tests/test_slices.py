"""Check that tail-window statistics merged from per-slice aggregates match direct aggregation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, executed_plan
from tests.markets import make_quote
from tickloom.operators.buckets import bucket_summary
from tickloom.operators.feeds import BOOK, FEEDS, TRADE
from tickloom.schema import BOOK_SCHEMA
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import local_table


@pytest.mark.parametrize("feed", FEEDS, ids=["book", "trade"])
def test_aligned_and_unaligned_tail_windows_match_direct_aggregation(
    spark, odd_dir, feed
):
    ticks_df = MarketData(spark, odd_dir).table(f"{feed.name}_train")
    unsliced_feed = replace(feed, tails=(100, 599, 300, 301, 330, 1))
    merged_df = bucket_summary(ticks_df, replace(unsliced_feed, slice_seconds=100))
    assert_same_rows(merged_df, bucket_summary(ticks_df, unsliced_feed), atol=1e-14)


def test_multiple_tail_windows_do_not_explode_ticks(spark, sample_dir):
    feed = replace(BOOK, tails=(100, 200, 300, 400, 500), slice_seconds=100)
    plan = executed_plan(
        bucket_summary(MarketData(spark, sample_dir).book("train"), feed)
    )
    assert (plan.count("Exchange"), plan.count("Generate"), plan.count("explode")) == (
        1,
        1,
        0,
    )


def test_constant_price_has_exactly_zero_stddev(spark):
    df = local_table(
        spark, [make_quote(1, 1, s, 1.1) for s in range(0, 600, 13)], BOOK_SCHEMA
    )
    row = bucket_summary(df, replace(BOOK, slice_seconds=60)).first()
    statistics = dict(zip(BOOK.statistic_names(), row[BOOK.block()]))
    assert {value for name, value in statistics.items() if name.endswith("_std")} == {0}


def test_rejects_invalid_slice_size_and_non_mergeable_statistics(spark, odd_dir):
    with pytest.raises(ValueError, match="half a bucket"):
        replace(TRADE, slice_seconds=200)
    median_feed = replace(TRADE, statistics={"price": [F.median]}, slice_seconds=100)
    with pytest.raises(ValueError, match="cannot be merged"):
        bucket_summary(MarketData(spark, odd_dir).trades("train"), median_feed)
