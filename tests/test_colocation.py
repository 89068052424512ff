"""Check that co-located tables produce the same features without a shuffle."""

from pathlib import Path

import pandas as pd
import pytest

from tests import markets
from tests.compare import assert_same_rows, executed_plan
from tickloom.operators.features import feature_table
from tickloom.plans import colocation, splits, tick_features
from tickloom.schema import TICK_KEY
from tickloom.sources.inputs import MarketData


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> str:
    """Write co-located tables with more shards than shuffle partitions to a path with special characters."""
    output_dir = tmp_path_factory.mktemp("colocated") / "it's a market"
    max_file_bytes = max(file.stat().st_size for file in Path(odd_dir).iterdir())
    colocation.colocate_market(
        spark, odd_dir, output_dir, shard_bytes=max_file_bytes // 7 + 1
    )
    return str(output_dir)


def test_feeds_and_spine_join_without_shuffle(spark, odd_dir, stored):
    def build_features(data: MarketData):
        ticks = splits.read_listed_ticks(data, "train")
        return feature_table(*ticks, data.spine("train"), carry_over=False)

    shuffled = build_features(MarketData(spark, odd_dir))
    colocated = build_features(MarketData(spark, stored))
    assert_same_rows(colocated, shuffled)
    assert "Exchange" in executed_plan(shuffled) and "Exchange" not in executed_plan(
        colocated
    )


@pytest.mark.parametrize(
    "job", ["realized_volatility", "book_tail_stats", "order_flow_features"]
)
def test_feature_jobs_avoid_shuffle_in_new_session(spark, stored, job):
    session = spark.newSession()
    assert "Exchange" not in executed_plan(getattr(tick_features, job)(session, stored))
    assert not session.catalog.listTables()


def test_each_shard_is_one_sorted_file(stored):
    files = list(Path(stored, "book_train.parquet").glob("*.parquet"))
    assert len(files) == 7
    for file in files:
        tick_keys = pd.read_parquet(file).set_index(TICK_KEY).index
        assert tick_keys.is_monotonic_increasing and tick_keys.is_unique


def test_deduplicates_and_shards_in_one_shuffle(spark, tmp_path, monkeypatch):
    data_dir = markets.write(
        tmp_path, {"book_train": [markets.make_quote(1, 1, 0)] * 2}
    )
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget
    write_spy = property(lambda df: plans.append(executed_plan(df)) or get_writer(df))
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    assert colocation.colocate_market(spark, data_dir).collect() == [
        ("book_train", 1, 1)
    ]
    assert [plan.count("Exchange") for plan in plans] == [1]
