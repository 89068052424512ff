"""Check that a compacted dataset contains the corrected book and still accepts out-of-order deliveries."""

import pytest

from tests import markets
from tests.compare import assert_same_rows, run_sql
from tests.markets import make_quote
from tests.test_stores import make_delivery
from tickloom.plans import stores, stores_sql
from tickloom.plans.colocation import colocate_market
from tickloom.plans.compaction import compact_market
from tickloom.schema import BOOK_SCHEMA, LATE_BOOK_SCHEMA
from tickloom.sources.inputs import MarketData
from tickloom.sources.storage import local_table
from tickloom.streaming.ticks import stream_late_tick_upsert

COMPACTED_DELIVERIES = [
    make_delivery(make_quote(1, 1, 5, 2.0), 7, 9),
    make_delivery(make_quote(1, 2, 5, 2.0), 3, 9),
]
STALE = make_delivery(make_quote(1, 1, 5, 3.0), 8, 8)
NEWER = make_delivery(make_quote(1, 2, 5, 4.0), 1, 10)


def read_book_rows(spark, data_dir) -> list[tuple]:
    return sorted(MarketData(spark, data_dir).book("train").collect())


@pytest.fixture(scope="module")
def compacted(spark, tmp_path_factory) -> str:
    """Compact a store's deliveries into a new dataset, then append more deliveries to it."""
    base_dir = tmp_path_factory.mktemp("compaction")
    book = [make_quote(1, 1, 0), make_quote(1, 1, 5)]
    data_dir = markets.write(
        base_dir / "in", {"book_train": book, "book_late": COMPACTED_DELIVERIES[:1]}
    )
    stores.merge_late_book_ticks(spark, data_dir, base_dir / "store")
    markets.write(base_dir / "in", {"book_late": COMPACTED_DELIVERIES[1:]})
    report = compact_market(spark, data_dir, base_dir / "out", base_dir / "store")
    assert report.collect() == [("book_train", 1, 3, 2)]
    assert MarketData(spark, base_dir / "out").table("book_late").isEmpty()
    late_deliveries = local_table(
        spark, [*COMPACTED_DELIVERIES, STALE, NEWER], LATE_BOOK_SCHEMA
    )
    late_deliveries.write.parquet(
        str(base_dir / "out" / "book_late.parquet"), mode="append"
    )
    return str(base_dir / "out")


def test_compaction_matches_merged_book_and_is_idempotent(spark, odd_dir, tmp_path):
    report = compact_market(spark, odd_dir, tmp_path)
    merged_sql = (
        f"SELECT * EXCLUDE (delivery_id) FROM ({stores_sql.MERGE_LATE_BOOK_TICKS})"
    )
    assert_same_rows(
        MarketData(spark, tmp_path).book("train"), run_sql(merged_sql, odd_dir)
    )
    files = set(tmp_path.rglob("part-*"))
    assert_same_rows(compact_market(spark, odd_dir, tmp_path), report)
    assert set(tmp_path.rglob("part-*")) == files


def test_only_newer_deliveries_update_compacted_book(spark, compacted, tmp_path):
    colocate_market(spark, compacted, tmp_path)
    merged = stores.merge_late_book_ticks(spark, str(tmp_path)).filter(
        "delivery_id IS NOT NULL"
    )
    refreshed = stores.refresh_book_features(spark, compacted).filter("has_late_ticks")
    for updates in (merged, refreshed, stream_late_tick_upsert(spark, compacted)):
        assert updates.select("stock_id", "time_id").collect() == [(1, 2)]


def test_recompaction_preserves_delivery_versions(spark, compacted, tmp_path):
    assert compact_market(spark, compacted, tmp_path).collect() == [
        ("book_train", 1, 3, 2)
    ]
    assert read_book_rows(spark, tmp_path) == [
        make_quote(1, 1, 0),
        COMPACTED_DELIVERIES[0][:-2],
        NEWER[:-2],
    ]


def test_compacts_small_files_into_one_per_stock(spark, tmp_path):
    book = [
        make_quote(stock_id, 1, second) for stock_id in (1, 2) for second in range(20)
    ]
    writer = local_table(spark, book[::-1], BOOK_SCHEMA).write.option(
        "maxRecordsPerFile", 2
    )
    writer.parquet(str(tmp_path / "in" / "book_train.parquet"), partitionBy="stock_id")
    compact_market(spark, str(tmp_path / "in"), tmp_path / "out")
    assert len(list(tmp_path.glob("out/book_train.parquet/*/part-*"))) == 2
    assert read_book_rows(spark, tmp_path / "out") == book
