"""Jobs that find copies among ticks cut their input finely, and leave the session as it was."""

import pytest

from tests import markets
from tests.markets import make_quote
from tickloom.plans import compaction, ingestion, stores
from tickloom.sources import task_sizes
from tickloom.sources.storage import Location
from tickloom.streaming import ticks

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
JOBS = [
    stores.merge_late_book_ticks,
    compaction.compact_market,
    ticks.stream_late_tick_upsert,
    ticks.stream_market_volatility,
    ticks.stream_realized_volatility,
    ingestion.ingest_book_ticks,
]


def test_scans_and_shuffles_get_more_tasks_as_a_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    table = Location(session, str(tmp_path / "table"))
    session.range(20_000, numPartitions=1).selectExpr("xxhash64(id) x").write.parquet(
        table.uri
    )
    before = session.conf.getAll
    with task_sizes.small_tasks(table):
        with task_sizes.small_tasks(table / "absent"):
            pass
        assert table.read().rdd.getNumPartitions() >= 16
        assert table.read().distinct().rdd.getNumPartitions() >= 16
    assert session.conf.getAll == before


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_ticks_are_written_by_small_tasks(spark, tmp_path, monkeypatch, job):
    market = dict.fromkeys(["book_train", "book_test"], [make_quote(1, 1, 0)])
    late = [
        row for row in markets.make_edge_case_market()["book_late"] if 0 <= row[2] < 600
    ]
    data_dir = markets.write(tmp_path, market | {"book_late": late[:1]})
    frame = type(spark.range(0))
    splits = set()
    before = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    writer_of = frame.write.fget

    def noting(rows):
        if "bid_price1" in rows.columns:
            splits.add(rows.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY))
        return writer_of(rows)

    monkeypatch.setattr(frame, "write", property(noting))
    job(spark, data_dir)
    assert (
        splits == {str(task_sizes.TASK_BYTES)}
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == before
    )
