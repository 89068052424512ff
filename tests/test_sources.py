"""Tests for input layouts, schema validation and atomic writes."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import markets
from tickloom.plans import ingestion, tick_features
from tickloom.schema import (
    BUCKET_KEY,
    BUCKET_SCHEMA,
    DOUBLE,
    LABEL_SCHEMA,
    REQUEST_SCHEMA,
    build_schema,
)
from tickloom.sources.csv import read_bucket_list
from tickloom.sources.inputs import MarketData
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.partitioned import Layout
from tickloom.sources.storage import (
    LOCAL_SCRATCH_ENV_VAR,
    Location,
    new_scratch_location,
    local_table,
)
from tickloom.streaming import ticks


@pytest.fixture(scope="module")
def odd_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case market with single-line row IDs, as required for CSV input."""
    market = markets.make_edge_case_market()
    requests = [
        (*key, "/".join(row_id.splitlines()))
        for *key, row_id in market["test_requests"]
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    return markets.write(
        data_dir, market | {"test_requests": requests}, models_from=odd_dir
    )


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory) -> Path:
    """Ingest the edge-case market into CSV bucket lists and tables partitioned by stock."""
    output_dir = tmp_path_factory.mktemp("landed")
    tick_jobs = ingestion.ingest_book_ticks, ingestion.ingest_trade_ticks
    for job in (*tick_jobs, ingestion.load_bucket_lists):
        job(spark, odd_dir, output_dir)
    markets.write(
        output_dir,
        {"stock_dictionary": markets.make_edge_case_market()["stock_dictionary"]},
        odd_dir,
    )
    return output_dir


def test_ingestion_is_idempotent(spark, odd_dir, landed):
    files_before = sorted(landed.rglob("*.parquet"))
    report = (
        ingestion.ingest_book_ticks(spark, odd_dir, landed)
        .where("split = 'train'")
        .toPandas()
    )
    assert sorted(landed.rglob("*.parquet")) == files_before
    rejected = pd.read_parquet(landed / "quarantine" / "book_train" / "rows")
    assert len(rejected) == report.rejected_rows.sum() > 0
    assert not rejected.seconds_in_bucket.between(0, 599).any()


def test_stock_filter_prunes_partitions(spark, landed, capsys):
    MarketData(spark, landed).book("train", stock_ids=[1, 2]).explain("formatted")
    (line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert "IN (1,2)" in line


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda table: table.drop_columns("size"), "lacks the column size"),
        (
            lambda table: table.set_column(3, "price", [["1"]]),
            "price is string, not double",
        ),
    ],
)
def test_ingestion_rejects_invalid_schema_before_writing(
    spark, tmp_path, change, complaint
):
    valid_table = markets.to_arrow("trade_train", [(1, 1, 1, 1.0, 1, 1)])
    pq.write_table(valid_table, tmp_path / "trade_train.parquet")
    pq.write_table(change(valid_table), tmp_path / "trade_test.parquet")
    with pytest.raises(ValueError, match=complaint):
        ingestion.ingest_trade_ticks(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [tick_features.realized_volatility, ticks.stream_realized_volatility]
)
def test_missing_column_fails_batch_and_streaming_jobs(spark, tmp_path, job):
    book = markets.to_arrow("book_train", [markets.make_quote(1, 1, 0)])
    pq.write_table(book.drop_columns("ask_size1"), tmp_path / "book_train.parquet")
    with pytest.raises(ValueError, match="book_train lacks the column ask_size1"):
        job(spark, tmp_path)


def test_large_request_csv_is_read_in_multiple_partitions(spark, tmp_path):
    lines = (f"1,{time_id},{'x' * 100}\n" for time_id in range(100_000))
    (tmp_path / "test.csv").write_text("stock_id,time_id,row_id\n" + "".join(lines))
    requests_df = MarketData(spark, tmp_path).table("test_requests")
    partition_counts = (
        requests_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 100_000
    )


def test_narrow_stored_types_are_widened(spark, tmp_path):
    narrow_types = {
        "time_id": "int16",
        "seconds_in_bucket": "int16",
        "price": "float32",
        "size": "int32",
    }
    narrow_types["order_count"] = "int8"
    columns = {name: pa.array([2], dtype) for name, dtype in narrow_types.items()}
    (tmp_path / "trade_test.parquet" / "stock_id=7").mkdir(parents=True)
    pq.write_table(
        pa.table(columns), tmp_path / "trade_test.parquet" / "stock_id=7" / "a.parquet"
    )
    assert MarketData(spark, tmp_path).checked_table("trade_test").first() == (
        7,
        2,
        2,
        2.0,
        2,
        2,
    )


def test_bucket_lists_are_read_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "list.csv"
    csv_path.write_bytes(
        b"target,note,time_id,stock_id,row_id\r\n0.5,x,2,1,a\r\n,y,4,3, b \r\n"
    )
    assert read_bucket_list(spark, str(csv_path), LABEL_SCHEMA).collect() == [
        (1, 2, 0.5),
        (3, 4, None),
    ]
    requests_df = read_bucket_list(spark, str(csv_path), REQUEST_SCHEMA)
    assert requests_df.collect() == [(1, 2, "a"), (3, 4, " b ")]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("stock_id,target\n1,0.5\n", "lacks the columns"),
        ("stock_id,time_id,target\n1,soon,0.5\n", "unreadable time_id: soon"),
        ("stock_id,time_id,target\n,2,0.5\n", "unreadable stock_id"),
    ],
)
def test_malformed_bucket_list_raises(spark, tmp_path, text, complaint):
    (tmp_path / "train.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        MarketData(spark, tmp_path).spine("train").collect()


def test_publish_is_atomic_and_keeps_existing_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise InterruptedError

    location = Location(spark, str(tmp_path)) / "table"
    with pytest.raises(InterruptedError):
        location.publish(write_then_fail)
    assert list(tmp_path.iterdir()) == []
    assert (
        location.publish(spark.range(3).write.parquet)
        .publish(write_then_fail)
        .read()
        .count()
        == 3
    )


def test_scratch_location_uses_shared_directory(spark, monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/scratch")
    local_sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=local_sc), "x").uri[
            :9
        ]
        == "/scratch/"
    )
    assert new_scratch_location(spark, "x").uri.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=cluster_sc), "x")


@pytest.mark.parametrize("per_stock", [False, True])
def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path, per_stock):
    schema = build_schema(BUCKET_SCHEMA, x=DOUBLE)
    location = Location(spark, str(tmp_path)) / "table"

    def open_table() -> KeyedTable:
        return KeyedTable(location, schema, BUCKET_KEY, Layout(2, per_stock))

    def upsert(label: str, rows: dict) -> dict:
        table = open_table()
        table.upsert(
            label,
            lambda: local_table(spark, [(7, *row) for row in rows.items()], schema),
        )
        return dict(table.read().drop("stock_id").collect())

    assert open_table().read().isEmpty()
    assert upsert("a", {1: 1.0, 2: 2.0}) == {1: 1.0, 2: 2.0}
    assert upsert("b", {2: None, 3: 3.0}) == {1: 1.0, 2: None, 3: 3.0}
    assert upsert("c", {3: 4.0}) == upsert("b", {1: 9.0}) == {1: 1.0, 2: None, 3: 4.0}
    assert upsert("d", {}) == {1: 1.0, 2: None, 3: 4.0}
    current_df = open_table().read()
    unchanged_file, rewritten_file = sorted(current_df.inputFiles())
    assert "-a/" in unchanged_file and "-c/" in rewritten_file
    assert "Join" not in current_df._jdf.queryExecution().executedPlan().toString()
    assert upsert("e", {1: 5.0}) == {1: 5.0, 2: None, 3: 4.0}
    assert open_table().initial().read().count() == 2
