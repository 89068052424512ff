"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import threading
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests import markets
from tests.compare import assert_same_rows, run_sql
from tickloom.sources.partitioned import Layout, PartitionedTable
from tickloom.streaming import forecasts, forecasts_sql, ticks, ticks_sql
from tickloom.streaming.micro_batches import Pace

CASES = [
    (ticks.stream_book_landing, ticks_sql.STREAM_BOOK_LANDING, ["book_test"]),
    (
        ticks.stream_realized_volatility,
        ticks_sql.STREAM_REALIZED_VOLATILITY,
        ["book_train"],
    ),
    (
        ticks.stream_market_volatility,
        ticks_sql.STREAM_MARKET_VOLATILITY,
        ["book_train"],
    ),
    (ticks.stream_trade_stats, ticks_sql.STREAM_TRADE_STATS, ["trade_train"]),
    (
        ticks.stream_feature_table,
        ticks_sql.STREAM_FEATURE_TABLE,
        ["book_test", "trade_test"],
    ),
    (ticks.stream_late_tick_upsert, ticks_sql.STREAM_LATE_TICK_UPSERT, ["book_late"]),
    (forecasts.stream_scoring, forecasts_sql.STREAM_SCORING, ["test_requests"]),
    (
        forecasts.stream_forecast_error,
        forecasts_sql.STREAM_FORECAST_ERROR,
        ["train_targets"],
    ),
]

# Use narrow partitions so missing first halves are filled from buckets several partitions away.
NARROW_LAYOUT = Layout(time_ids=2)


def write_input_file(
    input_dir: Path, table_name: str, rows: list[tuple], file_index: int
) -> None:
    """Write every third row to a new file. Rows are shuffled, so duplicates span multiple files."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        markets.to_arrow(table_name, rows[file_index::3]),
        table_dir / f"{file_index}.parquet",
    )


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "sql", "streams"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_stream_matches_batch_result(spark, odd_dir, tmp_path, job, sql, streams):
    market = markets.make_edge_case_market()
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    markets.write(
        input_dir,
        {name: market[name] for name in market if name not in streams},
        odd_dir,
    )

    for name in streams:
        write_input_file(input_dir, name, market[name], 0)
    assert not job(spark, str(input_dir), output_dir, layout=NARROW_LAYOUT).isEmpty()

    remove_last_commit(output_dir)
    for file_index in (1, 2):
        for name in streams:
            write_input_file(input_dir, name, market[name], file_index)
    result_df = job(
        spark,
        str(input_dir),
        output_dir,
        pace=Pace(files_per_batch=1),
        layout=NARROW_LAYOUT,
    )
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*"))) == 3
    assert_same_rows(result_df, run_sql(sql, odd_dir))


def test_landing_recovers_partially_written_batch(spark, odd_dir, tmp_path):
    ticks.stream_book_landing(spark, odd_dir, tmp_path)
    n_quarantined = len(pd.read_parquet(tmp_path / "quarantine"))
    for file in (tmp_path / "book_test.parquet" / "stock_id=2").glob("*/*"):
        file.unlink()
    remove_last_commit(tmp_path)

    landed_df = ticks.stream_book_landing(spark, odd_dir, tmp_path)
    assert_same_rows(landed_df, run_sql(ticks_sql.STREAM_BOOK_LANDING, odd_dir))
    assert len(pd.read_parquet(tmp_path / "quarantine")) == n_quarantined > 0

    downstream_df = ticks.stream_realized_volatility(spark, str(tmp_path), split="test")
    assert_same_rows(
        downstream_df, ticks.stream_realized_volatility(spark, odd_dir, split="test")
    )


def test_streams_labels_from_csv(spark, tmp_path):
    markets.write(tmp_path, {"book_train": [markets.make_quote(1, 2, 0)]})
    (tmp_path / "train.csv").write_text("target,time_id,stock_id\n0.5,2,1\n0.5,2,1\n")
    assert forecasts.stream_forecast_error(spark, str(tmp_path)).collect() == [
        (1, 1, 1.0, 0.5)
    ]


@pytest.mark.parametrize(
    "job", [ticks.stream_market_volatility, ticks.stream_feature_table]
)
def test_files_scanned_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job
):
    original_scan = PartitionedTable._scan
    scanned_files = set()

    def record_scan(table: PartitionedTable, locations: list) -> DataFrame:
        df = original_scan(table, locations)
        # Micro-batches run on streaming threads. The main thread only reads back the full result.
        if threading.current_thread() is not threading.main_thread():
            scanned_files.update(df.inputFiles())
        return df

    def count_scanned_files(n_time_ids: int) -> int:
        input_dir = tmp_path / f"in{n_time_ids}"
        output_dir = tmp_path / f"out{n_time_ids}"
        markets.write(input_dir, {"trade_train": []})
        history = [markets.make_quote(1, time_id, 400) for time_id in range(n_time_ids)]
        late_and_new_ticks = [
            markets.make_quote(1, 0, 5),
            markets.make_quote(1, n_time_ids, 5),
        ]
        for file_index, rows in enumerate([history, late_and_new_ticks]):
            write_input_file(
                input_dir,
                "book_train",
                [row for row in rows for _ in range(3)],
                file_index,
            )
            scanned_files.clear()
            job(spark, str(input_dir), output_dir, split="train", layout=NARROW_LAYOUT)
        assert not (output_dir / "checkpoint" / "state").exists()
        return len(scanned_files)

    monkeypatch.setattr(PartitionedTable, "_scan", record_scan)
    assert 0 < count_scanned_files(60) == count_scanned_files(6)
