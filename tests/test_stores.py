"""Tests that updates to stored tables are incremental and idempotent."""

import json
import shutil
from datetime import UTC, datetime
from functools import partial
from itertools import product
from math import log
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from tests import markets
from tests.compare import assert_same_rows, executed_plan, run_sql
from tests.markets import make_quote
from tickloom.operators.feeds import BOOK
from tickloom.operators.joins import restrict_to_buckets
from tickloom.operators.late import BookStore, upsert_snapshots
from tickloom.operators.ticks import distinct_ticks
from tickloom.plans import splits, stores, stores_sql
from tickloom.schema import BOOK_SCHEMA, BUCKET_KEY, LABEL_SCHEMA, LATE_BOOK_SCHEMA
from tickloom.sources.inputs import MarketData
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.partitioned import Layout
from tickloom.sources.storage import Location, local_table


def make_delivery(snapshot: tuple, delivery_id: int, hour: int) -> tuple:
    return (*snapshot, delivery_id, datetime(2024, 1, 1, hour, tzinfo=UTC))


def test_merge_ignores_stale_deliveries(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    markets.write(input_dir, {"book_train": [make_quote(1, 1, 0), make_quote(1, 1, 5)]})

    def merge(*deliveries: tuple) -> dict:
        data_dir = markets.write(input_dir, {"book_late": list(deliveries)})
        rows = stores.merge_late_book_ticks(spark, data_dir, output_dir).collect()
        assert len(rows) == len({row.seconds_in_bucket for row in rows})
        return {row.seconds_in_bucket: row.delivery_id for row in rows}

    newer = make_delivery(make_quote(1, 1, 5, 2.0), 7, 9)
    older = make_delivery(make_quote(1, 1, 5, 3.0), 8, 8)
    assert merge(newer) == merge(newer, newer) == {0: None, 5: 7}
    assert merge(older, make_delivery(make_quote(1, 1, 6), 9, 1)) == {
        0: None,
        5: 7,
        6: 9,
    }
    assert list(output_dir.glob("book/*initial/stock_id=1"))


def parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_upsert_write_size_is_independent_of_book_size(spark, tmp_path):
    late_rows = [
        make_delivery(make_quote(stock_id, 1, 5, 2.0), stock_id, 9)
        for stock_id in range(3)
    ]
    late_df = local_table(spark, late_rows, LATE_BOOK_SCHEMA)
    bytes_written = []
    for seconds in (6, 600):
        keys = product(range(4), range(8), range(seconds))
        book_df = local_table(
            spark, [make_quote(*key, sum(key)) for key in keys], BOOK_SCHEMA
        )
        store_dir = tmp_path / str(seconds)
        store = BookStore(
            Location(spark, str(store_dir)), book_df, Layout(4, per_stock=True)
        )
        initial_size = parquet_size_bytes(store_dir)
        store.upsert(late_df)
        store.upsert(late_df)
        bytes_written.append(parquet_size_bytes(store_dir) - initial_size)
        assert len(pd.read_parquet(store_dir / "late")) == len(late_rows)
    assert bytes_written[0] == bytes_written[1] < initial_size / 20
    assert_same_rows(store.read(max_broadcast_ticks=0), store.read())


def test_disk_usage_is_bounded_across_repeated_upserts(spark, tmp_path):
    table = KeyedTable(
        Location(spark, str(tmp_path)), LABEL_SCHEMA, BUCKET_KEY, Layout()
    )
    sizes = []
    for batch_id in range(20):
        build_updates = partial(
            local_table, spark, [(1, batch_id % 2, float(batch_id))], LABEL_SCHEMA
        )
        table.upsert(str(batch_id), build_updates)
        sizes.append(parquet_size_bytes(tmp_path))
    assert max(sizes) < 1.05 * sizes[2]
    assert sorted(table.read().collect()) == [(1, 0, 18.0), (1, 1, 19.0)]


def test_refresh_rewrites_only_partitions_of_late_and_dependent_buckets(
    spark, tmp_path
):
    def make_bucket(stock_id: int, time_id: int, first_second: int) -> list[tuple]:
        return [
            make_quote(stock_id, time_id, first_second),
            make_quote(stock_id, time_id, 500, 2.0),
        ]

    book_rows = (
        make_bucket(1, 10, 0)
        + make_bucket(1, 30, 400)
        + make_bucket(1, 40, 400)
        + make_bucket(2, 30, 400)
    )
    late_rows = [
        make_delivery(make_quote(1, 20, 1), 1, 0),
        make_delivery(make_quote(1, 20, 2, 8.0), 2, 0),
    ]
    data_dir = markets.write(
        tmp_path / "in", {"book_train": book_rows, "book_late": late_rows}
    )
    refresh = partial(
        stores.refresh_book_features, spark, data_dir, tmp_path / "out", Layout(3)
    )
    features_df = refresh()

    _, update_dir = sorted((tmp_path / "out" / "book_features").iterdir())
    assert set(pd.read_parquet(update_dir).time_id) == {20, 30}
    dependent_row = features_df.where("stock_id = 1 AND time_id = 30").first()
    rv_diff = dependent_row.features[
        BOOK.feature_names.index("book_log_return_wap1_rv_diff")
    ]
    assert (dependent_row.has_late_ticks, rv_diff) == (False, approx(log(2) - log(8)))
    assert_same_rows(refresh(), features_df)


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    market = markets.make_edge_case_market()
    input_dir = tmp_path / "in"
    markets.write(input_dir, {"book_train": market["book_train"]})
    for file_index in range(2):
        data_dir = markets.write(
            input_dir, {"book_late": market["book_late"][file_index::2]}
        )
        features_df = stores.refresh_book_features(
            spark, data_dir, tmp_path / "out", Layout(2)
        )
    assert_same_rows(features_df, run_sql(stores_sql.REFRESH_BOOK_FEATURES, odd_dir))


def test_feature_store_resumes_and_serves_downstream_jobs(spark, odd_dir, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "stopped"
    stores.build_feature_store(spark, odd_dir, complete_dir)
    ignore_unfinished = shutil.ignore_patterns(
        "stock_id=1*", "stock_id=-4", "*complete*"
    )
    shutil.copytree(complete_dir, partial_dir, ignore=ignore_unfinished)
    existing_files = set(partial_dir.rglob("*.parquet"))
    data = MarketData(spark, odd_dir)
    with pytest.raises(FileNotFoundError, match="no finished feature store"):
        splits.load_listed_features(data, "test", feature_store=partial_dir)

    half_book_bytes = Path(odd_dir, "book_train.parquet").stat().st_size // 2 + 1
    resumed_df = stores.build_feature_store(
        spark, odd_dir, partial_dir, wave_bytes=half_book_bytes
    )
    assert_same_rows(resumed_df, run_sql(stores_sql.BUILD_FEATURE_STORE, odd_dir))
    rebuilt_partitions = {
        file.parent.name
        for file in set(partial_dir.rglob("*.parquet")) - existing_files
    }
    assert rebuilt_partitions == {"stock_id=1", "stock_id=10", "stock_id=-4"}

    stored_df = splits.load_listed_features(data, "test", feature_store=partial_dir)
    assert_same_rows(stored_df, splits.load_listed_features(data, "test"))


def test_stock_context_applies_each_batch_once_without_historical_ticks(
    spark, odd_dir, tmp_path
):
    initial = stores.update_stock_context(
        spark, odd_dir, tmp_path / "out", batch="monday"
    ).toArrow()
    market = {
        name: rows
        for name, rows in markets.make_edge_case_market().items()
        if "train" not in name
    }
    new_data_dir = markets.write(tmp_path / "in", market)
    replayed = stores.update_stock_context(
        spark, new_data_dir, tmp_path / "out", "monday"
    )
    assert_same_rows(replayed, initial)

    updated = stores.update_stock_context(
        spark, new_data_dir, tmp_path / "out", "tuesday"
    ).toPandas()
    n_added = updated.n_buckets.sum() - initial.to_pandas().n_buckets.sum()
    assert n_added == len(set(market["test_requests"]))


def test_stock_context_ignores_reuploaded_batch(spark, odd_dir, tmp_path):
    initial = stores.update_stock_context(spark, odd_dir, tmp_path / "out").toArrow()
    reordered = {
        name: rows[::-1] + rows[:1]
        for name, rows in markets.make_edge_case_market().items()
    }
    reupload_dir = markets.write(tmp_path / "in", reordered)
    assert_same_rows(
        stores.update_stock_context(spark, reupload_dir, tmp_path / "out"), initial
    )


def test_adding_stocks_and_tail_windows_preserves_feature_values(spark, tmp_path):
    market = markets.make_edge_case_market()
    data_dir = markets.write(
        tmp_path / "in", {n: market[n] for n in ("book_train", "trade_train")}
    )

    def build_features(
        name: str, stock_ids: list[int], tails: list[int]
    ) -> pd.DataFrame:
        output_dir = tmp_path / name
        df = stores.build_chosen_features(
            spark, data_dir, output_dir, "train", stock_ids, tails
        )
        feature_names = json.loads((output_dir / "feature_names.json").read_text())
        features = {row.row_id: row.features for row in df.collect()}
        return pd.DataFrame.from_dict(features, "index", float, feature_names)

    superset = build_features("many", [-4, 1, 2, 55], [450, 100])
    assert superset.shape[1] == 67 + 2 * 61
    assert superset.columns[43] == "book_last_150_time_id_count"
    assert len(list((tmp_path / "many" / "features").glob("stock_id=*"))) == 4
    for subset in (
        build_features("one", [2], [100]),
        build_features("none", [2, 55], []),
    ):
        assert len(subset)
        pd.testing.assert_frame_equal(
            subset, superset.loc[subset.index, subset.columns], check_exact=True
        )
    assert build_features("no stocks", [], [100]).empty
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        build_features("one", [2], [200])


@pytest.mark.parametrize("tails", [[0], [600], [-5], [100, 100], [1.5]])
def test_invalid_tail_windows_are_rejected(spark, odd_dir, tails):
    with pytest.raises(ValueError, match="distinct lengths"):
        stores.build_chosen_features(spark, odd_dir, tails=tails)


def test_late_snapshot_upsert_shuffles_book_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    market = {
        "book_train": [
            make_quote(1, 1, 0),
            make_quote(1, 1, 5),
            make_quote(1, 1, 5),
            make_quote(1, 2, 0),
        ],
        "book_test": [make_quote(1, 1, 5, 2.0), make_quote(1, 1, 9, 3.0)],
    }
    data = MarketData(session, markets.write(tmp_path, market))
    book_df = data.book("train")
    late_df = data.book("test")
    ticks_df = distinct_ticks(
        upsert_snapshots(restrict_to_buckets(book_df, late_df), late_df)
    ).drop("previous")
    # Expect one shuffle for the book, plus one each for the late snapshots' buckets, seconds and rows.
    assert executed_plan(ticks_df).count("Exchange") == 1 + 3
    assert sorted(ticks_df.collect()) == [make_quote(1, 1, 0), *market["book_test"]]
