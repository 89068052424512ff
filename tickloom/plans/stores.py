"""Incrementally maintained tables. Every job can be safely interrupted and rerun."""

import hashlib
import json
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.measures import in_bucket, row_id
from tickloom.operators import moments
from tickloom.operators.buckets import bucket_summary
from tickloom.operators.features import feature_table, feature_vector
from tickloom.operators.feeds import BOOK, FEEDS, VOLATILITY_FEATURES, feature_names
from tickloom.operators.joins import (
    distinct_stocks,
    restrict_to_buckets,
    restrict_to_stocks,
)
from tickloom.operators.late import (
    BookStore,
    FeatureTable,
    CompactedVersions,
    newer_deliveries,
    upsert_snapshots,
)
from tickloom.plans.splits import (
    FEATURE_STORE_COMPLETE,
    compute_listed_statistics,
    read_feature_store,
)
from tickloom.schema import (
    BOOK_SCHEMA,
    BOOLEAN,
    BUCKET_KEY,
    DOUBLES,
    LATE_BOOK_SCHEMA,
    REQUEST_SCHEMA,
    SPLITS,
    TICK_KEY,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.inputs import BUCKET_LISTS, TEST_TABLES, TRAIN_TABLES, MarketData
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.outputs import Folder, stock_partitioned_writer, output_folder
from tickloom.sources.partitioned import BY_STOCK, BY_TIME, SINGLE_PARTITION, Layout
from tickloom.sources.storage import Location
from tickloom.sources.task_sizes import small_tasks

_CHOSEN_SCHEMA = build_schema(REQUEST_SCHEMA, features=DOUBLES)


def _delivery_fingerprint(data: MarketData) -> str:
    """Fingerprint the current `book_late`. Only used to skip work, as the merge is idempotent."""
    return hashlib.sha256(repr(data.fingerprint("book_late")).encode()).hexdigest()[:16]


def _bucket_set_fingerprint(listed: DataFrame) -> str:
    """Fingerprint a set of bucket keys, ignoring row order, duplicates and file layout."""
    keys_df = listed.select(*BUCKET_KEY).distinct()
    return "{}x{}".format(
        *keys_df.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64(*BUCKET_KEY)))).first()
    )


def merge_late_book_ticks(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    layout: Layout = BY_STOCK,
) -> DataFrame:
    """Upsert late and corrected snapshots into the training order book stored in `book`.

    A snapshot replaces a stored one only if it was received later, so the merge is idempotent and
    independent of delivery order. Only new snapshots are written.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(
        spark, output_dir, inputs=data.fingerprint("book_train"), layout=layout
    )
    with small_tasks(data.locate("book_train"), data.locate("book_late")):
        store = BookStore(folder / "book", data.book("train"), layout)
        store.upsert(CompactedVersions(data.folder).pending(data.table("book_late")))
    return store.read().drop("received_at")


def refresh_book_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Incrementally refresh the `book_features` table from late-arriving snapshots.

    The latest version of each late snapshot is stored in `late_ticks`, so `book_late` may be
    cumulative or incremental. Only the buckets it contains are recomputed.
    """
    data = MarketData(spark, data_dir)
    book_df = data.book("train")
    late_df = CompactedVersions(data.folder).pending(
        data.table("book_late").filter(in_bucket())
    )
    folder = output_folder(
        spark, output_dir, inputs=data.fingerprint("book_train"), layout=layout
    )
    book_features_table = FeatureTable(
        folder / "book_features", [BOOK], layout, has_late_ticks=BOOLEAN
    )
    late_ticks_table = KeyedTable(
        folder / "late_ticks", LATE_BOOK_SCHEMA, TICK_KEY, layout
    )

    def summarize_buckets(ticks_df: DataFrame, is_late: bool) -> DataFrame:
        return bucket_summary(ticks_df, BOOK).withColumn(
            "has_late_ticks", F.lit(is_late)
        )

    def recompute_affected_buckets() -> DataFrame:
        updates_df = late_ticks_table.matching(late_df).select(*BOOK_SCHEMA.names)
        return summarize_buckets(
            upsert_snapshots(restrict_to_buckets(book_df, late_df), updates_df),
            is_late=True,
        )

    batch_id = _delivery_fingerprint(data)
    with small_tasks(data.locate("book_train"), data.locate("book_late")):
        book_features_table.upsert(
            "initial", lambda: summarize_buckets(book_df, is_late=False)
        )
        late_ticks_table.upsert(
            batch_id, lambda: newer_deliveries(late_df, late_ticks_table)
        )
        book_features_table.upsert(batch_id, recompute_affected_buckets)
    return book_features_table.read().select(
        *BUCKET_KEY, "has_late_ticks", feature_vector([BOOK])
    )


def _backfill_missing_stocks(
    data: MarketData, folder: Location, wave_bytes: int, split: str
) -> None:
    """Backfill, in batches, the stocks in the split's bucket list that have no stored features."""
    split_location = folder / "features" / f"split={split}"
    completed_stock_ids = [
        int(name.partition("=")[2]) for name in split_location.children()
    ]
    stocks_df = distinct_stocks(data.table(BUCKET_LISTS[split]))
    pending_df = stocks_df.filter(~F.col("stock_id").isin(completed_stock_ids))
    n_batches = max(1, math.ceil(data.locate(f"book_{split}").size() / wave_bytes))
    for batch_index in range(n_batches):
        batch_stocks_df = pending_df.filter(
            f"pmod(xxhash64(stock_id), {n_batches}) = {batch_index}"
        )
        if split_location.exists() and batch_stocks_df.isEmpty():
            continue
        features_df = feature_table(
            *restrict_to_stocks(batch_stocks_df, data.book(split), data.trades(split))
        )
        split_location.append(stock_partitioned_writer(features_df).parquet)


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    wave_bytes: int = 2**35,
) -> DataFrame:
    """Write the 128 tick features, partitioned by split and stock, for training and scoring jobs.

    Stocks are processed in batches of about `wave_bytes` of order-book data. A stock's partition
    appears only once complete, and a rerun builds only the missing partitions. Pass the output
    folder to other jobs as `feature_store`.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(
        spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES, *TEST_TABLES)
    )
    run_concurrently(
        spark, partial(_backfill_missing_stocks, data, folder, wave_bytes), SPLITS
    )
    (folder / FEATURE_STORE_COMPLETE).publish_text("")
    features_df = read_feature_store(folder)
    return features_df.select(
        "split", *BUCKET_KEY, row_id().alias("row_id"), "features"
    )


def build_chosen_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "test",
    stock_ids: Sequence[int] | None = None,
    tails: Sequence[int] = (100, 200, 300),
    slice_seconds: int = 100,
) -> DataFrame:
    """Write tick features for the given split, stocks and trailing windows, without a bucket list.

    `stock_ids` defaults to the stocks in the stock dictionary. Every bucket with book ticks gets
    67 full-bucket features, plus 61 per window length in `tails`. The table is written to
    `features`, partitioned by stock, and `feature_names.json` lists the array's elements in order.
    If `slice_seconds` divides every window length, each tick is aggregated only once.
    """
    data = MarketData(spark, data_dir)
    feeds = [
        replace(feed, tails=tuple(tails), slice_seconds=slice_seconds) for feed in FEEDS
    ]
    table_names = [f"{feed.name}_{split}" for feed in feeds]
    stock_selection = (
        data.fingerprint("stock_dictionary")
        if stock_ids is None
        else sorted(set(stock_ids))
    )
    folder = output_folder(
        spark,
        output_dir,
        inputs=data.fingerprint(*table_names),
        stocks=stock_selection,
        tails=list(tails),
    )

    def write_features(path: str) -> None:
        tick_dfs = [data.table(name, stock_ids) for name in table_names]
        if stock_ids is None:
            tick_dfs = restrict_to_stocks(data.table("stock_dictionary"), *tick_dfs)
        features_df = feature_table(*tick_dfs, feeds=feeds).withColumn(
            "row_id", row_id()
        )
        stock_partitioned_writer(features_df.select(*_CHOSEN_SCHEMA.names)).parquet(
            path
        )

    (folder / "feature_names.json").publish_text(
        json.dumps(feature_names(feeds), indent=2)
    )
    return (
        (folder / "features")
        .publish(write_features)
        .read(_CHOSEN_SCHEMA)
        .select(*_CHOSEN_SCHEMA.names)
    )


def update_stock_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge the requested buckets into the running per-stock statistics in `stock_moments`.

    The store is initialised from the training split, whose ticks are never reread. Each batch is
    applied once, identified by `batch` or, by default, by a fingerprint of its bucket keys.
    """
    data = MarketData(spark, data_dir)
    location = output_folder(spark, output_dir) / "stock_moments"
    store = KeyedTable(
        location, moments.MOMENT_SCHEMA, moments.MOMENT_KEY, SINGLE_PARTITION
    )

    def compute_moments(split: str) -> DataFrame:
        return moments.stock_moments(
            compute_listed_statistics(data, split, VOLATILITY_FEATURES)
        )

    store.upsert("initial", lambda: compute_moments("train"))
    store.upsert(
        f"batch-{batch or _bucket_set_fingerprint(data.table('test_requests'))}",
        lambda: moments.merge_moments(store.read(), compute_moments("test")),
    )
    return moments.context_from_moments(store.read())
