"""Structured Streaming jobs for tick data.

Deduplicated ticks are landed in tables partitioned by time id. Each micro-batch reads only the
affected partitions and uses the batch operators to recompute only the affected buckets, so its
cost does not grow with the history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.measures import in_bucket
from tickloom.functions.statistics import sample_skew
from tickloom.operators import buckets, late
from tickloom.operators.features import HAS_BOOK_TICKS, feature_vector
from tickloom.operators.feeds import FEEDS, TRADE, Feed
from tickloom.operators.ticks import BEST_QUOTES, valid_rows
from tickloom.schema import (
    BOOK_SCHEMA,
    BUCKET_KEY,
    BUCKET_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TICK_KEY,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.inputs import MarketData
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.outputs import Folder, output_folder
from tickloom.sources.partitioned import BY_STOCK, BY_TIME, AppendOnlyTable, Layout
from tickloom.sources.storage import Location, cached
from tickloom.sources.task_sizes import small_tasks
from tickloom.streaming.micro_batches import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
)


def stream_book_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "test",
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_STOCK,
) -> DataFrame:
    """Land book snapshots exactly once, partitioned by stock; send out-of-range rows to `quarantine`."""
    table_name = f"book_{split}"
    book_stream = read_stream(MarketData(spark, data_dir), table_name, pace)
    folder = output_folder(spark, output_dir, lands=table_name, layout=layout)
    landing_table = AppendOnlyTable(
        folder / f"{table_name}.parquet", BOOK_SCHEMA, TICK_KEY, layout
    )
    quarantine_table = AppendOnlyTable(
        folder / "quarantine", BOOK_SCHEMA, TICK_KEY, Layout(layout.time_ids)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        landing_table.add_new(valid_rows(batch_df))
        quarantine_table.add_new(batch_df.filter(~in_bucket()))

    with small_tasks(MarketData(spark, data_dir).locate(table_name)):
        run_stream(book_stream, folder, pace, process_batch)
    return landing_table.read()


def _land_and_read_affected_buckets(
    batch_df: DataFrame, location: Location, layout: Layout
) -> DataFrame:
    """Append new valid ticks at `location`, and return the batch plus its buckets' existing ticks."""
    tick_table = AppendOnlyTable(location, batch_df.schema, TICK_KEY, layout)
    existing_df = tick_table.matching(batch_df)
    tick_table.append(
        valid_rows(batch_df)
        .dropDuplicates(TICK_KEY)
        .join(existing_df, TICK_KEY, "left_anti")
    )
    return existing_df.unionByName(batch_df)


def _read_best_quotes_stream(
    spark: SparkSession, data_dir: str, split: str, pace: Pace
) -> DataFrame:
    return read_stream(MarketData(spark, data_dir), f"book_{split}", pace).select(
        *BEST_QUOTES
    )


def _volatility_table(folder: Location, layout: Layout) -> KeyedTable:
    schema = build_schema(BUCKET_SCHEMA, n_ticks=LONG, last_second=INT, rv=DOUBLE)
    return KeyedTable(folder / "bucket_volatility", schema, BUCKET_KEY, layout)


def _upsert_volatility(table: KeyedTable, quotes: DataFrame, label: str) -> None:
    quotes_location = table.location.parent / "quotes"
    table.upsert(
        label,
        lambda: buckets.book_volatility(
            _land_and_read_affected_buckets(quotes, quotes_location, table.layout)
        ),
    )


def stream_realized_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "train",
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Incrementally upsert each bucket's realized volatility into `bucket_volatility`."""
    quote_stream = _read_best_quotes_stream(spark, data_dir, split, pace)
    folder = output_folder(
        spark, output_dir, tracks="volatility", split=split, layout=layout
    )
    table = _volatility_table(folder, layout)
    with small_tasks(MarketData(spark, data_dir).locate(f"book_{split}")):
        run_stream(quote_stream, folder, pace, partial(_upsert_volatility, table))
    return table.read()


def stream_market_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "train",
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Upsert the mean, standard deviation and skew of volatility across stocks into `market_volatility`."""
    quote_stream = _read_best_quotes_stream(spark, data_dir, split, pace)
    folder = output_folder(
        spark, output_dir, tracks="market", split=split, layout=layout
    )
    bucket_table = _volatility_table(folder, layout)
    schema = build_schema(
        time_id=LONG, n_stocks=LONG, mean=DOUBLE, std=DOUBLE, skew=DOUBLE
    )
    market_table = KeyedTable(folder / "market_volatility", schema, ["time_id"], layout)
    aggregations = {
        "n_stocks": F.count("*"),
        "mean": F.avg("rv"),
        "std": F.stddev_samp("rv"),
        "skew": sample_skew("rv"),
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _upsert_volatility(bucket_table, batch_df, label)
        volatility_df = bucket_table.matching(batch_df, ["time_id"])
        market_table.upsert(
            label, lambda: buckets.aggregate(volatility_df, ["time_id"], aggregations)
        )

    with small_tasks(MarketData(spark, data_dir).locate(f"book_{split}")):
        run_stream(quote_stream, folder, pace, process_batch)
    return market_table.read()


def stream_trade_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "train",
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Incrementally upsert each bucket's 22 trade statistics into `trade_stats`."""
    trade_stream = read_stream(MarketData(spark, data_dir), f"trade_{split}", pace)
    folder = output_folder(
        spark, output_dir, tracks="trade_stats", split=split, layout=layout
    )
    count_column, *other_columns = TRADE.statistic_names()
    schema = build_schema(
        BUCKET_SCHEMA, **{count_column: LONG}, **dict.fromkeys(other_columns, DOUBLE)
    )
    table = KeyedTable(folder / "trade_stats", schema, BUCKET_KEY, layout)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        measures_df = TRADE.measure(
            _land_and_read_affected_buckets(batch_df, folder / "trades", layout)
        )
        table.upsert(label, lambda: buckets.bucket_stats(measures_df, TRADE))

    with small_tasks(MarketData(spark, data_dir).locate(f"trade_{split}")):
        run_stream(trade_stream, folder, pace, process_batch)
    return table.read()


def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "test",
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Incrementally upsert the 128 tick features into `features` from the book and trade streams.

    A bucket is recomputed when either feed has ticks for it, so neither has to wait for the other.
    """
    data = MarketData(spark, data_dir)
    book_stream, trade_stream = (
        read_stream(data, f"{feed.name}_{split}", pace).select(
            *BUCKET_KEY, F.struct("*").alias(feed.name)
        )
        for feed in FEEDS
    )
    folder = output_folder(
        spark, output_dir, tracks="features", split=split, layout=layout
    )
    table = late.FeatureTable(folder / "features", FEEDS, layout)

    def land_and_summarize_feed(batch_df: DataFrame, feed: Feed) -> DataFrame:
        valid_df = valid_rows(batch_df.select(f"{feed.name}.*"))
        tick_table = AppendOnlyTable(
            folder / f"{feed.name}_ticks", valid_df.schema, TICK_KEY, layout
        )
        tick_table.add_new(valid_df)
        return buckets.summary_parts(feed.measure(tick_table.matching(batch_df)), feed)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        feed_summaries = run_concurrently(
            spark, partial(land_and_summarize_feed, batch_df), FEEDS
        )
        table.upsert(label, lambda: buckets.merge_parts(*feed_summaries))

    with small_tasks(*(data.locate(f"{feed.name}_{split}") for feed in FEEDS)):
        run_stream(
            book_stream.unionByName(trade_stream, allowMissingColumns=True),
            folder,
            pace,
            process_batch,
        )
    return (
        table.read().filter(HAS_BOOK_TICKS).select(*BUCKET_KEY, feature_vector(FEEDS))
    )


def _summarize_revisions(
    original_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return each bucket's replaced and added tick counts, and its volatility before and after corrections."""
    revised_df = original_df.join(corrections_df, TICK_KEY, "left_anti").unionByName(
        corrections_df
    )
    return buckets.merge_parts(
        buckets.book_volatility(original_df).selectExpr(
            *BUCKET_KEY, "n_ticks n_before", "rv rv_before"
        ),
        buckets.book_volatility(revised_df).selectExpr(
            *BUCKET_KEY, "n_ticks n_after", "rv rv_after"
        ),
        buckets.aggregate(corrections_df, BUCKET_KEY, {"n_late": F.count("*")}),
    ).selectExpr(
        "*", "n_after - coalesce(n_before, 0) AS added", "n_late - added AS replaced"
    )


def stream_late_tick_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_STOCK,
) -> DataFrame:
    """Upsert late snapshots into the stored `book`, and record their effect in `revisions`.

    The version with the latest receipt time takes precedence, even if an older one is processed later.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(
        spark, output_dir, inputs=data.fingerprint("book_train"), layout=layout
    )
    with small_tasks(data.locate("book_train")):
        store = late.BookStore(folder / "book", data.book("train"), layout)
    schema = build_schema(
        BUCKET_SCHEMA, replaced=LONG, added=LONG, rv_before=DOUBLE, rv_after=DOUBLE
    )
    revisions_table = KeyedTable(
        folder / "revisions", schema, BUCKET_KEY, Layout(layout.time_ids)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        pending_df = late.CompactedVersions(data.folder).pending(batch_df)
        store.upsert(pending_df)
        original_df = store.initial.matching(pending_df).select(*BEST_QUOTES)
        corrections_df = store.corrections(pending_df).select(*BEST_QUOTES)
        with cached(original_df):
            revisions_table.upsert(
                label, lambda: _summarize_revisions(original_df, corrections_df)
            )

    with small_tasks(data.locate("book_train"), data.locate("book_late")):
        run_stream(
            read_stream(data, "book_late", pace).filter(in_bucket()),
            folder,
            pace,
            process_batch,
        )
    return revisions_table.read()
