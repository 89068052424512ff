"""Validate raw input and write it in a layout optimised for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.measures import row_id
from tickloom.operators.buckets import aggregate
from tickloom.operators.joins import distinct_stocks, restrict_to_stocks
from tickloom.operators.quality import bucket_coverage, rejected_rows, rule_violations
from tickloom.operators.ticks import valid_rows
from tickloom.plans.splits import union_splits, union_with_source
from tickloom.schema import BOOK_PRICES, BOOK_SIZES, BUCKET_KEY, SPLITS
from tickloom.session import run_concurrently
from tickloom.sources.csv import write_csv
from tickloom.sources.inputs import BUCKET_LISTS, CSV_NAMES, TRAIN_TABLES, MarketData
from tickloom.sources.outputs import (
    Folder,
    claim_folder,
    output_folder,
    save,
    save_by_stock,
)
from tickloom.sources.task_sizes import small_tasks

TICK_TABLES = ("book_train", "book_test", "trade_train", "trade_test")


def _aggregate_by_stock(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return aggregate(
        df, ["stock_id"], {name: F.expr(sql) for name, sql in agg_exprs.items()}
    )


def _ingest(
    data: MarketData, output_dir: Folder, feed: str, **extra_aggs: str
) -> DataFrame:
    folder = output_folder(data.spark, output_dir)
    tables = {split: data.checked_table(f"{feed}_{split}") for split in SPLITS}

    def ingest_split(split: str) -> DataFrame:
        name, raw_df = f"{feed}_{split}", tables[split]
        quarantine = claim_folder(
            folder / "quarantine" / name, inputs=data.fingerprint(name)
        )
        rejected_df = save(rejected_rows(raw_df), quarantine / "rows")
        valid_df = save_by_stock(
            valid_rows(raw_df.distinct()), folder / f"{name}.parquet"
        )
        valid_aggs = {
            "kept_rows": "count(*)",
            "buckets": "count(DISTINCT time_id)",
            **extra_aggs,
        }
        duplicates_expr = "rows_read - rejected_rows - kept_rows AS repeated_rows"
        return (
            _aggregate_by_stock(raw_df, rows_read="count(*)")
            .join(
                _aggregate_by_stock(rejected_df, rejected_rows="count(*)"),
                "stock_id",
                "left",
            )
            .join(_aggregate_by_stock(valid_df, **valid_aggs), "stock_id", "left")
            .fillna(0)
            .selectExpr(
                "stock_id", "rows_read", duplicates_expr, "rejected_rows", *valid_aggs
            )
        )

    with small_tasks(*(data.locate(f"{feed}_{split}") for split in SPLITS)):
        return union_splits(data.spark, ingest_split)


def ingest_book_ticks(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Ingest both splits' order books, partitioned by stock, and return reconciled row counts.

    Duplicates are dropped, rows outside their bucket's time range go to `quarantine`, and
    non-finite prices become null. A missing or wrongly typed column fails the job before anything
    is written.
    """
    return _ingest(
        MarketData(spark, data_dir),
        output_dir,
        "book",
        null_price_rows=f"count_if({' OR '.join(f'{name} IS NULL' for name in BOOK_PRICES)})",
        total_size=f"sum({' + '.join(f'coalesce({name}, 0)' for name in BOOK_SIZES)})",
    )


def ingest_trade_ticks(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Ingest both splits' trades, partitioned by stock, using the `ingest_book_ticks` rules."""
    return _ingest(
        MarketData(spark, data_dir),
        output_dir,
        "trade",
        null_price_rows="count_if(price IS NULL)",
        total_size="sum(size)",
        total_orders="sum(order_count)",
    )


def load_bucket_lists(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Write the bucket lists to `train.csv` and `test.csv`, then read back and union them."""
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*CSV_NAMES))
    for name, file_name in CSV_NAMES.items():
        (folder / file_name).publish(partial(write_csv, data.table(name)))
    output_data = MarketData(spark, folder.uri, multiline_csv=True)
    split_dfs = {
        "train": output_data.spine("train").withColumn("row_id", row_id()),
        "test": output_data.spine("test").withColumn(
            "target", F.lit(None).cast("double")
        ),
    }
    return union_with_source("split", split_dfs).select(
        "split", *BUCKET_KEY, "row_id", "target"
    )


def extract_listed_stocks(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Copy labelled stocks' raw ticks, partitioned by stock, and return row and bucket counts."""
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))
    labels = data.table("train_targets")

    def extract_feed(feed: str) -> DataFrame:
        name = f"{feed}_train"
        (ticks,) = restrict_to_stocks(
            labels, data.table(name).select("*", "_metadata.row_index")
        )
        copied_df = save_by_stock(ticks, folder / f"{name}.parquet", salt="row_index")
        count_aggs = {
            f"{feed}_rows": "count(*)",
            f"{feed}_buckets": "count(DISTINCT time_id)",
        }
        return _aggregate_by_stock(copied_df, **count_aggs)

    book, trades = run_concurrently(spark, extract_feed, ("book", "trade"))
    report = (
        distinct_stocks(labels)
        .join(book, "stock_id", "left")
        .join(trades, "stock_id", "left")
    )
    return report.fillna(0).select(
        "stock_id", "book_rows", "trade_rows", "book_buckets", "trade_buckets"
    )


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per tick table and stock.

    Covers duplicates, out-of-range seconds, missing or non-positive values, and crossed quotes.
    """
    data = MarketData(spark, data_dir)
    return union_with_source(
        "source", {name: rule_violations(data.table(name)) for name in TICK_TABLES}
    )


def bucket_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buckets that the feature joins will drop or leave with nulls, per split and stock."""
    data = MarketData(spark, data_dir)

    def compute_coverage(split: str) -> DataFrame:
        listed_buckets = data.table(BUCKET_LISTS[split])
        return bucket_coverage(listed_buckets, data.book(split), data.trades(split))

    return (
        union_splits(spark, compute_coverage)
        .join(data.table("stock_dictionary"), "stock_id", "left")
        .withColumn("in_dictionary", F.isnotnull("stock_id_idx"))
        .selectExpr("split", "* EXCEPT (split, stock_id_idx)")
    )
