"""Compact an input directory that has accumulated small files and late snapshots.

Streaming ingestion adds a small file per batch, and late snapshots are merged again on every read
of a stored book. Compaction removes both overheads in one rewrite. It writes a new input
directory, so existing readers are unaffected. Removing the old directory is left to its owner.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.late import CompactedVersions, latest_deliveries
from tickloom.operators.ticks import valid_rows
from tickloom.plans.splits import union_with_source
from tickloom.schema import LATE_BOOK_SCHEMA, TICK_KEY
from tickloom.session import run_concurrently
from tickloom.sources.inputs import TABLE_SCHEMAS, MarketData
from tickloom.sources.outputs import Folder, output_folder, save, save_by_stock
from tickloom.sources.storage import Location, materialized
from tickloom.sources.task_sizes import small_tasks

_TICK_TABLES = ("book_train", "book_test", "trade_train", "trade_test")


def _read_late_snapshots(data: MarketData, late_store: Location | None) -> DataFrame:
    """Read late snapshots from the input directory, if present, and from `late_store`, if given."""
    location = data.locate("book_late")
    late_snapshots = (
        data.table("book_late")
        if location.exists()
        else location.read_or_empty(LATE_BOOK_SCHEMA)
    )
    return (
        late_snapshots.union(
            late_store.read(LATE_BOOK_SCHEMA).select(*late_snapshots.columns)
        )
        if late_store
        else late_snapshots
    )


def _count_ticks_and_late_rows(data: MarketData, name: str) -> DataFrame:
    compacted_versions = (
        CompactedVersions(data.folder).read().filter(F.lit(name == "book_train"))
    )
    ticks = data.table(name).selectExpr("stock_id", "true AS is_tick")
    by_stock = ticks.union(compacted_versions.selectExpr("stock_id", "false")).groupBy(
        "stock_id"
    )
    return by_stock.agg(
        F.expr("count_if(is_tick) n_ticks"), F.expr("count_if(NOT is_tick) n_late")
    )


def compact_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    store_dir: Folder = None,
) -> DataFrame:
    """Copy an input directory, merging late snapshots and compacting ticks into sorted files.

    Late snapshots come from `book_late` and from `store_dir`, the output directory of an upsert
    job. Ticks are deduplicated and partitioned by stock; rows outside their bucket are dropped.
    Any job can use the output directory as input. Its `book_late` starts empty, and deliveries
    can safely be replayed because `book_versions` tracks the versions already applied.

    Returns `n_ticks` per table and stock, and how many of them arrived late (`n_late`), read
    back from the output.
    """
    data = MarketData(spark, data_dir)
    table_names = [name for name in TABLE_SCHEMAS if data.locate(name).exists()]
    late_store = (
        Location(spark, str(store_dir)) / "book" / "late" if store_dir else None
    )
    fingerprints = {
        "inputs": data.fingerprint(*table_names),
        "store": late_store and late_store.fingerprint(),
    }
    folder = output_folder(spark, output_dir, **fingerprints)
    versions = CompactedVersions(data.folder)

    def compact_table(name: str, late_snapshots: DataFrame) -> None:
        df = data.table(name)
        location = folder / f"{name}.parquet"
        if name in _TICK_TABLES:
            ticks = valid_rows(df).dropDuplicates(TICK_KEY)
            if name == "book_train":
                ticks = ticks.join(late_snapshots, TICK_KEY, "left_anti").unionByName(
                    late_snapshots.select(*df.columns)
                )
                versions.carry_to(folder, late_snapshots)
            save_by_stock(ticks, location)
        else:
            save(
                (
                    df.limit(0)
                    if name == "book_late" and "book_train" in table_names
                    else df
                ),
                location,
            )

    with (
        small_tasks(*map(data.locate, TABLE_SCHEMAS)),
        materialized(
            latest_deliveries(versions.pending(_read_late_snapshots(data, late_store)))
        ) as latest_snapshots,
    ):
        run_concurrently(
            spark, lambda name: compact_table(name, latest_snapshots), table_names
        )
    compacted = MarketData(spark, folder.uri)
    return union_with_source(
        "source",
        {
            n: _count_ticks_and_late_rows(compacted, n)
            for n in table_names
            if n in _TICK_TABLES
        },
    )
