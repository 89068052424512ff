"""Resolve the latest version of late and corrected ticks, and update the affected features."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tickloom.operators.features import volatility_change
from tickloom.operators.feeds import Feed
from tickloom.operators.ticks import distinct_ticks, valid_rows
from tickloom.schema import (
    BOOK_SCHEMA,
    BUCKET_KEY,
    BUCKET_SCHEMA,
    DOUBLE,
    DOUBLES,
    LATE_BOOK_SCHEMA,
    LONG,
    SEQUENCE_COLUMN,
    STRING,
    TICK_KEY,
    build_schema,
)
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.partitioned import (
    BY_TIME,
    SINGLE_PARTITION,
    AppendOnlyTable,
    Layout,
    PartitionedTable,
    load_or_build_lookup_table,
)
from tickloom.sources.storage import Location, materialized

_VERSION_COLUMNS = ["received_at", "delivery_id"]
_OCCUPANCY_SCHEMA = build_schema(stock_id=LONG, feed=STRING, occupied=LONG)


def union_in_arrival_order(book: DataFrame, late: DataFrame) -> DataFrame:
    """Union both feeds with a `sequence` within each second: on-time first, then late by arrival.

    Duplicates are combined before the book's only shuffle, whose partitioning the result keeps.
    """
    on_time = distinct_ticks(book).drop("previous")
    deliveries = late.dropDuplicates(["delivery_id"]).repartition(*BUCKET_KEY)
    combined = on_time.unionByName(deliveries, allowMissingColumns=True)
    return combined.select(
        *book.columns, F.struct(*_VERSION_COLUMNS).alias(SEQUENCE_COLUMN)
    )


def upsert_snapshots(book: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the book, replacing existing snapshots for the same seconds.

    The join is on the bucket key only, so a book partitioned by bucket is not shuffled again.
    """
    updated_seconds = updates.groupBy(*BUCKET_KEY).agg(
        F.collect_set("seconds_in_bucket").alias("taken")
    )
    is_unchanged = "array_contains(taken, seconds_in_bucket) IS NOT TRUE"
    unchanged = (
        book.join(updated_seconds, BUCKET_KEY, "left")
        .filter(is_unchanged)
        .drop("taken")
    )
    return unchanged.unionByName(updates.repartition(*BUCKET_KEY))


def latest_deliveries(late: DataFrame) -> DataFrame:
    """Return the latest version of each valid tick, by `received_at` and then `delivery_id`."""
    newest_first = Window.partitionBy(*TICK_KEY).orderBy(
        F.desc("received_at"), F.desc("delivery_id")
    )
    ranked = valid_rows(late).withColumn("age", F.row_number().over(newest_first))
    return ranked.filter("age = 1").drop("age")


def filter_newer_versions(late: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `latest_deliveries` that are absent from `existing` or newer than its version."""
    version = "struct(received_at, delivery_id)"
    return (
        latest_deliveries(late)
        .join(existing.selectExpr(*TICK_KEY, f"{version} AS held"), TICK_KEY, "left")
        .filter(f"held IS NULL OR {version} > held")
        .drop("held")
    )


def newer_deliveries(late: DataFrame, store: KeyedTable) -> DataFrame:
    """Return the `latest_deliveries` that are newer than their tick's version in a stored book."""
    return filter_newer_versions(
        late, store.near(late).filter("delivery_id IS NOT NULL")
    )


class CompactedVersions(PartitionedTable):
    """The delivery version of each corrected tick in a compacted input folder's book.

    The compacted book has no version columns, but stale deliveries must still be rejected.
    """

    def __init__(self, folder: Location):
        schema = StructType(
            [LATE_BOOK_SCHEMA[name] for name in TICK_KEY + _VERSION_COLUMNS]
        )
        super().__init__(folder / "book_versions.parquet", schema, TICK_KEY, BY_TIME)

    def pending(self, late: DataFrame) -> DataFrame:
        """Filter out deliveries that were already compacted into the book or superseded."""
        return (
            filter_newer_versions(late, self.near(late))
            if self.location.exists()
            else late
        )

    def carry_to(self, folder: Location, compacted: DataFrame | None = None) -> None:
        """Write these versions to another input folder, merging in newly `compacted` deliveries."""
        if compacted is None and not self.location.exists():
            return
        versions = self.read()
        if compacted is not None:
            versions = latest_deliveries(
                versions.unionByName(compacted.select(*self.schema.names))
            )
        CompactedVersions(folder).location.publish(
            self.layout.writer(versions, self.keys).parquet
        )


class BookStore:
    """A merge-on-read order book that accepts late snapshots without being rewritten.

    `initial` holds the original book. Late versions are deduplicated and appended to `late`, and
    reads overlay the latest version of each tick. An upsert therefore writes only its own rows.
    """

    def __init__(self, location: Location, book: DataFrame, layout: Layout):
        """Open the store, populating it from the raw `book` on first use."""
        ticks = valid_rows(book).dropDuplicates(TICK_KEY)
        self.initial = load_or_build_lookup_table(
            location / "initial", BOOK_SCHEMA, TICK_KEY, layout, lambda: ticks
        )
        time_layout = Layout(layout.time_ids)
        self._late = AppendOnlyTable(
            location / "late",
            LATE_BOOK_SCHEMA,
            TICK_KEY + _VERSION_COLUMNS,
            time_layout,
        )

    def upsert(self, late: DataFrame) -> None:
        """Upsert deliveries. This is idempotent and independent of arrival order."""
        self._late.add_new(latest_deliveries(late))

    def corrections(self, buckets: DataFrame) -> DataFrame:
        """Return the latest version of each late snapshot in the given buckets."""
        return latest_deliveries(self._late.matching(buckets))

    def read(self, max_broadcast_ticks: int = 1_000_000) -> DataFrame:
        """Return the current version of every tick. Version columns are null for on-time ticks.

        Up to `max_broadcast_ticks` late keys are broadcast; beyond that, affected partitions shuffle.
        """
        late = self._late.read()
        if late.count() <= max_broadcast_ticks:
            unchanged = self.initial.read().join(
                F.broadcast(late.select(*TICK_KEY)), TICK_KEY, "left_anti"
            )
        else:
            unmatched = self.initial.near(late).join(
                late.select(*TICK_KEY), TICK_KEY, "left_anti"
            )
            unchanged = unmatched.unionByName(self.initial.away_from(late))
        return unchanged.unionByName(latest_deliveries(late), allowMissingColumns=True)


class FeatureTable:
    """Stored bucket summaries and volatility changes; `feature_vector` derives their features.

    A bucket may depend on a half of its stock's previous bucket, however far back that is. A small
    index table therefore lists the time ranges in which each stock has ticks for each feed, and an
    upsert reads only the affected ranges and their nearest non-empty neighbours.
    """

    def __init__(
        self,
        place: Location,
        feeds: Sequence[Feed],
        layout: Layout,
        **extra_columns: DataType,
    ):
        blocks = [feed.block(start) for feed in feeds for start in feed.starts]
        scalars = [
            name for feed in feeds for name in feed.half_names + feed.change_names
        ]
        columns = dict.fromkeys(blocks, DOUBLES) | dict.fromkeys(scalars, DOUBLE)
        self.feeds, self.layout = feeds, layout
        self._rows = KeyedTable(
            place,
            build_schema(BUCKET_SCHEMA, **extra_columns, **columns),
            BUCKET_KEY,
            layout,
        )
        index_location = Location(place.spark, f"{place.uri}_ranges")
        self._ranges = KeyedTable(
            index_location, _OCCUPANCY_SCHEMA, _OCCUPANCY_SCHEMA.names, SINGLE_PARTITION
        )

    def read(self) -> DataFrame:
        return self._rows.read()

    def upsert(self, label: str, build_summaries: Callable[[], DataFrame]) -> None:
        """Upsert the result of `build_summaries()` and recompute the buckets that depend on it."""
        if self._rows.has_applied(label):
            return
        with materialized(build_summaries()) as updates:
            feeds = [
                f"if({feed.block()} IS NULL, NULL, '{feed.name}')"
                for feed in self.feeds
            ]
            feed_expr = f"explode(array_compact(array({', '.join(feeds)}))) AS feed"
            with_ranges = self.layout.with_range(updates)
            affected_ranges = with_ranges.selectExpr(
                "stock_id", feed_expr, "time_range AS occupied"
            ).distinct()
            self._ranges.upsert(label, lambda: affected_ranges)
            self._rows.upsert(label, lambda: self._restated(updates, affected_ranges))

    def _restated(self, updates: DataFrame, affected_ranges: DataFrame) -> DataFrame:
        """Return the updated buckets and any stored buckets whose volatility change they alter."""
        if not self._rows.location.exists():
            return volatility_change(updates, self.feeds)
        window = "OVER (PARTITION BY stock_id, feed ORDER BY occupied)"
        adjacent_ranges = f"array(lag(occupied) {window}, occupied, lead(occupied) {window}) AS beside"
        neighbours = (
            self._ranges.read()
            .selectExpr("*", adjacent_ranges)
            .join(affected_ranges, _OCCUPANCY_SCHEMA.names)
            .selectExpr("stock_id", "feed", "posexplode(beside) AS (side, time_range)")
            .dropna()
        )
        # The preceding range is lookback input only: its own predecessor may not have been read.
        dependent_ranges = neighbours.filter("side > 0").groupBy(
            "stock_id", "time_range"
        )
        feeds_to_recompute = dependent_ranges.agg(
            F.collect_set("feed").alias("renewed")
        )

        change_columns = {
            name: feed.name for feed in self.feeds for name in feed.change_names
        }
        stored = self._rows.near(neighbours).join(updates, BUCKET_KEY, "left_anti")
        existing = stored.withColumn("before", F.array(*change_columns)).drop(
            *change_columns
        )
        recomputed = volatility_change(
            existing.unionByName(updates, allowMissingColumns=True), self.feeds
        )
        change_exprs = {
            name: F.expr(
                f"if(array_contains(renewed, '{feed}'), {name}, before[{index}])"
            )
            for index, (name, feed) in enumerate(change_columns.items())
        }
        return (
            self.layout.with_range(recomputed)
            .join(feeds_to_recompute, ["stock_id", "time_range"], "left")
            .withColumns(change_exprs)
            .filter(~F.array(*change_columns).eqNullSafe(F.col("before")))
        )
