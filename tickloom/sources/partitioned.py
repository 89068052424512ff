"""Parquet tables partitioned by time id range, so a batch reads only the partitions it affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import fetch_small
from tickloom.schema import BUCKET_KEY
from tickloom.sources.storage import Location, local_table

MAX_AFFECTED_PARTITIONS = 1_000_000


@dataclass(frozen=True)
class Layout:
    """A layout of `time_range=N` partitions of `time_ids` ids, under `stock_id=N` if `per_stock`.

    Each time id has a bounded number of rows, so partitions do not grow with the table's history.
    Set `time_ids` to target a few hundred megabytes per partition. If unset, there is one range.
    """

    time_ids: int | None = None
    per_stock: bool = False

    @property
    def columns(self) -> list[str]:
        return ["stock_id", "time_range"] if self.per_stock else ["time_range"]

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add the `time_range` partition column if it is missing. It is monotonic in `time_id`."""
        time_range = F.expr(f"time_id DIV {self.time_ids}" if self.time_ids else "0L")
        return (
            df
            if "time_range" in df.columns
            else df.withColumn("time_range", time_range)
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the paths of the partitions affected by `df`, relative to the table root."""
        partitions_df = self.with_range(df).select(*self.columns).distinct()
        partitions = fetch_small(
            partitions_df, MAX_AFFECTED_PARTITIONS, "folders"
        ).to_pylist()
        return [
            "/".join(f"{name}={value}" for name, value in row.items())
            for row in partitions
        ]

    def folders_in(self, location: Location) -> list[str]:
        """List the relative paths of the existing partitions under `location`."""
        top_dirs = location.children()
        if not self.per_stock:
            return top_dirs
        return [
            f"{parent}/{name}"
            for parent in top_dirs
            for name in (location / parent).children()
        ]

    def writer(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrameWriter:
        """Return a writer that emits one file per small partition and splits large ones over tasks."""
        rebalanced_df = self.with_range(df).hint("rebalance", *self.columns)
        sorted_df = rebalanced_df.sortWithinPartitions(
            *dict.fromkeys([*self.columns, *sort_cols])
        )
        return sorted_df.write.partitionBy(*self.columns)


# Time ids are sparse, so a range spans far more ids than it actually contains.
BY_TIME = Layout(time_ids=1 << 17)
BY_STOCK = Layout(time_ids=1 << 20, per_stock=True)
SINGLE_PARTITION = Layout()


class PartitionedTable:
    """Reader for a partitioned table whose rows are uniquely identified by `keys`."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        layout: Layout,
    ):
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self.layout = layout

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan([self.location] if self.location.exists() else [])

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions affected by `df`, without listing any others."""
        partitions = self.layout.folders_of(df) if self.location.exists() else []
        return self._scan(self._places(partitions))

    def away_from(self, df: DataFrame) -> DataFrame:
        """Read only the partitions not affected by `df`."""
        unaffected = set(self.layout.folders_in(self.location)) - set(
            self.layout.folders_of(df)
        )
        return self._scan([self.location / name for name in sorted(unaffected)])

    def matching(
        self, df: DataFrame, join_keys: Sequence[str] = BUCKET_KEY
    ) -> DataFrame:
        """Return the stored rows that match a row of `df` on `join_keys`."""
        return self.near(df).join(
            df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )

    def _places(self, partitions: Sequence[str]) -> list[Location]:
        return [loc for name in partitions if (loc := self.location / name).exists()]

    def _scan(self, locations: Sequence[Location]) -> DataFrame:
        spark = self.location.spark
        if not locations:
            return local_table(spark, [], self.schema).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", self.location.uri)
        return reader.parquet(*(loc.uri for loc in locations)).selectExpr(
            *self.schema.names
        )


class AppendOnlyTable(PartitionedTable):
    """A partitioned table of immutable rows that also serves as its own deduplication state."""

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row of `df` for each key that is not yet in the table."""
        return df.dropDuplicates(self.keys).join(self.near(df), self.keys, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append `df`, whose keys must not already be in the table."""
        self.location.append(self.layout.writer(df.to(self.schema), self.keys).parquet)

    def add_new(self, df: DataFrame) -> None:
        """Append only rows with new keys. Duplicates are dropped however late they arrive, and
        retrying a partially written batch appends only the missing rows."""
        self.append(self.unseen(df))


def load_or_build_lookup_table(
    location: Location,
    schema: StructType,
    keys: Sequence[str],
    layout: Layout,
    build: Callable[[], DataFrame],
) -> PartitionedTable:
    """Return a write-once lookup table, building and saving it first if it does not exist."""
    location.publish(lambda path: layout.writer(build(), keys).parquet(path))
    return PartitionedTable(location, schema, keys, layout)
