"""Read the tables of an input folder with explicit schemas."""

from collections.abc import Iterable
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schema
from tickloom.functions.measures import finite_or_null
from tickloom.functions.metrics import is_valid_target
from tickloom.sources.colocated import is_colocated, read_colocated
from tickloom.sources.csv import read_bucket_list
from tickloom.sources.storage import Location

TABLE_SCHEMAS = {
    "book_train": schema.BOOK_SCHEMA,
    "book_test": schema.BOOK_SCHEMA,
    "book_late": schema.LATE_BOOK_SCHEMA,
    "trade_train": schema.TRADE_SCHEMA,
    "trade_test": schema.TRADE_SCHEMA,
    "train_targets": schema.LABEL_SCHEMA,
    "test_requests": schema.REQUEST_SCHEMA,
    "stock_dictionary": schema.DICTIONARY_SCHEMA,
    "stock_clusters": schema.CLUSTER_SCHEMA,
    "saved_trees": schema.TREE_NODE_SCHEMA,
    "saved_networks": schema.NETWORK_UNIT_SCHEMA,
    "saved_normalizers": schema.NORMALIZER_SCHEMA,
}
BUCKET_LISTS = {"train": "train_targets", "test": "test_requests"}
TRAIN_TABLES = ("train_targets", "book_train", "trade_train")
TEST_TABLES = ("test_requests", "book_test", "trade_test")
CSV_NAMES = {"train_targets": "train.csv", "test_requests": "test.csv"}

# Externally fitted normalizers do not have this column.
_OPTIONAL_COLUMNS = {"decimals"}

# Stored types that can be losslessly upcast to each declared type.
_UPCASTABLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
}


class MarketData:
    """Reader for the tables in an input folder.

    Each table is `<name>.parquet`: a single file, a flat folder, `stock_id=N` partitions, or
    co-located shards. The two bucket lists may be `train.csv` and `test.csv` instead. Line breaks
    in their row ids require `multiline_csv`, which forces each file to be read by a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, multiline_csv: bool = False
    ):
        self.spark = spark
        self.multiline_csv = multiline_csv
        self._stored_types: dict[str, dict[str, str]] = {}
        self.folder = Location(spark, str(folder))

    def locate(self, name: str) -> Location:
        parquet_location = self.folder / f"{name}.parquet"
        if name in CSV_NAMES and not parquet_location.exists():
            return self.folder / CSV_NAMES[name]
        return parquet_location

    def table(self, name: str, stock_ids: Iterable[int] | None = None) -> DataFrame:
        """Read a raw table, raising if a required column is missing.

        Passing `stock_ids` filters to those stocks and prunes the other stocks' partitions.
        """
        location = self.locate(name)
        if location.uri.endswith(".csv"):
            df = read_bucket_list(
                self.spark, location.uri, TABLE_SCHEMAS[name], self.multiline_csv
            )
        else:
            self.require_columns(name)
            colocated = is_colocated(location)
            df = (
                read_colocated(location)
                if colocated
                else location.read(TABLE_SCHEMAS[name])
            )
            df = df.select(*TABLE_SCHEMAS[name].names)
        return (
            df
            if stock_ids is None
            else df.filter(F.col("stock_id").isin(list(stock_ids)))
        )

    def require_columns(self, name: str) -> dict[str, str]:
        """Validate that a Parquet table has all required columns and return its column types.

        Spark would silently read a missing column as nulls. A folder with no files yet is valid.
        """
        if name not in self._stored_types:
            try:
                dtypes = dict(self.locate(name).read().dtypes)
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                dtypes = {
                    field.name: field.dataType.simpleString()
                    for field in TABLE_SCHEMAS[name]
                }
            for column in TABLE_SCHEMAS[name].names:
                if column not in dtypes and column not in _OPTIONAL_COLUMNS:
                    raise ValueError(f"{name} lacks the column {column}")
            self._stored_types[name] = dtypes
        return self._stored_types[name]

    def checked_table(self, name: str) -> DataFrame:
        """Like `table`, but fail fast on incompatible column types instead of during the scan."""
        dtypes = self.require_columns(name)
        for field in TABLE_SCHEMAS[name]:
            expected = field.dataType.simpleString()
            if dtypes.get(field.name, expected) not in (
                expected,
                *_UPCASTABLE_TYPES.get(expected, ()),
            ):
                raise ValueError(
                    f"{name}.{field.name} is {dtypes[field.name]}, not {expected}"
                )
        return self.table(name)

    def book(self, split: str, stock_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the raw order book snapshots of the `train` or `test` split."""
        return self.table(f"book_{split}", stock_ids)

    def trades(self, split: str, stock_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the raw trades of the `train` or `test` split."""
        return self.table(f"trade_{split}", stock_ids)

    def spine(self, split: str) -> DataFrame:
        """Return the split's deduplicated bucket list, with `target` (train) or `row_id` (test)."""
        return deduplicate_buckets(self.table(BUCKET_LISTS[split]))

    def usable_labels(self) -> DataFrame:
        """Return deduplicated labels whose targets are valid for training or evaluation."""
        return (
            self.table("train_targets")
            .filter(is_valid_target())
            .dropDuplicates(schema.BUCKET_KEY)
        )

    def fingerprint(self, *names: str) -> dict[str, list[int]]:
        """Return a change-detection fingerprint for each of the named tables that exists."""
        locations = {name: self.locate(name) for name in names}
        return {
            name: loc.fingerprint() for name, loc in locations.items() if loc.exists()
        }


def with_file_sequence(df: DataFrame) -> DataFrame:
    """Add the Parquet file path and row index as `sequence`, so every row is a distinct tick."""
    row_position = F.struct("_metadata.file_path", "_metadata.row_index")
    return df.select("*", row_position.alias(schema.SEQUENCE_COLUMN))


def deduplicate_buckets(buckets_df: DataFrame) -> DataFrame:
    """Deduplicate a bucket list by bucket key and replace non-finite targets with null."""
    if "target" in buckets_df.columns:
        buckets_df = buckets_df.withColumn("target", finite_or_null("target"))
    return buckets_df.dropDuplicates(schema.BUCKET_KEY)
