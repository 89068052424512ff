"""Shared helpers for loading a split's ticks and features and for combining splits."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.features import (
    FEATURE_TABLE_SCHEMA,
    attach_features,
    feature_table,
    select_statistics,
)
from tickloom.operators.joins import restrict_to_stocks
from tickloom.schema import SPLITS, STRING, build_schema
from tickloom.session import run_concurrently
from tickloom.sources.inputs import BUCKET_LISTS, MarketData
from tickloom.sources.outputs import Folder
from tickloom.sources.storage import Location

FEATURE_STORE_COMPLETE = "_features_complete"
FEATURE_STORE_SCHEMA = build_schema(FEATURE_TABLE_SCHEMA, split=STRING)


def read_listed_ticks(data: MarketData, split: str) -> list[DataFrame]:
    """Read the raw book and trade ticks for the stocks in the split's bucket list."""
    return restrict_to_stocks(
        data.table(BUCKET_LISTS[split]), data.book(split), data.trades(split)
    )


def read_feature_store(folder: Location) -> DataFrame:
    """Read the table written by `build_feature_store`; raise if it has no completion marker."""
    if not (folder / FEATURE_STORE_COMPLETE).exists():
        raise FileNotFoundError(f"{folder.uri} holds no finished feature store")
    return (folder / "features").read(FEATURE_STORE_SCHEMA)


def load_listed_features(
    data: MarketData, split: str, feature_store: Folder = None
) -> DataFrame:
    """Return each listed bucket with its 128 tick features, read from `feature_store` if given."""
    if feature_store is None:
        return feature_table(*read_listed_ticks(data, split), data.spine(split))
    store_df = read_feature_store(Location(data.spark, str(feature_store)))
    return attach_features(
        data.spine(split), store_df.filter(F.col("split") == split).drop("split")
    )


def compute_listed_statistics(
    data: MarketData, split: str, stat_names: Sequence[str]
) -> DataFrame:
    """Compute only the requested statistics for each listed bucket."""
    return select_statistics(
        *read_listed_ticks(data, split), data.spine(split), stat_names
    )


def union_with_source(source_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each one's mapping key in `source_column`."""
    tagged_dfs = [
        df.select(F.lit(source).alias(source_column), "*") for source, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def union_splits(
    spark: SparkSession, build_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Run `build_fn` for both splits concurrently and union the results with a `split` column."""
    return union_with_source(
        "split", dict(zip(SPLITS, run_concurrently(spark, build_fn, SPLITS)))
    )
