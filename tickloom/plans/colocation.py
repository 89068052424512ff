"""Shuffle ticks once into co-located shards, so downstream jobs need not shuffle them again."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.late import CompactedVersions
from tickloom.plans import tick_features
from tickloom.plans.splits import union_with_source
from tickloom.session import shuffle_partitions, run_concurrently
from tickloom.sources.colocated import MAX_SHARDS, save_colocated
from tickloom.sources.inputs import BUCKET_LISTS, TABLE_SCHEMAS, MarketData
from tickloom.sources.outputs import Folder, output_folder, save
from tickloom.sources.task_sizes import TASK_BYTES


def _has_time_id(name: str) -> bool:
    return "time_id" in TABLE_SCHEMAS[name].names


def _colocated(
    data: MarketData, output_dir: Folder, table_names: Sequence[str], shard_bytes: int
) -> MarketData:
    input_fingerprints = data.fingerprint(*TABLE_SCHEMAS)
    folder = output_folder(
        data.spark, output_dir, inputs=input_fingerprints, shard_bytes=shard_bytes
    )
    required_shards = math.ceil(
        max(data.locate(name).size() for name in input_fingerprints) / shard_bytes
    )
    target_shards = min(
        max(required_shards, shuffle_partitions(data.spark)), MAX_SHARDS
    )
    # Co-location requires the same shard count for all tables, even if another session resumes.
    n_shards = int((folder / "_shards").publish_text(str(target_shards)).read_text())

    def write_table(name: str) -> None:
        df = data.table(name)
        location = folder / f"{name}.parquet"
        if _has_time_id(name):
            save_colocated(df, location, n_shards)
        else:
            save(df, location)

    run_concurrently(data.spark, write_table, table_names)
    CompactedVersions(data.folder).carry_to(folder)
    return MarketData(data.spark, folder.uri)


def colocate_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    shard_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Copy an input directory so a bucket's ticks, labels and requests share a shard number.

    Any job can use the output directory as input and build features without shuffling ticks.
    Rows are deduplicated. Each shard holds about `shard_bytes` of the largest table.
    Returns row and bucket counts per sharded table, read back from the output.
    """
    data = MarketData(spark, data_dir)
    table_names = [name for name in TABLE_SCHEMAS if data.locate(name).exists()]
    colocated_data = _colocated(data, output_dir, table_names, shard_bytes)

    def count_rows_and_buckets(name: str) -> DataFrame:
        bucket_counts = (
            colocated_data.table(name).groupBy("stock_id", "time_id").count()
        )
        return bucket_counts.agg(
            F.expr("coalesce(sum(count), 0) n_rows"), F.expr("count(*) n_buckets")
        )

    return union_with_source(
        "source",
        {
            name: count_rows_and_buckets(name)
            for name in table_names
            if _has_time_id(name)
        },
    )


def colocated_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    split: str = "train",
    shard_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Build `feature_table` from co-located tables in `output_dir`, writing them if missing."""
    table_names = [BUCKET_LISTS[split], f"book_{split}", f"trade_{split}"]
    colocated_data = _colocated(
        MarketData(spark, data_dir), output_dir, table_names, shard_bytes
    )
    return tick_features.feature_table(
        spark, colocated_data.folder.uri, tick_features.TickScope(split)
    )
