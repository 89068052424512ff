"""Job output folders and Parquet write helpers."""

import json
import logging
from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickloom.schema import TICK_KEY
from tickloom.sources.storage import Location, new_scratch_location

log = logging.getLogger(__name__)

Folder = str | PathLike | None


def output_folder(spark: SparkSession, output_dir: Folder, **provenance) -> Location:
    """Resolve `output_dir`, defaulting to a new location in the cluster's shared scratch folder.

    If keyword arguments are given, they are passed to `claim_folder`.
    """
    if output_dir is None:
        folder = new_scratch_location(spark, "output")
        log.info("writing to %s", folder.uri)
    else:
        folder = Location(spark, str(output_dir))
    return claim_folder(folder, **provenance) if provenance else folder


def claim_folder(folder: Location, **provenance) -> Location:
    """Record the inputs and settings of an output folder, raising if it already has different ones.

    Jobs resume by reusing existing output. This check stops them from returning stale results when
    they are pointed at the output of a different run.
    """
    metadata = json.dumps(provenance, sort_keys=True, default=repr)
    if (folder / "_made_from.json").publish_text(metadata).read_text() != metadata:
        raise FileExistsError(
            f"{folder.uri} holds results of other inputs or settings; choose a new output folder"
        )
    return folder


def save(df: DataFrame, location: Location) -> DataFrame:
    """Write `df` as Parquet unless `location` already exists, then read the table back."""
    return location.publish(df.write.parquet).read(df.schema)


def load_or_build(location: Location, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at `location`, building and saving it first if it does not exist."""
    return location.read() if location.exists() else save(build(), location)


def stock_partitioned_writer(df: DataFrame, salt: str | None = None) -> DataFrameWriter:
    """Return a writer partitioned by `stock_id`, with each file covering a range of time ids.

    Range partitioning spreads a large stock over many tasks and lets readers skip files by time.
    If there may be duplicate rows, `salt` names a column that distinguishes them; it is not written.
    """
    sort_cols = [name for name in (*TICK_KEY, salt) if name in df.columns]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return (sorted_df.drop(salt) if salt else sorted_df).write.partitionBy("stock_id")


def save_by_stock(
    df: DataFrame, location: Location, salt: str | None = None
) -> DataFrame:
    """Like `save`, but partition the output by `stock_id`."""
    schema = StructType([field for field in df.schema if field.name != salt])
    return (
        location.publish(stock_partitioned_writer(df, salt).parquet)
        .read(schema)
        .select(*schema.names)
    )
