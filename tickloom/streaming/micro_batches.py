"""Read input tables as streams and pass each micro-batch to an idempotent sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.sources.csv import parse_bucket_list, read_options
from tickloom.sources.inputs import TABLE_SCHEMAS, MarketData
from tickloom.sources.storage import Location, cached


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings for a streaming query.

    files_per_batch: maximum number of files per table in a micro-batch.
    interval: processing-time trigger interval, such as "30 seconds"; the query runs until stopped.
        If unset, the job processes all available input and exits, and the next run resumes there.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(data: MarketData, name: str, config: Pace) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    location = data.locate(name)
    schema = TABLE_SCHEMAS[name]
    # The file source requires a folder or a glob, so match a single file with a glob pattern.
    path = (
        location.uri
        if location.is_folder()
        else (location.parent / f"{{{location.name}}}").uri
    )
    reader = data.spark.readStream.option("maxFilesPerTrigger", config.files_per_batch)
    reader = reader.option("maxFileAge", "36500d")
    if location.uri.endswith(".csv"):
        options = read_options(data.multiline_csv)
        header_schema = data.spark.read.options(**options).csv(location.uri).schema
        return parse_bucket_list(
            reader.schema(header_schema).options(**options).csv(path), schema
        )
    data.require_columns(name)
    return reader.schema(schema).parquet(path).select(*schema.names)


def run_stream(
    stream_df: DataFrame,
    folder: Location,
    config: Pace,
    sink: Callable[[DataFrame, str], None],
) -> None:
    """Run a streaming query that calls `sink(batch_df, batch_label)` for each micro-batch.

    Progress is checkpointed in `folder/checkpoint`. After a restart, the last batch may be replayed
    with the same rows and label, so `sink` must be idempotent.

    Time ids are not event times, so a watermark could never expire a bucket's state. The queries
    are therefore stateless, and the jobs persist any state they need in their own tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            sink(cached_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", (folder / "checkpoint").uri).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
