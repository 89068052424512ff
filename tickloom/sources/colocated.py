"""Co-located tables, which store rows with the same bucket key in the same shard of every table.

These are Spark bucketed tables, hashed and sorted by the bucket key; their files are called
*shards* here. Scans already have the partitioning the feature jobs need, so aggregating ticks and
joining feeds needs no shuffle. The layout is saved in a sidecar file, so no metastore is required.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.schema import BUCKET_KEY, TICK_KEY
from tickloom.sources.storage import Location

MAX_SHARDS = 100_000

_LAYOUT_FILE = "_colocated.json"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog, but then retains it in the query plan.
    """
    table_name = f"colocated_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualified_path(location: Location) -> str:
    """Return the fully qualified path; the catalog resolves relative paths under the warehouse."""
    return (location.parent / location.name).uri


def save_colocated(df: DataFrame, location: Location, num_shards: int) -> None:
    """Deduplicate `df` and write it as `num_shards` sorted files, unless the table already exists.

    Duplicates hash to the same shard, so one shuffle serves both deduplication and bucketing.
    """
    sort_cols = [name for name in TICK_KEY if name in df.columns]

    def write(path: str) -> None:
        staging = Location(location.spark, path)
        deduplicated_df = df.repartition(num_shards, *BUCKET_KEY).distinct()
        writer = deduplicated_df.write.bucketBy(num_shards, *BUCKET_KEY).sortBy(
            *sort_cols
        )
        with _temporary_table(location.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=_qualified_path(staging))
        layout = {"shards": num_shards, "order": sort_cols, "columns": df.dtypes}
        (staging / _LAYOUT_FILE).publish_text(json.dumps(layout))

    location.publish(write)


def is_colocated(location: Location) -> bool:
    return location.is_folder() and (location / _LAYOUT_FILE).exists()


def read_colocated(location: Location) -> DataFrame:
    """Read a table written by `save_colocated` in any session, restoring its bucketing metadata."""
    layout = json.loads((location / _LAYOUT_FILE).read_text())
    columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in layout["columns"])
    path = _qualified_path(location).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(location.spark) as table_name:
        location.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet LOCATION '{path}'"
            f" CLUSTERED BY ({', '.join(BUCKET_KEY)}) SORTED BY ({', '.join(layout['order'])})"
            f" INTO {int(layout['shards'])} BUCKETS"
        )
        # Drop the table qualifier, since qualified columns lose their partitioning in a union.
        return location.spark.table(table_name).toDF(*dict(layout["columns"]))
