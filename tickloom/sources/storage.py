"""Cluster file system access and atomic writes.

Pre-existing data is never overwritten or deleted. A process deletes only folders that it created
itself: staging folders, scratch folders and superseded versions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOCAL_SCRATCH_ENV_VAR = "TICKLOOM_LOCAL_SCRATCH"


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as fitted values."""
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system that Spark can access."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def fingerprint(self) -> list[int]:
        """Return the file count, size and modification time, used to detect input changes."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read this location as Parquet, discovering partition columns from the folder names."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.uri)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the location does not exist."""
        return (
            self.read(schema) if self.exists() else local_table(self.spark, [], schema)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> Location:
        """Atomically write a small text file, unless it already exists."""

        def write(path: str) -> None:
            stream = self._fs.create(Location(self.spark, path)._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        return self.publish(write)

    def publish(self, write: Callable[[str], object]) -> Location:
        """Atomically create this location with `write(path)`, unless it already exists.

        Data is written to a hidden staging path and then renamed, so readers never see partial
        output and a rerun skips completed steps.
        """
        if not self.exists():
            with self._staged(write) as staging:
                staging.move_to(self)
        return self

    def append(self, write: Callable[[str], object]) -> None:
        """Append the files produced by `write(path)` to this folder.

        Atomicity is per file and per new `column=value` partition.
        """
        with self._staged(write) as staging:
            self._fs.mkdirs(self._path)
            staging._move_into(self)

    @contextmanager
    def _staged(self, write: Callable[[str], object]) -> Iterator[Location]:
        staging = self.parent / f".staging-{uuid.uuid4().hex}"
        try:
            write(staging.uri)
            yield staging
        finally:
            staging._discard()

    def _discard(self) -> None:
        """Recursively delete this folder. Use only on folders created by this process."""
        self._fs.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. The target must not exist."""
        if self._fs.exists(target._path) or not self._fs.rename(
            self._path, target._path
        ):
            raise FileExistsError(f"{target.uri} was created by another writer")

    def _move_into(self, target: Location) -> None:
        existing_names = set(target.children())
        for name in self.children():
            if name in existing_names:
                (self / name)._move_into(target / name)
            else:
                (self / name).move_to(target / name)


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """A new place in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out. It then uses the folder that the environment
    variable `TICKLOOM_LOCAL_SCRATCH` names, or else its SQL warehouse.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return Location(spark, base_dir) / f"{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary shared folder, populated by `write(path)` and deleted on application exit."""

    def __init__(self, spark: SparkSession, write: Callable[[str], object]):
        self.location = new_scratch_location(spark, "scratch")
        write(self.location.uri)
        self.location._fs.deleteOnExit(self.location._path)

    def discard(self) -> None:
        """Delete the folder without waiting for application exit."""
        self.location._discard()


def _write_scratch_table(rows: DataFrame) -> ScratchFolder:
    # Computed features have high cardinality, so skip the overhead of dictionary encoding.
    return ScratchFolder(
        rows.sparkSession, rows.write.option("parquet.enable.dictionary", False).parquet
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table on shared storage and read it back.

    Downstream steps benefit from column pruning, and executor loss does not force recomputation.
    """
    return _write_scratch_table(rows).location.read(rows.schema)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the temporary table when the `with` block exits."""
    scratch = _write_scratch_table(rows)
    try:
        yield scratch.location.read(rows.schema)
    finally:
        scratch.discard()


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Eagerly persist `rows` on the executors and unpersist when the `with` block exits."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
