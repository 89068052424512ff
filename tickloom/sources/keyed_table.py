"""Upserts on plain Parquet."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tickloom.sources.partitioned import PartitionedTable
from tickloom.sources.storage import Location, cached

_MANIFEST_FILE = "_current.json"


class KeyedTable(PartitionedTable):
    """A table that supports upserts, stored as a series of `commit=<number>-<label>` folders.

    An upsert rewrites only the affected partitions in a single atomic commit. Each commit includes
    a manifest that points to the current version of every partition, so a read is a plain scan.
    The label serves as an idempotency key. Concurrent writers are not supported.

    To limit disk usage in long-running streams, a writer retains only the last two versions it has
    written of each partition. The first commit and data from earlier runs are never deleted.
    """

    @cached_property
    def _own(self) -> dict[str, list[Location]]:
        """The versions of each partition written by this instance, oldest first."""
        return defaultdict(list)

    @cached_property
    def _commits(self) -> dict[str, str]:
        """Commit folder names keyed by label, oldest first."""
        return {name.partition("-")[2]: name for name in self.location.children()}

    @cached_property
    def _current(self) -> dict[str, str]:
        """The current manifest, which maps each partition to the commit that holds its rows."""
        latest = next(reversed(self._commits.values()), None)
        return (
            json.loads((self.location / latest / _MANIFEST_FILE).read_text())
            if latest
            else {}
        )

    def _places(self, partitions: Sequence[str]) -> list[Location]:
        manifest = self._current
        return [
            self.location / manifest[name] / name
            for name in partitions
            if name in manifest
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._places(list(self._current)))

    def initial(self) -> PartitionedTable:
        """Return the table as of its first commit."""
        first_commit = self.location / next(iter(self._commits.values()))
        return PartitionedTable(first_commit, self.schema, self.keys, self.layout)

    def has_applied(self, label: str) -> bool:
        return label in self._commits

    def upsert(self, label: str, build_updates: Callable[[], DataFrame]) -> None:
        """Upsert `build_updates()`, which must have unique keys, unless `label` is committed."""
        if self.has_applied(label):
            return
        updates_df = build_updates().to(self.schema)
        if not self._current:
            self._commit(label, updates_df)
            return
        with cached(updates_df):
            unchanged_df = self.near(updates_df).join(
                updates_df, self.keys, "left_anti"
            )
            self._commit(label, unchanged_df.unionByName(updates_df))

    def _commit(self, label: str, df: DataFrame) -> None:
        commit_name = f"commit={len(self._commits):09d}-{label}"
        manifest = dict(self._current)
        written_partitions = []

        def write(path: str) -> None:
            staging = Location(self.location.spark, path)
            self.layout.writer(df, self.keys).parquet(path)
            written_partitions.extend(self.layout.folders_in(staging))
            manifest.update(dict.fromkeys(written_partitions, commit_name))
            (staging / _MANIFEST_FILE).publish_text(json.dumps(manifest))

        (self.location / commit_name).publish(write)
        for partition in written_partitions if self._commits else ():
            self._own[partition].append(self.location / commit_name / partition)
            if len(self._own[partition]) > 2:
                self._own[partition].pop(0)._discard()
        self._commits[label], self._current = commit_name, manifest
