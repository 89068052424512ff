"""Partition tuning that keeps task size bounded as the tick tables grow.

A tick takes about 12 bytes in Parquet but over 150 in the hash table or sort used to deduplicate
it. At Spark's default 128 MB split size, a task would need gigabytes of memory or spill to disk.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickloom.session import shuffle_partitions
from tickloom.sources.storage import Location

TASK_BYTES = 1 << 23

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_UNITS = {unit: 1024**power for power, unit in enumerate(("", "k", "m", "g", "t", "p"))}

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def _split_bytes(spark: SparkSession) -> int:
    size = spark.conf.get(_SPLIT_BYTES).strip().lower().removesuffix("b")
    unit = size.lstrip("0123456789")
    return int(size.removesuffix(unit)) * _UNITS[unit]


@contextmanager
def small_tasks(*tables: Location) -> Iterator[None]:
    """Limit each task in the `with` block to about `TASK_BYTES` of input from `tables`.

    Caps the input split size and raises the initial shuffle partition count to match; adaptive
    query execution then coalesces small partitions. The session's original settings are restored
    when its last active context exits. These settings do not affect results.
    """
    spark = tables[0].spark
    max_table_bytes = max(
        (table.size() for table in tables if table.exists()), default=0
    )
    with _lock:
        settings = {
            name: spark.conf.get(name, None)
            for name in (_SPLIT_BYTES, _FIRST_PARTITIONS)
        }
        num_partitions = int(settings[_FIRST_PARTITIONS] or shuffle_partitions(spark))
        spark.conf.set(_SPLIT_BYTES, min(TASK_BYTES, _split_bytes(spark)))
        spark.conf.set(
            _FIRST_PARTITIONS,
            max(num_partitions, math.ceil(max_table_bytes / TASK_BYTES)),
        )
        _original_settings.setdefault(spark, settings)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)
