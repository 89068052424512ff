"""Range-partitioned ranking for groups that may be too large to sort in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import shuffle_partitions


def with_range(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Bin `column` into ascending ranges of similar row counts, indexed by `output_column`."""
    n_ranges = max(2, shuffle_partitions(df.sparkSession))
    levels = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = df.select(column).approxQuantile(column, levels, 0.1 / n_ranges)
    splits = [
        -math.inf,
        *sorted(set(filter(math.isfinite, boundaries)) or [0.0]),
        math.inf,
    ]
    return Bucketizer(
        splits=splits, inputCol=column, outputCol=output_column
    ).transform(df)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each key's row count `n` and the exact values of `column` at the named `ranks`.

    Each rank is a SQL expression in `n`; ranks are 1-based and count duplicates. Row counts identify
    the ranges that contain a requested rank, and only those are sorted. Keys with no valid rank are
    omitted. `df` must have no nulls and is read more than once, so it should be materialized.
    """
    range_keys = [*keys, "range"]
    counts = (
        with_range(df, column, "range")
        .groupBy(*range_keys, column)
        .agg(F.expr("count(*) size"))
    )
    contains_rank = {
        name: f"({rank}) - before BETWEEN 1 AND size" for name, rank in ranks.items()
    }
    key_window = Window.partitionBy(*keys)
    target_ranges = (
        counts.groupBy(*range_keys)
        .agg(F.sum("size").alias("size"))
        .withColumn("n", F.sum("size").over(key_window))
        .withColumn(
            "before", F.sum("size").over(key_window.orderBy("range")) - F.col("size")
        )
        .filter(" OR ".join(contains_rank.values()))
        .drop("size")
    )
    offset_in_range = F.sum("size").over(
        Window.partitionBy(*range_keys).orderBy(column)
    ) - F.col("size")
    aggregations = [
        F.expr(f"max(if({condition}, {column}, NULL)) AS {name}")
        for name, condition in contains_rank.items()
    ]
    ranked = counts.join(target_ranges, range_keys).withColumn(
        "before", F.col("before") + offset_in_range
    )
    return ranked.groupBy(*keys, "n").agg(*aggregations)
