"""Forward-fill values across a stock's buckets without sorting its full history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ranks import with_range
from tickloom.schema import BUCKET_KEY


def _last_non_null_exprs(columns: Sequence[str], window_spec: str) -> dict:
    frame = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return {name: F.expr(f"last({name}, true) OVER ({frame})") for name in columns}


def carry_forward(
    buckets: DataFrame, columns: Sequence[str], needs_fill: Column
) -> DataFrame:
    """Return rows matching `needs_fill`, with `columns` set to the stock's prior non-null values.

    A stock's history is unbounded, so it is split into time ranges no larger than an average
    shuffle partition. The last non-null values of each range seed later ranges through one extra
    row, and a window function forward-fills within each range. Range boundaries affect only load
    balancing, never the result.

    For non-matching rows, `columns` are the only values shuffled. `buckets` is scanned more than
    once, so it should be materialized.
    """
    ranged_df = with_range(buckets, "time_id", "time_range").withColumn(
        "borrows", needs_fill
    )
    required_cols = [*BUCKET_KEY, "time_range", "borrows", *columns]
    masked_exprs = [
        f"if(borrows, {name}, NULL) {name}"
        for name in buckets.columns
        if name not in required_cols
    ]
    last_values_df = ranged_df.groupBy("stock_id", "time_range").agg(
        *[
            F.expr(f"max_by({c}, if({c} IS NULL, NULL, time_id)) AS {c}")
            for c in columns
        ]
    )
    seed_df = last_values_df.withColumns(
        _last_non_null_exprs(columns, "PARTITION BY stock_id ORDER BY time_range")
    )
    range_window = "PARTITION BY stock_id, time_range ORDER BY time_id NULLS FIRST"
    return (
        ranged_df.selectExpr(*required_cols, *masked_exprs)
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumns(_last_non_null_exprs(columns, range_window))
        .filter("borrows")
        .drop("time_range", "borrows")
    )
