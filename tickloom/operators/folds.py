"""Assign 1-based cross-validation folds independently of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schema import BUCKET_KEY

N_FOLDS = 5
FOLDS = range(1, N_FOLDS + 1)

# Each model family uses its own shuffle seed to reduce the correlation between their errors.
FOLD_SEEDS = {"trees": 1024, "embedding": 5197, "autoencoder": 2021, "attentive": 8626}

_SLOT_BITS = 14


def hash_fold(
    keys: Sequence[str] = BUCKET_KEY, seed: int = 1024, k: int = N_FOLDS
) -> Column:
    """Derive a fold number from the MD5 digest of `{seed}:{key}-{key}`.

    Assignments are stable as the data grows, but fold sizes are only approximately equal.
    """
    digest = f"md5(concat('{seed}:', concat_ws('-', {', '.join(keys)})))"
    return F.expr(f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {k}) + 1")


def shuffled_folds(buckets: DataFrame, seed: int, k: int = N_FOLDS) -> DataFrame:
    """Add a `fold` column to distinct buckets so that fold sizes differ by at most one.

    Folds are assigned round-robin in seeded hash order. To avoid a global sort, the top bits of
    the hash define 16,384 slots. Rows are numbered within each slot, then offset by the
    cumulative size of the preceding slots.
    """
    hashed_df = buckets.selectExpr("*", f"xxhash64({seed}L, stock_id, time_id) AS draw")
    slotted_df = hashed_df.selectExpr(
        "*", f"shiftright(draw, {64 - _SLOT_BITS}) AS slot"
    )
    slot_sizes = slotted_df.groupBy("slot").agg(F.count("*").alias("size"))
    slot_offsets = slot_sizes.selectExpr(
        "slot", "sum(size) OVER (ORDER BY slot) - size AS start"
    )
    row_index = "start + row_number() OVER (PARTITION BY slot ORDER BY draw, stock_id, time_id) - 1"
    return slotted_df.join(F.broadcast(slot_offsets), "slot").selectExpr(
        *buckets.columns, f"int(({row_index}) % {k}) + 1 AS fold"
    )
