"""Joins between ticks, bucket lists and per-stock tables.

The data can be heavily skewed by stock, so shuffling by stock is avoided: a per-stock table is
broadcast once its size has been checked. A larger one uses a salted join that splits the skewed
stocks, and a Bloom filter prunes the partitions of unlisted stocks.
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schema import BUCKET_KEY
from tickloom.session import shuffle_partitions
from tickloom.sources.storage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_FILTER_VALUES = 10_000

_MAX_BLOOM_WORDS = 1 << 21
_BLOOM_BITS_PER_STOCK = 8
_SHARES_PER_PARTITION = 4


def fetch_at_most(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if there are more than `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def fetch_small(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table that must fit in memory, such as a fitted model; raise above `max_rows`."""
    table = fetch_at_most(rows, max_rows)
    if table is None:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return table


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return `rows`, materialized and hinted for broadcast if there are at most `max_rows`."""
    table = fetch_at_most(rows, max_rows)
    if table is None:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(table, rows.schema))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup` table of any size, salting skewed keys across tasks.

    A key with more than a quarter of an average partition's rows is split into parts of that size
    by hashing `salt_by`, and its `lookup` row is replicated for each salt. There can be only four
    such keys per partition, so their list is broadcast. The join keys of `rows` are read twice.
    """
    keys = list(keys)
    key_counts = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_size")))
    n_splits = _SHARES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    rows_per_salt = math.ceil(
        (key_counts.agg(F.sum("_size")).first()[0] or 1) / n_splits
    )
    salts_per_key = F.ceil(F.col("_size") / rows_per_salt).alias("_part")
    skewed_keys = F.broadcast(
        key_counts.filter(F.col("_size") > rows_per_salt).select(*keys, salts_per_key)
    )

    n_salts = F.coalesce("_part", F.lit(1))
    salted = rows.join(skewed_keys, keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = lookup.join(skewed_keys, keys, "left").withColumn("_part", all_salts)
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def lookup_stock(
    rows: DataFrame, per_stock: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Left join buckets or ticks to a lookup table with one row per stock.

    `max_rows` is the broadcast threshold for that table and does not affect the result.
    """
    table = fetch_at_most(per_stock, max_rows)
    if table is None:
        return salted_join(rows, per_stock, ["stock_id"], "time_id", "left")
    lookup = rows.sparkSession.createDataFrame(table, per_stock.schema)
    return rows.join(F.broadcast(lookup), "stock_id", "left")


def distinct_stocks(rows: DataFrame) -> DataFrame:
    return rows.select("stock_id").distinct()


def _build_in_predicate(listed: DataFrame, key: str, max_values: int) -> str | None:
    """Build an IN predicate on the distinct `key` values in `listed`; None above `max_values`."""
    distinct_values = fetch_at_most(listed.select(key).distinct(), max_values)
    if distinct_values is None:
        return None
    ids = ", ".join(f"{value}L" for value in sorted(distinct_values[key].to_pylist()))
    return f"{key} IN ({ids})" if ids else "false"


def stock_bloom_filter(stocks: DataFrame) -> Column:
    """Build a Bloom filter predicate on `stock_id` from a materialized table of distinct `stocks`.

    Each stock sets eight bits in one 64-bit word. With a word per stock, the false positive rate is
    about 1 in 20,000; beyond two million stocks the filter stops growing and the rate rises.
    Spark uses it for partition pruning where it can, and otherwise filters rows before any shuffle.
    """
    n_words = min(stocks.count() + 1, _MAX_BLOOM_WORDS)
    stock = F.col("stock_id").cast("long")
    word_index = F.pmod(F.hash(stock), F.lit(n_words))
    bit_hash = F.xxhash64(stock)
    bit_positions = (
        F.shiftright(bit_hash, 6 * n).bitwiseAND(63)
        for n in range(_BLOOM_BITS_PER_STOCK)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, bit) for bit in bit_positions),
    )

    zero_words = stocks.sparkSession.range(n_words).selectExpr(
        "id AS place", "0L AS bits"
    )
    word_masks = zero_words.union(stocks.select(word_index, mask))
    words = word_masks.groupBy("place").agg(F.bit_or("bits").alias("bits"))
    bitset = words.agg(F.expr("sort_array(collect_list(struct(place, bits))).bits"))
    return bitset.scalar()[word_index].bitwiseAND(mask) == mask


def restrict_to_stocks(
    listed: DataFrame, *tables: DataFrame, max_values: int = MAX_FILTER_VALUES
) -> list[DataFrame]:
    """Filter each table to the stocks in `listed`.

    The list is pushed down as a predicate to prune other stocks' partitions. Above `max_values`
    stocks a Bloom filter is used instead. Its false positives are removed by a second predicate,
    so ticks are shuffled only if the false positives also exceed `max_values`.
    """
    if predicate := _build_in_predicate(listed, "stock_id", max_values):
        return [table.filter(predicate) for table in tables]
    stocks = materialize(distinct_stocks(listed))

    def drop_false_positives(candidates: DataFrame) -> DataFrame:
        false_positives = distinct_stocks(candidates).join(
            stocks, "stock_id", "left_anti"
        )
        if is_false_positive := _build_in_predicate(
            false_positives, "stock_id", max_values
        ):
            return candidates.filter(f"NOT ({is_false_positive})")
        return salted_join(candidates, stocks, ["stock_id"], "time_id", "left_semi")

    return [
        drop_false_positives(table.filter(stock_bloom_filter(stocks)))
        for table in tables
    ]


def restrict_to_buckets(table: DataFrame, buckets: DataFrame) -> DataFrame:
    """Filter an input table of any partition layout to the given `buckets`.

    Short lists of stocks and time ids are pushed down to prune partitions and row groups.
    """
    for key in BUCKET_KEY:
        table = table.filter(
            _build_in_predicate(buckets, key, MAX_FILTER_VALUES) or "true"
        )
    return table.join(buckets.select(*BUCKET_KEY).distinct(), BUCKET_KEY, "left_semi")
