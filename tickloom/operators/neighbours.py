"""Exact k-nearest-neighbour search over historical market profiles.

A profile is a time id with one value per stock. Two are compared only on their shared stocks, so
the distance is not a metric and no index can prune pairs. The search is blockwise instead: each
task compares two bounded blocks using matrix products and emits only the top k for each query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.quantiles import round_half_up

# Round distances so that floating-point error does not break ties between equidistant profiles.
DISTANCE_DECIMALS = 12

_QUERY_BATCH_SIZE = 256
_DOT_PRODUCT_TOLERANCE = 1e-12
_NEIGHBOUR_SCHEMA = pa.schema(
    {"time_id": pa.int64(), "past_id": pa.int64(), "distance": pa.float64()}
)


def build_time_profiles(buckets: DataFrame, column: str) -> DataFrame:
    """Collect each stock's `column` into one `profile` per time id. Each time id has few stocks."""
    entry = F.struct("stock_id", F.col(column).alias("value"))
    return buckets.groupBy("time_id").agg(
        F.sort_array(F.collect_list(entry)).alias("profile")
    )


def _align_blocks(*blocks: pa.Table) -> Iterator[np.ndarray]:
    """Yield both blocks as matrices over their shared stocks, with NaN for missing values."""
    profiles = [block["profile"].combine_chunks() for block in blocks]
    entries = [
        [column.to_numpy() for column in array.flatten().flatten()]
        for array in profiles
    ]
    shared_stocks = np.intersect1d(*(stocks for stocks, _ in entries))
    for profile, (stocks, values) in zip(profiles, entries):
        matrix = np.full((len(profile), len(shared_stocks)), np.nan)
        is_shared = np.isin(stocks, shared_stocks)
        row_indices = pc.list_parent_indices(profile).to_numpy()
        matrix[
            row_indices[is_shared], shared_stocks.searchsorted(stocks[is_shared])
        ] = values[is_shared]
        yield matrix


def _candidate_mask(queries: np.ndarray, history: np.ndarray, k: int) -> np.ndarray:
    """Flag pairs that need an exact distance. Due to cancellation, dot products only bound it."""
    (query_values, query_mask), (history_values, history_mask) = (
        (np.nan_to_num(matrix), 1.0 - np.isnan(matrix))
        for matrix in (queries, history.T)
    )
    n_shared = query_mask @ history_mask
    sum_squares = query_values**2 @ history_mask + query_mask @ history_values**2
    estimate = sum_squares - 2 * query_values @ history_values
    divisor = np.maximum(n_shared, 1)
    lower = np.sqrt(
        np.maximum(estimate - _DOT_PRODUCT_TOLERANCE * sum_squares, 0) / divisor
    )
    upper = np.where(
        n_shared,
        np.sqrt((estimate + _DOT_PRODUCT_TOLERANCE * sum_squares) / divisor),
        np.inf,
    )
    kth_index = min(k, len(history)) - 1
    threshold = (
        np.partition(upper, kth_index, axis=1)[:, [kth_index]]
        + 2 * 10.0**-DISTANCE_DECIMALS
    )
    return (n_shared > 0) & (lower <= threshold)


def _nearest_in_block(queries: pa.Table, history: pa.Table, k: int) -> Iterator[dict]:
    if not (len(queries) and len(history)):
        return
    (query_matrix, history_matrix), past_ids = (
        _align_blocks(queries, history),
        history["time_id"].to_numpy(),
    )
    for offset in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch = query_matrix[offset:][:_QUERY_BATCH_SIZE]
        query_ids = queries["time_id"].to_numpy()[offset:]
        for time_id, query, is_candidate in zip(
            query_ids, batch, _candidate_mask(batch, history_matrix, k)
        ):
            distances = np.sqrt(
                np.nanmean((history_matrix[is_candidate] - query) ** 2, axis=1)
            )
            candidates = zip(
                round_half_up(distances, DISTANCE_DECIMALS), past_ids[is_candidate]
            )
            for distance, past_id in sorted(candidates)[:k]:
                yield {"time_id": time_id, "past_id": past_id, "distance": distance}


def find_nearest_profiles(
    queries: DataFrame, history: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Find each query's `k` nearest `neighbours` in `history`. Both inputs should be materialized.

    The distance is the root mean square difference over shared stocks, and ties go to the lower
    id. A query that shares no stock with `history` is omitted. `block_size` does not affect results.
    """
    n_blocks = [max(1, math.ceil(df.count() / block_size)) for df in (queries, history)]
    block_ids = [f"pmod(xxhash64(time_id), {n})" for n in n_blocks]
    all_blocks = [f"explode(sequence(0L, {n - 1}))" for n in n_blocks]
    query_groups, history_groups = (
        df.selectExpr("*", f"{query_key} AS across", f"{history_key} AS down").groupBy(
            "across", "down"
        )
        for df, query_key, history_key in (
            (queries, block_ids[0], all_blocks[1]),
            (history, all_blocks[0], block_ids[1]),
        )
    )

    def search_block(query_block: pa.Table, history_block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_nearest_in_block(query_block, history_block, k)), _NEIGHBOUR_SCHEMA
        )

    rank_expr = (
        "row_number() OVER (PARTITION BY time_id ORDER BY distance, past_id) AS place"
    )
    return (
        query_groups.cogroup(history_groups)
        .applyInArrow(search_block, "time_id long, past_id long, distance double")
        .selectExpr("*", rank_expr)
        .filter(f"place <= {k}")
        .groupBy("time_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, past_id))).past_id AS neighbours"
            )
        )
    )
