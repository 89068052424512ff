"""Pairwise stock correlations across time ids, and correlation-based clustering."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import to_vector
from tickloom.operators.joins import fetch_small
from tickloom.sources.storage import materialize

# A correlation profile has one element per stock, and all centroids must fit in memory.
MAX_CLUSTERED_STOCKS = 50_000

_PAIR_KEY = ["stock_a", "stock_b"]
_PAIR_MOMENTS_SCHEMA = (
    "stock_a long, stock_b long, n long, mean_a double, mean_b double,"
    " m2_a double, m2_b double, m_ab double"
)
_KMEANS_STARTS = 20


def _centre_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations over `mask`. Constant columns centre to exactly zero."""
    origin = np.where(mask, values, -np.inf).max(axis=0)
    offsets = np.where(mask, values - origin, 0.0)
    mean_offset = offsets.sum(axis=0) / mask.sum(axis=0)
    return origin + mean_offset, np.where(mask, offsets - mean_offset, 0.0)


def _block_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pivot a partition into a time-by-stock matrix and yield its pairwise co-moments."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    stock_ids, col_indices = np.unique(
        to_vector(table["stock_id"]), return_inverse=True
    )
    time_ids, row_indices = np.unique(to_vector(table["time_id"]), return_inverse=True)
    panel = np.full((len(time_ids), len(stock_ids)), np.nan)
    panel[row_indices, col_indices] = to_vector(table["value"])

    for i, stock_id in enumerate(stock_ids):
        values_a, values_b = np.hsplit(panel[~np.isnan(panel[:, i]), i:], [1])
        has_overlap = ~np.isnan(values_b).all(axis=0)
        mask = ~np.isnan(values_b[:, has_overlap])
        mean_a, x = _centre_columns(values_a, mask)
        mean_b, y = _centre_columns(values_b[:, has_overlap], mask)
        moments = {
            "stock_a": np.full(has_overlap.sum(), stock_id),
            "stock_b": stock_ids[i + 1 :][has_overlap],
            "n": mask.sum(axis=0),
            "mean_a": mean_a,
            "mean_b": mean_b,
            "m2_a": (x * x).sum(axis=0),
            "m2_b": (y * y).sum(axis=0),
            "m_ab": (x * y).sum(axis=0),
        }
        yield pa.record_batch(moments)


def pair_correlations(
    buckets: DataFrame, value_col: str, block_rows: int = 200_000
) -> DataFrame:
    """Compute the Pearson correlation of `value_col` for each stock pair over shared time ids.

    A self-join would produce one row per stock pair and time id. Instead, the data is
    hash-partitioned by time id into blocks of about `block_rows` rows, and co-moments are computed
    per block and then merged. `buckets` must have unique bucket keys and finite values.
    """
    parallelism = buckets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(buckets.count() / block_rows))
    moments = (
        buckets.selectExpr("stock_id", "time_id", f"{value_col} AS value")
        .repartition(num_partitions, "time_id")
        .mapInArrow(_block_moments, _PAIR_MOMENTS_SCHEMA)
    )
    pair_window = "OVER (PARTITION BY stock_a, stock_b)"
    shift_exprs = [
        f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS shift_{side}"
        for side in "ab"
    ]
    variance_checks = [
        f"(max(m2_{side}) > 0 OR min(mean_{side}) < max(mean_{side}))" for side in "ab"
    ]
    norm_exprs = [
        f"sqrt(sum(m2_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    ]
    corr_expr = (
        f"try_divide(sum(m_ab + n * shift_a * shift_b), {' * '.join(norm_exprs)})"
    )
    return (
        moments.selectExpr("*", *shift_exprs)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("n").alias("n_times"),
            F.expr(
                f"if({' AND '.join(variance_checks)}, {corr_expr}, NULL) AS correlation"
            ),
        )
    )


def correlation_profiles(stocks: DataFrame, correlations: DataFrame) -> DataFrame:
    """Build each stock's correlation matrix row as `profile`: 1 on the diagonal, 0 if missing.

    Correlations are rounded to 12 decimals so floating-point noise doesn't affect profile equality.
    """
    stock_ids = fetch_small(stocks, MAX_CLUSTERED_STOCKS, "stocks to cluster")[
        "stock_id"
    ]
    zero_entries = ", ".join(
        f"{stock_id}L, 0D" for stock_id in sorted(stock_ids.to_pylist())
    )
    corr_expr = "round(correlation, 12)"
    symmetric_expr = f"stack(2, stock_a, stock_b, {corr_expr}, stock_b, stock_a, {corr_expr}) AS (stock_id, other, r)"
    entries_df = correlations.selectExpr(symmetric_expr).union(
        stocks.selectExpr("stock_id", "stock_id", "1D")
    )
    corr_map = "map_from_entries(collect_list(struct(other, r)))"
    default_map = f"CAST(map({zero_entries}) AS map<bigint, double>)"
    profile_expr = f"map_values(map_zip_with({default_map}, {corr_map}, (other, zero, r) -> coalesce(r, zero)))"
    return entries_df.groupBy("stock_id").agg(F.expr(profile_expr).alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Group stocks into `k` non-empty clusters by running k-means to convergence.

    Returns each stock's `cluster`, numbered by lowest stock id, and its Euclidean `distance` from
    the centroid. `k` is capped at the number of distinct profiles.
    """
    materialized_df = materialize(profiles)
    n_stocks, n_distinct = materialized_df.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    k = min(k, n_distinct)
    labelled_df = (
        _k_means(materialized_df, k, n_stocks)
        if k > 1
        else materialized_df.withColumn("label", F.lit(0))
    )

    entries_df = labelled_df.selectExpr(
        "stock_id", "label", "posexplode(profile) AS (place, r)"
    )
    centroids = entries_df.groupBy("label", "place").agg(F.avg("r").alias("centre"))
    cluster_ids = labelled_df.groupBy("label").agg(F.min("stock_id").alias("lowest"))
    cluster_ids = cluster_ids.selectExpr(
        "label", "row_number() OVER (ORDER BY lowest) - 1 AS cluster"
    )
    return (
        entries_df.join(centroids, ["label", "place"])
        .join(cluster_ids, "label")
        .groupBy("stock_id", "cluster")
        .agg(F.expr("sqrt(sum(pow(r - centre, 2))) AS distance"))
    )


def _k_means(profiles: DataFrame, k: int, n_stocks: int) -> DataFrame:
    """Add a k-means `label`. Repartition and sort first so seeded initialization is repeatable."""
    num_partitions = math.ceil(n_stocks * n_stocks / 4_000_000)
    features_df = (
        profiles.repartition(num_partitions, "stock_id")
        .sortWithinPartitions("stock_id")
        .withColumn("features", array_to_vector("profile"))
    )
    for seed in range(_KMEANS_STARTS):
        model = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=1000, predictionCol="label"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_KMEANS_STARTS} starts"
    )
