"""Evenly spaced quantiles (knots) of each element of a `features` array with no missing values.

All fits return one row per `feature_no` with its ascending `knots`. There are as many knots as
rows, up to a maximum; the first is the feature's minimum and the last its maximum.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.matrices import to_matrix, to_vector
from tickloom.operators.folds import FOLDS

MAX_KNOTS = 2000

_CHUNK_ROWS = 65_536
_MAX_CELLS = 8192
_SAMPLE_ROWS_PER_CELL = 200
_CELL_ROWS = 4_000_000
_PIECE_SCHEMA = "fold int, feature_no int, cell int, below long, values array<double>, counts array<int>"
_KNOT_BOUNDS_SCHEMA = pa.schema(
    dict.fromkeys(["fold", "feature_no", "cell"], pa.int32())
    | dict.fromkeys(["lower", "upper"], pa.list_(pa.float64()))
)


def round_half_up(values: np.ndarray, decimals: int | None) -> np.ndarray:
    """Round halves away from zero, as SQL does. Values are unchanged if `decimals` is None."""
    if decimals is None:
        return values
    scale = 10.0**decimals
    fraction, integer_part = np.modf(values * scale)
    return (integer_part + np.trunc(2 * fraction)) / scale


def approximate_knots(
    rows: DataFrame, max_knots: int = MAX_KNOTS, error: float = 0.001
) -> DataFrame:
    """Estimate knots from mergeable sketches, with a relative rank error of at most `error`."""
    n_intervals = min(max_knots, rows.count()) - 1
    levels = f"array({', '.join(f'{k / max(n_intervals, 1)!r}D' for k in range(max(n_intervals, 0) + 1))})"
    sketches = (
        rows.selectExpr("posexplode(features) AS (feature_no, x)")
        .groupBy("feature_no")
        .agg(
            F.expr(f"approx_percentile(x, {levels}, {math.ceil(2 / error)}) AS knots"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
        )
    )
    with_exact_endpoints = (
        f"CASE k WHEN 0 THEN lowest WHEN {n_intervals} THEN highest ELSE knot END"
    )
    return sketches.selectExpr(
        "feature_no", f"transform(knots, (knot, k) -> {with_exact_endpoints}) AS knots"
    )


def exact_knots(
    rows: DataFrame,
    max_knots: int = MAX_KNOTS,
    decimals: int | None = None,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """Compute exact, linearly interpolated knots of the values rounded to `decimals`.

    To avoid sorting a feature in one task, it is range-partitioned into cells of about `cell_rows`
    values. The sampled boundaries only affect load balancing. Each chunk of rows emits value counts
    per cell, which keeps skewed values compact, along with the number of its values below the cell.
    Each cell can therefore determine its global ranks after a single shuffle.
    `rows` is read more than once, so it should be materialized.
    """
    single_fold = rows.select(F.lit(0).alias("fold"), "features")
    return _compute_knots(
        single_fold, {-1: rows.count()}, max_knots, decimals, cell_rows
    ).drop("fold")


def out_of_fold_knots(
    rows: DataFrame,
    max_knots: int = MAX_KNOTS,
    decimals: int | None = None,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """For each `fold`, compute the `exact_knots` of all other folds' rows, if there are any.

    The fits share one shuffle and one sort. Counts are tracked per fold, and each cell excludes
    one fold at a time.
    """
    out_of_fold_counts = rows.agg(
        *(F.count_if(F.col("fold") != fold) for fold in FOLDS)
    ).first()
    return _compute_knots(
        rows, dict(zip(FOLDS, out_of_fold_counts)), max_knots, decimals, cell_rows
    )


def _compute_knots(
    rows: DataFrame,
    train_sizes: Mapping[int, int],
    max_knots: int,
    decimals: int | None,
    cell_rows: int,
) -> DataFrame:
    """Compute knots per held-out fold. `train_sizes` maps each to the number of remaining rows."""
    max_size = max(train_sizes.values())
    boundaries = _cell_boundaries(
        rows, max_size, min(math.ceil(max_size / cell_rows), _MAX_CELLS)
    )

    def split_into_cells(batches):
        for fold, chunk in _iter_fold_chunks(batches):
            for feature_no, values in enumerate(chunk.T):
                feature_boundaries = boundaries[feature_no] if len(boundaries) else []
                yield _cell_pieces(
                    fold,
                    feature_no,
                    round_half_up(values, decimals),
                    feature_boundaries,
                )

    def select_knot_bounds(histograms: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_cell_knots(histograms, train_sizes, max_knots)), _KNOT_BOUNDS_SCHEMA
        )

    max_rank = f"(map({', '.join(f'{fold}, {n_rows}L' for fold, n_rows in train_sizes.items())})[fold] - 1)"
    n_intervals = f"greatest(least({max_knots - 1}, {max_rank}), 1)"
    interpolated = f"x.lower + (x.upper - x.lower) * ((k * {max_rank} % {n_intervals}) / {n_intervals})"
    keys = ["fold", "feature_no"]
    return (
        rows.select("fold", "features")
        .mapInArrow(split_into_cells, _PIECE_SCHEMA)
        .groupBy("feature_no", "cell")
        .applyInArrow(select_knot_bounds, from_arrow_schema(_KNOT_BOUNDS_SCHEMA))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(cell, lower, upper))) AS cells"))
        .selectExpr(
            *keys, "flatten(cells.lower) AS lower", "flatten(cells.upper) AS upper"
        )
        .selectExpr(
            *keys,
            f"transform(arrays_zip(lower, upper), (x, k) -> {interpolated}) AS knots",
        )
    )


def _cell_knots(
    histograms: pa.Table, train_sizes: Mapping[int, int], max_knots: int
) -> Iterator[dict]:
    """For each fit, yield the knots' lower and upper interpolation bounds that fall in this cell."""
    value_lists = histograms["values"].combine_chunks()
    folds = to_vector(histograms["fold"])
    values = to_vector(value_lists.flatten())
    order = np.argsort(values, kind="stable")
    counts = to_vector(histograms["counts"].combine_chunks().flatten())[order]
    value_folds = folds.repeat(to_vector(value_lists.value_lengths()))[order]
    (cell_key,) = histograms.select(["feature_no", "cell"]).slice(0, 1).to_pylist()
    for fold, n_rows in train_sizes.items():
        n_knots = min(max_knots, n_rows)
        lower_ranks = np.arange(n_knots) * (n_rows - 1) // max(n_knots - 1, 1)
        rank_offset = to_vector(histograms["below"])[folds != fold].sum()
        start_ranks = np.cumsum(np.r_[rank_offset, counts * (value_folds != fold)])
        bounds = {}
        for side, ranks in (
            ("lower", lower_ranks),
            ("upper", np.minimum(lower_ranks + 1, n_rows - 1)),
        ):
            cell_ranks = ranks[(ranks >= start_ranks[0]) & (ranks < start_ranks[-1])]
            bounds[side] = values[
                order[start_ranks.searchsorted(cell_ranks, side="right") - 1]
            ]
        if n_rows:
            yield {"fold": fold} | cell_key | bounds


def _cell_boundaries(rows: DataFrame, n_rows: int, n_cells: int) -> np.ndarray:
    """Estimate each feature's cell boundaries from a sample; empty if one cell is enough."""
    if n_cells <= 1:
        return np.empty((0, 0))
    sample = rows.sample(min(1.0, n_cells * _SAMPLE_ROWS_PER_CELL / n_rows), seed=0)
    knots = approximate_knots(sample, n_cells + 1, error=0.5 / n_cells).toArrow()
    return to_matrix(knots.sort_by("feature_no")["knots"])[:, 1:-1]


def _iter_fold_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Buffer record batches and yield their rows in chunks, grouped by fold."""
    buffers, n_buffered = defaultdict(list), 0
    for batch in batches:
        folds = to_vector(batch["fold"])
        matrix = to_matrix(batch["features"])
        for fold in np.unique(folds):
            buffers[fold].append(matrix[folds == fold])
        if (n_buffered := n_buffered + len(batch)) >= _CHUNK_ROWS:
            yield from (
                (fold, np.concatenate(buffers.pop(fold))) for fold in list(buffers)
            )
            n_buffered = 0
    yield from ((fold, np.concatenate(parts)) for fold, parts in buffers.items())


def _cell_pieces(
    fold: int, feature_no: int, values: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    distinct, counts = np.unique(values, return_counts=True)
    offsets = np.r_[
        0, np.searchsorted(distinct, boundaries, side="right"), len(distinct)
    ].astype(np.int32)
    cells = np.arange(len(offsets) - 1, dtype=np.int32)
    return pa.record_batch(
        {
            "fold": np.full_like(cells, fold),
            "feature_no": np.full_like(cells, feature_no),
            "cell": cells,
            "below": np.r_[0, np.cumsum(counts)][offsets[:-1]],
            "values": pa.ListArray.from_arrays(offsets, distinct),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )
