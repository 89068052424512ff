"""Helpers for feature vectors stored as Spark arrays and converted to NumPy matrices in tasks."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def unpack(array_col: str, names: Sequence[str]) -> list[Column]:
    """Expand a feature array into named columns, casting `*_count` features back to bigint."""
    return [
        F.expr(
            f"{'bigint' if name.endswith('_count') else 'double'}({array_col}[{index}]) AS {name}"
        )
        for index, name in enumerate(names)
    ]


def concat_blocks(blocks: Mapping[str, Sequence[str]]) -> Column:
    """Concatenate array columns, given a mapping of each column to its feature names.

    A null array contributes one null per feature.
    """
    padded_exprs = [
        f"coalesce({array_col}, array_repeat(double(NULL), {len(names)}))"
        for array_col, names in blocks.items()
    ]
    return F.expr(f"concat({', '.join(padded_exprs)})")


def fill_missing(array_col: str, value: float = 0.0) -> Column:
    """Replace null array elements with `value`."""
    return F.expr(f"transform({array_col}, x -> coalesce(x, {float(value)!r}D))")


def select_elements(
    array_col: str, names: Sequence[str], selected_names: Sequence[str]
) -> Column:
    """Select features by name from an array laid out as `names`, preserving the array's order."""
    # Use slice() because it supports codegen; a filter() lambda is interpreted for every element.
    indices = np.unique([names.index(name) for name in selected_names])
    runs = np.split(indices, np.flatnonzero(np.diff(indices) > 1) + 1)
    slices = ", ".join(f"slice({array_col}, {run[0] + 1}, {len(run)})" for run in runs)
    return F.expr(f"concat({slices})")


def name_at(names: Iterable[str], index: str) -> Column:
    """Return the name at a zero-based index."""
    return F.expr(f"array({', '.join(repr(name) for name in names)})[{index}]")


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy vector. Nulls become NaN."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix. Nulls become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return to_vector(arrays.flatten()).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
