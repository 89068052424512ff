"""Linear regression that minimises squared relative error.

Each task reduces its rows to small triangular QR factors, which are merged by tree reduction
(TSQR; Demmel et al., 2012). Unlike the normal equations, this stays numerically stable when a row
with a tiny target outweighs all other rows combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, to_matrix, to_vector

_FACTOR_SCHEMA = "n_rows long, relative array<double>, plain array<double>"
_MERGE_TASKS = 256


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the square R of a QR decomposition, sorting rows largest first for stability."""
    sorted_rows = matrix[np.argsort(-np.abs(matrix).max(axis=1))]
    return np.linalg.qr(
        np.vstack([sorted_rows, np.zeros((matrix.shape[1],) * 2)]), mode="r"
    )


@dataclass(frozen=True)
class LeastSquaresFactors:
    """R factors of `[inputs | target]`, weighted by 1 / target (`relative`) and unweighted (`plain`)."""

    n_rows: int
    relative: np.ndarray
    plain: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, input_cols: Sequence[str]) -> LeastSquaresFactors:
        n_cols = len(input_cols) + 1

        def merge_factors(partials: pa.Table) -> LeastSquaresFactors:
            stacks = (
                to_vector(column.combine_chunks().flatten())
                for column in partials.columns[1:3]
            )
            r_factors = (_qr_r_factor(stack.reshape(-1, n_cols)) for stack in stacks)
            return cls(int(to_vector(partials["n_rows"]).sum()), *r_factors)

        def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_matrix(batch[0])
                yield cls(
                    len(matrix),
                    _qr_r_factor(matrix / matrix[:, -1:]),
                    _qr_r_factor(matrix),
                )._row()

        values_df = df.select(F.array(*input_cols, "target").cast("array<double>"))
        factors_df = values_df.mapInArrow(factorize, _FACTOR_SCHEMA)
        grouped = factors_df.withColumn(
            "task", F.spark_partition_id() % _MERGE_TASKS
        ).groupBy("task")
        merged_df = grouped.applyInArrow(
            lambda partials: pa.table(merge_factors(partials)._row()), _FACTOR_SCHEMA
        )
        return merge_factors(merged_df.toArrow())

    def _row(self) -> pa.RecordBatch:
        relative, plain = (
            from_matrix(factor.reshape(1, -1)) for factor in (self.relative, self.plain)
        )
        return pa.record_batch(
            {"n_rows": [self.n_rows], "relative": relative, "plain": plain}
        )

    def rmspe(self, coefficients: Sequence[float]) -> float:
        """Return the RMSPE of the linear model with the given `coefficients`."""
        errors = self.relative @ np.append(coefficients, -1.0)
        return float(np.linalg.norm(errors) / np.sqrt(max(self.n_rows, 1)))

    def best_coefficients(self) -> np.ndarray:
        """Return the coefficients that minimise RMSPE, with minimum norm if inputs are collinear.

        Rank is estimated from the unweighted rows, because extreme weights can make independent
        inputs appear collinear.
        """
        norms = np.linalg.norm(self.plain[:, :-1], axis=0)
        norms[norms == 0] = 1.0
        _, singular_values, vt = np.linalg.svd(self.plain[:-1, :-1] / norms)
        basis = (vt[singular_values > 1e-12 * singular_values[0]] / norms).T
        reduced = _qr_r_factor(
            np.column_stack([self.relative[:, :-1] @ basis, self.relative[:, -1]])
        )
        return basis @ np.linalg.solve(reduced[:-1, :-1], reduced[:-1, -1])

    def best_mixture(self) -> np.ndarray:
        """Return the non-negative weights that sum to 1 and minimise RMSPE.

        The non-negativity constraints are inactive on the inputs that the optimum uses, so this
        solves every subset without them and picks the best feasible solution.
        """
        n_inputs = len(self.relative) - 1
        sizes = range(1, n_inputs + 1)
        subsets = [
            list(subset)
            for size in sizes
            for subset in combinations(range(n_inputs), size)
        ]
        candidates = [self._best_with_sum_one(subset) for subset in subsets]
        return min(
            (weights for weights in candidates if weights.min() >= 0), key=self.rmspe
        )

    def _best_with_sum_one(self, subset: list[int]) -> np.ndarray:
        identity = np.eye(len(self.relative))
        start = identity[subset[0]] - identity[-1]
        directions = identity[subset[1:]] - identity[subset[0]]
        steps, *_ = np.linalg.lstsq(
            self.relative @ directions.T, -self.relative @ start
        )
        return (start + steps @ directions)[:-1]
