"""Feature array scalers that are fitted on training rows, stored as a table and applied to any rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, name_at, to_matrix
from tickloom.functions.normal import normal_quantile
from tickloom.operators.joins import fetch_small
from tickloom.operators.quantiles import MAX_KNOTS, exact_knots, round_half_up

# Quantile levels are clipped this far from 0 and 1, which bounds normal scores at about 5.2.
LEVEL_MARGIN = 1e-7
MAX_SCORE = float(-normal_quantile(np.array([LEVEL_MARGIN]))[0])


def _state_by_feature(state: DataFrame, features: Sequence[str]) -> pa.Table:
    """Collect the fitted state in the order of `features`; raise if any feature is missing."""
    selected = state.filter(f"feature IN ({', '.join(map(repr, features))})")
    table = fetch_small(selected, len(features), "saved scalers, one per feature")
    row_indices = {
        name: index for index, name in enumerate(table["feature"].to_pylist())
    }
    missing = [name for name in features if name not in row_indices]
    if not row_indices:
        raise ValueError("there are no saved normalisers; were they fitted on no rows?")
    if missing:
        raise ValueError(f"no saved normaliser for the features {missing}")
    return table.take([row_indices[name] for name in features])


def element_extremes(df: DataFrame) -> DataFrame:
    """Compute the minimum `lo` and maximum `hi` at each `feature_no` of the arrays."""
    elements = df.selectExpr("posexplode(features) AS (feature_no, x)")
    return elements.groupBy("feature_no").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")
    )


def fit_extremes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the `element_extremes`, each labelled with its `feature` name."""
    return element_extremes(df).select(
        name_at(features, "feature_no").alias("feature"), "*"
    )


def scale_to_range(column: str, extremes: pa.Table, bounds: Sequence[float]) -> Column:
    """Min-max scale an array column to `bounds`, using one `extremes` row per element."""
    (low, high), state = map(float, bounds), extremes.to_pylist()
    minimums = F.expr(f"array({', '.join(f'{row['lo']!r}D' for row in state)})")
    spans = F.expr(
        f"array({', '.join(f'{(row['hi'] - row['lo']) or 1.0!r}D' for row in state)})"
    )
    shifted = F.zip_with(column, minimums, lambda x, lo: x - lo)
    return F.zip_with(shifted, spans, lambda x, span: (high - low) * x / span + low)


def minmax_scale(
    df: DataFrame,
    extremes: DataFrame,
    features: Sequence[str],
    bounds: tuple[float, float] = (-1.0, 1.0),
) -> DataFrame:
    """Scale each feature's fitted min and max to `bounds`, without clipping out-of-range values.

    A feature that was constant in the fit uses a span of 1, so that value maps to the lower bound.
    """
    state = _state_by_feature(extremes, features)
    return df.withColumn("features", scale_to_range("features", state, bounds))


def fit_normalizers(
    df: DataFrame,
    features: Sequence[str],
    max_knots: int = MAX_KNOTS,
    decimals: int = 9,
) -> DataFrame:
    """Return one row per feature with its knots and its min and max normal scores, `lo` and `hi`.

    Values are rounded to `decimals` in both fit and transform, so floating-point error cannot break
    ties. The min and max scores need no extra scan: they correspond to the first and last knots.
    """
    return exact_knots(df, max_knots, decimals).select(
        name_at(features, "feature_no").alias("feature"),
        "feature_no",
        "knots",
        F.lit(-MAX_SCORE).alias("lo"),
        F.expr(
            f"if(array_min(knots) < array_max(knots), 1, -1) * {MAX_SCORE!r}D AS hi"
        ),
        F.lit(decimals).alias("decimals"),
    )


def knot_levels(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Interpolate quantile levels in [0, 1] from sorted knots. Tied knots share their mean level."""
    last_index = len(knots) - 1
    lower_index = np.clip(
        np.searchsorted(knots, values, side="right") - 1, 0, last_index
    )
    offset = values - knots[lower_index]
    widths = np.diff(knots, append=np.inf)
    mid_ranks = (np.searchsorted(knots, knots, side="left") + np.arange(len(knots))) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        levels = np.where(
            offset > 0,
            lower_index + offset / widths[lower_index],
            mid_ranks[lower_index],
        ) / max(last_index, 1)
    levels[values >= knots[-1]] = 1.0
    levels[values <= knots[0]] = 0.0
    return levels


def normal_scores(
    values: np.ndarray, knots: np.ndarray, decimals: int | None = None
) -> np.ndarray:
    """Round values to `decimals` and map their `knot_levels` to standard normal quantiles."""
    levels = knot_levels(round_half_up(values, decimals), knots)
    return normal_quantile(np.clip(levels, LEVEL_MARGIN, 1 - LEVEL_MARGIN))


@dataclass(frozen=True)
class FeatureMap:
    """A quantile transform of one feature to normal scores, rescaled to the range [-1, 1]."""

    feature_no: int
    knots: np.ndarray
    lo: float
    hi: float
    decimals: int | None

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if self.lo == self.hi:
            return np.full(len(values), -1.0)
        scores = normal_scores(values, self.knots, self.decimals)
        return 2 * (scores - self.lo) / (self.hi - self.lo) - 1


@dataclass(frozen=True)
class Normalizer:
    """Fitted per-feature normalisers, ordered to match the input feature arrays."""

    maps: Sequence[FeatureMap]

    @classmethod
    def load(cls, saved_state: DataFrame, features: Sequence[str]) -> Normalizer:
        state = _state_by_feature(saved_state, features)
        scalars = state.select(["feature_no", "lo", "hi", "decimals"]).to_pylist()
        knots = [np.array(knot_list.values) for knot_list in state["knots"]]
        return cls([FeatureMap(knots=k, **params) for k, params in zip(knots, scalars)])

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        return np.array(
            [transform(column) for transform, column in zip(self.maps, columns)]
        ).T

    @property
    def network_order(self) -> np.ndarray:
        """The feature array index for each input of the saved networks."""
        return np.argsort([feature_map.feature_no for feature_map in self.maps])

    def network_inputs(self, matrix: np.ndarray) -> np.ndarray:
        """Return the normalised matrix in the column order the saved networks were trained on."""
        return self(matrix)[:, self.network_order]


def normalize(
    df: DataFrame, normalizer: Normalizer, network_order: bool = False
) -> DataFrame:
    """Replace `features` with their normalised values. This requires no shuffle."""
    transform = normalizer.network_inputs if network_order else normalizer

    @F.arrow_udf("array<double>")
    def normalize_batch(features: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(features)))

    return df.withColumn("features", normalize_batch("features"))
