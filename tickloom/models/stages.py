"""Feature normalisers for the networks, implemented as persistable MLlib `Pipeline` stages.

Each stage reads `inputCol`, an array column with no missing values, and writes `outputCol`. Both
default to `features`. A fitted stage holds one row of state per feature and saves it as Parquet.
"""

from __future__ import annotations

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, to_matrix
from tickloom.operators.quantiles import MAX_KNOTS, exact_knots, out_of_fold_knots
from tickloom.operators.scaling import element_extremes, normal_scores, scale_to_range


class _Stage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    _defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="features", **self._defaults)
        self._set(**params)

    def _features(self, df: DataFrame) -> DataFrame:
        return df.select(F.col(self.getInputCol()).alias("features"))


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        state_df = self.sparkSession.createDataFrame(self.instance.state)
        state_df.coalesce(1).write.parquet(f"{path}/data")


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        state = self.sparkSession.read.parquet(f"{path}/data").toArrow()
        return super().load(path).with_state(state)


class _FittedStage(Model, _Stage):
    state: pa.Table

    def with_state(self, state: pa.Table) -> Self:
        if not len(state):
            raise ValueError(f"a {type(self).__name__} cannot be fitted on no rows")
        self.state = state.sort_by("feature_no")
        return self

    def write(self) -> _StateWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> _StateReader:
        return _StateReader(cls)


class _QuantileParams(_Stage):
    maxKnots = Param(
        Params._dummy(), "maxKnots", "quantiles per feature", TypeConverters.toInt
    )
    decimals = Param(
        Params._dummy(), "decimals", "places to round to", TypeConverters.toInt
    )
    _defaults = {"maxKnots": MAX_KNOTS, "decimals": 9}


class QuantileNormalizerModel(_FittedStage, _QuantileParams):
    """Maps each value to a normal score based on its rank among the feature's quantile `knots`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        knots = to_matrix(self.state["knots"])
        decimals = self.getOrDefault("decimals")

        @F.arrow_udf("array<double>")
        def normalize(features: pa.Array) -> pa.Array:
            columns = zip(
                np.ascontiguousarray(to_matrix(features).T), knots, strict=True
            )
            return from_matrix(
                np.array([normal_scores(*pair, decimals) for pair in columns]).T
            )

        return dataset.withColumn(self.getOutputCol(), normalize(self.getInputCol()))

    def score_extremes(self) -> pa.Table:
        """Return each feature's min and max training score, derived from its first and last knots."""
        scores = [
            normal_scores(knots[[0, -1]], knots)
            for knots in to_matrix(self.state["knots"])
        ]
        lo, hi = np.transpose(scores)
        return pa.table({"feature_no": self.state["feature_no"], "lo": lo, "hi": hi})


class QuantileNormalizer(_QuantileParams, Estimator):
    """Maps each feature to a standard normal distribution using up to `maxKnots` exact quantiles.

    Values are first rounded to `decimals` places so that floating-point noise cannot break ties.
    """

    def _model(self, knots: pa.Table) -> QuantileNormalizerModel:
        return self._copyValues(QuantileNormalizerModel().with_state(knots))

    def _knot_settings(self) -> list[int]:
        return [self.getOrDefault("maxKnots"), self.getOrDefault("decimals")]

    def _fit(self, dataset: DataFrame) -> QuantileNormalizerModel:
        return self._model(
            exact_knots(self._features(dataset), *self._knot_settings()).toArrow()
        )

    def fit_without_each_fold(
        self, df: DataFrame
    ) -> dict[int, QuantileNormalizerModel]:
        """Fit a model per `fold` on the other folds' rows, if there are any, using one shuffle."""
        features_df = df.select("fold", F.col(self.getInputCol()).alias("features"))
        knots = out_of_fold_knots(features_df, *self._knot_settings()).toArrow()
        return {
            fold: self._model(
                knots.filter(pc.equal(knots["fold"], fold)).drop(["fold"])
            )
            for fold in sorted(knots["fold"].unique().to_pylist())
        }


class _RangeParams(_Stage):
    bounds = Param(
        Params._dummy(), "bounds", "the range to map to", TypeConverters.toListFloat
    )
    _defaults = {"bounds": [-1.0, 1.0]}


class RangeScalerModel(_FittedStage, _RangeParams):
    """Rescales each feature from `[lo, hi]` to `bounds`. Constant features are only shifted."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = scale_to_range(
            self.getInputCol(), self.state, self.getOrDefault("bounds")
        )
        return dataset.withColumn(self.getOutputCol(), scaled)


class RangeScaler(_RangeParams, Estimator):
    """Min-max scales each feature to `bounds`, without clipping."""

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        feature_ranges = element_extremes(self._features(dataset)).toArrow()
        return self._copyValues(RangeScalerModel().with_state(feature_ranges))


def normalizing_pipeline() -> Pipeline:
    """Build the networks' feature pipeline: quantile normalisation, then scaling to [-1, 1]."""
    return Pipeline(stages=[QuantileNormalizer(), RangeScaler()])


def fold_pipelines(df: DataFrame) -> dict[int, PipelineModel]:
    """Fit `normalizing_pipeline` with each fold held out, at the cost of a single fit.

    `df` must be materialised.
    """
    return {
        fold: PipelineModel(
            [model, RangeScalerModel().with_state(model.score_extremes())]
        )
        for fold, model in QuantileNormalizer().fit_without_each_fold(df).items()
    }
