"""Batch inference on DataFrames with a `stock_id_idx` column and a `features` array.

Models are size-checked on load and serialized with the tasks. Rows are scored in Arrow batches,
without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import from_matrix, to_matrix, to_vector
from tickloom.schema import DOUBLE


class Model(Protocol):
    def predict(self, stock_index: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return one forecast per row of `matrix`. Missing inputs are NaN."""


class InputView(NamedTuple):
    """Model families that share a stock index column (`index`) and preprocessing (`prepare`)."""

    families: Mapping[str, Sequence[Model]]
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray
    index: str = "stock_id_idx"


def with_fold_forecasts(df: DataFrame, views: Sequence[InputView]) -> DataFrame:
    """Replace the input columns with one array column per family holding its models' forecasts."""
    families = [name for view in views for name in view.families]
    index_cols = [v.index for v in views]

    @F.arrow_udf(", ".join(f"{family} array<double>" for family in families))
    def predict_udf(stock_indexes: pa.Array, features: pa.Array) -> pa.Array:
        full_matrix, columns = to_matrix(features), []
        for view, index in zip(views, to_matrix(stock_indexes).T):
            matrix = view.prepare(full_matrix)
            index = index if np.isnan(index).any() else index.astype(int)
            for models in view.families.values():
                columns.append(
                    np.column_stack([model.predict(index, matrix) for model in models])
                )
        return pa.StructArray.from_arrays(map(from_matrix, columns), families)

    scored_df = df.withColumn(
        "forecasts", predict_udf(F.array(*index_cols), "features")
    )
    return scored_df.select("*", "forecasts.*").drop(
        "forecasts", "features", *index_cols
    )


def with_held_out_forecast(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Add the out-of-fold `prediction`, which is null if no model held out the row's `fold`."""

    @F.arrow_udf("double")
    def predict_udf(
        fold: pa.Array, stock_index: pa.Array, features: pa.Array
    ) -> pa.Array:
        folds = to_vector(fold)
        index = to_vector(stock_index)
        matrix = to_matrix(features)
        predictions = np.full(len(folds), np.nan)
        for fold_id, model in models.items():
            held_out = folds == fold_id
            if held_out.any():
                predictions[held_out] = model.predict(index[held_out], matrix[held_out])
        return pa.array(predictions, from_pandas=True)

    return df.withColumn("prediction", predict_udf("fold", "stock_id_idx", "features"))


def with_external_forecast(
    df: DataFrame,
    load_model: Callable[[], Callable],
    width: int,
    batch_size: int = 2048,
) -> DataFrame:
    """Add the `prediction` of a model from any framework, for feature arrays of length `width`.

    `load_model` runs once per Python worker. It returns a function that maps a stock index vector
    and a feature matrix of at most `batch_size` rows to a vector of forecasts.
    """
    predict_udf = predict_batch_udf(
        load_model,
        return_type=DOUBLE,
        batch_size=batch_size,
        input_tensor_shapes=[None, [width]],
    )
    return df.withColumn("prediction", predict_udf("stock_id_idx", "features"))
