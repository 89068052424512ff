"""Cross-validation utilities: deterministic training partitions and error metrics."""

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.metrics import rmse, rmspe
from tickloom.schema import BUCKET_KEY, DOUBLE, LONG, STRING, build_schema

_MODEL_ERRORS_SCHEMA = build_schema(
    model=STRING, n_rows=LONG, rmspe=DOUBLE, rmse=DOUBLE
)


def repartition_for_training(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by bucket key and sort within partitions for a deterministic row order.

    This makes seeded sampling reproducible across runs, and when partitions are recomputed after
    an executor is lost.
    """
    return df.repartition(num_partitions, *BUCKET_KEY).sortWithinPartitions(*BUCKET_KEY)


def cv_report(oof_df: DataFrame, *constant_cols: str) -> DataFrame:
    """Return `n_rows` and `rmspe` per fold, with the unweighted mean across folds as `mean_rmspe`.

    `constant_cols` are extra columns to include. Each must be constant within a fold.
    """
    fold_metrics = oof_df.groupBy("fold", *constant_cols).agg(
        F.count("*").alias("n_rows"), rmspe().alias("rmspe")
    )
    return fold_metrics.selectExpr(
        "fold", "n_rows", *constant_cols, "rmspe", "avg(rmspe) OVER () mean_rmspe"
    )


def model_errors(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Return one row of `n_rows`, `rmspe` and `rmse` for each model's prediction column."""
    metric_structs = [
        F.struct(F.lit(name), F.count("*"), rmspe(name), rmse(name)).cast(
            _MODEL_ERRORS_SCHEMA
        )
        for name in prediction_cols
    ]
    return df.agg(F.array(*metric_structs).alias("errors")).select(F.inline("errors"))


class RmspeEvaluator(Evaluator):
    """RMSPE evaluator for MLlib tuning tools such as `CrossValidator`."""

    def __init__(self, prediction: str = "prediction", target: str = "target"):
        super().__init__()
        self.prediction = prediction
        self.target = target

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(rmspe(self.prediction, self.target)).first()[0]

    def isLargerBetter(self) -> bool:
        return False
