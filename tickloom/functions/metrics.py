"""Column expressions for forecast error metrics, sample weights and blending."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_target(target: str = "target") -> Column:
    """Check that the target is finite and positive, as required to compute relative error."""
    return F.expr(f"{target} > 0 AND {target} < double('inf')")


def relative_error_weight(target: str = "target") -> Column:
    """Compute the sample weight that converts squared error to squared relative error."""
    return F.expr(f"try_divide(1D, {target} * {target})")


def rmspe(prediction: str = "prediction", target: str = "target") -> Column:
    """Compute the root mean squared percentage error as a fraction, ignoring zero targets."""
    return F.expr(f"sqrt(avg(pow(try_divide({target} - ({prediction}), {target}), 2)))")


def rmse(prediction: str = "prediction", target: str = "target") -> Column:
    """Compute the root mean squared error."""
    return F.expr(f"sqrt(avg(pow({target} - ({prediction}), 2)))")


def optimal_scale_factor(
    prediction: str = "prediction", target: str = "target"
) -> Column:
    """Compute the multiplier for `prediction` that minimises RMSPE.

    Pass `"1"` as the prediction to get the best constant forecast.
    """
    ratio = f"try_divide(double({prediction}), {target})"
    return F.expr(f"try_divide(sum({ratio}), sum({ratio} * {ratio}))")


def array_mean(column: str) -> Column:
    """Compute the unweighted mean of an array, such as a model family's per-fold forecasts."""
    return F.expr(f"aggregate({column}, 0D, (total, x) -> total + x) / size({column})")


def blend(weights: Mapping[str, float]) -> Column:
    """Compute a weighted sum of columns, given a mapping of column name to weight."""
    return F.expr(
        " + ".join(f"{float(weight)!r}D * {name}" for name, weight in weights.items())
    )
