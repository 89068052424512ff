"""Aggregates over the non-null values of a column or SQL expression.

With no input values, sums return 0 and the other statistics return null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schema import BUCKET_SECONDS

Statistic = str | Callable[[str], Column]
Spec = Mapping[str, Sequence[Statistic]]


def total(x: str) -> Column:
    """Return the sum, computed in floating point to avoid integer overflow."""
    return F.expr(f"coalesce(sum(double({x})), 0D)")


def abs_sum(x: str) -> Column:
    """Return the sum of absolute values."""
    return total(f"abs({x})")


def realized_volatility(x: str) -> Column:
    """Return the square root of the sum of squares, without centring or annualising."""
    return F.expr(f"sqrt(coalesce(sum(double({x}) * double({x})), 0D))")


def partial_volatility(x: str, condition: str) -> Column:
    """Return `realized_volatility` over the rows matching `condition`, or null if none match."""
    return F.expr(
        f"sqrt(sum(if({condition}, coalesce(double({x}) * double({x}), 0D), NULL)))"
    )


def value_range(x: str) -> Column:
    """Return the maximum minus the minimum."""
    return F.expr(f"double(max({x})) - double(min({x}))")


def count_distinct_seconds(x: str) -> Column:
    """Count the distinct seconds in a bucket, using one bitmap aggregate per 64 seconds."""
    bit_counts = [
        f"bit_count(bit_or(if(({x}) DIV 64 = {bitmap_index}, shiftleft(1L, ({x}) % 64), 0L)))"
        for bitmap_index in range(BUCKET_SECONDS // 64 + 1)
    ]
    return F.expr(" + ".join(bit_counts))


def sample_skew(x: str) -> Column:
    """Return bias-adjusted skewness: null for fewer than three values, 0 if all are equal."""
    n = f"double(count({x}))"
    return F.expr(
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0D"
        f" ELSE skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END"
    )


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either input is constant."""
    x, y = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    return F.expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y})), NULL)"
    )


# The keys are used as feature name suffixes, so saved models depend on them.
STATISTICS = {
    "count": F.count,
    "sum": total,
    "mean": F.avg,
    "std": F.stddev_samp,
    "skew": sample_skew,
    "abs_sum": abs_sum,
    "rv": realized_volatility,
    "max_sub_min": value_range,
}


def statistic_name(prefix: str, column: str, statistic: Statistic) -> str:
    return f"{prefix}_{column}_{getattr(statistic, '__name__', statistic)}"


def statistic_names(spec: Spec, prefix: str) -> list[str]:
    """Return the output column names for `spec`, as `{prefix}_{column}_{statistic}`."""
    return [
        statistic_name(prefix, column, statistic)
        for column, statistics in spec.items()
        for statistic in statistics
    ]


def build_aggregates(spec: Spec, prefix: str) -> dict[str, Column]:
    """Build named aggregate expressions from `spec`, which maps each column to its statistics.

    A statistic is a key of `STATISTICS`, or any function from a column name to an aggregate, such
    as `F.median`. For a function, its name is used as the suffix.
    """
    aggregates = [
        (statistic if callable(statistic) else STATISTICS[statistic])(column)
        for column, statistics in spec.items()
        for statistic in statistics
    ]
    return dict(zip(statistic_names(spec, prefix), aggregates))
