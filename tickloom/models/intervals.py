"""Split conformal prediction intervals, calibrated on the ratio of actual to forecast values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_stock
from tickloom.operators.ranks import values_at_ranks
from tickloom.sources.storage import materialize


def with_intervals(
    forecasts_df: DataFrame, ratios_df: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Add a prediction interval with `coverage_pct` percent coverage to each forecast `target`.

    `ratios_df` is a materialized table of `stock_id` and the historical actual-to-forecast `ratio`.
    The bounds scale the forecast by the k-th smallest and largest ratios, where k is the per-tail
    probability times (`n_ratios` + 1), rounded down. A stock with enough ratios for k >= 1 uses its
    own and is flagged `own_stock`. Other stocks fall back to the pooled ratios of all stocks, and
    get null bounds if there are still too few.
    """
    if coverage_pct not in range(1, 100):
        raise ValueError(
            f"a range can hold 1 to 99 percent of the outcomes, not {coverage_pct}"
        )
    k = f"(n + 1) * {100 - coverage_pct} DIV 200"
    scopes_expr = "stack(2, true, stock_id, false, 0L) AS (own_stock, stock_id)"
    rank_exprs = {"low": f"greatest({k}, 1)", "high": f"n + 1 - {k}"}
    quantiles_df = values_at_ranks(
        ratios_df.selectExpr(scopes_expr, "ratio"),
        ["own_stock", "stock_id"],
        "ratio",
        rank_exprs,
    )
    factors_expr = (
        f"struct(own_stock, n, if({k} > 0, low, NULL) AS low, high) AS factors"
    )
    calibration_df = materialize(quantiles_df.selectExpr("stock_id", factors_expr))

    per_stock_df = calibration_df.filter(
        "factors.own_stock AND factors.low IS NOT NULL"
    )
    pooled_factors = (
        calibration_df.filter("NOT factors.own_stock").select("factors").scalar()
    )
    joined_df = lookup_stock(forecasts_df, per_stock_df).withColumn(
        "factors", F.coalesce("factors", pooled_factors)
    )
    return joined_df.selectExpr(
        *forecasts_df.columns,
        "coalesce(factors.own_stock, false) AS own_stock",
        "coalesce(factors.n, 0) AS n_ratios",
        "target * factors.low AS lower_bound",
        "target * factors.high AS upper_bound",
    )
