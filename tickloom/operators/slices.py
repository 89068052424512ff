"""Compute a feed's statistics over multiple trailing windows, aggregating each tick only once.

Each bucket is split into fixed-length slices. Partial aggregates (counts, sums, min/max and
squared deviations) are computed per slice and merged cumulatively in reverse time order. The
merged state at each slice covers the trailing window that starts at that slice.

Slice boundaries are independent of the requested windows, so results are bitwise identical
whichever windows are requested. A window that starts mid-slice gets an extra partial slice for
the remainder, which is excluded from all other windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.feeds import Feed
from tickloom.schema import BUCKET_KEY, BUCKET_SECONDS

_BUCKET_MIDPOINT = BUCKET_SECONDS // 2
_LATER_SLICES_WINDOW = (
    "OVER (PARTITION BY stock_id, time_id ORDER BY slice DESC"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

# Per-slice state of a measure: (partial aggregate expression, merge function).
_AGGREGATE_STATES = {
    "n": ("count({x})", "sum"),
    "total": ("sum(double({x}))", "sum"),
    "absolute": ("sum(double(abs({x})))", "sum"),
    "squares": ("sum(coalesce(double({x}) * double({x}), 0D))", "sum"),
    "lo": ("double(min({x}))", "min"),
    "hi": ("double(max({x}))", "max"),
}
_PAIRWISE_MERGE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

# Per statistic: (final expression, required merged states).
_STATISTICS = {
    "count": ("{x}_n", ["n"]),
    "sum": ("coalesce({x}_total, 0D)", ["total"]),
    "mean": ("{x}_total / nullif({x}_n, 0)", ["n", "total"]),
    "abs_sum": ("coalesce({x}_absolute, 0D)", ["absolute"]),
    "rv": ("sqrt({x}_squares)", ["squares"]),
    "max_sub_min": ("{x}_hi - {x}_lo", ["lo", "hi"]),
    "std": (
        "CASE WHEN {x}_n < 2 THEN NULL WHEN {x}_lo = {x}_hi THEN 0D"
        " ELSE sqrt({x}_deviations / ({x}_n - 1)) END",
        ["n", "total", "lo", "hi"],
    ),
}


def _with_slice(
    measured: DataFrame, slice_seconds: int, window_starts: Sequence[int]
) -> DataFrame:
    """Add `slice`, the slice's start second, with an extra row per partial slice a tick is in."""
    aligned_start = f"seconds_in_bucket - seconds_in_bucket % {slice_seconds}"
    partial_starts = [
        f"if(seconds_in_bucket >= {start} AND {aligned_start} < {start}, {start}, NULL)"
        for start in window_starts
        if start % slice_seconds
    ]
    slice_expr = (
        f"explode(array({', '.join([aligned_start, *partial_starts])}))"
        if partial_starts
        else aligned_start
    )
    return measured.selectExpr("*", f"{slice_expr} AS slice").filter(
        "slice IS NOT NULL"
    )


def _with_later_states(
    slices: DataFrame, merge_funcs: dict[str, str], slice_seconds: int
) -> DataFrame:
    """Add `later_{state}` columns that aggregate each state over all later full slices."""
    later_exprs = [
        f"{merge_func}(if(slice % {slice_seconds} = 0, {name}, NULL)) {_LATER_SLICES_WINDOW} AS later_{name}"
        for name, merge_func in merge_funcs.items()
    ]
    return slices.selectExpr("*", *later_exprs)


def _m2_increment(x: str) -> Column:
    """Return a slice's increment to the later slices' sum of squared deviations (M2).

    Uses the parallel variance algorithm of Chan, Golub and LeVeque (1979).
    """
    mean_delta = (
        f"{x}_total / nullif({x}_n, 0) - later_{x}_total / nullif(later_{x}_n, 0)"
    )
    weight = f"{x}_n * later_{x}_n / nullif({x}_n + later_{x}_n, 0)"
    return F.expr(f"{x}_deviations + coalesce(pow({mean_delta}, 2) * {weight}, 0D)")


def merged_summary(measured: DataFrame, feed: Feed) -> DataFrame:
    """Merge slice aggregates into one row per bucket with feature blocks and half volatilities."""
    slice_seconds = feed.slice_seconds
    requested_stats = [
        (x, statistic)
        for x, measure_stats in feed.statistics.items()
        for statistic in measure_stats
    ]
    if unsupported := [
        statistic for _, statistic in requested_stats if statistic not in _STATISTICS
    ]:
        raise ValueError(
            f"these statistics cannot be merged from slices: {unsupported}"
        )
    required_states = [
        (x, state)
        for x, statistic in requested_stats
        for state in _STATISTICS[statistic][1]
    ]
    required_states += [(x, "squares") for x in feed.returns.values()]
    std_measures = [x for x, statistic in requested_stats if statistic == "std"]

    state_exprs = {
        f"{x}_{state}": _AGGREGATE_STATES[state][0].format(x=x)
        for x, state in required_states
    }
    state_exprs |= {
        f"{x}_deviations": f"var_pop({x}) * count({x})" for x in std_measures
    }
    by_slice = _with_slice(measured, slice_seconds, feed.starts).groupBy(
        *BUCKET_KEY, "slice"
    )
    slices = by_slice.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in state_exprs.items())
    )

    state_merges = {
        f"{x}_{state}": _AGGREGATE_STATES[state][1] for x, state in required_states
    }
    m2_merges = {f"{x}_deviations": "sum" for x in std_measures}
    slices = _with_later_states(slices, state_merges, slice_seconds)
    slices = slices.withColumns(dict(zip(m2_merges, map(_m2_increment, std_measures))))
    merge_exprs = [
        f"{_PAIRWISE_MERGE_SQL[merge_func].format(name, f'later_{name}')} AS {name}"
        for name, merge_func in (state_merges | m2_merges).items()
    ]
    slice_squares = [
        f"if(slice % {slice_seconds} = 0, {x}_squares, NULL) own_{x}"
        for x in feed.returns.values()
    ]
    window_states = _with_later_states(slices, m2_merges, slice_seconds).selectExpr(
        *BUCKET_KEY, "slice", *merge_exprs, *slice_squares
    )

    fill_template = "coalesce({}, 0D)" if feed.zero_fill else "double({})"
    stat_exprs = [
        fill_template.format(_STATISTICS[statistic][0].format(x=x))
        for x, statistic in requested_stats
    ]
    statistics = F.expr(f"CAST(array({', '.join(stat_exprs)}) AS array<double>)")
    block_exprs = [
        f"min_by(statistics, if(slice = {start} OR slice > {start} AND slice % {slice_seconds} = 0,"
        f" slice, NULL)) AS {feed.block(start)}"
        for start in feed.starts
    ]
    half_filters = f"slice < {_BUCKET_MIDPOINT}", f"slice >= {_BUCKET_MIDPOINT}"
    half_sums = [
        f"sum(if({half_filter}, own_{x}, NULL))"
        for x in feed.returns.values()
        for half_filter in half_filters
    ]
    half_rv_exprs = [
        f"sqrt({sum_squares}) AS {name}"
        for sum_squares, name in zip(half_sums, feed.half_names)
    ]
    by_bucket = window_states.withColumn("statistics", statistics).groupBy(*BUCKET_KEY)
    return by_bucket.agg(*map(F.expr, block_exprs + half_rv_exprs))
