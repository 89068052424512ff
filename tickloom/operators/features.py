"""Per-bucket tick features: 82 from the order book and 46 from trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import concat_blocks, unpack
from tickloom.operators.buckets import bucket_summary, merge_parts, summary_parts
from tickloom.operators.carry import carry_forward
from tickloom.operators.feeds import (
    BOOK,
    FEEDS,
    TICK_FEATURES,
    VOLATILITY_FEATURES,
    Feed,
    volatility_names,
)
from tickloom.schema import BUCKET_KEY, BUCKET_SCHEMA, DOUBLE, DOUBLES, build_schema
from tickloom.sources.storage import materialize

# Avoids division by zero in the relative change when first-half volatility is zero.
CHANGE_EPSILON = 1e-6

HAS_BOOK_TICKS = f"{BOOK.block()} IS NOT NULL"

FEATURE_TABLE_SCHEMA = build_schema(
    BUCKET_SCHEMA, features=DOUBLES, **dict.fromkeys(VOLATILITY_FEATURES, DOUBLE)
)


def volatility_change(
    summary: DataFrame,
    feeds: Sequence[Feed],
    carry_over: bool = True,
    eps: float = CHANGE_EPSILON,
) -> DataFrame:
    """Add the absolute and relative change in each volatility from the first half to the second.

    With `carry_over`, a missing first-half baseline is forward-filled from the stock's most recent
    non-empty half-bucket, as existing models expect. Otherwise the change is null for those
    buckets, and each bucket is computed independently.
    """
    volatility_cols = [name for feed in feeds for name in feed.volatilities]
    latest_rv_exprs = {
        f"{rv}_carried": F.coalesce(f"{rv}_half1", f"{rv}_half0")
        for rv in volatility_cols
    }
    if carry_over:
        fill_conditions = [
            f"{rv}_half0 IS NULL AND {rv}_half1 IS NOT NULL" for rv in volatility_cols
        ]
        latest_rv_df = summary.withColumns(latest_rv_exprs)
        needs_fill = F.expr(" OR ".join(fill_conditions))
        summary = latest_rv_df.filter(~needs_fill).unionByName(
            carry_forward(latest_rv_df, list(latest_rv_exprs), needs_fill)
        )
    change_exprs = {}
    for rv in volatility_cols:
        baseline = (
            f"coalesce({rv}_half0, {rv}_carried)" if carry_over else f"{rv}_half0"
        )
        diff = f"{rv}_half1 - {baseline}"
        change_exprs[f"{rv}_diff"] = F.expr(diff)
        change_exprs[f"{rv}_pct_change"] = F.expr(
            f"try_divide({diff}, {baseline} + {float(eps)!r}D)"
        )
    return summary.withColumns(change_exprs).drop(*latest_rv_exprs)


def with_changes(
    summary: DataFrame, feeds: Sequence[Feed], carry_over: bool = True
) -> DataFrame:
    """Apply `volatility_change`, materializing `summary` if needed to avoid rescanning ticks."""
    return volatility_change(
        materialize(summary) if carry_over else summary, feeds, carry_over
    )


def feature_vector(feeds: Sequence[Feed]) -> Column:
    """Build the `features` array from `with_changes` output, in the feeds' feature order."""
    blocks = {
        block: names for feed in feeds for block, names in feed.feature_blocks.items()
    }
    return concat_blocks(blocks).alias("features")


def with_feature_columns(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the `features` array with one column per element, named by `feature_names`."""
    passthrough_cols = [
        name for name in df.columns if name not in (*feature_names, "features")
    ]
    return df.select(*passthrough_cols, *unpack("features", feature_names))


def feed_features(
    raw_ticks: DataFrame, feed: Feed, carry_over: bool = True
) -> DataFrame:
    """Compute the feed's `features` array for each bucket in a raw tick table."""
    changes_df = with_changes(bucket_summary(raw_ticks, feed), [feed], carry_over)
    return changes_df.select(*BUCKET_KEY, feature_vector([feed]))


def _market_summary(
    book: DataFrame,
    trades: DataFrame,
    spine: DataFrame | None,
    feeds: Sequence[Feed],
    stat_names: Sequence[str],
) -> DataFrame:
    """Merge both feeds' summaries, add `stat_names` as columns and flag output rows as `wanted`.

    Buckets without book ticks get null statistics but still supply volatilities for forward fill.
    """
    partial_summaries = [
        summary_parts(feed.measure(raw_ticks), feed)
        for feed, raw_ticks in zip(feeds, (book, trades))
    ]
    if spine is None:
        summary = merge_parts(*partial_summaries).withColumn(
            "wanted", F.expr(HAS_BOOK_TICKS)
        )
    else:
        summary = merge_parts(
            *partial_summaries, spine.withColumn("wanted", F.lit(True))
        )
    stat_exprs = {
        name: f"{feed.block(start)}[{i}]"
        for feed in feeds
        for start in feed.starts
        for i, name in enumerate(feed.statistic_names(start))
    }
    return summary.withColumns(
        {name: _if_book_ticks(stat_exprs[name]) for name in stat_names}
    )


def _if_book_ticks(expr: str) -> Column:
    return F.expr(f"if({HAS_BOOK_TICKS}, {expr}, NULL)")


def feature_table(
    book: DataFrame,
    trades: DataFrame,
    spine: DataFrame | None = None,
    carry_over: bool = True,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Compute the 128 `features` per bucket, also exposing the eight volatilities as columns.

    Returns one row per bucket with book ticks, or per row of `spine` (unique by bucket) if given.
    Trade features are null without trades, and all features are null without book ticks.
    `feeds` may be variants of the book and trade feeds, for example with different tail windows.
    """
    (_, trade_feed), volatility_cols = feeds, volatility_names(feeds)
    summary = _market_summary(book, trades, spine, feeds, volatility_cols)
    trade_cols = [*map(trade_feed.block, trade_feed.starts), *trade_feed.change_names]
    keys = BUCKET_KEY if spine is None else spine.columns
    return (
        with_changes(summary, feeds, carry_over)
        .filter("wanted")
        .withColumns({name: _if_book_ticks(name) for name in trade_cols})
        .select(*keys, feature_vector(feeds), *volatility_cols)
    )


def attach_features(spine: DataFrame, features_df: DataFrame) -> DataFrame:
    """Left join `spine` to a stored `feature_table`. Unmatched rows get null feature values."""
    joined_df = spine.join(features_df, BUCKET_KEY, "left")
    return joined_df.withColumn("features", concat_blocks({"features": TICK_FEATURES}))


def select_statistics(
    book: DataFrame, trades: DataFrame, spine: DataFrame, stat_names: Sequence[str]
) -> DataFrame:
    """Compute only the requested `feature_table` statistics and add them to `spine` as columns."""
    summary = _market_summary(
        book, trades, spine, [feed.only(stat_names) for feed in FEEDS], stat_names
    )
    return summary.filter("wanted").select(*spine.columns, *stat_names)
