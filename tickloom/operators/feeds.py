"""Book and trade feed definitions: measures, statistics and feature names."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.statistics import (
    Spec,
    Statistic,
    statistic_name,
    statistic_names,
)
from tickloom.operators.ticks import book_measures, distinct_ticks, trade_measures
from tickloom.schema import BUCKET_SECONDS


@dataclass(frozen=True)
class Feed:
    """Feature aggregation config for a tick feed. Use `dataclasses.replace` to create a variant.

    name: prefix for feature names.
    add_measures: adds measure columns to deduplicated ticks.
    statistics: statistics to compute for each measure.
    returns: return columns, keyed by their series label in long-format tables.
    zero_fill: whether a statistic with too few observations is 0 rather than null.
    tails: lengths, in seconds, of the windows at the end of a bucket that are also aggregated.
    slice_seconds: if set, tail windows are merged from pre-aggregated slices of this length instead
        of computed from ticks. Faster with several windows, especially if aligned to the slices.
    """

    name: str
    add_measures: Callable[[DataFrame], DataFrame]
    statistics: Spec
    returns: Mapping[str, str]
    zero_fill: bool = False
    tails: tuple[int, ...] = (300,)
    slice_seconds: int | None = None

    def __post_init__(self) -> None:
        if len(set(self.tails) & set(range(1, BUCKET_SECONDS))) < len(self.tails):
            raise ValueError(
                f"tails must be distinct lengths of 1 to {BUCKET_SECONDS - 1} seconds: {self.tails}"
            )
        if self.slice_seconds and BUCKET_SECONDS // 2 % self.slice_seconds:
            raise ValueError(
                f"slices of {self.slice_seconds} seconds do not fill half a bucket"
            )

    def measure(self, raw_ticks: DataFrame) -> DataFrame:
        """Deduplicate raw ticks and add the measure columns."""
        return self.add_measures(distinct_ticks(raw_ticks))

    def only(self, features: Collection[str]) -> Feed:
        """Return a copy with only the statistics named in `features`, for any window."""
        prefixes = [self.prefix(start) for start in self.starts]

        def is_requested(measure: str, statistic: Statistic) -> bool:
            return any(
                statistic_name(p, measure, statistic) in features for p in prefixes
            )

        selected_stats = {
            measure: [
                statistic
                for statistic in statistics
                if is_requested(measure, statistic)
            ]
            for measure, statistics in self.statistics.items()
        }
        return replace(self, statistics=selected_stats)

    @property
    def starts(self) -> list[int]:
        """Start offsets, in seconds, of the full bucket and each tail window."""
        return [0, *(BUCKET_SECONDS - seconds for seconds in self.tails)]

    def prefix(self, start: int = 0) -> str:
        """Return a window's column prefix. Tail windows are named by start offset, not length."""
        return f"{self.name}_last_{start}" if start else self.name

    def statistic_names(self, start: int = 0) -> list[str]:
        return statistic_names(self.statistics, self.prefix(start))

    def block(self, start: int = 0) -> str:
        """Return the name of the statistics array column for the window beginning at `start`."""
        return f"{self.prefix(start)}_statistics"

    @property
    def volatilities(self) -> list[str]:
        return [f"{self.name}_{measure}_rv" for measure in self.returns.values()]

    @property
    def change_names(self) -> list[str]:
        return [
            f"{rv}_{suffix}"
            for rv in self.volatilities
            for suffix in ("diff", "pct_change")
        ]

    @property
    def half_names(self) -> list[str]:
        return [f"{rv}_half{half}" for rv in self.volatilities for half in (0, 1)]

    @property
    def feature_blocks(self) -> dict[str, list[str]]:
        """Ordered mapping from each array expression to the feature names it contains."""
        bucket_block, *tail_blocks = (
            (self.block(start), self.statistic_names(start)) for start in self.starts
        )
        change_block = (f"array({', '.join(self.change_names)})", self.change_names)
        return dict([bucket_block, change_block, *tail_blocks])

    @property
    def feature_names(self) -> list[str]:
        return [name for names in self.feature_blocks.values() for name in names]


# Saved models expect the statistics below as inputs, in this order.
BOOK = Feed(
    name="book",
    add_measures=book_measures,
    statistics={
        "time_id": ("count",),
        "wap1": ("mean", "std", "max_sub_min"),
        "wap2": ("mean", "std", "max_sub_min"),
        "log_return_wap1": ("mean", "std", "abs_sum", "rv"),
        "log_return_wap2": ("mean", "std", "abs_sum", "rv"),
        "wap_balance": ("mean", "std", "abs_sum"),
        "price_spread1": ("sum", "mean", "std"),
        "price_spread2": ("sum", "mean", "std"),
        "bid_spread": ("sum", "mean", "std"),
        "ask_spread": ("sum", "mean", "std"),
        "bid_ask_spread": ("mean", "std", "abs_sum"),
        "total_volume": ("sum", "mean", "std"),
        "volume_imbalance": ("mean", "std", "abs_sum"),
    },
    returns={"wap1": "log_return_wap1", "wap2": "log_return_wap2"},
)
TRADE = Feed(
    name="trade",
    add_measures=trade_measures,
    statistics={
        "time_id": ("count",),
        "price": ("mean", "std", "max_sub_min"),
        "log_return": ("mean", "std", "abs_sum", "rv"),
        "size": ("sum", "max_sub_min"),
        "order_count": ("sum", "max_sub_min"),
        "amount": ("sum", "mean", "std", "max_sub_min"),
        "size_div_order_count": ("mean", "std"),
        "seconds_diff": ("mean", "std", "abs_sum", "rv"),
    },
    returns={"trade": "log_return"},
    zero_fill=True,
)

# Trade feed variant that computes `size_div_order_count` as shares per order, matching its name.
TRADE_BY_SIZE = replace(TRADE, add_measures=partial(trade_measures, numerator="size"))

FEEDS = (BOOK, TRADE)


def feature_names(feeds: Sequence[Feed]) -> list[str]:
    """Return the feeds' feature names in `features` array order."""
    return [name for feed in feeds for name in feed.feature_names]


def volatility_names(feeds: Sequence[Feed]) -> list[str]:
    """Return the feeds' realized volatility feature names, with full-bucket features first."""
    names = (name for name in feature_names(feeds) if name.endswith("_rv"))
    return sorted(names, key=lambda name: "_last_" in name)


TICK_FEATURES = feature_names(FEEDS)
VOLATILITY_FEATURES = volatility_names(FEEDS)
