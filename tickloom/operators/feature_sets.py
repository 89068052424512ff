"""Build inputs for tree models and neural networks: a stock index and a `features` array."""

from pyspark.sql import DataFrame

from tickloom.functions.matrices import fill_missing, select_elements
from tickloom.operators.context import (
    STOCK_CONTEXT,
    TIME_CONTEXT,
    attach_time_context,
    with_context,
)
from tickloom.operators.feeds import TICK_FEATURES, VOLATILITY_FEATURES
from tickloom.operators.joins import lookup_stock

ALL_FEATURES = TICK_FEATURES + TIME_CONTEXT + STOCK_CONTEXT

# Tree models exclude skewness features and use only the volatilities from the tail window.
TREE_FEATURES = [
    name
    for name in ALL_FEATURES
    if not name.endswith("_skew")
    and (name.endswith("_rv") or not name.startswith(("book_last_", "trade_last_")))
]
TREE_INPUTS = ["stock_id_idx", *TREE_FEATURES]
TREE_MOMENT_FEATURES = [name for name in TREE_FEATURES if name not in STOCK_CONTEXT]
TREE_STOCK_FEATURES = [name for name in TREE_FEATURES if name in STOCK_CONTEXT]


def select_tree_inputs(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Select the 103 tree `features` from all 176 and add the stock index (null if unknown)."""
    selected_df = rows.withColumn(
        "features", select_elements("features", ALL_FEATURES, TREE_FEATURES)
    )
    return lookup_stock(selected_df, dictionary)


def moment_tree_inputs(
    rows: DataFrame, time_stats: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build tree model inputs without the per-stock statistics at the end of the feature array."""
    features = select_elements("features", ALL_FEATURES, TREE_MOMENT_FEATURES)
    selected_df = attach_time_context(rows, time_stats).withColumn("features", features)
    return lookup_stock(selected_df, dictionary)


def tree_inputs(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build tree model inputs. Missing values stay null and are ignored by context statistics."""
    return select_tree_inputs(with_context(rows), dictionary)


def dense_features(rows: DataFrame) -> DataFrame:
    """Build all 176 features, zero-filling nulls. Context statistics include the imputed zeros."""
    enriched_df = with_context(rows.fillna(0, VOLATILITY_FEATURES))
    return enriched_df.withColumn("features", fill_missing("features"))


def with_stock_index(
    rows: DataFrame, dictionary: DataFrame, unknown_index: int = 0
) -> DataFrame:
    """Add a non-null `stock_id_idx`. Existing networks expect index 0 for unknown stocks."""
    return lookup_stock(rows, dictionary).fillna(unknown_index, "stock_id_idx")


def dense_inputs(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build neural network inputs from a feature table: `dense_features` and a stock index."""
    return with_stock_index(dense_features(rows), dictionary)
