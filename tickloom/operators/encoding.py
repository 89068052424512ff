"""Index and one-hot encoding of stock ids for model input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import distinct_stocks, lookup_stock


def index_stocks(stocks: DataFrame) -> DataFrame:
    """Add a zero-based `stock_id_idx`, ordered by `stock_id`, to a table with one row per stock."""
    return stocks.withColumn(
        "stock_id_idx", F.row_number().over(Window.orderBy("stock_id")) - 1
    )


def count_stock_indexes(dictionary: DataFrame) -> int:
    """Return the stock vocabulary size, which is at least 1 to allow for unknown stocks."""
    return (dictionary.agg(F.max("stock_id_idx")).first()[0] or 0) + 1


def one_hot_stock(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `stock_id_idx` and a `one_hot` array with one element per index present in `df`.

    Unknown stocks get a null index and an all-zero array.
    """
    matched_df = dictionary.join(distinct_stocks(df), "stock_id", "left_semi")
    positions_df = matched_df.withColumn(
        "place", F.dense_rank().over(Window.orderBy("stock_id_idx"))
    )
    vector_size = positions_df.agg(F.max("place")).first()[0] or 0
    one_hot_expr = (
        f"if(place IS NULL, array_repeat(0D, {vector_size}),"
        f" concat(array_repeat(0D, place - 1), array(1D), array_repeat(0D, {vector_size} - place)))"
    )
    return (
        lookup_stock(df, positions_df)
        .withColumn("one_hot", F.expr(one_hot_expr))
        .drop("place")
    )
