"""Data quality checks: validation rules for raw ticks and coverage of bucket lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.measures import finite_or_null, in_bucket
from tickloom.operators.buckets import aggregate
from tickloom.schema import BUCKET_KEY, TICK_KEY


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct rows whose second lies outside their bucket, unchanged."""
    return raw.filter(~in_bucket()).distinct()


def rule_violations(raw: DataFrame) -> DataFrame:
    """Count total rows, duplicates and distinct rows that violate each rule, per stock."""
    value_columns = [name for name in raw.columns if name not in TICK_KEY]
    price_columns = [name for name, dtype in raw.dtypes if dtype in ("float", "double")]
    is_book = "bid_price1" in value_columns
    deduplicated = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    rules = {
        "out_of_range": ~in_bucket(),
        "missing": F.expr(" OR ".join(f"{name} IS NULL" for name in value_columns)),
        "non_positive": F.expr(f"(least({', '.join(value_columns)}) <= 0) IS TRUE"),
        "crossed": F.expr("(bid_price1 > ask_price1) IS TRUE" if is_book else "false"),
    }
    flagged = deduplicated.withColumns(
        {name: finite_or_null(name) for name in price_columns}
    ).withColumns(rules)
    counts = {
        "n_rows": F.sum("copies"),
        "repeated_rows": F.expr("sum(copies - 1)"),
        **{rule: F.count_if(rule) for rule in rules},
        "clean": F.expr(f"count_if(NOT ({' OR '.join(rules)}))"),
    }
    return aggregate(flagged, ["stock_id"], counts)


def bucket_coverage(listed: DataFrame, book: DataFrame, trades: DataFrame) -> DataFrame:
    """Count listed buckets and buckets missing a list entry, book or trades, per stock."""
    book = book.filter(in_bucket())
    trades = trades.filter(in_bucket())
    sources = {"listed": listed, "book": book, "trades": trades}
    in_list, in_book, in_trades = (
        df.select(
            *BUCKET_KEY, *[F.lit(source == name).alias(source) for source in sources]
        )
        for name, df in sources.items()
    )
    source_flags = in_list.union(in_book).union(in_trades)
    buckets = aggregate(
        source_flags, BUCKET_KEY, {name: F.bool_or(name) for name in sources}
    )
    conditions = {
        "listed": "listed",
        "listed_without_book": "listed AND NOT book",
        "book_without_trades": "book AND NOT trades",
        "trades_without_book": "trades AND NOT book",
        "book_not_listed": "book AND NOT listed",
    }
    counts = {
        name: F.expr(f"count_if({condition})") for name, condition in conditions.items()
    }
    return aggregate(buckets, ["stock_id"], counts)
