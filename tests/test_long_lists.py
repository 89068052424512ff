"""Stock lists too large to collect: partition pruning, Bloom filters and skewed joins."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, executed_plan
from tickloom.operators import joins
from tickloom.operators.joins import (
    lookup_stock,
    stock_bloom_filter,
    restrict_to_stocks,
)
from tickloom.schema import BUCKET_SCHEMA


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so small tables use shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def skewed_buckets(spark):
    """Return skewed bucket keys in which stock 0 accounts for a third of the rows."""
    return spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS stock_id", "id AS time_id"
    )


def test_prunes_partitions_of_unlisted_stocks(spark, tmp_path):
    df = spark.range(60).selectExpr("id % 30 AS stock_id", "id AS time_id").coalesce(1)
    df.write.partitionBy("stock_id").parquet(str(tmp_path / "ticks"))
    for stock_id in range(1, 30, 2):
        # Add a corrupt file so that any scan of this partition fails.
        (tmp_path / "ticks" / f"stock_id={stock_id}" / "broken.parquet").write_text(
            "no Parquet"
        )
    ticks_df = spark.read.schema(BUCKET_SCHEMA).parquet(str(tmp_path / "ticks"))
    stocks_df = spark.range(0, 40_000, 2).toDF("stock_id")
    (filtered_df,) = restrict_to_stocks(
        stocks_df, ticks_df.select(*BUCKET_SCHEMA.names)
    )
    assert_same_rows(filtered_df, df.where("stock_id % 2 = 0"))
    assert "Join" not in executed_plan(filtered_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-100_000, 100_000).selectExpr(
        "id * 7919 stock_id", "id % 10 = 0 listed"
    )
    matched_df = df.where(stock_bloom_filter(df.where("listed")))
    true_pos, false_pos = matched_df.selectExpr(
        "count_if(listed)", "count_if(NOT listed)"
    ).first()
    assert true_pos == 20_000 and false_pos < 30


@pytest.mark.parametrize(("words", "max_values"), [(20, 200), (1, 0)])
def test_saturated_bloom_filter_does_not_change_results(
    shuffling, monkeypatch, words, max_values
):
    monkeypatch.setattr(joins, "_MAX_BLOOM_WORDS", words)
    df = skewed_buckets(shuffling)
    stocks_df = shuffling.range(0, 500, 2).toDF("stock_id")
    (filtered_df,) = restrict_to_stocks(stocks_df, df, max_values=max_values)
    assert_same_rows(filtered_df, df.where("stock_id % 2 = 0"))
    assert df.where(stock_bloom_filter(stocks_df)).count() > filtered_df.count()


def test_skewed_join_key_is_spread_across_partitions(shuffling):
    df = skewed_buckets(shuffling)
    lookup_df = shuffling.range(400).selectExpr("id AS stock_id", "-id AS x")
    joined_df = lookup_stock(df, lookup_df, max_rows=10)
    assert_same_rows(joined_df, lookup_stock(df, lookup_df))
    joined_pdf = joined_df.select("*", F.spark_partition_id().alias("task")).toPandas()
    assert (
        joined_pdf.query("stock_id == 0").task.value_counts(normalize=True).max() < 0.25
    )
