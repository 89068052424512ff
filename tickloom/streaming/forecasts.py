"""Streaming jobs for requests and labels. The tick data must be complete before they start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.metrics import array_mean, is_valid_target
from tickloom.models.ensemble import SavedModels
from tickloom.models.forecasts import InputView, with_fold_forecasts
from tickloom.operators.buckets import aggregate, book_volatility
from tickloom.operators.context import TIME_CONTEXT, attach_context, context_stats
from tickloom.operators.feature_sets import select_tree_inputs
from tickloom.operators.features import (
    FEATURE_TABLE_SCHEMA,
    attach_features,
    feature_table,
)
from tickloom.schema import (
    BUCKET_KEY,
    BUCKET_SCHEMA,
    DOUBLE,
    LONG,
    REQUEST_SCHEMA,
    STRING,
    build_schema,
)
from tickloom.sources.inputs import MarketData
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.outputs import Folder, output_folder, save
from tickloom.sources.partitioned import (
    BY_TIME,
    SINGLE_PARTITION,
    AppendOnlyTable,
    Layout,
    load_or_build_lookup_table,
)
from tickloom.streaming.micro_batches import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
)

_TIME_CONTEXT_SCHEMA = build_schema(time_id=LONG, **dict.fromkeys(TIME_CONTEXT, DOUBLE))
_ERROR_SCHEMA = build_schema(stock_id=LONG, n_rows=LONG, rmspe=DOUBLE, rmse=DOUBLE)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Score each incoming request once with the saved tree models and append it to `forecasts`.

    Features and context statistics are precomputed for every bucket with order book ticks, so
    forecasts do not depend on how requests are batched.
    """
    data = MarketData(spark, data_dir)
    models = SavedModels(data, model_dir)
    input_fingerprint = data.fingerprint("book_test", "trade_test", "stock_dictionary")
    model_fingerprint = models.fingerprint(["trees"])
    folder = output_folder(
        spark,
        output_dir,
        inputs=input_fingerprint,
        models=model_fingerprint,
        layout=layout,
    )
    features_table = load_or_build_lookup_table(
        folder / "features",
        FEATURE_TABLE_SCHEMA,
        BUCKET_KEY,
        layout,
        lambda: feature_table(data.book("test"), data.trades("test")),
    )
    time_stats_table = load_or_build_lookup_table(
        folder / "time_context",
        _TIME_CONTEXT_SCHEMA,
        ["time_id"],
        layout,
        lambda: context_stats(features_table.read(), "time_id"),
    )
    stock_stats_df = save(
        context_stats(features_table.read(), "stock_id"), folder / "stock_context"
    )
    forests = {"trees": list(models.load("trees").values())}
    dictionary = models.dictionary("trees")
    schema = build_schema(REQUEST_SCHEMA, target=DOUBLE)
    forecasts_table = AppendOnlyTable(folder / "forecasts", schema, BUCKET_KEY, layout)

    def score_batch(requests_df: DataFrame, batch_label: str) -> None:
        df = attach_features(
            forecasts_table.unseen(requests_df), features_table.near(requests_df)
        )
        df = attach_context(df, time_stats_table.near(requests_df), stock_stats_df)
        scored_df = with_fold_forecasts(
            select_tree_inputs(df, dictionary), [InputView(forests)]
        )
        forecasts_table.append(scored_df.withColumn("target", array_mean("trees")))

    run_stream(read_stream(data, "test_requests", pace), folder, pace, score_batch)
    return forecasts_table.read()


def _aggregate_errors_by_stock(parts: DataFrame) -> DataFrame:
    """Merge the partial error metrics in `parts` (rows of `_ERROR_SCHEMA`) into one row per stock."""
    pooled_metrics = {
        name: F.expr(f"sqrt(sum(n_rows * {name} * {name}) / sum(n_rows))")
        for name in ("rmspe", "rmse")
    }
    return aggregate(parts, ["stock_id"], {"n_rows": F.sum("n_rows")} | pooled_metrics)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    pace: Pace = AVAILABLE_NOW,
    layout: Layout = BY_TIME,
) -> DataFrame:
    """Track per-stock RMSPE and RMSE in `stock_errors`, using current volatility as the forecast.

    The `labels` table records the batch in which each label first arrived, so it is counted once.
    """
    data = MarketData(spark, data_dir)
    input_fingerprint = data.fingerprint("book_train")
    folder = output_folder(
        spark,
        output_dir,
        tracks="stock_errors",
        inputs=input_fingerprint,
        layout=layout,
    )
    volatility_table = load_or_build_lookup_table(
        folder / "bucket_volatility",
        build_schema(BUCKET_SCHEMA, rv=DOUBLE),
        BUCKET_KEY,
        layout,
        lambda: book_volatility(data.book("train")).select(*BUCKET_KEY, "rv"),
    )
    schema = build_schema(BUCKET_SCHEMA, target=DOUBLE, batch=STRING)
    labels_table = KeyedTable(folder / "labels", schema, BUCKET_KEY, layout)
    errors_table = KeyedTable(
        folder / "stock_errors", _ERROR_SCHEMA, ["stock_id"], SINGLE_PARTITION
    )

    def update_error_metrics(batch_df: DataFrame, batch_label: str) -> None:
        unseen_df = batch_df.dropDuplicates(BUCKET_KEY).join(
            labels_table.near(batch_df), BUCKET_KEY, "left_anti"
        )
        labels_table.upsert(
            batch_label, lambda: unseen_df.withColumn("batch", F.lit(batch_label))
        )
        new_labels_df = labels_table.near(batch_df).filter(
            F.col("batch") == batch_label
        )
        new_errors_df = new_labels_df.join(
            volatility_table.near(batch_df), BUCKET_KEY
        ).selectExpr(
            "stock_id",
            "1L AS n_rows",
            "(target - rv) / target AS rmspe",
            "target - rv AS rmse",
        )
        errors_table.upsert(
            batch_label,
            lambda: _aggregate_errors_by_stock(
                errors_table.read().union(new_errors_df)
            ),
        )

    stream_df = read_stream(data, "train_targets", pace).filter(is_valid_target())
    run_stream(stream_df, folder, pace, update_error_metrics)
    return errors_table.read()
