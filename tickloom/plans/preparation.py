"""Prepare features for training: stock encoding, scaling, vector assembly, weights and folds."""

from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.matrices import name_at
from tickloom.functions.metrics import relative_error_weight, is_valid_target
from tickloom.models.stages import fold_pipelines
from tickloom.operators import scaling
from tickloom.operators.encoding import index_stocks, one_hot_stock
from tickloom.operators.feature_sets import ALL_FEATURES, dense_features, dense_inputs
from tickloom.operators.folds import FOLD_SEEDS, FOLDS, hash_fold, shuffled_folds
from tickloom.operators.joins import fetch_small
from tickloom.operators.quantiles import approximate_knots, exact_knots
from tickloom.plans.splits import union_splits, load_listed_features, union_with_source
from tickloom.schema import BUCKET_KEY, DICTIONARY_SCHEMA, DOUBLES
from tickloom.session import run_concurrently
from tickloom.sources.inputs import TRAIN_TABLES, MarketData
from tickloom.sources.outputs import Folder, load_or_build, output_folder, save
from tickloom.sources.storage import materialize


def fit_stock_dictionary(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Index the labelled stocks for new models and save the mapping as `stock_dictionary.parquet`.

    Returns each stock's new index alongside its index in the existing dictionary.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint("train_targets"))
    stocks = (
        data.spine("train").groupBy("stock_id").agg(F.count("*").alias("n_buckets"))
    )
    indexed_df = materialize(index_stocks(stocks))
    save(
        indexed_df.select(*DICTIONARY_SCHEMA.names), folder / "stock_dictionary.parquet"
    )
    old_dictionary = data.table("stock_dictionary").withColumnRenamed(
        "stock_id_idx", "old_idx"
    )
    return indexed_df.join(old_dictionary, "stock_id", "left").select(
        "stock_id", "stock_id_idx", "old_idx", "n_buckets"
    )


def encode_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled bucket's stock as a categorical index and a one-hot vector."""
    data = MarketData(spark, data_dir)
    return one_hot_stock(
        data.spine("train").select(*BUCKET_KEY), data.table("stock_dictionary")
    )


def _load_or_fit_knots(
    data: MarketData, output_dir: Folder, fit_fn: Callable[..., DataFrame], **settings
) -> DataFrame:
    fingerprint = data.fingerprint(*TRAIN_TABLES)
    folder = output_folder(data.spark, output_dir, inputs=fingerprint, **settings)

    def build_knots() -> DataFrame:
        df = materialize(
            dense_features(load_listed_features(data, "train")).select("features")
        )
        return fit_fn(df, **settings).withColumn(
            "feature", name_at(ALL_FEATURES, "feature_no")
        )

    knots = load_or_build(folder / "knots", build_knots).selectExpr(
        "feature",
        "greatest(size(knots) - 1, 1) AS steps",
        "posexplode(knots) AS (knot_no, knot)",
    )
    return knots.selectExpr("feature", "knot_no", "knot_no / steps AS level", "knot")


def quantile_knots(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Compute up to 2,000 exact quantiles per neural network feature and save them in `knots`."""
    return _load_or_fit_knots(MarketData(spark, data_dir), output_dir, exact_knots)


def approx_quantile_knots(
    spark: SparkSession, data_dir: str, output_dir: Folder = None, error: float = 0.001
) -> DataFrame:
    """Approximate `quantile_knots` within rank error `error`, using sketches to avoid a shuffle."""
    return _load_or_fit_knots(
        MarketData(spark, data_dir), output_dir, approximate_knots, error=error
    )


def normalize_training_features(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Map training features to a normal distribution scaled to [-1, 1] and save `normalizers`."""
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))
    df = materialize(
        dense_inputs(
            load_listed_features(data, "train"), data.table("stock_dictionary")
        )
    )
    normalizers = save(
        scaling.fit_normalizers(df, ALL_FEATURES), folder / "normalizers"
    )
    if not normalizers.isEmpty():
        df = scaling.normalize(df, scaling.Normalizer.load(normalizers, ALL_FEATURES))
    return df.select(*BUCKET_KEY, "stock_id_idx", "features")


def normalize_within_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    feature_store: Folder = None,
) -> DataFrame:
    """Normalise each time fold using normalisers fitted on the other folds' `n_fit_rows` rows.

    Only rows with a valid target are included. Each fold's normalisers are saved in
    `normalizers/fold=N` and can be loaded with `PipelineModel.load`. The features are null if all
    other folds are empty.
    """
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))
    valid_df = dense_features(
        load_listed_features(data, "train", feature_store)
    ).filter(is_valid_target())
    df = materialize(
        valid_df.select(*BUCKET_KEY, hash_fold(["time_id"]).alias("fold"), "features")
    )
    fold_sizes = Counter(dict(df.groupBy("fold").count().collect()))

    def fit_and_save(path: str) -> None:
        pipelines = fold_pipelines(df)
        run_concurrently(
            spark, lambda fold: pipelines[fold].save(f"{path}/fold={fold}"), pipelines
        )

    def normalize_fold(fold: int) -> DataFrame:
        n_fit_rows = fold_sizes.total() - fold_sizes[fold]
        fold_df = df.filter(f"fold = {fold}").selectExpr(
            *BUCKET_KEY, "fold", f"{n_fit_rows}L AS n_fit_rows", "features"
        )
        if not n_fit_rows:
            return fold_df.withColumn("features", F.lit(None).cast(DOUBLES))
        return PipelineModel.load(
            (folder / "normalizers" / f"fold={fold}").uri
        ).transform(fold_df)

    if fold_sizes:
        (folder / "normalizers").publish(fit_and_save)
    return reduce(DataFrame.union, run_concurrently(spark, normalize_fold, FOLDS))


def normalize_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved normalisers to the test features to produce the saved networks' inputs."""
    data = MarketData(spark, data_dir)
    normalizer = scaling.Normalizer.load(data.table("saved_normalizers"), ALL_FEATURES)
    df = dense_inputs(
        load_listed_features(data, "test"), data.table("stock_dictionary")
    )
    return scaling.normalize(df, normalizer).select(
        *BUCKET_KEY, "stock_id_idx", "features"
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Min-max scale both splits, mapping the training range (saved in `extremes`) to [-1, 1]."""
    data = MarketData(spark, data_dir)
    folder = output_folder(spark, output_dir, inputs=data.fingerprint(*TRAIN_TABLES))

    def load_split_features(split: str) -> DataFrame:
        return dense_features(load_listed_features(data, split)).select(
            *BUCKET_KEY, "features"
        )

    df = union_splits(spark, load_split_features)
    min_max_df = scaling.fit_extremes(df.filter("split = 'train'"), ALL_FEATURES)
    return scaling.minmax_scale(df, save(min_max_df, folder / "extremes"), ALL_FEATURES)


def assemble_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Write a model-agnostic training `matrix` of features, labels and sample weights.

    Only rows with a valid target are included. Vectors follow the saved normalisers' feature
    order, which is recorded in `feature_names`.
    """
    data = MarketData(spark, data_dir)
    fingerprint = data.fingerprint(
        *TRAIN_TABLES, "stock_dictionary", "saved_normalizers"
    )
    folder = output_folder(spark, output_dir, inputs=fingerprint)
    names_df = data.table("saved_normalizers").select("feature_no", "feature")
    order = fetch_small(names_df, len(ALL_FEATURES), "feature names").sort_by(
        "feature_no"
    )["feature"]
    feature_exprs = ", ".join(
        f"features[{ALL_FEATURES.index(name)}]" for name in order.to_pylist()
    )

    def build_matrix() -> DataFrame:
        df = dense_inputs(
            load_listed_features(data, "train"), data.table("stock_dictionary")
        )
        return df.filter(is_valid_target()).select(
            *BUCKET_KEY,
            "stock_id_idx",
            F.expr(f"array({feature_exprs}) AS features"),
            "target",
            relative_error_weight().alias("weight"),
        )

    save(names_df, folder / "feature_names")
    return load_or_build(folder / "matrix", build_matrix)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buckets with valid labels to five equal-sized, shuffled folds per model family."""
    buckets = MarketData(spark, data_dir).usable_labels().select(*BUCKET_KEY)
    folds = {
        family: shuffled_folds(buckets, seed) for family, seed in FOLD_SEEDS.items()
    }
    return union_with_source("family", folds)


def assign_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign folds grouped by time id, hashing it so assignments stay stable as data is added."""
    labels = MarketData(spark, data_dir).usable_labels()
    return labels.select(*BUCKET_KEY, hash_fold(["time_id"]).alias("fold"))
