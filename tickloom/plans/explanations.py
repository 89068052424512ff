"""Explain saved models with per-forecast feature contributions and feature ablation.

Models are loaded from the input directory's `saved_*` tables or `model_dir`, without refitting.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.metrics import is_valid_target
from tickloom.models.contributions import with_contributions
from tickloom.models.ensemble import SavedModels
from tickloom.models.reliance import feature_reliance
from tickloom.operators.feature_sets import (
    ALL_FEATURES,
    TREE_INPUTS,
    dense_inputs,
    tree_inputs,
)
from tickloom.operators.scaling import normalize
from tickloom.plans.splits import load_listed_features
from tickloom.schema import BUCKET_KEY
from tickloom.sources.inputs import TEST_TABLES, TRAIN_TABLES, MarketData
from tickloom.sources.outputs import Folder, load_or_build, output_folder
from tickloom.sources.storage import materialize

_NETWORK_FAMILIES = ("embedding", "autoencoder")


def explain_tree_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    feature_store: Folder = None,
) -> DataFrame:
    """Decompose the saved trees' forecast for each request into per-feature contributions.

    `baseline` is the mean forecast over all requests, and each row's 104 `contributions` sum to
    `target - baseline`. The result is saved to `explanations`, and `input_names.json` lists the
    feature names in contribution order.
    """
    data = MarketData(spark, data_dir)
    models = SavedModels(data, model_dir)
    folder = output_folder(
        spark,
        output_dir,
        inputs=data.fingerprint(*TEST_TABLES, "stock_dictionary"),
        models=models.fingerprint(["trees"]),
        feature_store=feature_store,
    )

    def compute_contributions() -> DataFrame:
        forests = list(models.load("trees").values())
        test_features = load_listed_features(data, "test", feature_store)
        inputs = materialize(tree_inputs(test_features, models.dictionary("trees")))
        return with_contributions(inputs, forests).selectExpr(
            *BUCKET_KEY, "row_id", "prediction AS target", "baseline", "contributions"
        )

    (folder / "input_names.json").publish_text(json.dumps(TREE_INPUTS, indent=2))
    return load_or_build(folder / "explanations", compute_contributions)


def _compute_feature_reliance(
    models: SavedModels, train_features: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Compute `feature_reliance` for families that share normalisers and a stock dictionary."""
    networks = {family: list(models.load(family).values()) for family in families}
    normalizer = models.normalizer(families[0])
    valid_df = dense_inputs(train_features, models.dictionary(families[0])).filter(
        is_valid_target()
    )
    inputs = materialize(normalize(valid_df, normalizer, network_order=True))
    feature_names = [ALL_FEATURES[index] for index in normalizer.network_order]
    return feature_reliance(inputs, networks, feature_names)


def network_feature_reliance(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    model_dir: Folder = None,
    feature_store: Folder = None,
) -> DataFrame:
    """Measure each saved network family's RMSPE increase on labelled rows per ablated feature.

    A feature is ablated by fixing its normalised value at its mean. Features with a near-zero or
    negative `increase` are candidates for removal. The result is saved to `reliance`.
    """
    data = MarketData(spark, data_dir)
    models = SavedModels(data, model_dir)
    folder = output_folder(
        spark,
        output_dir,
        inputs=data.fingerprint(*TRAIN_TABLES, "stock_dictionary"),
        models=models.fingerprint(_NETWORK_FAMILIES),
        feature_store=feature_store,
    )

    def compute_reliance() -> DataFrame:
        train_features = load_listed_features(data, "train", feature_store)
        family_groups = models.by_inputs(_NETWORK_FAMILIES)
        return reduce(
            DataFrame.union,
            [
                _compute_feature_reliance(models, train_features, group)
                for group in family_groups
            ],
        )

    return load_or_build(folder / "reliance", compute_reliance)
