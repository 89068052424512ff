"""Load each family's saved fold models and use them to score a feature table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.metrics import array_mean, blend
from tickloom.models.attentive import AttentiveDesign
from tickloom.models.factorized import FactorizedDesign
from tickloom.models.forecasts import Model, InputView, with_fold_forecasts
from tickloom.models.networks import AutoencoderDesign, EmbeddingDesign, load_networks
from tickloom.models.trees import load_forests
from tickloom.models.weight_arrays import load_designs
from tickloom.operators.context import with_contexts
from tickloom.operators.feature_sets import (
    ALL_FEATURES,
    TREE_FEATURES,
    with_stock_index,
)
from tickloom.operators.folds import FOLDS
from tickloom.operators.joins import lookup_stock
from tickloom.operators.scaling import Normalizer
from tickloom.schema import (
    DICTIONARY_SCHEMA,
    NETWORK_UNIT_SCHEMA,
    NORMALIZER_SCHEMA,
    TREE_NODE_SCHEMA,
    WEIGHT_ARRAY_SCHEMA,
)
from tickloom.session import run_concurrently
from tickloom.sources.inputs import MarketData
from tickloom.sources.outputs import Folder
from tickloom.sources.storage import Location

# Weight of each model family in the standard blend.
BLEND_WEIGHTS = {"trees": 0.2, "embedding": 0.4, "autoencoder": 0.4}

DESIGNS = {
    design.family: design
    for design in (
        EmbeddingDesign,
        AutoencoderDesign,
        AttentiveDesign,
        FactorizedDesign,
    )
}
_SCHEMA_BY_FAMILY = {
    "trees": TREE_NODE_SCHEMA,
    "embedding": NETWORK_UNIT_SCHEMA,
    "autoencoder": NETWORK_UNIT_SCHEMA,
    "attentive": WEIGHT_ARRAY_SCHEMA,
    "factorized": WEIGHT_ARRAY_SCHEMA,
}


def _tree_matrix(places: list[int], features: np.ndarray) -> np.ndarray:
    return features.take(
        [places[ALL_FEATURES.index(name)] for name in TREE_FEATURES], axis=1
    )


def _network_matrix(
    places: list[int], normalizer: Normalizer, features: np.ndarray
) -> np.ndarray:
    matrix = features.take(places, axis=1)
    return normalizer.network_inputs(np.where(np.isnan(matrix), 0.0, matrix))


class SavedModels:
    """Models from a training job's output folder or, by default, the `saved_*` input tables."""

    def __init__(self, data: MarketData, model_dir: Folder = None):
        self.data = data
        self.folder = (
            None if model_dir is None else Location(data.spark, str(model_dir))
        )

    def _models_at(self, family: str) -> Location:
        if self.folder:
            return self.folder / family / "models"
        return self.data.locate(
            "saved_trees" if family == "trees" else "saved_networks"
        )

    def _normalizers_at(self, family: str) -> Location:
        if self.folder:
            return self.folder / family / "normalizers"
        return self.data.locate("saved_normalizers")

    def fingerprint(self, families: Sequence[str]) -> list:
        """Return fingerprints that distinguish these models from earlier ones at the same paths."""
        network_families = [family for family in families if family != "trees"]
        locations = [
            *map(self._models_at, families),
            *map(self._normalizers_at, network_families),
        ]
        return [location.fingerprint() for location in locations]

    def dictionary(self, family: str) -> DataFrame:
        """Read the stock index mapping that the family was trained with."""
        if self.folder:
            return (self.folder / family / "stock_dictionary").read(DICTIONARY_SCHEMA)
        return self.data.table("stock_dictionary")

    def normalizer(self, family: str) -> Normalizer:
        """Load the normalisers that a network family was trained with, for all 176 features."""
        return Normalizer.load(
            self._normalizers_at(family).read(NORMALIZER_SCHEMA), ALL_FEATURES
        )

    def by_inputs(self, families: Sequence[str]) -> list[list[str]]:
        """Group the families that share the same inputs."""
        groups = defaultdict(list)
        for family in families:
            groups[None if family == "trees" else self._normalizers_at(family)].append(
                family
            )
        return list(groups.values())

    def table(self, family: str) -> DataFrame:
        """Read the family's serialized models."""
        return self._models_at(family).read(_SCHEMA_BY_FAMILY[family])

    def load(self, family: str) -> dict[int, Model]:
        """Load the family's models keyed by fold, raising unless all five are present."""
        if family == "trees":
            models = load_forests(self.table(family), TREE_FEATURES)
        elif _SCHEMA_BY_FAMILY[family] is NETWORK_UNIT_SCHEMA:
            models = load_networks(self.table(family), family)
        else:
            models = load_designs(self.table(family), DESIGNS[family])
        if list(models) != list(FOLDS):
            raise ValueError(
                f"the saved {family} models have folds {list(models)}, not 1 to 5"
            )
        return models

    def fold_forecasts(self, df: DataFrame, families: Sequence[str]) -> DataFrame:
        """Score a feature table, adding one array of five fold forecasts per family.

        Trees keep missing values and networks fill them with zeros, so each gets its own context.
        Both contexts are added in one join, and all families are scored in one pass.
        """
        models_by_family = dict(
            zip(families, run_concurrently(self.data.spark, self.load, families))
        )
        fill_values = {
            family: None if family == "trees" else 0.0 for family in families
        }
        inputs_df, indices_by_fill = with_contexts(
            df, list(dict.fromkeys(fill_values.values()))
        )

        views = []
        for group in self.by_inputs(families):
            first_family = group[0]
            feature_indices = indices_by_fill[fill_values[group[0]]]
            if first_family == "trees":
                add_index = lookup_stock
                prepare = partial(_tree_matrix, feature_indices)
            else:
                normalizer = self.normalizer(first_family)
                add_index = with_stock_index
                prepare = partial(_network_matrix, feature_indices, normalizer)
            group_models = {
                family: list(models_by_family[family].values()) for family in group
            }
            views.append(
                InputView(group_models, prepare, index=f"{first_family}_index")
            )
            indexed_df = add_index(inputs_df, self.dictionary(first_family))
            inputs_df = indexed_df.withColumnRenamed("stock_id_idx", views[-1].index)
        return with_fold_forecasts(inputs_df, views)

    def blended_forecasts(
        self, df: DataFrame, weights: Mapping[str, float]
    ) -> DataFrame:
        """Add each family's mean forecast across folds, and their weighted sum as `blend`."""
        fold_forecasts_df = self.fold_forecasts(df, list(weights))
        means_df = fold_forecasts_df.withColumns(
            {family: array_mean(family) for family in weights}
        )
        return means_df.withColumn("blend", blend(weights))
