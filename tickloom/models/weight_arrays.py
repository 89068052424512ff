"""Serialize models of any architecture as a table with one row per weight array."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.models.descent import Design
from tickloom.models.layers import Weights
from tickloom.operators.joins import fetch_small

MAX_ARRAYS = 2000


@dataclass(frozen=True)
class FittedDesign:
    """A model architecture and its trained weights."""

    design: Design
    weights: Weights

    @classmethod
    def from_arrays(
        cls, weights_pdf: pd.DataFrame, design_cls: type[Design]
    ) -> FittedDesign:
        arrays = map(np.reshape, weights_pdf["values"], weights_pdf["shape"])
        return cls(
            design_cls(**json.loads(weights_pdf["design"].iloc[0])),
            dict(zip(weights_pdf["name"], arrays)),
        )

    def to_arrays(self) -> pa.Table:
        columns = {
            "design": [json.dumps(asdict(self.design))] * len(self.weights),
            "name": list(self.weights),
            "shape": [list(array.shape) for array in self.weights.values()],
            "values": [array.ravel().astype(float) for array in self.weights.values()],
        }
        return pa.table(columns)

    def predict(self, stock_index: np.ndarray, features: np.ndarray) -> np.ndarray:
        return self.design.forward(stock_index, features, self.weights, {})[0]


def load_designs(
    weights_df: DataFrame, design_cls: type[Design]
) -> dict[int, FittedDesign]:
    """Load the fitted model for each fold from a table of weight arrays."""
    weights_pdf = fetch_small(weights_df, MAX_ARRAYS, "weight arrays").to_pandas()
    return {
        int(fold): FittedDesign.from_arrays(fold_pdf, design_cls)
        for fold, fold_pdf in weights_pdf.groupby("fold")
    }
