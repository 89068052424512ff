"""Check histogram-based tree growth against MLlib on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pytest import approx
from tickloom.models.boosting import BoostingSettings, FoldBooster, TreeTrainingData
from tickloom.models.validation import repartition_for_training

FEATURE_NAMES = ["x", "y"]
SETTINGS = BoostingSettings(
    trees=1, learning_rate=1, max_depth=3, l2_penalty=0, feature_share=1
)


@pytest.fixture(scope="module")
def data(spark) -> TreeTrainingData:
    df = spark.range(600, numPartitions=1).selectExpr(
        "0L AS stock_id",
        "id AS time_id",
        "int(id % 5 + 1) AS fold",
        "0 AS stock_id_idx",
        "array(double(id % 7), id % 11) AS features",
        "exp(id % 7 / 5 - id % 11 / 9 + rand(1) / 4 - 6) AS target",
    )
    return TreeTrainingData.of(df, FEATURE_NAMES, SETTINGS)


@pytest.mark.parametrize("partitions", [1, 3])
def test_tree_splits_match_mllib(data, partitions):
    (step,) = FoldBooster(
        data, 1, replace(SETTINGS, partition_rows=600 // partitions)
    ).all_steps()
    train_df = repartition_for_training(data.rows, partitions).where("fold != 1")
    train_df = train_df.withColumns(
        {
            "vector": array_to_vector(F.col("features")),
            "weight": F.expr("1 / target / target"),
        }
    )
    regressor = RandomForestRegressor(
        featuresCol="vector",
        labelCol="target",
        weightCol="weight",
        numTrees=1,
        bootstrap=False,
        subsamplingRate=SETTINGS.row_share,
        maxDepth=SETTINGS.max_depth,
        minInstancesPerNode=SETTINGS.min_leaf_rows,
        seed=int(np.random.default_rng([0, SETTINGS.seed]).integers(2**62)),
    )
    scored_pdf = regressor.fit(train_df).transform(train_df).drop("vector").toPandas()
    leaf_groups = scored_pdf.assign(ratio=1 / scored_pdf.target).groupby("prediction")[
        ["ratio", "weight"]
    ]
    expected = leaf_groups.transform("sum").eval("ratio / weight")
    actual = data.forest(step.nodes).predict(
        np.zeros(len(scored_pdf)), np.stack(scored_pdf.features)
    )
    assert expected.nunique() > 4 and actual == approx(expected.to_numpy(), rel=1e-9)


def test_single_partition_training_avoids_a_spark_job_per_tree_level(spark, data):
    sc = spark.sparkContext
    steps = FoldBooster(data, 1, SETTINGS).steps()
    next(steps)
    sc.setLocalProperty("spark.jobGroup.id", "second tree")
    try:
        next(steps)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        steps.close()
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup("second tree"))
        < SETTINGS.max_depth
    )
