"""Tests for stock correlations and clustering."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import markets
from tests.compare import assert_same_rows, run_sql
from tickloom.operators.comovement import pair_correlations
from tickloom.plans import profiles, profiles_sql
from tickloom.schema import LABEL_SCHEMA
from tickloom.sources.storage import local_table


def test_correlations_use_shared_time_ids_only(spark):
    series = {
        1: [1.0, 2.0, 3.0, 900.0],
        2: [7 + 1e-9, 7 + 2e-9, 7 + 3e-9, None],
        3: [0.1, 0.1, 0.1, 0.2],
        4: [None, None, None, 5.0],
    }
    rows = [
        (stock_id, time_id, x)
        for stock_id, values in series.items()
        for time_id, x in enumerate(values)
        if x
    ]
    pairs = pair_correlations(
        local_table(spark, rows, LABEL_SCHEMA), "target", block_rows=1
    )
    assert {row[:2]: row[2:] for row in pairs.collect()} == {
        (1, 2): (3, approx(1)),
        (1, 3): (4, approx(np.corrcoef(series[1], series[3])[0, 1])),
        (1, 4): (1, None),
        (2, 3): (3, None),
        (3, 4): (1, None),
    }


def test_clustering_converges_and_is_deterministic(spark, sample_dir, tmp_path):
    result = profiles.learn_stock_clusters(spark, sample_dir, tmp_path)
    assignments = result.toPandas().set_index("stock_id").sort_index()
    corr_matrix = pd.DataFrame(
        np.eye(len(assignments)), assignments.index, assignments.index
    )
    for pair in run_sql(profiles_sql.STOCK_CORRELATION, sample_dir).to_pylist():
        a, b = pair["stock_a"], pair["stock_b"]
        corr_matrix.loc[a, b] = corr_matrix.loc[b, a] = pair["correlation"] or 0
    centroids = corr_matrix.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(corr_matrix.to_numpy()[:, None] - centroids, axis=2)

    assert list(assignments.cluster.unique()) == [0, 1, 2, 3, 4]
    assert list(assignments.distance) == approx(distances.min(axis=1), abs=1e-6)
    assert list(pd.read_parquet(tmp_path / "stock_clusters.parquet")) == [
        "stock_id",
        "cluster",
    ]
    assert_same_rows(profiles.learn_stock_clusters(spark, sample_dir), result)


@pytest.mark.parametrize(
    ("slopes", "clusters"), [((1, 2, -1), [0, 0, 1]), ((1, 3), [0, 0])]
)
def test_identical_profiles_share_a_cluster(spark, tmp_path, slopes, clusters):
    labels = [
        (s, t, 0.1 + slope * t / 99) for s, slope in enumerate(slopes) for t in range(4)
    ]
    data_dir = markets.write(tmp_path, {"train_targets": labels})
    result = profiles.learn_stock_clusters(spark, data_dir)
    assert [row.cluster for row in sorted(result.collect())] == clusters
