"""End-to-end training tests: held-out accuracy, saved artifacts and resuming interrupted jobs."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import brute_force, markets
from tests.compare import assert_same_rows, run_sql
from tickloom.models.boosting import BoostingSettings
from tickloom.models.descent import DescentSettings
from tickloom.plans import (
    context_sql,
    preparation_sql,
    stores,
    tick_features_sql,
    tuning,
)

SMALL_TREE_SETTINGS = BoostingSettings(trees=3, learning_rate=0.7, max_depth=3)
SETTINGS = {
    "trees": SMALL_TREE_SETTINGS,
    "embedding": DescentSettings(max_epochs=8, patience=3, learning_rate=0.003),
    "autoencoder": DescentSettings(max_epochs=8, patience=3, learning_rate=0.005),
    "attentive": DescentSettings(max_epochs=8, patience=3, learning_rate=0.01),
}


@pytest.fixture(scope="module")
def store(spark, signal_dir, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("store")
    stores.build_feature_store(spark, signal_dir, store_dir)
    return store_dir


def assert_beats_baseline(
    out_of_fold: pd.DataFrame, data_dir: str, column: str = "prediction"
) -> None:
    labels = run_sql(f"SELECT * FROM {context_sql.USABLE_LABELS}", data_dir).to_pandas()
    assert len(out_of_fold) == len(labels) == len(out_of_fold.merge(labels))
    error = brute_force.rmspe(out_of_fold.target, out_of_fold[column].to_numpy())
    assert error < 0.6 * brute_force.best_constant_rmspe(labels.target)


def assert_follows_volatility(scores: pd.DataFrame, data_dir: str, column: str) -> None:
    realized_vol = run_sql(
        f"SELECT * FROM {tick_features_sql.volatility('book_test')}", data_dir
    )
    joined = scores.merge(realized_vol.to_pandas())
    assert len(scores) == len(joined) + 1 and np.isfinite(scores[column]).all()
    assert joined[column].rank().corr(joined.rv.rank()) > 0.8
    assert 0.7 < np.median(joined[column] / joined.rv) < 1.3


def copy_without(patterns, source: Path, destination: Path) -> None:
    shutil.copytree(source, destination, ignore=shutil.ignore_patterns(*patterns))


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_early_stopping_respects_patience(spark, signal_dir, store, tmp_path):
    settings = BoostingSettings(trees=30, learning_rate=1.0, max_depth=4)
    curve = tuning.boosted_trees_early_stopping(
        spark, signal_dir, tmp_path, store, settings, 2
    )
    curve = curve.toPandas().sort_values("round_no", ignore_index=True)
    best_round = curve.valid_rmspe.idxmin() + 1
    assert list(curve.round_no) == list(range(1, best_round + 3))
    assert list(curve.round_no[curve.is_best]) == [best_round]
    assert (
        pd.read_parquet(tmp_path / "early_stopping" / "model").tree.nunique()
        == best_round
    )


def test_tuning_selects_lowest_mean_error(spark, signal_dir, store):
    settings = replace(SMALL_TREE_SETTINGS, trees=1)
    rows = tuning.tune_boosted_trees(
        spark, signal_dir, store, settings, (1, 3), (60,)
    ).collect()
    assert [(row.max_depth, row.is_best) for row in rows] == [(1, False), (3, True)]
    assert {row.n_rows for row in rows} == {721}
    assert all(row.mean_rmspe == approx(sum(row.fold_rmspe) / 5) for row in rows)


def test_cross_validation_does_not_leak_held_out_labels(
    spark, signal_dir, store, tmp_path
):
    fold_assignments = run_sql(preparation_sql.ASSIGN_TIME_FOLDS, signal_dir)
    folds = brute_force.index_by_bucket(fold_assignments.to_pylist())
    market = markets.make_signal_market()
    market["train_targets"] = [
        (*key, 0.5 if folds.get(tuple(key), {}).get("fold") == 2 else target)
        for *key, target in market["train_targets"]
    ]
    original_df, perturbed_df = (
        tuning.leak_free_cross_validation(
            spark, data_dir, None, store, SMALL_TREE_SETTINGS
        )
        for data_dir in (signal_dir, markets.write(tmp_path, market))
    )
    assert_beats_baseline(original_df.toPandas(), signal_dir)
    assert all(
        folds[row.stock_id, row.time_id]["fold"] == row.fold
        for row in original_df.collect()
    )
    assert_same_rows(
        *(df.where("fold = 2").drop("target") for df in (original_df, perturbed_df))
    )
