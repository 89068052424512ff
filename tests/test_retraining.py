"""Check the tree retraining jobs against brute-force traversals of the trees they save."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import brute_force, markets
from tickloom.models.boosting import BoostingSettings
from tickloom.plans import context_sql, retraining
from tickloom.plans.preparation_sql import hashed_fold

SMALL_LEAF_SETTINGS = BoostingSettings(min_leaf_rows=2, max_depth=2, learning_rate=0.1)


def read_valid_rows(data_dir: str) -> dict[tuple, dict]:
    fold = hashed_fold("stock_id || '-' || time_id")
    source = context_sql.listed("train")
    query = f"(SELECT *, {fold} AS fold FROM {context_sql.with_context(source)} WHERE target > 0)"
    return brute_force.read_indexed_rows(query, data_dir)


def load_saved_trees(spark, model_dir) -> dict[int, list[dict]]:
    nodes_df = spark.read.parquet(str(model_dir / "trees" / "models"))
    return brute_force.group_trees_by_fold(nodes_df.toArrow().to_pylist())


def forecast(models: dict[int, list[dict]], row: dict) -> float:
    return sum(
        brute_force.find_leaf(tree, row)["leaf_value"] for tree in models[row["fold"]]
    )


def assert_report_matches(model_dir, models: dict, rows: dict[tuple, dict]) -> None:
    scored = pd.DataFrame(
        row | {"prediction": forecast(models, row)} for row in rows.values()
    )
    errors = [
        brute_force.rmspe(pdf.target, pdf.prediction)
        for _, pdf in scored.groupby("fold")
    ]
    report = pd.read_parquet(model_dir / "trees" / "fold_report").sort_values("fold")
    assert [*report.rmspe, report.mean_rmspe[0]] == approx([*errors, np.mean(errors)])


@pytest.fixture(scope="module")
def one_label_dir(tmp_path_factory, sample_dir) -> str:
    market = markets.make_edge_case_market() | {
        "train_targets": [(1, 3, 0.004), (2, 3, None)]
    }
    return markets.write(tmp_path_factory.mktemp("one_label"), market, sample_dir)


def test_continued_boosting_preserves_saved_trees_and_reuses_checkpoints(
    spark, odd_dir, tmp_path
):
    def boost(extra_trees: int):
        kwargs = {"further_trees": extra_trees, "settings": SMALL_LEAF_SETTINGS}
        return retraining.continue_boosted_trees(spark, odd_dir, tmp_path, **kwargs)

    boost(2)
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("progress/*/*/*.parquet")
    }
    actual = brute_force.index_by_bucket(boost(3).collect())
    rows = read_valid_rows(odd_dir)
    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes
    assert len(list(tmp_path.glob("progress/*/*/*.parquet"))) == len(mtimes) + 5 == 15

    base = brute_force.group_trees_by_fold(
        brute_force.read_rows("saved_trees", odd_dir)
    )
    for column, n_added in {
        "start_prediction": 0,
        "mid_prediction": 1,
        "prediction": 3,
    }.items():
        stage_dir = tmp_path / f"added={n_added}"
        models = load_saved_trees(spark, stage_dir) if n_added else base
        assert all(
            models[f][:100] == base[f] and len(models[f]) == 100 + n_added for f in base
        )
        expected = {key: forecast(models, row) for key, row in rows.items()}
        assert {key: row[column] for key, row in actual.items()} == approx(expected)
        assert_report_matches(stage_dir, models, rows)


def test_boosting_fold_without_training_rows_leaves_prediction_unchanged(
    spark, one_label_dir
):
    (row,) = retraining.continue_boosted_trees(
        spark, one_label_dir, further_trees=1
    ).collect()
    assert row.start_prediction == row.mid_prediction == row.prediction


def test_refitting_fold_without_training_rows_zeroes_leaf_values(spark, one_label_dir):
    (row,) = read_valid_rows(one_label_dir).values()
    leaves = retraining.compact_saved_trees(spark, one_label_dir).toPandas()
    fits_label = (leaves.fold != row["fold"]) & (leaves.tree == 0)
    assert list(leaves.leaf_value) == approx(list(0.004 * fits_label))
