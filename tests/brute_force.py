"""Brute-force reference implementations of the library's Spark and NumPy computations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import exp
from operator import itemgetter
from statistics import NormalDist

import numpy as np

from tests.compare import run_sql
from tickloom.plans import context_sql
from tickloom.plans.context_sql import ALL_NAMES

ACTIVATIONS = {
    "identity": lambda x: x,
    "sigmoid": lambda x: 1 / (1 + exp(-x)),
    "silu": lambda x: x / (1 + exp(-x)),
    "selu": lambda x: 1.050700987 * x if x > 0 else 1.758099341 * (exp(x) - 1),
}


def read_rows(table_expression: str, data_dir: str) -> list[dict]:
    return run_sql(f"SELECT * FROM {table_expression}", data_dir).to_pylist()


def index_by_bucket(rows) -> dict:
    return {(row["stock_id"], row["time_id"]): row for row in rows}


def read_indexed_rows(table_expression: str, data_dir: str) -> dict:
    joined = f"{table_expression} LEFT JOIN stock_dictionary USING (stock_id)"
    return index_by_bucket(read_rows(joined, data_dir))


def normal_score(value: float, knots: list[float]) -> float:
    left = bisect_left(knots, value)
    right = bisect_right(knots, value)
    if value <= knots[0]:
        quantile = 0
    elif value >= knots[-1]:
        quantile = 1
    elif left < right:
        quantile = (left + right - 1) / 2 / (len(knots) - 1)
    else:
        fraction = (value - knots[left - 1]) / (knots[left] - knots[left - 1])
        quantile = (left - 1 + fraction) / (len(knots) - 1)
    return NormalDist().inv_cdf(min(max(quantile, 1e-7), 1 - 1e-7))


def normalize_row(row: dict, normalizers: list[dict]) -> dict[str, float]:
    def scale_feature(normalizer: dict) -> float:
        score = normal_score(row[normalizer["feature"]], normalizer["knots"])
        return (
            2 * (score - normalizer["lo"]) / (normalizer["hi"] - normalizer["lo"]) - 1
        )

    return {
        normalizer["feature"]: scale_feature(normalizer) for normalizer in normalizers
    }


def group_trees_by_fold(nodes: list[dict]) -> dict[int, list[dict]]:
    """Return each fold's trees in order, with each tree as a mapping from node id to node."""
    folds = defaultdict(lambda: defaultdict(dict))
    for node in sorted(nodes, key=itemgetter("fold", "tree", "node")):
        folds[node["fold"]][node["tree"]][node["node"]] = node
    return {fold: list(trees.values()) for fold, trees in folds.items()}


def find_leaf(nodes: dict[int, dict], row: dict) -> dict:
    node = nodes[0]
    while node["kind"] != "leaf":
        value = row[node["feature"]]
        if value is None:
            go_left = node["missing_left"]
        elif node["kind"] == "numeric":
            go_left = value <= node["threshold"]
        else:
            go_left = value in node["left_categories"]
        node = nodes[node["left_node"] if go_left else node["right_node"]]
    return node


def prune_tree(tree: dict[int, dict], max_leaves: int) -> dict[int, dict]:
    leaves, splits = {0}, set()
    while len(leaves) < max_leaves and (
        splittable := [n for n in leaves if tree[n]["kind"] != "leaf"]
    ):
        best = max(splittable, key=lambda node_id: (tree[node_id]["gain"], -node_id))
        leaves ^= {best, tree[best]["left_node"], tree[best]["right_node"]}
        splits.add(best)
    return {
        n: tree[n] | ({"kind": "leaf"} if n in leaves else {})
        for n in sorted(leaves | splits)
    }


def refitted(
    trees: list[dict], rows: list[dict], learning_rate: float, l2_penalty: float
) -> list[tuple]:
    """Refit leaf values by boosting and return (fold, tree, node, row count, value) per leaf."""
    target = np.array([row["target"] for row in rows])
    leaves = []
    weight = 1 / target**2
    base_score = np.average(target, weights=weight)
    residual = target - base_score
    for tree in trees:
        leaf_ids = np.array([find_leaf(tree, row)["node"] for row in rows])
        for leaf in (node for node in tree.values() if node["kind"] == "leaf"):
            mask = leaf_ids == leaf["node"]
            value = (
                learning_rate
                * weight[mask]
                @ residual[mask]
                / (weight[mask].sum() + l2_penalty)
            )
            residual[mask] -= value
            leaf_value = value + base_score * (leaf["tree"] == 0)
            leaves.append(
                (leaf["fold"], leaf["tree"], leaf["node"], mask.sum(), leaf_value)
            )
    return leaves


def _predict_network(
    layers: dict[int, list[dict]], stock_input: list[float], features: list[float]
) -> float:
    values = stock_input
    for layer_index, units in layers.items():
        inputs = np.array(values + features if layer_index == 1 else values)
        values = [
            ACTIVATIONS[u["activation"]](u["bias"] + u["weights"] @ inputs)
            for u in units
        ]
    return values[0]


def fold_forecasts(data_dir: str, split: str) -> dict[tuple, dict[str, list[float]]]:
    """Return the five saved fold models' forecasts per model family for each bucket in `split`."""
    trees = group_trees_by_fold(read_rows("saved_trees", data_dir))
    networks = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for unit in read_rows("saved_networks ORDER BY fold, layer, unit", data_dir):
        unit["weights"] = np.array(unit["weights"])
        networks[unit["family"]][unit["fold"]][unit["layer"]].append(unit)
    normalizers = read_rows("saved_normalizers ORDER BY feature_no", data_dir)
    assert len(normalizers) == len(ALL_NAMES)

    nullable_rows = read_indexed_rows(
        context_sql.with_context(context_sql.listed(split)), data_dir
    )
    forecasts = {}
    for key, row in read_indexed_rows(
        context_sql.dense_features_sql(split), data_dir
    ).items():
        index, features = row["stock_id_idx"] or 0, list(
            normalize_row(row, normalizers).values()
        )
        stock_inputs = {
            "embedding": [float(i == index) for i in range(112)],
            "autoencoder": [index],
        }
        leaves = [
            [find_leaf(tree, nullable_rows[key]) for tree in fold]
            for fold in trees.values()
        ]
        forecasts[key] = {
            "trees": [sum(leaf["leaf_value"] for leaf in fold) for fold in leaves]
        }
        for family, stock_input in stock_inputs.items():
            folds = networks[family].values()
            forecasts[key][family] = [
                _predict_network(layers, stock_input, features) for layers in folds
            ]
    return forecasts


def rmspe(target, prediction) -> float:
    target = np.asarray(target)
    return float(np.sqrt(np.mean(((target - prediction) / target) ** 2)))


def best_constant_rmspe(target) -> float:
    target = np.asarray(target)
    return rmspe(target, np.sum(1 / target) / np.sum(1 / target**2))


def assert_within_rank_error(
    estimates, probabilities, values, relative_error: float = 0.001
) -> None:
    values, ranks = np.sort(values), np.asarray(probabilities) * (len(values) - 1)
    rank_error = relative_error * len(values) + 1
    lower_bound = values[
        np.clip(np.floor(ranks - rank_error), 0, len(values) - 1).astype(int)
    ]
    upper_bound = values[
        np.clip(np.ceil(ranks + rank_error), 0, len(values) - 1).astype(int)
    ]
    tolerance = 1e-10 + 1e-9 * np.abs(estimates)
    assert np.all(
        (lower_bound - tolerance <= estimates) & (estimates <= upper_bound + tolerance)
    )
    assert np.all(np.diff(estimates) >= 0)
