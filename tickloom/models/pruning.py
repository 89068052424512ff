"""Prune decision trees to their highest-gain splits."""

import heapq
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schema import TREE_NODE_SCHEMA

NODE_ARROW_SCHEMA = to_arrow_schema(TREE_NODE_SCHEMA)


class Node(NamedTuple):
    """A node table row without the `fold` and `tree` columns. Defaults to a leaf with value 0."""

    node: int
    kind: str = "leaf"
    feature: str = ""
    threshold: float = 0.0
    left_categories: Sequence[int] = ()
    missing_left: bool = False
    left_node: int = -1
    right_node: int = -1
    gain: float = 0.0
    leaf_value: float = 0.0


def node_table(fold: int, tree: int, nodes: Iterable[Node]) -> pa.Table:
    """Build an Arrow node table for a single tree."""
    return pa.Table.from_pylist(
        [dict(n._asdict(), fold=fold, tree=tree) for n in nodes], NODE_ARROW_SCHEMA
    )


def prune_tree(tree: Mapping[int, Node], max_leaves: int) -> list[Node]:
    """Prune a tree to at most `max_leaves` leaves, expanding best-first by gain from the root.

    Ties are broken by lowest node ID. Node IDs are preserved, and all leaf values are reset to 0.
    """
    retained_nodes, split_heap = {0: Node(0)}, []

    def push_if_split(node: Node) -> None:
        if node.kind != "leaf":
            heapq.heappush(split_heap, (-node.gain, node.node))

    push_if_split(tree[0])
    while split_heap and len(retained_nodes) < 2 * max_leaves - 1:
        split = tree[heapq.heappop(split_heap)[1]]
        retained_nodes[split.node] = split
        for child in (split.left_node, split.right_node):
            retained_nodes[child] = Node(child)
            push_if_split(tree[child])
    return sorted(retained_nodes.values())


def prune_trees(nodes_df: DataFrame, max_leaves: int) -> DataFrame:
    """Apply `prune_tree` to every tree in a node table."""

    def prune_group(tree: pa.Table) -> pa.Table:
        rows = tree.select(Node._fields).to_pylist()
        retained_nodes = prune_tree(
            {row["node"]: Node(**row) for row in rows}, max_leaves
        )
        return node_table(
            tree["fold"][0].as_py(), tree["tree"][0].as_py(), retained_nodes
        )

    return nodes_df.groupBy("fold", "tree").applyInArrow(prune_group, TREE_NODE_SCHEMA)
