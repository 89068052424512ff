"""Range join of low-dimensional points within a single task, using a k-d tree (Bentley, 1975).

Points are rows of 16-bit integers with a norm of at most `SCALE`. Matching pairs are merged with
union-find as they are found, so memory usage does not grow with the number of pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import parent_indices, run_starts

SCALE = 1 << 14

_LEAF_POINTS = 128
_WALKS_AT_ONCE = 1 << 19
_VISITORS_AT_ONCE = 4096
# Upper bound on the float32 rounding error in a squared distance between two points.
_ROUNDING = 8192


class _Level(NamedTuple):
    """The split `axis` of each node in a level, with the node and child extents along that axis."""

    axis: np.ndarray
    extent: np.ndarray
    child_extent: np.ndarray


def _squared_gaps(
    values: np.ndarray, extent: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return (values - values.clip(*extent.take(nodes, axis=1))) ** 2


class KdTree:
    """A balanced k-d tree that stores `points` in leaf `order`, with leaves starting at `offsets`.

    Each node is split at the median of its highest-variance axis.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_POINTS):
        size = len(points)
        self.order = np.arange(size)
        self.offsets = np.array([0, size])
        self.levels = []
        boxes = np.stack([points.min(axis=0), points.max(axis=0)]).astype(np.int32)[
            :, None
        ]
        while size > max(leaf_size, 2) << len(self.levels):
            nodes = np.arange(len(self.offsets) - 1)
            point_nodes = parent_indices(self.offsets)
            sample_indices = np.linspace(
                self.offsets[:-1], self.offsets[1:] - 1, 64
            ).astype(int)
            axis = points[self.order[sample_indices]].var(axis=0).argmax(axis=1)
            values = points[self.order, axis[point_nodes]].astype(np.int32)
            sort_order = ((point_nodes << 16) + values).argsort(kind="stable")
            self.order = self.order[sort_order]
            values = values[sort_order]
            self.offsets = np.arange(2 * len(nodes) + 1) * size // (2 * len(nodes))
            child_extent = np.stack(
                [values[self.offsets[:-1]], values[self.offsets[1:] - 1]]
            )
            self.levels.append(_Level(axis, boxes[:, nodes, axis], child_extent))
            boxes = boxes.repeat(2, axis=1)
            boxes[:, np.arange(2 * len(nodes)), axis.repeat(2)] = child_extent
        self.points = points[self.order]

    def visits(self, reach: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf with batches of points, from it or later leaves, within `reach` of it."""
        point_leaves = parent_indices(self.offsets)
        depth = len(self.levels)
        stack = [
            (
                0,
                np.arange(len(point_leaves)),
                np.zeros_like(point_leaves),
                np.zeros(len(point_leaves), np.int32),
            )
        ]
        while stack:
            level, point, node, sq_dist = stack.pop()
            if len(point) > _WALKS_AT_ONCE:
                halves = np.array_split(node.argsort(kind="stable"), 2)
                stack += [
                    (level, point[half], node[half], sq_dist[half]) for half in halves
                ]
            elif level == depth:
                yield from self._by_leaf(point, node)
            else:
                split, frontier = self.levels[level], []
                values = self.points.take(
                    point * self.points.shape[1] + split.axis.take(node)
                )
                other_axes_sq_dist = sq_dist - _squared_gaps(values, split.extent, node)
                containing_node = point_leaves.take(point) >> (depth - level - 1)
                for child in (2 * node, 2 * node + 1):
                    sq_dist = other_axes_sq_dist + _squared_gaps(
                        values, split.child_extent, child
                    )
                    in_range = np.flatnonzero(
                        (sq_dist <= reach**2) & (child <= containing_node)
                    )
                    frontier.append(
                        (
                            point.take(in_range),
                            child.take(in_range),
                            sq_dist.take(in_range),
                        )
                    )
                stack.append((level + 1, *map(np.concatenate, zip(*frontier))))

    def _by_leaf(
        self, point: np.ndarray, leaf: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        sort_order = leaf.argsort(kind="stable")
        point, leaf = point[sort_order], leaf[sort_order]
        starts = run_starts(leaf, np.arange(len(leaf)) // _VISITORS_AT_ONCE)
        for leaf_id, candidates in zip(leaf[starts], np.split(point, starts[1:])):
            yield slice(*self.offsets[leaf_id : leaf_id + 2]), candidates


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(ancestors := parent[roots], roots):
        parent[nodes] = roots = ancestors
    return roots


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def cluster_within_radius(
    points: np.ndarray, reach: int, leaf_size: int = _LEAF_POINTS
) -> np.ndarray:
    """Connect points within distance `reach` and return the index of each point's component root.

    Pairs that exceed `reach` by no more than the rounding tolerance may also be connected.
    """
    tree = KdTree(points, leaf_size)
    parent = np.arange(len(points))
    # Append the squared norm and a constant 1, so one dot product gives a squared distance.
    augmented = np.ones((len(points), points.shape[1] + 2), np.float32)
    augmented[:, :-2] = tree.points
    augmented[:, -2] = np.einsum("ij,ij->i", augmented[:, :-2], augmented[:, :-2])
    for leaf, candidates in tree.visits(reach):
        leaf_matrix = np.vstack(
            [-2 * augmented[leaf, :-2].T, augmented[leaf, -1], augmented[leaf, -2]]
        )
        is_match = (
            augmented.take(candidates, axis=0) @ leaf_matrix <= reach**2 + _ROUNDING
        )
        if np.count_nonzero(is_match) > sum(is_match.shape):
            leaf_roots = _find_roots(parent, np.arange(leaf.start, leaf.stop))
            is_match &= _find_roots(parent, candidates)[:, None] != leaf_roots
        rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        _union(parent, candidates[rows], leaf.start + columns)
    roots = np.empty_like(parent)
    roots[tree.order] = tree.order[_find_roots(parent, np.arange(len(points)))]
    return roots
