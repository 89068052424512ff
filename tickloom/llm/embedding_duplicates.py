"""Find near-duplicate embeddings with an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least `c` have a squared distance of at most `2 - 2c`. If
their coordinates are split into subspaces, at least one subspace stays within its proportional
share of that bound. A random rotation is applied first to balance the subspaces.

1. Range-join each subspace independently. Only node IDs and subspace coordinates are shuffled to
   the cells of a coarse grid, and a tree search finds the close pairs within each cell.
2. Merge the candidates from all subspaces into clusters. Tasks emit spanning links, not all pairs.
3. Shuffle full vectors only for cluster members, and compare each pair once by exact similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import binary_array, flat_bytes
from tickloom.llm.components import connected_components
from tickloom.llm.groups import assign_block, map_groups, tile_ids_for_block
from tickloom.llm.range_join import SCALE, cluster_within_radius
from tickloom.llm.tables import (
    broadcast_if_small,
    checkpoint_to_parquet,
    stored_briefly,
)
from tickloom.operators.joins import salted_join

_VECTOR_KEYS = ["label", "embedding"]
_CELL_KEYS = ["space", "subspace", "cell"]
_CELL_POINT_SCHEMA = (
    "space long, subspace long, cell long, reach long, node long, point binary"
)
_MAX_SUBSPACE_DIMENSIONS = 24
_MAX_BROADCAST_HASHES = 1_000_000
# Points near a split are replicated to both sides, so a split reduces cell size by less than 2x.
_REDUCTION_PER_SPLIT = 1.6


@dataclass(frozen=True)
class PigeonholeSettings:
    """Settings for the pigeonhole join. Only the inclusive threshold `min_cosine` affects results.

    Each subspace has up to `subspace_dimensions` coordinates. Its grid is split until the expected
    cell size is about `cell_vectors` points. Cells that still exceed twice that size, and clusters
    with more than `block_vectors` candidates, are processed two blocks at a time.
    """

    min_cosine: float = 0.98
    subspace_dimensions: int = 16
    cell_vectors: int = 200_000
    block_vectors: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.subspace_dimensions <= _MAX_SUBSPACE_DIMENSIONS:
            raise ValueError(
                f"a subspace can have 1 to {_MAX_SUBSPACE_DIMENSIONS} dimensions"
            )

    def subspace_count(self, dimensions: int) -> int:
        return math.ceil(dimensions / self.subspace_dimensions)

    def reach(self, width: int, dimensions: int) -> int:
        """Return the search radius for `width` coordinates, in grid units, padded for rounding."""
        per_axis = math.sqrt((2 - 2 * self.min_cosine) / dimensions) * SCALE + 1
        return math.ceil(per_axis * math.sqrt(width)) + 1


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def grid_cells(
    points: np.ndarray, n_splits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(row indices, cell IDs)` assigning each point to every cell within `radius / 2`.

    Each split divides one axis at 0. Two points within `radius` always share their midpoint's cell.
    """
    row_idx = np.arange(len(points))
    cell = np.zeros_like(row_idx)
    sq_dist = np.zeros_like(row_idx)
    for axis in range(min(n_splits, points.shape[1])):
        coord = points[row_idx, axis].astype(np.int64)
        cell = cell << 1 | (coord >= 0)
        neighbor_sq_dist = sq_dist + coord**2
        is_near = 4 * neighbor_sq_dist <= radius**2
        row_idx = np.append(row_idx, row_idx[is_near])
        cell = np.append(cell, cell[is_near] ^ 1)
        sq_dist = np.append(sq_dist, neighbor_sq_dist[is_near])
    return row_idx, cell


def _assign_cells(
    settings: PigeonholeSettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @cache
    def get_rotation(size: int) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(settings.seed).normal(size=(size, size))
        ).Q

    for batch in rows:
        grids = np.column_stack([batch["dimensions"], batch["halvings"]])
        for dimensions, n_splits in np.unique(grids, axis=0).tolist():
            group = batch.filter((grids == (dimensions, n_splits)).all(axis=1))
            rotated = np.rint(
                _l2_normalize(group["embedding"]) @ get_rotation(dimensions) * SCALE
            ).astype("i2")
            subspaces = np.array_split(
                rotated, settings.subspace_count(dimensions), axis=1
            )
            for subspace, points in enumerate(subspaces):
                radius = settings.reach(points.shape[1], dimensions)
                row_idx, cell = grid_cells(points, n_splits, radius)
                offsets = np.arange(len(row_idx) + 1) * points[0].nbytes
                yield pa.record_batch(
                    {
                        "space": group["space"].take(row_idx),
                        "subspace": np.full(len(row_idx), subspace),
                        "cell": cell,
                        "reach": np.full(len(row_idx), radius),
                        "node": group["node"].take(row_idx),
                        "point": binary_array(points[row_idx].ravel(), offsets),
                    }
                )


def _join_cells(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield spanning links `(node, root)` for the close pairs in each tile of a cell."""
    nodes = batch["node"].to_numpy()
    cluster_ids = np.arange(len(batch))
    for start, end in pairwise(offsets):
        points = (
            flat_bytes(batch["point"][start:end])[0]
            .view(np.int16)
            .reshape(end - start, -1)
        )
        cluster_ids[start:end] = start + cluster_within_radius(
            points, batch["reach"][start].as_py()
        )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, cluster_ids, nodes)
    yield pa.record_batch({"node": nodes, "root": min_nodes[cluster_ids]}).filter(
        nodes != min_nodes[cluster_ids]
    )


def _assign_tiles(
    rows: DataFrame, rows_to_count: DataFrame, keys: list[str], block_size: int
) -> DataFrame:
    """Assign each row a `block` and replicate it per `tile`, using group sizes from `rows_to_count`."""
    block_counts = rows_to_count.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_size).alias("n")
    )
    return (
        rows.join(
            broadcast_if_small(checkpoint_to_parquet(block_counts.filter("n > 1"))),
            keys,
            "left",
        )
        .fillna({"n": 1})
        .withColumn("block", assign_block("n"))
        .withColumn("tile", F.explode(tile_ids_for_block(F.col("block"), F.col("n"))))
        .drop("n")
    )


def _candidate_links(nodes: DataFrame, settings: PigeonholeSettings) -> DataFrame:
    """Return spanning links `(node, root)` for pairs that are close in at least one subspace."""
    nodes_with_dims = nodes.withColumn("dimensions", F.size("embedding"))
    spaces = nodes_with_dims.groupBy("label", "dimensions")
    spaces = spaces.agg(F.min("node").alias("space"), F.count("*").alias("n"))
    spaces = broadcast_if_small(checkpoint_to_parquet(spaces.filter("n > 1")))
    n_splits = F.ceil(F.log(_REDUCTION_PER_SPLIT, F.col("n") / settings.cell_vectors))
    vectors = nodes_with_dims.join(spaces, ["label", "dimensions"])
    vectors = vectors.withColumn("halvings", F.greatest(n_splits, F.lit(0)))

    def map_to_cells(rows: DataFrame) -> DataFrame:
        projected = rows.select("space", "dimensions", "halvings", "node", "embedding")
        return projected.mapInArrow(
            partial(_assign_cells, settings), _CELL_POINT_SCHEMA
        )

    limit = 2 * settings.cell_vectors
    tiled = _assign_tiles(
        map_to_cells(vectors),
        map_to_cells(vectors.filter(F.col("n") > limit)),
        _CELL_KEYS,
        limit,
    )
    keys = [*_CELL_KEYS, "tile"]
    return map_groups(
        tiled.drop("block"), keys, _join_cells, "node long, root long", 10_000
    )


def _tile_links(
    vectors: np.ndarray,
    copies: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare `left` and `right` rows, returning each row's link count and lowest connected index."""
    adjacency = vectors[left] @ vectors[right].T >= min_cosine
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency, 1)
    n_rows = len(vectors)
    n_links = np.zeros(len(vectors), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency

    roots = np.arange(n_rows, dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for src, dst, matrix in ((left, right, adjacency), (right, left, adjacency.T)):
            min_neighbor_roots = np.where(matrix, roots[dst], n_rows).min(
                axis=1, initial=n_rows
            )
            roots[src] = np.minimum(roots[src], min_neighbor_roots)
        roots = roots[roots]
    return n_links, roots


def _verify_tiles(
    min_cosine: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the linked nodes of each tile, with their `n_links` and `root` within that tile."""
    tiles, blocks, copies = (
        batch[name].to_numpy() for name in ("tile", "block", "copies")
    )
    n_links, roots = np.zeros((2, len(batch)), np.int64)
    for start, end in pairwise(offsets):
        sides = (
            np.flatnonzero(blocks[start:end] == b)
            for b in divmod(tiles[start], 1 << 32)
        )
        vectors = _l2_normalize(batch["embedding"][start:end])
        n_links[start:end], tile_roots = _tile_links(
            vectors, copies[start:end], *sides, min_cosine
        )
        roots[start:end] = start + tile_roots
    columns = {
        "node": batch["node"],
        "root": batch["node"].take(roots),
        "n_links": n_links,
    }
    yield pa.record_batch(columns).filter(n_links > 0)


def _find_links(nodes: DataFrame, settings: PigeonholeSettings) -> DataFrame:
    """Return spanning links `(node, root)` between distinct vectors, with partial `n_links` counts."""
    with stored_briefly(_candidate_links(nodes, settings).distinct()) as candidates:
        clustered = connected_components(candidates).selectExpr(
            "node", "root AS cluster"
        )
    members = clustered.union(
        clustered.selectExpr("cluster AS node", "cluster").distinct()
    )
    vectors = nodes.select("node", "copies", "embedding")
    tiled = _assign_tiles(members, members, ["cluster"], settings.block_vectors).join(
        vectors, "node"
    )
    verify = partial(_verify_tiles, settings.min_cosine)
    schema = "node long, root long, n_links long"
    return checkpoint_to_parquet(map_groups(tiled, ["cluster", "tile"], verify, schema))


def _join_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Inner-join `rows` to `duplicates` on label and embedding, salting hot keys to avoid skew."""
    if duplicates.count() <= _MAX_BROADCAST_HASHES:
        hashes = F.broadcast(duplicates.select(F.xxhash64(*_VECTOR_KEYS).alias("hash")))
        rows = rows.join(
            hashes, F.xxhash64(*_VECTOR_KEYS) == F.col("hash"), "left_semi"
        )
    return salted_join(rows, duplicates, _VECTOR_KEYS, "vec_id")


def embedding_classes(
    embeddings: DataFrame, settings: PigeonholeSettings = PigeonholeSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Only vectors with the same `label` and length are compared. `n_links` is the number of other
    rows linked directly, `component_id` is the smallest ID in the connected component, and `kept`
    is true when that is the row's own ID.

    A row has no links if its label is null, or if its `embedding` is null, empty, all zeros, or
    contains a null or non-finite value. Identical vectors, including duplicate rows, are
    deduplicated before the join and count as linked to each other. `component_id` is null only if
    every ID in the component is null. Other columns are ignored. Empty input gives empty output.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    element_type = "float" if is_float32 else "double"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    ).eqNullSafe(True)
    grouped = rows.filter(is_valid).groupBy(*_VECTOR_KEYS)
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = checkpoint_to_parquet(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    links = _find_links(nodes, settings)
    nodes_with_roots = checkpoint_to_parquet(
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links), "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "copies",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = checkpoint_to_parquet(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = nodes_with_roots.join(component_ids, "root")
    result_cols = ["n_links", "component_id"]
    duplicates = (
        nodes.filter("copies > 1")
        .join(components, "node")
        .select(*_VECTOR_KEYS, *result_cols)
    )
    return (
        _join_duplicates(rows.filter(is_valid), checkpoint_to_parquet(duplicates))
        .select("vec_id", *result_cols)
        .union(components.filter("copies = 1").select("first_id", *result_cols))
        .union(
            rows.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id AS component_id")
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
