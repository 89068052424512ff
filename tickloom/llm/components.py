"""Connected components: of a table of links, and of groups whose links are too many to list."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.groups import assign_block, map_groups, tile_ids_for_block
from tickloom.llm.tables import RollingCheckpoint, checkpoint_to_parquet

# Given a batch of members, a test of which of the rows `others` are linked with one row.
LinkPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]
]

_FEW_BLOCKS = 6


def connected_components(links: DataFrame) -> DataFrame:
    """From links `(node, root)`, each node that reaches a smaller one, with the smallest as `root`.

    In each step, a node takes its smallest neighbour as parent, skips to its grandparent and hands
    its other links up (Liu and Tarjan, 2019), so even long chains take few steps. A node's many
    neighbours are never gathered: they are joined with a stored table, so that join can be split.
    """
    ends = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    links = links.filter("node != root").select(*ends)
    parent_tables = RollingCheckpoint()
    link_tables = RollingCheckpoint()
    while True:
        parents = parent_tables.store(
            links.groupBy("node").agg(F.min("root").alias("parent"))
        )
        above = parents.selectExpr("node AS root", "parent AS above")
        moved = (
            links.join(parents, "node")
            .join(above, "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS node",
                "coalesce(above, root) AS root",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
        distinct = (
            moved.filter("node != root")
            .groupBy(*ends)
            .agg(F.expr("any(moved) AS moved"))
        )
        links = link_tables.store(distinct)
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def spanning_links(
    members: DataFrame,
    contents: DataFrame,
    link_test: LinkPredicateFactory,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Links `(node, root)` that connect all that `link_test` connects within each group.

    `members` has `group`, `node` and `load`, the share of a block that the node fills. `contents`
    has one row per `node` with what the test reads. Pairs are tested inside tasks and never listed.

    A group is dealt into blocks, and each block is searched together with the group's leader. That
    settles a group of near copies of any size in linear time. Only members that did not reach the
    leader then meet all the other blocks, so no link is lost to the dealing. That is quadratic, so
    where they fill many blocks, `regroup` first cuts the group into finer ones that part no link.
    """

    def search(placed: DataFrame, *carried: str) -> DataFrame:
        types = placed.select("node", "root", *carried).dtypes
        schema = ", ".join(f"`{name}` {kind}" for name, kind in types)
        work = partial(_traverse_tiles, link_test, carried)
        return checkpoint_to_parquet(
            map_groups(placed.join(contents, "node"), ["group", "tile"], work, schema)
        )

    sizes = members.groupBy("group").agg(
        F.expr("min(node) leader"), F.expr("ceil(sum(load)) n")
    )
    everywhere = F.expr("sequence(0L, n - 1)")
    own = F.array(assign_block("n"))
    blocks = members.join(checkpoint_to_parquet(sizes), "group").select(
        "*",
        F.explode(F.when(F.expr("node = leader"), everywhere).otherwise(own)).alias(
            "tile"
        ),
        F.col("node").alias("root"),
        F.expr("node = leader").alias("settled"),
    )
    found = search(blocks, "group", "leader", "load", "n")
    dealt = found.filter("n > 1").withColumn("settled", F.expr("root = leader"))
    links = found.select("node", "root")
    unsettled = dealt.filter("NOT settled")
    if unsettled.isEmpty():
        return links
    crowded = unsettled.groupBy("group").agg(F.sum("load").alias("open"))
    if (
        regroup
        and not (
            crowded := checkpoint_to_parquet(crowded.filter(f"open > {_FEW_BLOCKS}"))
        ).isEmpty()
    ):
        finer = regroup(members.join(crowded, "group", "left_semi"))
        finer = checkpoint_to_parquet(members.drop("group").join(finer, "node"))
        links = links.union(spanning_links(finer, contents, link_test))
        dealt = dealt.join(crowded, "group", "left_anti")
    return links.union(search(_explode_pending_tiles(dealt)))


def _explode_pending_tiles(dealt: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks in which at least one block is not settled."""
    members = dealt.filter("node != leader")
    sizes = members.groupBy("group").agg(
        F.expr("ceil(sum(if(settled, 0, load))) AS n_open"),
        F.expr("ceil(sum(if(settled, load, 0))) AS n_settled"),
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    tiles = F.when(
        F.col("settled"), tile_ids_for_block(n_open + assign_block(n_settled), n_open)
    ).otherwise(tile_ids_for_block(assign_block(n_open), n_open + n_settled))
    placed = members.join(checkpoint_to_parquet(sizes.filter(n_open > 0)), "group")
    return placed.select(
        "group", "node", "root", "settled", F.explode(tiles).alias("tile")
    )


def _traverse_tiles(
    link_test: LinkPredicateFactory,
    carried: tuple[str, ...],
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Walk each tile from its settled members, then from any member not yet reached."""
    is_linked = link_test(batch)
    roots = batch["root"].to_numpy().copy()
    settled = batch["settled"].to_numpy(zero_copy_only=False)
    for first, end in pairwise(offsets):
        rows = np.arange(first, end)
        reached = list(rows[settled[first:end]])
        waiting = rows[~settled[first:end]]
        while len(waiting):
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
                continue
            row = reached.pop()
            linked = is_linked(row, waiting)
            roots[waiting[linked]] = roots[row]
            reached.extend(waiting[linked])
            waiting = waiting[~linked]
    yield batch.select(["node", *carried]).add_column(1, "root", pa.array(roots))
