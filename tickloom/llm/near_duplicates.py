"""Detect near-duplicate documents with HyperMinHash and verify them on full shingle sets.

1. Sketch every text in one scan. Texts with identical words collapse into one node, so exact
   duplicates add no further work.
2. Bucket nodes that match on a band of registers (LSH banding).
3. Within each bucket, form candidate clusters using the collision-corrected similarity estimate.
4. Split large clusters with an exact prefix filter on their rarest shingles, then shuffle only the
   candidates' texts. Every edge is verified on the full shingle sets.

Steps 3 and 4 emit spanning edges rather than all pairs, and split large groups into bounded blocks.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.components import connected_components, spanning_links
from tickloom.llm.hyperminhash import (
    BUCKETS,
    Banding,
    Sketches,
    exact_shingle_sets,
    compute_registers,
    shingle_sets,
)
from tickloom.llm.tables import (
    KEY,
    broadcast_if_small,
    select_keyed_text,
    packed,
    checkpoint_to_parquet,
    stored_briefly,
)
from tickloom.operators.joins import salted_join

_SKETCH_SCHEMA = (
    "doc_id long, doc_no long, text_hash long, "
    "n_shingles long, wording binary, registers binary, bands array<long>"
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching shingle sets with a Jaccard similarity of at least `percent` / 100.

    A pair exactly at the threshold shares no band with probability `miss_rate`, and is skipped if
    its estimate is more than `deviations` standard deviations too low. A block holds about
    `block_documents` documents or `block_shingles` shingles; block sizes do not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5
    deviations: float = 5.0
    block_documents: int = 1024
    block_shingles: int = 400_000


def _compute_sketches(
    settings: NearDuplicateSettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    banding = Banding(settings.percent / 100, settings.miss_rate)
    for chunk in batches.pieces(rows):
        registers = compute_registers(
            *shingle_sets(chunk["text"], settings.shingle_words)
        )
        bands = banding.keys(registers)
        row_offsets = np.arange(len(chunk) + 1)
        words = batches.spaced_words(chunk["text"])
        normalized_texts = pc.binary_join(
            batches.list_array(words.offsets, words.spelled()), b" "
        )
        sketches = {
            "n_shingles": np.diff(exact_shingle_sets(words, settings.shingle_words)[1]),
            "wording": [
                hashlib.sha256(text).digest() for text in normalized_texts.to_pylist()
            ],
            "registers": batches.binary_array(
                registers.ravel(), row_offsets * registers[0].nbytes
            ),
            "bands": batches.list_array(row_offsets * bands.shape[1], bands.ravel()),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *KEY)} | sketches
        )


def _make_candidate_filter(
    settings: NearDuplicateSettings, batch: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate that flags rows whose sketches may meet the similarity threshold."""
    registers = (
        batches.flat_bytes(batch["registers"])[0].view(np.uint16).reshape(-1, BUCKETS)
    )
    sketches = Sketches(registers, batch["n_shingles"].to_numpy())
    return partial(sketches.may_reach, settings.percent / 100, settings.deviations)


class _Verifier:
    """Verify candidate pairs by exact Jaccard similarity on their full shingle sets."""

    def __init__(self, settings: NearDuplicateSettings, batch: pa.RecordBatch):
        self.may_link = _make_candidate_filter(settings, batch)
        words = batches.spaced_words(batch["text"])
        self.shingles, self.offsets = exact_shingle_sets(words, settings.shingle_words)
        self.is_member = np.zeros(self.shingles.max() + 1, bool)
        self.sizes = np.diff(self.offsets)
        self.percent = settings.percent

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        is_match = self.may_link(one, others)
        sizes = self.sizes[others[is_match]]
        other_shingles = self.shingles[
            batches.concat_ranges(self.offsets[others[is_match]], sizes)
        ]
        query_shingles = self.shingles[self.offsets[one] : self.offsets[one + 1]]
        self.is_member[query_shingles] = True
        overlap = np.add.reduceat(
            self.is_member[other_shingles], batches.lengths_to_offsets(sizes)[:-1]
        )
        self.is_member[query_shingles] = False
        is_match[np.flatnonzero(is_match)] = 100 * overlap >= self.percent * (
            len(query_shingles) + sizes - overlap
        )
        return is_match


def _candidate_clusters(
    sketches: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each node that has a candidate match, with its cluster id as `group`."""
    distinct_sketches = sketches.join(nodes, "node", "left_semi")
    node_buckets = distinct_sketches.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    candidate_buckets = checkpoint_to_parquet(
        buckets.filter("size > 1").groupBy("group").agg(F.min("bucket").alias("bucket"))
    )
    members = checkpoint_to_parquet(
        node_buckets.join(broadcast_if_small(candidate_buckets), "bucket").select(
            "group", "node", F.lit(1 / settings.block_documents).alias("load")
        )
    )
    contents = sketches.select("node", "n_shingles", "registers")
    edges = spanning_links(members, contents, partial(_make_candidate_filter, settings))
    return _with_roots(connected_components(edges))


def _with_roots(roots: DataFrame) -> DataFrame:
    """Return components as `node` and `group`, adding each root as a member of its own group."""
    return roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
        "node", "group"
    )


def _compute_shingles(
    settings: NearDuplicateSettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.pieces(rows):
        hashes, offsets = shingle_sets(chunk["text"], settings.shingle_words)
        shingles = batches.list_array(offsets, hashes.view(np.int64))
        yield chunk.drop_columns("text").append_column("shingles", shingles)


def _regroup_by_prefix_filter(
    contents: DataFrame, settings: NearDuplicateSettings, members: DataFrame
) -> DataFrame:
    """Split groups without separating matches; return `node` and `group`, omitting singletons.

    With shingles sorted by ascending frequency, two sets can match only if a short prefix of the
    smaller overlaps a longer prefix of the larger (Xiao et al., 2008). Pages that share only a
    template have just their unique shingles in the short prefix, so they need no comparison.
    """
    percent = settings.percent
    join_keys = ["group", "shingle"]
    schema = "group long, node long, n_shingles long, shingles array<long>"
    texts = members.join(contents, "node").select("group", "node", "n_shingles", "text")
    with stored_briefly(
        texts.mapInArrow(partial(_compute_shingles, settings), schema)
    ) as shingled:
        exploded = shingled.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        rank_sql = "row_number() OVER (PARTITION BY node ORDER BY count, shingle) - 1"
        prefixes = checkpoint_to_parquet(
            salted_join(
                exploded, exploded.groupBy(*join_keys).count(), join_keys, "node"
            )
            .selectExpr("*", f"n_shingles - ({rank_sql}) AS rest")
            .filter(f"count > 1 AND 100 * rest >= {percent} * n_shingles")
            .selectExpr(
                *join_keys,
                "node",
                f"{100 + percent} * rest >= {2 * percent} * n_shingles short",
            )
        )
    shingle_roots = (
        prefixes.filter("short").groupBy(*join_keys).agg(F.min("node").alias("root"))
    )
    return _with_roots(
        connected_components(salted_join(prefixes, shingle_roots, join_keys, "node"))
    )


def _verified_components(
    docs: DataFrame,
    sketches: DataFrame,
    clusters: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the connected components of the edges verified on full shingle sets."""
    block_fraction = F.col("n_shingles") / settings.block_shingles
    load = F.least(
        F.greatest(block_fraction, F.lit(1 / settings.block_documents)), F.lit(1.0)
    )
    members = checkpoint_to_parquet(
        sketches.join(
            broadcast_if_small(checkpoint_to_parquet(clusters)), "node"
        ).select("group", "node", load.alias("load"), *KEY, "n_shingles", "registers")
    )
    texts = select_keyed_text(docs).join(
        broadcast_if_small(members.select(*KEY, "node")), KEY
    )
    contents = members.select("node", "n_shingles", "registers").join(
        texts.select("node", "text").dropDuplicates(["node"]), "node"
    )
    with stored_briefly(contents) as contents:
        members = members.select("group", "node", "load")
        verifier = partial(_Verifier, settings)
        regroup = partial(_regroup_by_prefix_filter, contents, settings)
        return connected_components(
            spanning_links(members, contents, verifier, regroup)
        )


def _assign_clusters(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each row's `doc_id`, `KEY`, `n_shingles` and cluster representative (`first`)."""
    sketched = select_keyed_text(docs).mapInArrow(
        partial(_compute_sketches, settings), _SKETCH_SCHEMA
    )
    with stored_briefly(
        sketched.withColumn("node", F.monotonically_increasing_id())
    ) as sketches:
        non_empty = sketches.filter("n_shingles > 0")
        empty = sketches.filter("n_shingles = 0")
        doc_key = F.struct(*KEY, "doc_id")
        nodes = checkpoint_to_parquet(
            non_empty.groupBy("wording").agg(
                F.expr("min(node) node"), F.min(doc_key).alias("own")
            )
        )
        clusters = _candidate_clusters(sketches, nodes, settings)
        roots = _verified_components(docs, sketches, clusters, settings)
        node_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        representatives = checkpoint_to_parquet(
            node_roots.groupBy("root").agg(F.min("own").alias("first"))
        )
        cluster_lookup = node_roots.join(representatives, "root").select(
            "wording", "first"
        )
        columns = ["doc_id", *KEY, "n_shingles"]
        assignments = non_empty.join(cluster_lookup, "wording").select(
            *columns, "first"
        )
        return checkpoint_to_parquet(assignments.union(empty.select(*columns, doc_key)))


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's cluster, and `kept` marks rows with that id.
    Text is split on ASCII whitespace and ASCII letters are lowercased. Texts that are null or have
    no words match nothing; all others are shingled in full. Duplicate rows get identical results.
    Null ids sort last, so `component_id` is null only if the cluster has no other id. Other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, settings).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of `near_duplicate_classes`.

    The row with the smallest id is kept. Ties are broken by text hash, and duplicate rows are
    returned once.
    """
    representative_keys = (
        _assign_clusters(docs, settings).select("first.*").select(*KEY)
    )
    return (
        packed(docs)
        .dropDuplicates(KEY)
        .join(representative_keys.distinct(), KEY)
        .select("row.*")
    )
