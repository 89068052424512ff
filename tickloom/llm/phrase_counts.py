"""Count frequent phrases using a suffix tree built as independent subtrees.

The tree is partitioned vertically, as in ERA (Mansour et al., 2011):

1. Count suffixes by prefix. Extend a prefix one word at a time while its suffix count exceeds the
   memory budget.
2. Pack the prefixes into groups that fit the budget.
3. Truncate suffixes to the maximum phrase length, combine duplicates and shuffle them by group.
4. Build each group's subtrees independently and derive the counts from the leaf totals.

Infrequent phrases are filtered within their group. Only the nodes above the prefixes, which span
several groups, are aggregated afterwards. Prefixes are counted in hash slots to bound the plan's
size. A collision only puts two prefixes in the same group, since the trees compare actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.suffix_trees import Suffixes, build_tree_levels
from tickloom.llm.tables import shuffle_cleanup, checkpoint_to_parquet, text_or_empty
from tickloom.session import shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 1 << 21
_GROUPS_PER_PARTITION = 4
_SUFFIX_BATCH_SCHEMA = (
    "group long, lang binary, prefix_words long, words binary, counts binary"
)
_NODE_SCHEMA = "lang binary, phrase binary, n_words int, count long"


@dataclass(frozen=True)
class PhraseSettings:
    """Settings for counting phrases of up to `max_words` that occur at least `min_count` times.

    A group holds at most about `group_suffixes` suffixes (roughly 150 bytes each), or fewer to keep
    all tasks busy. `slots` is the number of hash slots per prefix length. Use several per group,
    as fewer slots mean more shared nodes. Neither setting affects results.
    """

    max_words: int = 3
    min_count: int = 10
    group_suffixes: int = 1_500_000
    slots: int = 1 << 17


def _prefix_slots(suffixes: Suffixes, n_slots: int) -> np.ndarray:
    """Return each suffix's hash slot per prefix length. Slot ids are unique across lengths."""
    slots = np.array(
        [hashes % np.uint64(n_slots) for hashes in suffixes.prefix_hashes()], np.int64
    )
    return slots + n_slots * np.arange(len(slots))[:, None]


@dataclass(frozen=True)
class Partitioning:
    """Suffix counts by prefix length and slot. Slots over `limit` use a longer prefix."""

    sizes: np.ndarray
    limit: int

    def slots(self, suffixes: Suffixes) -> np.ndarray:
        """Return the slot of each suffix's shortest prefix within `limit`, or else its longest."""
        slots_by_length = _prefix_slots(suffixes, self.sizes.shape[1])
        fits = self.sizes.take(slots_by_length) <= self.limit
        fits[-1] = True
        return slots_by_length[fits.argmax(axis=0), np.arange(fits.shape[1])]

    @cached_property
    def _starts(self) -> np.ndarray:
        effective_sizes = np.where(self.sizes > self.limit, 0, self.sizes)
        effective_sizes[-1] = self.sizes[-1]
        return batches.lengths_to_offsets(effective_sizes.ravel())

    def groups(self, suffixes: Suffixes, task: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the word depth from which only that group has its nodes.

        Slots are laid out contiguously and grouped by start offset in ranges of `limit` suffixes.
        A slot still oversized at maximum depth spans several groups, assigned round-robin by task.
        """
        slots = self.slots(suffixes)
        sizes = self.sizes.take(slots)
        is_split = sizes > self.limit
        offsets = self._starts[slots] + np.where(is_split, task * self.limit % sizes, 0)
        return offsets // self.limit, slots // self.sizes.shape[1] + 1 + is_split


def _count_prefixes(settings: PhraseSettings, rows: Batches) -> Batches:
    sizes = np.zeros(settings.max_words * settings.slots, np.int64)
    for chunk in batches.pieces(rows):
        slots = _prefix_slots(Suffixes.of(chunk, settings.max_words), settings.slots)
        np.add.at(sizes, slots.ravel(), 1)
    used_slots = np.flatnonzero(sizes)
    yield pa.record_batch({"slot": used_slots, "size": sizes[used_slots]})


def partition_prefixes(texts: DataFrame, settings: PhraseSettings) -> Partitioning:
    """Plan the partitioning by counting prefixes of all lengths in one scan of `lang`, `text`."""
    spark = texts.sparkSession
    sizes = np.zeros((settings.max_words, settings.slots), np.int64)
    partial_counts = texts.mapInArrow(
        partial(_count_prefixes, settings), "slot long, size long"
    )
    with shuffle_cleanup(spark):
        slots, totals = partial_counts.groupBy("slot").sum("size").toArrow().columns
    sizes.put(slots.to_numpy(), totals.to_numpy())
    balanced_size = int(sizes[0].sum()) // (
        _GROUPS_PER_PARTITION * shuffle_partitions(spark)
    )
    return Partitioning(sizes, max(min(settings.group_suffixes // 2, balanced_size), 1))


def _pack_suffixes(plan: Partitioning, depth: int, rows: Batches) -> Batches:
    """Yield each chunk's distinct suffixes and counts, batched by group, language and prefix."""
    for chunk in batches.pieces(rows, _CHUNK_BYTES):
        suffixes = Suffixes.of(chunk, depth)
        leaves = next(build_tree_levels(suffixes.paths))
        distinct = suffixes.take(leaves.examples)
        groups, prefix_words = plan.groups(distinct, TaskContext.get().partitionId())
        langs = distinct.paths[0]
        words = distinct.paths[1:]
        batch_ids, _ = pd.factorize(
            (groups * (depth + 2) + prefix_words) * len(chunk) + langs
        )

        # Sort each batch by first word to improve compression.
        order = np.argsort(batch_ids << 31 | words[0])
        offsets = batches.lengths_to_offsets(np.bincount(batch_ids))
        first_indices = order[offsets[:-1]]
        delimited_words = pc.binary_join_element_wise(suffixes.words, b"", b" ")
        word_bytes, word_offsets = batches.flat_bytes(
            delimited_words.take(words.T[order].ravel())
        )
        counts = leaves.totals[order].astype(np.uint32)
        yield pa.record_batch(
            {
                "group": groups[first_indices],
                "lang": suffixes.langs.take(langs[first_indices]),
                "prefix_words": prefix_words[first_indices],
                "words": batches.binary_array(
                    word_bytes, word_offsets[offsets * depth]
                ),
                "counts": batches.binary_array(counts, offsets * counts.itemsize),
            }
        )


def _subtree_nodes(settings: PhraseSettings, group: pa.Table) -> pa.Table:
    """Return a group's frequent nodes and its partial counts for the nodes above its prefixes."""
    suffix_batches = pa.concat_batches(group.to_batches())
    counts, offsets = batches.flat_bytes(suffix_batches["counts"])
    counts = counts.view(np.uint32)
    batch_ids = batches.parent_indices(offsets // counts.itemsize)
    word_bytes = batches.flat_bytes(suffix_batches["words"])[0]
    word_offsets = np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
    encoded_words = batches.binary_array(word_bytes, word_offsets).dictionary_encode()
    langs = suffix_batches["lang"].dictionary_encode()
    words = encoded_words.indices.to_numpy().reshape(-1, settings.max_words).T
    paths = np.array([langs.indices.to_numpy()[batch_ids], *words])
    suffixes = Suffixes(
        langs.dictionary, pc.binary_slice(encoded_words.dictionary, 0, -1), paths
    )

    is_word = pc.binary_length(suffixes.words).to_numpy() > 0
    prefix_words = suffix_batches["prefix_words"].to_numpy()[batch_ids]
    tables = []
    for n_words, suffix_indices, totals in build_tree_levels(paths, counts):
        keep_mask = (totals >= settings.min_count) | (
            prefix_words[suffix_indices] > n_words
        )
        if n_words:
            keep_mask &= is_word[paths[n_words, suffix_indices]]
        nodes = suffixes.take(suffix_indices[keep_mask])
        columns = {
            "lang": nodes.langs.take(nodes.paths[0]),
            "phrase": nodes.phrases(n_words),
            "n_words": np.full(keep_mask.sum(), n_words, np.int32),
            "count": totals[keep_mask],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def count_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return a checkpointed table of frequent phrases: `lang`, `phrase`, `n_words` and `count`.

    Texts of any length are split into segments on `.,;:!?` and line breaks, then into words on
    spaces and tabs, with ASCII letters lowercased. Occurrences may overlap but never span segments.
    The empty phrase holds the total word count. Null text is treated as empty and null `lang` as
    `und`. Duplicate rows are all counted, other columns are ignored, and empty input gives no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary")
    texts = docs.select(lang.alias("lang"), text_or_empty())
    plan = partition_prefixes(texts, settings)
    suffix_batches = texts.mapInArrow(
        partial(_pack_suffixes, plan, settings.max_words), _SUFFIX_BATCH_SCHEMA
    )
    nodes = suffix_batches.groupBy("group").applyInArrow(
        lambda group: _subtree_nodes(settings, group), _NODE_SCHEMA
    )
    counts = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent = counts.where(F.col("count") >= settings.min_count)
    return checkpoint_to_parquet(
        frequent.selectExpr("string(lang)", "string(phrase)", "n_words", "count")
    )
