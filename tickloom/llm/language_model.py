"""Distributed training and document scoring for the maximum-entropy language model.

Texts are encoded once into a table partitioned by gradient step. Weights are checkpointed as a
table of shards. Each step replicates the weights to the tasks, which sum the exact derivatives over
their texts; Spark then tree-aggregates the sums by shard and updates each shard on the executors.
The model is therefore independent of the cluster, and the driver collects only the final weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.batches import (
    binary_array,
    flat_bytes,
    parent_indices,
    run_starts,
    run_sums,
)
from tickloom.llm.groups import map_groups
from tickloom.llm.maxent import ClassTree, MaxEnt, Shape, aligned_zeros
from tickloom.llm.tables import (
    RollingCheckpoint,
    checkpoint_to_parquet,
    stored_briefly,
    text_or_empty,
)
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.storage import local_table

_N_SHARDS = 64
_FAN_IN, _FAN_OUT = 64, 8
_SHARDS_PER_BATCH = 8
_N_FETCHES = 8
_TOKENS_PER_CHUNK = 1 << 20
_STATE_SCHEMA = "shard long, weights binary, recent binary"
_SHARD_SUMS_SCHEMA = "part long, shard long, sums binary"
_PARTIAL_SCORES_SCHEMA = "row long, doc_id long, n_rare int, log_counts double, n_tokens long, log_shares double"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training hyperparameters. Each of `epochs` passes is split into `steps` gradient steps.

    By default, `steps` scales with the corpus: 7 for a million tokens and 70 for a trillion. Each
    weight update is `rate` times the gradient, divided by the accumulated curvature plus `damping`.
    The curvature decays by a factor of `memory` per step. Each task sums the gradient over up to
    `task_tokens` tokens and keeps at most `shared_words` word strings in memory.
    """

    shape: Shape = Shape()
    epochs: int = 1
    steps: int | None = None
    rate: float = 0.6
    memory: float = 0.8
    damping: float = 2.0
    task_tokens: int = 4_000_000
    shared_words: int = 500_000

    @property
    def shard_size(self) -> int:
        return (1 << self.shape.weight_bits) // _N_SHARDS

    def steps_for(self, n_tokens: int) -> int:
        return self.steps or max(1, round(0.7 * n_tokens ** (1 / 6)))


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the trained weights of a model of the given `shape` over its leaves."""

    vocabulary: Vocabulary
    shape: Shape
    weights: np.ndarray

    def share(self) -> Broadcast:
        """Broadcast the leaf masses and weights. Their size is bounded by the settings."""
        sc = self.vocabulary.counts.sparkSession.sparkContext
        return sc.broadcast((self.vocabulary.leaves.masses, self.weights))


def _build_maxent(shape: Shape, shared: Broadcast) -> MaxEnt:
    masses, weights = shared.value
    aligned = aligned_zeros(len(weights))
    aligned[:] = weights
    return MaxEnt(shape, ClassTree(masses), aligned)


def _iter_chunks(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of encoded rows with their flat leaf ids and offsets. Texts are never split."""
    for batch in filter(len, rows):
        packed, byte_offsets = flat_bytes(batch["leaves"])
        leaves = packed.view(np.int32)
        offsets = byte_offsets // leaves.itemsize
        chunk_starts = run_starts(offsets[:-1] // _TOKENS_PER_CHUNK)
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            bounds = offsets[start : end + 1]
            yield batch[start:end], leaves[bounds[0] : bounds[-1]], bounds - bounds[0]


def _serialize_shards(shards: np.ndarray) -> pa.Array:
    return binary_array(shards.ravel(), np.arange(len(shards) + 1) * shards[0].nbytes)


def _sum_arrays_by_group(
    packed: pa.Array, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Sum each group's float32 arrays of length `size` element-wise, skipping nulls."""
    totals = np.zeros((len(offsets) - 1, size), np.float32)
    for group, value in zip(parent_indices(offsets), packed):
        if value.is_valid:
            totals[group] += np.frombuffer(value.as_buffer(), np.float32)
    return totals


def _replicate_weights(weights: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate every shard to each `part`, using a tree to limit the copies made per task."""
    if n_partitions == 1:
        return weights.withColumn("part", F.lit(0))
    n_sources = math.ceil(n_partitions / _FAN_OUT)
    sources = _replicate_weights(weights, n_sources)
    first = F.col("part") * _FAN_OUT
    if n_sources > 1:
        sources = sources.repartitionById(n_sources, "part")
    last = F.least(first + _FAN_OUT, F.lit(n_partitions)) - 1
    return sources.withColumn("part", F.explode(F.sequence(first, last)))


def _compute_task_gradients(
    shape: Shape, masses: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the derivatives over a task's texts. Weight shards must precede the texts in `rows`."""
    size = 1 << shape.weight_bits
    maxent = MaxEnt(shape, ClassTree(masses.value), aligned_zeros(size))
    shards = maxent.weights.reshape(_N_SHARDS, -1)
    sums = aligned_zeros(size, 2)
    for batch in rows:
        n_shards = len(batch) - batch["shard"].null_count
        for shard, values in zip(
            batch["shard"][:n_shards].to_pylist(), batch["weights"]
        ):
            shards[shard] = np.frombuffer(values.as_buffer(), np.float32)
        for _, leaves, offsets in _iter_chunks([batch[n_shards:]]):
            maxent.add_derivatives(leaves, offsets, sums)
    for shard, values in enumerate(sums.reshape(_N_SHARDS, 1, -1)):
        yield pa.record_batch({"shard": [shard], "sums": _serialize_shards(values)})


def _sum_shards(
    size: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = _serialize_shards(_sum_arrays_by_group(batch["sums"], offsets, 2 * size))
    yield batch.select(["part", "shard"]).take(offsets[:-1]).append_column("sums", sums)


def _update_shards(
    settings: LanguageModelSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    size = settings.shard_size
    weights, curvature_sum = (
        _sum_arrays_by_group(batch[name], offsets, size)
        for name in ("weights", "recent")
    )
    sums = _sum_arrays_by_group(batch["sums"], offsets, 2 * size)
    gradient, curvature = sums[:, ::2], sums[:, 1::2]
    # The absolute gradient term bounds the update when the model is confidently wrong.
    curvature_sum = settings.memory * curvature_sum + curvature + np.abs(gradient) / 4
    weights += settings.rate * gradient / (curvature_sum + settings.damping)
    shards = batch["shard"].take(offsets[:-1])
    yield pa.record_batch(
        {
            "shard": shards,
            "weights": _serialize_shards(weights),
            "recent": _serialize_shards(curvature_sum),
        }
    )


def _fetch_weights(state: DataFrame, shard_size: int) -> np.ndarray:
    shards = np.zeros((_N_SHARDS, shard_size), np.float32)
    for fetch_index in range(_N_FETCHES):
        for row in (
            state.filter(F.col("shard") % _N_FETCHES == fetch_index)
            .drop("recent")
            .collect()
        ):
            shards[row.shard] = np.frombuffer(row.weights, np.float32)
    return shards.ravel()


@dataclass(frozen=True)
class _TrainingPlan:
    """The partitioning of a training corpus into gradient steps, and of each step into tasks."""

    vocabulary: Vocabulary
    settings: LanguageModelSettings
    steps: int
    tasks: int

    @classmethod
    def of(cls, texts: DataFrame, settings: LanguageModelSettings) -> _TrainingPlan:
        vocabulary = Vocabulary.of(texts, settings.shared_words)
        n_steps = settings.steps_for(vocabulary.n_tokens)
        n_tasks = max(
            1, math.ceil(vocabulary.n_tokens / (n_steps * settings.task_tokens))
        )
        return cls(vocabulary, settings, n_steps, n_tasks)

    def dealt(self, texts: DataFrame, is_train: Column) -> DataFrame:
        """Encode the texts and assign each a `step` by hash, or -1 if not in the training set."""
        step = F.when(
            is_train, F.pmod(F.xxhash64("doc_id", "text"), self.steps)
        ).otherwise(-1)
        encoded = self.vocabulary.encode(
            texts.select("doc_id", step.alias("step"), "text")
        )
        n_partitions = F.when(F.col("step") < 0, self.steps * self.tasks).otherwise(
            self.tasks
        )
        keyed = encoded.withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "log_counts"), n_partitions)
        )
        return keyed.repartition(self.steps * self.tasks, "step", "part").drop("part")

    def _stepped(
        self, state: DataFrame, texts: DataFrame, masses: Broadcast
    ) -> DataFrame:
        """Return `state` after one gradient step on `texts`. Missing shards default to zeros."""
        settings, n_partitions = self.settings, self.tasks
        part = (
            F.pmod(F.xxhash64("doc_id", "log_counts"), n_partitions)
            .cast("int")
            .alias("part")
        )
        sums = (
            _replicate_weights(state.drop("recent"), n_partitions)
            .unionByName(texts.select(part, "leaves"), allowMissingColumns=True)
            .repartitionById(n_partitions, "part")
            .sortWithinPartitions(F.col("shard").isNull())
            .mapInArrow(
                partial(_compute_task_gradients, settings.shape, masses),
                "shard long, sums binary",
            )
            .withColumn("part", F.spark_partition_id())
        )
        while n_partitions > _FAN_IN:
            rekeyed = sums.withColumn("part", F.expr(f"part DIV {_FAN_IN}"))
            sum_fn = partial(_sum_shards, settings.shard_size)
            sums = map_groups(
                rekeyed,
                ["part", "shard"],
                sum_fn,
                _SHARD_SUMS_SCHEMA,
                _SHARDS_PER_BATCH,
            )
            n_partitions = math.ceil(n_partitions / _FAN_IN)
        state_and_sums = state.unionByName(sums.drop("part"), allowMissingColumns=True)
        update_fn = partial(_update_shards, settings)
        return map_groups(
            state_and_sums, ["shard"], update_fn, _STATE_SCHEMA, _SHARDS_PER_BATCH
        )

    def run(self, encoded: DataFrame) -> LanguageModel:
        # Weights compress poorly apart from zeros, so a heavier codec isn't worth the cost.
        spark = encoded.sparkSession
        settings = self.settings
        checkpoint = RollingCheckpoint("snappy")
        masses = spark.sparkContext.broadcast(self.vocabulary.leaves.masses)
        state = local_table(spark, [], StructType.fromDDL(_STATE_SCHEMA))
        for step in range(settings.epochs * self.steps):
            texts = encoded.filter(F.col("step") == step % self.steps)
            state = checkpoint.store(self._stepped(state, texts, masses))
        masses.destroy()
        weights = _fetch_weights(state, settings.shard_size)
        return LanguageModel(self.vocabulary, settings.shape, weights)


def _partial_scores(
    shape: Shape, shared: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    maxent = _build_maxent(shape, shared)
    log_masses = np.log10(shared.value[0])
    for chunk, leaves, offsets in _iter_chunks(rows):
        log_ratios = maxent.log10_chances(leaves, offsets) - log_masses[leaves]
        yield (
            chunk.drop_columns("leaves")
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column("log_shares", pa.array(run_sums(log_ratios, offsets)))
        )


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score encoded rows that have been checkpointed with row ids.

    A word's probability within its leaf is its add-one smoothed count divided by the leaf's mass.
    """
    vocabulary = model.vocabulary
    score_fn = partial(_partial_scores, model.shape, model.share())
    texts = encoded.selectExpr(
        "row", "doc_id", "size(rare) AS n_rare", "log_counts", "leaves"
    )
    rare_stats = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_seen"),
            F.expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_counts = F.expr("log_counts + coalesce(rare_log_counts, 0)")
    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    scored = texts.mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA).join(
        rare_stats, "row", "left"
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - n_rare + coalesce(n_seen, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def _with_row_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row", F.monotonically_increasing_id())


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Train a model on the full `text` of every row; `doc_id` is used only for partitioning.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null
    texts are treated as empty, and rows are not deduplicated. Words tied on frequency either all
    get their own leaf or none do. With empty input, every token maps to the single unknown word.
    Other columns are ignored.
    """
    plan = _TrainingPlan.of(_select_texts(docs), settings)
    with stored_briefly(
        plan.dealt(_select_texts(docs), F.lit(True)), ["step"]
    ) as encoded:
        return plan.run(encoded)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

    Both scores are log10 probabilities of the full text: `base_score` under an add-one smoothed
    unigram model, and `score` under `model`. `n_known` counts the tokens seen in training. A null
    or empty text has only the end-of-text token. Rows are scored independently, even with null or
    duplicate ids. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _score_encoded(
        checkpoint_to_parquet(
            _with_row_id(model.vocabulary.encode(_select_texts(docs)))
        ),
        model,
    )


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where `is_train` is true, then score all rows.

    Equivalent to `fit_language_model` followed by `score_documents`, but encodes the texts once.
    """
    texts = _select_texts(docs, is_train.alias("is_learned"))
    plan = _TrainingPlan.of(texts.filter("is_learned"), settings)
    encoded = checkpoint_to_parquet(
        _with_row_id(plan.dealt(texts, F.col("is_learned"))), ["step"]
    )
    model = plan.run(encoded)
    return model, _score_encoded(encoded, model)
