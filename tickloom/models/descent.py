"""Data-parallel training: local gradient descent per partition, with model averaging per epoch.

An epoch is one pass over the rows for all folds. The current weights are broadcast; each partition
evaluates them on its validation rows, updates them on its training rows, and returns the result.
Results are averaged by tree aggregation, so only model-sized data is transferred, and momentum
across epochs compensates for the progress lost to averaging (Chen and Huo, ICASSP 2016). A task
depends only on its rows and the broadcast, so a failed task can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickloom.functions.matrices import to_matrix, to_vector
from tickloom.functions.metrics import optimal_scale_factor
from tickloom.models.layers import LayerOutput, Weights
from tickloom.models.validation import repartition_for_training
from tickloom.schema import DOUBLE, LONG, build_schema
from tickloom.sources.storage import cached

_TOTALS = {
    "trained": LONG,
    "train_squares": DOUBLE,
    "held_out": LONG,
    "held_out_squares": DOUBLE,
}
_REPORT = build_schema(fold=LONG, shard=LONG, **_TOTALS, flat=BinaryType())


class Design(Protocol):
    """A model architecture that can be trained by gradient descent."""

    family: str

    def initial_weights(self, rng: np.random.Generator, baseline: float) -> Weights:
        """Return random weights whose forecasts are close to `baseline`."""

    def forward(
        self, stock_index, matrix, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        """Return forecasts and a backward function that adds to `grads`. `rng` is training-only."""

    def export(self, weights: Weights) -> pa.Table:
        """Serialize a fitted model to a table."""


@dataclass(frozen=True)
class DescentSettings:
    """Hyperparameters for training with Adam on an RMSPE loss.

    patience: stop early after this many epochs without a lower validation error.
    plateau: multiply the learning rate by `decay` each time this many such epochs have passed.
    momentum: the fraction of one epoch's weight update that is added to the next.
    shard_rows: rows per partition. Cluster size does not affect the model.
    fan_in: the maximum number of partitions' weights that one task averages.
    """

    max_epochs: int = 100
    patience: int = 10
    learning_rate: float = 0.002
    plateau: int = 4
    decay: float = 0.2
    min_learning_rate: float = 1e-6
    momentum: float = 0.5
    batch_size: int = 256
    shard_rows: int = 50_000
    fan_in: int = 32
    seed: int = 42


class EpochMetrics(NamedTuple):
    """One point on a learning curve. Training error is accumulated per batch during the epoch."""

    epoch: int
    learning_rate: float
    train_rmspe: float
    valid_rmspe: float


@dataclass
class _FoldState:
    """Training state for one fold, with the weights stored as a flat vector.

    An epoch's weights are evaluated by the next epoch's job, so validation error lags by one epoch.
    """

    fold: int
    flat: np.ndarray
    learning_rate: float
    velocity: np.ndarray | float = 0.0
    best: np.ndarray | None = None
    curve: list[EpochMetrics] = field(default_factory=list)

    def advance(self, report: dict, settings: DescentSettings) -> bool:
        """Apply the report for the current weights and return whether training should continue."""
        stale_epochs = self._score_last_epoch(report) if self.curve else 0
        if stale_epochs >= settings.patience or len(self.curve) >= settings.max_epochs:
            return False
        train_rmspe = math.sqrt(report["train_squares"] / report["trained"])
        self.curve.append(
            EpochMetrics(len(self.curve) + 1, self.learning_rate, train_rmspe, math.inf)
        )
        delta = np.frombuffer(report["flat"], np.float32) - self.flat
        self.velocity = settings.momentum * self.velocity + delta
        self.flat = self.flat + self.velocity
        if stale_epochs and stale_epochs % settings.plateau == 0:
            decayed_lr = self.learning_rate * settings.decay
            self.learning_rate = max(decayed_lr, settings.min_learning_rate)
        return True

    def _score_last_epoch(self, report: dict) -> int:
        """Record the last epoch's validation error and return the epoch count since the best one."""
        valid_rmspe = math.sqrt(report["held_out_squares"] / max(report["held_out"], 1))
        self.curve[-1] = self.curve[-1]._replace(valid_rmspe=valid_rmspe)
        stale_epochs = (
            len(self.curve)
            - min(self.curve, key=lambda metrics: metrics.valid_rmspe).epoch
        )
        if not stale_epochs:
            self.best = self.flat
        return stale_epochs


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one float32 block to avoid converting the rows in every epoch."""
    for batch in batches:
        columns = [
            to_vector(batch[name]) for name in ("fold", "stock_id_idx", "target")
        ]
        block = np.column_stack([*columns, to_matrix(batch["features"])]).astype(
            np.float32
        )
        yield pa.record_batch({"height": [len(block)], "block": [block.tobytes()]})


def _shards(df: DataFrame, n_shards: int) -> RDD[np.ndarray]:
    """Build an RDD of NumPy blocks. Unlike a cached DataFrame, it reaches Python unconverted."""
    blocks = repartition_for_training(df, n_shards).mapInArrow(
        _pack_blocks, "height long, block binary"
    )
    return blocks.rdd.map(
        lambda row: np.frombuffer(row.block, np.float32).reshape(row.height, -1)
    )


@dataclass(frozen=True)
class _TrainingArrays:
    fold: np.ndarray
    stock_index: np.ndarray
    target: np.ndarray
    matrix: np.ndarray

    @classmethod
    def unpack(cls, blocks: list[np.ndarray]) -> _TrainingArrays:
        """Unpack blocks into contiguous arrays, so selecting a batch needs only plain copies."""
        fold, stock_index, target = np.concatenate(
            [block[:, :3] for block in blocks]
        ).T.copy()
        matrix = np.concatenate([block[:, 3:] for block in blocks])
        return cls(fold, stock_index.astype(int), target, matrix)


def _decode_floats(cell: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), np.float32)


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, alpha: float, scratch: np.ndarray
) -> None:
    """Update `average` in place by `alpha * (value - average)`, overwriting `scratch`."""
    np.subtract(value, average, out=scratch)
    scratch *= alpha
    average += scratch


@dataclass(frozen=True)
class _LocalTrainer:
    """Trains and evaluates a model on a single partition."""

    design: Design
    shapes: dict[str, tuple]
    settings: DescentSettings

    def unflatten(self, flat: np.ndarray) -> Weights:
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        return dict(
            zip(
                self.shapes,
                map(np.reshape, np.split(flat, end_offsets), self.shapes.values()),
            )
        )

    def _errors(
        self, data: _TrainingArrays, batch, weights: Weights, grads: Weights, rng=None
    ) -> LayerOutput:
        inputs = data.stock_index[batch], data.matrix.take(batch, axis=0)
        target = data.target[batch]
        forecast, backward = self.design.forward(*inputs, weights, grads, rng)
        return forecast / target - 1, lambda grad: backward(grad / target)

    def squared_error(
        self, data: _TrainingArrays, indices: np.ndarray, flat: np.ndarray
    ) -> float:
        weights = self.unflatten(flat)
        batches = np.array_split(indices, len(indices) // self.settings.batch_size + 1)
        errors = np.concatenate(
            [self._errors(data, batch, weights, {})[0] for batch in batches]
        )
        return float(np.sum(errors * errors, dtype=float))

    def descend(
        self, data: _TrainingArrays, indices: np.ndarray, start: np.ndarray, lr, rng
    ) -> tuple:
        """Run one Adam pass from zeroed moments; return the weights and sum of squared errors."""
        flat, total_sse = start.copy(), 0.0
        grad, first_moment, second_moment, scratch = np.zeros(
            (4, len(flat)), flat.dtype
        )
        weights = self.unflatten(flat)
        grads = self.unflatten(grad)
        n_steps = max(math.ceil(len(indices) / self.settings.batch_size), 1)
        batches = filter(len, np.array_split(rng.permutation(indices), n_steps))
        for step, batch in enumerate(batches, start=1):
            errors, backward = self._errors(data, batch, weights, grads, rng)
            batch_sse = float(errors @ errors)
            total_sse += batch_sse
            grad.fill(0)
            backward(errors / (math.sqrt(len(batch) * batch_sse) + 1e-12))
            _update_moving_average(first_moment, grad, 0.1, scratch)
            _update_moving_average(
                second_moment, np.square(grad, out=grad), 0.001, scratch
            )
            bias_corrected_lr = lr * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            denom = np.add(np.sqrt(second_moment, out=grad), 1e-8, out=grad)
            flat -= np.divide(
                np.multiply(first_moment, bias_corrected_lr, out=scratch),
                denom,
                out=scratch,
            )
        return flat, total_sse

    def reports(
        self, data: _TrainingArrays, starts: list, epoch: int
    ) -> Iterator[dict]:
        """Yield each fold's updated weights and the validation error of its starting weights."""
        shard = TaskContext.get().partitionId()
        for fold, flat, lr in starts:
            rng = np.random.default_rng([self.settings.seed, epoch, shard, fold])
            valid_indices = np.flatnonzero(data.fold == fold)
            train_indices = np.flatnonzero(data.fold != fold)
            updated_weights, train_sse = self.descend(
                data, train_indices, flat, lr, rng
            )
            yield {
                "fold": int(fold),
                "shard": shard,
                "trained": len(train_indices),
                "train_squares": train_sse,
                "held_out": len(valid_indices),
                "held_out_squares": self.squared_error(data, valid_indices, flat),
                "flat": updated_weights.tobytes(),
            }


def _merge_reports(reports: pa.Table) -> pa.Table:
    """Merge one fold's reports, averaging model weights in proportion to training row counts."""
    reports = reports.sort_by("shard")
    row_counts = reports["trained"].to_pylist()
    weight_vectors = map(_decode_floats, reports["flat"])
    mean = sum(
        flat * (n_rows / max(sum(row_counts), 1))
        for flat, n_rows in zip(weight_vectors, row_counts)
    )
    merged = {
        **{name: reports[name][:1] for name in ("fold", "shard")},
        **{name: [pc.sum(reports[name])] for name in _TOTALS},
        "flat": [mean.tobytes()],
    }
    return pa.table(merged)


def _run_epoch(
    spark: SparkSession,
    shards: RDD,
    trainer: _LocalTrainer,
    runs: list[_FoldState],
    epoch: int,
) -> list[dict]:
    """Run one epoch. Reports are merged on the executors, so only one per run is collected."""
    starts = [(run.fold, run.flat, run.learning_rate) for run in runs]
    broadcast_starts = spark.sparkContext.broadcast(starts)

    def train_shard(blocks: Iterator[np.ndarray]) -> Iterator[dict]:
        if shard_blocks := list(blocks):
            yield from trainer.reports(
                _TrainingArrays.unpack(shard_blocks), broadcast_starts.value, epoch
            )

    reports_df = spark.createDataFrame(shards.mapPartitions(train_shard), _REPORT)
    shards_per_branch = 1
    fan_in = trainer.settings.fan_in
    while shards_per_branch < shards.getNumPartitions():
        shards_per_branch *= fan_in
        keyed_df = reports_df.withColumn(
            "branch", F.expr(f"shard div {shards_per_branch}")
        )
        reports_df = keyed_df.groupBy("fold", "branch").applyInArrow(
            _merge_reports, _REPORT
        )
    try:
        return reports_df.toArrow().to_pylist()
    finally:
        broadcast_starts.destroy()


def _train_concurrently(
    spark: SparkSession,
    shards: RDD,
    trainer: _LocalTrainer,
    runs: list[_FoldState],
    n_jobs: int,
) -> Iterator[_FoldState]:
    """Train `runs` in up to `n_jobs` concurrent Spark jobs, yielding each run as it finishes.

    No fold waits for another job's epoch, so one job can use the cores that another leaves idle
    while finishing and merging its last shards. The assignment to jobs does not affect results.
    """
    runs_by_future = {}
    with ThreadPoolExecutor(n_jobs) as pool:

        def submit_runs(ready_runs: list[_FoldState]) -> None:
            n_slots = min(len(ready_runs), n_jobs - len(runs_by_future))
            for job_runs in (ready_runs[slot::n_slots] for slot in range(n_slots)):
                thread_target = inheritable_thread_target(spark)(_run_epoch)
                epoch = len(job_runs[0].curve)
                runs_by_future[
                    pool.submit(thread_target, spark, shards, trainer, job_runs, epoch)
                ] = job_runs

        submit_runs(runs)
        while runs_by_future:
            future, unfinished, finished = next(as_completed(runs_by_future)), [], []
            reports = {report["fold"]: report for report in future.result()}
            for run in runs_by_future.pop(future):
                should_continue = run.advance(reports[run.fold], trainer.settings)
                (unfinished if should_continue else finished).append(run)
            submit_runs(unfinished)
            yield from finished


def train_folds(
    df: DataFrame,
    n_shards: int,
    folds: Sequence[int],
    design: Design,
    settings: DescentSettings,
    tasks_per_core: int = 1,
) -> Iterator[tuple[int, Weights, list[EpochMetrics]]]:
    """Train one model per fold on the other folds' rows, and yield each as soon as it is done.

    `df` is a materialized table with the bucket key, `fold`, `target`, `stock_id_idx` and normalised
    `features`. Each result is the fold, the weights of its best epoch, and its learning curve.
    If the shards provide fewer than `tasks_per_core` tasks per core, folds train in separate jobs.
    """
    runs, shapes = [], {}
    for fold, baseline in zip(folds, _fit_constant_baselines(df, folds)):
        weights = design.initial_weights(
            np.random.default_rng([settings.seed, fold]), baseline
        )
        shapes = {name: array.shape for name, array in weights.items()}
        flat = np.concatenate(
            [array.ravel() for array in weights.values()], dtype=np.float32
        )
        runs.append(_FoldState(fold, flat, settings.learning_rate))

    spark = df.sparkSession
    trainer = _LocalTrainer(design, shapes, settings)
    n_jobs = math.ceil(
        tasks_per_core * spark.sparkContext.defaultParallelism / n_shards
    )
    with cached(_shards(df, n_shards)) as shards:
        for run in _train_concurrently(spark, shards, trainer, runs, n_jobs):
            yield run.fold, trainer.unflatten(run.best), run.curve


def _fit_constant_baselines(df: DataFrame, folds: Sequence[int]) -> list[float]:
    """Return, per fold, the constant forecast that minimises RMSPE on the other folds' rows."""
    factors = [optimal_scale_factor(f"if(fold = {fold}, NULL, 1)") for fold in folds]
    baselines = df.agg(F.array(*factors)).first()[0]
    if None in baselines:
        raise ValueError("training needs usable rows in at least two folds")
    return baselines
