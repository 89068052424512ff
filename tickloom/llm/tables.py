"""DataFrame utilities shared by the corpus operators: document keys and intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.storage import ScratchFolder

# A document is identified by its id and text. Rows that match on both are the same document; rows
# with a shared or missing id are distinguished by their text. Keys sort by id, nulls last.
KEY = ["doc_no", "text_hash"]

_MAX_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LAMBDA_SUBQUERY_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the `KEY` columns, computed from `doc_id` and `text`."""
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_no.alias("doc_no"), F.xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, the `KEY` columns and `text`, with null text replaced by empty text."""
    return docs.select(F.col("doc_id").cast("long"), *document_key(), text_or_empty())


def packed(docs: DataFrame) -> DataFrame:
    """Select the `KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if lambdas in `func` reuse it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the user has configured a size.

    The default is 64 MB, and each task holds several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF)


def with_scalar(
    rows: DataFrame, name: str, scalar_df: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    """Add column `name` to `rows` by applying `func` to the single value in `scalar_df`.

    The value is sent to every task, so the caller must bound its size. It can be used in lambdas.
    """
    with _temporarily_enable(rows.sparkSession, _LAMBDA_SUBQUERY_CONF):
        return rows.withColumn(name, func(scalar_df.scalar()))


def with_literal(
    rows: DataFrame, name: str, values: pa.Array, func: Callable[[Column], Column]
) -> DataFrame:
    """Add column `name` to `rows` by applying `func` to a large literal array of `values`.

    Inlining the array would add megabytes to every plan description that Spark retains. It is
    instead passed as a scalar subquery, which Spark converts to a literal at execution time. `func`
    should reference it only once, or through `let`.
    """
    single_row_table = pa.table(
        {"all": pa.ListArray.from_arrays([0, len(values)], values)}
    )
    return with_scalar(
        rows, name, rows.sparkSession.createDataFrame(single_row_table), func
    )


def _write_checkpoint(
    rows: DataFrame, folders: Sequence[str] = (), codec: str = "zstd"
) -> ScratchFolder:
    writer = rows.write.options(
        **{"compression": codec, "parquet.enable.dictionary": False}
    )
    with shuffle_cleanup(rows.sparkSession):
        return ScratchFolder(rows.sparkSession, writer.partitionBy(*folders).parquet)


def checkpoint_to_parquet(rows: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory so that they survive executor loss.

    `folders` lists the partition columns; filters on them benefit from partition pruning.
    """
    return _write_checkpoint(rows, folders).location.read(rows.schema)


@contextmanager
def stored_briefly(rows: DataFrame, folders: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like `checkpoint_to_parquet`, but discard the checkpoint when the `with` block exits."""
    checkpoint = _write_checkpoint(rows, folders)
    try:
        yield checkpoint.location.read(rows.schema)
    finally:
        checkpoint.discard()


class RollingCheckpoint:
    """Checkpoints each iteration of a loop, discarding the previous one once the next is written."""

    def __init__(self, codec: str = "zstd") -> None:
        self._codec = codec
        self._last: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `checkpoint_to_parquet`, but the previous call's result becomes unreadable."""
        previous, self._last = self._last, _write_checkpoint(rows, codec=self._codec)
        if previous:
            previous.discard()
        return self._last.location.read(rows.schema)


def broadcast_if_small(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if it has at most `max_rows` rows.

    Larger DataFrames use a shuffle join, where adaptive query execution splits hot keys.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the highest `count` from a checkpointed DataFrame.

    Tied rows are either all kept or all dropped. The cutoff comes from a histogram of the counts,
    which has fewer than sqrt(2 * sum(count)) entries.
    """
    cumulative_rows = 0
    for count, n_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return counts.filter(F.col("count") > count)
    return counts
