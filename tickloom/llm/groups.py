"""Process many groups of bounded size, batching several complete groups per call."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import run_starts

GroupMapper = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupMapper,
    schema: str,
    batch_size: int = 2000,
) -> DataFrame:
    """Apply `func(batch, offsets)` to batches of complete groups delimited by `offsets`.

    Rows are grouped by the integer columns `keys`. Unlike `applyInArrow`, this avoids a separate
    call for each small group. The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                buffered = pa.concat_batches(
                    [*pending, batch.slice(offset, batch_size)]
                )
                starts = run_starts(*(buffered[key].to_numpy() for key in keys))
                if len(starts) > 1:
                    yield from func(buffered.slice(0, starts[-1]), starts)
                pending = [buffered.slice(starts[-1])]
        for last_group in pending:
            yield from func(last_group, np.array([0, len(last_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def assign_block(n_blocks: Column | str) -> Column:
    """Return a block ID by hashing `node`, distributing a group evenly across `n_blocks`."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def tile_ids_for_block(block: Column, n_blocks: Column) -> Column:
    """Return the IDs of the tiles that pair `block` with each of the first `n_blocks` blocks.

    A tile is an unordered pair of blocks, so a group of any size can be compared two bounded
    blocks at a time.
    """
    return F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1),
        lambda other: F.shiftleft(F.least(block, other), 32) + F.greatest(block, other),
    )
