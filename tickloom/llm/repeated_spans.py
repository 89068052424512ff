"""Exact-substring deduplication: remove every long substring that occurs earlier in the corpus.

A *window* is `min_bytes` bytes of one text. The corpus is too large for a single suffix array, so
windows are partitioned across many small ones such that equal windows are always co-located:

1. A window's *anchor* is the minimum hash of its short substrings, and consecutive windows with the
   same anchor form a *segment*. A segment with a unique anchor cannot repeat and is skipped.
2. The remaining segments are extracted and deduplicated, keeping the earliest exact copy.
3. Segments are grouped by anchor into blocks. Each block's suffix array and LCP array group equal
   windows and identify the first occurrence of each.
4. Every other window from step 2 is a duplicate, and the bytes it covers are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.batches import flat_bytes, parent_indices, run_starts
from tickloom.llm.groups import map_groups
from tickloom.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tickloom.llm.tables import (
    KEY,
    broadcast_if_small,
    select_keyed_text,
    let,
    most_frequent,
    packed,
    checkpoint_to_parquet,
    stored_briefly,
)

_ANCHOR_SCHEMA = (
    "anchor long, salt int, doc_no long, text_hash long, start int, end int"
)
_SUBSEGMENT_SCHEMA = "anchor long, doc_no long, text_hash long, start int, bytes binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_COMMON_ANCHORS = 500_000


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. `min_bytes` is the minimum repeat length and must be at least 2.

    An anchor with more than `crowded_segments` distinct segments would produce an oversized block,
    so its windows are recursively re-anchored on longer substrings. `scout_share` is the fraction
    of texts sampled to detect hot anchors, which are spread across tasks. Neither of these two
    settings affects the results.
    """

    min_bytes: int = 100
    crowded_segments: int = 8192
    scout_share: float = 0.002

    def __post_init__(self):
        if self.min_bytes < 2:
            raise ValueError("min_bytes must be at least 2")

    @property
    def anchor_bytes(self) -> int:
        return max(1, self.min_bytes // 3)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(
    piece: pa.RecordBatch, min_bytes: int, gram: int
) -> pa.RecordBatch:
    """Split texts of at least `min_bytes` into segments, as `[start, end)` ranges of window starts.

    Anchors are hashes of `gram` bytes, and `row` is the text's index in `piece`.
    """
    data, offsets = flat_bytes(piece["text"])
    width = min_bytes - gram + 1
    hashes = batches.span_hashes(
        data, slice(0, len(data) - gram + 1), slice(gram, None)
    )
    minimizers = _sliding_minimum(
        hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64), width
    )

    starts = np.union1d(run_starts(minimizers), offsets[:-1])
    row, limits = offsets.searchsorted(starts, "right") - 1, offsets[1:] - min_bytes + 1
    in_bounds = starts < limits[row]
    starts, row = starts[in_bounds], row[in_bounds]
    anchors = hashes[minimizers[starts] & _LOW_32_BITS_MASK].view(np.int64)

    # Periodic text repeats the same anchor every few bytes, so merge those segments.
    merged_idx = run_starts(row, anchors, (starts - offsets[row]) // width)
    starts, row = starts[merged_idx], row[merged_idx]
    ends = np.minimum(np.append(starts[1:], len(data)), limits[row])
    return pa.record_batch(
        {
            "anchor": anchors[merged_idx],
            **{name: piece[name].take(row) for name in KEY},
            "start": (starts - offsets[row]).astype(np.int32),
            "end": (ends - offsets[row]).astype(np.int32),
            "occurrences": np.diff(merged_idx, append=len(anchors)),
            "row": row,
        }
    )


def _common_anchors(texts: DataFrame, settings: RepeatSettings) -> np.ndarray:
    """Return a bounded number of anchors that are frequent enough to repeat within a sample."""

    def extract_anchors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batches.pieces(rows):
            yield _extract_segments(
                piece, settings.min_bytes, settings.anchor_bytes
            ).select(["anchor"])

    sampled_anchors = texts.sample(settings.scout_share, seed=0).mapInArrow(
        extract_anchors, "anchor long"
    )
    with stored_briefly(
        sampled_anchors.groupBy("anchor").count().where("count > 1")
    ) as counts:
        return most_frequent(counts, _MAX_COMMON_ANCHORS).toArrow()["anchor"].to_numpy()


def salted_segments(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the segments of `texts` with a `salt` that keeps each (anchor, salt) group small.

    Segments already known to share their anchor get salts starting at 1. Unless the anchor is
    common, its first segment in each batch is also emitted with salt 0 to match across batches.
    """
    common_anchors = _common_anchors(texts, settings)
    extract = partial(
        _extract_segments, min_bytes=settings.min_bytes, gram=settings.anchor_bytes
    )

    def salt_segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_index = pd.Index(common_anchors)
        for batch in batches.pieces(rows, 1 << 24):
            segments = pa.concat_batches(list(map(extract, batches.pieces([batch]))))
            anchor_ids, unique_anchors = pd.factorize(segments["anchor"].to_numpy())
            is_common = (common_index.get_indexer(unique_anchors) >= 0)[anchor_ids]
            is_first = (
                np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0
            ) & ~is_common
            is_shared = (
                np.bincount(anchor_ids, segments["occurrences"])[anchor_ids] > 1
            ) | is_common
            segments = segments.drop_columns(["occurrences", "row"])
            for mask, salt in (
                (is_first, np.zeros_like(anchor_ids)),
                (is_shared, is_shared.cumsum()),
            ):
                yield segments.add_column(1, "salt", pa.array(salt, pa.int32())).filter(
                    mask
                )

    return texts.mapInArrow(salt_segments, _ANCHOR_SCHEMA)


def _candidate_segments(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Collect each document's `segments` whose anchor occurs more than once in the corpus."""
    group_size = F.count("*").over(Window.partitionBy("anchor", "salt"))
    with_counts = salted_segments(texts, settings).withColumn("n", group_size)
    segments = F.collect_set(F.struct("start", "end", "anchor")).alias("segments")
    return with_counts.where("salt > 0 OR n > 1").groupBy(*KEY).agg(segments)


def _first_occurrences(segments: DataFrame) -> DataFrame:
    first_position = F.min(F.struct(*KEY, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("anchor", "bytes", "place.*")
    )


def _distinct_segments(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the `bytes` of the candidate segments, keeping the first occurrence of each."""
    joined = texts.join(candidates, KEY).selectExpr(
        *KEY, "binary(text) AS whole", "segments"
    )
    segment_bytes = F.expr(
        f"substring(whole, start + 1, `end` - start + {min_bytes - 1})"
    )
    return _first_occurrences(
        joined.select(*KEY, "whole", F.inline("segments")).withColumn(
            "bytes", segment_bytes
        )
    )


def _split_segments(
    min_bytes: int, gram: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the segments in the `text` column into subsegments using anchors of `gram` bytes."""
    for piece in batches.pieces(rows):
        data, offsets = flat_bytes(piece["text"])
        subsegments = _extract_segments(piece, min_bytes, gram)
        row, start, end = (
            subsegments[name].to_numpy() for name in ("row", "start", "end")
        )
        lengths = end - start + (min_bytes - 1)
        content = data[batches.concat_ranges(offsets[row] + start, lengths)]
        yield (
            subsegments.select(["anchor", *KEY])
            .append_column("start", pa.array(piece["start"].to_numpy()[row] + start))
            .append_column(
                "bytes",
                batches.binary_array(content, batches.lengths_to_offsets(lengths)),
            )
        )


def _split_skewed_segments(
    segments: DataFrame, settings: RepeatSettings, gram: int
) -> DataFrame:
    """Recursively split segments whose `gram`-byte anchor is skewed, using longer anchors."""
    min_bytes = settings.min_bytes
    if gram == min_bytes:
        return segments
    anchor_counts = segments.groupBy("anchor").count()
    hot_anchors = checkpoint_to_parquet(
        anchor_counts.where(F.col("count") > settings.crowded_segments).select("anchor")
    )
    if hot_anchors.isEmpty():
        return segments
    hot_anchors = broadcast_if_small(hot_anchors)
    next_gram = min_bytes - (min_bytes - gram) // 3
    skewed = segments.join(hot_anchors, "anchor").selectExpr(
        *KEY, "start", "bytes AS text"
    )
    subsegments = checkpoint_to_parquet(
        _first_occurrences(
            skewed.mapInArrow(
                partial(_split_segments, min_bytes, next_gram), _SUBSEGMENT_SCHEMA
            )
        )
    )
    non_skewed = segments.join(hot_anchors, "anchor", "left_anti")
    return non_skewed.unionByName(
        _split_skewed_segments(subsegments, settings, next_gram)
    )


def _find_first_occurrence_edges(
    min_bytes: int, block: pa.RecordBatch, _: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield both edges of every range of window starts that are first occurrences."""
    data, offsets = flat_bytes(block["bytes"])
    suffix_array = build_suffix_array(data, min_bytes)
    group_starts = np.flatnonzero(
        common_prefix_lengths(data, suffix_array, min_bytes) < min_bytes
    )

    # Rank windows by their segment's position in the corpus, then by offset within the segment.
    # Prefixes that cross the end of their segment are not valid windows and rank last.
    starts = block["start"].to_numpy()
    n_windows = np.diff(offsets) - min_bytes + 1
    segment_order = np.lexsort(
        [starts, *(block[name].to_numpy() for name in reversed(KEY))]
    )
    windows = batches.concat_ranges(offsets[segment_order], n_windows[segment_order])
    ranks = np.full(len(data), len(windows))
    ranks[windows] = np.arange(len(windows))
    min_ranks = np.minimum.reduceat(ranks[suffix_array], group_starts)
    is_first = np.zeros(len(data), bool)
    is_first[windows[min_ranks[min_ranks < len(windows)]]] = True

    edges = np.concatenate(batches.true_runs(is_first))
    segment_idx = parent_indices(offsets)[edges]
    doc_offsets = pa.array(
        starts[segment_idx] + edges - offsets[segment_idx], pa.int32()
    )
    yield block.select(KEY).take(segment_idx).append_column("edge", doc_offsets)


def _edges_to_spans(edges: Column, min_bytes: int) -> Column:
    """Convert the sorted `edges` of window-start ranges into the maximal byte spans they cover."""
    window_tail = min_bytes - 1

    def is_span_boundary(edge: Column, i: Column) -> Column:
        gap = F.when(i % 2 == 0, edge - F.get(edges, i - 1)).otherwise(
            F.get(edges, i + 1) - edge
        )
        return F.coalesce(gap > window_tail, F.lit(True))

    def build_spans(bounds: Column) -> Column:
        start_indices = F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2))
        return F.transform(
            start_indices, lambda i: F.struct(bounds[i], bounds[i + 1] + window_tail)
        )

    return let(F.filter(edges, is_span_boundary), build_spans).cast(_SPANS_TYPE)


def find_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return the `KEY` and repeated `[start, end)` byte `spans` of each document with repeats."""
    min_bytes = settings.min_bytes
    texts = (
        select_keyed_text(docs)
        .where(F.octet_length("text") >= min_bytes)
        .select(*KEY, "text")
    )
    with (
        stored_briefly(_candidate_segments(texts, settings)) as candidates,
        stored_briefly(_distinct_segments(texts, candidates, min_bytes)) as segments,
    ):
        schema = "doc_no long, text_hash long, edge int"
        blocks = _split_skewed_segments(segments, settings, settings.anchor_bytes)
        first_occurrence_edges = map_groups(
            blocks,
            ["anchor"],
            partial(_find_first_occurrence_edges, min_bytes),
            schema,
            1000,
        )
        starts = F.col("segments.start")
        ends = F.col("segments.end")
        candidate_edges = F.concat(
            F.array_except(starts, ends), F.array_except(ends, starts)
        )
        # First-occurrence ranges lie inside candidate ranges, so unpaired edges bound the repeats.
        edges = candidates.select(*KEY, F.explode(candidate_edges).alias("edge")).union(
            first_occurrence_edges
        )
        unpaired = edges.groupBy(*KEY, "edge").count().where("count % 2 = 1")
        doc_edges = unpaired.groupBy(*KEY).agg(
            F.sort_array(F.collect_list("edge")).alias("edges")
        )
        return checkpoint_to_parquet(
            doc_edges.select(
                *KEY, _edges_to_spans(F.col("edges"), min_bytes).alias("spans")
            )
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, which must be in ascending order."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Shrink `spans` so that they never split a UTF-8 character."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def is_char_start(i: Column) -> Column:
            return ~F.substring(data, i + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        return F.coalesce(
            F.get(
                F.filter(F.sequence(offset, offset + 3 * direction), is_char_start), 0
            ),
            offset,
        )

    aligned = F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span.start, 1), find_boundary(span.end, -1)
        ),
    )
    return F.filter(aligned.cast(_SPANS_TYPE), lambda span: span.start < span.end)


def _with_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    joined = packed(docs).join(find_repeated_spans(docs, settings), KEY, "left")
    return joined.selectExpr(
        "row",
        "binary(coalesce(row.text, '')) AS data",
        "coalesce(spans, array()) AS spans",
    )


def cut_repeated_bytes(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    A byte is removed if it lies in a window that also occurs earlier, in a document with a smaller
    id or in the same document. Windows are matched against the original input and may overlap.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different
    texts with the same id are ordered by hash. Duplicate rows count as one document and get the
    same result. Other columns are ignored, and empty input produces empty output.
    """
    kept_bytes = let(
        F.col("data"), lambda data: _remove_spans(data, F.col("spans"))
    ).alias("kept")
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    return _with_spans(docs, settings).select(
        "row.doc_id", n_bytes, "spans", kept_bytes
    )


def remove_repeated_text(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans reported by `cut_repeated_bytes` from `text`, preserving all columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Rows whose
    entire text is removed are dropped. Rows without repeats are unchanged, even if their text is
    null or empty.
    """
    spans = F.col("spans")
    has_no_repeats = F.size("spans") == 0
    kept_bytes = let(
        F.col("data"),
        lambda data: _remove_spans(data, _align_to_utf8_boundaries(data, spans)),
    )
    text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        kept_bytes.cast("string")
    )
    is_fully_repeated = F.exists(
        spans, lambda span: span.end - span.start == F.octet_length("row.text")
    )
    rows = _with_spans(docs, settings).where(~is_fully_repeated)
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
