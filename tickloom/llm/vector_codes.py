"""Product quantisation: compress vectors to one byte per subvector using integer k-means.

Each iteration makes two passes. The first assigns subvectors to centroids and checkpoints them with
their distance bounds to shared storage; the second sums them per centroid. Vectors are never
shuffled, and only codebooks are collected to the driver. Integer arithmetic makes the result
deterministic on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickloom.functions.matrices import from_matrix
from tickloom.llm.batches import binary_array, flat_bytes
from tickloom.llm.nearest_entries import BOUNDS_DTYPE, CodebookHistory, squared_errors
from tickloom.llm.tables import RollingCheckpoint
from tickloom.schema import LONG, build_schema

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantisation parameters.

    Each component x is converted to floor(`scale` * x). Vectors are split into `parts` subvectors,
    each with a codebook of `entries` centroids trained for `steps` iterations. Centroid indices
    and iteration numbers must each fit in a byte.
    """

    parts: int = 4
    entries: int = 256
    steps: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if not (1 <= self.entries <= 256 and 0 <= self.steps <= 255):
            raise ValueError("there can be 1 to 256 entries and 0 to 255 steps")


class CompressedVectors(NamedTuple):
    """The checkpointed `codes` and the integer `codebooks` of shape (parts, entries, width)."""

    codes: DataFrame
    codebooks: np.ndarray


def _to_fixed_point(
    vectors: pa.Array, width: int, settings: QuantizationSettings
) -> np.ndarray:
    """Convert vectors to integers of shape (rows, parts, width), zero-padding short vectors."""
    padded = np.zeros((len(vectors), settings.parts * width))
    has_value = np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
    padded[has_value] = vectors.flatten().to_numpy()
    fixed_point = np.floor(padded * settings.scale).astype(np.int32)
    return fixed_point.reshape(len(vectors), settings.parts, width)


def _as_binary(rows: np.ndarray) -> pa.Array:
    data = np.frombuffer(rows.tobytes(), np.uint8)
    return binary_array(data, np.arange(len(rows) + 1) * rows[0].nbytes)


def _unpack_batch(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points, shaped (rows, parts, width), and a copy of their (rows, parts) bounds."""
    n_parts, _, width = shape
    points = (
        flat_bytes(batch["points"])[0]
        .view(np.int32)
        .reshape(len(batch), n_parts, width)
    )
    return points, flat_bytes(batch["bounds"])[0].copy().view(BOUNDS_DTYPE).reshape(
        len(batch), n_parts
    )


def _init_state(width: int, settings: QuantizationSettings, rows: Batches) -> Batches:
    for batch in filter(len, rows):
        points = _as_binary(_to_fixed_point(batch["embedding"], width, settings))
        bounds = _as_binary(np.zeros((len(batch), settings.parts), BOUNDS_DTYPE))
        yield pa.record_batch({"row": batch["row"], "points": points, "bounds": bounds})


def _assign_codes(versions: np.ndarray, rows: Batches) -> Batches:
    """Compute each row's bounds, `code` and `error` using the latest codebook version."""
    histories = [
        CodebookHistory(part_versions) for part_versions in versions.swapaxes(0, 1)
    ]
    codebooks = versions[-1]
    for batch in filter(len, rows):
        points, bounds = _unpack_batch(batch, codebooks.shape)
        for part, history in enumerate(histories):
            history.assign(points[:, part], bounds[:, part])
        errors = squared_errors(
            points, codebooks[np.arange(len(codebooks)), bounds["entry"]]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "points": batch["points"],
                "bounds": _as_binary(bounds),
                "code": _as_binary(bounds["entry"]),
                "error": errors.sum(axis=1),
            }
        )


def _partial_centroid_sums(shape: tuple[int, ...], rows: Batches) -> Batches:
    """Yield one partition's component sums, followed by the point count, for each centroid."""
    n_parts, n_centroids, width = shape
    sums = np.zeros(n_parts * n_centroids * (width + 1), np.int64)
    for batch in filter(len, rows):
        points, bounds = _unpack_batch(batch, shape)
        offsets = (np.arange(n_parts) * n_centroids + bounds["entry"]) * (width + 1)
        increments = np.dstack([points, np.ones_like(offsets)])
        np.add.at(
            sums,
            (offsets[..., None] + np.arange(width + 1)).ravel(),
            increments.ravel(),
        )
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"cell": flat_indices, "total": sums[flat_indices]})


def _update_codebooks(codebooks: np.ndarray, state_df: DataFrame) -> np.ndarray:
    """Set each centroid to the floored mean of its points, leaving empty clusters unchanged."""
    n_parts, n_centroids, width = codebooks.shape
    sum_partition = partial(_partial_centroid_sums, codebooks.shape)
    partial_sums_df = state_df.select("points", "bounds").mapInArrow(
        sum_partition, "cell long, total long"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("cell").sum("total").toArrow().columns
    )
    sums = np.zeros((n_parts, n_centroids, width + 1), np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def _init_codebooks(valid_df: DataFrame, settings: QuantizationSettings) -> np.ndarray:
    max_length, max_abs = valid_df.selectExpr(
        "max(size(embedding))",
        "max(greatest(array_max(embedding), -array_min(embedding)))",
    ).first()
    width = -(-(max_length or 0) // settings.parts)
    if max_abs and 2 * (max_abs * settings.scale + 1) >= (2**63 / max_length) ** 0.5:
        raise ValueError(
            f"with a component of {max_abs}, errors may pass 64 bits; lower the scale"
        )
    seed_df = valid_df.sort(F.asc_nulls_last("vec_id"), "embedding").limit(
        settings.entries
    )
    vectors = seed_df.select("embedding").toArrow()["embedding"].combine_chunks()
    return _to_fixed_point(vectors, width, settings).swapaxes(0, 1).astype(np.int64)


def compress_vectors(
    vectors_df: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressedVectors:
    """Train codebooks on all of `vectors_df` and replace `embedding` with `code` and `error`.

    `code` holds one byte per subvector: the index of its nearest centroid, with ties going to the
    lowest index. `error` is the sum of squared distances to those centroids. Rows are dropped if
    the vector is null or has a null or non-finite component. All vectors, including empty ones,
    are zero-padded to a common length divisible by `settings.parts`.

    Codebooks are seeded from the rows with the smallest `vec_id`, so small inputs produce fewer
    centroids, and empty input produces no centroids or codes. Null ids sort last, and ties are
    broken by vector. Duplicate rows all count in training and are all returned. Other columns pass
    through, except that existing `code` and `error` columns are overwritten. Raises ValueError if
    a component is large enough that the error could overflow 64 bits.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = vectors_df.drop("code", "error").filter(is_finite)
    versions = _init_codebooks(valid_df, settings)[None]
    packed_df = valid_df.select(
        F.struct("*").dropFields("embedding").alias("row"), "embedding"
    )
    if not versions.shape[2]:
        return CompressedVectors(
            packed_df.selectExpr("row.*", "X'' AS code", "0L AS error"), versions[0]
        )

    state_schema = build_schema(
        row=packed_df.schema["row"].dataType, points=BinaryType(), bounds=BinaryType()
    )
    output_schema = build_schema(state_schema, code=BinaryType(), error=LONG)
    checkpoint = RollingCheckpoint()
    state_df = packed_df.mapInArrow(
        partial(_init_state, versions.shape[3], settings), state_schema
    )
    for step in range(settings.steps + 1):
        if step:
            versions = np.array([*versions, _update_codebooks(versions[-1], state_df)])
        assigned_df = state_df.select(*state_schema.names).mapInArrow(
            partial(_assign_codes, versions), output_schema
        )
        state_df = checkpoint.store(assigned_df)
    return CompressedVectors(state_df.select("row.*", "code", "error"), versions[-1])


def restore_vectors(
    compressed: CompressedVectors,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """Add an `embedding` column reconstructed from each code, in the original vectors' scale."""
    codebooks = compressed.codebooks / settings.scale

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = flat_bytes(codes)[0].reshape(len(codes), len(codebooks))
        return from_matrix(
            np.hstack(
                [codebook[ids] for codebook, ids in zip(codebooks, centroid_ids.T)]
            )
        )

    return compressed.codes.withColumn("embedding", decode("code"))
