"""Task-side helpers that process Arrow text batches as flat NumPy arrays, in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target chunk size, small enough that arrays with eight bytes per input byte fit in the CPU cache.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def pieces[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], piece_bytes: int = PIECE_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or batches with a `text` column, into chunks of about `piece_bytes`.

    Individual texts are never split, so a task's memory usage scales only with its longest text.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        starts = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy() + 1
        )[:-1]
        for start, end in pairwise([*run_starts(starts // piece_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    text: Column | str,
    start_task: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    piece_bytes: int = PIECE_BYTES,
) -> Column:
    """Apply an Arrow UDF to `text` in chunks, treating null as the empty string.

    Each task calls `start_task` once to create a function that returns one result per input text.
    """

    @F.arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(start_task(), pieces(batches, piece_bytes))

    return map_chunks(F.coalesce(text, F.lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including row 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.bincount(parent_indices(offsets), values, len(offsets) - 1)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length `fields`."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flat_bytes(texts: pa.Array, before: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into bytes and offsets, prefixing each with `before`."""
    values = texts.cast(pa.binary())
    if before:
        values = pc.binary_join_element_wise(before, values, b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    """Return `base ** 0` through `base ** (count - 1)`, modulo 2^64."""
    low = np.uint64(base) ** np.arange(1024, dtype=np.uint64)
    high = np.uint64(pow(base, 1024, 1 << 64)) ** np.arange(
        count // 1024 + 1, dtype=np.uint64
    )
    return np.multiply.outer(high, low).ravel()[:count]


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each `values[start:end]` using prefix sums.

    The hash is not collision-resistant. Do not substitute it for a word when results must be exact.
    """
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers(_BASE, len(values))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms, out=prefix_sums[1:])
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= _powers(_INVERSE_BASE, len(values) + 1)[starts]
    return scramble(hashes)


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each string or binary value in full with `span_hashes`."""
    chunk_hashes = (
        span_hashes(data, offsets[:-1], offsets[1:])
        for data, offsets in map(flat_bytes, pieces([values]))
    )
    return np.concatenate([np.empty(0, np.uint64), *chunk_hashes])


class Words(NamedTuple):
    """Tokenized texts: word spans in `symbols`, and the index of each text's first word."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.symbols, self.starts, self.ends)

    def spelled(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array. Requires `symbols` to be bytes."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.symbols)
        )
        return binary_array(self.symbols, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def spaced_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, lowercasing ASCII letters."""
    data, offsets = flat_bytes(texts, before=b" ")
    starts, ends = true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    lowercased = data + is_upper.view(np.uint8) * (ord("a") - ord("A"))
    return Words(lowercased, starts, ends, np.searchsorted(starts, offsets))


def tokenize_letters(texts: list[str], is_letter: np.ndarray) -> Words:
    """Extract runs of code points flagged in `is_letter`, padding each text with spaces."""
    codepoints = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    starts, ends = true_runs(is_letter.take(codepoints))
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return Words(codepoints, starts, ends, np.searchsorted(starts, offsets))


def letter_table() -> np.ndarray:
    """Build a boolean lookup table of which Unicode code points are letters."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
