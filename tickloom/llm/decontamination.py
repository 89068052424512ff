"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A document's fingerprints are the minimum of every `w` consecutive `k`-gram hashes. Each benchmark
window of `k + w - 1` words is indexed by its own minimum hash, so any document containing it has
that fingerprint. Matches are extended to the window length and verified word by word, so there are
no false negatives, and hash collisions cause no false positives. Uses only Spark built-ins.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import (
    KEY,
    broadcast_if_small,
    select_keyed_text,
    let,
    packed,
    checkpoint_to_parquet,
    text_or_empty,
)

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A mark packs a hash into the high bits and a word position into the low bits, so the minimum mark
# is the leftmost minimum hash.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_MAX_BROADCAST_ANCHORS = 10_000_000


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _normalized_words() -> Column:
    return _split_words(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    ).alias("words")


def _starts(values: Column, length: int) -> Column:
    """Return the 1-based start position of every full slice of `length` elements in `values`."""
    last_start = F.size(values) - (length - 1)
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _unpack_fingerprint(packed_col: str) -> list[Column]:
    position = F.col(packed_col).bitwiseAND(_POSITION_MASK).cast("int")
    return [
        F.shiftright(packed_col, _POSITION_BITS).alias("fingerprint"),
        position.alias("position"),
    ]


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters `k` and `w` that detect every match of at least `guarantee` words."""

    guarantee: int

    @property
    def gram_words(self) -> int:
        return self.guarantee // 2 + 1

    def marks(self, words: Column) -> Column:
        """Return the packed hash and position of every n-gram of `gram_words` words."""

        def pack_ngram_hash(position: Column) -> Column:
            ngram_hash = F.xxhash64(F.slice(words, position, self.gram_words))
            return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                position.cast("long")
            )

        return F.transform(_starts(words, self.gram_words), pack_ngram_hash)

    def winnowed(self, words: Column) -> Column:
        """Return the minimum packed hash of each sliding window, deduplicated."""
        window_size = self.guarantee - self.gram_words + 1

        def sliding_min(hashes: Column) -> Column:
            return F.transform(
                _starts(hashes, window_size),
                lambda i: F.array_min(F.slice(hashes, i, window_size)),
            )

        return F.array_distinct(let(self.marks(words), sliding_min))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each benchmark item as arrays of words."""
    words = F.col("words")
    sliding_windows = F.transform(
        _starts(words, window_words), lambda i: F.slice(words, i, window_words)
    )
    windows = F.when(F.size(words).between(1, window_words), F.array(words)).otherwise(
        sliding_windows
    )
    items = benchmark.select("item_id", _normalized_words())
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_anchors(windows: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return each window's fingerprint, its word offset `before`, and the window `length`."""
    length = F.size("window").alias("length")
    min_hashes = windows.select(
        length, F.array_min(scheme.marks(F.col("window"))).alias("mark")
    )
    fingerprints = min_hashes.select("length", *_unpack_fingerprint("mark"))
    return fingerprints.selectExpr("fingerprint", "position - 1 AS before", "length")


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return every benchmark window match as `KEY`, `item_id`, 1-based word `start` and `length`.

    Items shorter than a window are matched in full, using a second winnowing scheme sized for the
    shortest item. Fingerprint matches do not fan out to every window sharing the fingerprint: each
    is extended once for each of a few distinct (offset, length) pairs, then joined on its words.
    """
    windows = checkpoint_to_parquet(_item_windows(benchmark, window_words))
    short_windows = windows.filter(F.size("window") < window_words)
    windows_by_scheme = {
        Winnowing(window_words): windows.filter(F.size("window") == window_words)
    }
    if min_length := short_windows.agg(F.min(F.size("window"))).first()[0]:
        windows_by_scheme[Winnowing(min_length)] = short_windows
    anchors = reduce(
        DataFrame.union,
        [_build_anchors(df, scheme) for scheme, df in windows_by_scheme.items()],
    )

    packed_hashes = F.concat(
        *(scheme.winnowed(F.col("words")) for scheme in windows_by_scheme)
    )
    context_start = F.greatest(F.col("position") - (window_words - 1), F.lit(1))
    # Exploding a plain column keeps this in whole-stage codegen, where `words` is not copied per
    # fingerprint and the context is sliced only for matches.
    fingerprints = (
        select_keyed_text(docs)
        .select(*KEY, _normalized_words())
        .withColumn("marks", packed_hashes)
        .withColumn("mark", F.explode_outer("marks"))
        .select(*KEY, "words", *_unpack_fingerprint("mark"))
        .withColumns(
            {
                "first": context_start,
                "context": F.slice("words", context_start, 2 * window_words - 1),
            }
        )
        .drop("words")
    )
    anchors = broadcast_if_small(
        checkpoint_to_parquet(anchors.distinct()), _MAX_BROADCAST_ANCHORS
    )
    candidates = (
        fingerprints.join(anchors, "fingerprint")
        .withColumn("start", F.expr("greatest(position - before, 1)"))
        .withColumn("window", F.expr("slice(context, start - first + 1, length)"))
    )
    hits = candidates.select(*KEY, "start", "window").join(windows, "window")
    return hits.select(*KEY, "item_id", "start", F.size("window").alias("length"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, and sorted `hit_words` and `item_ids` for each row of `docs`.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if shorter.
    `hit_words` holds the 1-based positions of words covered by any match. Words are split on ASCII
    punctuation, whitespace and control characters, and ASCII letters are lowercased.

    Null texts have no words, and texts are never truncated. Duplicate documents get identical
    results, a null `doc_id` is preserved, and duplicate items count once. Items with a null id
    contribute to `hit_words` but not to `item_ids`. An empty benchmark yields no matches. Other
    columns are ignored.
    """
    hit_positions = F.sequence("start", F.expr("start + length - 1"))
    hits_by_doc = (
        find_benchmark_hits(docs, benchmark, window_words)
        .groupBy(*KEY)
        .agg(
            F.array_distinct(F.flatten(F.collect_set(hit_positions))).alias(
                "hit_words"
            ),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_words = F.size(_split_words(F.col("text"))).cast("long").alias("n_words")
    sorted_arrays = [
        F.sort_array(F.coalesce(c, F.array())).alias(c)
        for c in ("hit_words", "item_ids")
    ]
    word_counts = select_keyed_text(docs).select("doc_id", *KEY, n_words)
    return word_counts.join(checkpoint_to_parquet(hits_by_doc), KEY, "left").select(
        "doc_id", "n_words", *sorted_arrays
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of `docs` in which `contamination` finds a match, preserving all columns."""
    contaminated_keys = checkpoint_to_parquet(
        find_benchmark_hits(docs, benchmark, window_words).select(*KEY).distinct()
    )
    return (
        packed(docs)
        .join(broadcast_if_small(contaminated_keys), KEY, "left_anti")
        .select("row.*")
    )
