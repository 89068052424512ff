"""Toxicity scoring on deobfuscated text.

Labelled documents train a character model, which deobfuscates each text, and a logistic regression
on the resulting words and word prefixes. Weights are non-negative, so abuse cannot be diluted by
embedding it in a long harmless text. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches
from tickloom.llm.batches import list_array, parent_indices, to_python_strings, run_sums
from tickloom.llm.character_model import count_ngrams
from tickloom.llm.deobfuscation import Deobfuscator
from tickloom.llm.tables import (
    broadcast_if_small,
    shuffle_cleanup,
    stored_briefly,
    text_or_empty,
)

_STEM_LENGTHS = (4, 5)
# The decoder's step count is set by its longest lane, so feed it large batches.
_map_texts = partial(batches.map_texts, piece_bytes=1 << 21)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model is trained on every labelled document.

    It keeps all character n-grams, and every term that is at least `min_lift` times as frequent in
    toxic documents as in clean ones, with a G statistic of at least `min_evidence` (p < 0.0001).
    `shrinkage` is the L2 penalty on the summed log loss.

    Documents with the same terms and label are aggregated into one pattern with a count. If the
    patterns hold at most `local_entries` values in total, they are collected to the driver for the
    regression; otherwise Spark aggregates the gradient at each step. This does not affect results.
    """

    local_entries: int = 2_000_000
    min_lift: float = 4.0
    min_evidence: float = 15.14
    shrinkage: float = 0.05
    steps: int = 500


class _Terms(NamedTuple):
    """Deobfuscated words and stems, each with its `text` index, source `word` hash and own hash."""

    text: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    n_texts: int

    @classmethod
    def in_pieces(cls, restore: Deobfuscator, texts: pa.Array) -> Iterator[_Terms]:
        deobfuscated = iter(restore(to_python_strings(texts)))
        for piece in batches.pieces([texts]):
            yield cls.of(list(islice(deobfuscated, len(piece))), restore.is_letter)

    @classmethod
    def of(cls, texts: list[str], is_letter: np.ndarray) -> _Terms:
        words = batches.tokenize_letters(texts, is_letter)
        word_idx = [np.arange(len(words.starts))]
        ends = [words.ends]
        for stem_length in _STEM_LENGTHS:
            word_idx.append(np.flatnonzero(words.ends - words.starts > stem_length))
            ends.append(words.starts[word_idx[-1]] + stem_length)
        word_idx = np.concatenate(word_idx)
        hashes = batches.span_hashes(
            words.symbols, words.starts[word_idx], np.concatenate(ends)
        )
        hashes[len(words.starts) :] += np.uint64(
            1
        )  # Distinguish stems from identical full words.
        return cls(
            parent_indices(words.offsets)[word_idx],
            hashes[word_idx],
            hashes.view(np.int64),
            len(texts),
        )

    def lists(self, term_ids: np.ndarray) -> pa.ListArray:
        """Group the non-negative `term_ids` by text, repeating each by its feature count.

        A stem's count increases by one each time the number of distinct words sharing it doubles.
        """
        is_known = term_ids >= 0
        pairs = self.text[is_known] << 32 | term_ids[is_known]
        word_hashes = self.word[is_known]
        order = np.lexsort([word_hashes, pairs])
        pairs = pairs[order[batches.run_starts(pairs[order], word_hashes[order])]]
        ranks = np.arange(len(pairs)) - pairs.searchsorted(pairs)
        pairs = pairs[ranks & (ranks + 1) == 0]
        return list_array(
            pairs.searchsorted(np.arange(self.n_texts + 1) << 32), pairs & 0xFFFFFFFF
        )


def _hash_terms(restore: Deobfuscator, texts: pa.Array) -> pa.ListArray:
    """Return the hashes of each text's terms."""
    chunks = []
    for terms in _Terms.in_pieces(restore, texts):
        term_ids, unique_hashes = pd.factorize(terms.hashes)
        ids_by_text = terms.lists(term_ids)
        chunks.append(
            list_array(
                ids_by_text.offsets, unique_hashes[ids_by_text.values.to_numpy()]
            )
        )
    return pa.concat_arrays(chunks)


def _lookup_term_indices(
    restore: Deobfuscator, known: pd.Index, texts: pa.Array
) -> pa.ListArray:
    """Return the indices of each text's terms in the `known` vocabulary."""
    term_batches = _Terms.in_pieces(restore, texts)
    return pa.concat_arrays(
        [terms.lists(known.get_indexer(terms.hashes)) for terms in term_batches]
    )


def _predict_probabilities(
    features: pa.ListArray, weights: np.ndarray, bias: float
) -> np.ndarray:
    logits = bias + run_sums(
        weights[features.values.to_numpy()], features.offsets.to_numpy()
    )
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """The character model's n-grams and the weights of the terms that indicate toxicity."""

    grams: pa.Table
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text used as classifier input."""

        def init_task() -> Callable[[pa.Array], pa.Array]:
            restore = Deobfuscator(self.grams)
            return lambda texts: pa.array(
                restore(to_python_strings(texts)), pa.string()
            )

        return _map_texts(text, init_task, "string")

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        def init_task() -> Callable[[pa.Array], pa.Array]:
            featurize = partial(
                _lookup_term_indices, Deobfuscator(self.grams), pd.Index(self.terms)
            )
            return lambda texts: pa.array(
                _predict_probabilities(featurize(texts), self.weights, self.bias)
            )

        return _map_texts(text, init_task, "double")


def _aggregate_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled id in `docs`, with `toxic` and `repeated` flags."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_ids = docs.groupBy("doc_id").agg(F.expr("count(*) > 1 AS repeated"))
    return doc_labels.dropna().join(doc_ids, "doc_id")


def _build_training_examples(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Join one text to each checkpointed label. Only texts with duplicate ids are aggregated."""
    texts = docs.select("doc_id", text_or_empty())
    unique_ids = doc_labels.where("NOT repeated")
    duplicate_ids = doc_labels.where("repeated")
    examples = texts.join(broadcast_if_small(unique_ids), "doc_id").select(
        "toxic", "text"
    )
    if duplicate_ids.isEmpty():
        return examples
    duplicate_groups = texts.join(broadcast_if_small(duplicate_ids), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    return examples.unionByName(
        duplicate_groups.agg(F.max("text").alias("text")).drop("doc_id")
    )


def _count_terms(examples: DataFrame, ngrams: pa.Table) -> DataFrame:
    term_hashes = _map_texts(
        "text", lambda: partial(_hash_terms, Deobfuscator(ngrams)), "array<long>"
    )
    by_term = examples.select("toxic", F.explode(term_hashes).alias("term")).groupBy(
        "term"
    )
    return by_term.agg(
        F.expr("count_if(toxic) in_toxic"), F.expr("count_if(NOT toxic) in_clean")
    )


def _select_toxic_terms(counts: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select the terms most strongly associated with toxic documents, by lift and G-test."""
    n_toxic, n_clean = counts.selectExpr("sum(in_toxic)", "sum(in_clean)").first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)

    def log_likelihood(count: Column, total: int) -> Column:
        return sum(
            n * F.log(F.greatest(n, F.lit(1)) / total) for n in (count, total - count)
        )

    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    per_class_ll = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        clean_count, n_clean
    )
    g_statistic = 2 * (
        per_class_ll - log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
    meets_min_lift = toxic_count / n_toxic >= settings.min_lift * clean_count / n_clean
    selected = counts.where(
        meets_min_lift & (g_statistic >= settings.min_evidence)
    ).orderBy(-g_statistic, "term")
    return selected.select("term").toArrow()["term"].to_numpy()


def _loss_gradient(values: np.ndarray, patterns: pa.RecordBatch) -> np.ndarray:
    """Compute the count-weighted log loss gradient on `patterns` at `values` (bias and weights)."""
    features = patterns["present"]
    features = list_array(
        batches.lengths_to_offsets(features.value_lengths().to_numpy()),
        features.flatten(),
    )
    labels = patterns["toxic"].to_numpy(zero_copy_only=False)
    counts = patterns["count"].to_numpy()
    residuals = counts * (
        _predict_probabilities(features, values[1:], values[0]) - labels
    )
    pattern_idx = parent_indices(features.offsets.to_numpy())
    term_ids = features.values.to_numpy()
    return np.append(
        residuals.sum(), np.bincount(term_ids, residuals[pattern_idx], len(values) - 1)
    )


def _summed_gradient(patterns: DataFrame, values: np.ndarray) -> np.ndarray:
    """Aggregate `_loss_gradient` over a DataFrame of any size, collecting one sum per weight."""

    def sum_partition_gradient(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = sum(
            map(partial(_loss_gradient, values), partition), np.zeros(len(values))
        )
        indices = np.flatnonzero(gradient)
        yield pa.record_batch({"place": indices, "slope": gradient[indices]})

    gradient_df = (
        patterns.mapInArrow(sum_partition_gradient, "place long, slope double")
        .groupBy("place")
        .sum("slope")
    )
    indices, sums = (column.to_numpy() for column in gradient_df.toArrow().columns)
    return np.bincount(indices, sums, len(values))


def _fit_logistic_regression(
    patterns: DataFrame, n_terms: int, settings: ToxicitySettings
) -> np.ndarray:
    """Fit checkpointed pattern counts by projected RMSProp.

    Return the bias followed by the non-negative weights.
    """
    agg_exprs = (
        "sum(if(toxic, count, 0))",
        "sum(if(toxic, 0, count))",
        "sum(1 + size(present))",
    )
    n_toxic, n_clean, n_entries = (
        total or 0 for total in patterns.selectExpr(*agg_exprs).first()
    )
    params = np.zeros(1 + n_terms)
    squared_grads = np.zeros(1 + n_terms)
    params[0] = np.log((n_toxic + 0.5) / (n_clean + 1))
    if not n_terms:
        return params
    if n_entries <= settings.local_entries:
        (local_patterns,) = (
            patterns.orderBy("present", "toxic").toArrow().combine_chunks().to_batches()
        )
        loss_gradient = partial(_loss_gradient, patterns=local_patterns)
    else:
        loss_gradient = partial(_summed_gradient, patterns)
    for learning_rate in np.linspace(0.5, 0, settings.steps):
        gradient = loss_gradient(params) + np.append(0, settings.shrinkage * params[1:])
        squared_grads = 0.9 * squared_grads + gradient**2
        params -= learning_rate * gradient / np.sqrt(squared_grads + 1e-12)
        params[1:] = np.maximum(params[1:], 0)
    return params


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the `text` of the `docs` whose `doc_id` has a `toxic` label in `labels`.

    Null ids and null labels are skipped. Each id is used once, with its greatest text in byte
    order, and is toxic if any of its labels is. Null text is treated as empty, and texts are never
    truncated. Unless both classes are present, every text gets the same score, which is below 0.5
    if no document is toxic. Other columns are ignored.
    """
    with shuffle_cleanup(docs.sparkSession), stored_briefly(
        _aggregate_labels(docs, labels)
    ) as doc_labels:
        examples = _build_training_examples(docs, doc_labels)
        ngrams = count_ngrams(examples)
        with stored_briefly(_count_terms(examples, ngrams)) as term_counts:
            terms = _select_toxic_terms(term_counts, settings)
        features = _map_texts(
            "text",
            lambda: partial(
                _lookup_term_indices, Deobfuscator(ngrams), pd.Index(terms)
            ),
            "array<long>",
        )
        patterns = examples.select(features.alias("present"), "toxic").groupBy(
            "present", "toxic"
        )
        with stored_briefly(patterns.count()) as pattern_counts:
            bias, *weights = _fit_logistic_regression(
                pattern_counts, len(terms), settings
            )
    return ToxicityModel(ngrams, terms, np.array(weights), bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose `text` scores strictly below `threshold`.

    Texts are never truncated, and null and empty texts get the lowest score. Duplicate rows are
    all kept or all dropped. The schema is unchanged, and empty input produces empty output.
    """
    return docs.where(model.score("text") < threshold)
