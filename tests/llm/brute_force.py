"""Brute-force reference implementations of the LLM data operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

import numpy as np
import regex
import xxhash


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None) -> set[tuple]:
    words = split_on_whitespace(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def classes(ids: Sequence, is_linked: Callable[[int, int], bool]) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            degrees.update((a, b))
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    min_ids = [
        min({ids[row] for row in members} - {None}, default=None)
        for members in components
    ]
    return [(degrees[row], min_ids[row]) for row in range(len(ids))]


def near_duplicate_clusters(rows: Sequence[tuple], threshold_pct: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]

    def is_linked(a: int, b: int) -> bool:
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        )

    clusters = classes(ids, is_linked)
    return [
        (id_, len(s), min_id, id_ == min_id)
        for id_, s, (_, min_id) in zip(ids, sets, clusters)
    ]


def embedding_clusters(rows: Sequence[tuple], min_cosine: float) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], float)
        is_valid = np.isfinite(values).all() and values.any()
        return values / math.hypot(*values) if is_valid else None

    ids, vectors, labels = zip(
        *((id_, normalize(vector), label) for id_, vector, label in rows)
    )

    def is_linked(a: int, b: int) -> bool:
        if (
            labels[a] is None
            or labels[a] != labels[b]
            or vectors[a] is None
            or vectors[b] is None
        ):
            return False
        return (
            len(vectors[a]) == len(vectors[b]) and vectors[a] @ vectors[b] >= min_cosine
        )

    return [
        (id_, n, min_id, id_ == min_id)
        for id_, (n, min_id) in zip(ids, classes(ids, is_linked))
    ]


def compute_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], ngram_size: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[i : i + ngram_size], set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    matched_positions.update(range(i + 1, i + length + 1))
                    matched_items.update(ngram_index[words[i : i + length]])
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_items - {None}),
            )
        )
    return result


def remove_repeated_spans(rows: Sequence[tuple], min_bytes: int) -> list[tuple]:
    """Return each row's id, byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if data[i : i + min_bytes] in seen:
                mask[i : i + min_bytes] = b"\1" * min_bytes
            seen.add(data[i : i + min_bytes])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(byte for byte, removed in zip(data, mask) if not removed)
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            remaining,
        )
    return [results[row] for row in rows]


def unigram_scores(
    train_texts: Sequence[str | None], texts: Sequence[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs = [
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    ]
    return [
        (len(c), sum(map(bool, c)), sum(math.log10((n + 1) / total) for n in c))
        for c in freqs
    ]


def terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def build_lexicon(texts: Sequence[str | None], settings) -> set[str]:
    doc_freqs = Counter(term for text in texts for term in terms(text))
    idfs = {term: math.log10(len(texts) / count) for term, count in doc_freqs.items()}
    return {
        term
        for term, idf in idfs.items()
        if settings.min_idf <= idf <= settings.max_idf
    }


def fingerprint(text: str | None, lexicon: set[str], settings) -> str:
    seed = xxhash.xxh64_intdigest(str(settings.seed).encode(), 42)
    subsets = defaultdict(list)
    for term in sorted(terms(text) & lexicon or terms(text) or {text or ""}):
        uniform_hash = ((xxhash.xxh64_intdigest(term.encode(), seed) >> 11) + 1) / 2**53
        subset = (
            math.floor(-math.log2(uniform_hash) * settings.halving) % settings.subsets
        )
        subsets[subset].append(chr(subset) + term)
    parts = [" ".join(subsets[subset]) for subset in sorted(subsets)]
    full_hash, *subset_hashes = (
        hashlib.sha1(x.encode()).hexdigest() for x in [" ".join(parts), *parts]
    )
    return "-".join([full_hash, *(digest[:12] for digest in subset_hashes)])


def fingerprint_similarity(left: str, right: str) -> float:
    left_hashes = set(left.split("-"))
    right_hashes = set(right.split("-"))
    return len(left_hashes & right_hashes) / max(len(left_hashes), len(right_hashes))


def vector_codes(rows: Sequence[tuple], settings) -> tuple[list[tuple], np.ndarray]:
    """Product-quantize `(vec_id, vector, ...)` rows using naive k-means.

    Return the valid rows with their codes and quantization errors, and the codebooks.
    """
    valid_rows = [
        row
        for row in rows
        if row[1] is not None and np.isfinite(np.float64(row[1])).all()
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], list(row[1])))
    subspace_dim = math.ceil(max(len(row[1]) for row in valid_rows) / settings.parts)
    points = np.zeros((len(valid_rows), settings.parts * subspace_dim), np.int64)
    for point, row in zip(points, valid_rows):
        point[: len(row[1])] = [math.floor(settings.scale * float(x)) for x in row[1]]

    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(points, settings.parts, axis=1):
        centroids = subvectors[: settings.entries].copy()
        for step in range(settings.steps + 1):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for k in set(nearest) if step < settings.steps else ():
                centroids[k] = (
                    subvectors[nearest == k].sum(axis=0) // (nearest == k).sum()
                )
        codebooks.append(centroids)
        codes.append(nearest.tolist())
        errors += distances.min(axis=1)
    encoded = zip(valid_rows, map(bytes, zip(*codes)), errors.tolist())
    return [(row[0], *row[2:], code, error) for row, code, error in encoded], np.array(
        codebooks
    )


def phrase_counts(rows: Sequence[tuple], max_words: int) -> dict[str, Counter]:
    """Count word n-grams per language in `(lang, text)` rows."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts["und" if lang is None else lang].update(
                tuple(words[start:end])
                for start in range(len(words))
                for end in range(start, min(start + max_words, len(words)) + 1)
            )
    return counts


def collocations(rows: Sequence[tuple], settings) -> list[tuple]:
    result, min_count = [], settings.phrases.min_count
    for lang, freq in phrase_counts(rows, settings.phrases.max_words).items():
        candidates = [
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        ]
        subsumed = {
            inner
            for outer in candidates
            for inner in (outer[i:j] for i, j in combinations(range(len(outer) + 1), 2))
            if inner != outer
            and 100 * freq[outer] >= settings.absorbed_percent * freq[inner]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            n, splits = freq[phrase], [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * n * n // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append((" ".join(phrase), n, left, right, freq[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: settings.top], 1)
        ]
    return result
