"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, concat_ranges, run_starts


def _sliding_byte_view(text: np.ndarray, dtype: str, padding: int) -> np.ndarray:
    """Return the `dtype` value at each byte offset, up to `padding` bytes into trailing zeros."""
    padded = np.append(text, np.zeros(padding + np.dtype(dtype).itemsize, np.uint8))
    return np.ndarray(len(text) + padding, dtype, padded, strides=(1,))


def _sort_by_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties on `depth` bytes."""
    sort_keys = _sliding_byte_view(text, ">u8", 0)[suffixes].astype(np.uint64)
    order = sort_keys.argsort()
    suffixes = suffixes[order]
    sort_keys = sort_keys[order]
    equals_next = sort_keys[1:] == sort_keys[:-1]
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    prefixes = _sliding_byte_view(text, f"S{max(depth, 8)}", 0)[suffixes[tied]]
    suffixes[tied] = suffixes[tied][prefixes.argsort(kind="stable")]
    return suffixes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty byte array, sorted by their first `depth` bytes.

    Stage one sorts only the S-type suffixes (those smaller than their successors) and places them
    at the ends of their first-byte buckets. Stage two scans the buckets from left to right, placing
    each L-type suffix (larger than its successor) at its bucket head on reaching that successor.
    """
    runs = run_starts(text)
    is_s_run = np.append(text[runs[:-1]] < text[runs[1:]], False)
    is_s_type = np.repeat(is_s_run, np.diff(runs, append=len(text)))
    s_suffixes = _sort_by_prefix(text, np.flatnonzero(is_s_type), depth)

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = text[l_suffixes]
        l_counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, l_counts)] = l_suffixes[
            first_bytes.argsort(kind="stable")
        ]
        bucket_heads[:] += l_counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            suffixes, cursor = (
                suffix_array[cursor : bucket_heads[byte]],
                bucket_heads[byte],
            )
            induce(suffixes)
        induce(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def common_prefix_lengths(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `depth`.

    The text is treated as zero-padded, as in `build_suffix_array`.
    """
    words = _sliding_byte_view(text, "<u8", depth).copy()
    lengths = np.append(0, np.full(len(suffix_array) - 1, depth))
    active = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:].take(left) ^ words[offset:].take(right)
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] = offset + (trailing_zeros >> 3).astype(np.int64)
        matching = np.flatnonzero(diff_bits == 0)
        active = active[matching]
        left = left[matching]
        right = right[matching]
    return np.minimum(lengths, depth)
