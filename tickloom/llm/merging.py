"""Byte-pair encoding (BPE) merges for a single word in `O(n log n)` time."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush


def merge_pairs[Word: (str, bytes)](
    word: Word, ranks: Mapping[Word, float]
) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no ranked pairs remain.

    Symbols form a doubly linked list indexed by start offset. Candidate pairs are kept in a
    min-heap, and stale entries are skipped when popped. Returns the number of merges and each
    symbol's end offset, which is 0 if the symbol was merged into its predecessor.
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, 0, left
        n_merges += 1
        if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return n_merges, next_pos
