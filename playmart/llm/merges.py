"""Byte-level BPE merges within a pre-token, using a hierarchical-bitmap priority queue.

The parts of a pre-token form a linked list. Each adjacent pair found in the vocabulary is queued in
the bucket for its rank, and two find-first-set operations locate the lowest queued rank. Merges
require no rescanning, so the per-byte cost is about the same for short and megabyte-long pre-tokens.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

# Lower indices map to higher bits, so that ``bit_length`` finds the lowest index that is set.
_BITS = [1 << 255 - i for i in range(256)]


class RankQueue:
    """A priority queue of positions, ordered by lowest rank and then by leftmost position.

    Each 256-bit word marks the non-empty buckets among 256 ranks, and ``top`` marks the non-zero
    words. The queue is empty when ``top`` is zero.
    """

    __slots__ = ("_buckets", "_word_bits", "_words", "top")

    def __init__(self, size: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((size >> 8) + 1)
        self._word_bits = [1 << i for i in reversed(range(len(self._words)))]
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue ``position`` with priority ``rank``."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            word_idx = rank >> 8
            self._words[word_idx] |= _BITS[rank & 255]
            self.top |= self._word_bits[word_idx]

    def pop(self) -> tuple[int, int]:
        """Remove and return the smallest ``(rank, position)`` pair."""
        words = self._words
        word_idx = len(words) - self.top.bit_length()
        bit_idx = 256 - words[word_idx].bit_length()
        rank = word_idx * 256 + bit_idx
        bucket = self._buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self._buckets[rank]
        words[word_idx] ^= _BITS[bit_idx]
        if not words[word_idx]:
            self.top ^= self._word_bits[word_idx]
        return rank, bucket[0]


def apply_bpe_merges(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode one pre-token as token IDs. ``queue`` must be empty and is left empty."""
    get_rank = ranks.get
    push = queue.push
    pop = queue.pop
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    # The rank of each part merged with the next. Queue entries that do not match are stale.
    pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)] + [None]
    for pos, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, pos)

    while queue.top:
        rank, pos = pop()
        if pair_ranks[pos] != rank:
            continue
        right = next_pos[pos]
        next_pos[pos] = end = next_pos[right]
        pair_ranks[pos] = pair_ranks[right] = None
        if end < size:
            prev_pos[end] = pos
            pair_ranks[pos] = rank = get_rank(piece[pos : next_pos[end]])
            if rank is not None:
                push(rank, pos)
        if pos:
            left = prev_pos[pos]
            pair_ranks[left] = rank = get_rank(piece[left:end])
            if rank is not None:
                push(rank, left)

    token_ids, pos = [], 0
    while pos < size:
        end = next_pos[pos]
        token_ids.append(ranks[piece[pos:end]])
        pos = end
    return token_ids
