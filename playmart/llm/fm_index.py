"""Word-level FM-index over one shard of documents, with batched phrase search."""

import numpy as np

from playmart.llm import arrays

# Suffix array sampling interval; other positions are recovered by stepping back to a sampled one.
SAMPLE_EVERY = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in sorted order. The last symbol must be unique.

    Uses prefix doubling: the first pass sorts by as many symbols as fit in one key, and each later
    pass doubles the prefix length, but only for the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bit_width
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << bit_width | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[rows] = tied = tied[sort_order]
        run_offsets = arrays.run_offsets(keys[sort_order])
        run_lengths = np.diff(run_offsets)
        ranks[tied] = np.repeat(rows[run_offsets[:-1]], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        rows, tied = rows[is_tied], tied[is_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Pointerless wavelet tree with one bit vector per level, partitioned with zeros first.

    Levels start from the least significant bit, so the bottom level is sorted by symbol. A
    traversal therefore ends at the symbol's rank plus the number of smaller symbols, which is the
    last-to-first (LF) mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def last_to_first(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping at ``positions`` for ``symbols`` (by default, those stored there)."""
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.at(positions)
                if symbols is None
                else (symbols >> level & 1).astype(bool)
            )
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """Index for finding sequences of word IDs in texts. Matches never cross text boundaries."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        """Index at least one text; text ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
        n_texts = len(offsets) - 1
        # End each text with a unique sentinel to break ties between duplicates while sorting.
        symbols = np.insert(
            words.astype(np.int32) + n_texts, offsets[1:], np.arange(n_texts)
        )
        suffix_array = build_suffix_array(symbols)
        self._preceding = WaveletTree(
            np.maximum(symbols[suffix_array - 1] - (n_texts - 1), 0)
        )
        self._text_starts = offsets[:-1] + np.arange(n_texts)
        is_sampled = np.zeros(len(symbols), bool)
        is_sampled[::SAMPLE_EVERY] = is_sampled[self._text_starts] = True
        is_sampled = is_sampled[suffix_array]
        self._stored = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's half-open suffix array range, as a row of starts and a row of ends.

        Phrases are slices of ``words``, where -1 denotes an out-of-vocabulary word. Uses backward
        search, stopping early for each phrase once its range is empty.
        """
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = len(self._samples) + self._stored.zeros
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            next_words = words[starts[active] + lengths[active] - n_matched]
            rows = self._preceding.last_to_first(ranges[:, active], next_words + 1)
            ranges[:, active] = rows = np.where(next_words < 0, 0, rows)
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map each suffix array row to its start position in the concatenated words."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            done = self._stored.at(rows)
            positions[active[done]] = (
                self._samples[self._stored.rank(rows[done])] + steps
            )
            active = active[~done]
            rows = self._preceding.last_to_first(rows[~done])
            steps = steps + 1
        return positions - (np.searchsorted(self._text_starts, positions, "right") - 1)
