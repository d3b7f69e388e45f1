"""Bigram extraction for a block of texts, and Kneser-Ney scoring against corpus statistics."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm import arrays
from playmart.llm.blocks import BLOCK_BYTES, split_into_blocks
from playmart.llm.texts import Texts, Words, xxh64

SCORES_SCHEMA = "text_hash BIGINT, n_words BIGINT, perplexity DOUBLE"

# Fixed-point units per nat. Summing log-probabilities as integers makes the sum order-independent.
_LOG_PROB_SCALE = 1024
# Per-word statistics: the total count of bigrams starting with the word, how many distinct ones
# occur once, twice and more often, and the number of distinct bigrams ending with the word (its
# continuation count). Bigrams only store a count.
NUM_WORD_STATS = 5
# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
# Approximate words per scoring batch, chosen so that the working arrays fit in the CPU cache.
SCORED_WORDS = 1 << 15


class Tokens(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` is ``words[places[offsets[i]:offsets[i + 1]]]``.

    ``words`` holds the sorted distinct 63-bit hashes. Word 0 is the start-of-text token.
    """

    words: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def hash_words(words: Words) -> np.ndarray:
    """Return an unsigned 64-bit hash of all bytes of each word, stable across blocks."""
    data, offsets = arrays.get_binary_buffers(words.strings)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)

    def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return windows[starts] << (64 - 8 * lengths.clip(max=8)).view(np.uint64)

    hashes = arrays.combine_hashes(
        np.ones(1, np.uint64), read_chunks(starts, lengths)
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        hashes[pending] = arrays.combine_hashes(
            hashes[pending], read_chunks(starts[pending] + byte_offset, remaining)
        )
        pending = pending[remaining > 8]
    hashes[pending] = xxh64(words.strings.take(pending))
    return arrays.combine_hashes(hashes, np.ones(1, np.uint64))


def tokenize(strings: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    hashes, lengths = [], []
    for block in split_into_blocks([pa.record_batch([strings], ["text"])], BLOCK_BYTES):
        words = Words(Texts(block.column(0)))
        hashes.append(hash_words(words))
        lengths.append(words.counts)
    return tokens_from_hashes(np.concatenate(hashes), np.concatenate(lengths))


def tokens_from_hashes(hashes: np.ndarray, lengths: np.ndarray) -> Tokens:
    """Build ``Tokens`` from unsigned 64-bit word hashes and the word count of each text."""
    words, indices = unique_with_inverse(
        np.insert((hashes >> 1).view(np.int64).clip(1), 0, 0)
    )
    return Tokens(words, indices[1:], arrays.lengths_to_offsets(lengths))


def _get_context_indices(tokens: Tokens) -> np.ndarray:
    """Return the vocabulary index of the word preceding each token."""
    context_indices = np.insert(tokens.places, 0, 0)
    context_indices[tokens.offsets] = 0
    return context_indices[:-1]


class Bigrams:
    """A block's sorted distinct word hashes (``words``) and bigram hashes (``keys``).

    Text ``i`` consists of the keys at indices ``numbers[offsets[i]:offsets[i + 1]]``. ``firsts``
    and ``seconds`` hold their word indices in the same order. Word 0 is the start-of-text token.
    """

    def __init__(self, tokens: Tokens):
        self.words, self.seconds, self.offsets = tokens
        self.firsts = _get_context_indices(tokens)
        self.keys, self.numbers = unique_with_inverse(get_bigram_keys(tokens))

    @cached_property
    def before(self) -> np.ndarray:
        """The vocabulary index of each key's first word."""
        return self._by_key(self.firsts)

    @cached_property
    def after(self) -> np.ndarray:
        """The vocabulary index of each key's second word."""
        return self._by_key(self.seconds)

    def _by_key(self, word_indices: np.ndarray) -> np.ndarray:
        result = np.empty(len(self.keys), np.int32)
        result[self.numbers] = word_indices
        return result


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative keys."""
    return sort_with_indices(keys)[0]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` of non-negative keys, and the sorted keys.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. If the truncated key bits affect the order, a second sort fixes the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = keys >> truncated_bits
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        correction = np.argsort(keys, kind="stable")
        return order[correction], keys[correction]
    return order, keys


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative keys, and each key's index into them."""
    order, keys = sort_with_indices(keys)
    is_new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return keys.compress(is_new), inverse


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``unique_with_inverse``, but deduplicate before sorting. Faster if most hashes repeat."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct, inverse = unique_with_inverse(encoded.dictionary.to_numpy())
    return distinct, inverse[encoded.indices.to_numpy()]


def _hash_context(words: np.ndarray) -> np.ndarray:
    """Rehash each word so that a bigram's key depends on word order."""
    return (
        arrays.combine_hashes(words.view(np.uint64), np.ones(1, np.uint64)) >> 1
    ).view(np.int64)


def hash_bigrams(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Compute the 63-bit hash of each bigram from the hashes of its two words."""
    return _hash_context(before) ^ after


def get_bigram_keys(tokens: Tokens) -> np.ndarray:
    """Return the ``hash_bigrams`` key of the bigram ending at each token."""
    contexts = _hash_context(tokens.words).take(_get_context_indices(tokens))
    return contexts ^ tokens.words.take(tokens.places)


def get_bigram_keys_in_range(
    tokens: Tokens, number: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices and ``get_bigram_keys`` values in key range ``number`` of ``count``.

    A key's high bits determine its range, so full keys are only computed for matching tokens.
    """
    contexts = _hash_context(tokens.words)
    context_indices = _get_context_indices(tokens)
    high_bits = (contexts >> 32).astype(np.int32)[context_indices]
    high_bits ^= (tokens.words >> 32).astype(np.int32)[tokens.places]
    start, end = (-(-(i << 31) // count) for i in (number, number + 1))
    matches = np.flatnonzero((high_bits >= start) & (high_bits <= end - 1))
    return (
        matches,
        contexts[context_indices.take(matches)]
        ^ tokens.words[tokens.places.take(matches)],
    )


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Assign each key to one of ``shard_count`` equal-width key ranges."""
    return ((keys >> 32) * shard_count >> 31).astype(np.int32)


def split(keys: np.ndarray, shard_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted ``keys``, and the offsets of each shard's keys."""
    shards = assign_shards(keys, shard_count)
    offsets = arrays.run_offsets(shards)
    return shards[offsets[:-1]], offsets


def frequency_spectrum(counts: np.ndarray) -> np.ndarray:
    """Return the sum of ``counts``, followed by how many of them are 1, 2, 3, 4 and 5 or more."""
    return np.append(counts.sum(), np.bincount(counts.clip(max=5), minlength=6)[1:])


def compute_word_stats(
    before: np.ndarray, after: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Compute the ``NUM_WORD_STATS`` statistics of ``size`` words from distinct bigrams' counts."""
    flat_indices = before.astype(np.int64) * NUM_WORD_STATS + counts.clip(max=3)
    stats = np.bincount(flat_indices, minlength=size * NUM_WORD_STATS).reshape(
        size, NUM_WORD_STATS
    )
    stats[:, 0] = np.bincount(before, counts, size)
    stats[:, -1] = np.bincount(after[counts > 0], minlength=size)
    return stats


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys present in ``sorted_keys``, and their indices in that array."""
    indices = np.searchsorted(sorted_keys, keys)
    found = np.append(sorted_keys, -1)[indices] == keys
    return found, indices[found]


def lookup_stats(
    sorted_keys: np.ndarray, tallies: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the statistics of each key, returning zeros for keys not in ``sorted_keys``."""
    found, indices = find(sorted_keys, keys)
    result = np.zeros((len(keys), *tallies.shape[1:]), np.int64)
    result[found] = tallies[indices]
    return result


def score_texts(
    text_hashes: pa.Array,
    bigrams: Bigrams,
    counts: np.ndarray,
    tallies: np.ndarray,
    held_out: np.ndarray,
    model_params: dict,
) -> pa.Table:
    """Score a block's first texts, excluding the counts of text ``held_out[i]`` for text ``i``.

    ``counts`` and ``tallies`` are the corpus-wide statistics for the block's keys and words.
    Returns a table with ``SCORES_SCHEMA``.
    """
    num_requested = len(held_out)
    lengths = np.diff(bigrams.offsets)
    held_out = np.append(held_out, np.arange(num_requested, len(lengths)))
    discount_mass = sum(
        model_params["discounts"][count] * tallies[:, count] for count in (1, 2, 3)
    )
    model = _BigramStats(
        counts, tallies[:, 0].copy(), discount_mass, tallies[:, -1].copy()
    )
    nll = np.zeros(len(lengths), np.int64)
    for texts in _split_scoring_batches(held_out, lengths):
        stats = _leave_one_out_stats(
            bigrams, model, texts, held_out[texts], model_params["discounts"]
        )
        offsets = arrays.lengths_to_offsets(lengths[texts])
        nll[texts] = arrays.segment_sums(
            _negative_log_probs(stats, model_params), offsets
        )
    nll = nll[:num_requested]
    word_counts = lengths[:num_requested]
    perplexity = pa.array(
        np.exp(nll / _LOG_PROB_SCALE / word_counts.clip(1)), mask=word_counts == 0
    )
    return pa.table(
        {"text_hash": text_hashes, "n_words": word_counts, "perplexity": perplexity}
    )


class _BigramStats(NamedTuple):
    """Statistics needed to compute Kneser-Ney bigram probabilities.

    ``counts`` holds the bigram counts, ``totals`` the context totals of first words, ``freed`` the
    mass discounted from those totals, and ``ended`` the continuation counts of second words.
    """

    counts: np.ndarray
    totals: np.ndarray
    freed: np.ndarray
    ended: np.ndarray


def _split_scoring_batches(
    held_out: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Split text indices into batches of about ``SCORED_WORDS`` words, grouped by held-out text."""
    order = stable_argsort(held_out)
    group_starts = arrays.run_offsets(held_out[order])[:-1]
    batch_ids = arrays.lengths_to_offsets(lengths[order])[group_starts] // SCORED_WORDS
    return np.split(order, group_starts[arrays.run_offsets(batch_ids)[1:-1]])


def _leave_one_out_stats(
    bigrams: Bigrams,
    model: _BigramStats,
    texts: np.ndarray,
    held_out: np.ndarray,
    discounts: np.ndarray,
) -> _BigramStats:
    """Return per-token statistics for ``texts``, minus each one's ``held_out`` text's contribution.

    ``model`` is indexed by the block's keys and words, and ``discounts`` by bigram count.
    """
    lengths = bigrams.offsets[texts + 1] - bigrams.offsets[texts]
    tokens = arrays.concat_ranges(bigrams.offsets[texts], lengths)
    groups = np.repeat(held_out, lengths)
    keys = bigrams.numbers[tokens]
    first = bigrams.firsts[tokens]
    second = bigrams.seconds[tokens]
    is_held_out = np.repeat(held_out == texts, lengths)

    # Assign a group id to each (held-out text, bigram) and (held-out text, word) pair.
    bigram_groups = unique_with_inverse(groups * len(bigrams.keys) + keys)[1]
    word_groups = unique_with_inverse(
        np.append(groups * len(bigrams.words) + second, held_out * len(bigrams.words))
    )
    second_groups, start_groups = np.split(
        word_groups[1].astype(np.intp), [len(tokens)]
    )
    first_groups = np.roll(second_groups, 1)
    first_groups[arrays.lengths_to_offsets(lengths)[:-1][lengths > 0]] = start_groups[
        lengths > 0
    ]

    def sum_over_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values).take(group_ids)

    held_out_counts = sum_over_group(bigram_groups, is_held_out).astype(np.int64)
    # Clip at zero because the block may contain texts that the model has not counted.
    counts = (model.counts.take(keys) - held_out_counts).clip(0)
    weights = is_held_out / held_out_counts.clip(1)
    discount_deltas = discounts.take(
        counts + held_out_counts, mode="clip"
    ) - discounts.take(counts, mode="clip")
    removed_continuations = np.rint(
        sum_over_group(second_groups, weights * (counts == 0))
    ).astype(np.int64)
    return _BigramStats(
        counts,
        model.totals.take(first) - sum_over_group(first_groups, is_held_out),
        model.freed.take(first)
        - sum_over_group(first_groups, weights * discount_deltas),
        (model.ended.take(second) - removed_continuations).clip(0),
    )


def _negative_log_probs(stats: _BigramStats, model_params: dict) -> np.ndarray:
    """Return each token's negative log-probability as an integer scaled by ``_LOG_PROB_SCALE``."""
    counts, totals, discount_mass, continuations = stats
    unigram = (
        continuations
        - model_params["unigram_discounts"].take(continuations, mode="clip")
        + model_params["unigram_floor"]
    )
    unigram /= model_params["distinct_bigrams"]
    discounted_counts = counts - model_params["discounts"].take(counts, mode="clip")
    interpolated = (discounted_counts + discount_mass * unigram) / totals.clip(1)
    # Back off to the unigram probability only for unseen contexts.
    probabilities = np.where((totals > 0) & (interpolated > 0), interpolated, unigram)
    return np.rint(-_LOG_PROB_SCALE * np.log(probabilities)).astype(np.int32)
