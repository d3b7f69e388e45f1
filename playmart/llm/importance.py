"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Words and word pairs (bigrams) are hashed into buckets with CRC-32. A document's weight is the
log-likelihood ratio of its buckets under the target versus the corpus. Adding Gumbel noise makes
top-k selection by weight equivalent to sampling without replacement.

The CRC states of frequent words and the buckets of frequent pairs are precomputed and broadcast.
Other words are hashed directly, and other pairs resume from the CRC state of their first word.
Both paths give the same bucket, so the frequent vocabulary does not affect counts or weights.
"""

import math
import zlib
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    sha2,
    substring,
    when,
)

from playmart.llm import arrays
from playmart.llm.blocks import Batches, split_into_blocks, map_blocks
from playmart.llm.texts import ASCII_NON_ALPHANUMERIC, Texts, Words
from playmart.operators.ranking import numbered
from playmart.session import checkpoint_to_parquet

NUM_BUCKETS = 10_000
FREQUENT_VOCAB_SIZE = 1 << 16
# Weights and noise are fixed-point integers (this many units per nat), so sums are exact in any order.
LOG_WEIGHT_SCALE = 1000

_BLOCK_BYTES = 2 << 20
# Minimum occurrences within a block for a feature to be a candidate for the frequent vocabulary.
_MIN_CANDIDATE_COUNT = 3


@dataclass(frozen=True)
class FrequentVocabulary:
    """Frequent ``words`` with their CRC ``states``, and frequent ``pairs`` with their buckets.

    Pairs are encoded as ``first * len(words) + second``, using indices into ``words``, and sorted.
    """

    buckets: int
    with_pairs: bool
    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    def features(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (bucket per occurrence, text offsets) for words and, if enabled, for pairs."""
        word_ids, unique_words = words.numbered()
        vocab_ids = (
            pc.index_in(unique_words, self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        states = np.empty(len(vocab_ids), np.int64)
        states[vocab_ids >= 0] = self.states[vocab_ids[vocab_ids >= 0]]
        states[vocab_ids < 0] = _checksums(unique_words.filter(vocab_ids < 0))
        features = [((states % self.buckets)[word_ids], words.offsets)]
        if self.with_pairs:
            first_ids, second_ids, pair_ids = _distinct_pairs(words, word_ids)
            both_in_vocab = (vocab_ids[first_ids] >= 0) & (vocab_ids[second_ids] >= 0)
            keys = np.where(
                both_in_vocab,
                vocab_ids[first_ids] * len(self.words) + vocab_ids[second_ids],
                -1,
            )
            vocab_pair_ids = (
                pc.index_in(keys, pa.array(self.pairs)).fill_null(-1).to_numpy()
            )
            buckets = np.empty(len(keys), np.int64)
            is_oov = vocab_pair_ids < 0
            buckets[~is_oov] = self.pair_buckets[vocab_pair_ids[~is_oov]]
            oov_checksums = _extend_checksums(
                states[first_ids[is_oov]], unique_words.take(second_ids[is_oov])
            )
            buckets[is_oov] = oov_checksums % self.buckets
            features.append(
                (
                    buckets[pair_ids],
                    arrays.lengths_to_offsets((words.counts - 1).clip(0)),
                )
            )
        return features


def _words(strings: pa.Array) -> Words:
    return Words(Texts(strings, lower=True), ASCII_NON_ALPHANUMERIC)


def _checksums(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64)


def _extend_checksums(states: np.ndarray, words: pa.Array) -> np.ndarray:
    """Extend each CRC state with a space followed by the corresponding word."""
    prefix_states = map(zlib.crc32, repeat(b" "), states.tolist())
    return np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False), prefix_states), np.int64
    )


def _distinct_pairs(words: Words, word_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the two word IDs of each distinct pair, and the pair ID of each occurrence."""
    starts = words.windows(2)
    keys = word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1]
    keys, pair_ids = np.unique(keys, return_inverse=True)
    return *np.divmod(keys, 1 << 32), pair_ids


def fit_frequent_vocabulary(
    docs: DataFrame, buckets: int, with_pairs: bool, size: int = FREQUENT_VOCAB_SIZE
) -> FrequentVocabulary:
    """Build the frequent vocabulary of ``docs``, with at most ``size`` words and ``size`` pairs."""

    def find_candidates(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            word_ids, unique_words = (words := _words(block["text"])).numbered()
            features = [
                [
                    unique_words,
                    pa.nulls(len(unique_words), unique_words.type),
                    np.bincount(word_ids),
                ]
            ]
            if with_pairs:
                *pair_word_ids, pair_ids = _distinct_pairs(words, word_ids)
                features.append(
                    [*map(unique_words.take, pair_word_ids), np.bincount(pair_ids)]
                )
            for first, second, counts in features:
                columns = [first.cast(pa.binary()), second.cast(pa.binary()), counts]
                batch = pa.record_batch(columns, ["first", "second", "count"])
                yield batch.filter(counts >= _MIN_CANDIDATE_COUNT)

    candidates = docs.select("text").mapInArrow(
        find_candidates, "first BINARY, second BINARY, count LONG"
    )
    totals = checkpoint_to_parquet(
        candidates.groupBy("first", "second").agg(F.sum("count").alias("count"))
    )

    def get_top_features(condition: Column) -> list[pa.Array]:
        top = (
            totals.filter(condition)
            .orderBy(desc("count"), "first", "second")
            .limit(size)
            .toArrow()
        )
        return [
            top[name].combine_chunks().cast(pa.large_binary())
            for name in ("first", "second")
        ]

    words, _ = get_top_features(isnull("second"))
    id_columns = [
        pc.index_in(column, words).fill_null(-1)
        for column in get_top_features(isnotnull("second"))
    ]
    vocab_ids = np.array([column.to_numpy() for column in id_columns], np.int64)
    first_ids, second_ids = np.unique(
        vocab_ids[:, (vocab_ids >= 0).all(axis=0)], axis=1
    )
    states = _checksums(words)
    pair_buckets = (
        _extend_checksums(states[first_ids], words.take(second_ids)) % buckets
    )
    return FrequentVocabulary(
        buckets,
        with_pairs,
        words,
        states,
        first_ids * len(words) + second_ids,
        pair_buckets,
    )


def count_features_by_bucket(docs: DataFrame, vocab_fields: Broadcast) -> np.ndarray:
    """Count features per bucket across all texts. Each task pre-aggregates to one sum per bucket."""

    def count_partition(batches: Batches) -> Batches:
        vocab = FrequentVocabulary(**vocab_fields.value)
        totals = np.zeros(vocab.buckets, np.int64)
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            for buckets, _ in vocab.features(_words(block["text"])):
                totals += np.bincount(buckets, minlength=len(totals))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket LONG, count LONG"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(vocab_fields.value["buckets"], np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, with add-one smoothing."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def with_weights(
    docs: DataFrame,
    target: DataFrame,
    with_pairs: bool = True,
    buckets: int = NUM_BUCKETS,
    head_size: int = FREQUENT_VOCAB_SIZE,
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` to ``docs``, computed over the full ``text``.

    Words are split on non-alphanumeric ASCII characters, and A to Z are lower-cased. The features
    are the words and, if ``with_pairs`` is set, their bigrams. The weight is the sum of their log
    ratios (see ``compute_log_ratios``), with the ``text`` of ``target`` as the target corpus.

    Null and empty texts have weight 0. Duplicate rows are each counted, and a target without words
    gives a uniform distribution over buckets. Other columns are preserved unless they share a name
    with an output column. No text is shuffled, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    # Broadcasts do not serialise code, so send the vocabulary's fields rather than the instance.
    vocab_fields = sc.broadcast(
        vars(fit_frequent_vocabulary(docs, buckets, with_pairs, head_size))
    )
    log_ratios = sc.broadcast(
        compute_log_ratios(
            count_features_by_bucket(docs, vocab_fields),
            count_features_by_bucket(target, vocab_fields),
        )
    )

    def compute_weights(strings: pa.Array) -> list[np.ndarray]:
        features = FrequentVocabulary(**vocab_fields.value).features(
            words := _words(strings)
        )
        weights = sum(
            arrays.segment_sums(log_ratios.value[bucket_ids], offsets)
            for bucket_ids, offsets in features
        )
        return [words.counts, sum(np.diff(offsets) for _, offsets in features), weights]

    output_schema = "n_words BIGINT, n_features BIGINT, weight BIGINT"
    return map_blocks(docs, ["text"], compute_weights, output_schema, _BLOCK_BYTES)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-LOG_WEIGHT_SCALE * log(-log(uniform)))


def draw(
    weighted_docs: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Return ``doc_id``, the three ``with_weights`` columns, ``score`` and ``rank`` for each row.

    The score is the weight plus noise that depends only on ``seed`` and ``doc_id``. Of the rows
    with at least ``min_words`` words, the top ``percent`` (rounded down) are selected and ranked
    from 1; all others have a null rank. Ties go to the smaller ID. A null ID is hashed as an empty
    string and sorts last in ties. Duplicate rows get consecutive ranks.
    """
    docs = weighted_docs.select("doc_id", "n_words", "n_features", "weight")
    scored = checkpoint_to_parquet(
        docs.withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    is_eligible = col("n_words") >= min_words
    rank = col("rank")
    sample_size = percent * scored.filter(is_eligible).count() // 100
    sort_keys = [desc("score"), asc_nulls_last("doc_id"), "n_words"]
    ranked = numbered(scored.filter(is_eligible), [], sort_keys, "rank")
    ranked = ranked.withColumn("rank", when(rank <= sample_size, rank))
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
