"""A word bigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is fitted on the full corpus and grows with it, so both bigrams and words are sharded.
Each shard is a sorted array of 63-bit hashes with their statistics. To score a block of texts, a
task sends lookup requests to the relevant shards, and the responses are grouped with the block.
Only the most frequent words and bigrams are broadcast, since these hot keys would otherwise skew
the load on individual shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from playmart.llm import arrays, varints
from playmart.llm.bigrams import (
    SCORES_SCHEMA,
    NUM_WORD_STATS,
    Bigrams,
    find,
    lookup_stats,
    numbered,
    hash_bigrams,
    score_texts,
    frequency_spectrum,
    split,
    tokenize,
    compute_word_stats,
)
from playmart.llm.blocks import Batches, split_into_blocks
from playmart.session import finished_step, get_task_count

BLOCK_BYTES = 8 << 20
SHARD_WORDS = 1 << 22

# Broadcast bigrams with a relative frequency of at least 1/N, so at most N are broadcast.
COMMON_BIGRAMS = 1 << 23
# The same limit for words. Both only affect where statistics are looked up, not the scores.
COMMON_WORDS = 1 << 20

# Bigram shard IDs count up from 0; word shard IDs count down from -1.
_SHARD_SCHEMA = "shard INT, keys BINARY, tallies BINARY"


@dataclass(frozen=True)
class BigramModel:
    """A fitted model: sorted arrays in ``shards``, and data for all scoring tasks in ``shared``."""

    shard_count: int
    shards: DataFrame
    shared: dict[str, np.ndarray]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the frequencies of counts 1 to 4.

    Falls back to 0, 0.5, 1 and 1.5 if the corpus is too small to estimate them.
    """
    n = counts_of_counts.astype(float)
    k = np.arange(1, 4)
    if n.all():
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.insert(estimates, 0, 0)
    return np.insert(k / 2, 0, 0)


def compute_corpus_constants(bigrams: DataFrame, words: DataFrame) -> dict:
    """Compute discounts and totals from each shard's ``spectrum`` of raw or continuation counts."""
    total, *bigram_spectrum = _total_spectrum(bigrams)
    distinct, *word_spectrum = _total_spectrum(words)
    bigram_discounts = discounts(np.array(bigram_spectrum[:4]))
    unigram_discounts = discounts(np.array(word_spectrum[:4]))
    return {
        "discounts": bigram_discounts,
        "unigram_discounts": unigram_discounts,
        "unigram_floor": (unigram_discounts[[1, 2, 3, 3, 3]] @ word_spectrum or 1)
        / (sum(word_spectrum) + 1),
        "distinct_bigrams": max(distinct, 1),
        "total_bigrams": total,
    }


def fit(docs: DataFrame, words: int) -> BigramModel:
    """Fit the model on ``text``. ``words`` is the approximate word count, used to size the shards.

    No bigrams are pruned. The vocabulary has every observed word plus one out-of-vocabulary entry.
    """
    shard_count = max(get_task_count(docs.sparkSession), math.ceil(words / SHARD_WORDS))

    def count_block_bigrams(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, BLOCK_BYTES):
            bigrams = Bigrams(tokenize(block.column(0)))
            shards, offsets = split(bigrams.keys, shard_count)
            pairs = np.column_stack(
                [bigrams.words[bigrams.before], bigrams.words[bigrams.after]]
            )
            pairs = arrays.binary_array(
                pairs.ravel().view(np.uint8), 2 * pairs.itemsize * offsets
            )
            packed = pairs.cast(pa.binary()), varints.pack(
                np.bincount(bigrams.numbers), offsets
            )
            yield pa.record_batch([shards, *packed], ["shard", "pairs", "counts"])

    schema = f"{_SHARD_SCHEMA}, spectrum ARRAY<BIGINT>"
    merged = finished_step(
        docs.select("text")
        .mapInArrow(count_block_bigrams, "shard INT, pairs BINARY, counts BINARY")
        .groupBy("shard")
        .applyInArrow(lambda parts: _merge_bigram_shard(parts, shard_count), schema)
    )
    bigram_shards = merged.filter("shard >= 0")
    word_parts = merged.filter("shard < 0")
    vocabulary = finished_step(
        word_parts.groupBy("shard").applyInArrow(_merge_word_shard, schema)
    )

    shared = compute_corpus_constants(bigram_shards, vocabulary)
    total = shared["total_bigrams"]
    shared["common_keys"], shared["common_counts"] = _collect_frequent_entries(
        bigram_shards, 1, total / COMMON_BIGRAMS
    )
    common_words = _collect_frequent_entries(
        vocabulary, NUM_WORD_STATS, total / COMMON_WORDS
    )
    shared["common_words"], shared["common_tallies"] = common_words
    return BigramModel(
        shard_count, bigram_shards.union(vocabulary).drop("spectrum"), shared
    )


def _merge_bigram_shard(parts: pa.Table, shard_count: int) -> pa.Table:
    """Merge per-block counts into one bigram shard, and emit its partial stats per word shard."""
    pairs = (
        arrays.get_binary_buffers(parts["pairs"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, 2)
    )
    order = np.argsort(keys := hash_bigrams(*pairs.T))
    runs = arrays.run_offsets(keys := keys[order])
    keys = keys[runs[:-1]]
    counts = arrays.segment_sums(varints.unpack(parts["counts"])[0][order], runs)
    shard_row = _build_shard_row(parts, keys, counts, counts)

    words, word_ids = numbered(pairs[order[runs[:-1]]].ravel())
    stats = compute_word_stats(
        word_ids[::2], word_ids[1::2], counts, len(words)
    ).ravel()
    shards, offsets = split(words, shard_count)
    packed = varints.pack_ascending(words, offsets), varints.pack(
        stats, NUM_WORD_STATS * offsets
    )
    nulls = pa.nulls(len(shards), shard_row["spectrum"].type)
    return pa.concat_tables(
        [shard_row, pa.table([~shards, *packed, nulls], shard_row.column_names)]
    )


def _merge_word_shard(parts: pa.Table) -> pa.Table:
    """Merge the partial word statistics from the bigram shards into one word shard."""
    words, word_ids = numbered(varints.unpack_ascending(parts["keys"])[0])
    stats = np.zeros((len(words), NUM_WORD_STATS), np.int64)
    offset = 0
    for block in split_into_blocks(
        parts.select(["tallies"]).to_batches(), BLOCK_BYTES // 8
    ):
        partial_stats = varints.unpack(block["tallies"])[0].reshape(-1, NUM_WORD_STATS)
        for total, column in zip(stats.T, partial_stats.T, strict=True):
            np.add.at(total, word_ids[offset : offset + len(partial_stats)], column)
        offset += len(partial_stats)
    return _build_shard_row(parts, words, stats, stats[:, -1])


def _build_shard_row(
    parts: pa.Table, keys: np.ndarray, tallies: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Serialize a shard as one row, including the frequency spectrum of ``counts``."""
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "keys": varints.pack_ascending(keys),
            "tallies": varints.pack(tallies.ravel()),
            "spectrum": [frequency_spectrum(counts)],
        }
    )


def _total_spectrum(shards: DataFrame) -> list[int]:
    totals = shards.agg(*[F.sum(col("spectrum")[i]) for i in range(6)]).first()
    return [total or 0 for total in totals]


def _unpack_shards(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode shard rows into their keys and ``width`` statistics per key."""
    stats = varints.unpack(rows["tallies"])[0].reshape(-1, width)
    return varints.unpack_ascending(rows["keys"])[0], stats


def _collect_frequent_entries(
    shards: DataFrame, width: int, count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and statistics of entries that occur at least ``count`` times."""

    def filter_frequent(batches: Batches) -> Batches:
        for row in split_into_blocks(batches, 0):
            keys, stats = _unpack_shards(row, width)
            if (is_common := stats[:, 0] >= count).any():
                packed = varints.pack_ascending(keys[is_common]), varints.pack(
                    stats[is_common].ravel()
                )
                yield pa.record_batch(list(packed), ["keys", "tallies"])

    frequent = shards.select("keys", "tallies").mapInArrow(
        filter_frequent, "keys BINARY, tallies BINARY"
    )
    keys, stats = _unpack_shards(frequent.toArrow(), width)
    order = np.argsort(keys)
    return keys[order], stats[order]


def compute_perplexities(
    docs: DataFrame, model: BigramModel, without: str | None = None
) -> DataFrame:
    """Return ``text_hash`` (``xxhash64``), ``n_words`` and ``perplexity`` per distinct ``text``.

    ``without`` names a column of training texts to hold out. Each row is then scored with that
    text's bigrams subtracted from all counts and word statistics. Only corpus-level constants,
    such as the discounts, are left unchanged.

    Texts with no words have a null perplexity. Lookup responses are keyed by block, so ``docs``
    must have a deterministic row order across task retries, as any stored table does. Otherwise a
    retry fails the job rather than assigning scores to the wrong texts.
    """
    shard_count = model.shard_count
    shared = docs.sparkSession.sparkContext.broadcast(model.shared)

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            combined = pc.binary_join_element_wise(
                batch["text"], batch["other"], "", null_handling="replace"
            )
            for block in split_into_blocks(
                [batch.add_column(0, "both", combined)], BLOCK_BYTES
            ):
                yield from _build_lookup_requests(
                    block.drop_columns("both"), shard_count, shared.value
                )

    def score(responses: pa.Table) -> pa.Table:
        return _score_block(responses, shared.value)

    held_out = col(without) if without else lit(None).cast("string")
    is_self = held_out.eqNullSafe(col("text"))
    other_text = when(~is_self, held_out).alias("other")
    return (
        docs.select(
            "text",
            other_text,
            is_self.alias("itself"),
            xxhash64("text").alias("text_hash"),
        )
        .mapInArrow(
            build_requests, "shard INT, block BIGINT, keys BINARY, texts BINARY"
        )
        .groupBy("shard")
        .cogroup(model.shards.groupBy("shard"))
        .applyInArrow(
            _resolve_lookup_requests,
            "shard INT, block BIGINT, tallies BINARY, texts BINARY",
        )
        .groupBy("block")
        .applyInArrow(score, SCORES_SCHEMA)
        .distinct()
    )


def _extract_bigrams(block: pa.RecordBatch) -> Bigrams:
    return Bigrams(tokenize(pa.concat_arrays([block["text"], block["other"]])))


def _build_lookup_requests(
    block: pa.RecordBatch, shard_count: int, shared: dict
) -> Batches:
    """Yield a block's per-shard lookup requests, plus one row holding the serialized block."""
    bigrams = _extract_bigrams(block)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    payload = sink.getvalue().to_pybytes()
    block_id = xxhash.xxh64_intdigest(payload) >> 1

    def build_batch(shards: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
        null_columns = dict.fromkeys(
            ["keys", "texts"], pa.nulls(len(shards), pa.binary())
        )
        routing_keys = {"shard": shards, "block": np.full(len(shards), block_id)}
        return pa.record_batch(routing_keys | null_columns | columns)

    keys = bigrams.keys[~find(shared["common_keys"], bigrams.keys)[0]]
    shards, offsets = split(keys, shard_count)
    yield build_batch(shards, keys=varints.pack_ascending(keys, offsets))
    words = bigrams.words[~find(shared["common_words"], bigrams.words)[0]]
    shards, offsets = split(words, shard_count)
    yield build_batch(~shards, keys=varints.pack_ascending(words, offsets))
    # An out-of-range shard ID lets each block pass through the cogroup in its own group.
    yield build_batch(
        np.array([shard_count + block_id % 2**30], np.int32), texts=pa.array([payload])
    )


def _resolve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Resolve lookup requests against one shard, replacing their keys with the matching stats."""
    shard_id = (questions if len(questions) else shard)["shard"][0].as_py()
    width = NUM_WORD_STATS if shard_id < 0 else 1
    keys, offsets = varints.unpack_ascending(questions["keys"])
    stats = varints.pack(
        lookup_stats(*_unpack_shards(shard, width), keys).ravel(), width * offsets
    )
    return questions.set_column(2, "tallies", stats)


def _score_block(responses: pa.Table, shared: dict) -> pa.Table:
    """Compute one block's perplexities. Identical blocks share an ID, so they form one group."""
    ordering_error = RuntimeError(
        "a retried task got its rows in another order; store the texts first"
    )
    if not len(payloads := responses["texts"].drop_null()):
        raise ordering_error
    block = pa.ipc.open_stream(payloads[0].as_py()).read_next_batch()
    bigrams = _extract_bigrams(block)

    def gather_stats(
        keys: np.ndarray,
        common_keys: np.ndarray,
        common_stats: np.ndarray,
        rows: np.ndarray,
    ):
        is_common, indices = find(common_keys, keys)
        shard_stats = varints.unpack(responses["tallies"].take(rows))[0].reshape(
            -1, common_stats.shape[1]
        )
        if len(shard_stats) + len(indices) != len(keys):
            raise ordering_error
        stats = np.empty((len(keys), common_stats.shape[1]), np.int64)
        stats[is_common], stats[~is_common] = common_stats[indices], shard_stats
        return stats

    shards, rows = np.unique(responses["shard"].to_numpy(), return_index=True)
    bigram_rows = rows[shards >= 0]
    word_rows = rows[shards < 0][::-1]
    counts = gather_stats(
        bigrams.keys, shared["common_keys"], shared["common_counts"], bigram_rows
    )[:, 0]
    stats = gather_stats(
        bigrams.words, shared["common_words"], shared["common_tallies"], word_rows
    )
    is_other = ~block["itself"].to_numpy(zero_copy_only=False)
    held_out = np.arange(len(block)) + len(block) * is_other
    return score_texts(block["text_hash"], bigrams, counts, stats, held_out, shared)
