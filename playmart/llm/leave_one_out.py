"""Fit a Kneser-Ney model and compute leave-one-out perplexities with low disk usage.

When the texts being scored are the training texts, counting and lookup share one exchange. Each
block sends its sorted hashes to the shards. Each shard merges them into one sorted array and
returns the totals in request order, so hashes are shuffled only once and raw text never is:

1. Extract duplicates into additional blocks, whose counts are subtracted.
2. Sum the counts in each bigram shard, and assign one owner block to each bigram.
3. Compute each block's word statistics over the bigrams it owns.
4. Sum those statistics in each word shard.
5. Score each block against its slice of the model, materialized in steps 2 and 4.

Each word or bigram is sent to its shard only once per block, regardless of its frequency.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)

from playmart.llm import arrays, bigrams, varints
from playmart.llm.blocks import Batches, split_into_blocks
from playmart.llm.kneser_ney import compute_corpus_constants
from playmart.llm.token_blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    Block,
    decoded,
    encode_block,
    iter_blocks,
    text_hashes,
    get_block_vocabulary,
)
from playmart.operators.joins import lookup_join, union_all
from playmart.session import finished_step, passing_steps

SHARD_WORDS = 1 << 21
# Rounds per step. Shuffle files are freed between rounds; the value does not affect scores.
ROUNDS = 6
# Each counting round scans all blocks. Counting runs first, when there is space for larger rounds.
COUNTING_ROUNDS = 4

_LAST_BLOCK = 2**63 - 1
_REQUEST_SCHEMA = "shard INT, block BIGINT"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, totals BINARY, spectrum ARRAY<BIGINT>"


class _PartitionPlan(NamedTuple):
    """The shard count, number of read tasks per round, and block ID boundaries between rounds."""

    shards: int
    tasks: int
    block_bounds: list[int]


def _plan_partitions(rows: DataFrame) -> _PartitionPlan:
    """Range-partition block IDs into rounds, so that each round can skip the others' files."""
    quantiles = [round_idx / ROUNDS for round_idx in range(ROUNDS)]
    word_count, starts = rows.agg(
        F.sum("n_words"), percentile_approx("block", quantiles)
    ).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    task_count = max(cores, math.ceil((word_count or 0) / SHARD_WORDS / ROUNDS))
    # Use a multiple of both round counts so that no shard spans two rounds.
    step = math.lcm(ROUNDS, COUNTING_ROUNDS)
    shard_count = step * math.ceil(task_count * ROUNDS / step)
    return _PartitionPlan(
        shard_count, task_count, sorted({0, *(starts or [])[1:], _LAST_BLOCK})
    )


def perplexities(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``text_hash``, ``n_words`` and ``perplexity`` per text, holding out its ``family``.

    ``blocks`` and ``rows`` come from a stored corpus. ``rows`` must also have ``n_words`` and
    ``family``, the ``text_hash`` of the duplicate cluster's canonical text. That text is counted
    once and held out when scoring any cluster member. Join the result on both hashes, because it
    contains extra pairs. Texts with no words have a null perplexity; an empty corpus gives no rows.
    """
    plan = _plan_partitions(rows)
    blocks = union_all([blocks, _build_surplus_blocks(blocks, rows, plan)])
    plan = plan._replace(block_bounds=[-_LAST_BLOCK, *plan.block_bounds])
    counts = _count_corpus_bigrams(blocks, plan)
    shard_count = plan.shards

    def compute_stats(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_block_word_stats(block, responses, shard_count)

    with passing_steps(rows.sparkSession) as materialize:
        parts = _apply_by_block(
            blocks, counts, plan, compute_stats, f"{_REQUEST_SCHEMA}, tallies BINARY"
        )
        word_stats = _compute_corpus_word_stats(
            blocks, union_all(map(materialize, parts)), plan
        )
    constants = compute_corpus_constants(counts, word_stats)

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, constants)

    responses = counts.union(word_stats.withColumn("shard", col("shard") + shard_count))
    parts = _apply_by_block(
        blocks, responses, plan, score, f"{bigrams.SCORES_SCHEMA}, family BIGINT"
    )
    return union_all(map(finished_step, parts)).distinct()


def _apply_by_block(
    blocks: DataFrame,
    rows: DataFrame,
    plan: _PartitionPlan,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> list[DataFrame]:
    """Cogroup each block with its ``rows`` and apply ``func``; return one DataFrame per round."""

    def build_round(start: int, end: int) -> DataFrame:
        filtered = (
            df.filter(col("block").between(start, end - 1)) for df in (blocks, rows)
        )
        left, right = (df.coalesce(plan.tasks).groupBy("block") for df in filtered)
        return left.cogroup(right).applyInArrow(func, schema)

    return [build_round(*bounds) for bounds in pairwise(plan.block_bounds)]


def _build_surplus_blocks(
    blocks: DataFrame, rows: DataFrame, plan: _PartitionPlan
) -> DataFrame:
    """Build blocks with negative IDs for the duplicate texts that ``blocks`` overcount.

    Text ``i`` of such a block has ``surplus[i]`` excess occurrences and is scored with text
    ``left_out[i]`` held out. Identical texts are extracted only once.
    """
    duplicate_clusters = rows.groupBy("family").count().filter(col("count") > 1)
    is_canonical = (col("text_hash") == col("family")).cast("long")
    members = lookup_join(rows, duplicate_clusters, ["family"], "left_semi").groupBy(
        "text_hash", "family"
    )
    members = members.agg(
        (count("*") - is_canonical).alias("surplus"),
        F.min(struct("block", "place")).alias("first"),
    )
    members = members.select("text_hash", "family", "surplus", "first.*")

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            combined = pc.binary_join_element_wise(
                batch["tokens"], batch["original"], b""
            )
            for texts in split_into_blocks(
                [batch.add_column(0, "both", combined)], BLOCK_BYTES
            ):
                yield _build_surplus_block(texts)

    with passing_steps(rows.sparkSession) as materialize:
        schema = "text_hash BIGINT, family BIGINT, surplus BIGINT, tokens BINARY"
        parts = _apply_by_block(
            blocks, materialize(members), plan, _extract_word_hashes, schema
        )
        texts = union_all(map(materialize, parts))
        canonical = texts.filter("text_hash = family").selectExpr(
            "family", "tokens AS original"
        )
        paired = lookup_join(
            texts.filter("surplus > 0"), canonical, ["family"]
        ).coalesce(plan.tasks)
        surplus_blocks = paired.mapInArrow(
            encode, f"{BLOCK_SCHEMA}, surplus BINARY, left_out BINARY"
        )
        return finished_step(
            surplus_blocks.withColumn("block", -1 - monotonically_increasing_id())
        )


def _extract_word_hashes(block: pa.Table, wanted: pa.Table) -> pa.Table:
    """Return each ``wanted`` row with the word hashes of the text at index ``place``."""
    tokens = decoded(block)
    text_idx = wanted["place"].to_numpy()
    lengths = np.diff(tokens.offsets)[text_idx]
    words = tokens.words[
        tokens.places[arrays.concat_ranges(tokens.offsets[text_idx], lengths)]
    ]
    hashes = arrays.binary_array(
        (words << 1).view(np.uint8), 8 * arrays.lengths_to_offsets(lengths)
    )
    return wanted.drop_columns(["block", "place"]).append_column(
        "tokens", hashes.cast(pa.binary())
    )


def _build_surplus_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode ``texts`` as a block, appending any of their canonical texts that are missing."""
    hashes = texts["text_hash"].to_numpy()
    canonical_hashes = texts["family"].to_numpy()
    distinct, first_idx = np.unique(canonical_hashes, return_index=True)
    missing_idx = first_idx[~np.isin(distinct, hashes)]
    hashes = np.append(hashes, canonical_hashes[missing_idx])
    combined = pa.concat_arrays([texts["tokens"], texts["original"].take(missing_idx)])
    data, offsets = arrays.get_binary_buffers(combined)
    block = encode_block(
        bigrams.tokens_from_hashes(data.view(np.uint64), np.diff(offsets) // 8), hashes
    )
    surplus = varints.pack(np.pad(texts["surplus"].to_numpy(), (0, len(missing_idx))))
    held_out = varints.pack(pc.index_in(canonical_hashes, pa.array(hashes)).to_numpy())
    return block.append_column("surplus", surplus).append_column("left_out", held_out)


def _pieces(block: Block, shards: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    """Build a block's request rows, one for each of ``shards``."""
    routing_keys = {
        "shard": shards,
        "block": np.full(len(shards), block["block"][0].as_py()),
    }
    return pa.record_batch(routing_keys | columns)


def _build_responses(
    pieces: pa.Table, totals: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Build a shard's response to each request. Only the first holds the spectrum of ``counts``."""
    spectrum = pa.array(
        [bigrams.frequency_spectrum(counts)] + [None] * (len(pieces) - 1)
    )
    responses = pieces.select(["shard", "block"]).append_column("totals", totals)
    return responses.append_column("spectrum", spectrum)


def _count_corpus_bigrams(blocks: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Return the corpus-wide count of each block's bigrams, encoded as ``2 * count + is_owner``."""

    def build_round(round_idx: int) -> DataFrame:
        def build_requests(batches: Batches) -> Batches:
            return (
                _count_block_bigrams(block, round_idx, plan.shards)
                for block in iter_blocks(batches)
            )

        schema = f"{_REQUEST_SCHEMA}, keys BINARY, counts BINARY"
        requests = blocks.coalesce(plan.tasks).mapInArrow(build_requests, schema)
        return requests.groupBy("shard").applyInArrow(
            _merge_bigram_counts, _RESPONSE_SCHEMA
        )

    return union_all(
        finished_step(build_round(round_idx)) for round_idx in range(COUNTING_ROUNDS)
    )


def _count_block_bigrams(
    block: Block, round_idx: int, shard_count: int
) -> pa.RecordBatch:
    """Return the block's bigram keys in this round's range, with the counts to add or subtract."""
    tokens = decoded(block)
    in_range, keys = bigrams.get_bigram_keys_in_range(
        tokens, round_idx, COUNTING_ROUNDS
    )
    keys, inverse = bigrams.unique_with_inverse(keys)
    surplus = varints.unpack(block["surplus"])[0]
    weights = (
        np.repeat(surplus, np.diff(tokens.offsets))[in_range] if len(surplus) else None
    )
    shards, offsets = bigrams.split(keys, shard_count)
    counts = varints.pack_small(np.bincount(inverse, weights), offsets)
    return _pieces(
        block, shards, keys=varints.pack_hashes(keys, offsets), counts=counts
    )


def _merge_bigram_counts(pieces: pa.Table) -> pa.Table:
    keys, offsets = varints.unpack_hashes(pieces["keys"])
    order, keys = bigrams.sort_with_indices(keys)
    runs = arrays.run_offsets(keys)
    signs = np.repeat(np.where(pieces["block"].to_numpy() < 0, -1, 1), np.diff(offsets))
    counts = arrays.segment_sums(
        (signs * varints.unpack_small(pieces["counts"])[0])[order], runs
    )
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(2 * counts, np.diff(runs))
    totals[order[runs[:-1]]] += 1
    return _build_responses(pieces, varints.pack_small(totals, offsets), counts)


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals in one block's responses, in the order of its sorted hashes."""
    return varints.unpack_small(responses.sort_by("shard")["totals"])[0]


def _compute_block_word_stats(
    block: pa.Table, responses: pa.Table, shard_count: int
) -> pa.Table:
    """Compute statistics for every word in the block, counting only the bigrams it owns."""
    block_bigrams = bigrams.Bigrams(decoded(block))
    totals = _unpack_totals(responses)
    counts = (totals >> 1) * (totals & 1)
    stats = bigrams.compute_word_stats(
        block_bigrams.before, block_bigrams.after, counts, len(block_bigrams.words)
    )
    shards, offsets = bigrams.split(block_bigrams.words, shard_count)
    packed = varints.pack_small(stats.ravel(), bigrams.NUM_WORD_STATS * offsets)
    return pa.table(_pieces(block, shards, tallies=packed))


def _compute_corpus_word_stats(
    blocks: DataFrame, tallies: DataFrame, plan: _PartitionPlan
) -> DataFrame:
    """Return the corpus-wide statistics of each block's words."""
    blocks, tallies = (df.coalesce(plan.tasks) for df in (blocks, tallies))
    shards_per_round = plan.shards // ROUNDS

    def build_round(round_idx: int) -> DataFrame:
        def build_requests(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                words = get_block_vocabulary(block)
                words = words[bigrams.assign_shards(words, ROUNDS) == round_idx]
                shards, offsets = bigrams.split(words, plan.shards)
                yield _pieces(block, shards, keys=varints.pack_hashes(words, offsets))

        requests = blocks.select("block", "words").mapInArrow(
            build_requests, f"{_REQUEST_SCHEMA}, keys BINARY"
        )
        in_range = col("shard").between(
            round_idx * shards_per_round, (round_idx + 1) * shards_per_round - 1
        )
        left = requests.groupBy("shard")
        right = tallies.filter(in_range).groupBy("shard")
        return left.cogroup(right).applyInArrow(_merge_word_stats, _RESPONSE_SCHEMA)

    return union_all(
        finished_step(build_round(round_idx)) for round_idx in range(ROUNDS)
    )


def _merge_word_stats(pieces: pa.Table, tallies: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("block")
    tallies = tallies.sort_by("block")
    keys, offsets = varints.unpack_hashes(pieces["keys"])
    words, word_ids = bigrams.numbered(keys)
    partial_stats = varints.unpack_small(tallies["tallies"])[0].reshape(
        -1, bigrams.NUM_WORD_STATS
    )
    totals = [np.bincount(word_ids, column, len(words)) for column in partial_stats.T]
    totals = np.column_stack(totals).astype(np.int64)
    packed = varints.pack_small(
        totals[word_ids].ravel(), bigrams.NUM_WORD_STATS * offsets
    )
    return _build_responses(pieces, packed, totals[:, -1])


def _score_block(block: pa.Table, responses: pa.Table, constants: dict) -> pa.Table:
    """Score one block. In ``responses``, bigram shards must sort before word shards."""
    block_bigrams = bigrams.Bigrams(decoded(block))
    counts, stats = np.split(_unpack_totals(responses), [len(block_bigrams.keys)])
    hashes = text_hashes(block)
    if not len(held_out := varints.unpack(block["left_out"])[0]):
        held_out = np.arange(len(hashes))
    stats = stats.reshape(-1, bigrams.NUM_WORD_STATS)
    scored_hashes = pa.array(hashes[: len(held_out)])
    scores = bigrams.score_texts(
        scored_hashes, block_bigrams, counts >> 1, stats, held_out, constants
    )
    return scores.append_column("family", pa.array(hashes[held_out]))
