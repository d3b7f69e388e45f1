"""Set-oriented collocation mining, based on SETM (Houtsma and Swami, 1995).

The occurrences of all phrases of one length form a relation of (segment, position, group), sorted by
segment and position. Its groups are counted, a semi-join keeps the occurrences of frequent groups,
and a merge self-join on adjacent positions produces the relation for the next length.

Relations are stored as packed columns, with one row per block of documents. Each block
pre-aggregates its group counts and hash-partitions them into shards by key, so even the most common
word contributes only one entry per block. Keys are collision-free: either the word and its
language, or the ids of the phrase's prefix and suffix, each one word shorter.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
)

from playmart.llm import arrays, varints
from playmart.llm.blocks import Batches, split_into_blocks
from playmart.llm.texts import Texts, Words, xxh64
from playmart.operators.joins import union_all
from playmart.operators.ranking import top_k
from playmart.session import finished_step, checkpoint_to_parquet, get_task_count

BLOCK_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
SCORE_SCALE = 1_000_000

# Approximate number of per-block groups aggregated by each shard.
_GROUPS_PER_SHARD = 1 << 20
_OCCURRENCE_COLUMNS = ("pieces", "positions", "groups")
_GROUP_COLUMNS = ("keys", "key_lengths", "counts")
_RELATION_SCHEMA = (
    ", ".join(f"{name} BINARY" for name in _OCCURRENCE_COLUMNS + _GROUP_COLUMNS)
    + ", group_count BIGINT"
)


def _pack_groups(
    keys: pa.Array, counts: np.ndarray, row_offsets: np.ndarray
) -> list[pa.Array]:
    """Pack keys and counts into ``_GROUP_COLUMNS``, split into rows at ``row_offsets``."""
    data, offsets = arrays.get_binary_buffers(keys)
    packed_keys = arrays.binary_array(data, offsets[row_offsets]).cast(pa.binary())
    return [
        packed_keys,
        varints.pack(np.diff(offsets), row_offsets),
        varints.pack(counts, row_offsets),
    ]


def _unpack_groups(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Unpack the keys, counts and row offsets packed by ``_pack_groups``."""
    data, _ = arrays.get_binary_buffers(table["keys"].combine_chunks())
    offsets = arrays.lengths_to_offsets(varints.unpack(table["key_lengths"])[0])
    return arrays.binary_array(data, offsets), *varints.unpack(table["counts"])


def _build_relation_row(
    segments: np.ndarray, positions: np.ndarray, groups: np.ndarray, keys: pa.Array
) -> dict[str, pa.Array]:
    """Build the packed row for one block from its sorted occurrences and group keys."""
    occurrence_cols = (
        varints.pack_ascending(segments),
        varints.pack_ascending(positions),
        varints.pack(groups),
    )
    group_cols = _pack_groups(keys, np.bincount(groups), np.array([0, len(keys)]))
    return dict(
        zip(_OCCURRENCE_COLUMNS + _GROUP_COLUMNS, [*occurrence_cols, *group_cols]),
        group_count=pa.array([len(keys)]),
    )


def _build_unigram_relation(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Build the unigram relation. Each block contains ``n`` words of a single ``lang``."""

    def tokenize(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, block_bytes):
            for lang in block["lang"].unique():
                texts = Texts(
                    block["text"].filter(pc.equal(block["lang"], lang)), lower=True
                )
                words = Words(texts, SEGMENT_DELIMITERS + b" \t")
                delimiters_before = np.searchsorted(
                    np.flatnonzero(texts.among(SEGMENT_DELIMITERS)), words.starts
                )
                groups, vocabulary = words.numbered()
                keys = pc.binary_join_element_wise(
                    vocabulary.cast(pa.binary()), lang, b" "
                )
                row = _build_relation_row(
                    words.owners + delimiters_before,
                    np.arange(len(words)),
                    groups,
                    keys,
                )
                yield pa.record_batch(row | {"lang": [lang.as_py()], "n": [len(words)]})

    lang = coalesce("lang", lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang")
    return _stored(
        docs.select("text", lang).mapInArrow(
            tokenize, f"{_RELATION_SCHEMA}, lang BINARY, n LONG"
        )
    )


def _split_word_language_keys(keys: pa.Array) -> list[pa.Array]:
    parts = pc.split_pattern(keys.cast(pa.binary()), b" ", max_splits=1)
    return [pc.list_element(parts, i) for i in range(2)]


def _unpack_id_pairs(keys: pa.Array) -> list[np.ndarray]:
    return list(varints.unpack(keys)[0].reshape(-1, 2).T)


def _find_frequent_groups(
    relation: DataFrame,
    min_count: int,
    split_keys: Callable[[pa.Array], list],
    part_type: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent groups and, per block, a mapping from their local to their global ids.

    Each frequent group has an ``id``, a ``count``, and the ``left`` and ``right`` parts of its key.
    """
    total_groups = relation.agg(F.sum("group_count")).first()[0] or 0
    shard_count = max(
        get_task_count(relation.sparkSession),
        math.ceil(total_groups / _GROUPS_PER_SHARD),
    )

    def partition_groups(batches: Batches) -> Batches:
        for row in split_into_blocks(batches, 0):
            keys, counts, _ = _unpack_groups(pa.table(row))
            shards = (xxh64(keys) % shard_count).astype(np.min_scalar_type(shard_count))
            order = np.argsort(shards, kind="stable")
            shard_offsets = arrays.run_offsets(shards[order])
            routing_cols = {
                "shard": shards[order[shard_offsets[:-1]]].astype(np.int32),
                "owner": pa.repeat(row["block"][0], len(shard_offsets) - 1),
                "numbers": varints.pack_ascending(order, shard_offsets),
            }
            group_cols = _pack_groups(keys.take(order), counts[order], shard_offsets)
            yield pa.record_batch(routing_cols | dict(zip(_GROUP_COLUMNS, group_cols)))

    def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
        keys, counts, row_offsets = _unpack_groups(partial_counts)
        encoded_keys = keys.dictionary_encode()
        totals = np.bincount(
            key_indices := encoded_keys.indices.to_numpy(), counts
        ).astype(np.int64)
        is_frequent = totals >= min_count
        global_ids = (np.cumsum(is_frequent) - 1) * shard_count + partial_counts[
            "shard"
        ][0].as_py()
        key_parts = dict(
            zip(
                ["left", "right"],
                split_keys(encoded_keys.dictionary.filter(is_frequent)),
            )
        )
        frequent = {
            "id": global_ids[is_frequent],
            "count": totals[is_frequent],
            **key_parts,
        }

        frequent_indices = np.flatnonzero(is_frequent[key_indices])
        row_offsets = np.searchsorted(frequent_indices, row_offsets)
        local_ids = varints.unpack_ascending(partial_counts["numbers"])[0][
            frequent_indices
        ]
        id_mapping = {
            "owner": partial_counts["owner"],
            "numbers": varints.pack_ascending(local_ids, row_offsets),
        }
        id_mapping["ids"] = varints.pack(
            global_ids[key_indices[frequent_indices]], row_offsets
        )
        return pa.concat_tables(
            map(pa.table, [frequent, id_mapping]), promote_options="default"
        )

    groups_df = relation.filter(col("group_count") > 0).select(*_GROUP_COLUMNS, "block")
    shuffle_schema = "shard INT, owner LONG, numbers BINARY, keys BINARY, key_lengths BINARY, counts BINARY"
    result_schema = f"""id LONG, count LONG, left {part_type}, right {part_type},
        owner LONG, numbers BINARY, ids BINARY"""
    result_df = finished_step(
        groups_df.mapInArrow(partition_groups, shuffle_schema)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, result_schema)
    )
    return (
        result_df.select(result_df.columns[:4]).dropna(),
        result_df.select(result_df.columns[4:]).dropna(),
    )


def _extend_phrases(relation: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Build the relation of phrases one word longer whose prefix and suffix are both frequent."""

    def merge_join(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        groups = varints.unpack(block["groups"])[0]
        global_ids = np.full(groups.max() + 1, -1)
        global_ids[varints.unpack_ascending(id_mapping["numbers"])[0]] = varints.unpack(
            id_mapping["ids"]
        )[0]
        is_frequent = global_ids[groups] >= 0
        segments, positions = (
            varints.unpack_ascending(block[name])[0][is_frequent]
            for name in _OCCURRENCE_COLUMNS[:2]
        )
        groups = groups[is_frequent]
        # This is a self-join on a sorted relation, so each row can only match the next one.
        matches = np.flatnonzero(
            (segments[1:] == segments[:-1]) & (positions[1:] == positions[:-1] + 1)
        )
        pairs = pa.array(
            groups[matches] * len(global_ids) + groups[matches + 1]
        ).dictionary_encode()
        id_pairs = global_ids[
            np.column_stack(np.divmod(pairs.dictionary.to_numpy(), len(global_ids)))
        ]
        keys = varints.pack(id_pairs.ravel(), 2 * np.arange(len(id_pairs) + 1))
        local_ids = pairs.indices.to_numpy()
        return pa.table(
            _build_relation_row(segments[matches], positions[matches], local_ids, keys)
        )

    blocks_df = relation.filter(col("group_count") > 0).select(
        "block", *_OCCURRENCE_COLUMNS
    )
    cogrouped = blocks_df.groupBy("block").cogroup(id_mapping_df.groupBy("owner"))
    return _stored(cogrouped.applyInArrow(merge_join, _RELATION_SCHEMA))


def _stored(relation: DataFrame) -> DataFrame:
    return finished_step(relation.withColumn("block", monotonically_increasing_id()))


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find phrases of up to ``max_words`` that occur at least ``min_count`` times in a ``lang``.

    ``words`` holds the phrase, ``heads`` the counts of its prefixes (shortest first) and ``tails``
    the counts of its suffixes (longest first). ``inside`` is the highest count of any longer
    frequent phrase that contains it, or null. ``n`` is the total word count for the language.
    """
    relation = _build_unigram_relation(docs, block_bytes)
    lang_totals_df = checkpoint_to_parquet(
        relation.groupBy(col("lang").alias("right")).agg(F.sum("n").alias("n"))
    )
    unigrams_df, id_mapping_df = _find_frequent_groups(
        relation, min_count, _split_word_language_keys, "BINARY"
    )
    frequent_dfs = [unigrams_df]
    while len(frequent_dfs) < max_words:
        relation = _extend_phrases(relation, id_mapping_df)
        longer_df, id_mapping_df = _find_frequent_groups(
            relation, min_count, _unpack_id_pairs, "LONG"
        )
        frequent_dfs.append(longer_df)

    phrase_dfs = [_decode_unigrams(unigrams_df.join(lang_totals_df, "right"))]
    for longer_df in frequent_dfs[1:]:
        phrase_dfs.append(finished_step(_decode_phrases(longer_df, phrase_dfs[-1])))
    annotated_dfs = []
    for shorter_df, longer_df in zip(phrase_dfs[:-1], frequent_dfs[1:], strict=True):
        subphrases_df = longer_df.select(
            explode(array("left", "right")).alias("id"), "count"
        )
        max_counts_df = subphrases_df.groupBy("id").agg(F.max("count").alias("inside"))
        annotated_dfs.append(shorter_df.join(max_counts_df, "id", "left"))
    longest_df = phrase_dfs[-1].withColumn("inside", lit(None).cast("long"))
    return union_all([*annotated_dfs, longest_df]).drop("id")


def _decode_unigrams(frequent_df: DataFrame) -> DataFrame:
    return frequent_df.select(
        "id",
        col("right").cast("string").alias("lang"),
        "n",
        array(col("left").cast("string")).alias("words"),
        array("count").alias("heads"),
        array("count").alias("tails"),
    )


def _decode_phrases(frequent_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    """Reconstruct phrases by joining each group to its prefix and suffix in ``shorter_df``."""
    prefixes_df = shorter_df.select(
        col("id").alias("left"), "lang", "n", "words", "heads"
    )
    last_word = element_at("words", -1).alias("last_word")
    suffixes_df = shorter_df.select(col("id").alias("right"), last_word, "tails")
    joined_df = frequent_df.join(prefixes_df, "left").join(suffixes_df, "right")
    return joined_df.select(
        "id",
        "lang",
        "n",
        array_append("words", col("last_word")).alias("words"),
        array_append("heads", col("count")).alias("heads"),
        array_prepend("tails", col("count")).alias("tails"),
    )


def _min_split_score() -> Column:
    def score_split(words_before: Column) -> Column:
        left_count = get("heads", words_before - 1)
        right_count = get("tails", words_before)
        # Decimals keep the products exact beyond 64 bits.
        numerator = col("a").cast("decimal(19)") * col("a") * SCORE_SCALE
        score = call_function(
            "div", numerator, left_count.cast("decimal(19)") * right_count
        )
        fields = {
            "score": score,
            "words_before": words_before,
            "l": left_count,
            "r": right_count,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return array_min(transform(sequence(lit(1), size("words") - 1), score_split))


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    limit: int = 2000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rank the top ``limit`` collocations of two to ``max_words`` words for each ``lang``.

    Each ``text`` is ASCII-lowercased, split into segments at ``SEGMENT_DELIMITERS`` and tokenized
    on spaces and tabs. ``a`` counts the occurrences of a ``phrase`` within segments and must be at
    least ``min_count``. When the phrase is split in two, ``l`` and ``r`` are the counts of its
    parts. ``score`` is the minimum of ``a * a / (l * r)`` over all splits, in integer millionths,
    with ties going to the first split. A phrase is excluded if a single longer phrase accounts for
    at least ``contained_percent`` of its occurrences. Equal scores are ranked by descending ``a``,
    then by byte order.

    Null text is treated as empty, a null language becomes ``UNKNOWN_LANGUAGE``, and duplicate rows
    are each counted. Other columns are ignored. Returns no rows if the input is empty or has no
    frequent phrases.
    """
    phrases_df = find_frequent_phrases(docs, max_words, min_count, block_bytes)
    phrases_df = phrases_df.filter(size("words") > 1).withColumn("a", get("tails", 0))
    is_standalone = isnull("inside") | (
        100 * col("inside") < contained_percent * col("a")
    )
    scored_df = (
        phrases_df.filter(is_standalone)
        .withColumns({"phrase": array_join("words", " "), "cut": _min_split_score()})
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    ranked_df = top_k(
        finished_step(scored_df), ["lang"], [desc("score"), desc("a"), "phrase"], limit
    )
    return ranked_df.select("lang", "rank", *scored_df.columns[1:])
