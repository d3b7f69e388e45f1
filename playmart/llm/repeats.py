"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A corpus is too large for one suffix array, so its windows are partitioned such that identical ones
always land in the same shard. A window's *anchor* is its minimizer: the lowest hash of its
fixed-length substrings, which depends only on its content. All windows with an anchor share a
partition key, ``home``, which identifies the text segment where the anchor first occurs. Adjacent
windows of a repeated passage usually share that key and are shuffled as one chunk (``piece``). A
window whose anchor occurs nowhere else cannot have a duplicate and is not shuffled.

``SuffixSorter`` sorts each shard's chunks, and the common prefixes determine what is removed.
Identical chunks are sent only once and marked as repeated in full. A key that is still skewed, for
example by many near-duplicates, is repartitioned by longer anchors and finally by whole windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.blocks import Batches, split_into_blocks, map_blocks
from playmart.llm.disk_queue import Disk
from playmart.llm.induction import LONGEST
from playmart.llm.suffix_sorting import SuffixSorter
from playmart.session import (
    finished_step,
    new_scratch_path,
    checkpoint_to_parquet,
    get_task_count,
)

WINDOW_BYTES = 200

_BLOCK_BYTES = 256 << 10
_MAX_WINDOWS_PER_CHUNK = 4096
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class SizeLimits:
    """Size limits in bytes. None of them affects the result.

    A task starts a new shard after ``shard`` bytes of chunks, and its queues work in batches of
    ``batch`` bytes. A partition key counts as skewed when it exceeds the mean bytes per task,
    clamped to the ``crowded`` range. For shards of up to ``resident`` bytes, the suffix sort's
    reduced string is sorted in memory.
    """

    shard: int = 2 << 20
    batch: int = 4 << 20
    crowded: tuple[int, int] = (256 << 10, 256 << 20)
    resident: int = 4 << 20


@dataclass(frozen=True)
class _PartitionScheme:
    """Parameters for partitioning windows by anchor.

    Each window picks its anchor from ``choices`` substrings, and each partition key covers a text
    segment of ``stretch`` bytes.
    """

    window: int
    choices: int
    stretch: int

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the anchor, text index, start and length of each run of windows sharing an anchor.

        A run in which the anchor recurs, as in periodic text, is split in two.
        """
        counts = (np.diff(offsets) - self.window + 1).clip(0)
        if not counts.any():
            return (np.empty(0, np.int64),) * 4
        hashes = _hash_substrings(data, self.window - self.choices + 1)
        min_hashes, covered = hashes, 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[offsets] = is_boundary[offsets[:-1] + counts] = True
        recurrences = np.flatnonzero(
            (hashes[self.choices - 1 :] == min_hashes) & ~is_boundary[: len(min_hashes)]
        )
        is_boundary[
            recurrences[
                arrays.run_offsets(
                    np.searchsorted(np.flatnonzero(is_boundary), recurrences)
                )[:-1]
            ]
        ] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_full_window = starts < (offsets[:-1] + counts)[text_indices]
        return (
            min_hashes[starts[is_full_window]],
            text_indices[is_full_window],
            starts[is_full_window],
            np.diff(bounds)[is_full_window],
        )

    def joined(
        self,
        homes: np.ndarray,
        texts: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Merge consecutive overlapping runs that share a partition key into bounded-size chunks.

        Return each chunk's partition key, start and window count.
        """
        is_boundary, ends = np.ones(len(starts) + 1, bool), starts + counts
        has_gap = starts[1:] - ends[:-1] >= self.window
        is_boundary[1:-1] = (
            has_gap | (homes[1:] != homes[:-1]) | (texts[1:] != texts[:-1])
        )
        homes, starts, ends = (
            homes[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )
        chunk_counts = -((starts - ends) // _MAX_WINDOWS_PER_CHUNK)
        homes, starts, ends = (
            np.repeat(column, chunk_counts) for column in (homes, starts, ends)
        )
        starts += _MAX_WINDOWS_PER_CHUNK * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        return homes, starts, (ends - starts).clip(max=_MAX_WINDOWS_PER_CHUNK)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes starting at each position."""
    covered = min(length, 8)
    hashes = arrays.sliding_uint64(data) << np.uint64(64 - 8 * covered)
    while True:
        mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        if covered == length:
            return mixed.view(np.int64)
        step = min(covered, length - covered)
        hashes = mixed[:-step] + hashes[step:]
        covered = covered + step


def _build_partition_schemes(window: int) -> list[_PartitionScheme]:
    """Return schemes with progressively longer, more selective anchors and smaller segments."""
    return [
        _PartitionScheme(window, max(window // 2, 1), 16 * window),
        _PartitionScheme(window, max(window // 16, 1), window // 2 + 1),
        _PartitionScheme(window, 1, window // 4 + 1),
    ]


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


def _route_anchors(texts: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Return, per ``text_hash``, the ``routes`` mapping its recurring anchors to partition keys.

    The partition key depends only on the anchor, so text hash collisions are harmless.
    """

    def extract_anchors(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            data, offsets = arrays.get_binary_buffers(block["text"])
            anchors, text_indices, starts, _ = scheme.runs(data, offsets)
            segment_indices = (starts - offsets[text_indices]) // scheme.stretch
            columns = [anchors, block["text_hash"].take(text_indices), segment_indices]
            yield pa.record_batch(columns, ["anchor", "text_hash", "stretch"])

    schema = "anchor LONG, text_hash LONG, stretch LONG"
    anchors = finished_step(texts.mapInArrow(extract_anchors, schema))
    partition_key = F.min(col("text_hash").bitwiseXOR(col("stretch"))).alias("home")
    recurring_anchors = (
        anchors.groupBy("anchor")
        .agg(partition_key, count("*").alias("count"))
        .filter("count > 1")
    )
    routed_anchors = anchors.drop("stretch").join(
        finished_step(recurring_anchors.drop("count")), "anchor"
    )
    routes = collect_set(struct("anchor", "home")).alias("routes")
    return finished_step(routed_anchors.groupBy("text_hash").agg(routes))


def _pieces(texts: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Extract the chunks of ``texts`` that may contain repeats.

    Each row has the chunk (``piece``), its partition key (``home``), the source text's ``digest``
    and the chunk's ``offset`` in that text.
    """

    def extract_chunks(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            data, offsets = arrays.get_binary_buffers(block["text"])
            anchors, text_indices, starts, counts = scheme.runs(data, offsets)
            routes = block["routes"].flatten()
            matched_keys = routes.field("home").take(
                pc.index_in(anchors, routes.field("anchor"))
            )
            is_recurring = matched_keys.is_valid().to_numpy(zero_copy_only=False)
            partition_keys, starts, counts = scheme.joined(
                matched_keys.drop_null().to_numpy(),
                text_indices[is_recurring],
                starts[is_recurring],
                counts[is_recurring],
            )
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            chunks = arrays.substrings(data, starts, counts + scheme.window - 1).cast(
                pa.binary()
            )
            columns = [
                chunks,
                partition_keys,
                block["digest"].take(text_indices),
                starts - offsets[text_indices],
            ]
            yield pa.record_batch(columns, ["piece", "home", "digest", "offset"])

    texts = texts.filter(F.length("text") >= scheme.window).withColumn(
        "text_hash", xxhash64("text")
    )
    routed_texts = texts.join(_route_anchors(texts, scheme), "text_hash")
    routed_texts = routed_texts.select(
        "text", _digest("text").alias("digest"), "routes"
    )
    schema = "piece BINARY, home LONG, digest BINARY, offset LONG"
    return finished_step(routed_texts.mapInArrow(extract_chunks, schema))


def _assign_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign blocks of rows sorted by ``home`` to shards, never splitting a key across shards."""
    shard_id = current_bytes = 0
    for block in split_into_blocks(batches, _BLOCK_BYTES):
        split_index = int(arrays.run_offsets(block["home"].to_numpy())[1])
        if current_bytes >= shard_bytes and split_index < len(block):
            yield shard_id, block.slice(0, split_index)
            shard_id = shard_id + 1
            current_bytes = 0
            block = block.slice(split_index)
        current_bytes += block["text"].nbytes
        yield shard_id, block


def _merged(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    is_boundary = np.ones(len(starts) + 1, bool)
    ends = np.maximum.accumulate(ends)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def _sorted_spans(pieces: DataFrame, window: int, limits: SizeLimits) -> DataFrame:
    """Find repeated spans in each shard of ``pieces``, in the format of ``_find_repeated_spans``."""
    spill_dir = new_scratch_path(pieces.sparkSession, "suffixes")

    def find_shard_repeats(batches: Batches) -> Batches:
        for _, shard in groupby(
            _assign_shards(batches, limits.shard), lambda pair: pair[0]
        ):
            with Disk(spill_dir, limits.batch) as disk:
                sorter = SuffixSorter(
                    disk, (block for _, block in shard), window, limits.resident
                )
                for block, match_lengths in sorter.repeats():
                    offsets = arrays.get_binary_buffers(block["text"])[1]
                    starts = np.flatnonzero(match_lengths == window)
                    text_indices = np.searchsorted(offsets, starts, "right") - 1
                    text_indices, *bounds = _merged(
                        text_indices, starts, starts + window
                    )
                    columns = [
                        block["digest"].take(text_indices),
                        *(b - offsets[text_indices] for b in bounds),
                    ]
                    yield pa.record_batch(columns, ["digest", "start", "end"])

    partitioned = pieces.repartition(
        get_task_count(pieces.sparkSession), "home"
    ).sortWithinPartitions("home")
    with_digests = partitioned.select("text", "home", _digest("text").alias("digest"))
    return with_digests.mapInArrow(
        find_shard_repeats, "digest BINARY, start LONG, end LONG"
    ).distinct()


def _find_repeated_spans(
    texts: DataFrame, schemes: Sequence[_PartitionScheme], limits: SizeLimits
) -> DataFrame:
    """Return each repeated span's text ``digest``, ``start`` and ``end``. Spans may overlap."""
    scheme, *remaining_schemes = schemes
    chunks = _pieces(texts, scheme)
    distinct_chunks = finished_step(
        chunks.groupBy(col("piece").alias("text"), "home").count()
    )
    full_span = (
        _digest("text").alias("digest"),
        lit(0).alias("start"),
        F.length("text").alias("end"),
    )
    spans = distinct_chunks.filter(col("count") > 1).select(*full_span)

    key_sizes = checkpoint_to_parquet(
        distinct_chunks.groupBy("home").agg(F.sum(F.length("text")).alias("bytes"))
    )
    total_bytes, max_bytes = (
        value or 0 for value in key_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    )
    skew_threshold = int(
        np.clip(total_bytes // get_task_count(texts.sparkSession), *limits.crowded)
    )
    if remaining_schemes and max_bytes > skew_threshold:
        skewed_keys = key_sizes.filter(col("bytes") > skew_threshold)
        skewed_chunks = distinct_chunks.join(skewed_keys, "home", "semi").select("text")
        spans = spans.union(
            _find_repeated_spans(skewed_chunks, remaining_schemes, limits)
        )
        distinct_chunks = distinct_chunks.join(skewed_keys, "home", "anti")
    spans = spans.union(_sorted_spans(distinct_chunks, scheme.window, limits))

    chunk_offsets = chunks.select(
        "digest", "offset", _digest("piece").alias("piece")
    ).distinct()
    spans = finished_step(spans.withColumnRenamed("digest", "piece"))
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return chunk_offsets.join(spans, "piece").select("digest", *absolute_bounds)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, limits: SizeLimits | None = None
) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once in ``docs``.

    Each ``text`` is compared as UTF-8 bytes, and substrings never cross document boundaries.
    Repeats are detected on the original input. Every occurrence is removed, including the first,
    those within a single text and those that overlap. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` as ``start`` and ``end`` byte offsets, ``kept_bytes``, and its decoded form
    ``kept_text``, in which a partially removed character becomes U+FFFD.

    A null text is treated as empty, and texts shorter than a window are unchanged. Duplicate rows
    count as repeats of each other. Ids are not used, other columns are preserved unless they share
    a name with an output column, and empty input returns no rows. Queues spill to
    ``spark.checkpoint.dir`` through PyArrow's file systems.
    """
    if not 0 < window <= LONGEST - _MAX_WINDOWS_PER_CHUNK:
        raise ValueError(f"a window of {window} bytes is not supported")

    def remove_spans(strings: pa.Array, spans: pa.Array) -> list:
        data, offsets = arrays.get_binary_buffers(strings)
        text_indices = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
        )
        bounds = (
            offsets[text_indices] + field.to_numpy()
            for field in spans.flatten().flatten()
        )
        text_indices, starts, ends = _merged(text_indices, *bounds)
        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        n_removed = arrays.segment_sums(ends - starts, span_offsets)
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        fields = [starts - offsets[text_indices], ends - offsets[text_indices]]
        return [
            np.diff(offsets),
            n_removed,
            arrays.list_array(
                pa.StructArray.from_arrays(fields, ["start", "end"]), span_offsets
            ),
            arrays.binary_array(
                kept_bytes, offsets - arrays.lengths_to_offsets(n_removed)
            ),
        ]

    texts = docs.select(col("text").cast("binary"))
    repeated_spans = _find_repeated_spans(
        texts, _build_partition_schemes(window), limits or SizeLimits()
    )
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(
        "removed_spans"
    )
    # Name the join key after an output column so it cannot collide with a preserved input column.
    spans_by_digest = finished_step(
        repeated_spans.groupBy(col("digest").alias("kept_bytes")).agg(sorted_spans)
    )
    keyed_docs = docs.drop("removed_spans").withColumn("kept_bytes", _digest("text"))
    output_schema = f"n_bytes BIGINT, n_removed BIGINT, removed_spans {_SPANS_TYPE}, kept_bytes BINARY"
    docs_with_spans = keyed_docs.join(spans_by_digest, "kept_bytes", "left")
    cleaned_docs = map_blocks(
        docs_with_spans, ["text", "removed_spans"], remove_spans, output_schema
    )
    return cleaned_docs.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
