"""Detect benchmark contamination in training documents using a per-shard FM-index.

Each task indexes its input shard, searches it for every benchmark window, locates the matches and
merges them into spans to remove. The documents are never shuffled.

Adjacent windows share a *seed* of half their length. Seeds are searched first, and a missing seed
prunes all of its windows, so a large benchmark costs only a fraction of a search per window.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from playmart.llm import arrays, spans
from playmart.llm.blocks import map_blocks
from playmart.llm.disk_queue import locate
from playmart.llm.fm_index import FmIndex
from playmart.llm.texts import ASCII_NON_ALPHANUMERIC, Texts, Words
from playmart.session import checkpoint_to_parquet

SHARD_BYTES = 4 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, first_word: INT, end_word: INT>>"
_RESULT_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hit_spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    contaminated_percent: int = 5,
    benchmark_block_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate ``docs`` with passages that also appear in ``benchmark`` (``item_id``, ``text``).

    Text is ASCII-lowercased and split into words at non-alphanumeric ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching window;
    - ``hit_spans``: runs of matched words, as code point offsets (``start``, ``end``) and word
      offsets (``first_word``, ``end_word``);
    - ``clean_text``: the text with those spans removed;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``contaminated_percent`` of
      ``n_words``.

    Null and empty texts have no words. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate rows are preserved, and other columns pass through unless a result
    column has the same name. Empty input returns no rows.

    The benchmark is written to ``spark.checkpoint.dir`` in blocks of about
    ``benchmark_block_bytes``, which tasks read sequentially with PyArrow. The block size does not
    affect the results.
    """
    files = _write_benchmark_blocks(benchmark, benchmark_block_bytes)
    window_cache = {}

    def load_windows(file: str) -> dict:
        if file not in window_cache:
            filesystem, path = locate(file)
            window_cache.clear()
            window_cache[file] = _build_windows(
                pq.ParquetFile(path, filesystem=filesystem).read(), window_words
            )
        return window_cache[file]

    def search_shard(strings: pa.Array) -> list:
        texts = Texts(strings, lower=True)
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        index = FmIndex(word_ids, words.offsets)
        hit_mask = np.zeros(len(words), bool)
        items_by_doc = [set() for _ in words.counts]
        for file in files:
            hit_mask |= _mark_contaminated_words(
                words, vocabulary, index, load_windows(file), items_by_doc
            )
        item_ids = [sorted(matched_ids - {None}) for matched_ids in items_by_doc]
        return [
            words.counts,
            arrays.segment_sums(hit_mask, words.offsets),
            _merged(hit_mask, words, texts),
            item_ids,
        ]

    annotated_df = map_blocks(docs, ["text"], search_shard, _RESULT_SCHEMA, SHARD_BYTES)
    hit_count = col("n_hit")
    return annotated_df.withColumns(
        {
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= contaminated_percent * col("n_words")),
            "clean_text": spans.replace_spans(col("text"), col("hit_spans"), ""),
        }
    )


def _write_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Checkpoint the deduplicated benchmark items to Parquet and return the file paths."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    return checkpoint_to_parquet(
        items_df.repartition(math.ceil((total_bytes or 1) / block_bytes))
    ).inputFiles()


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Return the items' words and seeds, plus the start, length, item and seed of each window."""
    words = Words(
        Texts(items["text"].combine_chunks(), lower=True), ASCII_NON_ALPHANUMERIC
    )
    word_ids, vocabulary = words.numbered()
    widths = np.minimum(words.counts, window_words)
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.where(widths, words.counts - widths + 1, 0)
    )
    lengths = widths[words.owners[starts]]
    seed_lengths = (lengths + 1) // 2
    aligned_starts = starts + -starts % seed_lengths
    seed_starts, first_indices, seed_ids = np.unique(
        aligned_starts, return_index=True, return_inverse=True
    )
    return {
        "vocabulary": vocabulary,
        "words": word_ids,
        "seed_starts": seed_starts,
        "seed_lengths": seed_lengths[first_indices],
        "starts": starts,
        "lengths": lengths,
        "seeds": seed_ids,
        "items": words.owners[starts],
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_matching_windows(
    index: FmIndex, query_word_ids: np.ndarray, windows: dict
) -> tuple[np.ndarray, ...]:
    """Return the indices of matching windows and their half-open row ranges in the FM-index."""
    lows, highs = index.search(
        query_word_ids, windows["seed_starts"], windows["seed_lengths"]
    )
    candidates = np.flatnonzero((lows < highs)[windows["seeds"]])
    lows, highs = index.search(
        query_word_ids, windows["starts"][candidates], windows["lengths"][candidates]
    )
    is_match = lows < highs
    return candidates[is_match], lows[is_match], highs[is_match]


def _mark_contaminated_words(
    words: Words,
    vocabulary: pa.Array,
    index: FmIndex,
    windows: dict,
    items_by_doc: list[set],
) -> np.ndarray:
    """Return a mask of the shard's matched words and add matched item ids to ``items_by_doc``."""
    shard_word_ids = (
        pc.index_in(windows["vocabulary"], vocabulary).fill_null(-1).to_numpy()
    )
    matched_windows, lows, highs = _find_matching_windows(
        index, shard_word_ids[windows["words"]], windows
    )

    # Deduplicate phrases shared by several items so that each is located only once.
    matches = np.column_stack([lows, highs - lows, windows["lengths"][matched_windows]])
    phrases, phrase_ids = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, lengths = phrases.T
    starts = index.locate(arrays.concat_ranges(first_rows, counts))
    hit_mask = arrays.coverage_mask(
        starts, starts + np.repeat(lengths, counts), len(words)
    )

    items_by_phrase = [set() for _ in phrases]
    for phrase_id, item_index in zip(
        phrase_ids.ravel(), windows["items"][matched_windows]
    ):
        items_by_phrase[phrase_id].add(windows["item_ids"][item_index])
    occurrence_phrase_ids = np.repeat(np.arange(len(phrases)), counts)
    for pair in np.unique(
        words.owners[starts] * len(phrases) + occurrence_phrase_ids
    ).tolist():
        doc_index, phrase_id = divmod(pair, len(phrases))
        items_by_doc[doc_index] |= items_by_phrase[phrase_id]
    return hit_mask


def _merged(hit_mask: np.ndarray, words: Words, texts: Texts) -> pa.Array:
    """Merge consecutive matched words into spans for each document."""
    hit_indices = np.flatnonzero(hit_mask)
    span_offsets = arrays.run_offsets(
        hit_indices + words.owners[hit_indices] - np.arange(len(hit_indices))
    )
    first_words = hit_indices[span_offsets[:-1]]
    last_words = hit_indices[span_offsets[1:] - 1]
    doc_indices = words.owners[first_words]
    continuation_offsets = np.flatnonzero(~texts.character_starts())

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    fields = {
        "start": to_char_offsets(words.starts[first_words])
        - to_char_offsets(texts.offsets[doc_indices]),
        "end": to_char_offsets(words.ends[last_words])
        - to_char_offsets(texts.offsets[doc_indices]),
        "first_word": first_words - words.offsets[doc_indices],
        "end_word": last_words + 1 - words.offsets[doc_indices],
    }
    merged_spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return arrays.list_array(
        merged_spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    )
