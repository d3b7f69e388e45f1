"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from playmart.llm import queries, repeats
from playmart.llm.queries_sql import REPEATED_STRINGS
from playmart.llm.repeats import SizeLimits, remove_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    prose,
    write_corpus,
)
from tests.support import assert_matches_sql, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def brute_force_remove_repeats(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text):
        return (
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        )

    window_counts = Counter(key for text in texts for key in hash_windows(text))
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i, key in enumerate(hash_windows(text)):
            if window_counts[key] > 1:
                repeat_mask[i : i + window_size] = b"\1" * window_size
        spans = tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected[doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes] += 1
    return expected


def collect_results(cleaned_df):
    return Counter(
        (*fields, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for *fields, spans, kept_bytes in collect_sorted_rows(
            cleaned_df, *RESULT_COLUMNS
        )
    )


def test_edge_case_rows_and_window_boundaries_match_brute_force(spark, tmp_path):
    shared = "".join(random.Random(1).choices("abcdefgh", k=600))
    rows = edge_case_rows() + [
        (1, f"<{shared[:200]}>"),
        (2, f"[{shared[:200]}]"),
        (3, f"<{shared[200:399]}>"),
        (4, f"[{shared[200:399]}]"),
        (5, shared[400:500]),
        (6, shared[500:]),
        (7, shared[400:]),
        (8, "y" * 200),
        (9, "x" * 201),
        (10, f"{prose(90, 10)}|{prose(5, 11)}|{prose(90, 10)}"),
        (11, f"{prose(90, 12)}é"),
        (12, f"{prose(90, 12)}è"),
    ]
    docs = queries.read_table(spark, write_corpus(tmp_path, rows), "documents")
    cleaned_df = remove_repeats(docs)
    assert collect_results(cleaned_df) == brute_force_remove_repeats(rows, 200)
    removed_counts = collect_sorted_rows(
        cleaned_df.filter("doc_id BETWEEN 1 AND 9"), "doc_id", "n_removed"
    )
    assert [count for _, count in removed_counts] == [200, 200, 0, 0, 0, 0, 0, 0, 201]
    assert collect_sorted_rows(cleaned_df.filter("doc_id = 11"), "kept_text") == [
        ("�",)
    ]
    assert set(CONFLICTING_COLUMNS) <= set(cleaned_df.columns)


def test_repartitions_skewed_shards_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(2)
    original = prose(80, 1)
    max_shard_bytes = []
    texts = [prose(40, i) for i in range(100, 200)] + [original] * 50
    for i in range(150):
        edit_pos = rng.randrange(len(original))
        texts.append(f"{original[:edit_pos]}{i}{original[edit_pos:]}")

    def sort_spy(chunks_df, *args, sort=repeats._sorted_spans):
        bytes_by_shard = Counter()
        for shard, text in collect_sorted_rows(chunks_df, "home", "text"):
            bytes_by_shard[shard] += len(text)
        max_shard_bytes.append(max(bytes_by_shard.values(), default=0))
        return sort(chunks_df, *args)

    monkeypatch.setattr(repeats, "_sorted_spans", sort_spy)
    rows = list(enumerate(texts))
    limits = SizeLimits(shard=1000, batch=50_000, crowded=(500, 500))
    assert collect_results(
        remove_repeats(documents(spark, rows), 60, limits)
    ) == brute_force_remove_repeats(rows, 60)
    assert len(max_shard_bytes) == 3 and max(max_shard_bytes) < 150 * len(original) / 20


def test_three_byte_window_matches_brute_force(spark):
    rows = list(enumerate(["abcabc", "xabx", "aaaa", "ab", "é😀é", prose(30, 1)]))
    assert collect_results(
        remove_repeats(documents(spark, rows), 3)
    ) == brute_force_remove_repeats(rows, 3)


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_strings(spark, small_dir), REPEATED_STRINGS, small_dir
    )


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeats(documents(spark, []), 0)
