"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import arrays, queries
from playmart.llm.decontamination import find_contamination
from playmart.llm.fm_index import FmIndex, build_suffix_array
from playmart.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.corpus import documents, sha256, stored
from tests.support import (
    assert_matches_sql,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

WORDS = st.lists(st.integers(0, 2), max_size=80)


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2**19]), max_size=200))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(WORDS, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(texts, phrase):
    words = [word for text in texts for word in text]
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    index = FmIndex(np.array(words, int), offsets)
    pattern = np.array([word if word in words else -1 for word in phrase])
    (low,), (high,) = index.search(pattern, np.array([0]), np.array([len(phrase)]))
    assert sorted(index.locate(np.arange(low, high))) == [
        offset + i
        for offset, text in zip(offsets, texts, strict=False)
        for i in range(len(text))
        if text[i : i + len(phrase)] == phrase
    ]


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def test_benchmark_overlap_matches_brute_force_without_shuffle(spark, mixed_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in stored(mixed_dir, "benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for i in range(max(len(words) - 12, min(len(words), 1))):
            item_ids_by_ngram[words[i : i + 13]].add(str(item_id))

    def build_expected_row(doc_id, text):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matched_ids
        ids_hash = sha256(",".join(sorted(item_ids)))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        return (
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            ids_hash,
            is_contaminated,
        )

    result_df = queries.benchmark_overlap(spark, mixed_dir)
    expected = [
        build_expected_row(*row)
        for row in stored(mixed_dir, "documents", "doc_id", "text")
    ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("tables", ["mixed_dir", "medium_dir"])
def test_benchmark_overlap_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP, data_dir
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_detects_single_ngram_at_any_offset_in_benchmark_item(spark, width):
    words = [f"w{i}" for i in range(40)]
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [(1, " ".join(words))])
    ngrams = [words[i : i + width] for i in range(len(words) - width + 1)]
    texts = [
        " ".join(tokens)
        for ngram in ngrams
        for tokens in (ngram, ngram[1:], ngram[:-1])
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, width
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == list(
        enumerate([width, 0, 0] * len(ngrams))
    )


def test_span_merging_is_independent_of_benchmark_block_size(spark):
    items = [(10, "b c d e"), (9, "D, E, F"), (9, "D, E, F"), (None, "zed")]
    items += [(2, "x y"), (3, "b c d")]
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", items)
    texts = [
        "é😀 a B-c d e f! g",
        "zed x",
        "y zed " + "w " * 18,
        "zed " + "w " * 20,
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    for block_bytes in (1000, 12):
        result_df = find_contamination(
            docs_df, benchmark_df, 3, benchmark_block_bytes=block_bytes
        )
        assert not result_df.inputFiles()
        assert collect_sorted_rows(
            result_df, "doc_id", "n_hit", "item_ids", "contaminated", "clean_text"
        ) == [
            (0, 5, ["10", "3", "9"], True, "é😀 a ! g"),
            (1, 1, [], True, " x"),
            (2, 1, [], True, "y  " + "w " * 18),
            (3, 1, [], False, " " + "w " * 20),
            (4, 0, [], False, None),
        ]
