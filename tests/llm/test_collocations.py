"""Tests for collocation mining, checked against brute-force n-gram counting."""

import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from playmart.llm import collocations, queries
from playmart.llm.queries_sql import TOP_COLLOCATIONS
from tests.llm.corpus import prose
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

DOCS_SCHEMA = "text STRING, lang STRING"


def brute_force_collocations(rows, max_length, min_count, limit):
    counts_by_lang = defaultdict(Counter)
    expected = []
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(word.decode() for word in re.findall(rb"[^ \t]+", segment))
            for length in range(1, max_length + 1):
                ngrams = [words[i : i + length] for i in range(len(words) - length + 1)]
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(w): w for w in counts if len(w) > 1 and counts[w] >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq = counts[words]
            superphrases = [
                w
                for p, w in candidates.items()
                if p != phrase and f" {phrase} " in f" {p} "
            ]
            splits = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            if all(100 * counts[w] < 50 * freq for w in superphrases):
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total_words,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return expected


def test_four_word_collocations_match_brute_force_across_blocks(spark):
    rows = [(prose(150, i), ["xx", None, "und", ""][i % 4]) for i in range(60)]
    edge_cases = [
        "New York\tCity Hall; new  york",
        "la la la la la la",
        "É é\x00 ｚ 😀, a. b",
        "",
        None,
    ]
    rows += [(text, lang) for text in edge_cases for lang in ("xx", "yy")] * 3 + [
        ("...", "zz")
    ]
    result_df = collocations.find_collocations(
        make_df(spark, DOCS_SCHEMA, rows), 4, 3, limit=40, block_bytes=2000
    )
    assert collect_sorted_rows(result_df) == brute_force_collocations(rows, 4, 3, 40)


def test_top_collocations_matches_sql(spark, mixed_dir):
    assert_matches_sql(
        queries.top_collocations(spark, mixed_dir), TOP_COLLOCATIONS, mixed_dir
    )


def test_min_split_score_is_exact_beyond_64_bits_and_breaks_ties_by_first_split(spark):
    freq = 3 * 10**14
    rows = [
        (["x", "y", "z"], [freq + 1, freq, freq], [freq, freq, freq + 2]),
        (["x", "y"], [3 * freq, freq], [freq, freq]),
    ]
    phrases_df = make_df(
        spark, "words ARRAY<STRING>, heads ARRAY<LONG>, tails ARRAY<LONG>", rows
    )
    splits_df = phrases_df.withColumn("a", lit(freq)).select(
        collocations._min_split_score().alias("cut")
    )
    expected = [(333_333, 3 * freq, freq), (999_999, freq + 1, freq)]
    assert collect_sorted_rows(splits_df, "cut.score", "cut.l", "cut.r") == expected
