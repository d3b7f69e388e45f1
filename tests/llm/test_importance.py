"""Tests for importance weighting and sampling, checked against direct feature hashing."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from playmart.llm import importance, queries
from playmart.llm.queries_sql import IMPORTANCE_SAMPLE
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    prose,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

WEIGHTED_DOCS_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT"


def hash_feature_buckets(text, num_buckets):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return [
        zlib.crc32(feature) % num_buckets
        for feature in [*words, *map(b" ".join, pairwise(words))]
    ]


@pytest.mark.parametrize("head_size", [0, 40, 1 << 16])
def test_weights_with_bigrams_are_exact_for_any_vocabulary_size(
    spark, tmp_path, head_size
):
    source_rows = edge_case_rows() + [(i, prose(60, i).title()) for i in range(40)]
    target_rows = [
        (0, prose(300, 0)),
        (1, None),
        (2, "only in the Target"),
        (2, "only in the Target"),
    ]
    data_dir = write_corpus(tmp_path, source_rows, benchmark=target_rows)
    input_dfs = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weighted_df = importance.with_weights(*input_dfs, buckets=97, head_size=head_size)

    source_counts, target_counts = (
        Counter(b for _, text in rows for b in hash_feature_buckets(text, 97))
        for rows in (source_rows, target_rows)
    )
    ratios = [
        (target_counts[b] + 1)
        * (source_counts.total() + 97)
        / ((source_counts[b] + 1) * (target_counts.total() + 97))
        for b in range(97)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    features = [
        (doc_id, hash_feature_buckets(text, 97)) for doc_id, text in source_rows
    ]
    expected = [
        (doc_id, len(buckets), sum(log_ratios[b] for b in buckets))
        for doc_id, buckets in features
    ]
    assert Counter(
        collect_sorted_rows(weighted_df, "doc_id", "n_features", "weight")
    ) == Counter(expected)
    assert set(CONFLICTING_COLUMNS) <= set(
        weighted_df.columns
    ) and "Exchange" not in get_executed_plan(weighted_df)


def test_vocabulary_contains_most_frequent_words_and_bigrams(spark):
    docs_df = documents(spark, [(1, "a b " * 9 + "a c " * 4 + "rare")])
    vocab = importance.fit_frequent_vocabulary(docs_df, 1000, with_pairs=True, size=2)
    assert vocab.words.to_pylist() == [b"a", b"b"]
    assert vocab.states.tolist() == [zlib.crc32(b"a"), zlib.crc32(b"b")]
    assert vocab.pair_buckets.tolist() == [
        zlib.crc32(bigram) % 1000 for bigram in (b"a b", b"b a")
    ]


def test_importance_sample_matches_sql(spark, mixed_dir):
    assert_matches_sql(
        queries.importance_sample(spark, mixed_dir), IMPORTANCE_SAMPLE, mixed_dir
    )


def test_duplicates_get_consecutive_ranks_and_short_documents_are_unranked(spark):
    rows = [(1, 20, 20, 90_000)] * 3 + [
        (2, 19, 19, 10**6),
        (None, 20, 20, 0),
        (3, 20, 20, 0),
    ]
    ranked_df = importance.draw(make_df(spark, WEIGHTED_DOCS_SCHEMA, rows), percent=50)
    expected = [(None, None), (1, None), (1, 1), (1, 2), (2, None), (3, None)]
    assert collect_sorted_rows(ranked_df, "doc_id", "rank") == expected


def test_samples_documents_in_proportion_to_importance(spark):
    rows = [(i, 20, 20, round(1000 * math.log(3)) * (i % 2)) for i in range(40_000)]
    sampled_df = importance.draw(
        make_df(spark, WEIGHTED_DOCS_SCHEMA, rows), percent=2
    ).filter("rank IS NOT NULL")
    group_counts = Counter(
        doc_id % 2 for (doc_id,) in collect_sorted_rows(sampled_df, "doc_id")
    )
    assert group_counts.total() == 800 and group_counts[1] / 800 == pytest.approx(
        0.75, abs=0.05
    )
