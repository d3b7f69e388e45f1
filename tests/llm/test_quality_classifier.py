"""Tests for the quality classifier: solver optimality, holdout accuracy and label leakage."""

import re
import zlib

import numpy as np
import pytest
import xxhash

from playmart.llm import arrays, quality_classifier, queries
from playmart.llm.quality_classifier import dual_coordinate_descent, log_count_ratios
from tests.llm.corpus import documents, prose, stored, write_corpus
from tests.support import make_df, collect_sorted_rows


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    examples = [(np.arange(3), point) for point in points]
    weights = dual_coordinate_descent(
        examples, signs, 3, 0.5, tolerance=1e-8, most_passes=5000
    )

    def objective(w):
        return (
            w @ w / 2 + 0.5 * np.maximum(1 - signs * (points @ w[:3] + w[3]), 0).sum()
        )

    steps = rng.normal(scale=0.01, size=(300, 4))
    assert all(objective(weights + step) >= objective(weights) - 1e-6 for step in steps)


def test_log_count_ratios_favor_class_with_higher_feature_frequency():
    ratios = log_count_ratios(np.array([[90, 10, 100, 1], [100, 900, 1000, 0]]))
    assert ratios == pytest.approx([-np.log(9), np.log(9), 0, 0], abs=0.05)


def held_out_accuracy(scores, data_dir):
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    pairs = [
        (labels[doc_id], pred)
        for doc_id, held_out, _, pred in scores
        if held_out and doc_id in labels
    ]
    return min(
        np.mean([pred == actual for actual, pred in pairs if actual == label])
        for label in (0, 1)
    )


def test_holdout_accuracy_is_high_for_both_classes(spark, medium_dir):
    assert (
        held_out_accuracy(
            collect_sorted_rows(queries.quality_scores(spark, medium_dir)), medium_dir
        )
        > 0.9
    )


def reference_features(text):
    """Compute hashed word and word-shape n-gram features without vectorization."""

    def hash_pair(first, second):
        return int(
            arrays.combine_hashes(
                np.array([first], np.uint64), np.array([second], np.uint64)
            )[0]
        )

    def get_char_class(byte):
        char = chr(byte)
        return ord(
            "a" if byte > 127 or char.islower() else "A" if char.isupper() else char
        )

    words = text.encode().split()
    word_hashes = [xxhash.xxh64_intdigest(word) for word in words]
    normalized_words = [re.sub(rb"[0-9]", b"0", word) for word in words]
    shapes = [
        get_char_class(word[0]) << 9 | get_char_class(word[-1]) << 1
        for word in normalized_words
    ]
    shapes = [shape | (a == b) for shape, a, b in zip(shapes, words, [None, *words])]
    word_ngrams = [*word_hashes, *map(hash_pair, word_hashes, word_hashes[1:])]
    shape_ngrams = [hash_pair(shape, shape << 32) for shape in shapes] + [
        *map(hash_pair, shapes, shapes[1:])
    ]
    shape_ngrams += [
        hash_pair(a << 32 | b, c) for a, b, c in zip(shapes, shapes[1:], shapes[2:])
    ]
    return {(0, ngram >> 47) for ngram in word_ngrams} | {
        (1, ngram >> 47) for ngram in shape_ngrams
    }


def test_scores_match_dense_reference_model(spark):
    texts = [prose(30, i) + f" Ab{i % 7} 4$ 4$" * (i % 3 == 0) for i in range(60)]
    signs = np.array([-1 if i % 3 == 0 or i == 1 else 1 for i in range(45)])
    feature_sets = [reference_features(text) for text in texts]
    columns = sorted(set().union(*feature_sets))
    indicators = np.array(
        [[column in features for column in columns] for features in feature_sets], float
    )
    counts = np.array([indicators[:45][signs == sign].sum(axis=0) for sign in (-1, 1)])
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = (
        counts + 2 * class_totals / class_totals.sum()
    ) / class_totals
    vectors = (
        indicators * np.log(positive_freqs / negative_freqs) * (counts.sum(axis=0) >= 3)
    )
    for group_mask in np.array(columns)[:, 0] == [[0], [1]]:
        vectors[:, group_mask] /= np.sqrt(
            1 + (vectors[:, group_mask] ** 2).sum(axis=1, keepdims=True)
        )
    vectors = np.column_stack([vectors, np.ones(60)])
    signed_vectors = vectors[:45] * signs[:, None]
    duals = np.zeros(45)
    gram_matrix = signed_vectors @ signed_vectors.T
    for _ in range(20_000):
        duals = (duals + (1 - gram_matrix @ duals) / gram_matrix.trace()).clip(0, 4)

    docs = documents(spark, enumerate(texts))
    labels = make_df(
        spark, "doc_id BIGINT, quality INT", enumerate((signs.clip(0)).tolist())
    )
    scored_df = quality_classifier.classify(docs, quality_classifier.fit(docs, labels))
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(
        (1 + np.tanh(vectors @ (duals @ signed_vectors))) / 2, abs=0.02
    )


def test_training_sample_respects_indicator_limit(spark):
    docs = documents(spark, [(i, f"{i % 2} same words here") for i in range(60)])
    labels = make_df(
        spark, "doc_id BIGINT, quality INT", [(i, i % 2) for i in range(60)]
    )
    max_indicators = 20 * len(reference_features("0 same words here")) + 1
    weights = quality_classifier.fit(
        docs, labels, most_indicators=max_indicators
    ).weights
    assert weights.any()
    assert np.array_equal(weights, quality_classifier.fit(docs, labels, 20).weights)


def test_scores_edge_case_rows_without_leaking_holdout_labels(
    spark, mixed_dir, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    rows = stored(mixed_dir, "documents", "doc_id", "text")
    labels = stored(mixed_dir, "labels", "doc_id", "quality")
    flipped = [
        (doc_id, int(not quality) if is_held_out(doc_id) else quality)
        for doc_id, quality in labels
    ]
    scores = collect_sorted_rows(queries.quality_scores(spark, mixed_dir))
    assert scores == collect_sorted_rows(
        queries.quality_scores(spark, write_corpus(tmp_path, rows, flipped))
    )
    assert len(scores) == len(rows)
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1), (2, 1)], [(0, 0), (0, 1), (77, 0)], [(0, 0)]]
)
def test_accepts_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(i, prose(30, i)) for i in range(5)] + [(5, None)])
    model = quality_classifier.fit(
        docs, make_df(spark, "doc_id BIGINT, quality INT", labels)
    )
    assert (
        collect_sorted_rows(quality_classifier.classify(docs, model), "predicted")
        == [(1,)] * 6
    )
