"""Tests for quality metrics and the sharded language model against pure-Python references."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from playmart.llm import (
    arrays,
    bigrams,
    families,
    kneser_ney,
    leave_one_out,
    queries,
    token_blocks,
    varints,
)
from playmart.llm.quality_rules import (
    METRIC_COLUMNS,
    evaluate_quality,
    compute_perplexity_bounds,
    with_quality_metrics,
)
from playmart.llm.texts import Texts, Words
from tests.llm.corpus import documents, prose, stored
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)).map(sorted)))
def test_integer_packing_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    offsets = arrays.lengths_to_offsets([len(run) for run in runs])
    plain = varints.unpack(varints.pack(values, offsets))
    ascending = varints.unpack_ascending(varints.pack_ascending(values, offsets))
    hashes = varints.unpack_hashes(varints.pack_hashes(values, offsets))
    assert varints.pack_small(values, offsets) == varints.pack(values, offsets)
    small = varints.unpack_small(varints.pack(values, offsets))
    for actual_values, actual_offsets in (plain, ascending, hashes, small):
        assert (
            actual_values.tolist() == values.tolist()
            and actual_offsets.tolist() == offsets.tolist()
        )


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**63 - 9, 2**63 - 1)
        | st.integers(0, 2**63 - 1)
    )
)
def test_sort_is_stable_when_keys_differ_only_in_low_bits(values):
    keys = np.array(values, np.int64)
    assert bigrams.stable_argsort(keys).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    distinct, inverse = bigrams.unique_with_inverse(keys)
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse].tolist() == values
    )


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = {
        "a" * length + "\0" * zeros for length in range(1, 70) for zeros in range(10)
    }
    words |= {
        "a" * prefix_len + "é" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    }
    words = sorted(words)
    texts = pa.array([" ".join(words), None, "\n\n".join(reversed(words))])
    forwards, backwards = np.split(bigrams.hash_words(Words(Texts(texts))), 2)
    assert (
        len(set(forwards >> 1)) == len(words)
        and forwards.tolist() == backwards[::-1].tolist()
    )


@pytest.mark.parametrize("distinct", [0, 1, 300, 70_000])
def test_token_block_encoding_round_trips(distinct):
    text = " ".join(f"w{i} w{i % 7}" for i in range(distinct))
    tokens = bigrams.tokenize(pa.array([None, text, "", text[:50]]))
    actual = token_blocks.decoded(token_blocks.encode_block(tokens, np.arange(4)))
    assert [part.tolist() for part in actual] == [part.tolist() for part in tokens]


@pytest.mark.parametrize("count", [1, 4, 7])
def test_key_ranges_match_shard_assignments(count):
    tokens = bigrams.tokenize(pa.array([prose(3000, 1), None, prose(20, 2)]))
    keys = bigrams.get_bigram_keys(tokens)
    for shard in range(count):
        indices, shard_keys = bigrams.get_bigram_keys_in_range(tokens, shard, count)
        assert (
            indices.tolist()
            == np.flatnonzero(bigrams.assign_shards(keys, count) == shard).tolist()
        )
        assert shard_keys.tolist() == keys[indices].tolist()


def test_discounts_match_published_estimates():
    assert kneser_ney.discounts(np.array([100, 50, 30, 20])) == pytest.approx(
        [0, 0.5, 1.1, 5 / 3]
    )
    assert kneser_ney.discounts(np.array([5, 0, 0, 0])).tolist() == [0, 0.5, 1, 1.5]


def build_stored_corpus(docs):
    return token_blocks.store_corpus(
        docs, lambda _, words, __: [words.counts], "n_words BIGINT"
    )


def extract_bigrams(text):
    return list(pairwise(["", *re.findall(r"[^ \t-\r]+", text or "")]))


def reference_kneser_ney(texts, excluded_text=None):
    """Return an interpolated modified Kneser-Ney probability function backed by dictionaries."""

    def compute_discounts(counts):
        count_of_counts = Counter(counts.values())
        return kneser_ney.discounts(
            np.array([count_of_counts[count] for count in (1, 2, 3, 4)])
        )

    counts = Counter(pair for text in texts for pair in extract_bigrams(text))
    continuations = Counter(word for _, word in counts)
    bigram_discounts = compute_discounts(counts)
    unigram_discounts = compute_discounts(continuations)
    unigram_backoff_mass = sum(
        unigram_discounts[min(count, 3)] for count in continuations.values()
    )
    uniform_mass = unigram_backoff_mass / (len(continuations) + 1)
    num_bigram_types = len(counts)
    counts -= Counter(extract_bigrams(excluded_text))
    continuations = Counter(word for _, word in counts)
    totals = Counter()
    backoff_mass = defaultdict(float)
    for (context, _), count in counts.items():
        totals[context] += count
        backoff_mass[context] += bigram_discounts[min(count, 3)]

    def probability(context, word):
        num_contexts = continuations[word]
        count = counts[context, word]
        unigram = (
            num_contexts - unigram_discounts[min(num_contexts, 3)] + uniform_mass
        ) / num_bigram_types
        if not totals[context]:
            return unigram
        return (
            count - bigram_discounts[min(count, 3)] + backoff_mass[context] * unigram
        ) / totals[context]

    return probability


@pytest.mark.parametrize("common", [1 << 23, 500])
def test_perplexities_match_reference_model(spark, monkeypatch, common):
    monkeypatch.setattr(kneser_ney, "COMMON_BIGRAMS", common)
    monkeypatch.setattr(kneser_ney, "COMMON_WORDS", common)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 4000)
    texts = [prose(20 + 7 * i, i) for i in range(50)] + [prose(30, 1)] * 3 + ["", None]
    model = kneser_ney.fit(documents(spark, enumerate(texts)), 0)
    assert len(model.shared["common_keys"]) <= common
    assert len(model.shared["common_words"]) <= common

    probability = reference_kneser_ney(texts)
    vocabulary = {word for text in texts for _, word in extract_bigrams(text)} | {
        "unseen"
    }
    assert sum(probability("", word) for word in vocabulary) == pytest.approx(1)
    eval_df = documents(spark, enumerate([*texts, "words never seen", prose(99, 99)]))
    scores = kneser_ney.compute_perplexities(eval_df.union(eval_df), model)
    scored_df = eval_df.join(scores, xxhash64("text") == scores.text_hash)
    actual = collect_sorted_rows(scored_df, "text", "perplexity")
    assert len(actual) == len(texts) + 2
    for text, perplexity in actual:
        log_probs = [math.log(probability(*pair)) for pair in extract_bigrams(text)]
        assert perplexity == (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-3)
            if log_probs
            else None
        )


def test_excluded_text_does_not_contribute_to_counts(spark):
    texts = [prose(40 + 9 * i, i) for i in range(30)] + [
        "odd pair odd pair odd",
        "",
        None,
    ]
    model = kneser_ney.fit(documents(spark, enumerate(texts)), 0)
    rows = [(text, text) for text in texts] + [
        (f"{text} ka new", text) for text in texts[25:]
    ]
    eval_df = make_df(spark, "text STRING, original STRING", rows)
    scores = kneser_ney.compute_perplexities(eval_df, model, without="original")
    scored_df = eval_df.join(scores, xxhash64("text") == scores.text_hash)
    actual = collect_sorted_rows(scored_df, "text", "original", "perplexity")
    assert len(actual) == len(rows)
    for text, original, perplexity in actual:
        probability = reference_kneser_ney(texts, original)
        log_probs = [math.log(probability(*pair)) for pair in extract_bigrams(text)]
        assert perplexity == (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-3)
            if log_probs
            else None
        )


@pytest.mark.parametrize("block_bytes, rounds", [(8 << 20, 1), (3000, 3)])
def test_leave_one_out_perplexities_match_reference_model(
    spark, monkeypatch, block_bytes, rounds
):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(leave_one_out, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(leave_one_out, "ROUNDS", rounds)
    monkeypatch.setattr(leave_one_out, "COUNTING_ROUNDS", 2 * rounds - 1)
    monkeypatch.setattr(bigrams, "SCORED_WORDS", block_bytes // 30)
    large_vocab_text = " ".join(f"w{i}" for i in range(17_000))
    texts = [prose(40 + 9 * i, i) for i in range(30)]
    texts += ["odd pair odd pair odd", large_vocab_text, "", None]
    rows = [(text, text) for text in texts + texts[20:28] * 2]
    rows += [
        (f"{text} {suffix}", text)
        for text in texts[25:31]
        for suffix in ("ka", "ka", texts[0])
    ]
    docs = make_df(spark, "text STRING, original STRING", rows)
    docs = docs.withColumns({"shown": col("text"), "family": xxhash64("original")})
    corpus = build_stored_corpus(docs)
    scores = leave_one_out.perplexities(*corpus)
    scored_df = corpus.rows.join(scores, ["text_hash", "family"])
    actual = collect_sorted_rows(scored_df, "shown", "original", "perplexity")
    assert len(actual) == len(rows)
    for text, original, perplexity in actual:
        probability = reference_kneser_ney(texts, original)
        log_probs = [math.log(probability(*pair)) for pair in extract_bigrams(text)]
        assert perplexity == (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-3)
            if log_probs
            else None
        )


def test_evaluates_new_documents_with_pretrained_model(spark):
    model = kneser_ney.fit(
        documents(spark, [(i, prose(80, i)) for i in range(1000)]), 0
    )
    rows = [(i, prose(80, i), "prose") for i in range(1000, 1100)]
    rows += [(-1, " ".join(f"noise{i}" for i in range(80)), "prose"), (-2, None, None)]
    docs = make_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    result_df = evaluate_quality(docs, model=model)
    assert collect_sorted_rows(result_df.filter(~col("kept")), "doc_id") == [
        (-2,),
        (-1,),
    ]


def test_unseen_words_do_not_collide_with_large_vocabulary(spark):
    texts = [" ".join(f"w{row}x{i}" for i in range(1000)) for row in range(1200)]
    model = kneser_ney.fit(documents(spark, enumerate(texts)), 1_200_000)
    unseen_df = documents(spark, [(i, f"new{i} other{i}") for i in range(200)])
    actual = collect_sorted_rows(
        kneser_ney.compute_perplexities(unseen_df, model), "perplexity"
    )
    assert len(actual) == 200 and len(set(actual)) == 1


def test_near_duplicate_clustering_recalls_90_percent_of_similar_pairs(spark):
    rng, texts = random.Random(4), []
    for seed in range(120):
        words = prose(rng.randrange(40, 300), seed).split()
        for _ in range(rng.choice([1, 2, 2, 3, 12])):
            edit_rate = rng.uniform(0, 0.1)
            texts.append(
                [
                    word if rng.random() > edit_rate else str(rng.random())
                    for word in words
                ]
            )
    corpus = build_stored_corpus(documents(spark, enumerate(map(" ".join, texts))))
    cluster_by_doc = dict(
        collect_sorted_rows(families.with_families(corpus), "doc_id", "family")
    )
    trigrams = [set(zip(words, words[1:], words[2:])) for words in texts]
    pairs = combinations(enumerate(trigrams), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 2 * len(left & right) >= len(left | right)
    ]
    same_cluster = [cluster_by_doc[a] == cluster_by_doc[b] for a, b in similar_pairs]
    assert len(same_cluster) > 500 and np.mean(same_cluster) >= 0.9


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    num_repeated = len(
        {
            i + offset
            for i, w in enumerate(windows)
            if counts[w] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_computes_quality_metrics_without_model(spark):
    texts = [None, "", " \n", "a b c d e\n" * 3, "é #1 <b>", prose(50, 1)]
    metrics_df = with_quality_metrics(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS, "base_failed")
    assert actual == [
        (i, *reference_quality_metrics(text)) for i, text in enumerate(texts)
    ]


def test_query_computes_metrics_for_all_rows_and_keeps_clean_documents(
    spark, mixed_dir
):
    result_df = queries.quality_verdicts(spark, mixed_dir)
    actual = collect_sorted_rows(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )
    rows = stored(mixed_dir, "documents", "doc_id", "text")
    assert Counter(row[:-1] for row in actual) == Counter(
        (k, *reference_quality_metrics(text)) for k, text in rows
    )
    assert all(kept is False for *_, failed, kept in actual if failed)
    clean_ids = {
        doc_id
        for doc_id, quality in stored(mixed_dir, "labels", "doc_id", "quality")
        if quality
    }
    assert (
        np.mean(
            [
                kept
                for doc_id, *_, failed, kept in actual
                if doc_id in clean_ids and not failed
            ]
        )
        > 0.97
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(1)

    def generate_noise():
        return " ".join(f"{rng.getrandbits(40):x}" for _ in range(80))

    template = " ".join(f"field{i}" for i in range(80))
    rows = [(i, prose(80, i), "prose") for i in range(2500)]
    rows += [(i, generate_noise(), None) for i in range(2500, 2600)]
    rows += [(-1, generate_noise(), "prose")] + [(-2, template, "prose")] * 10
    result_df = evaluate_quality(
        make_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    )
    assert collect_sorted_rows(result_df.filter(~col("kept")), "doc_id") == [
        (-2,)
    ] * 10 + [(-1,)]


def test_long_lower_tail_extends_only_lower_bound_of_its_language(spark):
    normal = [NormalDist(9, 0.5).inv_cdf((i + 0.5) / 1000) for i in range(1000)]
    skewed = [*np.linspace(6, 8, 100).tolist(), *normal[100:]]
    rows = [
        (lang, i, i, math.exp(log_perplexity))
        for lang, values in (("normal", normal), ("tailed", skewed))
        for i, log_perplexity in enumerate(values)
    ]
    scored_df = make_df(
        spark, "lang STRING, family BIGINT, text_hash BIGINT, perplexity DOUBLE", rows
    )
    bounds = collect_sorted_rows(
        compute_perplexity_bounds(scored_df, 4), "lang", "lower", "upper"
    )
    (low, high), (skewed_low, skewed_high) = np.log([row[1:] for row in bounds])
    assert 9 - low == pytest.approx(
        high - 9, abs=0.05
    ) and skewed_high == pytest.approx(high)
    assert 5 < skewed_low < min(skewed)


def test_rejects_noise_and_templates_and_keeps_prose_despite_duplicates(spark):
    # The noise and template texts are synthetic.
    rng = random.Random(2)
    noise, near_duplicate_base = (
        " ".join(f"{rng.getrandbits(40):x}" for _ in range(80)) for _ in range(2)
    )
    good_texts = [prose(80, i) for i in range(1500)]
    top_words = [
        word for word, _ in Counter(" ".join(good_texts).split()).most_common(8)
    ]
    template = " ".join(rng.choices(top_words, k=80))
    good_texts += [good_texts[0]] * 100 + [f"{good_texts[1]} {i}" for i in range(100)]
    bad_texts = [noise] * 30 + [f"{near_duplicate_base} {i}" for i in range(30)]
    bad_texts += [template] * 440 + [f"{template} {i}" for i in range(440)]
    rows = [(i, text, "prose") for i, text in enumerate(good_texts + bad_texts)]
    result_df = evaluate_quality(
        make_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    )
    result_df = result_df.withColumn("low", col("perplexity") < col("lower"))
    expected = [(True, False)] * 1700 + [(False, False)] * 60 + [(False, True)] * 880
    actual = collect_sorted_rows(result_df, "doc_id", "base_failed", "kept", "low")
    assert actual == [(i, False, *flags) for i, flags in enumerate(expected)]
