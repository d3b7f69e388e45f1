"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playmart.llm import queries, simhash
from playmart.llm.bit_slices import find_close_pairs
from tests.llm.corpus import documents, prose, stored
from tests.support import make_df, collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(values, edges):
    components = {value: {value} for value in values}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def within(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count, seed):
    """Generate signed fingerprints, each a few bit flips from an earlier one or far from all."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 5, 6, 30]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_sliced_scan_matches_brute_force_within_each_bucket(radius):
    values = np.random.default_rng(1).choice(
        make_clustered_fingerprints(300, radius).view(np.uint64), 2200
    )
    buckets = np.repeat(np.arange(6), [1, 63, 64, 65, 2, 2005])
    pair_counts = np.zeros((len(values), len(values)), int)
    for left, right in find_close_pairs(buckets, values, radius):
        np.add.at(pair_counts, (left, right), 1)
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    assert (
        pair_counts == np.triu(within_radius & (buckets[:, None] == buckets), 1)
    ).all()


@pytest.mark.parametrize("count", [10, 10**7, 10**10])
def test_close_fingerprints_share_a_key_at_every_corpus_size(count):
    masks = simhash.build_key_masks(count, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    skewed_values = {
        sum(1 << bit for bit in rng.sample(range(63), 5)) for _ in range(400)
    }
    values = sorted(skewed_values.union(make_clustered_fingerprints(500, 2).tolist()))
    fingerprints_df = make_df(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    bucketed_df = simhash.buckets(fingerprints_df, 4, largest=24)
    assert max(Counter(collect_sorted_rows(bucketed_df, "bucket")).values()) <= 24
    edges = collect_sorted_rows(simhash.find_fingerprint_edges(bucketed_df, 4))
    assert groups(values, edges) == groups(values, within(values, 4))


def test_query_matches_brute_force(spark, mixed_dir):
    texts = stored(mixed_dir, "documents", "doc_id", "text")
    rows = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    values = {value for _, value in rows}
    components = groups(values, within(values, 4))

    def get_min_doc_id(value):
        return min(
            (k for k, v in rows if v in components[value] and k is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows
    ]
    assert Counter(
        collect_sorted_rows(queries.near_duplicates(spark, mixed_dir))
    ) == Counter(expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text, other_text = prose(3000, 1), prose(50, 2)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other_text),
    ]
    rows += [(None, "alone"), (8, None), (9, " ")]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert Counter(collect_sorted_rows(deduplicated_df)) == Counter(
        [rows[1], rows[4], rows[5], rows[6]]
    )
