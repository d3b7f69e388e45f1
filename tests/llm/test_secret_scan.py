"""Tests for secret scanning using reference regexes and generated keys. All credentials are fake."""

import random
import re
from collections import Counter

from pyspark.sql.functions import array, array_contains, col, lit, size

from playmart.llm import queries, randomness
from playmart.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, edge_case_rows, sha256, stored, write_corpus
from tests.support import evaluate_expression, get_executed_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def expected_row(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
    )
    return (
        doc_id,
        *[sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS],
        sha256(serialized),
    )


def test_report_matches_reference_patterns_without_udfs_or_shuffles(
    spark, small_dir, tmp_path
):
    fragments = [*" =:'\"😀\n", "Token", "API_KEY", "paſſwd", "AKIA", "ABCD0123"]
    fragments += ["0123456789abcdef"]
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(fragments, k=120))) for i in range(400)]
    rows += stored(small_dir, "documents", "doc_id", "text") + edge_case_rows()
    rows += [(1, "token=" + "a" * 32), (2, "é token=abcdefgh " * 20_000)]
    rows += [(3, "token=token =12345678")]
    report = queries.secret_report(spark, write_corpus(tmp_path, rows))
    assert Counter(collect_sorted_rows(report.drop("spans"))) == Counter(
        expected_row(*row) for row in rows
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(report))


def _count_flagged_as_random(spark, texts):
    scanned_df = find_secrets(documents(spark, enumerate(texts)))
    return scanned_df.where(array_contains("secret_spans.kind", "random")).count()


def test_detects_generated_keys_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in randomness.ALPHABETS
        for length in [24, 40, 200] * 25
    ]
    assert _count_flagged_as_random(
        spark, [f"use {key} here" for key in keys]
    ) >= 0.96 * len(keys)


def test_fully_redacts_keys_embedded_in_paths_and_names(spark):
    # These keys are fake. Short adjacent segments that could be part of a key are also redacted.
    key = "q7ZkT2mXv9LbR4wNc8HdY3pFs6JgA1eU"
    url_safe, base64 = (
        f"{key[:12]}{a}{key[12:22]}{b}{key[22:]}" for a, b in ("-_", "/+")
    )
    cases = {
        f"😀 example.com/api-v1/{key} ok": "😀 example.com/api-[SECRET] ok",
        f"example.com/hooks/{url_safe}/send": "example.[SECRET]/send",
        f"my_key-{base64}_old": "my_key-[SECRET]_old",
        f"{'docs/' * 12}{key}": f"{'docs/' * 12}[SECRET]",
        f"a/b_{key}_c/d_{key}": "a/[SECRET]/[SECRET]",
        "example.com/how-to/bake_bread/in-2024": "example.com/how-to/bake_bread/in-2024",
    }
    scanned_df = find_secrets(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(
        scanned_df.select("doc_id", "redacted_text", size("secret_spans"))
    ) == [(i, text, text.count("[SECRET]")) for i, text in enumerate(cases.values())]


def test_words_identifiers_and_sequences_are_not_flagged_as_random(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "getUserAccountBalanceForCurrentMonth",
        "AbstractSingletonProxyFactoryBean2",
        "how-to-bake-bread-in-2024-at-home",
        "src/main/java/org/example/Widget1",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "a1a1a1a1a1a1a1a1a1a1a1a1",
        "31415926535897932384626433",
        "Ab1" * 100_000,
    ]
    assert _count_flagged_as_random(spark, texts) == 0


def test_p_values_are_calibrated_on_random_strings(spark):
    rng = random.Random(3)
    alphabet = randomness.ALPHABETS[5]
    keys = ["".join(rng.choices(alphabet, k=150)) for _ in range(600)]
    tests = (
        randomness.symbol_uniformity,
        randomness.class_uniformity,
        randomness.runs,
        randomness.serial_correlation,
        randomness.battery,
    )
    results = evaluate_expression(
        spark, lambda v: array(*[t(col(v), lit(alphabet)) for t in tests]), keys
    )
    for p_values in zip(*results, strict=True):
        assert 0.05 < sum(p < 0.1 for p in p_values) / len(keys) < 0.15


def test_fdr_control_uses_length_weighted_step_up_procedure(spark):
    cases = [
        [(0.02, 20), (0.03, 20), (0.9, 20)],
        [(0.02, 20), (0.5, 20), (0.9, 20)],
        [(0.04, 20), (0.04, 180)],
        [],
    ]
    data_type = "array<struct<p_value: double, length: int>>"
    actual = evaluate_expression(
        spark,
        lambda v: randomness.filter_plausibly_random(col(v), 0.05),
        cases,
        data_type,
    )
    assert [[tuple(entry.values()) for entry in row] for row in actual] == [
        [(0.9, 20)],
        cases[1],
        [(0.04, 180)],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    digest = "c0ffee" * 6
    texts = [
        f'😀 token = "{digest}" and AKIAAAAABBBBCCCC',
        "secret=12345678",
        "plain",
        "",
        None,
    ]
    scanned_df = find_secrets(documents(spark, enumerate(texts)))
    assert [
        row[1] for row in collect_sorted_rows(scanned_df, "doc_id", "redacted_text")
    ] == [
        '😀 [SECRET]" and [SECRET]',
        "[SECRET]",
        *texts[2:],
    ]
