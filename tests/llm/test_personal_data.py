"""Tests for anchor-based PII detection, checked against reference regexes. All PII is synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.personal_data import (
    find_personal_data,
    personal_spans,
    redaction_edits,
)
from tests.llm.corpus import documents, sha256, stored
from tests.support import get_executed_plan, collect_sorted_rows


def _digits(value):
    return [int(c) for c in value if c.isdigit()]


def _passes_luhn_check(value):
    digits = _digits(value)[::-1]
    checksum = sum(
        d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _passes_luhn_check),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def find_spans_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@.+- (1)0é\n",
    "b.c",
    "255",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 0100 22",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span for span in personal_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "ask ann [at] example [dot] org now",
            "spelled_email",
            "ann [at] example [dot] org",
        ),
        ("mailto:ann%40example.org", "spelled_email", "ann%40example.org"),
        ("<a href=tel:555-010-0199>", "local_phone", "555-010-0199"),
        ("host 2001:db8::17 is up", "ipv6", "2001:db8::17"),
        ("ftp://ann:pw!@localhost/x", "login", "ann:pw!"),
        (
            "pay GB82 WEST 1234 5698 7654 32 today",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("BE68 5390 0754 7034 BIC X", "iban", "BE68 5390 0754 7034"),
        ("Account no. 0012-345678.", "account", "0012-345678"),
        ("SSN: 123-45-6789", "ssn", "123-45-6789"),
        ("at 12b Old Mill Road, Elsewhere", "street", "12b Old Mill Road"),
    ],
)
def test_detects_additional_pii_types_from_uri_schemes_and_context(text, kind, value):
    assert [(s.kind, text[s.start : s.end]) for s in personal_spans(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45 see std::vector, add::face and https://example.org/a",
        "GB83 WEST 1234 5698 7654 32, SSN 000-45-6789, hotel 5550100199, account 12",
        "version 1.2.3, 300.1.1.1, 4111111111111112, +1 2, @home, the Road",
        "1" * 200_000 + ".1.1.1",
        "@" * 100_000 + ":" * 100_000 + "+1" * 50_000,
    ],
    ids=range(5),
)
def test_no_false_positives_on_pii_like_text(text):
    assert personal_spans(text) == []


def test_overlapping_spans_are_redacted_once(spark):
    text = "😀 to 1.2.3.4@example.org or +1 (555) 010-0199"
    result_df = find_personal_data(documents(spark, [(1, text), (2, None), (3, "")]))
    assert collect_sorted_rows(result_df, "doc_id", "redacted_text") == [
        (1, "😀 to [PERSONAL] or [PERSONAL]"),
        (2, None),
        (3, ""),
    ]
    assert redaction_edits(text) == [(5, 24, "[PERSONAL]"), (28, 45, "[PERSONAL]")]


def test_report_matches_reference_regexes_without_shuffle(spark, mixed_dir):
    def build_expected_row(doc_id, text):
        spans = find_spans_by_regex(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return doc_id, *counts, sha256(serialized_spans), serialized_spans

    report_df = queries.personal_data_report(spark, mixed_dir)
    rows = stored(mixed_dir, "documents", "doc_id", "text")
    assert Counter(collect_sorted_rows(report_df)) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert "Exchange" not in get_executed_plan(report_df)


def test_repeated_url_encoded_at_signs_do_not_cause_quadratic_scan():
    # The email address is synthetic.
    noise = "a%40" * 250_000 + " "
    spans = personal_spans(noise + "ann%40example.org")
    assert spans == [("spelled_email", len(noise), len(noise) + 17)]
