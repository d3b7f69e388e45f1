"""Tests for column functions, using Python's string, JSON and CSV handling as the reference."""

import csv
import io
import json
import re
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, timestamp_seconds, transform

from playmart.functions import json_values, parsing
from playmart.functions.csv_text import csv_fields, split_csv_records
from playmart.functions.json_values import parse_json
from playmart.functions.numbers import has_direction
from playmart.functions.text import name_key, name_keys, term_counts
from playmart.functions.times import to_epoch_seconds, to_utc_ntz, unix_seconds, week_of
from tests.support import evaluate_expression

# Each example is a whole column of values, because every evaluation is a Spark job.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def text_strategy(fragments: list[str]) -> st.SearchStrategy:
    def generate_texts(rng) -> list[str]:
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(400)
        ]

    return st.randoms(use_true_random=True).map(generate_texts)


@few_examples
@given(text_strategy([*"aBÉß \t\n\x0b\f\r\x01\x1c\x85\xa0", "🎶", "́"]))
def test_name_key_normalizes_only_case_and_ascii_whitespace(spark, names):
    expected = [
        re.sub(r"\s+", " ", name, flags=re.ASCII).strip(" ").lower() for name in names
    ]
    assert evaluate_expression(spark, name_key, names) == [
        key or None for key in expected
    ]


def test_name_keys_deduplicates_preserving_order(spark):
    name_lists = [["B", None, " a", "b ", ""], [], None]
    assert evaluate_expression(spark, name_keys, name_lists, "array<string>") == [
        ["b", "a"],
        [],
        [],
    ]


@few_examples
@given(text_strategy(["the", "The", "é", "7", " ", ", ", "-"]))
def test_term_counts_match_python_counter(spark, texts):
    expected = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    assert [
        dict(counts or []) for counts in evaluate_expression(spark, term_counts, texts)
    ] == expected


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.parse_count,
            {"007": 7},
            ["", "-1", "1,000", " 1", "1\n", "9" * 19, "٣"],
        ),
        (parsing.parse_int, {"-12": -12}, ["1.0", "2147483648", "1 "]),
        (
            parsing.parse_double,
            {"-.5": -0.5, "1e-3": 0.001},
            ["NaN", "1d", "120 bpm", "0x1p3"],
        ),
        (
            parsing.parse_amount,
            {"1.005": Decimal("1.01")},
            ["999.995", "1,5", "1e2", "n/a"],
        ),
        (parsing.parse_boolean, {"True": True, "False": False}, ["true", "1", "yes"]),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-2-9"],
        ),
        (
            parsing.parse_release_date,
            {"2002": date(2002, 1, 1), "2002-07": date(2002, 7, 1)},
            ["0000", "0999", "2002-13", "2002-07-01T00", " 2002"],
        ),
        (
            parsing.parse_timestamp,
            {"2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00Z",
                "2024-03-10T25:00:00",
                "yesterday",
                "now",
            ],
        ),
        (
            parsing.parse_name_list,
            {
                "[]": [],
                "['A', \"B's C\"]": ["A", "B's C"],
                r"""['a\'"', 'b, c']""": ["a'\"", "b, c"],
            },
            ["['A", "A", "['A' 'B']", "[1]", "['A'] "],
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parse, good, bad):
    assert evaluate_expression(spark, parse, [*good, *bad, None]) == [
        *good.values(),
        *[None] * (len(bad) + 1),
    ]


def _is_json(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


@few_examples
@given(
    text_strategy(
        ["[", "]", "[]", "{}", '{"a":', "}", ",", "1", "0", '"a"', "null", " ", "\f"]
    )
)
def test_parse_json_accepts_same_inputs_as_strict_parser(spark, texts):
    # Synthetic edge cases that lenient parsers accept.
    texts += [
        '{"a":1} x',
        "[1]]",
        "1,2",
        "[1,]",
        "{'a':1}",
        "NaN",
        '"a\tb"',
        '{"a":1,"a":2}',
    ]
    accepted = evaluate_expression(
        spark, lambda text: parse_json(text).isNotNull(), texts
    )
    assert accepted == [_is_json(text) for text in texts]


def test_json_values_are_not_coerced(spark):
    values = [
        '"12"',
        "12",
        "12.0",
        "true",
        "null",
        '["12"]',
        "9223372036854775808",
        '"\\u00e9"',
    ]

    def extract_typed_values(text: str):
        value = parse_json(text)
        extractors = (
            json_values.string_at,
            json_values.integer_at,
            json_values.count_at,
        )
        return array(*[extract(value, "$").cast("string") for extract in extractors])

    assert evaluate_expression(spark, extract_typed_values, values) == [
        ["12", None, "12"],
        [None, "12", "12"],
        *[[None] * 3] * 5,
        ["é", None, None],
    ]


def _split_csv(text: str):
    return transform(split_csv_records(text), csv_fields)


@few_examples
@given(text_strategy(["a", " ", ",", '"', '""', "\n", "\r\n", "é"]))
def test_csv_splitting_matches_standard_library(spark, texts):
    parsed_files = [
        filter(None, csv.reader(io.StringIO(text, newline=""))) for text in texts
    ]
    expected = [
        [[field or None for field in record] for record in records]
        for records in parsed_files
    ]
    assert evaluate_expression(spark, _split_csv, texts) == expected


def test_csv_patterns_handle_very_long_fields_and_records(spark):
    text = '"' + 'a""\n' * 100_000 + '"' + ",b" * 100_000
    [[record]] = evaluate_expression(spark, _split_csv, [text])
    assert record == ['a"\n' * 100_000] + ["b"] * 100_000


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert evaluate_expression(spark, unix_seconds, timestamps, "timestamp_ntz") == [
        Decimal("-0.5"),
        1710037800,
    ]
    assert evaluate_expression(spark, week_of, timestamps, "timestamp_ntz") == [
        date(1969, 12, 29),
        date(2024, 3, 4),
    ]

    def round_trip_via_epoch(column: str):
        return to_utc_ntz(timestamp_seconds(unix_seconds(column)))

    assert (
        evaluate_expression(spark, round_trip_via_epoch, timestamps, "timestamp_ntz")
        == timestamps
    )
    assert (
        to_epoch_seconds(datetime(1970, 1, 1, 7, tzinfo=timezone(timedelta(hours=7))))
        == 0
    )


def test_has_direction_requires_finite_nonzero_vector(spark):
    invalid_vectors = [
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [],
        None,
    ]
    actual = evaluate_expression(
        spark, has_direction, [[0.0, -1.0], *invalid_vectors], "array<double>"
    )
    assert [bool(result) for result in actual] == [True] + [False] * len(
        invalid_vectors
    )
