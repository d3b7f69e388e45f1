"""Detect and redact secrets: known patterns, and any other token that looks randomly generated.

The scan is a single projection of built-in functions, with no shuffle and no Python on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    zip_with,
)

from playmart.functions.columns import evaluate_once
from playmart.llm import randomness, spans

REDACTION_MARKER = "[SECRET]"
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_DIGEST_PATTERN = "[0-9a-f]{32,}"

_TOKEN_CHAR_CLASS = r"[\w+/-]"
# A key embedded in a path or name is only a segment of a token: base64, URL-safe base64 or base62.
_SEGMENT_CHAR_CLASSES = ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]", "[A-Za-z0-9]")
# Matches numbers and single-case words, which are not treated as encoded tokens.
_PLAIN_TEXT_PATTERN = "^([^A-Za-z]+|[A-Z]?[^A-Z0-9]+|[^a-z0-9]+)$"


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add ``secret_spans`` (``kind``, ``start``, ``end``) and ``redacted_text`` to ``docs``.

    The kinds are ``assign`` (a value assigned to a name such as "password"), ``access`` (a cloud
    access key), ``hex`` (a long digest) and ``random``. For ``random``, every token of at least
    ``min_token_length`` characters goes through the randomness battery in its inferred encoding,
    and counts as a secret unless the tests show it to be structured. ``false_discovery_rate``
    bounds the share of real keys among a document's tokens that are classified as structured.
    Segments between a token's separators are also tested if they meet the minimum length, and
    overlapping segments that look random are merged into one span.

    Spans are sorted by start and then in ``SECRET_KINDS`` order; spans of different kinds may
    overlap. A null or empty text has no spans and is left unchanged.

    Duplicate rows are preserved, as are other columns unless they share a name with an output
    column. Empty input returns no rows.
    """
    if min_token_length < 2:
        raise ValueError("the randomness tests need tokens of at least two symbols")
    text = col("text")
    assignments = F.filter(
        spans.matches(text, _ASSIGNMENT_PATTERN),
        lambda m: length(regexp_extract(m["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    secret_spans = _combine_span_kinds(
        assignments,
        spans.matches(text, _ACCESS_KEY_PATTERN),
        spans.matches(text, _HEX_DIGEST_PATTERN),
        _find_random_tokens(text, min_token_length, false_discovery_rate),
    )
    redacted = spans.replace_spans(text, col("secret_spans"), REDACTION_MARKER)
    return docs.withColumn("secret_spans", secret_spans).withColumn(
        "redacted_text", redacted
    )


def _find_random_tokens(
    text: Column, min_length: int, false_discovery_rate: float
) -> Column:
    def is_encoded(token: Column) -> Column:
        value = token["value"]
        return (
            ~value.rlike(_PLAIN_TEXT_PATTERN)
            & randomness.infer_alphabet(value).isNotNull()
        )

    def score_token(token: Column) -> Column:
        value = token["value"]
        alphabet = randomness.infer_alphabet(value)
        p_value = evaluate_once(
            alphabet, lambda alphabet: randomness.battery(value, alphabet)
        )
        bounds = token["start"].alias("start"), token["end"].alias("end")
        return struct(*bounds, length(value).alias("length"), p_value.alias("p_value"))

    tokens = spans.matches(text, f"{_TOKEN_CHAR_CLASS}{{{min_length},}}")
    segments = flatten(transform(tokens, lambda token: _pieces(token, min_length)))
    return _merge_overlapping_spans(
        randomness.filter_plausibly_random(
            transform(F.filter(segments, is_encoded), score_token), false_discovery_rate
        )
    )


def _pieces(token: Column, min_length: int) -> Column:
    """Return the distinct maximal runs of each of ``_SEGMENT_CHAR_CLASSES`` in ``token``.

    The whole token is included if it is such a run.
    """

    def to_absolute_span(segment: Column) -> Column:
        bounds = [
            (token["start"] + segment[field]).alias(field) for field in ("start", "end")
        ]
        return struct(*bounds, segment["value"].alias("value"))

    matches_by_class = [
        spans.matches(token["value"], f"{char_class}{{{min_length},}}")
        for char_class in _SEGMENT_CHAR_CLASSES
    ]
    segments = transform(sort_array(concat(*matches_by_class)), to_absolute_span)
    return evaluate_once(
        segments,
        lambda array: F.filter(
            array, lambda segment, i: ~segment.eqNullSafe(get(array, i - 1))
        ),
    )


def _merge_overlapping_spans(sorted_spans: Column) -> Column:
    """Merge overlapping spans into (``start``, ``end``) structs. Input must be sorted by start."""

    def merge(starts: Column, max_ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return coalesce(get(starts, i) >= get(max_ends, i - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: is_boundary(i)),
            F.filter(max_ends, lambda _, i: is_boundary(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def compute_bounds(sorted_spans: Column) -> Column:
        max_ends = spans.prefix_scan(sorted_spans["end"], greatest)
        return struct(sorted_spans["start"].alias("starts"), max_ends.alias("reached"))

    return evaluate_once(
        evaluate_once(sorted_spans, compute_bounds),
        lambda bounds: merge(bounds["starts"], bounds["reached"]),
    )


def _combine_span_kinds(*spans_by_kind: Column) -> Column:
    """Combine span arrays, given in ``SECRET_KINDS`` order, into one sorted, labelled array."""

    def add_kind_index(kind_spans: Column, kind_index: int) -> Column:
        kind = lit(kind_index).alias("number")
        return transform(
            kind_spans,
            lambda m: struct(m["start"].alias("start"), kind, m["end"].alias("end")),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["number"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    all_spans = concat(
        *[
            add_kind_index(kind_spans, kind_index)
            for kind_index, kind_spans in enumerate(spans_by_kind)
        ]
    )
    return transform(sort_array(all_spans), resolve_kind_name)
