"""Column expressions for text spans. Positions are zero-based code points; ends are exclusive.

Each expression runs in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playmart.functions.columns import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum, maximum or similar, doubling the stride on each pass."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, apply_step)

    return evaluate_once(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping regex match."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        end_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        match_spans = zip_with(
            values,
            prefix_scan(end_deltas, lambda a, b: a + b),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, match_spans).otherwise(F.array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span of ``text`` with ``marker``. Overlapping spans share one marker."""

    def rebuild_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        sorted_spans = inputs["ordered"]

        def render_segment(span: Column, prev_end: Column) -> Column:
            start = coalesce(span["start"], size(characters))
            gap_text = array_join(
                F.slice(characters, prev_end + 1, start - prev_end), ""
            )
            return when(
                start >= prev_end,
                concat_ws("", gap_text, when(span.isNotNull(), marker)),
            )

        prev_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        return array_join(zip_with(sorted_spans, prev_ends, render_segment), "")

    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    inputs = struct(
        split(text, "").alias("characters"), sort_array(bounds).alias("ordered")
    )
    return when(size(spans) > 0, evaluate_once(inputs, rebuild_text)).otherwise(text)
