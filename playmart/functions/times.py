"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

import itertools
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval, trunc, unix_date, unix_micros

from playmart.functions.columns import ColumnOrName, as_column

_UNIX_EPOCH = datetime(1970, 1, 1)


def _to_naive_utc(value: date) -> datetime:
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal. Dates map to midnight; timezone-aware datetimes to UTC."""
    return lit(_to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(value: date) -> int:
    """Convert a Python date or datetime to Unix epoch seconds."""
    return int((_to_naive_utc(value) - _UNIX_EPOCH).total_seconds())


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def unix_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp column to Unix epoch seconds, as an exact decimal."""
    return seconds_between(timestamp_ntz_literal(_UNIX_EPOCH), time)


def spans(time: ColumnOrName, boundaries: Iterable[date]) -> list[Column]:
    """Build one predicate per half-open range of ``time`` before, between and after ``boundaries``.

    The predicates are simple comparisons, so they can be pushed down to skip files.
    """
    time, unbounded = as_column(time), lit(True)
    return [
        (time >= timestamp_ntz_literal(start) if start else unbounded)
        & (time < timestamp_ntz_literal(end) if end else unbounded)
        for start, end in itertools.pairwise([None, *sorted(boundaries), None])
    ]


def epoch_hour(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return unix_date(to_calendar_date(time)).cast("long") * 24 + F.hour(time)


def dates_to_epoch_hours(dates: Iterable[str]) -> list[int]:
    """Return the ``epoch_hour`` of every hour in the given yyyy-MM-dd dates."""
    start_hours = [to_epoch_seconds(date.fromisoformat(day)) // 3600 for day in dates]
    return [start_hour + hour for start_hour in start_hours for hour in range(24)]


def build_hour_range_filter(
    time: ColumnOrName, hours: Iterable[int], max_ranges: int = 32
) -> Column:
    """Build a predicate that covers every timestamp whose ``epoch_hour`` is in ``hours``.

    It uses at most ``max_ranges`` simple ranges, excluding the longest gaps between the hours,
    so it can be pushed down to skip files and row groups.
    """
    hours, time, condition = sorted(hours), as_column(time), lit(False)
    gaps = [
        (prev + 1, curr) for prev, curr in itertools.pairwise(hours) if curr > prev + 1
    ]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [hours[0], hours[-1] + 1, *itertools.chain(*longest_gaps)] if hours else []
    )
    timestamps = [
        timestamp_ntz_literal(_UNIX_EPOCH) + timedelta(hours=bound) for bound in bounds
    ]
    for start, end in zip(timestamps[::2], timestamps[1::2], strict=True):
        condition |= (time >= start) & (time < end)
    return condition


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000
    return timestamp_ntz_literal(_UNIX_EPOCH) + make_dt_interval(secs=seconds)


def to_calendar_date(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the start date (Monday) of a timestamp's week."""
    return trunc(to_calendar_date(time), "week")
