"""Helpers for UTC days, months and load timestamps, all independent of the session time zone.

A load includes every row ingested before its timestamp. The load timestamp for a calendar month is the start of
the next month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    struct,
    to_csv,
    trunc,
    unix_seconds,
    when,
)

from gridledger.runtime.session import cached_expression

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@cached_expression
def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected because they would be interpreted as local time."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp)


def timestamp_array(timestamps: Sequence[datetime]) -> Column:
    return array(*map(timestamp_literal, timestamps)).cast("array<timestamp>")


def is_between(time: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``time`` is in the interval ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    meets_lower_bound = time >= timestamp_literal(start) if start else lit(True)
    return (
        meets_lower_bound & (time < timestamp_literal(end))
        if end
        else meets_lower_bound
    )


def month_start(time: Column) -> Column:
    """Truncate ``time`` to the first day of its UTC month, as a date."""
    return trunc(
        date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int")),
        "month",
    )


def next_load_timestamp(time: Column, load_timestamps: Sequence[datetime]) -> Column:
    """Return the earliest load timestamp after ``time``; null if there is none."""
    candidates = (
        when(time < load_ts, load_ts)
        for load_ts in map(timestamp_literal, sorted(load_timestamps))
    )
    return coalesce(*candidates, lit(None).cast("timestamp"))


def next_load_index(time: Column, load_timestamps: Sequence[datetime]) -> Column:
    """Return the zero-based index, in time order, of the earliest load after ``time``; null if there is none."""
    candidates = (
        when(time < timestamp_literal(load_ts), i)
        for i, load_ts in enumerate(sorted(load_timestamps))
    )
    return coalesce(*candidates, lit(None).cast("int"))


def days_between(start: Column, end: Column) -> Column:
    return (unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_DAY


def batch_label(time: Column) -> Column:
    """Format ``time`` as ``yyyyMMddHHmmss`` in UTC. Unlike ``date_format``, ``to_csv`` accepts a time zone."""
    return to_csv(
        struct(time), {"timestampFormat": "yyyyMMddHHmmss", "timeZone": "UTC"}
    )


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def start_of_next_month(day: date) -> datetime:
    """Return the start of the next month, which is the load timestamp for the month of ``day``.

    Given a monthly load timestamp, this returns the following one.
    """
    return datetime(day.year + day.month // 12, day.month % 12 + 1, 1, tzinfo=UTC)


def start_of_load_month(load_ts: datetime) -> datetime:
    """Return the start of the month a load covers, which is the month of the last instant before ``load_ts``."""
    last_included_ts = load_ts.astimezone(UTC) - timedelta(microseconds=1)
    return datetime(last_included_ts.year, last_included_ts.month, 1, tzinfo=UTC)


def split_last_load(
    load_timestamps: Sequence[datetime],
) -> tuple[Sequence[datetime], datetime]:
    """Return the earlier load timestamps and the last one, which defaults to the epoch (a load with no rows)."""
    return load_timestamps[:-1], load_timestamps[-1] if load_timestamps else EPOCH
