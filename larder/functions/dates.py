"""Calendar rules shared by the weekly jobs.

A reporting week ends on a Sunday.  For a run date, the week's end is the
latest Sunday on or before that date and its start is six days earlier;
orders count from the start's midnight up to, but not including, the end's
midnight, so Sunday orders fall outside every week unless the caller asks
for the end day to be included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def week_end(run_date: dt.date | str) -> dt.date:
    """Latest Sunday on or before ``run_date`` (the date itself when a Sunday)."""
    d = as_date(run_date)
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


def first_sunday_on_or_after(day: dt.date | str) -> dt.date:
    d = as_date(day)
    return d + dt.timedelta(days=(6 - d.weekday()) % 7)


def reporting_week(run_date: dt.date | str, include_end: bool = False):
    """Return ``(start, end, upper)``: the week's dates and the exclusive time bound.

    ``upper`` is the end's midnight, or the midnight after it with
    ``include_end``; rows are kept when ``start <= ts < upper``.
    """
    end = week_end(run_date)
    start = end - dt.timedelta(days=6)
    upper = end + dt.timedelta(days=1) if include_end else end
    return start, end, upper


def timestamp_literal(value: dt.datetime | dt.date | str, ntz: bool = True) -> Column:
    """A timestamp literal built from its text, so no machine or session time zone shifts it.

    ``ntz`` gives a wall-clock ``timestamp_ntz`` (as the raw tables store
    times); otherwise a ``timestamp`` read in the session time zone.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz" if ntz else "timestamp")


def midnight(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal at the day's midnight, comparable to raw order times."""
    return timestamp_literal(dt.datetime(day.year, day.month, day.day))


def in_reporting_week(ts: Column, run_date: dt.date | str, include_end: bool = False) -> Column:
    """Range predicate on a bare timestamp column, so it reaches the Parquet scan."""
    start, _, upper = reporting_week(run_date, include_end)
    return (ts >= midnight(start)) & (ts < midnight(upper))


def sunday_week_end(ts: Column) -> Column:
    """The Sunday that closes the reporting week holding ``ts``.

    Monday to Saturday map to the following Sunday; a Sunday maps to
    itself, though no week keeps it (it lies at the week's open end).
    """
    d = F.to_date(ts)
    return F.date_add(d, (F.lit(8) - F.dayofweek(d)) % 7)


def is_sunday(ts: Column) -> Column:
    return F.dayofweek(F.to_date(ts)) == 1
