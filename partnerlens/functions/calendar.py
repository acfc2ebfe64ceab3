"""Reporting calendar: windows derived from a run date, and period keys.

A report run has a run date ``as_of`` and a first month ``data_start``. From
them come the spans a section reads:

* ``MONTHS``: ``data_start`` to the last day of the month before ``as_of``.
* ``WEEKS``: the four complete Monday-Sunday weeks ending on the last Sunday
  strictly before ``as_of`` (on a Sunday that day's week is still open).
* ``WEEK_HISTORY``: every complete week from the first Monday on or after
  ``data_start`` to that same last Sunday.
* ``PREVIOUS_MONTH``: the calendar month before the month of ``as_of``.
* ``TRAILING_WEEK``: ``as_of`` minus seven days up to ``as_of``.

Each span is available twice: as Python dates, so a single run filters with
literals that reach the Parquet scan, and as Column expressions, so a table
of report requests gets per-row windows in one plan. Tests check that the
two agree.

Periods are kept as dates while grouping (a month or week start, or the
calendar day) and formatted as text only in the output.
"""

from __future__ import annotations

from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Grain(str, Enum):
    MONTH = "month"
    WEEK = "week"
    DAY = "day"


class Span(str, Enum):
    MONTHS = "months"
    WEEKS = "weeks"
    WEEK_HISTORY = "week_history"
    PREVIOUS_MONTH = "previous_month"
    TRAILING_WEEK = "trailing_week"


# Period label formats: months as 'yyyy-MM', weeks and days as 'yyyy-MM-dd'.
PERIOD_FORMAT = {Grain.MONTH: "yyyy-MM", Grain.WEEK: "yyyy-MM-dd", Grain.DAY: "yyyy-MM-dd"}

# The span each grain reads when none is given.
DEFAULT_SPAN = {Grain.MONTH: Span.MONTHS, Grain.WEEK: Span.WEEKS, Grain.DAY: Span.WEEKS}


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


# --- Python dates -----------------------------------------------------------


def data_end(as_of: date) -> date:
    """Last day of the month before ``as_of``."""
    return as_of.replace(day=1) - timedelta(days=1)


def weekly_end(as_of: date) -> date:
    """The last Sunday strictly before ``as_of``."""
    return as_of - timedelta(days=as_of.isoweekday())


def weekly_start(as_of: date) -> date:
    """Monday that opens the four complete weeks ending at ``weekly_end``."""
    return weekly_end(as_of) - timedelta(days=27)


def first_monday_on_or_after(day: date) -> date:
    return day + timedelta(days=(7 - day.weekday()) % 7)


def span_bounds(span: Span, data_start: date, as_of: date) -> tuple[date, date]:
    """Inclusive first and last day of ``span`` for one run."""
    if span is Span.MONTHS:
        return data_start, data_end(as_of)
    if span is Span.WEEKS:
        return weekly_start(as_of), weekly_end(as_of)
    if span is Span.WEEK_HISTORY:
        return first_monday_on_or_after(data_start), weekly_end(as_of)
    if span is Span.PREVIOUS_MONTH:
        last = data_end(as_of)
        return last.replace(day=1), last
    if span is Span.TRAILING_WEEK:
        return as_of - timedelta(days=7), as_of
    raise ValueError(span)


# --- Column expressions -----------------------------------------------------


def data_end_col(as_of: Column) -> Column:
    return F.date_sub(F.trunc(as_of, "month"), 1)


def weekly_end_col(as_of: Column) -> Column:
    # trunc(d, 'week') is the Monday of d's week; the day before is the last
    # Sunday strictly before d.
    return F.date_sub(F.trunc(as_of, "week"), 1)


def weekly_start_col(as_of: Column) -> Column:
    return F.date_sub(weekly_end_col(as_of), 27)


def first_monday_on_or_after_col(day: Column) -> Column:
    return F.date_add(F.trunc(F.date_sub(day, 1), "week"), 7)


def span_bound_cols(span: Span, data_start: Column, as_of: Column) -> tuple[Column, Column]:
    """Inclusive first and last day of ``span`` as expressions over columns."""
    if span is Span.MONTHS:
        return data_start, data_end_col(as_of)
    if span is Span.WEEKS:
        return weekly_start_col(as_of), weekly_end_col(as_of)
    if span is Span.WEEK_HISTORY:
        return first_monday_on_or_after_col(data_start), weekly_end_col(as_of)
    if span is Span.PREVIOUS_MONTH:
        return F.add_months(F.trunc(as_of, "month"), -1), data_end_col(as_of)
    if span is Span.TRAILING_WEEK:
        return F.date_sub(as_of, 7), as_of
    raise ValueError(span)


# --- Filters and period keys ------------------------------------------------


class TimeBound(str, Enum):
    """How a timestamp column is held to a span of days.

    ``STAMP`` compares with midnight of both bounds, so on the last day only a
    00:00 stamp counts: the rule for weekly metric stamps. ``DAY`` keeps the
    whole last day.
    """

    STAMP = "stamp"
    DAY = "day"


def in_span(
    value: Column, start: Column, end: Column, *, timestamp: bool = False,
    bound: TimeBound = TimeBound.STAMP,
) -> Column:
    """``value`` lies in the inclusive day span [start, end]."""
    if not timestamp:
        return (value >= start) & (value <= end)
    lo = start.cast("timestamp_ntz")
    if bound is TimeBound.STAMP:
        return (value >= lo) & (value <= end.cast("timestamp_ntz"))
    return (value >= lo) & (value < F.date_add(end, 1).cast("timestamp_ntz"))


def period_start(value: Column, grain: Grain, *, timestamp: bool = False) -> Column:
    """Date key of the period holding ``value``."""
    day = F.to_date(value) if timestamp else value
    if grain is Grain.MONTH:
        return F.trunc(day, "month")
    if grain is Grain.WEEK:
        return F.trunc(day, "week")
    return day


def period_label(period: Column, grain: Grain) -> Column:
    return F.date_format(period, PERIOD_FORMAT[grain])
