"""Report windows: Python dates and Column expressions agree, and the
calendar edges behave as documented."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from partnerlens.functions import calendar as cal
from partnerlens.functions.calendar import Span
from partnerlens.operators.windows import report_windows
from tests.builders import frame


@pytest.mark.parametrize(
    "as_of, weeks",
    [
        (date(2001, 6, 10), (date(2001, 5, 7), date(2001, 6, 3))),   # Sunday
        (date(2001, 6, 11), (date(2001, 5, 14), date(2001, 6, 10))),  # Monday
        (date(2001, 1, 1), (date(2000, 12, 4), date(2000, 12, 31))),  # new year
        (date(2026, 2, 11), (date(2026, 1, 12), date(2026, 2, 8))),
        (date(2026, 2, 8), (date(2026, 1, 5), date(2026, 2, 1))),
    ],
)
def test_four_complete_weeks(as_of, weeks):
    assert cal.span_bounds(Span.WEEKS, date(2000, 1, 1), as_of) == weeks
    assert weeks[0].weekday() == 0 and weeks[1].weekday() == 6


def test_month_edges():
    assert cal.data_end(date(2000, 3, 1)) == date(2000, 2, 29)
    assert cal.data_end(date(2001, 1, 1)) == date(2000, 12, 31)
    assert cal.span_bounds(Span.PREVIOUS_MONTH, date(2000, 1, 1), date(2026, 2, 11)) == (
        date(2026, 1, 1), date(2026, 1, 31))
    assert cal.first_monday_on_or_after(date(2025, 9, 1)) == date(2025, 9, 1)
    assert cal.first_monday_on_or_after(date(2025, 9, 2)) == date(2025, 9, 8)
    assert cal.first_monday_on_or_after(date(2025, 9, 7)) == date(2025, 9, 8)


def test_column_windows_equal_python_windows(spark):
    days = [date(1999, 12, 20) + timedelta(days=i) for i in range(0, 800, 3)]
    starts = [date(1999, 12, 20) + timedelta(days=i) for i in range(0, 800, 7)]
    pairs = [(s, a) for s, a in zip(starts * 4, days)]
    df = spark.createDataFrame(pairs, "data_start date, as_of date")
    spans = list(Span)
    cols = []
    for span in spans:
        lo, hi = cal.span_bound_cols(span, F.col("data_start"), F.col("as_of"))
        cols += [lo.alias(f"{span.value}_lo"), hi.alias(f"{span.value}_hi")]
    for row in df.select("data_start", "as_of", *cols).collect():
        for span in spans:
            expected = cal.span_bounds(span, row["data_start"], row["as_of"])
            assert (row[f"{span.value}_lo"], row[f"{span.value}_hi"]) == expected, (span, row)


def test_report_windows_keep_rows_and_nulls(spark):
    rows = [
        dict(request_id=1, as_of=date(2026, 2, 8), data_start=date(2025, 9, 1)),
        dict(request_id=1, as_of=date(2026, 2, 8), data_start=date(2025, 9, 1)),
        dict(request_id=2, as_of=date(2026, 2, 9), data_start=date(2026, 3, 1)),
        dict(request_id=3, as_of=date(2026, 1, 1), data_start=date(2025, 9, 1)),
        dict(request_id=4, as_of=None, data_start=date(2025, 9, 1)),
    ]
    out = report_windows(frame(spark, "report_requests", rows)).orderBy("request_id").collect()
    assert len(out) == 5
    assert (out[0].weekly_start, out[0].weekly_end) == (date(2026, 1, 5), date(2026, 2, 1))
    assert (out[2].weekly_start, out[2].weekly_end) == (date(2026, 1, 12), date(2026, 2, 8))
    assert out[2].data_start == date(2026, 3, 1)  # passes through even after data_end
    assert (out[3].data_end, out[3].weekly_start, out[3].weekly_end) == (
        date(2025, 12, 31), date(2025, 12, 1), date(2025, 12, 28))
    assert (out[4].data_end, out[4].weekly_start, out[4].weekly_end) == (None, None, None)
