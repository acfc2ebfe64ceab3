"""Report windows of requested runs, as columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions import calendar as cal


def report_windows(requests: DataFrame, as_of: str = "as_of") -> DataFrame:
    """Add ``data_end``, ``weekly_start`` and ``weekly_end`` to each row.

    ``data_end`` is the last day of the month before ``as_of``; the weekly
    bounds are the four complete Monday-Sunday weeks ending on the last
    Sunday strictly before ``as_of``. Rows (repeats included) and their
    columns pass through unchanged; a NULL ``as_of`` gives NULL bounds.
    """
    d = F.col(as_of)
    return requests.withColumns({
        "data_end": cal.data_end_col(d),
        "weekly_start": cal.weekly_start_col(d),
        "weekly_end": cal.weekly_end_col(d),
    })
