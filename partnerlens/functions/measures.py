"""Aggregate measures of the reports, as Column builders.

Money is summed as exact decimals and turned into doubles only for output.
Ratios are ratios of totals (never means of ratios) and are NULL when the
divisor is 0 or NULL. Weighted means round half up from the exact decimal
quotient, not from a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL if the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rate_pct(count: Column, total: Column) -> Column:
    """count / total x 100."""
    return ratio(count, total) * F.lit(100.0)


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def sum_across(columns: Sequence[str]) -> Column:
    """Sum over rows of several nullable columns, NULL counted as 0."""
    total = None
    for name in columns:
        term = F.coalesce(F.col(name), F.lit(0))
        total = term if total is None else total + term
    return F.sum(total)


def weighted_sums(value: str, weight: str, prefix: str) -> list[Column]:
    """Numerator and divisor of a weighted mean, as exact aggregates.

    The numerator sums value x weight over rows where both are present; the
    divisor sums every non-NULL weight, so a NULL value with a weight lowers
    the mean.
    """
    return [
        F.sum(F.col(value) * F.col(weight)).alias(f"{prefix}_vw"),
        F.sum(F.col(weight)).alias(f"{prefix}_w"),
    ]


def weighted_mean(numerator: Column, divisor: Column, scale: int, digits: int) -> Column:
    """round(numerator / divisor x scale, digits), half up, as a double.

    The quotient is taken in decimal arithmetic with 12 fractional digits of
    the exact value, so rounding matches rounding the exact quotient.
    """
    num = (numerator * F.lit(scale)).cast("decimal(30,4)")
    den = divisor.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), digits).cast("double")
