"""Exact money and percentage arithmetic on decimals (never doubles)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
PERCENT = "decimal(18,2)"


def cents_to_dollars(col: Column | str) -> Column:
    """Integer cents to dollars, divided exactly by 100 (157362 -> 1573.62)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def exact_int_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative integer by a positive one, without doubles."""
    a_ = a.cast("decimal(38,0)")
    b_ = b.cast("decimal(38,0)")
    return ((a_ - F.pmod(a_, b_)) / b_).cast("decimal(38,0)")


def rounded_percent(num: Column, den: Column) -> Column:
    """100 * num / den, exact, rounded half away from zero to 2 places.

    Works in integer hundredths so no intermediate rounding can move the result
    (23 / 160 gives 14.38). NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = exact_int_div(F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed * F.lit(Decimal("0.01"))).cast(PERCENT)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(PERCENT)).otherwise(value)
