"""Calendar expressions: billing cycles anchored on a subscription's start day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def billing_cycle_date(used_on: Column | str, started_on: Column | str) -> Column:
    """A date inside the calendar month that labels the usage's billing cycle.

    The cycle is the month of the usage when its day of month is at least the
    subscription's start day, else the month before. Raw day numbers are compared,
    so with start day 31 all of February falls in January's cycle.
    """
    u, s = _c(used_on), _c(started_on)
    return F.when(F.dayofmonth(u) >= F.dayofmonth(s), u).otherwise(F.add_months(u, -1))


def month_label(month: Column, year: Column) -> Column:
    """Unpadded ``M/YYYY`` text ('3/2024'); NULL when either part is NULL."""
    return F.concat(month.cast("string"), F.lit("/"), year.cast("string"))


def anchored_day(year: Column, month: Column, start_day: Column) -> Column:
    """Day ``min(start_day, last day of the month)`` of the given month."""
    first = F.make_date(year, month, F.lit(1))
    return F.make_date(year, month, F.least(start_day, F.dayofmonth(F.last_day(first))))


def billing_cycle_start(year: Column, month: Column, started_on: Column | str) -> Column:
    """First day of the billing cycle that ``billing_cycle_date`` labels ``month/year``: the
    start day, or the first of the following month where the month is too short for it."""
    first = F.make_date(year, month, F.lit(1))
    return F.least(F.date_add(first, F.dayofmonth(_c(started_on)) - 1), F.add_months(first, 1))


def billing_cycle_end(year: Column, month: Column, started_on: Column | str) -> Column:
    """Last day of the billing cycle: the day before the next one starts."""
    following = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    return F.date_sub(billing_cycle_start(F.year(following), F.month(following), started_on), 1)


def cycle_bounds(year: Column, month: Column, started_on: Column | str) -> tuple[Column, Column]:
    """First and last calendar day of billing cycle ``month/year`` of a subscription.

    The cycle starts on the start day clamped to the month's end and runs to the day
    before the same construction in the following month.
    """
    s = F.dayofmonth(_c(started_on))
    start = anchored_day(year, month, s)
    nxt = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    end = F.date_sub(anchored_day(F.year(nxt), F.month(nxt), s), 1)
    return start, end


def overage_quantity(running: Column, allowance: Column) -> Column:
    """Running units above the free allowance, else 0 (0 when either is NULL)."""
    return F.when(running >= allowance, running - allowance).otherwise(F.lit(0)).cast("long")
