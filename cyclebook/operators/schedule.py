"""Monthly schedules without recursion.

Stepping a date by one month at a time clamps it to the month's end, and the clamp
sticks: Jan 31, Feb 29, Mar 29. So the day of month at offset k is the smaller of the
start day and the shortest month among offsets 1..k. Any 24 consecutive months hold a
February of a common year, so offsets beyond 24 never lower it further. Each row is
computed by an expression; no shuffle and no recursion is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets after which the stepwise day of month can no longer change.
_CLAMP_WINDOW = 24


def stepped_month_date(start: Column, k: Column) -> Column:
    """The date reached from ``start`` after ``k`` steps of one month, each step
    clamped to the end of its month and starting from the previous clamped date."""
    first = F.trunc(start, "month")
    clamp = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.least(k, F.lit(_CLAMP_WINDOW)), F.lit(1))),
        F.dayofmonth(start),
        lambda acc, i: F.least(acc, F.dayofmonth(F.last_day(F.add_months(first, i)))),
    )
    month = F.add_months(first, k)
    day = F.when(k == 0, F.dayofmonth(start)).otherwise(clamp)
    return F.make_date(F.year(month), F.month(month), day)


def month_schedule(df: DataFrame, start_col: str, horizon: dt.date,
                   date_col: str = "billing_date", number_col: str = "month_number") -> DataFrame:
    """One row per month step of each input row: the start date (always present), then
    each stepped date while it is before ``horizon``. ``number_col`` counts from 1."""
    start = F.col(start_col)
    last_k = F.greatest(
        F.months_between(F.trunc(F.lit(horizon), "month"), F.trunc(start, "month")).cast("int"),
        F.lit(0))
    out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), last_k)))
    out = out.withColumn(date_col, stepped_month_date(start, F.col("_k")))
    out = out.where((F.col("_k") == 0) | (F.col(date_col) < F.lit(horizon)))
    return out.withColumn(number_col, (F.col("_k") + 1).cast("long")).drop("_k")
