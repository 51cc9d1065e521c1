"""Facts dated strictly before each report date, without a theta join.

A fact dated d counts at every report date r with d < r. With the report dates sorted,
that is every date from the first one after d onwards. Each fact gets the index of that
first date (its bucket) from a literal array, facts are aggregated per key and bucket,
and only the aggregated groups are repeated once per later report date. The fan-out is
bounded by (groups x report dates) instead of (facts x report dates).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportCalendar:
    dates: tuple[dt.date, ...]

    @classmethod
    def of(cls, dates) -> "ReportCalendar":
        return cls(tuple(sorted(set(dates))))

    def __len__(self) -> int:
        return len(self.dates)

    def last(self):
        """The last report date; facts on or after it count at no report date. With no
        report dates, nothing counts."""
        return self.dates[-1] if self.dates else dt.date.min

    def _array(self) -> Column:
        return F.array(*[F.lit(d) for d in self.dates])

    def bucket(self, d: Column) -> Column:
        """1-based index of the first report date strictly after ``d``; len + 1 when
        none is, and NULL when ``d`` is NULL."""
        if not self.dates:
            return F.when(d.isNotNull(), F.lit(1))
        return F.when(d.isNotNull(), F.size(F.filter(self._array(), lambda x: x <= d)) + 1)

    def expand(self, df: DataFrame, bucket_col: str, index_col: str = "_report_index",
               date_col: str = "report_date", last_col: str | None = None) -> DataFrame:
        """Repeat each row once for every report date at or after its bucket, adding
        the report date; rows whose bucket is past the last date are dropped. ``last_col``
        holds the index of the last date of each row, NULL for that of all."""
        n = len(self.dates)
        b = F.col(bucket_col)
        out = df.where(b.isNotNull() & (b <= n))
        last = F.coalesce(F.col(last_col), F.lit(n)) if last_col else F.lit(n)
        out = out.withColumn(index_col, F.explode(F.sequence(b, last)))
        return out.withColumn(date_col, F.element_at(self._array(), F.col(index_col)))

    def dates_column(self) -> Column:
        return self._array()
