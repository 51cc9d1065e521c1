"""Parameters of the billing jobs.

The defaults are the values the billing rules were written for: plan charges are
scheduled up to 2024-06-01, balances are reported on the 15th of February to May 2024,
the calendar runs from 2016 to 2030 and a payment with no successor stays current until
2099-01-01.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BillingParams:
    plan_horizon: dt.date = dt.date(2024, 6, 1)
    report_day: int = 15
    report_from: dt.date = dt.date(2024, 2, 1)
    report_to: dt.date = dt.date(2024, 5, 31)
    calendar_from: dt.date = dt.date(2016, 1, 1)
    calendar_to: dt.date = dt.date(2030, 12, 31)
    open_interval_end: dt.date = dt.date(2099, 1, 1)

    def with_(self, **changes) -> "BillingParams":
        return replace(self, **changes)

    def report_dates(self) -> list[dt.date]:
        """Report dates: the chosen day of every calendar month inside both the report
        range and the calendar range, in ascending order."""
        lo = max(self.report_from, self.calendar_from)
        hi = min(self.report_to, self.calendar_to)
        out = []
        y, m = lo.year, lo.month
        while (y, m) <= (hi.year, hi.month):
            try:
                d = dt.date(y, m, self.report_day)
            except ValueError:
                d = None
            if d is not None and lo <= d <= hi:
                out.append(d)
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


DEFAULT = BillingParams()

# Every 15th of 2023 and 2024, with plan charges scheduled to the start of 2025.
ALL_MONTHS = BillingParams(
    plan_horizon=dt.date(2025, 1, 1),
    report_from=dt.date(2023, 1, 1),
    report_to=dt.date(2024, 12, 31),
)
