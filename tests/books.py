"""The billing rules in plain Python, row by row, for comparison with the jobs."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


def number(text_id: str) -> int:
    return int(text_id.split("_")[1])


def dollars(cents: int | None) -> Decimal | None:
    return None if cents is None else Decimal(cents) / 100


def month_after(day: dt.date) -> dt.date:
    year, month = (day.year + 1, 1) if day.month == 12 else (day.year, day.month + 1)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def percent(part, whole) -> Decimal | None:
    return (Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None


def total(values) -> Decimal | int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


class Books:
    """Everything the jobs derive from one set of raw exports, given as lists of tuples."""

    def __init__(self, raw: dict[str, list[tuple]], horizon: dt.date = dt.date(2024, 6, 1)):
        owners = {s: (number(c), start) for s, c, start in raw["subscriptions"]}
        self.items = {i[3:]: (number(s), *owners[s], number(p)) for i, s, p in raw["subscription_items"] if s in owners}
        self.names = {number(c): name for c, name in raw["customer_accounts"]}
        bands = defaultdict(list)
        for product, bound, cents in raw["price_tiers"]:
            bands[number(product)].append((bound, cents))
        self.products = {}
        for product, kind, count, sort, cents in raw["products"]:
            own = bands[number(product)]
            allowance = max((b for b, _ in own if b is not None), default=None)
            price = cents if cents is not None else max((c for _, c in own if c is not None), default=None)
            self.products[number(product)] = (kind, count, sort, allowance, dollars(price))
        self.payments = [(number(p), number(c), day, dollars(a)) for p, _, c, day, a in raw["payments"]]
        self.days = self._days(raw["usage_records"])
        self.usage = [row for item in self.days for row in self._usage(item)]
        self.plans = [row for item in self.items for row in self._charges(item, horizon)]

    def _days(self, events) -> dict[str, list[tuple]]:
        days = defaultdict(lambda: defaultdict(list))
        for item, at, quantity in events:
            if item[3:] in self.items:
                days[item[3:]][at.date()].append(quantity)
        return {item: [(day, total(q)) for day, q in sorted(own.items())] for item, own in days.items()}

    def cycle(self, item: str, day: dt.date) -> tuple[int, int]:
        if day.day >= self.items[item][2].day:
            return day.year, day.month
        return (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)

    def _usage(self, item: str):
        """The item's ledger rows: a billing period is its month, whatever the year."""
        subscription, customer, start, product = self.items[item]
        *_, allowance, price = self.products.get(product, (None, None, None, None, None))
        months = sorted({self.cycle(item, day)[1] for day, _ in self.days[item]})
        in_period, overage, lifetime = defaultdict(list), {}, []
        for day, units in self.days[item]:
            year, month = self.cycle(item, day)
            in_period[month].append(units)
            lifetime.append(units)
            running = total(in_period[month])
            over = max(running - allowance, 0) if running is not None and allowance is not None else 0
            billed = over - overage.get(month, over)
            overage[month] = over
            paid = [p for p in self.payments if p[1] == customer and p[2] is not None]
            last = max((p[2] for p in paid if p[2] <= day), default=None)
            yield {
                "subscription_item_id": item, "subscription_id": subscription, "customer_id": customer, "product_id": product,
                "product_used_at": day, "subscription_start_date": start, "billing_month": month, "billing_year": year,
                "billing_period_num_billing_periods": months.index(month) + 1, "free_reports": allowance, "quantity": units,
                "unit_cost_dollars": price, "rolling_sum_quantity_in_billing_period": running,
                "rolling_sum_quantity_total": total(lifetime), "billable_quantity": billed,
                "same_month_ind": int(month == day.month), "last_payment_date": last,
                "next_payment_date": min((p[2] for p in paid if p[2] > last), default=None) if last else None,
                "rolling_sum_payment": sum(p[3] for p in paid if p[2] <= day) if last else None,
            }

    def _charges(self, item: str, horizon: dt.date):
        """The item's plan charges: each month once per billing cycle with usage, then
        every n-th of all rows for a plan that bills every n months."""
        _, customer, start, product = self.items[item]
        _, count, sort, _, price = self.products.get(product, (None,) * 5)
        if sort != "plan":
            return
        copies = max(1, len({self.cycle(item, day) for day, _ in self.days.get(item, [])}))
        months = [start]
        while month_after(months[-1]) < horizon:
            months.append(month_after(months[-1]))
        rows = [day for day in months for _ in range(copies)]
        for day in rows[::count if count and count > 1 else 1]:
            yield item, customer, product, day, price

    def is_due(self, row: dict, report: dt.date) -> bool:
        used = row["product_used_at"].month
        return not row["same_month_ind"] or f"{report.month}/{report.year}" > f"{used}/{used}"

    def is_closed(self, row: dict, report: dt.date) -> bool:
        """Whether the row's billing cycle has ended before the report."""
        year, month = (row["billing_year"] + 1, 1) if row["billing_month"] == 12 else (row["billing_year"], row["billing_month"] + 1)
        following = dt.date(year, month, min(row["subscription_start_date"].day, calendar.monthrange(year, month)[1]))
        return max(following - dt.timedelta(days=1), row["product_used_at"]) < report

    def balances(self, report: dt.date, is_due=None):
        """customer, name, balance and billable share for customers with due usage."""
        is_due = is_due or self.is_due
        for customer in {r["customer_id"] for r in self.usage}:
            used = [r for r in self.usage if r["customer_id"] == customer and r["product_used_at"] < report]
            due = [r for r in used if is_due(r, report)]
            if due:
                parts = [total(r["billable_quantity"] * r["unit_cost_dollars"] for r in due if r["unit_cost_dollars"] is not None),
                         total(p[4] for p in self.plans if p[1] == customer and p[3] < report),
                         total(p[3] for p in self.payments if p[1] == customer and p[2] is not None and p[2] < report)]
                balance = None if None in parts else parts[0] + parts[1] - parts[2]
                share = percent(sum(r["billable_quantity"] for r in used), max((r["rolling_sum_quantity_total"] or 0 for r in used), default=0))
                yield report, customer, self.names.get(customer), balance, share

    def entries(self) -> dict[tuple[int, dt.date], Decimal]:
        """Charges less payments per customer and day."""
        days = defaultdict(Decimal)
        for _, customer, _, day, price in self.plans:
            days[customer, day] += price or 0
        for r in self.usage:
            if r["unit_cost_dollars"] is not None:
                days[r["customer_id"], r["product_used_at"]] += r["billable_quantity"] * r["unit_cost_dollars"]
        for _, customer, day, amount in self.payments:
            if day is not None:
                days[customer, day] -= amount
        return days
