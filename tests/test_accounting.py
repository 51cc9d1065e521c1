"""The general ledger, revenue movements, corrections of usage charges and price simulations
against plain Python that goes through postings, months and events one by one."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cyclebook import jobs
from cyclebook.config import ALL_MONTHS
from cyclebook.plans import accounting, corrections
from cyclebook.plans.model import BillingModel
from cyclebook.sources.store import VersionedTable
from tests.books import Books, total
from tests.test_random_tables import case, generate_again, grouped, same  # the random tables are shared

DAY = dt.timedelta(days=1)
END = dt.date(2025, 1, 1)
MONTHS = [dt.date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)]
CENT = Decimal("0.01")


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def months_later(day: dt.date, n: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + n, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def service_days(books: Books, item: str, day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day that fall in the same billing cycle as ``day``."""
    first = last = day
    while books.cycle(item, first - DAY) == books.cycle(item, day):
        first -= DAY
    while books.cycle(item, last + DAY) == books.cycle(item, day):
        last += DAY
    return first, last


def cycles(books: Books, events) -> dict[tuple, list[tuple]]:
    """Events of known items by item, cycle and service days; only cycles with an invoice line."""
    found = defaultdict(list)
    for item, at, *rest in events:
        if item[3:] in books.items and books.products.get(books.items[item[3:]][3], (None,) * 5)[4] is not None:
            first, last = service_days(books, item[3:], at.date())
            if last < END:
                found[item[3:], *books.cycle(item[3:], at.date()), first, last].append((at, *rest))
    return found


def charge(books: Books, item: str, quantities) -> tuple[int, Decimal]:
    allowance, price = books.products[books.items[item][3]][3:]
    units = max((total(quantities) or 0) - allowance, 0) if allowance is not None else 0
    return units, units * price


def plans(books: Books):
    """Items with a plan, their months between charges and their price."""
    for item, (_, customer, start, product) in books.items.items():
        kind, count, sort, _, price = books.products.get(product, (None,) * 5)
        if sort == "plan" and price is not None:
            yield customer, start, max(count or 1, 1) * (12 if kind == "year" else 1), price


def usage_lines(books: Books, events):
    for (item, *_, last), own in cycles(books, events).items():
        yield books.items[item][1], last, charge(books, item, [e[1] for e in own])[1]


def test_general_ledger_posting_by_posting(spark, case):
    books, postings = case[1], []
    for customer, start, step, price in plans(books):
        charges = [start]
        while (day := months_later(start, len(charges) * step)) < END:
            charges.append(day)
        for n, first in enumerate(charges, 1):
            postings.append((customer, first, "receivables", "deferred_revenue", price))
            days, so_far = (months_later(start, n * step) - first).days, Decimal(0)
            for at in range(days):
                day = first + DAY * at
                if day == month_end(day) or at == days - 1:
                    earned = (price * (at + 1) / days).quantize(CENT, ROUND_HALF_UP)
                    postings.append((customer, day, "deferred_revenue", "plan_revenue", earned - so_far))
                    so_far = earned
    for customer, last, amount in usage_lines(books, generate_again(case[0], spark)["usage_records"]):
        postings.append((customer, last, "receivables", "usage_revenue", amount))
    postings += [(customer, day, "cash", "receivables", amount) for _, customer, day, amount in books.payments if day]
    sides = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for customer, day, debited, credited, amount in postings:
        if amount:
            debited, credited = (debited, credited) if amount > 0 else (credited, debited)
            sides[customer, month_end(day), debited][0] += abs(amount)
            sides[customer, month_end(day), credited][1] += abs(amount)
    expected = [(c, end, account, *own, sum(d - k for (cc, e, a), (d, k) in sides.items() if (cc, a) == (c, account) and e <= end))
                for (c, end, account), own in sides.items()]
    same(jobs.general_ledger(spark, case[0]), expected)


def test_unbalanced_ledger_is_not_published(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    rows = [(1, dt.date(2024, 1, 31), "cash", Decimal(5), Decimal(0)), (1, dt.date(2024, 1, 31), "receivables", Decimal(0), Decimal(5))]
    schema = "customer_id int, month_end date, account string, debit decimal(38,2), credit decimal(38,2)"
    assert accounting.store_ledger(table, spark.createDataFrame(rows, schema)).count() == 2
    with pytest.raises(accounting.UnbalancedLedger, match="customer 1, 2024-01-31"):
        accounting.store_ledger(table, spark.createDataFrame(rows[:1], schema))
    assert table.current() == 1 and table.read().count() == 2


def test_revenue_movements_customer_by_customer(spark, case):
    books, revenue = case[1], defaultdict(Decimal)
    for customer, start, step, price in plans(books):
        for month in MONTHS:
            if month >= start.replace(day=1):
                revenue[customer, month] += (price / step).quantize(CENT, ROUND_HALF_UP)
    for customer, last, amount in usage_lines(books, generate_again(case[0], spark)["usage_records"]):
        revenue[customer, last.replace(day=1)] += amount
    customers, before, known, expected = {c for c, _ in revenue}, defaultdict(Decimal), set(), []
    for month in MONTHS:
        moved = dict.fromkeys(("new", "regained", "expansion", "contraction", "lost"), Decimal(0))
        now = {c: revenue.get((c, month), Decimal(0)) for c in customers}
        for c in customers:
            if now[c] != before[c]:
                heading = ("regained" if c in known else "new") if not before[c] else "lost" if not now[c] else "expansion" if now[c] > before[c] else "contraction"
                moved[heading] += now[c] - before[c]
        expected.append((month, Decimal(sum(before.values())), *moved.values(), Decimal(sum(now.values())), sum(v != 0 for v in now.values())))
        known |= {c for c in customers if now[c]}
        before = defaultdict(Decimal, now)
    same(jobs.recurring_revenue_movements(spark, case[0]), expected)


def test_credits_for_events_sent_twice(spark, case):
    books, m, expected = case[1], BillingModel.from_folder(spark, case[0], ALL_MONTHS), []
    events = generate_again(case[0], spark)["usage_records"]
    events += events[::2]
    for (item, _, _, first, last), own in cycles(books, events).items():
        billed, corrected = (charge(books, item, [e[1] for e in events]) for events in (own, set(own)))
        if billed[1] != corrected[1]:
            expected.append((item, first, last, books.items[item][1], books.items[item][3], len(own) - len(set(own)),
                             billed[0], corrected[0], billed[1], corrected[1], billed[1] - corrected[1]))
    assert expected
    sent = spark.createDataFrame(events, m.raw.usage_records.schema)
    same(corrections.resent_usage_credits(sent, m.stg_subscription, m.dim_product, m.params), expected)


def test_late_usage_is_billed_in_the_month_of_arrival(spark, case):
    """The delays are made up: up to 99 days, by the minute of the event."""
    books, m, expected = case[1], BillingModel.from_folder(spark, case[0], ALL_MONTHS), []
    events = [(i, at, q, at.date() + DAY * (at.minute * 33 % 100)) for i, at, q in generate_again(case[0], spark)["usage_records"]]
    for (item, year, month, _, last), own in cycles(books, events).items():
        for arrival in sorted({e[2].replace(day=1) for e in own if e[2] > month_end(last)}):
            before = charge(books, item, [q for _, q, day in own if day < arrival])[1]
            after = charge(books, item, [q for _, q, day in own if day <= month_end(arrival)])[1]
            late = [q for _, q, day in own if day.replace(day=1) == arrival]
            expected.append((item, year, month, arrival, books.items[item][1], len(late), total(late) or 0, before, after, after - before))
    arrivals = m.stg_usage.withColumn("arrived_on", F.date_add(F.to_date("product_used_at"), F.expr("cast(minute(product_used_at) * 33 % 100 as int)")))
    assert any(e[-1] for e in expected)
    same(corrections.late_usage_adjustments(arrivals, m.stg_subscription, m.dim_product, m.params), expected)


def test_misbilled_parts_lead_from_the_ledger_to_graduated_charges(spark, case):
    books, sums = case[1], defaultdict(lambda: [Decimal(0)] * 4)

    def add(place, product, year, month, amount):
        own = sums[product, year, month]
        sums[product, year, month] = [v + (amount or 0) * (i == place) for i, v in enumerate(own)]

    seen = set()
    for r in sorted(books.usage, key=lambda r: r["product_used_at"]):
        key, price = (r["product_id"], r["billing_year"], r["billing_month"]), r["unit_cost_dollars"] or 0
        add(0, *key, r["billable_quantity"] * price)
        if (r["subscription_item_id"], r["billing_month"]) not in seen and r["free_reports"] is not None:
            add(1, *key, max((r["quantity"] or 0) - r["free_reports"], 0) * price)
        seen.add((r["subscription_item_id"], r["billing_month"]))
    for place, charges, amount in ((2, jobs.overage_by_cycle, "usage_charge"), (3, jobs.graduated_usage_charges, "charge_dollars")):
        for r in charges(spark, case[0]).collect():
            add(place, r.product_id, r.billing_year, r.billing_month, r[amount])
    same(jobs.usage_misbilling_by_product(spark, case[0]),
         [(*key, ledger, first, fresh - ledger - first, graduated - fresh, graduated) for key, (ledger, first, fresh, graduated) in sums.items()])


def test_repricing_item_by_item(spark, case):
    books, expected = case[1], []
    terms = {p: (allowance, price) for p, (_, _, sort, allowance, price) in books.products.items() if sort == "reports" and None not in (allowance, price)}
    units = {key: total(r["quantity"] for r in own) or 0
             for key, own in grouped([r for r in books.usage if r["product_id"] in terms], "product_id", "subscription_item_id", "billing_year", "billing_month")}

    def bills(product, offered):
        allowance, price = terms[offered]
        found = defaultdict(Decimal)
        for (p, item, *_), n in units.items():
            if p == product:
                found[item] += max(n - allowance, 0) * price
        return found

    for product in {key[0] for key in units}:
        now = bills(product, product)
        for offered in terms:
            then = bills(product, offered)
            expected.append((product, offered, len(now), sum(now.values()), sum(then.values()),
                             sum(then[i] > now[i] for i in now), sum(then[i] < now[i] for i in now)))
    assert len(expected) > 1
    same(jobs.metered_repricing(spark, case[0]), expected)
