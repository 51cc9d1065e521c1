"""Invoices, settlement, revenue and balances against day-by-day plain Python."""

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from cyclebook.config import ALL_MONTHS
from cyclebook.functions.dates import billing_cycle_date, billing_cycle_start
from cyclebook.plans import invoices
from cyclebook.sources.store import VersionedTable
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)
CHARGES = ("subscription_item_id string, customer_id int, product_id int, billing_date date, next_billing_date date, "
           "unit_cost_dollars decimal(18,2)")


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def some_charges(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(40):
        start = dt.date(2023, 1, 1) + DAY * rng.randrange(700)
        price = rng.choice([None, Decimal("0.00"), Decimal("10.01"), Decimal("99.99"), Decimal("-5.05")])
        rows.append((f"i{i}", rng.randrange(4), rng.randrange(3), start, start + DAY * rng.choice([28, 31, 90, 365]), price))
    return rows


def test_every_usage_day_lies_in_its_cycle_and_cycles_leave_no_gap(spark):
    days = [(dt.date(2023, 12, 1) + DAY * i, dt.date(2023, 1, s)) for i in range(0, 460) for s in (1, 15, 28, 29, 30, 31)]
    label = billing_cycle_date("u", "s")
    after = F.add_months(F.trunc(label, "month"), 1)
    rows = spark.createDataFrame(days, "u date, s date").select(
        "u", billing_cycle_start(F.year(label), F.month(label), F.col("s")).alias("start"),
        billing_cycle_start(F.year(after), F.month(after), F.col("s")).alias("next")).collect()
    assert len(rows) == len(days) and all(r["start"] <= r["u"] < r["next"] for r in rows)


def test_settlement_day_by_day(spark):
    rng = random.Random(3)
    lines = [(c, 2024, m, Decimal(rng.randrange(-3, 12))) for c in range(12) for m in range(1, 8) if rng.random() < 0.7]
    paid = [(c, dt.date(2023, 12, 1) + DAY * rng.randrange(300), Decimal(rng.randrange(-6, 12))) for c in range(11) for _ in range(c)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in invoices.invoice_settlement(
        spark.createDataFrame(lines, "customer_id int, invoice_year int, invoice_month int, amount decimal(38,2)"),
        spark.createDataFrame([*paid, (5, None, Decimal(100))], "customer_id int, payment_date date, amount decimal(18,2)")).collect()}
    assert len(got) == len(lines)
    for c, y, m, total in lines:
        date = month_end(dt.date(y, m, 1))
        due = sum(a for k, _, n, a in lines if k == c and n <= m)
        own = [(d, a) for k, d, a in paid if k == c]
        if total <= 0:
            still_open, settled = 0, date
        else:
            still_open = min(max(due - sum(a for _, a in own), 0), total)
            settled, day = None, dt.date(2025, 12, 31)
            while day >= date and sum(a for d, a in own if d <= day) >= due:
                settled, day = day, day - DAY
        assert got[c, y, m] == (total, still_open, settled, settled and (settled - date).days)


def test_revenue_is_earned_day_by_day(spark):
    charges = some_charges(1)
    want = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for _, _, product, start, end, price in charges:
        if price is None:
            continue
        want[product, start.year, start.month][0] += price
        earned, day = Decimal(0), month_end(start)
        while True:
            covered = min((day - start).days + 1, (end - start).days)
            by_now = (price * covered / (end - start).days).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want[product, day.year, day.month][1] += by_now - earned
            earned = by_now
            if day >= end - DAY:
                break
            day = month_end(day + DAY)
    rows = invoices.plan_revenue_recognition(spark.createDataFrame(charges, CHARGES)).collect()
    assert {tuple(r)[:3]: list(r)[3:5] for r in rows} == want
    deferred = defaultdict(Decimal)
    for r in sorted(rows, key=lambda r: tuple(r)[:3]):
        deferred[r["product_id"]] += r["billed"] - r["earned"]
        assert r["deferred"] == deferred[r["product_id"]]
    assert set(deferred.values()) == {0}


def test_balance_of_every_month(spark):
    rng = random.Random(5)
    entries = [(c, dt.date(2023, 11, 1) + DAY * rng.randrange(500), *(Decimal(rng.randrange(9)) for _ in range(3)))
               for c in range(6) for _ in range(c)]
    rows = invoices.customer_balance_timeline(spark.createDataFrame(
        entries, "customer_id int, entry_date date, plan_charges decimal(38,2), usage_charges decimal(38,2), payments decimal(38,2)"),
        ALL_MONTHS).collect()
    want = set()
    for c in range(6):
        own = [e[1:] for e in entries if e[0] == c]
        end = month_end(min((e[0] for e in own), default=dt.date(2025, 1, 1)))
        while end < ALL_MONTHS.plan_horizon:
            here = [e for e in own if month_end(e[0]) == end]
            want.add((c, end, sum(e[1] + e[2] for e in here), sum(e[3] for e in here), sum(e[1] + e[2] - e[3] for e in own if e[0] <= end)))
            end = month_end(end + DAY)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_lines_of_closed_cycles_and_billing_a_month_again(spark, tmp_path):
    cycles = [("i1", 2024, 1, 1, 7, 3, Decimal(6), dt.date(2023, 5, 31)), ("i1", 2024, 12, 1, 7, 0, Decimal(0), dt.date(2023, 5, 31)),
              ("i2", 2024, 12, 1, 7, 0, Decimal(0), dt.date(2024, 5, 1)), ("i3", 2024, 3, 1, 7, 2, None, dt.date(2024, 1, 1))]
    usage = spark.createDataFrame(cycles, "subscription_item_id string, billing_year int, billing_month int, customer_id int, "
                                          "product_id int, billable_units long, usage_charge decimal(38,2), subscription_start_date date")
    charges = [("p1", 1, 2, dt.date(2024, 1, 31), dt.date(2024, 2, 29), Decimal(5)), ("p2", 1, 2, dt.date(2024, 3, 1), dt.date(2024, 4, 1), None)]
    lines = invoices.customer_invoices(spark.createDataFrame(charges, CHARGES), usage, ALL_MONTHS)
    plan = (1, 2024, 1, "plan", "p1", 2, dt.date(2024, 1, 31), dt.date(2024, 2, 28), None, Decimal(5))
    january = (1, 2024, 2, "usage", "i1", 7, dt.date(2024, 1, 31), dt.date(2024, 2, 29), 3, Decimal(6))
    december = (1, 2024, 12, "usage", "i2", 7, dt.date(2024, 12, 1), dt.date(2024, 12, 31), 0, Decimal(0))
    assert {tuple(r) for r in lines.collect()} == {plan, january, december}

    table = VersionedTable(spark, str(tmp_path / "invoices"))
    invoices.bill_months(table, lines)
    invoices.bill_months(table, lines.withColumn("units", F.lit(8).cast("long")), [(2024, 2)])
    for _ in range(2):
        rows = table.read().collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == {plan, (*january[:8], 8, january[9]), december}
        invoices.bill_months(table, lines, [(2024, 12)])


def test_overbilling_counts_each_ledger(spark):
    def ledger(*rows):
        return spark.createDataFrame([(1, dt.date(2024, m, 3), p) for m, p in rows], "product_id int, billing_date date, unit_cost_dollars decimal(18,2)")

    ten = Decimal(10)
    got = invoices.plan_overbilling_by_product(ledger((1, ten), (1, ten), (2, None)), ledger((1, ten)), ledger((1, ten), (3, ten))).collect()
    assert {tuple(r) for r in got} == {(1, 2024, 1, 2, 20, 1, 10, 10, 10), (1, 2024, 2, 1, 0, 0, 0, 0, 0), (1, 2024, 3, 0, 0, 1, 10, -10, 0)}


def test_cohorts_month_by_month(spark):
    rng = random.Random(8)
    starts = [(c, dt.date(2024, 6, 1) + DAY * rng.randrange(250)) for c in range(15)] + [(99, None)]
    paid = [(rng.randrange(18), dt.date(2024, 4, 1) + DAY * rng.randrange(300), Decimal(rng.randrange(-5, 9))) for _ in range(60)]
    rows = invoices.paying_customer_cohorts(spark.createDataFrame(starts, "customer_id int, started_on date"), spark.createDataFrame(
        [*paid, (1, None, Decimal(3))], "customer_id int, payment_date date, amount decimal(18,2)"), ALL_MONTHS).collect()
    want = set()
    for cohort in {s.replace(day=1) for _, s in starts if s and s.year == 2024}:
        members = {c for c, s in starts if s and s.replace(day=1) == cohort}
        for since in range(13 - cohort.month):
            here = [(c, a) for c, d, a in paid if c in members and d.replace(day=1) == cohort.replace(month=cohort.month + since)]
            paying = len({c for c, a in here if a > 0})
            share = (Decimal(100 * paying) / len(members)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want.add((cohort, since, len(members), paying, share, sum(a for _, a in here)))
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
