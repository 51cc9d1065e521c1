"""The ledgers, reports and analyses against the same rules in plain Python, on randomly
generated raw exports with awkward values: start days at month ends, NULL, zero and
negative quantities, repeated events, orphan references, same-day and undated payments,
several price bands and NULL prices. All ids, names and amounts are made up for the test."""

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cyclebook import jobs
from cyclebook.sources.schemas import RAW_SCHEMAS
from tests.books import Books, percent, total
from tests.compare import assert_same_bag, bag, duck
from tests.test_reference_sql import CASES


def generate(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    customers = [(f"cus_{i}", rng.choice([f"Test Co {i}", "Same Name Ltd", None, " Spaced Inc "])) for i in range(1, 9)]
    subs, items = [], []
    starts = [dt.date(2023, 1, 31), dt.date(2023, 12, 29), dt.date(2024, 1, 30), dt.date(2024, 2, 29),
              dt.date(2023, 6, 15), dt.date(2024, 5, 1), dt.date(2024, 7, 1), dt.date(2023, 3, 1)]
    for s in range(1, 13):
        owner = f"cus_{rng.randint(1, 10)}"  # 9 and 10 are not on file
        subs.append((f"sub_{s}", owner, rng.choice(starts)))
        items.append((f"si_{s}a", f"sub_{s}", rng.choice(["prod_101", "prod_102", "prod_103", "prod_104"])))
        items.append((f"si_{s}b", f"sub_{s}", rng.choice(["prod_105", "prod_106", "prod_107"])))
        if rng.random() < 0.3:
            items.append((f"si_{s}c", f"sub_{s}", rng.choice(["prod_106", "prod_999"])))
    items.append(("si_99a", "sub_99", "prod_105"))
    products = [("prod_101", "month", 1, "plan", 1000), ("prod_102", "month", 3, "plan", 2500),
                ("prod_103", "year", None, "plan", 9900), ("prod_104", "month", 0, "Plan", 500),
                ("prod_105", "month", 1, "reports", None), ("prod_106", "month", 1, "reports", 150),
                ("prod_107", "month", 1, "reports", None)]
    tiers = [("prod_105", 5, 0), ("prod_105", None, 200), ("prod_107", 3, 0), ("prod_107", 8, 100),
             ("prod_107", None, 50), ("prod_107", None, 50), ("prod_107", 20, None), ("prod_102", None, 700)]
    usage = []
    item_ids = [i[0] for i in items] + ["si_404b"]
    for _ in range(400):
        ts = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 2 * 365 * 24 * 60))
        q = rng.choice([1, 2, 3, 5, 0, -2, None, 40])
        usage.append((rng.choice(item_ids), ts, q))
    usage += usage[:15]
    payments = []
    for p in range(1, 120):
        d = None if rng.random() < 0.05 else dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 730))
        s = rng.randint(1, 13)
        payments.append((f"pay_{p}", f"sub_{s}", f"cus_{rng.randint(1, 9)}", d, rng.choice([1000, 2500, 0, -300, 777])))
    same_day = payments[10][3] or dt.date(2024, 1, 5)
    payments.append(("pay_500", payments[10][1], payments[10][2], same_day, 1234))
    return {"customer_accounts": customers, "subscriptions": subs, "subscription_items": items,
            "products": products, "price_tiers": tiers, "usage_records": usage, "payments": payments}


@pytest.fixture(scope="module", params=[3, 17])
def case(request, spark):
    folder = tempfile.mkdtemp(prefix="cyclebook-random-")
    raw = generate(request.param)
    for name, rows in raw.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, Books(raw)


def same(found, expected, *columns):
    rows = [tuple(r) for r in (found.select(*columns) if columns else found).collect()]
    got, want = bag(rows), bag(expected)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_random_tables(spark, case, name):
    assert_same_bag(getattr(jobs, name)(spark, case[0]), duck(case[0]), CASES[name])


LEDGER_PARTS = ["usage_ledger", "usage_by_day", "running_usage_in_cycle", "running_usage_total", "billing_period_rank",
                "asof_join_payments"]


@pytest.mark.parametrize("name", LEDGER_PARTS)
def test_usage_ledger_and_its_parts(spark, case, name):
    found = getattr(jobs, name)(spark, case[0])
    same(found, [tuple(r[c] for c in found.columns) for r in case[1].usage])


def test_daily_billable_delta(spark, case):
    columns = ["subscription_item_id", "product_used_at", "free_reports", "billable_quantity"]
    same(jobs.daily_billable_delta(spark, case[0]), [tuple(r[c] for c in columns) for r in case[1].usage], *columns)


def test_monthly_usage(spark, case):
    books = case[1]
    cycles = {}
    for r in books.usage:
        cycles.setdefault((r["subscription_item_id"], f"{r['billing_month']}/{r['billing_year']}"), []).append(r["quantity"])
    expected = [(*key, total(units)) for key, units in cycles.items()]
    same(jobs.fct_usage_monthly(spark, case[0]), expected)
    customers = {}
    for item, label, units in expected:
        customers.setdefault((books.items[item][1], label), []).append(units)
    same(jobs.customer_usage_monthly(spark, case[0]), [(*key, total(u), len(u)) for key, u in customers.items()])


def test_plan_ledger(spark, case):
    same(jobs.plan_ledger(spark, case[0]), case[1].plans,
         "subscription_item_id", "customer_id", "product_id", "billing_date", "unit_cost_dollars")


REPORTS = [dt.date(2024, m, 15) for m in (2, 3, 4, 5)]


def test_due_usage(spark, case):
    same(jobs.usage_due_pairs(spark, case[0]),
         [(d, r["subscription_item_id"], r["product_used_at"]) for d in REPORTS for r in case[1].usage
          if r["product_used_at"] < d and case[1].is_due(r, d)],
         "report_date", "subscription_item_id", "product_used_at")


def test_balance_report(spark, case):
    expected = [(d, name, balance, share) for report in REPORTS for d, _, name, balance, share in case[1].balances(report)]
    same(jobs.balance_report(spark, case[0]), expected)


def test_balance_report_of_all_months(spark, case):
    books = Books(generate_again(case[0], spark), horizon=dt.date(2025, 1, 1))
    expected = [row for year in (2023, 2024) for month in range(1, 13) for row in books.balances(dt.date(year, month, 15))]
    same(jobs.balance_report_all_months(spark, case[0]), expected)


def generate_again(folder: str, spark) -> dict[str, list[tuple]]:
    return {name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()] for name in RAW_SCHEMAS}


def test_consolidated_ledger_and_aging_agree_with_the_entries(spark, case):
    days = case[1].entries()
    found = jobs.consolidated_ledger(spark, case[0])
    same(found, [(c, d, sum(v for (cc, dd), v in days.items() if cc == c and dd <= d)) for c, d in days],
         "customer_id", "entry_date", "balance")
    aging = jobs.receivable_aging(spark, case[0]).withColumn("balance", F.col("total_unpaid") - F.col("credit"))
    same(aging, [(d, c, sum(v for (cc, dd), v in days.items() if cc == c and dd < d)) for d in REPORTS
                 for c in {c for c, day in days if day < d}], "report_date", "customer_id", "balance")


def test_reconciliation_holds(spark, case):
    assert jobs.ledger_reconciliation(spark, case[0]).where("not consistent").count() == 0


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups.items()


def test_usage_events_with_their_cycles(spark, case):
    books = case[1]
    events = [(i[3:], at, q) for i, at, q in generate_again(case[0], spark)["usage_records"] if i[3:] in books.items]
    same(jobs.usage_cycles(spark, case[0]), [(i, at, q, *books.cycle(i, at.date())) for i, at, q in events],
         "subscription_item_id", "product_used_at", "quantity", "billing_year", "billing_month")
    early = grouped([e for e in events if e[1].date() < books.items[e[0]][2]], 0)
    same(jobs.usage_before_start(spark, case[0]),
         [(i, *books.items[i][1:3], len(own), total(e[2] for e in own) or 0, min(e[1] for e in own)) for (i,), own in early])


def test_usage_and_plan_charges_by_product(spark, case):
    usage = [(*key, len({r["subscription_item_id"] for r in own}), total(r["quantity"] for r in own) or 0,
              sum(r["billable_quantity"] for r in own),
              total(r["billable_quantity"] * r["unit_cost_dollars"] for r in own if r["unit_cost_dollars"] is not None))
             for key, own in grouped(case[1].usage, "product_id", "billing_year", "billing_month")]
    same(jobs.billable_usage_by_product(spark, case[0]), usage)
    plans = [(product, day.year, day.month, item, price) for item, _, product, day, price in case[1].plans]
    same(jobs.plan_revenue_by_product(spark, case[0]),
         [(*key, len(own), len({r[3] for r in own}), total(r[4] for r in own)) for key, own in grouped(plans, 0, 1, 2)])


def test_monthly_revenue(spark, case):
    books = case[1]
    entries = [(day, customer, price or 0, 0, 0) for _, customer, _, day, price in books.plans]
    entries += [(r["product_used_at"], r["customer_id"], 0, r["billable_quantity"] * r["unit_cost_dollars"], 0)
                for r in books.usage if r["unit_cost_dollars"] is not None]
    entries += [(day, customer, 0, 0, amount) for _, customer, day, amount in books.payments if day is not None]
    months = grouped([(day.year, day.month, *rest) for day, *rest in entries], 0, 1)
    same(jobs.monthly_revenue_summary(spark, case[0]),
         [(*key, *(Decimal(sum(r[i] for r in own)) for i in (3, 4, 5)), len({r[2] for r in own})) for key, own in months])


def test_graduated_charges(spark, case):
    books, raw = case[1], generate_again(case[0], spark)
    last = lambda v: (v is None, v or 0)
    bands, own_price = defaultdict(list), {int(p[5:]): cents for p, *_, cents in raw["products"]}
    for product, bound, cents in sorted(set(raw["price_tiers"]), key=lambda t: (t[0], last(t[1]), last(t[2]))):
        known = bands[int(product[5:])]
        known.append((max((b[1] for b in known if b[1] is not None), default=0), bound, cents))

    def charge(product, units):
        if own_price[product] is not None:
            return Decimal(units * own_price[product]) / 100
        return Decimal(sum(max((units if top is None else min(units, top)) - low, 0) * cents for low, top, cents in bands[product] if cents is not None)) / 100

    metered = [r for r in books.usage if books.products.get(r["product_id"], (None, None, "plan"))[2] != "plan"]
    cycles = grouped(metered, "subscription_item_id", "billing_year", "billing_month", "customer_id", "product_id")
    units = {key: total(r["quantity"] for r in own) or 0 for key, own in cycles}
    same(jobs.graduated_usage_charges(spark, case[0]), [(*key, n, charge(key[-1], max(n, 0))) for key, n in units.items()])


def test_balance_reports_by_closed_cycles_and_for_all_customers(spark, case):
    books = case[1]
    same(jobs.balance_report_cycle_close(spark, case[0]), [row for d in REPORTS for row in books.balances(d, books.is_closed)])
    expected = []
    for d in REPORTS:
        for customer, name in books.names.items():
            used = [r for r in books.usage if r["customer_id"] == customer and r["product_used_at"] < d]
            due = sum(r["billable_quantity"] * r["unit_cost_dollars"] for r in used if books.is_due(r, d) and r["unit_cost_dollars"] is not None)
            plans = sum(p[4] or 0 for p in books.plans if p[1] == customer and p[3] < d)
            paid = sum(p[3] for p in books.payments if p[1] == customer and p[2] is not None and p[2] < d)
            expected.append((d, customer, name, Decimal(due + plans - paid),
                             percent(sum(r["billable_quantity"] for r in used), total(r["quantity"] for r in used))))
    same(jobs.balance_report_complete(spark, case[0]), expected)
