"""Operators against brute-force versions on generated inputs."""

import calendar
import datetime as dt
import random

from pyspark.sql import functions as F

from cyclebook.operators.asof import asof_carry_forward
from cyclebook.operators.report_dates import ReportCalendar
from cyclebook.operators.schedule import month_schedule
from cyclebook.plans import ledgers


def step_month(d: dt.date) -> dt.date:
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def test_schedule_matches_stepwise_addition(spark):
    starts = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 2200, 3)]
    horizon = dt.date(2024, 6, 1)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(starts)], "id int, start date")
    got = {(r.id, r.billing_date, r.month_number) for r in month_schedule(df, "start", horizon).collect()}
    want = set()
    for i, s in enumerate(starts):
        d, k = s, 1
        want.add((i, d, k))
        while step_month(d) < horizon:
            d, k = step_month(d), k + 1
            want.add((i, d, k))
    assert got == want


def test_asof_matches_interval_lookup(spark):
    rng = random.Random(7)
    base = dt.date(2024, 1, 1)
    states = {(k, base + dt.timedelta(days=d)) for k in range(5) for d in rng.sample(range(60), 8)}
    probes = [(k, base + dt.timedelta(days=rng.randrange(-5, 70))) for k in range(6) for _ in range(30)]
    sdf = spark.createDataFrame([(k, d, f"{k}-{d}") for k, d in states], "k int, d date, tag string")
    pdf = spark.createDataFrame(probes, "k int, d date")
    rows = asof_carry_forward(pdf, sdf, "k", "d", ["tag"]).collect()
    got = {(r.k, r.d): r.tag for r in rows}
    assert len(rows) == len(probes)
    for k, d in set(probes):
        earlier = [s for (kk, s) in states if kk == k and s <= d]
        assert got[(k, d)] == (f"{k}-{max(earlier)}" if earlier else None)
    assert len(got) == len(set(probes))


def test_asof_cuts_busy_keys_into_parts(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    states = spark.createDataFrame([(k, day(n), n) for k in (1, 2) for n in (3, 9, 20)], "k int, d date, tag int")
    facts = spark.createDataFrame([(k, day(n), f"{k}-{i}") for k in (1, 2, 3) for i in range(20) for n in (0, 3, 12, 30)],
                                  "k int, d date, item string")
    busy = spark.createDataFrame([(1, 6)], "k int, parts int")
    whole = asof_carry_forward(facts, states, "k", "d", ["tag"])
    cut = asof_carry_forward(facts, states, "k", "d", ["tag"], busy, "item")
    assert sorted(cut.collect(), key=str) == sorted(whole.collect(), key=str)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = {}
        for r in asof_carry_forward(facts, states, "k", "d", ["tag"], busy, "item").select("k", "tag", F.spark_partition_id().alias("task")).collect():
            tasks.setdefault(r.k, set()).add(r.task)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks[1]) > 1 and len(tasks[2]) == len(tasks[3]) == 1


def test_busy_customers_are_those_with_many_items(spark, monkeypatch):
    monkeypatch.setattr(ledgers, "ITEMS_PER_TASK", 3)
    items = spark.createDataFrame([(c, i) for c, n in ((1, 3), (2, 4), (3, 7)) for i in range(n)], "customer_id int, item int")
    assert {tuple(r) for r in ledgers.busy_customers(items).collect()} == {(2, 2), (3, 3)}


def test_report_buckets_and_expansion(spark):
    cal = ReportCalendar.of([dt.date(2024, 3, 15), dt.date(2024, 2, 15)])
    df = spark.createDataFrame([(dt.date(2024, 2, 14),), (dt.date(2024, 2, 15),), (dt.date(2024, 3, 15),), (None,)],
                               "d date")
    out = cal.expand(df.withColumn("b", cal.bucket(F.col("d"))), "b")
    got = sorted((r.d, r.report_date) for r in out.collect())
    assert got == [(dt.date(2024, 2, 14), dt.date(2024, 2, 15)), (dt.date(2024, 2, 14), dt.date(2024, 3, 15)),
                   (dt.date(2024, 2, 15), dt.date(2024, 3, 15))]


def test_kept_copies_match_row_numbering(spark):
    import datetime as dt

    from cyclebook.plans.ledgers import plan_ledger

    # One plan item per (copies, interval count); copies come from cycles with usage.
    items, usage = [], []
    idx = 0
    for n in (1, 2, 3, 5):
        for c in (None, 0, 1, 2, 3, 4, 6, 12):
            idx += 1
            items.append((f"{idx}a", idx, 101, 1, dt.date(2022, 1, 1), "month", c, "plan", None, None))
            usage += [(f"{idx}a", m) for m in range(1, n + 1)]
    schema = ("subscription_item_id string, subscription_id int, product_id int, customer_id int, "
              "subscription_start_date date, interval_type string, interval_count int, product_type string, "
              "max_billing_amount int, unit_cost_dollars decimal(18,2)")
    plan_items = spark.createDataFrame(items, schema)
    monthly = spark.createDataFrame([(i, f"{m}/2022", 1) for i, m in usage],
                                    "subscription_item_id string, billing_month_year string, usage_quantity long")
    got = {}
    for r in plan_ledger(plan_items, monthly).collect():
        got[(r.subscription_item_id, r.billing_date)] = got.get((r.subscription_item_id, r.billing_date), 0) + 1
    want = {}
    for item, sub, *_rest in items:
        n = sum(1 for i, _ in usage if i == item)
        c = _rest[4]
        months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(0, 29)]  # 2022-01 .. 2024-05
        rows = [d for d in months for _ in range(max(n, 1))]
        for r, d in enumerate(rows, start=1):
            if c is None or c <= 1 or (r - 1) % c == 0:
                want[(item, d)] = want.get((item, d), 0) + 1
    assert got == want
