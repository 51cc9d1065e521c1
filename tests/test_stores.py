"""Stored tables: versioned commits, idempotent merges, incremental ledger upkeep,
CSV round trips and streaming totals across a restart."""

import datetime as dt
import os
import pathlib
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from cyclebook.plans.model import BillingModel
from cyclebook.sources import csv as csv_io
from cyclebook.sources.store import CommitConflict, VersionedTable
from cyclebook.sources.tables import read_raw_tables
from cyclebook.streaming import allowance_alert_stream, run_to_completion, usage_cycle_totals_stream, usage_daily_totals_stream
from tests.builders import raw_tables
from tests.compare import bag


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="cyclebook-test-")


def same_bag(a, b) -> bool:
    return bag([tuple(r) for r in a.collect()]) == bag([tuple(r) for r in b.collect()])


def test_versioned_table_commits_and_records_batches(spark):
    t = VersionedTable(spark, os.path.join(fresh_dir(), "t"))
    assert not t.exists() and t.batches() == set()
    t.commit(spark.range(3), {"a"})
    t.commit(spark.range(5), {"a", "b"})
    assert t.read().count() == 5 and t.batches() == {"a", "b"}


def test_uncommitted_version_is_ignored(spark):
    root = os.path.join(fresh_dir(), "t")
    t = VersionedTable(spark, root)
    t.commit(spark.range(3), {"a"})
    # Written but never published, as after a stop.
    VersionedTable(spark, root).write(spark.range(100))
    assert t.read().count() == 3 and t.batches() == {"a"}
    t.commit(spark.range(4), {"a", "b"})
    assert t.read().count() == 4


def data_files(root) -> dict[str, float]:
    return {str(f): f.stat().st_mtime_ns for f in pathlib.Path(root).rglob("part-*.parquet")}


def test_a_change_leaves_untouched_cells_where_they_are(spark):
    root = os.path.join(fresh_dir(), "t")
    t, rows = VersionedTable(spark, root), spark.range(40).withColumn("n", F.lit(0))
    t.commit(rows, cell=F.col("id") % 4)
    before = data_files(root)
    t.commit(rows.where("id % 4 = 1 and id > 9").withColumn("n", F.lit(1)), cell=F.col("id") % 4, touched=["1", "3"])
    assert {(r.id, r.n) for r in t.read().collect()} == {(i, int(i % 4 == 1)) for i in range(40) if i % 2 == 0 or i % 4 == 1 and i > 9}
    after = data_files(root)
    assert before.items() <= after.items() and all("_cell=1" in f for f in after.keys() - before.keys())
    assert {r.id % 4 for r in t.read(cells=["0", "3"]).collect()} == {0} and t.read(cells=["3"]).columns == ["id", "n"]


def test_a_writer_learns_that_another_was_faster(spark):
    root = os.path.join(fresh_dir(), "t")
    one, other = VersionedTable(spark, root), VersionedTable(spark, root)
    one.commit(spark.range(3))
    late = other.write(spark.range(9))
    one.commit(spark.range(4))
    with pytest.raises(CommitConflict):
        other.publish(late, base=1)
    assert one.read().count() == 4 and one.current() == 2
    assert not one._create("versions/2.json", "taken")


def test_only_the_newest_versions_stay_where_asked(spark):
    root = os.path.join(fresh_dir(), "t")
    VersionedTable(spark, root).commit(spark.range(1))
    t = VersionedTable(spark, root, keep=2)
    for n in range(10):
        t.commit(spark.range(n))
    # The last two, and the one of the writer before.
    assert len({f.split("/data/")[0] for f in data_files(root)}) == 3 and t.read().count() == 9


def test_alerts_follow_late_and_corrected_usage_in_any_order(spark):
    day = lambda n, hour=12: dt.datetime(2024, 3, n, hour)
    # 10 units are free. Made-up events: late ones, a repeated one, corrections, and one without units.
    files = [[("si_1b", day(9), 6), ("si_1b", day(12), 6), ("si_2b", day(5), 10)], [("si_1b", day(3), 4), ("si_1b", day(3), None)],
             [("si_2b", day(5), -1), ("si_3b", day(1), 7)], [("si_3b", day(1), 7), ("si_1b", day(20), -9)]]
    raw = raw_tables(spark, items=[(f"si_{i}b", "sub_1", "prod_102") for i in (1, 2, 3)], usage=[e for f in files for e in f])
    expected = {("1b", 2024, 3, 1, 10, dt.date(2024, 3, 9), 7), ("3b", 2024, 3, 1, 10, dt.date(2024, 3, 1), 14)}
    m = BillingModel(raw)
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        root = fresh_dir()
        for n, i in enumerate(order):
            spark.createDataFrame(files[i], raw.usage_records.schema).coalesce(1).write.parquet(f"{root}/in/part{n}")
            run_to_completion(allowance_alert_stream(spark, f"{root}/in/part*", m.stg_subscription, m.dim_product, f"{root}/out", f"{root}/progress"))
            if order[0] == 0 and n == 0:
                assert {(r.subscription_item_id, r.reached_on.day) for r in VersionedTable(spark, f"{root}/out").read().collect()} == {("1b", 12), ("2b", 5)}
        assert {tuple(r) for r in VersionedTable(spark, f"{root}/out").read().collect()} == expected


def test_a_stream_job_goes_on_where_it_stopped(spark):
    from cyclebook import jobs

    folder = fresh_dir()
    raw = raw_tables(spark, payments=[("pay_1", "sub_1", "cus_1", dt.date(2024, 1, 5), 100)])
    raw.payments.write.parquet(f"{folder}/payments1.parquet")
    paid = lambda: [(r.payment_count, int(r.total_paid)) for r in jobs.payment_stream_paid_totals(spark, folder).collect()]
    assert paid() == [(1, 1)] and paid() == [(1, 1)]
    raw.payments.write.parquet(f"{folder}/payments2.parquet")
    assert paid() == [(2, 2)]


def test_csv_round_trip_keeps_rows_and_nulls(spark, odd):
    raw = read_raw_tables(spark, odd)
    root = fresh_dir()
    for name, df in raw.items():
        csv_io.write_csv_table(df, os.path.join(root, "csv", name))
    loaded = csv_io.load_csv_tables(spark, os.path.join(root, "csv"), os.path.join(root, "tables"))
    for name, df in raw.items():
        assert same_bag(getattr(loaded, name), df), name


def test_csv_keeps_empty_text_apart_from_null(spark):
    names = ["", None, '"', '""', "a,b", "two\nlines", "\r\n", " x ", "NULL", "\\", 'a"b\\"c', "é中"]
    rows = [(f"cus_{i}", name) for i, name in enumerate(names)]
    path = os.path.join(fresh_dir(), "customer_accounts")
    csv_io.write_csv_table(spark.createDataFrame(rows, "customer_id string, customer_name string"), path)
    assert sorted(map(tuple, csv_io.read_csv_table(spark, path, "customer_accounts").collect())) == sorted(rows, key=lambda r: r[0])


def test_csv_row_that_does_not_parse_fails(spark):
    root = fresh_dir()
    os.makedirs(os.path.join(root, "products"))
    with open(os.path.join(root, "products", "part-0.csv"), "w") as f:
        # A made-up catalog row whose interval count is not a number.
        f.write("product_id,interval_type,interval_count,type,unit_amount\nprod_1,month,many,plan,100\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_io.read_csv_table(spark, os.path.join(root, "products"), "products").collect()


def test_stream_totals_survive_restart(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    root = fresh_dir()
    src = os.path.join(root, "incoming")
    usage = raw.usage_records.withColumn("_h", F.abs(F.hash("subscription_item_id", "timestamp")) % 3)
    m = BillingModel(raw)
    out, ckpt = os.path.join(root, "totals"), os.path.join(root, "ckpt")
    dout, dckpt = os.path.join(root, "daily"), os.path.join(root, "dckpt")
    for i in range(3):
        usage.where(F.col("_h") == i).drop("_h").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        # A new stream query on the same checkpoint each time, as after a stop.
        run_to_completion(usage_cycle_totals_stream(spark, os.path.join(src, "part*"), m.stg_subscription, out,
                                                    ckpt, files_per_batch=1))
        run_to_completion(usage_daily_totals_stream(spark, os.path.join(src, "part*"), dout, dckpt))
    assert same_bag(VersionedTable(spark, out).read(), m.fct_usage_monthly)
    daily = VersionedTable(spark, dout).read()
    want = raw.usage_records.groupBy("subscription_item_id", F.to_date("timestamp").alias("usage_date")).agg(
        F.sum("quantity").cast("long").alias("quantity"), F.count(F.lit(1)).cast("long").alias("event_count"))
    assert same_bag(daily, want)


@pytest.mark.parametrize("lost", ["commit", "checkpoint"])
def test_stream_counts_once_after_an_ill_timed_stop(spark, lost):
    from cyclebook.sources.schemas import RAW_SCHEMAS

    root = fresh_dir()
    src, out, ckpt = (os.path.join(root, d) for d in ("in", "totals", "ckpt"))
    day = dt.datetime(2024, 1, 5)

    def run():
        run_to_completion(usage_daily_totals_stream(spark, f"{src}/part*", out, ckpt))
        return {(r.subscription_item_id, r.quantity, r.event_count) for r in VersionedTable(spark, out).read().collect()}

    def deliver(n, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["usage_records"]).coalesce(1).write.parquet(f"{src}/part{n}")

    # A busy item next to a quiet one.
    deliver(0, [("si_7b", day, 1)] * 500 + [("si_8b", day, 2)])
    assert run() == {("si_7b", 500, 500), ("si_8b", 2, 1)}
    if lost == "commit":
        # The totals are stored, but the stream stopped before it noted the batch as done.
        for name in ("0", ".0.crc"):
            os.remove(f"{ckpt}/commits/{name}")
        assert run() == {("si_7b", 500, 500), ("si_8b", 2, 1)}
    else:
        ckpt = os.path.join(root, "new")
    deliver(1, [("si_7b", day, 3)])
    assert run() == {("si_7b", 503, 501), ("si_8b", 2, 1)}


def test_build_that_loses_a_row_changes_nothing(spark, sf001, monkeypatch):
    from cyclebook.plans import build, ledgers

    raw, out = read_raw_tables(spark, sf001), os.path.join(fresh_dir(), "warehouse")
    build.full_build(spark, raw, out)
    before = {name: build.stored_table(spark, out, name).current() for name in build.STORED_TABLES}
    complete = ledgers.usage_ledger

    def incomplete(*args):
        rows = complete(*args)
        lost = rows.where("quantity > 0").select("subscription_item_id", "product_used_at").orderBy("subscription_item_id", "product_used_at").limit(1)
        return rows.join(lost, ["subscription_item_id", "product_used_at"], "left_anti").select(*rows.columns)

    monkeypatch.setattr(ledgers, "usage_ledger", incomplete)
    with pytest.raises(AssertionError, match="reconcile"):
        build.full_build(spark, raw, out)
    assert before == {name: build.stored_table(spark, out, name).current() for name in build.STORED_TABLES}


def test_ledger_job_stores_its_table_in_order(spark, sf001):
    from cyclebook import jobs
    from cyclebook.session import table_path

    rows = [tuple(r) for r in jobs.usage_ledger(spark, sf001).select("subscription_item_id", "product_used_at").collect()]
    assert rows == sorted(rows) and len(rows) > 100
    assert VersionedTable(spark, table_path(spark, "usage_ledger")).read().count() == len(rows)


def test_full_build_stores_the_jobs_and_reruns_the_same(spark, sf001):
    from cyclebook import jobs
    from cyclebook.plans.build import STORED_TABLES, full_build, stored_table

    raw = read_raw_tables(spark, sf001)
    out = os.path.join(fresh_dir(), "warehouse")
    first = full_build(spark, raw, out)
    report = bag([tuple(r) for r in first.collect()])
    firsts = {name: bag([tuple(r) for r in stored_table(spark, out, name).read().collect()])
              for name in STORED_TABLES}
    second = full_build(spark, raw, out)
    assert bag([tuple(r) for r in second.collect()]) == report
    for name in STORED_TABLES:
        assert bag([tuple(r) for r in stored_table(spark, out, name).read().collect()]) == firsts[name], name
    for name in ["dim_customer", "dim_product", "fct_payment", "fct_subscription", "fct_usage_monthly",
                 "plan_ledger", "usage_ledger"]:
        assert firsts[name] == bag([tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]), name
    assert report == bag([tuple(r) for r in jobs.balance_report(spark, sf001).collect()])
    assert spark.table("balance_report").count() == len(list(report.elements()))


def test_command_line_runs_a_job(spark, sf001):
    from cyclebook.__main__ import main

    out = os.path.join(fresh_dir(), "tiers")
    assert main(["run", "tier_bands", sf001, out]) == 0
    assert VersionedTable(spark, out).read().count() == read_raw_tables(spark, sf001).price_tiers.distinct().count()


def test_payment_stream_survives_restart(spark, sf001):
    from cyclebook.streaming import payment_paid_totals_stream
    from cyclebook.functions.money import MONEY_SUM, cents_to_dollars

    raw = read_raw_tables(spark, sf001)
    root = fresh_dir()
    pays = raw.payments.withColumn("_h", F.abs(F.hash("payment_id")) % 2)
    out, ckpt = os.path.join(root, "totals"), os.path.join(root, "ckpt")
    for i in range(2):
        pays.where(F.col("_h") == i).drop("_h").coalesce(1).write.parquet(os.path.join(root, "in", f"part{i}"))
        run_to_completion(payment_paid_totals_stream(spark, os.path.join(root, "in", "part*"), out, ckpt))
    want = raw.payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("payment_count"),
        F.sum(cents_to_dollars("amount")).cast(MONEY_SUM).alias("total_paid"),
        F.max("date").alias("last_payment_date"))
    assert same_bag(VersionedTable(spark, out).read(), want)
