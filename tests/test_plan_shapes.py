"""Physical plans: no Python UDFs, no Cartesian or nested-loop joins, no window or
exchange that gathers a whole table into one partition, and scans that read only the
columns a job needs."""

import re
from collections import Counter

import pytest

from cyclebook import jobs
from cyclebook.operators import tasks
from cyclebook.plans.model import BillingModel
from cyclebook.sources.store import VersionedTable

BATCH_JOBS = [
    "stg_customer", "stg_payment", "stg_product", "stg_subscription", "stg_tier", "stg_usage", "dim_customer",
    "dim_product", "fct_payment", "fct_subscription", "fct_usage_monthly", "usage_cycles", "usage_by_day",
    "running_usage_in_cycle", "running_usage_total", "billing_period_rank", "daily_billable_delta",
    "payment_intervals", "asof_join_payments", "usage_ledger", "usage_ledger_year_aware",
    "usage_ledger_bill_first_day", "plan_items", "monthly_schedule", "plan_usage_fanout", "plan_ledger",
    "plan_ledger_anchored", "usage_due_pairs", "usage_due_to_date", "billable_share_to_date", "plan_due_to_date",
    "paid_to_date", "balance_report", "balance_report_cycle_close", "balance_report_complete",
    "balance_report_all_months", "billing_cycle_bounds", "overage_by_cycle", "tier_bands",
    "graduated_usage_charges", "usage_before_start", "usage_anomalies", "usage_duplicates", "customer_usage_monthly",
    "billable_usage_by_product", "plan_revenue_by_product", "consolidated_ledger", "monthly_revenue_summary",
    "ledger_reconciliation", "key_orphan_checks", "approx_active_items_by_month", "approx_cycle_usage_quantiles",
    "usage_forecast", "forecast_backtest", "receivable_aging", "invoice_settlement", "plan_revenue_recognition",
    "customer_balance_timeline", "plan_overbilling_by_product", "paying_customer_cohorts",
    "general_ledger", "resent_usage_credits", "usage_misbilling_by_product",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "SinglePartition"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_slow_or_gathering_operators(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, (name, bad)


def test_top_items_gathers_only_the_top_rows(spark, sf001):
    text = plan_text(jobs.top_usage_items(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.paid_to_date(spark, sf001))
    scans = [line for line in text.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "[customer_id" in scans[0] and "payment_id" not in scans[0] and "subscription_id" not in scans[0]
    assert "LessThan(date" in text


def usage_scans(df) -> list[str]:
    return [line for line in plan_text(df).split("\n") if "FileScan parquet" in line and "timestamp#" in line]


def test_usage_ledger_reads_usage_once(spark, sf001):
    assert len(usage_scans(BillingModel.from_folder(spark, sf001).usage_ledger)) == 1


def test_balance_report_reads_usage_up_to_the_last_report_date(spark, sf001):
    scans = usage_scans(BillingModel.from_folder(spark, sf001).report_metrics)
    assert len(scans) == 1 and "2024-05-15" in scans[0]


def scans_when_run(df) -> list[str]:
    """Scans of usage in the plan that was run in the end, where shuffles may be shared."""
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    return [line for line in final.split("\n") if "FileScan parquet" in line and "timestamp#" in line]


@pytest.mark.parametrize("name", ["balance_report", "balance_report_complete", "receivable_aging", "monthly_revenue_summary",
                                  "quarantine_rows", "usage_misbilling_by_product"])
def test_reports_read_usage_once(spark, sf001, name):
    assert len(scans_when_run(getattr(jobs, name)(spark, sf001))) == 1


@pytest.mark.parametrize("name", ["plan_usage_fanout", "plan_due_to_date", "plan_revenue_by_product"])
def test_plan_jobs_add_up_usage_of_plan_items_only(spark, sf001, name):
    lines = plan_text(getattr(jobs, name)(spark, sf001)).split("\n")
    at = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "timestamp#" in line)
    above = [line for line in reversed(lines[:at]) if "Aggregate" in line or "LeftSemi" in line]
    assert "LeftSemi" in above[0]


@pytest.mark.parametrize("name", ["balance_report", "balance_report_all_months", "balance_report_cycle_close"])
def test_balance_reports_deal_out_no_rows_repeated_per_date(spark, sf001, name):
    dealt = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).split("\n") if "hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "report_date" in line]


def test_shared_totals_are_dealt_out_by_item_once(spark, sf001, monkeypatch):
    expected = jobs.consolidated_ledger(spark, sf001).collect()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 150)
    result = jobs.consolidated_ledger(spark, sf001)
    assert Counter(result.collect()) == Counter(expected)
    final = plan_text(result).split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(subscription_item_id#\d+, \d+\), REPARTITION_BY_NUM", final)) == 1


def test_build_stores_the_ledger_where_it_was_worked_out(spark, sf001, monkeypatch):
    write, stored = VersionedTable.write, {}
    monkeypatch.setattr(VersionedTable, "write", lambda table, df, *args: stored.update({table.root.split("/")[-1]: plan_text(df)}) or write(table, df, *args))
    jobs.full_build(spark, sf001)
    steps = re.findall(r"Exchange|Window", stored["usage_ledger"])
    assert steps[0] == "Window"
