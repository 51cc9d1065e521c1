"""The billing rules on small literal inputs: cycles, allowances, schedules, dueness
and payment matching, including the cases where the obvious formula would differ."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.plans import ledgers, reports
from cyclebook.plans.model import BillingModel
from tests.builders import D, T, raw_tables


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def metered(spark, usage, **kw):
    return BillingModel(raw_tables(spark, usage=usage, **kw), kw.pop("params", BillingParams()))


def test_cycle_running_total_ignores_year(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 10), 8), ("si_1b", T(2025, 1, 10), 8)])
    got = rows(m.usage_metrics, "product_used_at", "rolling_sum_quantity_in_billing_period", "billable_quantity")
    assert got == [(D(2024, 1, 10), 8, 0), (D(2025, 1, 10), 16, 6)]
    assert rows(m.fct_usage_monthly, "billing_month_year", "usage_quantity") == [("1/2024", 8), ("1/2025", 8)]


def test_period_rank_on_month_alone(spark):
    m = metered(spark, [("si_1b", T(2024, 12, 10), 1), ("si_1b", T(2025, 1, 10), 1)])
    assert rows(m.usage_metrics, "product_used_at", "billing_period_num_billing_periods") == [
        (D(2024, 12, 10), 2), (D(2025, 1, 10), 1)]


def test_first_day_overage_is_not_billed(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 2), 15), ("si_1b", T(2024, 1, 3), 3)])
    assert rows(m.usage_metrics, "product_used_at", "billable_quantity") == [(D(2024, 1, 2), 0), (D(2024, 1, 3), 3)]


def test_first_day_overage_billed_when_asked(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 2), 15), ("si_1b", T(2024, 1, 3), 3)])
    df = ledgers.usage_day_metrics(m.usage_by_day, m.dim_product, bill_first_day=True)
    assert rows(df, "product_used_at", "billable_quantity") == [(D(2024, 1, 2), 5), (D(2024, 1, 3), 3)]


def test_year_aware_cycles_renew_allowance(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 10), 8), ("si_1b", T(2025, 1, 10), 8)])
    df = ledgers.usage_day_metrics(m.usage_by_day, m.dim_product, year_aware=True)
    assert rows(df, "product_used_at", "rolling_sum_quantity_in_billing_period", "billing_period_num_billing_periods",
                "billable_quantity") == [(D(2024, 1, 10), 8, 1, 0), (D(2025, 1, 10), 8, 2, 0)]


def _due_dates(spark, usage_day, start=D(2024, 1, 1), report_from=D(2024, 2, 1), report_to=D(2024, 5, 31)):
    params = BillingParams(report_from=report_from, report_to=report_to)
    m = BillingModel(raw_tables(spark, subscriptions=[("sub_1", "cus_1", start)],
                                usage=[("si_1b", T(usage_day.year, usage_day.month, usage_day.day), 1)]), params)
    return [r[0] for r in rows(reports.usage_due_pairs(m.usage_metrics, params), "report_date")]


def test_text_dueness_same_month(spark):
    assert _due_dates(spark, D(2024, 2, 10)) == [D(2024, 2, 15), D(2024, 3, 15), D(2024, 4, 15), D(2024, 5, 15)]
    assert D(2024, 3, 15) not in _due_dates(spark, D(2024, 3, 10))


def test_text_dueness_two_digit_months(spark):
    due = _due_dates(spark, D(2024, 8, 10), report_from=D(2024, 9, 1), report_to=D(2024, 10, 31))
    assert due == [D(2024, 9, 15)]


def test_other_month_usage_always_due(spark):
    assert D(2024, 3, 15) in _due_dates(spark, D(2024, 3, 10), start=D(2024, 1, 20))


def _plan_dates(spark, start, horizon, interval_count=1, usage=()):
    params = BillingParams(plan_horizon=horizon)
    raw = raw_tables(spark, subscriptions=[("sub_1", "cus_1", start)],
                     products=[("prod_101", "month", interval_count, "plan", 50000),
                               ("prod_102", "month", 1, "reports", None)], usage=usage)
    m = BillingModel(raw, params)
    return sorted(r[0] for r in m.plan_ledger.select("billing_date").collect())


def test_month_end_clamp_sticks(spark):
    assert _plan_dates(spark, D(2024, 1, 31), D(2024, 5, 1)) == [
        D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 29), D(2024, 4, 29)]


def test_start_after_horizon_keeps_first_charge(spark):
    assert _plan_dates(spark, D(2024, 5, 1), D(2024, 6, 1)) == [D(2024, 5, 1)]
    assert _plan_dates(spark, D(2024, 7, 1), D(2024, 6, 1)) == [D(2024, 7, 1)]


def test_plan_usage_duplicates_charges(spark):
    usage = [("si_1a", T(2024, 1, 5), 1), ("si_1a", T(2024, 2, 5), 1)]
    assert _plan_dates(spark, D(2024, 1, 1), D(2024, 3, 1), usage=usage) == [
        D(2024, 1, 1), D(2024, 1, 1), D(2024, 2, 1), D(2024, 2, 1)]
    assert _plan_dates(spark, D(2024, 1, 1), D(2024, 6, 1), interval_count=3, usage=usage) == [
        D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1), D(2024, 5, 1)]


def test_anchored_schedule_steps_from_start(spark):
    m = BillingModel(raw_tables(spark, subscriptions=[("sub_1", "cus_1", D(2024, 1, 31))]))
    got = [r[0] for r in rows(ledgers.plan_ledger_anchored(m.plan_items), "billing_date")]
    assert got == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30), D(2024, 5, 31)]


def test_report_rows_only_with_due_usage_and_null_balance_without_payment(spark):
    raw = raw_tables(spark, customers=[("cus_1", "Acme Test Co"), ("cus_2", "Idle Test Co")],
                     subscriptions=[("sub_1", "cus_1", D(2024, 1, 1)), ("sub_2", "cus_2", D(2024, 1, 1))],
                     items=[("si_1a", "sub_1", "prod_101"), ("si_1b", "sub_1", "prod_102"),
                            ("si_2a", "sub_2", "prod_101")],
                     usage=[("si_1b", T(2024, 1, 2), 5), ("si_1b", T(2024, 1, 3), 20)])
    m = BillingModel(raw)
    got = rows(m.balance_report, "report_date", "customer_name", "total_overdue_balance")
    assert [r[1] for r in got] == ["Acme Test Co"] * 4
    assert all(r[2] is None for r in got)


def test_allowance_and_price_are_independent_maxima(spark):
    m = metered(spark, [], tiers=[("prod_102", 10, 0), ("prod_102", 50, 300), ("prod_102", None, 200)])
    assert rows(m.dim_product.where("product_id = 102"), "max_billing_amount", "unit_cost_dollars") == [
        (50, Decimal("3.00"))]


def test_metered_product_without_band_bills_nothing(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 2), 50), ("si_1b", T(2024, 1, 3), 50)], tiers=[])
    assert [r[0] for r in rows(m.usage_metrics, "billable_quantity")] == [0, 0]


def test_same_day_payments_only_last_matches(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 4), 1), ("si_1b", T(2024, 1, 5), 1)],
                payments=[("pay_1", "sub_1", "cus_1", D(2024, 1, 5), 500), ("pay_2", "sub_1", "cus_1", D(2024, 1, 5), 700)])
    assert rows(m.usage_ledger, "product_used_at", "rolling_sum_payment", "last_payment_date", "next_payment_date") == [
        (D(2024, 1, 4), None, None, None), (D(2024, 1, 5), Decimal("12.00"), D(2024, 1, 5), None)]


def test_payment_interval_and_undated_payment_last(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 5), 1), ("si_1b", T(2024, 2, 1), 1)],
                payments=[("pay_1", "sub_1", "cus_1", None, 500), ("pay_2", "sub_1", "cus_1", D(2024, 1, 5), 700),
                          ("pay_3", "sub_1", "cus_1", D(2024, 2, 1), 100)])
    assert rows(m.usage_ledger, "product_used_at", "rolling_sum_payment", "next_payment_date") == [
        (D(2024, 1, 5), Decimal("7.00"), D(2024, 2, 1)), (D(2024, 2, 1), Decimal("8.00"), None)]
    iv = rows(ledgers.payment_intervals(m.fct_payment), "payment_id", "rolling_sum_payment", "next_payment_date")
    assert iv == [(1, Decimal("13.00"), None), (2, Decimal("7.00"), D(2024, 2, 1)), (3, Decimal("8.00"), None)]


def test_report_cutoff_is_strict(spark):
    m = metered(spark, [], payments=[("pay_1", "sub_1", "cus_1", D(2024, 2, 15), 1000)])
    got = rows(reports.paid_to_date(m.fct_payment), "report_date", "total_payment_completed")
    assert got[0] == (D(2024, 3, 15), Decimal("10.00"))


def test_totals_hold_until_the_next_one(spark):
    paid = [("pay_1", "sub_1", "cus_1", D(2024, 1, 2), 1000), ("pay_2", "sub_1", "cus_1", D(2024, 3, 20), None),
            ("pay_3", "sub_1", "cus_1", D(2024, 4, 20), 500), ("pay_4", "sub_2", "cus_2", D(2024, 3, 20), None)]
    got = rows(reports.paid_to_date(metered(spark, [], payments=paid).fct_payment), "customer_id", "report_date", "total_payment_completed")
    assert got == [(1, D(2024, 2, 15), Decimal("10.00")), (1, D(2024, 3, 15), Decimal("10.00")), (1, D(2024, 4, 15), Decimal("10.00")),
                   (1, D(2024, 5, 15), Decimal("15.00")), (2, D(2024, 4, 15), None), (2, D(2024, 5, 15), None)]


@pytest.mark.parametrize("customer, balance", [("cus_1", "500.00"), (None, None)])
def test_parts_without_a_customer_make_no_balance(spark, customer, balance):
    m = metered(spark, [("si_1b", T(2024, 1, 2), 5)], subscriptions=[("sub_1", customer, D(2024, 2, 1))],
                payments=[("pay_1", "sub_1", customer, D(2024, 1, 3), 0)])
    report = reports.balance_report_by_customer(m.report_metrics, m.plan_ledger, m.fct_payment, m.dim_customer)
    assert rows(report, "report_date", "total_overdue_balance")[0] == (D(2024, 2, 15), balance and Decimal(balance))


def test_repeated_events_add_up_in_one_day(spark):
    m = metered(spark, [("si_1b", T(2024, 1, 2), 2), ("si_1b", T(2024, 1, 2), 2)])
    assert rows(m.usage_by_day, "product_used_at", "quantity") == [(D(2024, 1, 2), 4)]


def test_share_sums_items_over_one_items_total(spark):
    raw = raw_tables(spark, items=[("si_1b", "sub_1", "prod_102"), ("si_1c", "sub_1", "prod_102")],
                     tiers=[("prod_102", 1, 0), ("prod_102", None, 300)],
                     usage=[(i, T(2024, 1, d), q) for i in ("si_1b", "si_1c") for d, q in ((2, 1), (3, 9))])
    m = BillingModel(raw)
    got = rows(reports.billable_share_to_date(m.usage_metrics), "report_date", "percent_reports_billable")
    assert got[0] == (D(2024, 2, 15), Decimal("180.00"))


def test_cycle_uses_raw_day_numbers(spark):
    m = metered(spark, [("si_1b", T(2024, 2, 29), 1), ("si_1b", T(2024, 3, 30), 1), ("si_1b", T(2024, 3, 31), 1)],
                subscriptions=[("sub_1", "cus_1", D(2024, 1, 31))])
    assert [r[1] for r in rows(m.usage_by_day, "product_used_at", "billing_month")] == [1, 2, 3]
    m = metered(spark, [("si_1b", T(2024, 1, 2), 1)], subscriptions=[("sub_1", "cus_1", D(2024, 1, 5))])
    assert rows(m.fct_usage_monthly, "billing_month_year") == [("12/2023",)]


def test_prefix_removed_once_and_bad_id_fails(spark):
    m = metered(spark, [("si_si_1b", T(2024, 1, 2), 1)])
    assert rows(m.stg_usage, "subscription_item_id") == [("si_1b",)]
    bad = BillingModel(raw_tables(spark, customers=[("cus_x", "Broken Test Co")]))
    with pytest.raises(PySparkException):
        bad.stg_customer.collect()


def test_percent_rounds_exactly_and_zero_total_is_null(spark):
    from cyclebook.functions.money import rounded_percent

    df = spark.createDataFrame([(23, 160), (1, 0), (-23, 160), (1, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("14.38"), None, Decimal("-14.38"), Decimal("33.33"), Decimal("66.67")]


def test_cents_convert_exactly(spark):
    m = metered(spark, [], payments=[("pay_1", "sub_1", "cus_1", D(2024, 1, 5), 157362),
                                     ("pay_2", "sub_1", "cus_1", D(2024, 1, 6), -5)])
    assert rows(m.fct_payment, "payment_id", "amount") == [(1, Decimal("1573.62")), (2, Decimal("-0.05"))]


def test_calendar_includes_both_ends(spark):
    from cyclebook.plans.marts import dim_calendar

    assert dim_calendar(spark, D(2024, 2, 28), D(2024, 3, 1)).count() == 3


def test_report_dates_follow_parameters():
    assert BillingParams().report_dates() == [dt.date(2024, m, 15) for m in (2, 3, 4, 5)]
    assert len(BillingParams(report_from=D(2023, 1, 1), report_to=D(2024, 12, 31)).report_dates()) == 24
