"""Entry points: one function per billing job, each taking a Spark session and the
folder that holds the seven raw exports as Parquet files, and returning a DataFrame.

Jobs that publish or store results (the full build, CSV loading, streams and
incremental merges) live in ``cyclebook.plans.build``, ``cyclebook.sources.csv`` and
``cyclebook.streaming``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook import streaming
from cyclebook.config import ALL_MONTHS, BillingParams
from cyclebook.functions.ids import CUSTOMER, id_to_int
from cyclebook.plans import accounting, analytics, corrections, invoices, ledgers, quality, reports
from cyclebook.plans.model import BillingModel
from cyclebook.session import table_path
from cyclebook.sources.store import VersionedTable
from cyclebook.sources.tables import read_raw_tables


def _model(spark: SparkSession, folder: str, params: BillingParams = BillingParams()) -> BillingModel:
    return BillingModel.from_folder(spark, folder, params)


def _stored(name: str, result: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Store a result as the current version of its table and return the stored rows."""
    spark = result.sparkSession
    rows = result.repartitionByRange(*order) if order else result
    table = VersionedTable(spark, table_path(spark, name))
    stored = table.rows(table.commit(rows, sort_within=list(order)))
    return stored.orderBy(*order) if order else stored


# staging and marts
def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_customer


def stg_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_payment


def stg_product(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_product


def stg_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_subscription


def stg_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_tier


def stg_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_usage


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("dim_customer", _model(spark, folder).dim_customer)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("dim_product", _model(spark, folder).dim_product)


def fct_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("fct_payment", _model(spark, folder).fct_payment)


def fct_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("fct_subscription", _model(spark, folder).fct_subscription)


def fct_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("fct_usage_monthly", _model(spark, folder).fct_usage_monthly)


def usage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).usage_cycles


def usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).usage_by_day


# usage ledger and its parts
def running_usage_in_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_usage_in_cycle(_model(spark, folder).usage_metrics)


def running_usage_total(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_usage_total(_model(spark, folder).usage_metrics)


def billing_period_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.billing_period_rank(_model(spark, folder).usage_metrics)


def daily_billable_delta(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_billable_delta(_model(spark, folder).usage_metrics)


def payment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.payment_intervals(_model(spark, folder).fct_payment)


def asof_join_payments(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return ledgers.asof_join_payments(m.usage_by_day, m.fct_payment, m.params, ledgers.busy_customers(m.stg_subscription), m.rows)


def usage_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The daily usage ledger, stored and returned in order of item and day."""
    return _stored("usage_ledger", _model(spark, folder).usage_ledger, ("subscription_item_id", "product_used_at"))


def usage_ledger_year_aware(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.usage_ledger_year_aware(
        ledgers.usage_day_metrics(m.usage_by_day, m.dim_product, year_aware=True))


def usage_ledger_bill_first_day(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.usage_ledger_bill_first_day(
        ledgers.usage_day_metrics(m.usage_by_day, m.dim_product, bill_first_day=True))


# plan ledger and its parts
def plan_items(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).plan_items


def monthly_schedule(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return ledgers.monthly_schedule(m.plan_items, m.params)


def plan_usage_fanout(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return ledgers.plan_usage_fanout(m.plan_items, m.plan_usage_monthly)


def plan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("plan_ledger", _model(spark, folder).plan_ledger)


def plan_ledger_anchored(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return ledgers.plan_ledger_anchored(m.plan_items, m.params)


# report parts and reports
def usage_due_pairs(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.usage_due_pairs(m.report_metrics, m.params)


def usage_due_to_date(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.usage_due_to_date(m.report_metrics, m.params)


def billable_share_to_date(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.billable_share_to_date(m.report_metrics, m.params)


def plan_due_to_date(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.plan_due_to_date(m.plan_ledger, m.params)


def paid_to_date(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.paid_to_date(m.fct_payment, m.params)


def balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The balance report, also published as the temporary view ``balance_report``."""
    report = _model(spark, folder).balance_report
    report.createOrReplaceTempView("balance_report")
    return report


def balance_report_cycle_close(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return reports.balance_report_by_customer(m.report_metrics, m.plan_ledger, m.fct_payment, m.dim_customer,
                                              m.params, due_rule="cycle_close", rows=m.rows)


def balance_report_complete(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return reports.balance_report_complete(m.report_metrics, m.plan_ledger, m.fct_payment, m.dim_customer, m.params)


def balance_report_all_months(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS).one_pass
    return reports.balance_report_by_customer(m.report_metrics, m.plan_ledger, m.fct_payment, m.dim_customer,
                                              m.params, rows=m.rows)


# analyses and checks
def billing_cycle_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.billing_cycle_bounds(_model(spark, folder).usage_by_day)


def overage_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.overage_by_cycle(m.usage_by_day, m.dim_product)


def tier_bands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tier_bands(read_raw_tables(spark, folder).price_tiers)


def graduated_usage_charges(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.graduated_usage_charges(m.usage_by_day, m.stg_product, m.dim_product, m.raw.price_tiers)


def usage_before_start(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.usage_before_start(m.stg_usage, m.stg_subscription)


def usage_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.usage_anomalies(_model(spark, folder).usage_by_day)


def usage_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.usage_duplicates(read_raw_tables(spark, folder).usage_records)


def top_usage_items(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_usage_items(read_raw_tables(spark, folder).usage_records)


def customer_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.customer_usage_monthly(m.fct_usage_monthly, m.fct_subscription)


def approx_active_items_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_active_items_by_month(read_raw_tables(spark, folder).usage_records)


def approx_cycle_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.approx_cycle_usage_quantiles(m.fct_usage_monthly, m.fct_subscription)


def billable_usage_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.billable_usage_by_product(_model(spark, folder).usage_metrics)


def plan_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.plan_revenue_by_product(_model(spark, folder).plan_ledger)


def consolidated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return analytics.consolidated_ledger(analytics.ledger_entries(m.plan_ledger, m.usage_metrics, m.fct_payment), m.rows)


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return analytics.monthly_revenue_summary(
        analytics.ledger_entries(m.plan_ledger, m.usage_metrics, m.fct_payment))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return analytics.ledger_reconciliation(m.stg_usage, m.stg_subscription, m.fct_usage_monthly, m.usage_ledger)


def key_orphan_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per check; the failing rows are stored as a quarantine table below the
    checkpoint folder, and the counts are read from it."""
    quarantine = VersionedTable(spark, table_path(spark, "quarantine"))
    found = quarantine.commit(quality.quarantine_rows(read_raw_tables(spark, folder)))
    return quality.key_orphan_checks(quarantine.rows(found))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that fail a key, reference or format check, with the check."""
    return quality.quarantine_rows(read_raw_tables(spark, folder))


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.usage_forecast(m.usage_by_day, m.dim_product)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analytics.forecast_backtest(m.usage_by_day, m.dim_product)


def receivable_aging(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return analytics.receivable_aging(m.plan_ledger, m.report_metrics, m.fct_payment, m.params, m.rows)


# invoices, revenue and balances, with plan charges scheduled to the start of 2025
def _invoice_lines(m: BillingModel) -> DataFrame:
    return invoices.customer_invoices(ledgers.anchored_charges(m.plan_items, m.params),
                                      analytics.cycle_charges(m.usage_by_day, m.dim_product), m.params)


def customer_invoices(spark: SparkSession, folder: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Bill the given (year, month) pairs, or all, and return the stored invoice lines."""
    table = VersionedTable(spark, table_path(spark, "customer_invoices"))
    invoices.bill_months(table, _invoice_lines(_model(spark, folder, ALL_MONTHS)), months)
    return table.read()


def invoice_settlement(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS)
    return invoices.invoice_settlement(_invoice_lines(m), m.fct_payment, m.rows)


def plan_revenue_recognition(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS)
    return invoices.plan_revenue_recognition(ledgers.anchored_charges(m.plan_items, m.params))


def customer_balance_timeline(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS).one_pass
    return invoices.customer_balance_timeline(analytics.ledger_entries(m.plan_ledger, m.usage_metrics, m.fct_payment), m.params)


def paying_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS)
    first = m.raw.subscriptions.groupBy(id_to_int("customer_id", CUSTOMER).alias("customer_id")).agg(F.min("subscription_date").alias("started_on"))
    return invoices.paying_customer_cohorts(first, m.fct_payment, m.params)


def plan_overbilling_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    once = ledgers.plan_ledger(m.plan_items, m.plan_usage_monthly.limit(0), m.params)
    return invoices.plan_overbilling_by_product(m.plan_ledger, once, ledgers.plan_ledger_anchored(m.plan_items, m.params))


def general_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store the double-entry ledger, if it balances, and return its rows."""
    m = _model(spark, folder, ALL_MONTHS)
    ledger = accounting.general_ledger(_invoice_lines(m), ledgers.anchored_charges(m.plan_items, m.params), m.fct_payment, m.rows)
    return accounting.store_ledger(VersionedTable(spark, table_path(spark, "general_ledger")), ledger)


def recurring_revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS)
    return accounting.recurring_revenue_movements(m.plan_items, _invoice_lines(m), m.params)


# corrections and price simulation
def resent_usage_credits(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder, ALL_MONTHS)
    return corrections.resent_usage_credits(m.raw.usage_records, m.stg_subscription, m.dim_product, m.params)


def usage_misbilling_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).one_pass
    return corrections.usage_misbilling_by_product(
        m.usage_metrics, analytics.cycle_charges(m.usage_by_day, m.dim_product),
        analytics.graduated_usage_charges(m.usage_by_day, m.stg_product, m.dim_product, m.raw.price_tiers))


def metered_repricing(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return corrections.metered_repricing(analytics.cycle_charges(m.usage_by_day, m.dim_product), m.dim_product)


# stored results and streams; each has a fixed place below the session's checkpoint folder
def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every table and the report; the tables replace those of the run before, and those that
    jobs for single tables store."""
    from cyclebook.plans.build import full_build as build
    return build(spark, read_raw_tables(spark, folder), table_path(spark, ""))


def _stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """Where the stream over a folder keeps its results and its progress, so that the next run
    goes on where this one stops."""
    root = table_path(spark, f"{name}-{zlib.crc32(folder.encode()):08x}")
    return f"{root}/totals", f"{root}/checkpoint"


def usage_stream_cycle_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, progress = _stream_paths(spark, "usage_cycle_totals", folder)
    m = _model(spark, folder)
    streaming.run_to_completion(streaming.usage_cycle_totals_stream(
        spark, f"{folder}/usage_records*.parquet", m.stg_subscription, out, progress))
    return VersionedTable(spark, out).read()


def usage_stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, progress = _stream_paths(spark, "usage_daily_totals", folder)
    streaming.run_to_completion(streaming.usage_daily_totals_stream(spark, f"{folder}/usage_records*.parquet", out, progress))
    return VersionedTable(spark, out).read()


def payment_stream_paid_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, progress = _stream_paths(spark, "payment_paid_totals", folder)
    streaming.run_to_completion(streaming.payment_paid_totals_stream(spark, f"{folder}/payments*.parquet", out, progress))
    return VersionedTable(spark, out).read()


def allowance_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Billing cycles in which an item's usage reaches its free allowance, kept current as usage
    arrives; late events and corrections can move or withdraw an alert."""
    out, progress = _stream_paths(spark, "allowance_alerts", folder)
    m = _model(spark, folder)
    streaming.run_to_completion(streaming.allowance_alert_stream(
        spark, f"{folder}/usage_records*.parquet", m.stg_subscription, m.dim_product, out, progress))
    return VersionedTable(spark, out).read()
