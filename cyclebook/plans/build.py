"""The full build: every staging view, mart, ledger and the balance report from the
seven raw exports, in dependency order.

Marts and ledgers are stored as versioned tables (see ``VersionedTable``) and every
later step reads the stored tables back, so each step's lineage starts at its inputs
on shared storage and a lost executor only recomputes the current step. Staging results
and the report are published as temporary views. A rerun writes new versions of all
tables. They become current one after the other once all are written and the stored
ledger reconciles with the raw events; a run that stops or fails before that leaves the
previous versions of all tables in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclebook.config import BillingParams
from cyclebook.plans import analytics, ledgers, marts, reports, staging
from cyclebook.sources.store import VersionedTable
from cyclebook.sources.tables import RawTables

STORED_TABLES = ["dim_customer", "dim_product", "fct_payment", "fct_subscription", "usage_day_totals",
                 "fct_usage_monthly", "plan_ledger", "usage_ledger"]
STAGING_VIEWS = ["stg_customer", "stg_payment", "stg_product", "stg_subscription", "stg_tier", "stg_usage"]


def stored_table(spark: SparkSession, out_folder: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_folder.rstrip('/')}/{name}")


def full_build(spark: SparkSession, raw: RawTables, out_folder: str, params: BillingParams = BillingParams(),
               check_reconciliation: bool = True) -> DataFrame:
    """Build everything and return the balance report (also published as a view)."""

    written: dict[str, dict] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        table = stored_table(spark, out_folder, name)
        written[name] = table.write(df)
        return table.rows(written[name])

    stg = {
        "stg_customer": staging.stg_customer(raw.customer_accounts),
        "stg_payment": staging.stg_payment(raw.payments),
        "stg_product": staging.stg_product(raw.products),
        "stg_subscription": staging.stg_subscription(raw.subscription_items, raw.subscriptions, raw.subscriptions.count()),
        "stg_tier": staging.stg_tier(raw.price_tiers),
        "stg_usage": staging.stg_usage(raw.usage_records),
    }
    for name, df in stg.items():
        df.createOrReplaceTempView(name)
    marts.dim_calendar(spark, params.calendar_from, params.calendar_to).createOrReplaceTempView("dim_calendar")

    dim_customer = store("dim_customer", marts.dim_customer(stg["stg_customer"]))
    dim_product = store("dim_product", marts.dim_product(stg["stg_product"], stg["stg_tier"]))
    fct_payment = store("fct_payment", marts.fct_payment(stg["stg_payment"]))
    fct_subscription = store("fct_subscription", marts.fct_subscription(stg["stg_subscription"]))
    # Usage events are read once: their item-day totals are stored, and the monthly fact
    # and the ledger both start from that much smaller table.
    day_totals = store("usage_day_totals", marts.usage_day_totals(stg["stg_usage"], stg["stg_usage"].count()))
    rows = day_totals.count() + fct_payment.count()
    by_day = marts.attach_items(day_totals, fct_subscription, rows)
    fct_usage_monthly = store("fct_usage_monthly", marts.fct_usage_monthly(by_day))

    plan_ledger = store("plan_ledger", ledgers.plan_ledger(
        ledgers.plan_items(fct_subscription, dim_product), fct_usage_monthly, params))
    # Stored by customer and day, as payments were carried along, so that its rows don't move again.
    usage_ledger = store("usage_ledger", ledgers.usage_ledger(
        by_day, dim_product, fct_payment, params, ledgers.busy_customers(fct_subscription), rows))

    if check_reconciliation:
        # Reads the raw events again on purpose: what is stored is checked against an
        # independent pass.
        analytics.assert_reconciled(analytics.ledger_reconciliation(
            stg["stg_usage"], fct_subscription, fct_usage_monthly, usage_ledger))
    for name, content in written.items():
        table = stored_table(spark, out_folder, name)
        table.publish(content)
        table.rows(content).createOrReplaceTempView(name)

    report = reports.balance_report(usage_ledger, plan_ledger, fct_payment, dim_customer, params, rows)
    report.createOrReplaceTempView("balance_report")
    return report
