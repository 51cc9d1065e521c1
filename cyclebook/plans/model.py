"""Wiring of the billing jobs over one set of raw exports.

``BillingModel`` builds each staging result, mart, ledger and report once, lazily, from
the raw tables and hands the same DataFrame to every consumer, so Spark can reuse the
shuffles of a shared input inside one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.plans import ledgers, marts, reports, staging
from cyclebook.session import scratch_path
from cyclebook.sources.store import VersionedTable
from cyclebook.sources.tables import RawTables, read_raw_tables


class BillingModel:
    """All jobs over one set of raw exports.

    Jobs that need usage in one place read the events as they are. Those that need it in several
    (the balance reports need it for usage charges and for plan charges) are better built from
    ``one_pass``. With ``store_day_totals`` set, usage is reduced to item-day totals once and
    stored below the session's checkpoint folder, and all jobs of the model start from that table;
    this pays when several jobs run over large inputs.
    """

    def __init__(self, raw: RawTables, params: BillingParams = BillingParams(), store_day_totals: bool = False,
                 share_day_totals: bool = False):
        self.raw = raw
        self.params = params
        self.store_day_totals = store_day_totals
        self.share_day_totals = share_day_totals

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, params: BillingParams = BillingParams(),
                    store_day_totals: bool = False) -> "BillingModel":
        return cls(read_raw_tables(spark, folder), params, store_day_totals)

    @cached_property
    def one_pass(self) -> "BillingModel":
        """The same jobs, each reading usage once for all places that need it."""
        if self.store_day_totals or self.share_day_totals:
            return self
        return BillingModel(self.raw, self.params, share_day_totals=True)

    @cached_property
    def rows(self) -> int:
        """Usage events and payments; their files know how many they hold."""
        return self.raw.usage_records.count() + self.raw.payments.count()

    # staging
    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.raw.customer_accounts)

    @cached_property
    def stg_payment(self) -> DataFrame:
        return staging.stg_payment(self.raw.payments)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw.products)

    @cached_property
    def stg_subscription(self) -> DataFrame:
        return staging.stg_subscription(self.raw.subscription_items, self.raw.subscriptions, self.raw.subscriptions.count())

    @cached_property
    def stg_tier(self) -> DataFrame:
        return staging.stg_tier(self.raw.price_tiers)

    @cached_property
    def stg_usage(self) -> DataFrame:
        return staging.stg_usage(self.raw.usage_records)

    # marts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customer)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_product, self.stg_tier)

    @cached_property
    def fct_payment(self) -> DataFrame:
        return marts.fct_payment(self.stg_payment)

    @cached_property
    def fct_subscription(self) -> DataFrame:
        return marts.fct_subscription(self.stg_subscription)

    @cached_property
    def usage_day_totals(self) -> DataFrame:
        if self.share_day_totals:
            return marts.shared_day_totals(self.stg_usage, self.rows)
        totals = marts.usage_day_totals(self.stg_usage, self.rows)
        if not self.store_day_totals:
            return totals
        table = VersionedTable(totals.sparkSession, scratch_path(totals.sparkSession, "usage-day-totals"))
        table.commit(totals)
        return table.read()

    def _attach_items(self, totals: DataFrame, subscriptions: DataFrame) -> DataFrame:
        """Shared totals are dealt out by item already."""
        return marts.attach_items(totals, subscriptions, 0 if self.share_day_totals else self.rows)

    @cached_property
    def usage_by_day(self) -> DataFrame:
        return self._attach_items(self.usage_day_totals, self.stg_subscription)

    @cached_property
    def usage_cycles(self) -> DataFrame:
        return marts.usage_cycles(self.stg_usage, self.stg_subscription)

    @cached_property
    def fct_usage_monthly(self) -> DataFrame:
        return marts.fct_usage_monthly(self.usage_by_day)

    def dim_calendar(self, spark: SparkSession) -> DataFrame:
        return marts.dim_calendar(spark, self.params.calendar_from, self.params.calendar_to)

    # ledgers
    @cached_property
    def usage_metrics(self) -> DataFrame:
        return ledgers.usage_day_metrics(self.usage_by_day, self.dim_product)

    @cached_property
    def usage_ledger(self) -> DataFrame:
        return ledgers.usage_ledger(self.usage_by_day, self.dim_product, self.fct_payment, self.params,
                                    ledgers.busy_customers(self.stg_subscription), self.rows)

    @cached_property
    def plan_items(self) -> DataFrame:
        return ledgers.plan_items(self.fct_subscription, self.dim_product)

    @cached_property
    def plan_usage_monthly(self) -> DataFrame:
        """The monthly usage fact of plan items. Few events are theirs, so where usage isn't
        reduced already the others are left out before anything is added up."""
        subscriptions = self.stg_subscription.join(self.plan_items.select(ledgers.ITEM), ledgers.ITEM, "left_semi")
        if self.store_day_totals or self.share_day_totals:
            totals = self.usage_day_totals
        else:
            totals = marts.usage_day_totals(self.stg_usage.join(subscriptions.select(ledgers.ITEM), ledgers.ITEM, "left_semi"))
        return marts.fct_usage_monthly(self._attach_items(totals, subscriptions))

    @cached_property
    def plan_ledger(self) -> DataFrame:
        return ledgers.plan_ledger(self.plan_items, self.plan_usage_monthly, self.params)

    # reports (built from the ledger's usage columns; payment state is not needed)
    @cached_property
    def report_metrics(self) -> DataFrame:
        """Usage metrics up to the last report date. No value of a day depends on later
        days, so later events are left out: at the scan, where no other place needs them."""
        last = F.lit(max(self.params.report_dates()))
        if self.store_day_totals or self.share_day_totals:
            totals = self.usage_day_totals.where(F.col("product_used_at") < last)
        else:
            totals = marts.usage_day_totals(self.stg_usage.where(F.col("product_used_at") < last), self.rows)
        return ledgers.usage_day_metrics(self._attach_items(totals, self.stg_subscription), self.dim_product)

    @cached_property
    def report_usage_parts(self) -> DataFrame:
        return reports.usage_report_parts(self.report_metrics, self.params)

    @cached_property
    def balance_report(self) -> DataFrame:
        m = self.one_pass
        return reports.balance_report(m.report_metrics, m.plan_ledger, m.fct_payment, m.dim_customer, m.params, m.rows)
