"""Invoices, their settlement, month-end revenue and balances.

Everything starts from amounts per item and cycle, customer and day, or charge, so hot
items and customers are already reduced to at most a row per day before a window sees them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import billing_cycle_end, billing_cycle_start
from cyclebook.functions.money import MONEY_SUM, rounded_percent
from cyclebook.operators.tasks import in_bounded_tasks
from cyclebook.sources.store import VersionedTable

INVOICE = ["customer_id", "invoice_year", "invoice_month"]


def customer_invoices(anchored_charges: DataFrame, cycle_charges: DataFrame, params: BillingParams) -> DataFrame:
    """One row per invoice line: plan charges by their date, and usage cycles by their last
    day once that is before the horizon. Lines without an amount are left out."""
    year, month = F.col("billing_year"), F.col("billing_month")
    start = F.col("subscription_start_date")
    usage = (cycle_charges
             .withColumn("service_start", billing_cycle_start(year, month, start))
             .withColumn("service_end", billing_cycle_end(year, month, start))
             .where(F.col("service_end") < F.lit(params.plan_horizon))
             .withColumns({"line_type": F.lit("usage"), "billed_on": F.col("service_end"), "units": F.col("billable_units"),
                           "amount": F.col("usage_charge")}))
    plan = anchored_charges.withColumns({
        "line_type": F.lit("plan"), "billed_on": F.col("billing_date"), "service_start": F.col("billing_date"),
        "service_end": F.date_sub("next_billing_date", 1), "units": F.lit(None).cast("long"),
        "amount": F.col("unit_cost_dollars")})
    columns = ["customer_id", F.year("billed_on").alias("invoice_year"), F.month("billed_on").alias("invoice_month"), "line_type",
               "subscription_item_id", "product_id", "service_start", "service_end", "units",
               F.col("amount").cast(MONEY_SUM).alias("amount")]
    return plan.select(*columns).unionByName(usage.select(*columns)).where(F.col("amount").isNotNull())


def bill_months(table: VersionedTable, lines: DataFrame, months: list[tuple[int, int]] | None = None) -> None:
    """Store the lines of the given (year, month) pairs in place of those the table holds for
    them, and leave its other months as they are. Without ``months``, all are billed."""
    month = F.concat_ws("-", "invoice_year", "invoice_month")
    chosen = None if months is None else [f"{y}-{m}" for y, m in months]
    table.commit(lines if chosen is None else lines.where(month.isin(chosen)), sort_within=["customer_id"], cell=month, touched=chosen)


def invoice_settlement(invoices: DataFrame, fct_payment: DataFrame, rows: int = 0) -> DataFrame:
    """What is open of every invoice and when it was paid; payments settle the oldest first.

    An invoice is settled from the day on which the customer's payments reach all that was
    invoiced up to it and never fall below that again. ``rows`` is about the number of invoices
    and payments.
    """
    totals = invoices.groupBy(*INVOICE).agg(F.sum("amount").cast(MONEY_SUM).alias("invoice_total"))
    totals = in_bounded_tasks(totals, rows, "customer_id").withColumn("invoice_date", F.last_day(F.make_date("invoice_year", "invoice_month", F.lit(1))))
    oldest_first = Window.partitionBy("customer_id").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.withColumn("invoiced", F.sum("invoice_total").over(oldest_first))

    days = (fct_payment.where(F.col("payment_date").isNotNull()).groupBy("customer_id", "payment_date")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    by_day = Window.partitionBy("customer_id").orderBy("payment_date")
    days = in_bounded_tasks(days, rows, "customer_id").withColumn("paid", F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    # The least that is paid on this or any later day.
    days = days.withColumn("lasting", F.min("paid").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    paid = days.groupBy("customer_id").agg(F.sum("amount").alias("all_paid"), F.min("paid").alias("least"),
                                           F.collect_list(F.struct("payment_date", "lasting")).alias("days"))

    zero = F.lit(0).cast(MONEY_SUM)
    reached = F.array_min(F.transform(F.filter("days", lambda d: d["lasting"] >= F.col("invoiced")), lambda d: d["payment_date"]))
    at_once = (F.col("invoice_total") <= 0) | (F.least(F.coalesce("least", zero), zero) >= F.col("invoiced"))
    settled = F.when(at_once, F.col("invoice_date")).when(reached.isNotNull(), F.greatest(reached, "invoice_date"))
    still_open = F.least(F.greatest(F.col("invoiced") - F.coalesce("all_paid", zero), zero), F.col("invoice_total"))
    return (totals.join(paid, "customer_id", "left")
            .select(*INVOICE, "invoice_total", F.greatest(still_open, zero).cast(MONEY_SUM).alias("open_amount"),
                    settled.alias("settled_on"), F.datediff(settled, "invoice_date").alias("days_to_pay")))


def revenue_by_charge(anchored_charges: DataFrame) -> DataFrame:
    """Every priced plan charge in each month that it covers, with what is ``billed`` and
    ``earned`` there; a charge is earned evenly over its days, in whole cents."""
    days = F.datediff("next_billing_date", "billing_date")
    first = F.trunc("billing_date", "month")
    months = F.sequence(first, F.trunc(F.date_sub("next_billing_date", 1), "month"), F.expr("interval 1 month"))
    charges = (anchored_charges.where(F.col("unit_cost_dollars").isNotNull())
               .select("customer_id", "product_id", "billing_date", "unit_cost_dollars", days.cast("long").alias("days"), first.alias("first"),
                       (F.abs("unit_cost_dollars") * 100).cast("long").alias("cents"), F.explode(months).alias("month")))

    def earned_by(day: F.Column) -> F.Column:
        covered = F.greatest(F.least(F.datediff(day, "billing_date") + 1, F.col("days")), F.lit(0))
        # The whole cents of a day and the rest of them apart: no product exceeds a long.
        rest = F.col("cents") % F.col("days") * covered * 2 + F.col("days")
        return F.call_function("div", F.col("cents"), F.col("days")) * covered + F.call_function("div", rest, F.col("days") * 2)

    earned = (earned_by(F.last_day("month")) - earned_by(F.date_sub("month", 1))) * F.signum("unit_cost_dollars").cast("long")
    billed = F.when(F.col("month") == F.col("first"), F.col("unit_cost_dollars")).otherwise(0)
    return charges.select("customer_id", "product_id", "month", billed.alias("billed"), (earned.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY_SUM).alias("earned"))


def plan_revenue_recognition(anchored_charges: DataFrame) -> DataFrame:
    """Billed, earned and deferred plan revenue per product and month."""
    by_month = (revenue_by_charge(anchored_charges).groupBy("product_id", "month")
                .agg(F.sum("billed").cast(MONEY_SUM).alias("billed"), F.sum("earned").cast(MONEY_SUM).alias("earned")))
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.select("product_id", F.year("month").alias("revenue_year"), F.month("month").alias("revenue_month"), "billed",
                           "earned", F.sum(F.col("billed") - F.col("earned")).over(so_far).cast(MONEY_SUM).alias("deferred"))


def customer_balance_timeline(entries: DataFrame, params: BillingParams) -> DataFrame:
    """Every customer's balance at each month's end before the horizon, from the month of the
    first ledger entry on. A month without entries repeats the balance before it."""
    charges = F.sum(F.col("plan_charges") + F.col("usage_charges")).cast(MONEY_SUM)
    months = (entries.where(F.col("entry_date") < F.lit(params.plan_horizon))
              .groupBy("customer_id", F.trunc("entry_date", "month").alias("month"))
              .agg(charges.alias("charges"), F.sum("payments").cast(MONEY_SUM).alias("payments")))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    balance = F.sum(F.col("charges") - F.col("payments")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    until = F.add_months(F.coalesce(F.lead("month").over(by_month), F.lit(params.plan_horizon)), -1)
    filled = (months.withColumns({"balance": balance.cast(MONEY_SUM), "until": until})
              .select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at")))
    of_month = [F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).cast(MONEY_SUM).alias(c) for c in ("charges", "payments")]
    return filled.select("customer_id", F.last_day("at").alias("month_end"), *of_month, "balance")


def plan_overbilling_by_product(plan_ledger: DataFrame, single_ledger: DataFrame, anchored: DataFrame) -> DataFrame:
    """What the plan ledger bills beyond the anchored one, per product and month, and how much
    of it comes from items billed in several copies; ``single_ledger`` bills each item once."""
    parts = [df.select("product_id", F.year("billing_date").alias("billing_year"), F.month("billing_date").alias("billing_month"),
                       F.lit(kind).alias("kind"), F.coalesce("unit_cost_dollars", F.lit(0)).alias("price"))
             for kind, df in (("ledger", plan_ledger), ("single", single_ledger), ("anchored", anchored))]

    def amount(kind: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("price")).otherwise(0)).cast(MONEY_SUM)

    sums = (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("product_id", "billing_year", "billing_month")
            .agg(F.count_if(F.col("kind") == "ledger").alias("ledger_charges"), amount("ledger").alias("ledger_amount"),
                 F.count_if(F.col("kind") == "anchored").alias("anchored_charges"), amount("anchored").alias("anchored_amount"),
                 amount("single").alias("single_amount")))
    return (sums.where("ledger_charges > 0 or anchored_charges > 0")
            .withColumn("overbilled_amount", (F.col("ledger_amount") - F.col("anchored_amount")).cast(MONEY_SUM))
            .withColumn("fanout_amount", (F.col("ledger_amount") - F.col("single_amount")).cast(MONEY_SUM)).drop("single_amount"))


def paying_customer_cohorts(first_starts: DataFrame, payments: DataFrame, params: BillingParams) -> DataFrame:
    """Of the customers who started in the same month (``started_on`` per ``customer_id``), how
    many pay in each month from then to the horizon, and how much."""
    cohorts = first_starts.where(F.col("started_on").isNotNull()).select("customer_id", F.trunc("started_on", "month").alias("cohort_month"))
    paid = (payments.where(F.col("payment_date").isNotNull()).groupBy("customer_id", F.trunc("payment_date", "month").alias("month"))
            .agg(F.max(F.col("amount") > 0).alias("pays"), F.sum("amount").alias("amount"))
            .join(cohorts, "customer_id").groupBy("cohort_month", "month")
            .agg(F.count_if("pays").alias("paying"), F.sum("amount").alias("amount")))
    last = F.add_months(F.lit(params.plan_horizon), -1)
    months = (cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size")).where(F.col("cohort_month") <= last)
              .select("*", F.posexplode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("months_since_start", "month")))
    paying = F.coalesce("paying", F.lit(0))
    return (months.join(paid, ["cohort_month", "month"], "left")
            .select("cohort_month", "months_since_start", "cohort_size", paying.alias("paying_customers"),
                    rounded_percent(paying, F.col("cohort_size")).alias("paying_percent"),
                    F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount_paid")))
