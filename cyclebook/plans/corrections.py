"""What billing got wrong or could not know yet: usage that arrives after its invoice, events
that were sent twice, and how the usage ledger's charges differ from the price list.

Events are added up per item and day before they meet the items, so a busy item costs at most a
few rows a day from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import billing_cycle_date, billing_cycle_end, billing_cycle_start, overage_quantity
from cyclebook.functions.ids import ITEM as ITEM_PREFIX
from cyclebook.functions.ids import strip_id_prefix
from cyclebook.functions.money import MONEY_SUM

ITEM = "subscription_item_id"
DAY = "product_used_at"
CYCLE = [ITEM, "billing_year", "billing_month"]


def _invoiced_cycles(days: DataFrame, stg_subscription: DataFrame, dim_product: DataFrame, params: BillingParams,
                     sums: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """``sums`` of item-days per billing cycle (and ``by``), for cycles that get an invoice line:
    those that end before the horizon, of products with a price."""
    label = billing_cycle_date(DAY, "subscription_start_date")
    year, month, start = F.col("billing_year"), F.col("billing_month"), F.col("subscription_start_date")
    terms = (dim_product.where(F.col("unit_cost_dollars").isNotNull())
             .select("product_id", F.col("max_billing_amount").alias("allowance"), "unit_cost_dollars"))
    return (days.join(stg_subscription, ITEM)
            .groupBy(ITEM, F.year(label).alias("billing_year"), F.month(label).alias("billing_month"), "customer_id", "product_id",
                     "subscription_start_date", *by)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums])
            .withColumns({"service_start": billing_cycle_start(year, month, start), "service_end": billing_cycle_end(year, month, start)})
            .where(F.col("service_end") < F.lit(params.plan_horizon)).join(terms, "product_id"))


def _amount(col: F.Column) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY_SUM)


def _charge(units: F.Column) -> F.Column:
    return (overage_quantity(units, F.col("allowance")) * F.col("unit_cost_dollars")).cast(MONEY_SUM)


def late_usage_adjustments(arrivals: DataFrame, stg_subscription: DataFrame, dim_product: DataFrame, params: BillingParams) -> DataFrame:
    """Corrections for usage that arrives after its cycle was invoiced, in the month of arrival.

    ``arrivals`` are cleaned usage events with the day on which each one came in (``arrived_on``).
    A cycle is invoiced at the end of the month in which it ends, from what has arrived by then.
    Each later month with arrivals gets one row that moves the cycle's charge to what all events so
    far amount to, so invoices that were sent stay as they are. Corrections of 0 are listed too.
    """
    days = (arrivals.groupBy(ITEM, F.to_date(DAY).alias(DAY), F.trunc("arrived_on", "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("late_events"), F.sum("quantity").alias("late_units")))
    months = _invoiced_cycles(days, stg_subscription, dim_product, params, ["late_events", "late_units"], by=("arrival_month",))
    so_far = Window.partitionBy(*CYCLE).orderBy("arrival_month")
    after = _charge(F.sum("late_units").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    before = _amount(F.lag("charge_after").over(so_far))
    return (months.withColumn("charge_after", after).withColumn("charge_before", before)
            .where(F.col("arrival_month") > F.col("service_end"))
            .select(*CYCLE, F.col("arrival_month").alias("adjustment_month"), "customer_id", "late_events", "late_units", "charge_before",
                    "charge_after", (F.col("charge_after") - F.col("charge_before")).cast(MONEY_SUM).alias("adjustment")))


def resent_usage_credits(usage_records: DataFrame, stg_subscription: DataFrame, dim_product: DataFrame, params: BillingParams) -> DataFrame:
    """Invoice lines that change when identical usage events count once, with the credit due.

    The credit is negative where repeated corrections had lowered the bill. Repeats within the free
    allowance change nothing and give no row.
    """
    # Events are grouped with their time, so even a single busy item is spread over all tasks.
    events = usage_records.groupBy(ITEM, "timestamp", "quantity").agg(F.count(F.lit(1)).alias("copies"))
    days = (events.groupBy(strip_id_prefix(ITEM, ITEM_PREFIX).alias(ITEM), F.to_date("timestamp").alias(DAY))
            .agg(F.sum(F.col("copies") - 1).alias("resent_rows"), F.sum(F.col("copies") * F.col("quantity")).alias("sent"),
                 F.sum("quantity").alias("used")))
    lines = (_invoiced_cycles(days, stg_subscription, dim_product, params, ["resent_rows", "sent", "used"])
             .withColumns({"billed_amount": _charge(F.col("sent")), "corrected_amount": _charge(F.col("used"))}))
    return (lines.where(F.col("billed_amount") != F.col("corrected_amount"))
            .select(ITEM, "service_start", "service_end", "customer_id", "product_id", "resent_rows",
                    overage_quantity(F.col("sent"), F.col("allowance")).alias("billed_units"),
                    overage_quantity(F.col("used"), F.col("allowance")).alias("corrected_units"), "billed_amount", "corrected_amount",
                    (F.col("billed_amount") - F.col("corrected_amount")).cast(MONEY_SUM).alias("credit")))


def usage_misbilling_by_product(usage_metrics: DataFrame, cycle_charges: DataFrame, graduated_charges: DataFrame) -> DataFrame:
    """How the usage ledger's charges lead to graduated ones, per product and billing cycle.

    ``ledger_amount`` plus what unbilled first days, allowances that aren't renewed each year and
    price bands change gives ``graduated_amount``. A part is negative where it lowers the charge.
    """
    key = ["product_id", "billing_year", "billing_month"]
    first_day = F.row_number().over(Window.partitionBy(ITEM, "billing_month").orderBy(DAY)) == 1
    price = F.col("unit_cost_dollars")
    ledger = usage_metrics.withColumn("unbilled", F.when(first_day, F.col("cumulative_overage")).otherwise(0))
    amounts = {"ledger_amount": (ledger, F.col("billable_quantity") * price), "first_day_amount": (ledger, F.col("unbilled") * price),
               "renewed": (cycle_charges, F.col("usage_charge")), "graduated_amount": (graduated_charges, F.col("charge_dollars"))}

    def part(source: DataFrame) -> DataFrame:
        return source.select(*key, *[_amount(amount if df is source else F.lit(0)).alias(name)
                                     for name, (df, amount) in amounts.items()])

    sums = (part(ledger).unionByName(part(cycle_charges)).unionByName(part(graduated_charges)).groupBy(*key)
            .agg(*[F.sum(name).cast(MONEY_SUM).alias(name) for name in amounts]))
    return sums.select(*key, "ledger_amount", "first_day_amount",
                       (F.col("renewed") - F.col("ledger_amount") - F.col("first_day_amount")).cast(MONEY_SUM).alias("allowance_amount"),
                       (F.col("graduated_amount") - F.col("renewed")).cast(MONEY_SUM).alias("band_amount"), "graduated_amount")


def metered_repricing(cycle_charges: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What the items of each metered product would have paid on the terms of every other one.

    The catalogue's distinct terms travel to the items as one small array. Each item is priced on
    all of them where its cycles are, and only sums per product and terms are shuffled.
    """
    terms = (dim_product.where((F.col("product_type") == "reports") & F.col("max_billing_amount").isNotNull() & F.col("unit_cost_dollars").isNotNull())
             .select("product_id", F.struct(F.col("max_billing_amount").alias("allowance"), F.col("unit_cost_dollars").alias("price")).alias("terms")))
    items = (cycle_charges.join(terms.select("product_id"), "product_id", "left_semi").groupBy("product_id", ITEM)
             .agg(F.sum("usage_charge").alias("now"), F.collect_list("units").alias("cycles")))
    offers = terms.agg(F.collect_set("terms")).scalar()
    billable = F.aggregate("cycles", F.lit(0).cast("long"), lambda n, units: n + F.greatest(units - F.col("terms.allowance"), F.lit(0)))
    priced = (items.withColumn("terms", F.explode(offers)).withColumn("then", (billable * F.col("terms.price")).cast(MONEY_SUM))
              .groupBy("product_id", "terms")
              .agg(F.count(F.lit(1)).alias("items"), F.sum("now").cast(MONEY_SUM).alias("current_charge"),
                   F.sum("then").cast(MONEY_SUM).alias("offered_charge"), F.count_if(F.col("then") > F.col("now")).alias("items_paying_more"),
                   F.count_if(F.col("then") < F.col("now")).alias("items_paying_less")))
    return (priced.join(terms.withColumnRenamed("product_id", "offered_product_id"), "terms")
            .select("product_id", "offered_product_id", "items", "current_charge", "offered_charge", "items_paying_more", "items_paying_less"))
