"""Ledgers: dated plan charges and the daily usage ledger.

The usage ledger works at item-day grain. One hash partitioning on the item serves the
item join and every item window (the windows' partition keys all start with the item),
and a hot item holds at most one row per day. Payment state is attached by an as-of
join that carries each customer's latest payment forward over their usage days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import overage_quantity
from cyclebook.functions.money import MONEY_SUM
from cyclebook.operators.asof import asof_carry_forward
from cyclebook.operators.schedule import month_schedule

ITEM = "subscription_item_id"
DAY = "product_used_at"

# Items of a customer whose usage days one task carries payments over.
ITEMS_PER_TASK = 2_000

USAGE_LEDGER_COLUMNS = [
    "subscription_item_id", "subscription_id", "customer_id", "product_id", "product_used_at",
    "subscription_start_date", "billing_month", "billing_year", "billing_period_num_billing_periods",
    "free_reports", "quantity", "unit_cost_dollars", "rolling_sum_quantity_in_billing_period",
    "rolling_sum_quantity_total", "billable_quantity", "same_month_ind", "last_payment_date",
    "next_payment_date", "rolling_sum_payment",
]

PLAN_LEDGER_COLUMNS = [
    "subscription_item_id", "subscription_id", "product_id", "customer_id", "billing_date",
    "interval_type", "interval_count", "product_type", "max_billing_amount", "unit_cost_dollars",
    "billing_month", "billing_year",
]


# ---------------------------------------------------------------- usage metrics

def usage_day_metrics(usage_by_day: DataFrame, dim_product: DataFrame, *, year_aware: bool = False,
                      bill_first_day: bool = False) -> DataFrame:
    """Running units, period number, allowance and billable units per item-day.

    By default a billing period is the billing month without its year: January 2025
    continues January 2024's running total, periods are a dense rank of the month
    number, and overage reached on a period's first usage day is never billed.
    ``year_aware`` keeps the year in the period (each cycle's allowance is renewed and
    periods are numbered chronologically); ``bill_first_day`` bills the first day's
    overage too.
    """
    period = [ITEM, "billing_year", "billing_month"] if year_aware else [ITEM, "billing_month"]
    rank_order = [F.col("billing_year"), F.col("billing_month")] if year_aware else [F.col("billing_month")]
    running = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_period = Window.partitionBy(*period).orderBy(DAY)
    w_item = Window.partitionBy(ITEM).orderBy(DAY)
    products = dim_product.select("product_id", F.col("max_billing_amount").alias("free_reports"), "unit_cost_dollars")
    df = usage_by_day.join(products, "product_id", "left")
    df = df.withColumns({
        "rolling_sum_quantity_in_billing_period":
            F.sum("quantity").over(w_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
        "rolling_sum_quantity_total":
            F.sum("quantity").over(w_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
        "billing_period_num_billing_periods":
            F.dense_rank().over(Window.partitionBy(ITEM).orderBy(*rank_order)).cast("long"),
    })
    df = df.withColumn("cumulative_overage",
                       overage_quantity(F.col("rolling_sum_quantity_in_billing_period"), F.col("free_reports")))
    prev = F.lag("cumulative_overage").over(w_period)
    if bill_first_day:
        delta = F.col("cumulative_overage") - F.coalesce(prev, F.lit(0))
    else:
        delta = F.coalesce(F.col("cumulative_overage") - prev, F.lit(0))
    df = df.withColumn("billable_quantity", delta.cast("long"))
    return df.withColumn("same_month_ind",
                         F.when(F.col("billing_month") == F.month(DAY), 1).otherwise(0).cast("int"))


# ---------------------------------------------------------------- payments

def payment_day_state(fct_payment: DataFrame) -> DataFrame:
    """Per customer and payment day (NULL dates form one group, ordered last): the
    day's total and count, the running total through the day and the next payment day.

    This is the customer-level running state at day grain, so its window holds one row
    per customer and day however many payments a customer makes.
    """
    days = (fct_payment
            .groupBy("customer_id", "payment_date")
            .agg(F.sum("amount").alias("_day_amount"), F.count(F.lit(1)).alias("_day_count")))
    w = Window.partitionBy("customer_id").orderBy(F.col("payment_date").asc_nulls_last())
    return days.withColumns({
        "_through_day": F.sum("_day_amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next_day": F.lead("payment_date").over(w),
    })


def payment_intervals(fct_payment: DataFrame) -> DataFrame:
    """Per payment: the customer's running amount paid through it and the date of their
    next payment, ordering payments by date (NULL last) then payment id."""
    days = payment_day_state(fct_payment)
    p = fct_payment.select("payment_id", "customer_id", "payment_date", "amount")
    cond = [p["customer_id"] == days["customer_id"], p["payment_date"].eqNullSafe(days["payment_date"])]
    joined = p.join(days, cond, "inner").select(
        p["payment_id"], p["customer_id"], p["payment_date"], p["amount"],
        days["_day_amount"], days["_day_count"], days["_through_day"], days["_next_day"])
    w_in = Window.partitionBy("customer_id", "payment_date").orderBy("payment_id")
    in_day = F.sum("amount").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before_day = F.col("_through_day") - F.col("_day_amount")
    pos = F.row_number().over(w_in)
    return joined.select(
        "payment_id", "customer_id", "payment_date",
        (before_day + in_day).cast(MONEY_SUM).alias("rolling_sum_payment"),
        F.when(pos < F.col("_day_count"), F.col("payment_date")).otherwise(F.col("_next_day"))
        .alias("next_payment_date"),
    )


def busy_customers(stg_subscription: DataFrame) -> DataFrame:
    """Customers with too many items for one task, and the ``parts`` into which they are cut.
    There is at most one such customer per ``ITEMS_PER_TASK`` items."""
    return (stg_subscription.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / ITEMS_PER_TASK).cast("int").alias("parts"))
            .where(F.col("parts") > 1))


def with_payment_state(usage_days: DataFrame, fct_payment: DataFrame, params: BillingParams = BillingParams(),
                       busy: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """``usage_days`` with the customer's payment state on each day: their latest payment
    on or before it, the running total through it and the next payment date. Payments are
    matched by customer only; of same-day payments only the day's last matches, carrying
    the day's full total. A last payment stays current until the open interval end. Customers in
    ``busy`` (see ``busy_customers``) are cut into parts by item. ``rows`` is about the number of
    usage days and payments."""
    values = ["last_payment_date", "next_payment_date", "rolling_sum_payment"]
    days = payment_day_state(fct_payment).where(F.col("payment_date").isNotNull()).select(
        "customer_id", F.col("payment_date").alias(DAY),
        F.col("payment_date").alias("last_payment_date"),
        F.col("_next_day").alias("next_payment_date"),
        F.col("_through_day").cast(MONEY_SUM).alias("rolling_sum_payment"))
    state = asof_carry_forward(usage_days, days, "customer_id", DAY, values, busy, ITEM, rows)
    in_force = F.col("last_payment_date").isNotNull() & (
        F.col(DAY) <= F.coalesce(F.date_sub("next_payment_date", 1), F.lit(params.open_interval_end)))
    return state.select(*usage_days.columns, *[F.when(in_force, F.col(c)).alias(c) for c in values])


def asof_join_payments(usage_by_day: DataFrame, fct_payment: DataFrame, params: BillingParams = BillingParams(),
                       busy: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """Each usage item-day with its customer's payment state on that day."""
    return with_payment_state(usage_by_day.select(ITEM, DAY, "customer_id"), fct_payment, params, busy, rows)


def usage_ledger(usage_by_day: DataFrame, dim_product: DataFrame, fct_payment: DataFrame,
                 params: BillingParams = BillingParams(), busy: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """The daily usage ledger: one row per item and usage day with cycle, running
    totals, period number, billable units, price and payment state. The payment state is
    carried along the rows themselves, so usage is read once."""
    metrics = usage_day_metrics(usage_by_day, dim_product)
    return with_payment_state(metrics, fct_payment, params, busy, rows).select(*USAGE_LEDGER_COLUMNS)


# ---------------------------------------------------------------- plans

def plan_items(fct_subscription: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Subscription items whose product type is exactly 'plan', with product terms."""
    products = dim_product.where(F.col("product_type") == "plan")
    return fct_subscription.join(products, "product_id", "inner").select(
        "subscription_item_id", "subscription_id", "product_id", "customer_id", "subscription_start_date",
        "interval_type", "interval_count", "product_type", "max_billing_amount", "unit_cost_dollars")


def usage_cycle_counts(fct_usage_monthly: DataFrame) -> DataFrame:
    """Number of billing cycles with usage per item."""
    return fct_usage_monthly.groupBy(ITEM).agg(F.count(F.lit(1)).alias("usage_cycles"))


def plan_usage_fanout(plan_items_df: DataFrame, fct_usage_monthly: DataFrame) -> DataFrame:
    """How many copies of each plan item the charge schedule makes: its number of
    billing cycles with usage, at least 1 (the item is joined to its monthly usage
    without reading a column from it, so each cycle copies every month)."""
    cycles = F.coalesce(F.col("usage_cycles"), F.lit(0))
    return plan_items_df.join(usage_cycle_counts(fct_usage_monthly), ITEM, "left").select(
        ITEM, "customer_id", cycles.cast("long").alias("usage_cycles"),
        F.greatest(cycles, F.lit(1)).cast("long").alias("copies"))


def monthly_schedule(plan_items_df: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    """Each plan item's month-by-month dates from its start up to the horizon, with the
    month number and the position inside the plan period."""
    sched = month_schedule(plan_items_df, "subscription_start_date", params.plan_horizon)
    c = F.col("interval_count")
    rank = F.when(c > 1, F.pmod(F.col("month_number") - 1, c) + 1).otherwise(F.lit(1))
    return sched.select(ITEM, "billing_date", "month_number", "interval_count",
                        rank.cast("int").alias("interval_rank"))


def plan_ledger(plan_items_df: DataFrame, fct_usage_monthly: DataFrame,
                params: BillingParams = BillingParams()) -> DataFrame:
    """One row per recurring plan charge, billed as the usage-joined schedule does.

    Each month of an item appears ``copies`` times (see ``plan_usage_fanout``); rows are
    numbered by date and row r is kept when (r - 1) is a multiple of the interval
    count. For month offset k the copies hold rows k*n+1 .. k*n+n, so the number kept
    follows from arithmetic and the copies are never built only to be filtered.
    """
    items = plan_items_df.join(usage_cycle_counts(fct_usage_monthly), ITEM, "left")
    sched = month_schedule(items, "subscription_start_date", params.plan_horizon)
    n = F.greatest(F.coalesce(F.col("usage_cycles"), F.lit(0)), F.lit(1))
    c = F.col("interval_count")
    first_row = (F.col("month_number") - 1) * n          # zero-based number of the month's first copy
    offset = F.pmod(-first_row, F.when(c > 1, c).otherwise(F.lit(1)))
    kept = F.when(c.isNull() | (c <= 1), n).otherwise(
        F.when(offset >= n, F.lit(0)).otherwise(F.floor((n - 1 - offset) / c) + 1)).cast("int")
    out = sched.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), kept)))
    return out.select(
        ITEM, "subscription_id", "product_id", "customer_id", "billing_date", "interval_type",
        "interval_count", "product_type", "max_billing_amount", "unit_cost_dollars",
        F.month("billing_date").alias("billing_month"), F.year("billing_date").alias("billing_year"))


def period_months() -> F.Column:
    """Months between two charges of a plan item: ``interval_count`` (1 when not above 1),
    times 12 for 'year' plans."""
    c = F.col("interval_count")
    return (F.when(c > 1, c).otherwise(F.lit(1)) * F.when(F.col("interval_type") == "year", F.lit(12)).otherwise(F.lit(1))).cast("int")


def anchored_charges(plan_items_df: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    """Plan charges anchored on the start date: charge k falls k periods after the
    start (clamped to month end, computed from the start, not the previous charge).
    Each item is charged once per period, without usage duplication.
    ``next_billing_date`` is the following charge's date, whatever the horizon."""
    step = period_months()
    start = F.col("subscription_start_date")
    months = F.months_between(F.trunc(F.lit(params.plan_horizon), "month"), F.trunc(start, "month")).cast("int")
    last_k = F.greatest(F.floor(months / step), F.lit(0)).cast("int")
    out = plan_items_df.withColumn("_step", step).withColumn("_k", F.explode(F.sequence(F.lit(0), last_k)))
    out = out.withColumn("billing_date", F.add_months(start, F.col("_k") * F.col("_step")))
    out = out.where((F.col("_k") == 0) | (F.col("billing_date") < F.lit(params.plan_horizon)))
    return out.select(ITEM, "customer_id", "product_id", (F.col("_k") + 1).cast("int").alias("charge_number"),
                      "billing_date", "unit_cost_dollars",
                      F.add_months(start, (F.col("_k") + 1) * F.col("_step")).alias("next_billing_date"))


def plan_ledger_anchored(plan_items_df: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    """The anchored plan charges, one row each."""
    return anchored_charges(plan_items_df, params).drop("next_billing_date")
