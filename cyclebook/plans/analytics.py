"""Analyses and checks built on the staging results, marts and ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import billing_cycle_date, billing_cycle_end, billing_cycle_start, overage_quantity
from cyclebook.functions.ids import PRODUCT, id_to_int
from cyclebook.functions.money import MONEY, MONEY_SUM, cents_to_dollars
from cyclebook.operators.tasks import in_bounded_tasks
from cyclebook.plans.reports import report_calendar

ITEM = "subscription_item_id"
DAY = "product_used_at"
CYCLE = [ITEM, "billing_year", "billing_month"]
# Weight of a billing cycle in a forecast, relative to the one after it.
FORECAST_MEMORY = 0.85

# Days with usage from which an item's history is long enough, and the deviations that stand out.
ANOMALY_DAYS, ANOMALY_SCORE = 20, 6.0


def _units(col: str = "quantity") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


# ---------------------------------------------------------------- cycles

def billing_cycle_bounds(usage_by_day: DataFrame) -> DataFrame:
    """First and last calendar day of every billing cycle with usage."""
    cyc = usage_by_day.groupBy(*CYCLE, "subscription_start_date").agg(
        F.count(F.lit(1)).alias("usage_days"))
    year, month, started_on = F.col("billing_year"), F.col("billing_month"), F.col("subscription_start_date")
    start, end = billing_cycle_start(year, month, started_on), billing_cycle_end(year, month, started_on)
    return cyc.select(*CYCLE, "subscription_start_date", start.alias("cycle_start"), end.alias("cycle_end"),
                      F.col("usage_days").cast("long"))


def cycle_charges(usage_by_day: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per item and calendar-true billing cycle: units, free allowance, units over it
    and their charge at the product's unit price, with the subscription's start date.
    Each cycle's allowance is fresh."""
    cyc = usage_by_day.groupBy(*CYCLE, "customer_id", "product_id").agg(
        _units().alias("units"), F.min("subscription_start_date").alias("subscription_start_date"))
    prod = dim_product.select("product_id", F.col("max_billing_amount").alias("allowance"), "unit_cost_dollars")
    df = cyc.join(prod, "product_id", "left")
    billable = F.when(F.col("units") > F.col("allowance"), F.col("units") - F.col("allowance")).otherwise(0)
    df = df.withColumn("billable_units", billable.cast("long"))
    return df.select(*CYCLE, "customer_id", "product_id", "units", "allowance", "billable_units",
                     (F.col("billable_units") * F.col("unit_cost_dollars")).cast(MONEY_SUM).alias("usage_charge"),
                     "subscription_start_date")


def overage_by_cycle(usage_by_day: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, allowance, overage and charge per item and billing cycle."""
    return cycle_charges(usage_by_day, dim_product).drop("subscription_start_date")


def tier_bands(price_tiers: DataFrame) -> DataFrame:
    """Each product's price bands in order (bound ascending, open band last) with the
    lower bound inherited from the band before. Repeated band rows count once."""
    bands = price_tiers.select(id_to_int("product_id", PRODUCT).alias("product_id"), "usage_to",
                               "unit_amount").distinct()
    w = Window.partitionBy("product_id").orderBy(F.col("usage_to").asc_nulls_last(),
                                                 F.col("unit_amount").asc_nulls_last())
    return bands.select(
        "product_id",
        F.row_number().over(w).cast("int").alias("band_number"),
        F.coalesce(F.max("usage_to").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("int").alias("usage_from"),
        "usage_to",
        cents_to_dollars("unit_amount").alias("unit_cost_dollars"))


def graduated_usage_charges(usage_by_day: DataFrame, stg_product: DataFrame, dim_product: DataFrame,
                            price_tiers: DataFrame) -> DataFrame:
    """Charge each metered item per calendar-true cycle by graduated price bands.

    A product with its own unit price charges every unit at it. Otherwise each band
    charges the units that fall between its lower and upper bound at its own price.
    The bands of a product travel as one small array, so each cycle row is priced by
    an expression without joining the bands row by row.
    """
    bands = (tier_bands(price_tiers).where(F.col("unit_cost_dollars").isNotNull())
             .groupBy("product_id")
             .agg(F.collect_list(F.struct("usage_from", "usage_to", "unit_cost_dollars")).alias("_bands")))
    prod = (dim_product.where(F.col("product_type") != "plan").select("product_id")
            .join(stg_product.select("product_id", F.col("unit_cost_dollars").alias("_own_price")), "product_id")
            .join(bands, "product_id", "left"))
    cyc = usage_by_day.groupBy(*CYCLE, "customer_id", "product_id").agg(_units().alias("units"))
    df = cyc.join(prod, "product_id", "inner")
    u = F.greatest(F.col("units"), F.lit(0))
    zero = F.lit(0).cast(MONEY_SUM)

    def band_charge(acc, b):
        top = F.when(b["usage_to"].isNull(), u).otherwise(F.least(u, b["usage_to"]))
        return (acc + (F.greatest(top - b["usage_from"], F.lit(0)) * b["unit_cost_dollars"])).cast(MONEY_SUM)

    banded = F.aggregate(F.coalesce(F.col("_bands"), F.array().cast(prod.schema["_bands"].dataType)), zero,
                         band_charge)
    charge = F.when(F.col("_own_price").isNotNull(), (u * F.col("_own_price")).cast(MONEY_SUM)).otherwise(banded)
    return df.select(*CYCLE, "customer_id", "product_id", "units", charge.cast(MONEY_SUM).alias("charge_dollars"))


# ---------------------------------------------------------------- usage views

def usage_before_start(stg_usage: DataFrame, stg_subscription: DataFrame) -> DataFrame:
    """Usage reported before its subscription started, per item. Events are reduced
    to item-days before they meet the item table."""
    days = stg_usage.groupBy(ITEM, F.to_date(DAY).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"), F.min(DAY).alias("_first"))
    df = days.join(stg_subscription.select(ITEM, "customer_id", "subscription_start_date"), ITEM, "inner")
    df = df.where(F.col("_day") < F.col("subscription_start_date"))
    return df.groupBy(ITEM, "customer_id", "subscription_start_date").agg(
        F.sum("_n").cast("long").alias("event_count"), _units("_q").alias("units"),
        F.min("_first").alias("first_used_at"))


def usage_duplicates(usage_records: DataFrame) -> DataFrame:
    """Usage events sent more than once: per raw item, rows beyond the first of each
    group of identical rows and the units they add."""
    groups = usage_records.groupBy(ITEM, "timestamp", "quantity").agg(F.count(F.lit(1)).alias("_n"))
    rep = groups.where(F.col("_n") > 1)
    return rep.groupBy(ITEM).agg(
        F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum((F.col("_n") - 1) * F.col("quantity")), F.lit(0)).cast("long").alias("extra_units"))


def top_usage_items(usage_records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` raw item ids with the most units over all usage rows."""
    per_item = usage_records.groupBy(ITEM).agg(_units().alias("total_units"),
                                                F.count(F.lit(1)).cast("long").alias("event_count"))
    top = per_item.orderBy(F.col("total_units").desc(), F.col(ITEM).asc()).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("total_units").desc(), F.col(ITEM).asc()))
    return top.select(rank.cast("int").alias("usage_rank"), ITEM, "total_units", "event_count")


def usage_anomalies(usage_by_day: DataFrame, least_days: int = ANOMALY_DAYS, least_score: float = ANOMALY_SCORE) -> DataFrame:
    """Item-days whose units stand out from the item's own usage, to be looked at before they are
    billed, whether too many or too few.

    An item's usual day is the median of its days with usage, and its spread the median distance
    from that, which single odd days cannot move; a spread below one unit counts as one. ``score``
    is the distance in such spreads, scaled to standard deviations. Items with fewer than
    ``least_days`` days have no history to compare with.
    """
    item = Window.partitionBy(ITEM)
    days = (usage_by_day.where(F.col("quantity").isNotNull())
            .select(ITEM, "customer_id", "product_id", F.col(DAY).alias("usage_date"), F.col("quantity").alias("units"),
                    F.count(F.lit(1)).over(item).alias("history_days"), F.median("quantity").over(item).alias("usual_units")))
    days = days.withColumn("spread_units", F.median(F.abs(F.col("units") - F.col("usual_units"))).over(item))
    # For normally distributed values the standard deviation is 1.4826 times the median distance.
    score = (F.col("units") - F.col("usual_units")) / (F.greatest("spread_units", F.lit(1.0)) * 1.4826)
    return days.withColumn("score", score).where((F.col("history_days") >= least_days) & (F.abs("score") >= least_score))


def customer_usage_monthly(fct_usage_monthly: DataFrame, fct_subscription: DataFrame) -> DataFrame:
    """Units per customer and billing cycle label over all of the customer's items."""
    df = fct_usage_monthly.join(fct_subscription.select(ITEM, "customer_id"), ITEM, "inner")
    return df.groupBy("customer_id", "billing_month_year").agg(
        F.sum("usage_quantity").cast("long").alias("usage_quantity"),
        F.count(F.lit(1)).cast("long").alias("items"))


def approx_active_items_by_month(usage_records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct raw items with usage per calendar month (HyperLogLog++)."""
    return usage_records.groupBy(F.year("timestamp").alias("usage_year"),
                                 F.month("timestamp").alias("usage_month")).agg(
        F.approx_count_distinct(ITEM, rsd).cast("double").alias("active_items"))


def approx_cycle_usage_quantiles(fct_usage_monthly: DataFrame, fct_subscription: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per item and cycle, per
    product (relative rank error 1 / ``accuracy``)."""
    df = (fct_usage_monthly.where(F.col("usage_quantity").isNotNull())
          .join(fct_subscription.select(ITEM, "product_id"), ITEM, "inner"))
    q = F.percentile_approx("usage_quantity", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("cycles"), q.alias("_q"))
    return out.select("product_id", "cycles", *[F.col("_q")[i].cast("long").alias(n)
                                                for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- ledgers

def running_usage_in_cycle(metrics: DataFrame) -> DataFrame:
    return metrics.select(ITEM, DAY, "billing_month", "rolling_sum_quantity_in_billing_period")


def running_usage_total(metrics: DataFrame) -> DataFrame:
    return metrics.select(ITEM, DAY, "rolling_sum_quantity_total")


def billing_period_rank(metrics: DataFrame) -> DataFrame:
    return metrics.select(ITEM, DAY, "billing_month", "billing_period_num_billing_periods")


def daily_billable_delta(metrics: DataFrame) -> DataFrame:
    return metrics.select(ITEM, DAY, "free_reports", "cumulative_overage", "billable_quantity")


def usage_ledger_year_aware(metrics_year_aware: DataFrame) -> DataFrame:
    return metrics_year_aware.select(ITEM, DAY, "billing_month", "billing_year",
                                     "billing_period_num_billing_periods",
                                     "rolling_sum_quantity_in_billing_period", "free_reports",
                                     "cumulative_overage", "billable_quantity")


def usage_ledger_bill_first_day(metrics_first_day: DataFrame) -> DataFrame:
    return metrics_first_day.select(ITEM, DAY, "billing_month", "cumulative_overage", "billable_quantity")


def billable_usage_by_product(metrics: DataFrame) -> DataFrame:
    """Per product and billing cycle: items with usage, units, billable units and
    usage charges. Item counts are exact: rows are first reduced per item."""
    money = F.col("billable_quantity") * F.col("unit_cost_dollars")
    per_item = metrics.groupBy("product_id", "billing_year", "billing_month", ITEM).agg(
        F.sum("quantity").alias("_u"), F.sum("billable_quantity").alias("_b"), F.sum(money).alias("_m"))
    return per_item.groupBy("product_id", "billing_year", "billing_month").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        _units("_u").alias("units"),
        F.sum("_b").cast("long").alias("billable_units"),
        F.sum("_m").cast(MONEY_SUM).alias("usage_charges"))


def plan_revenue_by_product(plan_ledger_df: DataFrame) -> DataFrame:
    """Per plan product and calendar month: charges, distinct items and amount."""
    per_item = plan_ledger_df.groupBy("product_id", "billing_year", "billing_month", ITEM).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("unit_cost_dollars").alias("_a"))
    return per_item.groupBy("product_id", "billing_year", "billing_month").agg(
        F.sum("_n").cast("long").alias("charges"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("_a").cast(MONEY_SUM).alias("amount"))


def allowance_alerts(metrics_year_aware: DataFrame) -> DataFrame:
    """Billing cycles whose running units reach the free allowance, with the first day on which
    they do. Later corrections can take a cycle's units below the allowance again."""
    reached = F.min(F.when(F.col("rolling_sum_quantity_in_billing_period") >= F.col("free_reports"), F.col(DAY)))
    return (metrics_year_aware.groupBy(*CYCLE, "customer_id", F.col("free_reports").cast("int").alias("allowance"))
            .agg(reached.alias("reached_on"), _units().alias("units")).where(F.col("reached_on").isNotNull()))


def ledger_entries(plan_ledger_df: DataFrame, metrics: DataFrame, fct_payment: DataFrame) -> DataFrame:
    """Signed entries of the three kinds per customer and day: plan charges, usage
    charges (rows with a price) and payments (dated ones)."""
    zero = F.lit(0).cast(MONEY_SUM)
    plan = plan_ledger_df.select("customer_id", F.col("billing_date").alias("entry_date"),
                                 F.coalesce(F.col("unit_cost_dollars").cast(MONEY_SUM), zero).alias("plan_charges"),
                                 zero.alias("usage_charges"), zero.alias("payments"))
    usage = metrics.where(F.col("unit_cost_dollars").isNotNull()).select(
        "customer_id", F.col(DAY).alias("entry_date"), zero.alias("plan_charges"),
        (F.col("billable_quantity") * F.col("unit_cost_dollars")).cast(MONEY_SUM).alias("usage_charges"),
        zero.alias("payments"))
    paid = fct_payment.where(F.col("payment_date").isNotNull()).select(
        "customer_id", F.col("payment_date").alias("entry_date"), zero.alias("plan_charges"),
        zero.alias("usage_charges"), F.col("amount").cast(MONEY_SUM).alias("payments"))
    return plan.unionByName(usage).unionByName(paid)


def consolidated_ledger(entries: DataFrame, rows: int = 0) -> DataFrame:
    """One row per customer and day with entries, and the running balance. ``rows`` is about the
    number of customers' days."""
    days = entries.groupBy("customer_id", "entry_date").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ["plan_charges", "usage_charges", "payments"]])
    w = (Window.partitionBy("customer_id").orderBy("entry_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    net = F.col("plan_charges") + F.col("usage_charges") - F.col("payments")
    return in_bounded_tasks(days, rows, "customer_id").withColumn("balance", F.sum(net).over(w).cast(MONEY_SUM))


def monthly_revenue_summary(entries: DataFrame) -> DataFrame:
    """Per calendar month: plan charges, usage charges, payments and customers."""
    per_cust = entries.groupBy(F.year("entry_date").alias("entry_year"), F.month("entry_date").alias("entry_month"),
                               "customer_id").agg(
        *[F.sum(c).alias(c) for c in ["plan_charges", "usage_charges", "payments"]])
    return per_cust.groupBy("entry_year", "entry_month").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ["plan_charges", "usage_charges", "payments"]],
        F.count(F.lit(1)).cast("long").alias("customers"))


def ledger_reconciliation(stg_usage: DataFrame, stg_subscription: DataFrame, fct_usage_monthly: DataFrame,
                          usage_ledger: DataFrame) -> DataFrame:
    """Per item with usage: units from events, the monthly fact and the daily ledger,
    and the gap between billed units and the growth of cumulative overage in each
    billing period. ``consistent`` is true when all agree."""
    events = (stg_usage.groupBy(ITEM).agg(F.sum("quantity").alias("_q"))
              .join(stg_subscription.select(ITEM), ITEM, "inner")
              .groupBy(ITEM).agg(_units("_q").alias("event_units")))
    monthly = fct_usage_monthly.groupBy(ITEM).agg(_units("usage_quantity").alias("monthly_units"))
    overage = overage_quantity(F.col("rolling_sum_quantity_in_billing_period"), F.col("free_reports"))
    periods = usage_ledger.withColumn("cumulative_overage", overage).groupBy(ITEM, "billing_month").agg(
        F.sum("quantity").alias("_q"),
        F.sum("billable_quantity").alias("_b"),
        F.max_by("cumulative_overage", DAY).alias("_last"),
        F.min_by("cumulative_overage", DAY).alias("_first"))
    ledger = periods.groupBy(ITEM).agg(
        _units("_q").alias("ledger_units"),
        F.coalesce(F.sum(F.col("_b") - (F.col("_last") - F.col("_first"))), F.lit(0)).cast("long")
        .alias("billable_gap"))
    df = events.join(monthly, ITEM, "left").join(ledger, ITEM, "left")
    df = df.select(ITEM, "event_units",
                   F.coalesce("monthly_units", F.lit(0)).cast("long").alias("monthly_units"),
                   F.coalesce("ledger_units", F.lit(0)).cast("long").alias("ledger_units"),
                   F.coalesce("billable_gap", F.lit(0)).cast("long").alias("billable_gap"))
    ok = ((F.col("event_units") == F.col("monthly_units")) & (F.col("monthly_units") == F.col("ledger_units"))
          & (F.col("billable_gap") == 0))
    return df.withColumn("consistent", ok)


def assert_reconciled(reconciliation: DataFrame) -> None:
    """Fail when any item's units or billable units do not add up."""
    bad = reconciliation.where(~F.col("consistent")).limit(5).collect()
    if bad:
        raise AssertionError(f"usage ledger does not reconcile, for example: {bad}")


# ---------------------------------------------------------------- forecasting and aging

def _cycle_index(day, start):
    """Number of the billing cycle that holds a day, counted in months."""
    cycle = billing_cycle_date(day, start)
    return F.year(cycle) * 12 + F.month(cycle) - 1


def data_end(usage_by_day: DataFrame, least_share: float = 0.1) -> dt.date | None:
    """The last day with ordinary usage: at least ``least_share`` of the items that report on a
    median day. Single events with a date in the future don't move it."""
    counts = usage_by_day.groupBy(DAY).agg(F.count(F.lit(1)).alias("items"))
    # One entry for each calendar day with usage.
    days = counts.agg(F.median("items").alias("usual"), F.collect_list(F.struct(DAY, "items")).alias("days"))
    busy = F.filter("days", lambda d: d["items"] >= F.col("usual") * least_share)
    return days.select(F.array_max(F.transform(busy, lambda d: d[DAY]))).first()[0]


def metered_cycles(usage_by_day: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units per metered item and complete billing cycle with usage, as cycle number ``_x``,
    with the first cycle ``_open`` that isn't complete when the data ends and the first
    one ``_next`` that begins after that."""
    metered = dim_product.where(F.lower(F.trim("product_type")) == "reports").select("product_id")
    end = data_end(usage_by_day)
    start = F.col("subscription_start_date")
    open_cycle = _cycle_index(F.date_add(F.lit(end).cast("date"), 1), start)
    return (usage_by_day.join(metered, "product_id", "inner")
            .withColumns({"_x": F.col("billing_year") * 12 + F.col("billing_month") - 1, "_open": open_cycle,
                          "_next": _cycle_index(F.lit(end).cast("date"), start) + 1})
            .groupBy(ITEM, "customer_id", "product_id", "_x", "_open", "_next")
            .agg(_units().alias("units")).where(F.col("_x") < F.col("_open")))


def _weighted_mean(before, memory: float):
    """Mean units of all cycles from an item's first to the one before ``before``; a cycle
    weighs ``memory`` times the one after it, and cycles without usage count as 0."""
    weights = (1 - F.pow(F.lit(memory), before - F.min("_x"))) / (1 - memory)
    age = F.col("_age")
    return F.sum(F.when(age >= 0, F.col("units") * F.pow(F.lit(memory), age))) / weights


def usage_forecast(usage_by_day: DataFrame, dim_product: DataFrame, memory: float = FORECAST_MEMORY) -> DataFrame:
    """Forecast each metered item's units in the first billing cycle that begins after the
    data's end.

    The forecast is the mean over all complete cycles since the item's first usage, recent
    ones weighing more; cycles without usage count as 0. Items whose usage began in the
    cycle still open have no row. ``forecast_backtest`` measures the error.
    """
    cycles = metered_cycles(usage_by_day, dim_product).withColumn("_age", F.col("_open") - 1 - F.col("_x"))
    first_open = F.max("_open")
    found = cycles.groupBy(ITEM, "customer_id", "product_id").agg(
        F.max("_next").alias("_next"), (first_open - F.min("_x")).cast("long").alias("history_cycles"),
        F.coalesce(F.max(F.when(F.col("_age") == 0, F.col("units"))), F.lit(0)).cast("long").alias("last_units"),
        (F.sum("units") / (first_open - F.min("_x"))).cast("double").alias("mean_units"),
        _weighted_mean(first_open, memory).cast("double").alias("forecast_units"))
    return found.select(ITEM, "customer_id", "product_id", F.floor(F.col("_next") / 12).cast("int").alias("next_billing_year"),
                        (F.pmod("_next", F.lit(12)) + 1).cast("int").alias("next_billing_month"),
                        "history_cycles", "last_units", "mean_units", "forecast_units")


def forecast_backtest(usage_by_day: DataFrame, dim_product: DataFrame, memory: float = FORECAST_MEMORY) -> DataFrame:
    """Held-out check of ``usage_forecast``: each metered item's last complete cycle is
    hidden and forecast from those before it, next to the last-value baseline. One row per
    item with at least two complete cycles."""
    cycles = metered_cycles(usage_by_day, dim_product).withColumn("_age", F.col("_open") - 2 - F.col("_x"))
    hidden = F.max("_open") - 1
    units_at = lambda age: F.coalesce(F.max(F.when(F.col("_age") == age, F.col("units"))), F.lit(0)).cast("long")
    found = cycles.groupBy(ITEM).agg(
        (hidden - F.min("_x")).cast("long").alias("history_cycles"), units_at(-1).alias("actual_units"),
        F.coalesce(_weighted_mean(hidden, memory), F.lit(0)).cast("double").alias("forecast_units"),
        units_at(0).alias("last_value_units")).where(F.col("history_cycles") >= 1)
    error = lambda c: F.abs(F.col(c) - F.col("actual_units")).cast("double")
    return found.withColumns({"forecast_error": error("forecast_units"), "last_value_error": error("last_value_units")})


AGE_BUCKETS = [("current_0_30", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("over_90", 91, None)]


def receivable_aging(plan_ledger_df: DataFrame, metrics: DataFrame, fct_payment: DataFrame,
                     params: BillingParams = BillingParams(), rows: int = 0) -> DataFrame:
    """Split each customer's unpaid charges at each report date into age buckets.

    What a customer owes are plan charges, priced usage charges and payment reversals
    dated before the report date; payments and negative usage charges settle the oldest of
    them first. What stays unpaid is aged by the days from its date to the report date.
    ``credit`` is what was paid beyond all that, so ``total_unpaid`` less ``credit`` is the
    customer's balance. ``rows`` is about the number of customers' days with entries.
    """
    cal = report_calendar(params)
    zero = F.lit(0).cast(MONEY_SUM)
    entries = ledger_entries(plan_ledger_df, metrics, fct_payment)
    amount = (F.col("plan_charges") + F.col("usage_charges") - F.col("payments")).cast(MONEY_SUM)
    days = (entries.where(F.col("entry_date") < F.lit(cal.last())).groupBy("customer_id", F.col("entry_date").alias("_d"))
            .agg(F.sum(F.greatest(amount, zero)).cast(MONEY_SUM).alias("_owed"),
                 F.sum(F.greatest(-amount, zero)).cast(MONEY_SUM).alias("_settled")))
    w = Window.partitionBy("customer_id").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = in_bounded_tasks(days, rows, "customer_id").withColumn("_cum", F.sum("_owed").over(w).cast(MONEY_SUM)).withColumn("_b", cal.bucket(F.col("_d")))
    at = cal.expand(days, "_b")
    settled = F.sum("_settled").over(Window.partitionBy("report_date", "customer_id")).cast(MONEY_SUM)
    at = at.withColumn("_paid", settled)
    unpaid = F.greatest(F.col("_cum") - F.greatest(F.col("_paid"), F.col("_cum") - F.col("_owed")), zero)
    age = F.datediff(F.col("report_date"), F.col("_d"))
    aggs = []
    for name, lo, hi in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        aggs.append(F.sum(F.when(cond, unpaid).otherwise(zero)).cast(MONEY_SUM).alias(name))
    out = at.groupBy("report_date", "customer_id").agg(
        *aggs, F.sum(unpaid).cast(MONEY_SUM).alias("total_unpaid"), F.max("_cum").alias("_charged"), F.max("_paid").alias("_paid"))
    return out.select("report_date", "customer_id", *[n for n, _, _ in AGE_BUCKETS], "total_unpaid",
                      F.greatest(F.col("_paid") - F.col("_charged"), zero).cast(MONEY_SUM).alias("credit"))
