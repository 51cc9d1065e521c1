"""Marts: the customer and product dimensions, the calendar and the fact tables.

Usage is aggregated to one row per item and day before it meets the item table, so
the join and every later window see item-days, never raw events. A hot item costs at
most one row per day after the map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import billing_cycle_date, month_label
from cyclebook.operators.tasks import dealt_unsorted, in_bounded_tasks


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    return stg_customer.select("customer_id", "customer_name")


def dim_product(stg_product: DataFrame, stg_tier: DataFrame) -> DataFrame:
    """Each catalog product with its free allowance and effective price: its own price
    when set, else its band price. Bands of unknown products are ignored."""
    tiers = stg_tier
    return stg_product.join(tiers.withColumnRenamed("unit_cost_dollars", "_tier_price"),
                            "product_id", "left").select(
        "product_id", "interval_type", "interval_count",
        F.col("type").alias("product_type"),
        "max_billing_amount",
        F.coalesce(F.col("unit_cost_dollars"), F.col("_tier_price")).alias("unit_cost_dollars"),
    )


def fct_payment(stg_payment: DataFrame) -> DataFrame:
    return stg_payment.select("payment_id", "subscription_id", "customer_id", "payment_date", "amount")


def fct_subscription(stg_subscription: DataFrame) -> DataFrame:
    return stg_subscription.select("subscription_item_id", "subscription_id", "product_id",
                                   "customer_id", "subscription_start_date")


def dim_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included, with its
    day, week, month, quarter and year parts."""
    n = (end - start).days + 1
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_of_year"),
        F.year(d).alias("year_number"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
    )


def usage_cycles(stg_usage: DataFrame, stg_subscription: DataFrame) -> DataFrame:
    """Every usage event on a known item, with its owner and billing cycle."""
    subs = stg_subscription.select("subscription_item_id", "customer_id", "subscription_start_date")
    ev = stg_usage.join(subs, "subscription_item_id", "inner")
    cyc = billing_cycle_date(F.col("product_used_at"), F.col("subscription_start_date"))
    return ev.select(
        "subscription_item_id", "customer_id", "subscription_start_date", "product_used_at",
        F.to_date("product_used_at").alias("usage_date"),
        F.month(cyc).alias("billing_month"),
        F.year(cyc).alias("billing_year"),
        month_label(F.month(cyc), F.year(cyc)).alias("billing_month_year"),
        "quantity",
    )


def usage_day_totals(stg_usage: DataFrame, rows: int = 0) -> DataFrame:
    """Usage events reduced to one row per item id and usage day: the day's units and
    how many of its events carry a quantity.

    Few events are added up where they are read, so a hot item sends at most one row per day
    from each task. With about ``rows`` events, if these are many, they are dealt out by item and
    day first: most days of an item have one event, and a task that reads millions of events
    would hold nearly as many totals. The days of a hot item go to different tasks."""
    events = stg_usage.withColumn("product_used_at", F.to_date("product_used_at"))
    return (dealt_unsorted(events, rows, "subscription_item_id", "product_used_at")
            .groupBy("subscription_item_id", "product_used_at")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 F.count("quantity").cast("long").alias("quantity_rows")))


def shared_day_totals(stg_usage: DataFrame, rows: int = 0) -> DataFrame:
    """Item-day totals for plans that need them in several places.

    Every place goes on per item, so many totals are dealt out by item here. Observing them keeps
    Spark from trimming each place's columns and rows on its own, so that all of them have the
    same shuffle, which then runs once.
    """
    totals = in_bounded_tasks(usage_day_totals(stg_usage, rows).drop("quantity_rows"), rows, "subscription_item_id")
    return totals.observe("usage_day_totals", F.count(F.lit(1)).alias("item_days"), F.sum("quantity").alias("units"))


def attach_items(day_totals: DataFrame, stg_subscription: DataFrame, rows: int = 0) -> DataFrame:
    """Item-days of known items with owner, start date and billing cycle. With about ``rows``
    item-days, the join and all windows over an item run in tasks of bounded size."""
    joined = in_bounded_tasks(day_totals, rows, "subscription_item_id").join(stg_subscription, "subscription_item_id", "inner")
    cyc = billing_cycle_date(F.col("product_used_at"), F.col("subscription_start_date"))
    return joined.select(
        "subscription_item_id", "product_used_at", "subscription_id", "customer_id", "product_id",
        "subscription_start_date",
        F.month(cyc).alias("billing_month"),
        F.year(cyc).alias("billing_year"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def usage_by_day(stg_usage: DataFrame, stg_subscription: DataFrame) -> DataFrame:
    """One row per known item and usage day with owner, start date, billing cycle and
    the day's units (NULL when every event of the day has a NULL quantity)."""
    return attach_items(usage_day_totals(stg_usage), stg_subscription)


def fct_usage_monthly(usage_by_day: DataFrame) -> DataFrame:
    """Units per item and billing cycle, labelled ``M/YYYY``."""
    return (usage_by_day
            .groupBy("subscription_item_id", "billing_month", "billing_year")
            .agg(F.sum("quantity").alias("usage_quantity"))
            .select("subscription_item_id",
                    month_label(F.col("billing_month"), F.col("billing_year")).alias("billing_month_year"),
                    F.col("usage_quantity").cast("long")))
