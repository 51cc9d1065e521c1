"""Staging: clean ids and convert cents, one function per raw export.

Ids lose the first occurrence of their prefix and are read as int (the job fails on a
rest that is not an integer). Subscription item ids keep their letter, so they stay
text. Money becomes exact dollars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.functions.ids import CUSTOMER, ITEM, PAYMENT, PRODUCT, SUBSCRIPTION, id_to_int, strip_id_prefix
from cyclebook.functions.money import MONEY, cents_to_dollars

# Spark sends a table to every task if its files are small, but in memory a subscription takes
# many times as much as in its file.
SUBSCRIPTIONS_PER_TASK = 100_000


def stg_customer(customer_accounts: DataFrame) -> DataFrame:
    """Numeric customer id; the name is kept exactly (case, spaces, Unicode, NULL)."""
    return customer_accounts.select(
        id_to_int("customer_id", CUSTOMER).alias("customer_id"),
        F.col("customer_name"),
    )


def stg_payment(payments: DataFrame) -> DataFrame:
    """Numeric ids and amounts in dollars; every payment row is kept."""
    return payments.select(
        id_to_int("payment_id", PAYMENT).alias("payment_id"),
        id_to_int("subscription_id", SUBSCRIPTION).alias("subscription_id"),
        id_to_int("customer_id", CUSTOMER).alias("customer_id"),
        F.col("date").alias("payment_date"),
        cents_to_dollars("amount").alias("amount"),
    )


def stg_product(products: DataFrame) -> DataFrame:
    """Numeric product id and price in dollars; type text is kept exactly."""
    return products.select(
        id_to_int("product_id", PRODUCT).alias("product_id"),
        F.col("interval_type"),
        F.col("interval_count"),
        F.col("type"),
        cents_to_dollars("unit_amount").alias("unit_cost_dollars"),
    )


def stg_subscription(subscription_items: DataFrame, subscriptions: DataFrame, rows: int = 0) -> DataFrame:
    """One row per subscription item whose subscription is on file, with the owner and
    start date. Joined on the raw subscription id text. With ``rows`` subscriptions, if these
    are many, no task gets all of them."""
    items = subscription_items.select("subscription_item_id", "subscription_id", "product_id")
    subs = subscriptions.select("subscription_id", F.col("customer_id").alias("_owner"), "subscription_date")
    if rows > SUBSCRIPTIONS_PER_TASK:
        subs = subs.hint("merge")
    joined = items.join(subs, "subscription_id", "inner")
    return joined.select(
        strip_id_prefix("subscription_item_id", ITEM).alias("subscription_item_id"),
        id_to_int("subscription_id", SUBSCRIPTION).alias("subscription_id"),
        id_to_int("product_id", PRODUCT).alias("product_id"),
        id_to_int("_owner", CUSTOMER).alias("customer_id"),
        F.col("subscription_date").alias("subscription_start_date"),
    )


def stg_tier(price_tiers: DataFrame) -> DataFrame:
    """One free allowance and one unit price per product: the largest band bound and
    the largest band price, taken independently (NULLs ignored)."""
    return (
        price_tiers
        .groupBy(id_to_int("product_id", PRODUCT).alias("product_id"))
        .agg(F.max("usage_to").cast("int").alias("max_billing_amount"),
             F.max("unit_amount").alias("_max_cents"))
        .select("product_id", "max_billing_amount",
                cents_to_dollars("_max_cents").cast(MONEY).alias("unit_cost_dollars"))
    )


def stg_usage(usage_records: DataFrame) -> DataFrame:
    """Usage events with the item prefix removed; every event is kept, repeats too."""
    return usage_records.select(
        strip_id_prefix("subscription_item_id", ITEM).alias("subscription_item_id"),
        F.col("timestamp").alias("product_used_at"),
        F.col("quantity"),
    )
