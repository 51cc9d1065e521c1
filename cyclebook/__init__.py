"""cyclebook: subscription and metered billing analytics on Spark.

The library turns raw billing exports (customers, subscriptions, subscription items,
products, price tiers, usage events and payments) into a star schema, dated plan charges,
a daily usage ledger with billable overage and payment state, and balance reports.
Every job is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and distributes the work.
"""

from cyclebook.config import BillingParams

__all__ = ["BillingParams"]
