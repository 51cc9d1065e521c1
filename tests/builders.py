"""Small raw exports built by the tests. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt

from cyclebook.sources.schemas import RAW_SCHEMAS
from cyclebook.sources.tables import RawTables

D = dt.date


def T(y, m, d, h=12):
    return dt.datetime(y, m, d, h, 0, 0)


def raw_tables(spark, *, customers=None, subscriptions=None, items=None, products=None, tiers=None,
               usage=(), payments=()) -> RawTables:
    """One customer with one subscription starting 2024-01-01: a monthly plan item
    (si_1a, 500.00) and a metered item (si_1b, 10 free units then 3.00 a unit)."""
    customers = customers if customers is not None else [("cus_1", "Acme Test Co")]
    subscriptions = subscriptions if subscriptions is not None else [("sub_1", "cus_1", D(2024, 1, 1))]
    items = items if items is not None else [("si_1a", "sub_1", "prod_101"), ("si_1b", "sub_1", "prod_102")]
    products = products if products is not None else [
        ("prod_101", "month", 1, "plan", 50000), ("prod_102", "month", 1, "reports", None)]
    tiers = tiers if tiers is not None else [("prod_102", 10, 0), ("prod_102", None, 300)]
    data = {"customer_accounts": customers, "subscriptions": subscriptions, "subscription_items": items,
            "products": products, "price_tiers": tiers, "usage_records": list(usage), "payments": list(payments)}
    return RawTables(**{n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in data.items()})
