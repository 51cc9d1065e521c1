"""Declared schemas of the seven raw billing exports. Types are never inferred."""

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customer_accounts": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("subscription_date", T.DateType()),
    ]),
    "subscription_items": T.StructType([
        T.StructField("subscription_item_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("interval_type", T.StringType()),
        T.StructField("interval_count", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("unit_amount", T.LongType()),
    ]),
    "price_tiers": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("usage_to", T.IntegerType()),
        T.StructField("unit_amount", T.LongType()),
    ]),
    "usage_records": T.StructType([
        T.StructField("subscription_item_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.LongType()),
    ]),
}

TABLE_NAMES = tuple(RAW_SCHEMAS)
