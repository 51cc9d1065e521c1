"""Helpers to compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["customer_accounts", "subscriptions", "subscription_items", "products", "price_tiers",
              "usage_records", "payments"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if v is None:
        return ("n", "")
    return ("s", str(v))


def bag(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str, check_order_by: list[str] | None = None):
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark: {only_spark}; "
                             f"only in DuckDB: {only_duck}")
    return spark_rows
