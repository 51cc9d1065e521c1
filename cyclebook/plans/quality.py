"""Key, reference and format checks on the raw exports.

Nothing is enforced between the raw tables, so these checks count the rows that break
an expectation and set them aside in a quarantine table (check name, table name and
the row as JSON). The tables themselves are passed on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.sources.tables import RawTables

# Expected id formats: a prefix and a decimal number; item ids end in one lower-case letter.
ID_FORMATS = {
    ("customer_accounts", "customer_id"): r"^cus_[0-9]+\z",
    ("subscriptions", "subscription_id"): r"^sub_[0-9]+\z",
    ("subscriptions", "customer_id"): r"^cus_[0-9]+\z",
    ("subscription_items", "subscription_item_id"): r"^si_[0-9]+[a-z]\z",
    ("subscription_items", "subscription_id"): r"^sub_[0-9]+\z",
    ("subscription_items", "product_id"): r"^prod_[0-9]+\z",
    ("products", "product_id"): r"^prod_[0-9]+\z",
    ("price_tiers", "product_id"): r"^prod_[0-9]+\z",
    ("usage_records", "subscription_item_id"): r"^si_[0-9]+[a-z]\z",
    ("payments", "payment_id"): r"^pay_[0-9]+\z",
    ("payments", "subscription_id"): r"^sub_[0-9]+\z",
    ("payments", "customer_id"): r"^cus_[0-9]+\z",
}

CHECKS = [
    "customer_id_repeated", "subscription_no_customer", "item_no_subscription", "item_no_product",
    "tier_no_product", "usage_no_item", "payment_no_subscription", "payment_no_customer",
    "payment_other_customer", "usage_repeated_row", "id_bad_format",
]


# Rows as JSON keep all their columns, and times all their decimals.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _tag(df: DataFrame, check: str | F.Column, table: str) -> DataFrame:
    """Failing rows as JSON with the check's name, which a column ``check`` can give."""
    name = F.lit(check) if isinstance(check, str) else check
    return df.select(name.alias("check_name"), F.lit(table).alias("table_name"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "check"]), JSON_OPTIONS).alias("row_json"))


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` has no match in ``parent`` (a NULL key has none)."""
    # The parent's keys stay as they are: grouping them first would tie the join to that
    # grouping, and adaptive execution could no longer split a key with very many rows.
    keys = parent.select(F.col(parent_key).alias("_k"))
    return child.join(keys, child[key] == keys["_k"], "left_anti")


def _bad_format(table: str) -> F.Column:
    """Whether any id of the table's row is NULL or not in its format."""
    return F.greatest(*[F.col(c).isNull() | ~F.col(c).rlike(pattern) for (t, c), pattern in ID_FORMATS.items() if t == table], F.lit(False))


def _usage_checks(usage: DataFrame, items: DataFrame) -> DataFrame:
    """The three checks of usage rows. Identical rows are counted once for all of them, so usage
    is read and shuffled by row only once."""
    columns = usage.columns
    groups = usage.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    unknown = _orphans(groups, "subscription_item_id", items, "subscription_item_id")
    times = F.array(F.struct(F.lit("usage_repeated_row").alias("check"), (F.col("_n") - 1).alias("n")),
                    F.struct(F.lit("id_bad_format").alias("check"), F.when(_bad_format("usage_records"), F.col("_n")).otherwise(0).alias("n")))
    failed = (groups.select(*columns, F.inline(times))
              .unionByName(unknown.select(*columns, F.lit("usage_no_item").alias("check"), F.col("_n").alias("n"))).where(F.col("n") > 0))
    each = failed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return _tag(each.select(*columns, "check"), F.col("check"), "usage_records")


def _payment_subscription_checks(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments whose subscription isn't on file or belongs to another customer."""
    owners = subscriptions.select(F.col("subscription_id").alias("_s"), F.col("customer_id").alias("_owner"))
    check = (F.when(F.col("_s").isNull(), "payment_no_subscription")
             .when(~F.col("_owner").eqNullSafe(F.col("customer_id")), "payment_other_customer"))
    joined = payments.join(owners, payments["subscription_id"] == owners["_s"], "left").withColumn("check", check)
    return _tag(joined.where(F.col("check").isNotNull()).select(*payments.columns, "check"), F.col("check"), "payments")


def quarantine_rows(raw: RawTables) -> DataFrame:
    """All rows failing a check, tagged with the check and source table."""
    ca, sb, it = raw.customer_accounts, raw.subscriptions, raw.subscription_items
    pr, ti, us, pa = raw.products, raw.price_tiers, raw.usage_records, raw.payments
    parts = []
    dup_ids = ca.groupBy(F.col("customer_id").alias("_k")).count().where(F.col("count") > 1).select("_k")
    repeated = ca.join(dup_ids, ca["customer_id"].eqNullSafe(dup_ids["_k"]), "left_semi")
    parts.append(_tag(repeated, "customer_id_repeated", "customer_accounts"))
    parts.append(_tag(_orphans(sb, "customer_id", ca, "customer_id"), "subscription_no_customer", "subscriptions"))
    parts.append(_tag(_orphans(it, "subscription_id", sb, "subscription_id"), "item_no_subscription",
                      "subscription_items"))
    parts.append(_tag(_orphans(it, "product_id", pr, "product_id"), "item_no_product", "subscription_items"))
    parts.append(_tag(_orphans(ti, "product_id", pr, "product_id"), "tier_no_product", "price_tiers"))
    parts.append(_usage_checks(us, it))
    parts.append(_payment_subscription_checks(pa, sb))
    parts.append(_tag(_orphans(pa, "customer_id", ca, "customer_id"), "payment_no_customer", "payments"))
    parts += [_tag(df.where(_bad_format(name)), "id_bad_format", name) for name, df in raw.items() if name != "usage_records"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_orphan_checks(quarantine: DataFrame) -> DataFrame:
    """Number of violating rows per check; every check appears, 0 when clean."""
    spark = quarantine.sparkSession
    names = spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    counts = quarantine.groupBy("check_name").agg(F.count(F.lit(1)).alias("violating_rows"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violating_rows"), F.lit(0)).cast("long").alias("violating_rows"))
