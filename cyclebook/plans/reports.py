"""Balance reports on chosen report dates.

For each report date r and customer: usage charges already due, plan charges and
payments dated before r, and the billable share of usage so far. The facts are grouped
by customer and by the first report date after them (see ``ReportCalendar``) and only
those groups are repeated per later report date, so no fact is paired with every date.

The few groups of a customer are brought together before they are repeated. All that follows is
per customer, so the repeated rows are added up and joined where they are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.dates import cycle_bounds, month_label
from cyclebook.functions.money import MONEY_SUM, PERCENT, rounded_percent
from cyclebook.operators.report_dates import ReportCalendar
from cyclebook.operators.tasks import in_bounded_tasks

CUST = "customer_id"
RDATE = "report_date"


def report_calendar(params: BillingParams) -> ReportCalendar:
    return ReportCalendar.of(params.report_dates())


def usage_is_due_by_text(report_date, same_month_ind, used_on):
    """Dueness as the balance report decides it: a row whose billing month differs
    from its calendar month is always due; otherwise only when the report's ``M/YYYY``
    label sorts after the text ``m/m`` of the usage month (code point order)."""
    lbl = month_label(F.month(report_date), F.year(report_date))
    mm = F.concat(F.month(used_on).cast("string"), F.lit("/"), F.month(used_on).cast("string"))
    return (same_month_ind == 0) | ((same_month_ind == 1) & (lbl > mm))


def usage_due_pairs(ledger: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    """Every (report date, usage ledger row) pair where the row is dated before the
    report date and counts as due there."""
    cal = report_calendar(params)
    df = ledger.select(CUST, "subscription_item_id", "product_used_at", "same_month_ind",
                       "billable_quantity", "unit_cost_dollars")
    df = cal.expand(df.withColumn("_b", cal.bucket(F.col("product_used_at"))), "_b")
    df = df.where(usage_is_due_by_text(F.col(RDATE), F.col("same_month_ind"), F.col("product_used_at")))
    return df.select(RDATE, "subscription_item_id", "product_used_at", CUST, "billable_quantity",
                     "unit_cost_dollars")


def _usage_groups(ledger: DataFrame, cal: ReportCalendar, extra_keys=()) -> DataFrame:
    """Ledger rows reduced to (customer, bucket, same-month flag, usage month, extras)."""
    money = F.col("billable_quantity") * F.col("unit_cost_dollars")
    return (ledger
            .where(F.col("product_used_at") < F.lit(cal.last()))
            .withColumn("_b", cal.bucket(F.col("product_used_at")))
            .groupBy(CUST, "_b", "same_month_ind", F.month("product_used_at").alias("_m"), *extra_keys)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.sum("billable_quantity").alias("_billable"),
                 F.sum("quantity").alias("_units"),
                 F.max("rolling_sum_quantity_total").alias("_max_total"),
                 F.sum(money).alias("_money")))


def _by_customer(groups: DataFrame, rows: int) -> DataFrame:
    """All groups of a customer in one task, and for about ``rows`` facts, if these are many, in
    tasks of bounded size."""
    dealt = in_bounded_tasks(groups, rows, CUST)
    return groups.repartition(CUST) if dealt is groups else dealt


def usage_report_parts(ledger: DataFrame, params: BillingParams = BillingParams(),
                       due_rule: str = "text", rows: int = 0) -> DataFrame:
    """Per (report date, customer) with at least one usage row before the date:
    ``due_rows``, ``report_balance_due`` (due billable units x price, NULL prices
    skipped), ``billable_units``, ``units``, ``max_total`` (largest lifetime running
    total) and ``percent_reports_billable``.

    ``due_rule`` 'text' is the report's text comparison; 'cycle_close' counts usage
    as due only once its billing cycle has ended before the report date. ``rows`` is about the
    number of usage days and payments.
    """
    cal = report_calendar(params)
    if due_rule == "text":
        groups = _by_customer(_usage_groups(ledger, cal), rows)
        pairs = cal.expand(groups, "_b")
        m = F.col("_m")
        lbl = month_label(F.month(RDATE), F.year(RDATE))
        due = (F.col("same_month_ind") == 0) | (
            (F.col("same_month_ind") == 1) & (lbl > F.concat(m.cast("string"), F.lit("/"), m.cast("string"))))
    elif due_rule == "cycle_close":
        _, end = cycle_bounds(F.col("billing_year"), F.col("billing_month"), F.col("subscription_start_date"))
        due_from = cal.bucket(F.greatest(F.col("product_used_at"), end))
        groups = _by_customer(_usage_groups(ledger.withColumn("_due_b", due_from), cal, extra_keys=("_due_b",)), rows)
        pairs = cal.expand(groups, "_b")
        due = F.col("_report_index") >= F.col("_due_b")
    else:
        raise ValueError(f"unknown due rule {due_rule!r}")
    out = pairs.groupBy(RDATE, CUST).agg(
        F.sum(F.when(due, F.col("_rows")).otherwise(0)).alias("due_rows"),
        F.sum(F.when(due, F.col("_money"))).alias("report_balance_due"),
        F.sum("_billable").alias("billable_units"),
        F.sum("_units").alias("units"),
        F.max("_max_total").alias("max_total"),
    )
    return out.select(
        RDATE, CUST, "due_rows",
        F.col("report_balance_due").cast(MONEY_SUM).alias("report_balance_due"),
        F.col("billable_units").cast("long"), F.col("units").cast("long"), F.col("max_total").cast("long"),
        rounded_percent(F.col("billable_units"), F.col("max_total")).alias("percent_reports_billable"))


def usage_due_to_date(ledger: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    parts = usage_report_parts(ledger, params)
    return parts.where(F.col("due_rows") > 0).select(RDATE, CUST, "report_balance_due")


def billable_share_to_date(ledger: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    parts = usage_report_parts(ledger, params)
    return parts.select(RDATE, CUST, "percent_reports_billable")


def _sum_before_dates(facts: DataFrame, date_col: str, value_col: str, out_col: str,
                      params: BillingParams, rows: int) -> DataFrame:
    """Per (report date, customer) with a fact dated strictly before the report date:
    the sum of ``value_col`` (NULLs skipped, NULL when all are NULL). A running total holds from
    its own report date up to the one before the customer's next."""
    cal = report_calendar(params)
    groups = (facts
              .where(F.col(date_col) < F.lit(cal.last()))
              .withColumn("_b", cal.bucket(F.col(date_col)))
              .groupBy(CUST, "_b").agg(F.sum(value_col).alias("_v")))
    w = Window.partitionBy(CUST).orderBy("_b")
    totals = _by_customer(groups, rows).withColumns({
        "_total": F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_last": F.lead("_b").over(w) - 1})
    return cal.expand(totals, "_b", last_col="_last").select(RDATE, CUST, F.col("_total").cast(MONEY_SUM).alias(out_col))


def plan_due_to_date(plan_ledger_df: DataFrame, params: BillingParams = BillingParams(), rows: int = 0) -> DataFrame:
    """Per (report date, customer): plan charges dated before the report date."""
    return _sum_before_dates(plan_ledger_df, "billing_date", "unit_cost_dollars", "plan_balance_due", params, rows)


def paid_to_date(fct_payment: DataFrame, params: BillingParams = BillingParams(), rows: int = 0) -> DataFrame:
    """Per (report date, customer): payments dated before the report date; undated
    payments never count."""
    return _sum_before_dates(fct_payment.where(F.col("payment_date").isNotNull()), "payment_date", "amount",
                             "total_payment_completed", params, rows)


def _assemble(usage_parts: DataFrame, plan_due: DataFrame, paid: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The parts side by side, for customers with due usage. Parts without a customer don't belong
    together. The parts are stacked and grouped: unlike a join on date and customer, that leaves
    rows that are dealt out by customer where they are."""
    known = F.col(CUST).isNotNull()
    parts = (usage_parts.where(F.col("due_rows") > 0)
             .unionByName(plan_due.where(known), allowMissingColumns=True)
             .unionByName(paid.where(known), allowMissingColumns=True))
    values = ["due_rows", "report_balance_due", "percent_reports_billable", "plan_balance_due", "total_payment_completed"]
    df = parts.groupBy(RDATE, CUST).agg(*[F.max(c).alias(c) for c in values]).where(F.col("due_rows").isNotNull())
    df = df.join(dim_customer.select(CUST, "customer_name"), CUST, "left")
    balance = F.col("report_balance_due") + F.col("plan_balance_due") - F.col("total_payment_completed")
    return df.select(RDATE, CUST, "customer_name", balance.cast(MONEY_SUM).alias("total_overdue_balance"),
                     F.col("percent_reports_billable").cast(PERCENT))


def balance_report_by_customer(ledger: DataFrame, plan_ledger_df: DataFrame, fct_payment: DataFrame,
                               dim_customer: DataFrame, params: BillingParams = BillingParams(),
                               due_rule: str = "text", rows: int = 0) -> DataFrame:
    """Overdue balance and billable share per (report date, customer) with due usage.

    The balance is usage due + plan due - paid, NULL when any part is missing, and a
    credit stays negative. Customers without due usage at a date have no row there. ``rows`` is
    about the number of usage days and payments.
    """
    return _assemble(usage_report_parts(ledger, params, due_rule, rows),
                     plan_due_to_date(plan_ledger_df, params, rows), paid_to_date(fct_payment, params, rows), dim_customer)


def balance_report(ledger: DataFrame, plan_ledger_df: DataFrame, fct_payment: DataFrame,
                   dim_customer: DataFrame, params: BillingParams = BillingParams(), rows: int = 0) -> DataFrame:
    """The published balance report: no customer id, so equal names give separate
    rows; ordered by report date, then name with NULL last."""
    df = balance_report_by_customer(ledger, plan_ledger_df, fct_payment, dim_customer, params, rows=rows)
    return df.select(RDATE, "customer_name", "total_overdue_balance", "percent_reports_billable").orderBy(
        F.col(RDATE).asc(), F.col("customer_name").asc_nulls_last())


def balance_report_complete(ledger: DataFrame, plan_ledger_df: DataFrame, fct_payment: DataFrame,
                            dim_customer: DataFrame, params: BillingParams = BillingParams()) -> DataFrame:
    """Every customer on every report date; missing parts count as zero and the share
    is billable units over all units used before the date."""
    cal = report_calendar(params)
    keys = [RDATE, CUST]
    grid = dim_customer.select(CUST, "customer_name").withColumn(RDATE, F.explode(cal.dates_column()))
    usage = usage_report_parts(ledger, params)
    due = usage.select(*keys, F.when(F.col("due_rows") > 0, F.col("report_balance_due")).alias("_u"),
                       "billable_units", "units")
    df = (grid.join(due, keys, "left")
          .join(plan_due_to_date(plan_ledger_df, params), keys, "left")
          .join(paid_to_date(fct_payment, params), keys, "left"))
    zero = F.lit(0).cast(MONEY_SUM)
    balance = (F.coalesce(F.col("_u"), zero) + F.coalesce(F.col("plan_balance_due"), zero)
               - F.coalesce(F.col("total_payment_completed"), zero))
    return df.select(RDATE, CUST, "customer_name", balance.cast(MONEY_SUM).alias("total_overdue_balance"),
                     rounded_percent(F.col("billable_units"), F.col("units")).alias("percent_reports_billable"))
