"""Books for the accounting system: the double-entry ledger and the recurring revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.config import BillingParams
from cyclebook.functions.money import MONEY_SUM
from cyclebook.operators.tasks import in_bounded_tasks
from cyclebook.plans.invoices import revenue_by_charge
from cyclebook.plans.ledgers import period_months
from cyclebook.sources.store import VersionedTable


class UnbalancedLedger(RuntimeError):
    """Debits and credits of a customer's month differ."""


def general_ledger(invoice_lines: DataFrame, anchored_charges: DataFrame, fct_payment: DataFrame, rows: int = 0) -> DataFrame:
    """Debits, credits and balance per customer, month and account.

    Invoices raise receivables, against deferred revenue for plans and revenue for usage. Plan revenue
    is moved out of the deferred account as it is earned, and dated payments turn receivables into
    cash. A negative amount swaps its two accounts. ``rows`` is about the number of customers' months.
    """
    is_plan = F.col("line_type") == "plan"
    invoiced = invoice_lines.select(
        "customer_id", F.last_day(F.make_date("invoice_year", "invoice_month", F.lit(1))).alias("month_end"), F.lit("receivables").alias("debited"),
        F.when(is_plan, "deferred_revenue").otherwise("usage_revenue").alias("credited"), "amount")
    earned = revenue_by_charge(anchored_charges).select("customer_id", F.last_day("month"), F.lit("deferred_revenue"), F.lit("plan_revenue"), "earned")
    paid = (fct_payment.where(F.col("payment_date").isNotNull())
            .select("customer_id", F.last_day("payment_date"), F.lit("cash"), F.lit("receivables"), F.col("amount").cast(MONEY_SUM)))
    zero = F.lit(0).cast(MONEY_SUM)
    # Amounts are added up per pair of accounts first, and only the sums are entered on both sides.
    pairs = (invoiced.union(earned).union(paid).groupBy("customer_id", "month_end", "debited", "credited")
             .agg(F.sum(F.greatest("amount", zero)).alias("up"), F.sum(F.greatest(-F.col("amount"), zero)).alias("down"))
             .where((F.col("up") != 0) | (F.col("down") != 0)))
    sides = F.array(F.struct(F.col("debited").alias("account"), F.col("up").alias("debit"), F.col("down").alias("credit")),
                    F.struct(F.col("credited").alias("account"), F.col("down").alias("debit"), F.col("up").alias("credit")))
    accounts = (in_bounded_tasks(pairs, rows, "customer_id").select("customer_id", "month_end", F.inline(sides))
                .groupBy("customer_id", "month_end", "account")
                .agg(F.sum("debit").cast(MONEY_SUM).alias("debit"), F.sum("credit").cast(MONEY_SUM).alias("credit")))
    so_far = Window.partitionBy("customer_id", "account").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return accounts.withColumn("balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(MONEY_SUM))


def store_ledger(table: VersionedTable, ledger: DataFrame) -> DataFrame:
    """Store a ledger and return the stored rows. One whose debits and credits differ in any
    customer's month raises ``UnbalancedLedger``, and the table keeps the version before."""
    written = table.write(ledger, ["customer_id", "month_end"])
    rows = table.rows(written)
    wrong = rows.groupBy("customer_id", "month_end").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit")).where("debit != credit").first()
    if wrong:
        raise UnbalancedLedger(f"customer {wrong.customer_id}, {wrong.month_end}: debits {wrong.debit}, credits {wrong.credit}")
    table.publish(written)
    return rows


def recurring_revenue_movements(plan_items: DataFrame, invoice_lines: DataFrame, params: BillingParams) -> DataFrame:
    """How new, regained, growing, shrinking and lost customers move monthly revenue, for every
    month from the start of the report range to the plan horizon.

    A customer's revenue is the monthly share of their plans, which never end, and the usage
    invoiced in the month. Only its changes are followed, so quiet months cost no rows.
    """
    first, end = F.trunc(F.lit(params.report_from), "month"), F.lit(params.plan_horizon)
    plans = (plan_items.where(F.col("unit_cost_dollars").isNotNull())
             .select("customer_id", F.greatest(F.trunc("subscription_start_date", "month"), first).alias("month"),
                     F.round(F.col("unit_cost_dollars") / period_months(), 2).cast(MONEY_SUM).alias("change")))
    invoiced_in = F.make_date("invoice_year", "invoice_month", F.lit(1))
    # Usage counts in its invoice month only, so the month after takes it away again.
    ups_and_downs = F.array(F.struct(F.col("month"), F.col("amount").alias("change")),
                            F.struct(F.add_months("month", 1).alias("month"), (-F.col("amount")).alias("change")))
    usage = (invoice_lines.where(F.col("line_type") == "usage").withColumn("month", invoiced_in).where(F.col("month") >= first)
             .select("customer_id", F.inline(ups_and_downs)))
    changes = (plans.unionByName(usage).where(F.col("month") < end).groupBy("customer_id", "month")
               .agg(F.sum("change").cast(MONEY_SUM).alias("change")).where(F.col("change") != 0))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    after = F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    changes = changes.withColumns({"after": after, "nth": F.row_number().over(by_month)})
    from_zero, to_zero = F.col("after") == F.col("change"), F.col("after") == 0
    heading = (F.when(from_zero & (F.col("nth") == 1), "new").when(from_zero, "regained").when(to_zero, "lost")
               .when(F.col("change") > 0, "expansion").otherwise("contraction"))
    headings = ["new", "regained", "expansion", "contraction", "lost"]
    sums = (changes.withColumn("heading", heading).groupBy("month")
            .agg(*[F.sum(F.when(F.col("heading") == h, F.col("change"))).alias(h) for h in headings],
                 (F.count_if(from_zero) - F.count_if(to_zero)).alias("joined")))
    months = plan_items.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(end, 1), F.expr("interval 1 month"))).alias("month"))
    filled = months.join(sums, "month", "left").na.fill(0)
    moved = sum((F.col(h) for h in headings[1:]), F.col(headings[0]))
    # One row a month is left here, so a single task numbers them.
    so_far = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(moved).over(so_far)
    return filled.select(F.col("month").alias("revenue_month"), (closing - moved).cast(MONEY_SUM).alias("opening"),
                         *[F.col(h).cast(MONEY_SUM).alias(h) for h in headings], closing.cast(MONEY_SUM).alias("closing"),
                         F.sum("joined").over(so_far).alias("customers"))
