"""Reference SQL (DuckDB) for the final state of the streaming totals: the same
aggregates over the whole table."""

USAGE_STREAM_DAILY_TOTALS_SQL = """
select subscription_item_id, cast("timestamp" as date) as usage_date, cast(sum(quantity) as bigint) as quantity,
       count(*) as event_count
from usage_records group by 1, 2"""

PAYMENT_STREAM_PAID_TOTALS_SQL = """
select customer_id, count(*) as payment_count,
       cast(sum(cast(amount as decimal(18,0)) * 0.01) as decimal(38,2)) as total_paid,
       max("date") as last_payment_date
from payments group by 1"""
