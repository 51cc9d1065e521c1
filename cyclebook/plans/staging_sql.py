"""Reference SQL (DuckDB) for the staging results and marts, over views named after
the raw exports. Tests run it next to the Spark jobs and compare the results."""

# Common table expressions for the staging results and the product dimension.
STAGING_CTES = """
stg_customer as (
    select cast(regexp_replace(customer_id, 'cus_', '') as integer) as customer_id, customer_name
    from customer_accounts
),
stg_payment as (
    select cast(regexp_replace(payment_id, 'pay_', '') as integer) as payment_id,
           cast(regexp_replace(subscription_id, 'sub_', '') as integer) as subscription_id,
           cast(regexp_replace(customer_id, 'cus_', '') as integer) as customer_id,
           "date" as payment_date,
           cast(cast(amount as decimal(18,0)) * 0.01 as decimal(18,2)) as amount
    from payments
),
stg_product as (
    select cast(regexp_replace(product_id, 'prod_', '') as integer) as product_id,
           interval_type, interval_count, "type",
           cast(cast(unit_amount as decimal(18,0)) * 0.01 as decimal(18,2)) as unit_cost_dollars
    from products
),
stg_subscription as (
    select regexp_replace(i.subscription_item_id, 'si_', '') as subscription_item_id,
           cast(regexp_replace(i.subscription_id, 'sub_', '') as integer) as subscription_id,
           cast(regexp_replace(i.product_id, 'prod_', '') as integer) as product_id,
           cast(regexp_replace(s.customer_id, 'cus_', '') as integer) as customer_id,
           s.subscription_date as subscription_start_date
    from subscription_items i inner join subscriptions s on i.subscription_id = s.subscription_id
),
stg_tier as (
    select cast(regexp_replace(product_id, 'prod_', '') as integer) as product_id,
           max(usage_to) as max_billing_amount,
           cast(max(cast(unit_amount as decimal(18,0)) * 0.01) as decimal(18,2)) as unit_cost_dollars
    from price_tiers
    group by 1
),
stg_usage as (
    select regexp_replace(subscription_item_id, 'si_', '') as subscription_item_id,
           "timestamp" as product_used_at, quantity
    from usage_records
),
dim_product as (
    select p.product_id, p.interval_type, p.interval_count, p."type" as product_type, t.max_billing_amount,
           coalesce(p.unit_cost_dollars, t.unit_cost_dollars) as unit_cost_dollars
    from stg_product p left join stg_tier t on p.product_id = t.product_id
)"""


def with_staging(body: str, more_ctes: str = "") -> str:
    ctes = STAGING_CTES + ("," + more_ctes if more_ctes else "")
    return "with recursive " + ctes + "\n" + body


STG_CUSTOMER_SQL = with_staging("select * from stg_customer")
STG_PAYMENT_SQL = with_staging("select * from stg_payment")
STG_PRODUCT_SQL = with_staging("select * from stg_product")
STG_SUBSCRIPTION_SQL = with_staging("select * from stg_subscription")
STG_TIER_SQL = with_staging("select * from stg_tier")
STG_USAGE_SQL = with_staging("select * from stg_usage")
DIM_CUSTOMER_SQL = STG_CUSTOMER_SQL
FCT_PAYMENT_SQL = STG_PAYMENT_SQL
FCT_SUBSCRIPTION_SQL = STG_SUBSCRIPTION_SQL
DIM_PRODUCT_SQL = with_staging("select * from dim_product")
