"""Reference SQL (DuckDB) for the analyses and checks on the raw exports."""

from cyclebook.plans.staging_sql import with_staging

_TIER_BANDS = """
distinct_bands as (
    select distinct cast(regexp_replace(product_id, 'prod_', '') as integer) as product_id, usage_to, unit_amount
    from price_tiers
),
tier_bands as (
    select product_id,
           cast(row_number() over w as integer) as band_number,
           cast(coalesce(max(usage_to) over (w rows between unbounded preceding and 1 preceding), 0) as integer)
               as usage_from,
           usage_to,
           cast(cast(unit_amount as decimal(18,0)) * 0.01 as decimal(18,2)) as unit_cost_dollars
    from distinct_bands
    window w as (partition by product_id order by usage_to asc nulls last, unit_amount asc nulls last)
)"""

TIER_BANDS_SQL = with_staging("select * from tier_bands", _TIER_BANDS)

USAGE_DUPLICATES_SQL = with_staging("""
select subscription_item_id, cast(sum(n - 1) as bigint) as repeated_rows,
       cast(coalesce(sum((n - 1) * quantity), 0) as bigint) as extra_units
from (select subscription_item_id, "timestamp", quantity, count(*) as n
      from usage_records group by all having count(*) > 1)
group by 1""")

TOP_USAGE_ITEMS_SQL = with_staging("""
select cast(row_number() over (order by total_units desc, subscription_item_id) as integer) as usage_rank,
       subscription_item_id, total_units, event_count
from (select subscription_item_id, cast(coalesce(sum(quantity), 0) as bigint) as total_units,
             count(*) as event_count
      from usage_records group by 1)
order by total_units desc, subscription_item_id
limit 100""")

KEY_ORPHAN_CHECKS_SQL = with_staging("""
select 'customer_id_repeated' as check_name,
       (select count(*) from customer_accounts where customer_id in
            (select customer_id from customer_accounts group by 1 having count(*) > 1)) as violating_rows
union all select 'subscription_no_customer',
       (select count(*) from subscriptions s where not exists
            (select 1 from customer_accounts c where c.customer_id = s.customer_id))
union all select 'item_no_subscription',
       (select count(*) from subscription_items i where not exists
            (select 1 from subscriptions s where s.subscription_id = i.subscription_id))
union all select 'item_no_product',
       (select count(*) from subscription_items i where not exists
            (select 1 from products p where p.product_id = i.product_id))
union all select 'tier_no_product',
       (select count(*) from price_tiers t where not exists (select 1 from products p where p.product_id = t.product_id))
union all select 'usage_no_item',
       (select count(*) from usage_records u where not exists
            (select 1 from subscription_items i where i.subscription_item_id = u.subscription_item_id))
union all select 'payment_no_subscription',
       (select count(*) from payments p where not exists
            (select 1 from subscriptions s where s.subscription_id = p.subscription_id))
union all select 'payment_no_customer',
       (select count(*) from payments p where not exists
            (select 1 from customer_accounts c where c.customer_id = p.customer_id))
union all select 'payment_other_customer',
       (select count(*) from payments p inner join subscriptions s on s.subscription_id = p.subscription_id
        where s.customer_id is distinct from p.customer_id)
union all select 'usage_repeated_row',
       (select coalesce(sum(n - 1), 0) from (select count(*) as n from usage_records group by subscription_item_id, "timestamp", quantity))
union all select 'id_bad_format',
       (select count(*) from customer_accounts where not coalesce(regexp_full_match(customer_id, 'cus_[0-9]+'), false))
     + (select count(*) from subscriptions
        where not coalesce(regexp_full_match(subscription_id, 'sub_[0-9]+'), false)
           or not coalesce(regexp_full_match(customer_id, 'cus_[0-9]+'), false))
     + (select count(*) from subscription_items
        where not coalesce(regexp_full_match(subscription_item_id, 'si_[0-9]+[a-z]'), false)
           or not coalesce(regexp_full_match(subscription_id, 'sub_[0-9]+'), false)
           or not coalesce(regexp_full_match(product_id, 'prod_[0-9]+'), false))
     + (select count(*) from products where not coalesce(regexp_full_match(product_id, 'prod_[0-9]+'), false))
     + (select count(*) from price_tiers where not coalesce(regexp_full_match(product_id, 'prod_[0-9]+'), false))
     + (select count(*) from usage_records
        where not coalesce(regexp_full_match(subscription_item_id, 'si_[0-9]+[a-z]'), false))
     + (select count(*) from payments
        where not coalesce(regexp_full_match(payment_id, 'pay_[0-9]+'), false)
           or not coalesce(regexp_full_match(subscription_id, 'sub_[0-9]+'), false)
           or not coalesce(regexp_full_match(customer_id, 'cus_[0-9]+'), false))""")
