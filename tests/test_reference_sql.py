"""Each job against its reference SQL, as bags of rows, on generated tables and on the
copy with NULLs, repeated rows and repeated keys."""

import pytest

from cyclebook import jobs
from cyclebook.plans import analytics_sql, staging_sql
from tests.compare import assert_same_bag, duck

CASES = {
    "stg_customer": staging_sql.STG_CUSTOMER_SQL,
    "stg_payment": staging_sql.STG_PAYMENT_SQL,
    "stg_product": staging_sql.STG_PRODUCT_SQL,
    "stg_subscription": staging_sql.STG_SUBSCRIPTION_SQL,
    "stg_tier": staging_sql.STG_TIER_SQL,
    "stg_usage": staging_sql.STG_USAGE_SQL,
    "dim_customer": staging_sql.DIM_CUSTOMER_SQL,
    "dim_product": staging_sql.DIM_PRODUCT_SQL,
    "fct_payment": staging_sql.FCT_PAYMENT_SQL,
    "fct_subscription": staging_sql.FCT_SUBSCRIPTION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_bag(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])


ANALYSES = {
    "tier_bands": analytics_sql.TIER_BANDS_SQL,
    "usage_duplicates": analytics_sql.USAGE_DUPLICATES_SQL,
    "top_usage_items": analytics_sql.TOP_USAGE_ITEMS_SQL,
    "key_orphan_checks": analytics_sql.KEY_ORPHAN_CHECKS_SQL,
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_matches_reference_sql(spark, sf001, name):
    assert_same_bag(getattr(jobs, name)(spark, sf001), duck(sf001), ANALYSES[name])


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(jobs, name)(spark, odd), duck(odd), ANALYSES[name])
