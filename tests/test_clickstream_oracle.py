"""Every clickstream query against its DuckDB reference SQL, on two samples.

The odd-rows sample adds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_ordered, assert_same_rows, duck
from shoplens.operators import clickstream_sql as sql
from shoplens.plans import batch, folder

CASES = {
    "event_window": sql.EVENT_WINDOW_SQL,
    "user_behavior": sql.USER_BEHAVIOR_SQL,
    "price_variation": sql.PRICE_VARIATION_SQL,
    "event_window_subunit_parity": sql.EVENT_WINDOW_SUBUNIT_PARITY_SQL,
    "clickstream_quality_summary": sql.CLICKSTREAM_QUALITY_SUMMARY_SQL,
    "daily_view_change": sql.DAILY_VIEW_CHANGE_SQL,
    "monthly_category_sales": sql.MONTHLY_CATEGORY_SALES_SQL,
    "category_spender_rank": sql.CATEGORY_SPENDER_RANK_SQL,
    "user_conversion": sql.USER_CONVERSION_SQL,
    "user_category_spend": sql.USER_CATEGORY_SPEND_SQL,
    "product_sales_growth": sql.PRODUCT_SALES_GROWTH_SQL,
    "monthly_product_rank": sql.MONTHLY_PRODUCT_RANK_SQL,
    "category_product_sales": sql.CATEGORY_PRODUCT_SALES_SQL,
    "price_band_sales": sql.PRICE_BAND_SALES_SQL,
    "cart_abandonment": sql.CART_ABANDONMENT_SQL,
    "monthly_category_purchases": sql.MONTHLY_CATEGORY_PURCHASES_SQL,
    "category_top_spenders": sql.CATEGORY_TOP_SPENDERS_SQL,
    "user_spend_per_view": sql.USER_SPEND_PER_VIEW_SQL,
    "user_category_purchases": sql.USER_CATEGORY_PURCHASES_SQL,
    "overall_product_rank": sql.OVERALL_PRODUCT_RANK_SQL,
    "top_products_per_category": sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "category_price_band_sales": sql.CATEGORY_PRICE_BAND_SALES_SQL,
    "carted_never_purchased": sql.CARTED_NEVER_PURCHASED_SQL,
    "category_product_purchases": sql.CATEGORY_PRODUCT_PURCHASES_SQL,
    "product_purchase_growth": sql.PRODUCT_PURCHASE_GROWTH_SQL,
    "category_monthly_funnel": sql.CATEGORY_MONTHLY_FUNNEL_SQL,
    "product_conversion": sql.PRODUCT_CONVERSION_SQL,
    "cart_removal_rate": sql.CART_REMOVAL_RATE_SQL,
    "daily_event_type_counts": sql.DAILY_EVENT_TYPE_COUNTS_SQL,
    "daily_product_price_range": sql.DAILY_PRODUCT_PRICE_RANGE_SQL,
    "product_price_range": sql.PRODUCT_PRICE_RANGE_SQL,
    "monthly_category_active_users": sql.MONTHLY_CATEGORY_ACTIVE_USERS_SQL,
    "session_funnel": sql.SESSION_FUNNEL_SQL,
    "brand_monthly_sales": sql.BRAND_MONTHLY_SALES_SQL,
    "hourly_activity_profile": sql.HOURLY_ACTIVITY_PROFILE_SQL,
}

# Reports whose row order is part of the result.
ORDERED = {
    "daily_view_change",
    "user_category_spend",
    "user_category_purchases",
    "product_sales_growth",
    "product_purchase_growth",
    "category_product_sales",
    "category_product_purchases",
    "cart_abandonment",
    "carted_never_purchased",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd, name):
    for data_dir in (sf001, odd):
        df = getattr(folder, name)(spark, data_dir)
        con = duck(data_dir)
        if name in ORDERED:
            assert_same_ordered(df, con, CASES[name])
        else:
            assert_same_rows(df, con, CASES[name])


def test_rejected_rows_match_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        df = folder.clickstream_rejected_rows(spark, data_dir)
        assert_same_rows(df, duck(data_dir), sql.CLICKSTREAM_REJECTED_ROWS_SQL)


def test_mart_load_returns_cleaned_rows_and_writes_marts(spark, sf001):
    df = folder.clickstream_mart_load(spark, sf001)
    con = duck(sf001)
    assert_same_rows(df, con, sql.CLEANED_EVENTS_SQL)
    marts = batch.read_marts(spark, folder.DATABASE)
    assert_same_rows(marts[batch.EVENT_WINDOW], con, sql.EVENT_WINDOW_SQL)
    assert_same_rows(marts[batch.USER_BEHAVIOR], con, sql.USER_BEHAVIOR_SQL)
    assert_same_rows(marts[batch.PRICE_VARIATION], con, sql.PRICE_VARIATION_SQL)
    # Running the job again leaves the same tables.
    folder.clickstream_mart_load(spark, sf001)
    assert spark.table("shoplens.user_behavior").count() == df.count()
