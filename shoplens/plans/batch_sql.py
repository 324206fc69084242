"""Reference SQL for the report refresh, written for DuckDB.

The refresh writes each of the ten reports to a table; its summary is one
row per report with the number of rows written.  Runs over ``shop_events``.
"""

from shoplens.operators import clickstream_sql as sql

# The ten reports in the order the refresh writes them.
_REPORTS = (
    ("daily_view_change", sql.DAILY_VIEW_CHANGE_SQL),
    ("monthly_category_sales", sql.MONTHLY_CATEGORY_SALES_SQL),
    ("category_spender_rank", sql.CATEGORY_SPENDER_RANK_SQL),
    ("user_conversion", sql.USER_CONVERSION_SQL),
    ("user_category_spend", sql.USER_CATEGORY_SPEND_SQL),
    ("product_sales_growth", sql.PRODUCT_SALES_GROWTH_SQL),
    ("monthly_product_rank", sql.MONTHLY_PRODUCT_RANK_SQL),
    ("category_product_sales", sql.CATEGORY_PRODUCT_SALES_SQL),
    ("price_band_sales", sql.PRICE_BAND_SALES_SQL),
    ("cart_abandonment", sql.CART_ABANDONMENT_SQL),
)

CLICKSTREAM_REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({query})" for name, query in _REPORTS
)
