"""Reference SQL for the clickstream operators, written for DuckDB.

Each constant is a complete query over a view named ``shop_events`` (the raw
export, all text) that states independently what the matching operator
returns.  The test suite runs them and compares results.  Money is summed as
DECIMAL(18,4) and returned as DOUBLE, as the operators do; Spark sorts NULL
first, so ascending sorts say ``NULLS FIRST``.
"""

# The cleaned rows: valid finite price above zero, date from the leading
# yyyy-MM-dd of the event time.
CLEANED_WITH_SQL = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS price_text
    FROM shop_events
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(price_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price_value,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}([ T]|$)')
                THEN CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) END AS event_date
    FROM trimmed
),
cleaned AS (
    SELECT event_date,
           event_type,
           CAST(year(event_date) AS INTEGER) AS year,
           CAST(month(event_date) AS INTEGER) AS month,
           CAST(day(event_date) AS INTEGER) AS day,
           category_id, category_code, product_id, user_id,
           price_value AS price,
           brand, user_session, event_time AS event_time_text
    FROM typed
    WHERE isfinite(price_value) AND price_value > 0
)
"""

_MONEY = "CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE)"

CLEANED_EVENTS_SQL = CLEANED_WITH_SQL + """
SELECT event_date, event_type, year, month, day, category_id, category_code, product_id, user_id, price
FROM cleaned
"""

EVENT_WINDOW_SQL = CLEANED_WITH_SQL + """
SELECT event_date, event_type, year, month, day, category_id, product_id, price FROM cleaned
"""

USER_BEHAVIOR_SQL = CLEANED_WITH_SQL + """
SELECT user_id, category_id, price, event_type, product_id FROM cleaned
"""

PRICE_VARIATION_SQL = CLEANED_WITH_SQL + """
SELECT event_date AS event_time, product_id, category_id, category_code, price FROM cleaned
"""

EVENT_WINDOW_SUBUNIT_PARITY_SQL = CLEANED_WITH_SQL + """
SELECT event_date, event_type, year, month, day, category_id, product_id, price
FROM cleaned WHERE price >= 1
"""

CLICKSTREAM_REJECTED_ROWS_SQL = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS price_text FROM shop_events
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(price_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price_value
    FROM trimmed
),
reasons AS (
    SELECT *,
           CASE WHEN price IS NULL OR price_text = '' THEN 'missing'
                WHEN regexp_matches(price_text, '(?i)^[+-]?(nan|infinity)$') THEN 'not_finite'
                WHEN price_value IS NULL THEN 'not_a_number'
                WHEN NOT isfinite(price_value) THEN 'not_finite'
                WHEN price_value <= 0 THEN 'not_positive'
           END AS reason
    FROM typed
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, reason
FROM reasons WHERE reason IS NOT NULL
"""

CLICKSTREAM_QUALITY_SUMMARY_SQL = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS price_text FROM shop_events
),
flags AS (
    SELECT *,
           NOT coalesce(regexp_matches(price_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                        AND isfinite(TRY_CAST(price_text AS DOUBLE))
                        AND TRY_CAST(price_text AS DOUBLE) > 0, false) AS invalid_price,
           event_time IS NOT NULL AND NOT coalesce(
               regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}([ T]|$)')
               AND try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS bad_event_time
    FROM trimmed
),
totals AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE invalid_price) AS invalid_price,
           count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
           count(*) FILTER (WHERE bad_event_time) AS bad_event_time,
           count(*) FILTER (WHERE event_type IS NULL
                            OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS unknown_event_type,
           count(*) FILTER (WHERE product_id IS NULL) AS null_product
    FROM flags
),
distinct_rows AS (
    SELECT count(*) AS n FROM (
        SELECT DISTINCT event_time, event_type, product_id, category_id, category_code,
                        brand, price, user_id, user_session
        FROM shop_events)
)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'rows' AS check_name, rows AS row_count FROM totals
    UNION ALL SELECT 'invalid_price', invalid_price FROM totals
    UNION ALL SELECT 'null_event_time', null_event_time FROM totals
    UNION ALL SELECT 'bad_event_time', bad_event_time FROM totals
    UNION ALL SELECT 'unknown_event_type', unknown_event_type FROM totals
    UNION ALL SELECT 'null_product', null_product FROM totals
    UNION ALL SELECT 'repeated_rows', totals.rows - distinct_rows.n FROM totals, distinct_rows
)
"""

DAILY_VIEW_CHANGE_SQL = CLEANED_WITH_SQL + """
SELECT event_date, category_id, daily_views,
       daily_views - LAG(daily_views, 1, 0) OVER (
           PARTITION BY category_id ORDER BY event_date NULLS FIRST) AS change_in_daily_views
FROM (SELECT event_date, category_id, count(*) AS daily_views
      FROM cleaned WHERE event_type = 'view' GROUP BY event_date, category_id)
ORDER BY event_date NULLS FIRST, category_id NULLS FIRST
"""

MONTHLY_CATEGORY_SALES_SQL = CLEANED_WITH_SQL + f"""
SELECT year, month, category_id, {_MONEY} AS total_sales,
       count(DISTINCT product_id) AS unique_products_sold
FROM cleaned GROUP BY year, month, category_id
ORDER BY year NULLS FIRST, month NULLS FIRST, category_id NULLS FIRST
"""

MONTHLY_CATEGORY_PURCHASES_SQL = CLEANED_WITH_SQL + f"""
SELECT year, month, category_id, {_MONEY} AS total_sales,
       count(DISTINCT product_id) AS unique_products_sold
FROM cleaned WHERE event_type = 'purchase' GROUP BY year, month, category_id
ORDER BY year NULLS FIRST, month NULLS FIRST, category_id NULLS FIRST
"""

CATEGORY_SPENDER_RANK_SQL = CLEANED_WITH_SQL + """
SELECT category_id, user_id,
       CAST(rank() OVER (PARTITION BY category_id
                         ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC) AS INTEGER) AS rank
FROM cleaned GROUP BY category_id, user_id
"""

CATEGORY_TOP_SPENDERS_SQL = CLEANED_WITH_SQL + """
SELECT category_id, user_id, CAST(total AS DOUBLE) AS total_spent, rank FROM (
    SELECT category_id, user_id, sum(CAST(price AS DECIMAL(18,4))) AS total,
           CAST(rank() OVER (PARTITION BY category_id
                             ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC) AS INTEGER) AS rank
    FROM cleaned WHERE event_type = 'purchase' GROUP BY category_id, user_id)
WHERE rank <= 1
"""

USER_CONVERSION_SQL = CLEANED_WITH_SQL + """
SELECT user_id, category_id,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,4)) ELSE 0 END) AS DOUBLE)
           AS total_spent_on_purchases,
       count(*) FILTER (WHERE event_type = 'purchase') AS number_of_purchases,
       count(*) FILTER (WHERE event_type = 'view') AS number_of_views,
       count(*) FILTER (WHERE event_type = 'purchase')
           / greatest(count(*) FILTER (WHERE event_type = 'view'), 1) AS purchase_view_ratio
FROM cleaned GROUP BY user_id, category_id
"""

USER_SPEND_PER_VIEW_SQL = CLEANED_WITH_SQL + """
SELECT user_id,
       CAST(spent AS DOUBLE) AS total_spent_on_purchases,
       views AS number_of_views,
       CAST(spent AS DOUBLE) / greatest(views, 1) AS spend_per_view
FROM (SELECT user_id,
             sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,4)) ELSE 0 END) AS spent,
             count(*) FILTER (WHERE event_type = 'view') AS views
      FROM cleaned GROUP BY user_id)
"""

USER_CATEGORY_SPEND_SQL = CLEANED_WITH_SQL + f"""
SELECT category_id, user_id, {_MONEY} AS total_spent
FROM cleaned GROUP BY category_id, user_id
ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC, category_id NULLS FIRST, user_id NULLS FIRST
"""

USER_CATEGORY_PURCHASES_SQL = CLEANED_WITH_SQL + f"""
SELECT category_id, user_id, {_MONEY} AS total_spent
FROM cleaned WHERE event_type = 'purchase' GROUP BY category_id, user_id
ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC, category_id NULLS FIRST, user_id NULLS FIRST
"""

_GROWTH = """
, months AS (SELECT *, year * 12 + month - 1 AS month_index FROM cleaned {where}),
target AS (SELECT max(month_index) AS t FROM months WHERE month_index IS NOT NULL),
sums AS (
    SELECT product_id,
           sum(CASE WHEN month_index = t THEN CAST(price AS DECIMAL(18,4)) END) AS total,
           sum(CASE WHEN month_index = t - 1 THEN CAST(price AS DECIMAL(18,4)) END) AS previous,
           count(*) FILTER (WHERE month_index = t) AS rows_in_month
    FROM months, target GROUP BY product_id
)
SELECT product_id, CAST(total AS DOUBLE) AS total_sales, CAST(previous AS DOUBLE) AS previous_month_sales,
       CAST(total - coalesce(previous, 0) AS DOUBLE) AS sales_growth
FROM sums WHERE rows_in_month > 0
ORDER BY total - coalesce(previous, 0) DESC, product_id NULLS FIRST
"""

PRODUCT_SALES_GROWTH_SQL = CLEANED_WITH_SQL + _GROWTH.format(where="")

PRODUCT_PURCHASE_GROWTH_SQL = CLEANED_WITH_SQL + _GROWTH.format(where="WHERE event_type = 'purchase'")

MONTHLY_PRODUCT_RANK_SQL = CLEANED_WITH_SQL + f"""
SELECT year, month, product_id, {_MONEY} AS total_sales,
       CAST(rank() OVER (PARTITION BY year, month
                         ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC) AS INTEGER) AS sales_rank
FROM cleaned WHERE event_type = 'purchase' GROUP BY year, month, product_id
"""

OVERALL_PRODUCT_RANK_SQL = CLEANED_WITH_SQL + """
SELECT product_id, CAST(total AS DOUBLE) AS total_sales, sales_rank FROM (
    SELECT product_id, sum(CAST(price AS DECIMAL(18,4))) AS total,
           CAST(rank() OVER (ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC) AS INTEGER) AS sales_rank
    FROM cleaned WHERE event_type = 'purchase' GROUP BY product_id)
WHERE sales_rank <= 100
"""

CATEGORY_PRODUCT_SALES_SQL = CLEANED_WITH_SQL + f"""
SELECT category_id, product_id, {_MONEY} AS total_sales
FROM cleaned GROUP BY category_id, product_id
ORDER BY category_id NULLS FIRST, sum(CAST(price AS DECIMAL(18,4))) DESC, product_id NULLS FIRST
LIMIT 10
"""

CATEGORY_PRODUCT_PURCHASES_SQL = CLEANED_WITH_SQL + f"""
SELECT category_id, product_id, {_MONEY} AS total_sales
FROM cleaned WHERE event_type = 'purchase' GROUP BY category_id, product_id
ORDER BY category_id NULLS FIRST, sum(CAST(price AS DECIMAL(18,4))) DESC, product_id NULLS FIRST
LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = CLEANED_WITH_SQL + """
SELECT category_id, product_id, CAST(total AS DOUBLE) AS total_sales, position FROM (
    SELECT category_id, product_id, sum(CAST(price AS DECIMAL(18,4))) AS total,
           CAST(row_number() OVER (PARTITION BY category_id
                                   ORDER BY sum(CAST(price AS DECIMAL(18,4))) DESC,
                                            product_id NULLS FIRST) AS INTEGER) AS position
    FROM cleaned WHERE event_type = 'purchase' GROUP BY category_id, product_id)
WHERE position <= 10
"""

_BAND = """CASE WHEN price < 200 THEN 'Less than 200e'
                WHEN price BETWEEN 200 AND 400 THEN '200e-400e'
                ELSE 'More than 400e' END"""

PRICE_BAND_SALES_SQL = CLEANED_WITH_SQL + f"""
SELECT {_BAND} AS price_category, count(*) AS number_of_sales
FROM cleaned WHERE event_type = 'purchase' GROUP BY 1
"""

CATEGORY_PRICE_BAND_SALES_SQL = CLEANED_WITH_SQL + f"""
SELECT category_id, {_BAND} AS price_category, count(*) AS number_of_sales
FROM cleaned WHERE event_type = 'purchase' GROUP BY 1, 2
"""

CART_ABANDONMENT_SQL = CLEANED_WITH_SQL + """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'cart') - count(*) FILTER (WHERE event_type = 'purchase')
           AS cart_without_purchase
FROM cleaned GROUP BY product_id
ORDER BY cart_without_purchase DESC, product_id NULLS FIRST
LIMIT 50
"""

CARTED_NEVER_PURCHASED_SQL = CLEANED_WITH_SQL + """
, pairs AS (
    SELECT user_id, product_id,
           count(*) FILTER (WHERE event_type = 'cart') AS carts,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases
    FROM cleaned WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT product_id, CAST(sum(carts) AS BIGINT) AS carts_without_purchase
FROM pairs WHERE carts > 0 AND purchases = 0
GROUP BY product_id
ORDER BY carts_without_purchase DESC, product_id
LIMIT 50
"""

CATEGORY_MONTHLY_FUNNEL_SQL = CLEANED_WITH_SQL + """
SELECT year, month, category_id, views, carts, removals, purchases,
       carts / greatest(views, 1) AS cart_rate,
       purchases / greatest(carts, 1) AS purchase_rate
FROM (SELECT year, month, category_id,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM cleaned GROUP BY year, month, category_id)
"""

PRODUCT_CONVERSION_SQL = CLEANED_WITH_SQL + """
SELECT product_id, views, carts, purchases, revenue, purchases / greatest(views, 1) AS view_to_purchase
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,4)) ELSE 0 END) AS DOUBLE)
                 AS revenue
      FROM cleaned GROUP BY product_id)
"""

CART_REMOVAL_RATE_SQL = CLEANED_WITH_SQL + """
SELECT product_id, carts, removals, removals / greatest(carts, 1) AS removal_rate
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals
      FROM cleaned WHERE event_type IN ('cart', 'remove_from_cart') GROUP BY product_id)
"""

DAILY_EVENT_TYPE_COUNTS_SQL = CLEANED_WITH_SQL + """
SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM cleaned GROUP BY event_date, event_type
"""

DAILY_PRODUCT_PRICE_RANGE_SQL = CLEANED_WITH_SQL + """
SELECT product_id, event_date, min_price, max_price, distinct_prices,
       max_price - lag(max_price) OVER (PARTITION BY product_id ORDER BY event_date) AS change_from_previous
FROM (SELECT product_id, event_date, min(price) AS min_price, max(price) AS max_price,
             count(DISTINCT price) AS distinct_prices
      FROM cleaned WHERE event_date IS NOT NULL AND product_id IS NOT NULL
      GROUP BY product_id, event_date)
"""

PRODUCT_PRICE_RANGE_SQL = CLEANED_WITH_SQL + """
SELECT product_id, min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       count(DISTINCT price) AS distinct_prices, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) AS observations
FROM cleaned WHERE product_id IS NOT NULL GROUP BY product_id
"""

MONTHLY_CATEGORY_ACTIVE_USERS_SQL = CLEANED_WITH_SQL + """
SELECT year, month, category_id,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM cleaned GROUP BY year, month, category_id
"""

# Exact counterparts of the sketch-based reports: their estimates are checked
# against these within the stated error, not for equality.
MONTHLY_CATEGORY_SALES_EXACT_SQL = MONTHLY_CATEGORY_SALES_SQL

DAILY_CATEGORY_VIEWERS_EXACT_SQL = CLEANED_WITH_SQL + """
SELECT event_date, category_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM cleaned WHERE event_type = 'view' GROUP BY event_date, category_id
"""

CATEGORY_PURCHASE_PRICES_SQL = CLEANED_WITH_SQL + """
SELECT category_id, price FROM cleaned WHERE event_type = 'purchase'
"""

SESSION_FUNNEL_SQL = CLEANED_WITH_SQL + """
SELECT event_date, count(*) AS sessions,
       count(*) FILTER (WHERE viewed) AS view_sessions,
       count(*) FILTER (WHERE carted) AS cart_sessions,
       count(*) FILTER (WHERE bought) AS purchase_sessions,
       count(*) FILTER (WHERE carted) / count(*) AS cart_share,
       count(*) FILTER (WHERE bought) / count(*) AS purchase_share
FROM (SELECT event_date, user_session,
             bool_or(event_type = 'view') AS viewed,
             bool_or(event_type = 'cart') AS carted,
             bool_or(event_type = 'purchase') AS bought
      FROM cleaned WHERE user_session IS NOT NULL AND event_date IS NOT NULL
      GROUP BY event_date, user_session)
GROUP BY event_date
"""

BRAND_MONTHLY_SALES_SQL = CLEANED_WITH_SQL + f"""
SELECT year, month, brand, {_MONEY} AS revenue, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM cleaned WHERE event_type = 'purchase' GROUP BY year, month, brand
"""

HOURLY_ACTIVITY_PROFILE_SQL = CLEANED_WITH_SQL + r"""
SELECT CAST(isodow(event_date) AS INTEGER) AS weekday,
       CAST(substr(event_time_text, 12, 2) AS INTEGER) AS hour,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,4)) ELSE 0 END) AS DOUBLE) AS revenue
FROM cleaned
WHERE event_date IS NOT NULL
  AND regexp_matches(event_time_text, '^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
GROUP BY 1, 2
"""
