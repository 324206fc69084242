"""Reference SQL for the buyer reports, written for DuckDB over ``shop_events``."""

from __future__ import annotations

from shoplens.operators.clickstream_sql import CLEANED_WITH_SQL

_EXACT = "CAST(price AS DECIMAL(38,10))"
_TIME = r"""CASE WHEN regexp_matches(event_time_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?$')
            THEN try_strptime(substr(event_time_text, 1, 19), '%Y-%m-%d %H:%M:%S') END"""

ALSO_BOUGHT_PRODUCTS_SQL = CLEANED_WITH_SQL + """,
bought AS (
    SELECT DISTINCT user_id, product_id FROM cleaned
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
),
shared AS (
    SELECT a.product_id, b.product_id AS also_bought, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, also_bought) AS INTEGER) AS position
    FROM shared
)
SELECT product_id, also_bought, position, shared_buyers,
       shared_buyers / (SELECT count(*) FROM bought b WHERE b.product_id = ranked.product_id) AS buyer_share
FROM ranked WHERE position <= 10
"""

BUYER_RFM_SCORES_SQL = CLEANED_WITH_SQL + f""",
buyers AS (
    SELECT user_id, max(event_date) AS last_purchase, count(*) AS purchases, sum({_EXACT}) AS spent
    FROM cleaned WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, last_purchase,
       CAST((SELECT max(last_purchase) FROM buyers) - last_purchase AS INTEGER) AS recency_days,
       purchases, CAST(spent AS DOUBLE) AS total_spent,
       CAST(5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () + 1 AS INTEGER) AS recency_score,
       CAST(5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () + 1 AS INTEGER) AS frequency_score,
       CAST(5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () + 1 AS INTEGER) AS monetary_score
FROM buyers
"""

BUYER_COHORT_RETENTION_SQL = CLEANED_WITH_SQL + """,
active AS (
    SELECT DISTINCT user_id, year(event_date) * 12 + month(event_date) AS month FROM cleaned
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_date IS NOT NULL
),
members AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM active),
grid AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size,
           unnest(range(0, (SELECT max(month) FROM active) - cohort + 1)) AS month_number
    FROM members GROUP BY cohort
)
SELECT *, active_buyers / cohort_size AS retention FROM (
SELECT make_date((cohort - 1) // 12, (cohort - 1) % 12 + 1, 1) AS cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_size,
       (SELECT count(*) FROM members m WHERE m.cohort = grid.cohort AND m.month = grid.cohort + month_number) AS active_buyers
FROM grid)
"""

CART_PRICE_CHANGE_SQL = CLEANED_WITH_SQL + f""",
timed AS (
    SELECT user_id, product_id, event_type, price, {_TIME} AS moment FROM cleaned
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND moment IS NOT NULL
),
carts AS (SELECT user_id, product_id, moment, min(price) AS price FROM timed WHERE event_type = 'cart' GROUP BY ALL)
SELECT p.user_id, p.product_id, p.moment AS purchased_at, p.price AS price_paid, c.moment AS carted_at, c.price AS cart_price,
       CAST(CAST(p.price AS DECIMAL(38,10)) - CAST(c.price AS DECIMAL(38,10)) AS DOUBLE) AS price_change
FROM (SELECT * FROM timed WHERE event_type = 'purchase') p
ASOF LEFT JOIN carts c ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.moment >= c.moment
"""

VISITOR_SESSIONS_SQL = rf"""
WITH raw AS (
    SELECT *, event_time AS event_time_text, regexp_replace(price, '^\s+|\s+$', '', 'g') AS price_text FROM shop_events
),
timed AS (
    SELECT user_id, {_TIME} AS moment,
           CASE WHEN event_type = 'purchase' AND regexp_matches(price_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(price_text AS DOUBLE) END AS paid
    FROM raw WHERE user_id IS NOT NULL AND moment IS NOT NULL
),
marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTES, true) AS starts FROM timed
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS events,
       count_if(coalesce(paid > 0 AND isfinite(paid), false)) AS purchases,
       CAST(coalesce(sum(CAST(paid AS DECIMAL(38,10))) FILTER (paid > 0 AND isfinite(paid)), 0) AS DOUBLE) AS revenue
FROM numbered GROUP BY user_id, visit
"""
