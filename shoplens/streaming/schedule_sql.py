"""Reference SQL for the order stream's minute schedule, written for DuckDB.

Micro-batch ``m`` holds the records received in minute ``m``; its watermark
is the latest OrderDate of earlier minutes minus the delay; a record counts
in a window that ends after its batch's watermark.  Runs over a view named
``order_messages``.
"""

from __future__ import annotations

from shoplens.operators.orders_sql import DECODED_ORDERS_SQL, window_value, windows_cte


def _counted(size_s: int, slide_s: int, delay_s: int) -> str:
    return (
        DECODED_ORDERS_SQL
        + f""", minutes AS (
    SELECT date_trunc('minute', msg_time) AS batch_minute, max(OrderDate) AS latest
    FROM decoded GROUP BY 1
), schedule AS (
    SELECT batch_minute,
           max(latest) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL {delay_s} SECONDS AS watermark
    FROM minutes
), windowed AS ({windows_cte(size_s, slide_s)}),
counted AS (
    SELECT w.*, s.batch_minute
    FROM windowed w JOIN schedule s ON date_trunc('minute', w.msg_time) = s.batch_minute
    WHERE s.watermark IS NULL OR w.window_start + INTERVAL {size_s} SECONDS > s.watermark
)
"""
    )


def stream_window_sql(key: str, size_s: int, slide_s: int, delay_s: int, measure: str, value_name: str) -> str:
    """Final values of one watermarked sliding-window aggregate."""
    return _counted(size_s, slide_s, delay_s) + f"""
SELECT {key}, window_start, window_start + INTERVAL {size_s} SECONDS AS window_end,
       {window_value(measure)} AS {value_name}
FROM counted GROUP BY {key}, window_start
"""


STREAM_PRODUCT_AVG_QUANTITY_SQL = stream_window_sql("Product", 600, 300, 600, "mean", "avg_quantity")
STREAM_CITY_ORDER_COUNT_SQL = stream_window_sql("CityStore", 1200, 600, 1200, "count", "total_orders")
STREAM_CATEGORY_ORDER_COUNT_SQL = stream_window_sql("Category", 600, 300, 600, "count", "order_count")
STREAM_CATEGORY_UNITS_ORDERED_SQL = stream_window_sql("Category", 600, 300, 600, "sum", "units_ordered")

# The three aggregates of the consumer: output table, key, size, slide, delay, measure.
_CONSUMER_OUTPUTS = (
    ("avg_quantity", "Product", 600, 300, 600, "mean"),
    ("total_orders_by_city", "CityStore", 1200, 600, 1200, "count"),
    ("orders_by_category", "Category", 600, 300, 600, "count"),
)


def _final_part(output: str, key: str, size_s: int, slide_s: int, delay_s: int, measure: str) -> str:
    return f"""SELECT * FROM (
{_counted(size_s, slide_s, delay_s)}
SELECT '{output}' AS output, CAST({key} AS VARCHAR) AS key, window_start,
       window_start + INTERVAL {size_s} SECONDS AS window_end,
       CAST({window_value(measure)} AS DOUBLE) AS value
FROM counted GROUP BY {key}, window_start)"""


ORDER_STREAM_CONSUMER_SQL = "\nUNION ALL\n".join(_final_part(*o) for o in _CONSUMER_OUTPUTS)


def _running_value(measure: str) -> str:
    over = "OVER (PARTITION BY key, window_start ORDER BY batch_minute)"
    if measure == "mean":
        s, n = f"sum(s) {over}", f"sum(n) {over}"
        return f"CASE WHEN {n} > 0 THEN sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100.0 END"
    return f"sum(c) {over}"


def _log_part(output: str, key: str, size_s: int, slide_s: int, delay_s: int, measure: str) -> str:
    return f"""SELECT * FROM (
{_counted(size_s, slide_s, delay_s)}
, per_batch AS (
    SELECT CAST({key} AS VARCHAR) AS key, window_start, batch_minute,
           sum(QuantityOrdered) AS s, count(QuantityOrdered) AS n, count(OrderID) AS c
    FROM counted GROUP BY {key}, window_start, batch_minute
)
SELECT '{output}' AS output, key, window_start, window_start + INTERVAL {size_s} SECONDS AS window_end,
       batch_minute, CAST({_running_value(measure)} AS DOUBLE) AS value
FROM per_batch)"""


ORDER_WINDOW_CHANGE_LOG_SQL = "\nUNION ALL\n".join(_log_part(*o) for o in _CONSUMER_OUTPUTS)

LATE_ORDER_RECORDS_SQL = (
    DECODED_ORDERS_SQL
    + """, minutes AS (
    SELECT date_trunc('minute', msg_time) AS batch_minute, max(OrderDate) AS latest
    FROM decoded GROUP BY 1
), schedule AS (
    SELECT batch_minute,
           max(latest) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 600 SECONDS AS watermark
    FROM minutes
), ends AS (
    SELECT d.msg_partition, d.msg_offset, d.OrderDate, s.watermark,
           to_timestamp(floor(epoch(d.OrderDate) / 300) * 300 + 300) AT TIME ZONE 'UTC' AS first_end
    FROM decoded d JOIN schedule s ON date_trunc('minute', d.msg_time) = s.batch_minute
    WHERE d.OrderDate IS NOT NULL AND s.watermark IS NOT NULL
)
SELECT msg_partition, msg_offset, OrderDate AS order_date, watermark,
       CAST((first_end <= watermark)::INTEGER + (first_end + INTERVAL 300 SECONDS <= watermark)::INTEGER AS INTEGER)
           AS windows_dropped,
       CAST(epoch(watermark) - epoch(OrderDate) AS BIGINT) AS lateness_seconds
FROM ends WHERE first_end <= watermark
"""
)
