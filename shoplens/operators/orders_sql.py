"""Reference SQL for the order operators, written for DuckDB.

The constants run over views named ``order_messages`` (topic records) and
``order_lines`` (the order file, all text).  DuckDB's JSON reader is strict,
so a bare ``NaN`` is rewritten to ``null`` first, and a value that is not
valid UTF-8 decodes to NULL (a malformed record).  Timestamps are naive UTC.
"""

from __future__ import annotations

_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
_TIME = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


def _number(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_NUMBER}) THEN TRY_CAST({text} AS DOUBLE) END"


def _time(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_TIME}) THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


def _json_int(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(text, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract(text, {path}) AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract(text, {path}) AS INTEGER) END"
    )


def _json_text(field: str) -> str:
    return f"json_extract_string(text, '$.{field}')"


# Decoded topic records: position, receipt time and the eleven typed fields.
_DECODED = rf"""
WITH texts AS (
    SELECT msg_partition, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time,
           regexp_replace(TRY(decode(value)), '([:\[,]\s*)NaN(\s*[,}}\]])', '\1null\2', 'g') AS raw_text
    FROM order_messages
),
objects AS (
    SELECT *, CASE WHEN coalesce(json_valid(raw_text), false)
                   THEN CASE WHEN json_type(raw_text) = 'OBJECT' THEN raw_text END END AS text
    FROM texts
),
wire AS (
    SELECT msg_partition, msg_offset, msg_time,
           {_json_int("OrderID")} AS OrderID,
           {_json_text("Product")} AS Product,
           {_json_int("QuantityOrdered")} AS QuantityOrdered,
           {_json_text("PriceEach")} AS PriceEach,
           {_json_text("OrderDate")} AS OrderDate,
           {_json_text("CustomerShippingAddress")} AS CustomerShippingAddress,
           {_json_text("CityStore")} AS CityStore,
           {_json_text("Category")} AS Category,
           {_json_text("CustomerGender")} AS CustomerGender,
           {_json_text("CustomerAgeRange")} AS CustomerAgeRange,
           {_json_text("Discount")} AS Discount
    FROM objects
),
decoded AS (
    SELECT msg_partition, msg_offset, msg_time, OrderID, Product, QuantityOrdered,
           {_number("PriceEach")} AS PriceEach,
           {_time("OrderDate")} AS OrderDate,
           CustomerShippingAddress, CityStore, Category, CustomerGender, CustomerAgeRange,
           {_number("replace(Discount, ',', '.')")} AS Discount
    FROM wire
)
"""

_FIELDS = (
    "OrderID, Product, QuantityOrdered, PriceEach, OrderDate, CustomerShippingAddress, "
    "CityStore, Category, CustomerGender, CustomerAgeRange, Discount"
)

PARSE_ORDERS_SQL = _DECODED + f"SELECT msg_partition, msg_offset, {_FIELDS} FROM decoded\n"

# Records with their receipt time, for the stream schedule.
DECODED_ORDERS_SQL = _DECODED


def _whole_int(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_matches({trimmed}, '^[+-]?\d+(\.0+)?$') "
        rf"THEN TRY_CAST(regexp_extract({trimmed}, '^([+-]?\d+)', 1) AS INTEGER) END"
    )


def _trimmed_number(text: str) -> str:
    return _number(rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')")


ORDER_LINES_TYPED_SQL = f"""
SELECT {_whole_int("OrderID")} AS OrderID,
       Product,
       {_whole_int("QuantityOrdered")} AS QuantityOrdered,
       {_trimmed_number("PriceEach")} AS PriceEach,
       {_time("OrderDate")} AS OrderDate,
       CustomerShippingAddress, CityStore, Category, CustomerGender, CustomerAgeRange,
       {_trimmed_number("replace(Discount, ',', '.')")} AS Discount
FROM order_lines
"""

ORDER_LINES_REJECTED_SQL = f"""
WITH checks AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN OrderID IS NOT NULL AND ({_whole_int("OrderID")}) IS NULL THEN 'OrderID' END,
               CASE WHEN Product IS NULL THEN 'Product' END,
               CASE WHEN QuantityOrdered IS NOT NULL AND ({_whole_int("QuantityOrdered")}) IS NULL
                    THEN 'QuantityOrdered' END,
               CASE WHEN PriceEach IS NOT NULL AND ({_trimmed_number("PriceEach")}) IS NULL THEN 'PriceEach' END,
               CASE WHEN OrderDate IS NOT NULL AND ({_time("OrderDate")}) IS NULL THEN 'OrderDate' END,
               CASE WHEN CityStore IS NULL THEN 'CityStore' END,
               CASE WHEN Category IS NULL THEN 'Category' END,
               CASE WHEN Discount IS NOT NULL AND ({_trimmed_number("replace(Discount, ',', '.')")}) IS NULL
                    THEN 'Discount' END
           ) AS problems
    FROM order_lines
)
SELECT {_FIELDS}, problems FROM checks WHERE problems <> ''
"""

MALFORMED_POSITIONS_SQL = r"""
WITH texts AS (
    SELECT msg_partition, msg_offset,
           regexp_replace(TRY(decode(value)), '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS raw_text
    FROM order_messages
)
SELECT msg_partition, msg_offset FROM texts
WHERE NOT coalesce(CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' END, false)
"""

REDELIVERED_GROUPS_SQL = """
SELECT copies, first_partition, first_offset, last_msg_time FROM (
    SELECT count(*) AS copies,
           arg_min(msg_partition, (msg_time, msg_partition, msg_offset)) AS first_partition,
           arg_min(msg_offset, (msg_time, msg_partition, msg_offset)) AS first_offset,
           max(msg_time) AT TIME ZONE 'UTC' AS last_msg_time
    FROM order_messages WHERE value IS NOT NULL GROUP BY value)
WHERE copies >= 2
"""


def windows_cte(size_s: int, slide_s: int) -> str:
    """One row per record and window holding its OrderDate (epoch-aligned starts)."""
    k = size_s // slide_s
    return f"""
    SELECT d.*, to_timestamp(
               (floor(epoch(OrderDate) / {slide_s}) - i) * {slide_s}) AT TIME ZONE 'UTC' AS window_start
    FROM decoded d, range({k}) AS r(i)
    WHERE OrderDate IS NOT NULL"""


def window_value(measure: str) -> str:
    if measure == "mean":
        return (
            "CASE WHEN count(QuantityOrdered) > 0 THEN sign(sum(QuantityOrdered)) * "
            "((200 * abs(sum(QuantityOrdered)) + count(QuantityOrdered)) // (2 * count(QuantityOrdered))) "
            "/ 100.0 END"
        )
    if measure == "count":
        return "count(OrderID)"
    if measure == "sum":
        return "CAST(sum(QuantityOrdered) AS BIGINT)"
    if measure == "distinct":
        return "count(DISTINCT OrderID)"
    raise ValueError(measure)


def window_report_sql(key: str, size_s: int, slide_s: int, measure: str, value_name: str) -> str:
    """Batch sliding-window aggregate per key over every decoded record."""
    return (
        _DECODED
        + f""", windowed AS ({windows_cte(size_s, slide_s)})
SELECT {key}, window_start, window_start + INTERVAL {size_s} SECONDS AS window_end,
       {window_value(measure)} AS {value_name}
FROM windowed GROUP BY {key}, window_start
"""
    )


PRODUCT_AVG_QUANTITY_SQL = window_report_sql("Product", 600, 300, "mean", "avg_quantity")
CITY_ORDER_COUNT_SQL = window_report_sql("CityStore", 1200, 600, "count", "total_orders")
CATEGORY_ORDER_COUNT_SQL = window_report_sql("Category", 600, 300, "count", "order_count")
CATEGORY_UNITS_ORDERED_SQL = window_report_sql("Category", 600, 300, "sum", "units_ordered")
CITY_DISTINCT_ORDER_COUNT_SQL = window_report_sql("CityStore", 1200, 600, "distinct", "distinct_orders")

ORDER_LINES_VS_TOPIC_SQL = _DECODED.replace("FROM order_messages", "FROM order_file_topic") + f""",
file AS (SELECT OrderID, Product, count(*) AS line_count FROM ({ORDER_LINES_TYPED_SQL}) GROUP BY ALL),
topic AS (SELECT OrderID, Product, count(*) AS line_count FROM decoded GROUP BY ALL)
SELECT 'file' AS source, * FROM file WHERE NOT EXISTS (SELECT 1 FROM topic t WHERE t.OrderID = file.OrderID AND t.Product = file.Product)
UNION ALL
SELECT 'topic', * FROM topic WHERE NOT EXISTS (SELECT 1 FROM file f WHERE f.OrderID = topic.OrderID AND f.Product = topic.Product)
"""

CUSTOMER_GROUP_SALES_SQL = _DECODED.replace("FROM order_messages", "FROM (SELECT DISTINCT ON (value) * FROM order_messages)").replace(
    "FROM objects", "FROM objects WHERE text IS NOT NULL"
) + """
SELECT concat_ws(',', CASE WHEN grouping(Category) = 0 THEN 'Category' END, CASE WHEN grouping(CustomerGender) = 0 THEN 'CustomerGender' END,
                 CASE WHEN grouping(CustomerAgeRange) = 0 THEN 'CustomerAgeRange' END) AS grouped_by,
       Category, CustomerGender, CustomerAgeRange,
       count(DISTINCT OrderID) AS orders, CAST(sum(QuantityOrdered) AS BIGINT) AS units,
       sum(QuantityOrdered * PriceEach * (1 - coalesce(Discount, 0))) AS revenue
FROM decoded GROUP BY CUBE (Category, CustomerGender, CustomerAgeRange)
"""

DISTINCT_ORDER_STREAM_SQL = _DECODED.replace("FROM order_messages", """FROM (
        SELECT * FROM order_file_topic
        QUALIFY value IS NULL OR coalesce(msg_time - lag(msg_time) OVER (PARTITION BY value ORDER BY msg_time, msg_partition, msg_offset)
                                          > INTERVAL 10 MINUTES, true))""") + f"SELECT msg_partition, msg_offset, {_FIELDS} FROM decoded\n"
