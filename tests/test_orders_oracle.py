"""Order queries against their DuckDB reference SQL, on two samples."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from shoplens.operators import orders_sql as sql
from shoplens.plans import folder
from shoplens.streaming import schedule_sql

CASES = {
    "parse_orders": sql.PARSE_ORDERS_SQL,
    "order_lines_typed": sql.ORDER_LINES_TYPED_SQL,
    "order_lines_rejected": sql.ORDER_LINES_REJECTED_SQL,
    "product_avg_quantity": sql.PRODUCT_AVG_QUANTITY_SQL,
    "city_order_count": sql.CITY_ORDER_COUNT_SQL,
    "category_order_count": sql.CATEGORY_ORDER_COUNT_SQL,
    "category_units_ordered": sql.CATEGORY_UNITS_ORDERED_SQL,
    "city_distinct_order_count": sql.CITY_DISTINCT_ORDER_COUNT_SQL,
    "stream_product_avg_quantity": schedule_sql.STREAM_PRODUCT_AVG_QUANTITY_SQL,
    "stream_city_order_count": schedule_sql.STREAM_CITY_ORDER_COUNT_SQL,
    "stream_category_order_count": schedule_sql.STREAM_CATEGORY_ORDER_COUNT_SQL,
    "stream_category_units_ordered": schedule_sql.STREAM_CATEGORY_UNITS_ORDERED_SQL,
    "order_stream_consumer": schedule_sql.ORDER_STREAM_CONSUMER_SQL,
    "order_window_change_log": schedule_sql.ORDER_WINDOW_CHANGE_LOG_SQL,
    "late_order_records": schedule_sql.LATE_ORDER_RECORDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd, name):
    for data_dir in (sf001, odd):
        df = getattr(folder, name)(spark, data_dir)
        assert_same_rows(df, duck(data_dir), CASES[name])


def test_malformed_positions(spark, sf001, odd):
    for data_dir in (sf001, odd):
        df = folder.malformed_order_messages(spark, data_dir).select("msg_partition", "msg_offset")
        assert_same_rows(df, duck(data_dir), sql.MALFORMED_POSITIONS_SQL)


def test_redelivered_groups(spark, sf001, odd):
    for data_dir in (sf001, odd):
        df = folder.redelivered_order_messages(spark, data_dir).select(
            "copies", "first_partition", "first_offset", "last_msg_time"
        )
        assert_same_rows(df, duck(data_dir), sql.REDELIVERED_GROUPS_SQL)
