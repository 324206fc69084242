"""Order decoding and batch window aggregates on hand-written messages.

The messages cover a decimal comma, a repeated order id, a numeric price, a
float order id, unsupported commas, a bad time, a bare NaN, NaN inside text,
trailing garbage, invalid UTF-8 and a message that is not JSON.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.orders import is_json_object
from shoplens.operators import orders
from shoplens.sources.orders import TOPIC_SCHEMA, select_order_lines

# Made-up order messages for the test.
VALUES = [
    b'{"OrderID":1,"Product":"Lamp","QuantityOrdered":1,"PriceEach":"11.95","OrderDate":"2024-01-01 12:01:00",'
    b'"CustomerShippingAddress":"1 Test St","CityStore":"Austin","Category":"Home","CustomerGender":"F",'
    b'"CustomerAgeRange":"25-30","Discount":"0,15"}',
    b'{"OrderID":1,"Product":"Lamp","QuantityOrdered":2,"PriceEach":12.5,"OrderDate":"2024-01-01 12:05:00",'
    b'"CityStore":"Austin","Category":"Home","Discount":"0.2"}',
    b'{"OrderID":2.0,"Product":"Lamp","QuantityOrdered":2,"PriceEach":"11,95","OrderDate":"2024-01-01 12:09:59",'
    b'"CityStore":"Austin","Category":"Home","Discount":"1,234.5"}',
    b'{"OrderID":3,"Product":"Lamp","QuantityOrdered":9,"PriceEach":"5","OrderDate":"01/01/24 12:02",'
    b'"CityStore":"Austin","Category":"Home"}',
    b"not json",
    b'{"OrderID":4,"Product":NaN,"QuantityOrdered":NaN,"CustomerShippingAddress":"a: NaN, b","CityStore":"x"}',
    b'{"OrderID":5} trailing',
    b'{"OrderID":6,"Product":"\xc3("}',
    b'{"OrderID":7\xff\xfe,"Product":"x"}',
    b"",
    None,
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1, 13, 0, i), None, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(
        rows, "msg_partition int, msg_offset long, msg_time timestamp, msg_key binary, value binary"
    )


def test_parse_orders_types_every_field(messages):
    got = {r.msg_offset: r for r in orders.parse_orders(messages).collect()}
    assert len(got) == len(VALUES)
    first = got[0]
    assert (first.OrderID, first.PriceEach, first.Discount, first.OrderDate) == (
        1,
        11.95,
        0.15,
        dt.datetime(2024, 1, 1, 12, 1),
    )
    assert (got[1].PriceEach, got[1].Discount) == (12.5, 0.2)
    assert (got[2].OrderID, got[2].PriceEach, got[2].Discount) == (None, None, None)
    assert (got[3].OrderID, got[3].OrderDate) == (3, None)
    assert (got[5].OrderID, got[5].Product, got[5].QuantityOrdered) == (4, None, None)
    assert got[5].CustomerShippingAddress == "a: NaN, b"
    assert got[7].Product == "�("
    for malformed in (4, 6, 8, 9, 10):
        assert all(v is None for v in list(got[malformed])[2:]), malformed


def test_malformed_messages(messages):
    bad = orders.malformed_messages(messages).collect()
    assert sorted(r.msg_offset for r in bad) == [4, 6, 8, 9, 10]
    assert {r.msg_offset: r.value_text for r in bad}[10] is None


def test_unmatched_order_lines(spark):
    # Lines and messages made up for the test.
    lines = [("12.0", "Lamp"), ("12", "Lamp"), ("13", "Lamp"), ("13", "Lamp"), (None, "Lamp"), (None, "Lamp"), ("12x", "Lamp"), ("14", None), ("15", "Rug")]
    file = select_order_lines(spark.createDataFrame(lines, "OrderID string, Product string"))
    values = [b'{"OrderID":12,"Product":"Lamp"}'] * 3 + [b'{"OrderID":15,"Product":"Rug "}', b'{"OrderID":NaN,"Product":"Lamp"}', b'{"OrderID":14}', b"not json", None]
    messages = spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    got = {tuple(r) for r in orders.unmatched_order_lines(file, messages).collect()}
    assert got == {
        ("file", 13, "Lamp", 2), ("file", None, "Lamp", 3), ("file", 14, None, 1), ("file", 15, "Rug", 1),
        ("topic", 15, "Rug ", 1), ("topic", None, "Lamp", 1), ("topic", 14, None, 1), ("topic", None, None, 2),
    }


def test_customer_groups_keep_unknown_customers_apart_from_subtotals(spark):
    # Messages made up for the test; the first is delivered twice.
    values = [
        b'{"OrderID":1,"QuantityOrdered":2,"PriceEach":"5.0","Discount":"0,5","Category":"Home","CustomerGender":"F"}',
        b'{"OrderID":1,"QuantityOrdered":2,"PriceEach":"5.0","Discount":"0,5","Category":"Home","CustomerGender":"F"}',
        b'{"OrderID":1,"QuantityOrdered":1,"PriceEach":"3.0","Category":"Garden","CustomerGender":"F"}',
        b'{"OrderID":2,"QuantityOrdered":4,"Category":"Home"}',
        b"not json",
    ]
    messages = spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    got = {tuple(r[:4]): tuple(r[4:]) for r in orders.customer_group_sales(messages).collect()}
    assert len({level for level, *_ in got}) == 8
    assert got["", None, None, None] == (2, 7, 8.0)
    assert got["CustomerGender", None, "F", None] == (1, 3, 8.0) and got["CustomerGender", None, None, None] == (1, 4, None)
    assert got["Category", "Home", None, None] == (2, 6, 5.0) and got["Category,CustomerGender", "Home", None, None] == (1, 4, None)


def test_only_one_complete_json_object_is_accepted(spark):
    good = ["{}", ' {"OrderID":1}\n', '{"a":"x]"}', '{"a":[1,{"b":[]}]}', '{"a":"it\'s"}']
    bad = ["", "[{}]", '{"OrderID":1},2]', '{"OrderID":1}]', '{"OrderID":1}] x', '{"a":1}],[2', '{"a":1},{"b":2}', '{"a":1} x', "{'a':1}", '{"a":"x\ny"}', '{"a":"x}', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select(is_json_object(F.col("text"))).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
