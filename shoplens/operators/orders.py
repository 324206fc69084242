"""Order records: decoding the topic, typing the order file, publishing, quarantine.

Every function here works on batch and streaming DataFrames alike, except
:func:`redelivered_messages`, which aggregates over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.orders import (
    INT_FIELDS,
    ORDER_FIELDS,
    decode_json_text,
    is_json_object,
    json_text,
    message_text,
    type_order_fields,
    wire_fields_from_text,
)
from shoplens.functions.text import comma_decimal, decimal_number, utc_timestamp, whole_int

_RAW = "_wire"
_JSON = "_json"


def parse_orders(messages: DataFrame) -> DataFrame:
    """Decode and type every topic record into the eleven order fields.

    No filter, watermark or deduplication: malformed values give a record
    with every field NULL, and redelivered copies stay.  The topic position
    (``msg_partition``, ``msg_offset``) is kept as the record's key.
    """
    return parse_orders_with_receipt(messages).drop("msg_time")


def parse_orders_with_receipt(messages: DataFrame) -> DataFrame:
    """:func:`parse_orders` plus ``msg_time``, the time the topic received the record."""
    keys = ["msg_partition", "msg_offset", "msg_time"]
    texts = messages.select(*keys, json_text("value").alias(_JSON))
    decoded = texts.select(*keys, decode_json_text(_JSON).alias(_RAW))
    return decoded.select(*keys, *type_order_fields(F.col(_RAW)))


def order_times(messages: DataFrame) -> DataFrame:
    """Receipt time and ``OrderDate`` of every topic record, without decoding its other fields."""
    texts = messages.select("msg_time", json_text("value").alias(_JSON))
    written = F.when(is_json_object(F.col(_JSON)), F.from_json(_JSON, "OrderDate STRING")["OrderDate"])
    return texts.select("msg_time", written.alias("OrderDate")).select("msg_time", utc_timestamp("OrderDate").alias("OrderDate"))


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Lines of the order file typed with the wire schema; one row per line, no filter.

    ``OrderID`` and ``QuantityOrdered`` take a whole number within 32 bits
    (``12`` or ``12.0``), other numbers follow the topic's rules.
    """
    columns = {name: F.col(name) for name in ORDER_FIELDS}
    return lines.select(wire_fields_from_text(columns).alias(_RAW)).select(*type_order_fields(F.col(_RAW)))


# Order-file fields that must type when present, and fields that must be present.
_TYPED_FIELDS = {
    "OrderID": whole_int,
    "QuantityOrdered": whole_int,
    "PriceEach": decimal_number,
    "OrderDate": utc_timestamp,
    "Discount": comma_decimal,
}
_REQUIRED_FIELDS = ("Product", "CityStore", "Category")


def rejected_order_lines(lines: DataFrame) -> DataFrame:
    """Lines of the order file with a field that fails, and which fields fail.

    A typed field fails when its text is present but does not type; Product,
    CityStore and Category fail when missing.  ``problems`` lists the failing
    fields in file order, joined by commas.
    """
    failures = []
    for name in ORDER_FIELDS:
        c = F.col(name)
        if name in _TYPED_FIELDS:
            fails = c.isNotNull() & _TYPED_FIELDS[name](c).isNull()
        elif name in _REQUIRED_FIELDS:
            fails = c.isNull()
        else:
            continue
        failures.append(F.when(fails, F.lit(name)))
    problems = F.concat_ws(",", *failures)
    return lines.select(*ORDER_FIELDS, problems.alias("problems")).where(F.col("problems") != "")


def encode_orders(lines: DataFrame) -> DataFrame:
    """One compact JSON message per line of the order file, fields in file order.

    The integer fields are JSON integers when their text is a whole number
    within 32 bits and are left out otherwise; other fields are JSON strings
    with the text as written (quotes and backslashes escaped, non-ASCII kept);
    NULL fields are left out.  ``key`` is NULL and ``value`` is the UTF-8
    bytes of the text in ``value_text``.
    """
    columns = {name: F.col(name) for name in ORDER_FIELDS}
    record = wire_fields_from_text(columns)
    text = F.to_json(record, {"ignoreNullFields": "true"})
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(text, "UTF-8").alias("value"),
        text.alias("value_text"),
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Topic records whose value is not exactly one JSON object.

    Plain text, cut-off JSON, empty or NULL values and bytes that break the
    syntax are malformed; an object with odd field values is not, and a bare
    ``NaN`` value is accepted.  ``value_text`` is the value read as UTF-8.
    """
    texts = messages.select(
        "msg_partition", "msg_offset", "msg_time", message_text("value").alias("value_text"),
        json_text("value").alias(_JSON),
    )
    return texts.where(~is_json_object(F.col(_JSON))).drop(_JSON)


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more records with identical value bytes (NULL values form none).

    The first copy is the earliest ``msg_time``, ties by partition then
    offset.  The aggregate is keyed by the value, and copies combine
    map-side, so a value sent very often does not gather in one task.
    """
    first = F.min(F.struct("msg_time", "msg_partition", "msg_offset"))
    grouped = (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"), F.max("msg_time").alias("last_msg_time"))
        .where(F.col("copies") >= 2)
    )
    return grouped.select(
        message_text("value").alias("value_text"),
        "copies",
        F.col("_first.msg_partition").alias("first_partition"),
        F.col("_first.msg_offset").alias("first_offset"),
        "last_msg_time",
    )


__all__ = [
    "INT_FIELDS",
    "encode_orders",
    "malformed_messages",
    "parse_orders",
    "parse_orders_with_receipt",
    "redelivered_messages",
    "rejected_order_lines",
    "typed_order_lines",
]


def unmatched_order_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Products of orders that only the order file has, or only the topic it was published to.

    ``lines`` is the order file as text, ``messages`` the topic.  Both are
    matched on ``OrderID``, typed on each side, and on ``Product`` exactly as
    written; a pair with a NULL matches nothing.  ``source`` says which side has
    the pair (``file`` or ``topic``), ``line_count`` how often, repeated lines
    and redelivered messages included.
    """
    pair = ["OrderID", "Product"]
    counted = lambda typed, name: typed.groupBy(*pair).agg(F.count("*").alias(name))
    file, topic = counted(typed_order_lines(lines), "in_file"), counted(parse_orders(messages), "in_topic")
    both = file.join(topic, pair, "full").where("in_file IS NULL OR in_topic IS NULL")
    return both.select(F.when(F.col("in_topic").isNull(), "file").otherwise("topic").alias("source"), *pair, F.coalesce("in_file", "in_topic").alias("line_count"))


CUSTOMER_GROUPS = ("Category", "CustomerGender", "CustomerAgeRange")


def customer_group_sales(messages: DataFrame) -> DataFrame:
    """Orders, units and revenue by category, customer gender and age range, with subtotals of every combination.

    ``grouped_by`` names the columns of a row's level, so a customer of
    unknown gender (NULL) is told from a subtotal over all genders.  Messages
    with identical values count once.  ``orders`` are distinct order ids;
    revenue is quantity times price less the discount, where both are known.

    Sales are added up per order first.  The levels then combine these sums,
    and each order is counted in its own group before groups are totalled, so
    no level needs the distinct ids of a group in one place.
    """
    texts = messages.select("value").distinct().select(json_text("value").alias(_JSON)).where(is_json_object(F.col(_JSON)))
    records = texts.select(decode_json_text(_JSON).alias(_RAW)).select(*type_order_fields(F.col(_RAW)))
    revenue = F.col("QuantityOrdered") * F.col("PriceEach") * (1 - F.coalesce("Discount", F.lit(0.0)))
    sums = lambda units, money: [F.sum(units).alias("units"), F.sum(money).alias("revenue")]
    per_order = records.groupBy(*CUSTOMER_GROUPS, "OrderID").agg(*sums(F.col("QuantityOrdered").cast("long"), revenue))

    levels = [[c for i, c in enumerate(CUSTOMER_GROUPS) if bits >> i & 1] for bits in range(1 << len(CUSTOMER_GROUPS))]
    entry = lambda level: F.struct(
        F.lit(",".join(level)).alias("grouped_by"), *[(F.col(c) if c in level else F.lit(None).cast("string")).alias(c) for c in CUSTOMER_GROUPS]
    )
    keys = ["grouped_by", *CUSTOMER_GROUPS]
    expanded = per_order.select("OrderID", "units", "revenue", F.inline(F.array(*map(entry, levels))))
    orders = expanded.groupBy(*keys, "OrderID").agg(*sums("units", "revenue"))
    return orders.groupBy(*keys).agg(F.count("OrderID").alias("orders"), *sums("units", "revenue"))
