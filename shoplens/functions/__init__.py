"""Column expressions shared by the operators (all built-in, JVM-side)."""

from shoplens.functions.clickstream import (
    CART,
    EVENT_TYPES,
    PURCHASE,
    RAW_EVENT_COLUMNS,
    REMOVE_FROM_CART,
    VIEW,
    band_labels,
    is_type,
    is_valid_price,
    parsed_price,
    price_band,
    price_reject_reason,
)
from shoplens.functions.money import money, money_sum, money_sum_if, ratio, rounded_mean
from shoplens.functions.orders import (
    ORDER_FIELDS,
    TYPED_ORDER_SCHEMA,
    WIRE_SCHEMA,
    decode_order_value,
    is_json_object,
    message_text,
    type_order_fields,
)
from shoplens.functions.text import (
    comma_decimal,
    decimal_number,
    leading_iso_date,
    strip_space,
    utc_timestamp,
    whole_int,
)

__all__ = [
    "CART",
    "EVENT_TYPES",
    "ORDER_FIELDS",
    "PURCHASE",
    "RAW_EVENT_COLUMNS",
    "REMOVE_FROM_CART",
    "TYPED_ORDER_SCHEMA",
    "VIEW",
    "WIRE_SCHEMA",
    "band_labels",
    "comma_decimal",
    "decimal_number",
    "decode_order_value",
    "is_json_object",
    "is_type",
    "is_valid_price",
    "leading_iso_date",
    "message_text",
    "money",
    "money_sum",
    "money_sum_if",
    "parsed_price",
    "price_band",
    "price_reject_reason",
    "ratio",
    "rounded_mean",
    "strip_space",
    "type_order_fields",
    "utc_timestamp",
    "whole_int",
]
