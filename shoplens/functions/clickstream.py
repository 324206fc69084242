"""Column rules for the clickstream log: event types, price validity, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import (
    NON_FINITE_WORD,
    col_of,
    decimal_number,
    is_finite,
    strip_space,
)

# The event types of the clickstream, compared exactly (case and spaces matter).
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, REMOVE_FROM_CART, PURCHASE)

# Columns of the raw export that the jobs read, in export order.
RAW_EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Default limits of the three purchase price bands, in the shop currency (e).
BAND_LOW = 200
BAND_HIGH = 400


def _amount(x: float) -> str:
    return f"{x:g}"


def band_labels(low: float = BAND_LOW, high: float = BAND_HIGH) -> tuple[str, str, str]:
    """Labels of the low, middle and high band, e.g. ``Less than 200e``."""
    return (
        f"Less than {_amount(low)}e",
        f"{_amount(low)}e-{_amount(high)}e",
        f"More than {_amount(high)}e",
    )


def is_type(event_type: str, c: Column | str = "event_type") -> Column:
    """Exact match of the event type.

    A NULL type gives NULL, which filters, ``count_if`` and ``when`` treat as
    false; as a plain comparison the predicate reaches the Parquet scan.
    """
    return col_of(c) == F.lit(event_type)


def parsed_price(c: Column | str = "price") -> Column:
    """The trimmed price text read as a double (NULL when not a decimal number)."""
    return decimal_number(c)


def is_valid_price(price: Column) -> Column:
    """A parsed price that is finite and above zero."""
    return is_finite(price) & (price > 0)


def price_reject_reason(c: Column | str = "price") -> Column:
    """Why a raw price fails cleaning, or NULL when it is valid.

    ``missing`` for NULL or blank text, ``not_finite`` for NaN and the
    infinities in any letter case, ``not_a_number`` for other text (letters,
    a decimal comma, ``n/a``) and ``not_positive`` for numbers at or below 0.
    """
    t = strip_space(c)
    p = decimal_number(c)
    return (
        F.when(col_of(c).isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(NON_FINITE_WORD), F.lit("not_finite"))
        .when(p.isNull(), F.lit("not_a_number"))
        .when(~is_finite(p), F.lit("not_finite"))
        .when(p <= 0, F.lit("not_positive"))
    )


def price_band(price: Column | str = "price", low: float = BAND_LOW, high: float = BAND_HIGH) -> Column:
    """Price band label: below ``low``, ``low`` to ``high`` inclusive, above ``high``."""
    p = col_of(price)
    below, middle, above = band_labels(low, high)
    return (
        F.when(p < low, F.lit(below))
        .when(p.between(low, high), F.lit(middle))
        .otherwise(F.lit(above))
    )
