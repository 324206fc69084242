"""Cleaning of the clickstream log and the three analysis tables (marts).

All three marts are projections of one cleaned row set:

* a row is kept when its price, trimmed of white space, reads as a finite
  decimal number above zero (a comma, ``NaN``, ``Infinity`` or other text is
  invalid); repeated rows are kept;
* ``event_date`` is the valid ``yyyy-MM-dd`` date written at the start of
  ``event_time`` (followed by nothing, a space or ``T``), else NULL -- a bad
  time never drops a row;
* ids, types and codes stay text exactly as written.

The marts stay at event grain: none of them aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clickstream import is_valid_price, parsed_price
from shoplens.functions.text import leading_iso_date

# Columns of the cleaned row set, in order.
CLEANED_COLUMNS = (
    "event_date",
    "event_type",
    "year",
    "month",
    "day",
    "category_id",
    "category_code",
    "product_id",
    "user_id",
    "price",
)
EVENT_WINDOW_COLUMNS = ("event_date", "event_type", "year", "month", "day", "category_id", "product_id", "price")
USER_BEHAVIOR_COLUMNS = ("user_id", "category_id", "price", "event_type", "product_id")
PRICE_VARIATION_COLUMNS = ("event_time", "product_id", "category_id", "category_code", "price")


def clean_events(
    events: DataFrame, min_price: float | None = None, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Cleaned clickstream rows with a typed date, date parts and a double price.

    ``events`` is the raw log with text columns (others are ignored).  With
    ``min_price`` set, a price must also be at least that value (1 gives the
    stricter event mart that also drops prices below one).  ``extra_columns`` names raw
    columns (such as ``event_time``, ``brand`` or ``user_session``) to carry
    along, as written, after the standard ones.
    """
    price = parsed_price("price")
    # The plain NULL test reaches the Parquet scan; the parsed test does the rest.
    keep = F.col("price").isNotNull() & is_valid_price(price)
    if min_price is not None:
        keep = keep & (price >= F.lit(float(min_price)))
    dated = events.where(keep).select(
        leading_iso_date("event_time").alias("event_date"),
        F.col("event_type"),
        F.col("category_id"),
        F.col("category_code"),
        F.col("product_id"),
        F.col("user_id"),
        price.alias("price"),
        *[F.col(c).alias(f"_raw_{c}") for c in extra_columns],
    )
    return dated.select(
        "event_date",
        "event_type",
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        F.dayofmonth("event_date").alias("day"),
        "category_id",
        "category_code",
        "product_id",
        "user_id",
        "price",
        *[F.col(f"_raw_{c}").alias(c) for c in extra_columns],
    )


def event_window(cleaned: DataFrame) -> DataFrame:
    """Dated event mart: date, type, date parts, category, product and price."""
    return cleaned.select(*EVENT_WINDOW_COLUMNS)


def user_behavior(cleaned: DataFrame) -> DataFrame:
    """Undated behaviour mart: who did what to which product, at what price."""
    return cleaned.select(*USER_BEHAVIOR_COLUMNS)


def price_variation(cleaned: DataFrame) -> DataFrame:
    """Dated price observations per product and category, without the event type.

    The date column is named ``event_time``; it holds a date.
    """
    return cleaned.select(
        F.col("event_date").alias("event_time"), "product_id", "category_id", "category_code", "price"
    )
