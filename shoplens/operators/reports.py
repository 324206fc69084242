"""The ten clickstream reports.

Each report takes any DataFrame with the mart columns it needs (usually the
mart itself) and returns a lazy DataFrame.  Reports that sum prices keep the
written semantics by default -- every event's price counts, views and
carts included -- and take ``purchases_only=True`` to count purchases only.

Money is summed exactly (DECIMAL) and returned as double, so ties and ranks
do not depend on the order of a distributed sum.  Sorted reports end their
sort with the remaining keys, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clickstream import BAND_HIGH, BAND_LOW, CART, PURCHASE, VIEW, is_type, price_band
from shoplens.functions.money import money_sum, money_sum_if, ratio
from shoplens.operators.ranking import rank_within


def _purchases(df: DataFrame, purchases_only: bool) -> DataFrame:
    return df.where(is_type(PURCHASE)) if purchases_only else df


def daily_view_change(event_window: DataFrame) -> DataFrame:
    """Views per day and category, and the change from the category's previous day with views.

    Days without views are skipped, not zero; a NULL date sorts before every
    date and the first group's change equals its count.  Per-category rows
    are days, so the window never holds more than the calendar span.
    """
    daily = (
        event_window.where(is_type(VIEW))
        .groupBy("event_date", "category_id")
        .agg(F.count(F.lit(1)).alias("daily_views"))
    )
    previous = F.lag("daily_views", 1, 0).over(
        Window.partitionBy("category_id").orderBy(F.col("event_date").asc_nulls_first())
    )
    return daily.select(
        "event_date",
        "category_id",
        "daily_views",
        (F.col("daily_views") - previous).alias("change_in_daily_views"),
    ).orderBy(F.col("event_date").asc_nulls_first(), F.col("category_id").asc_nulls_first())


def monthly_category_sales(event_window: DataFrame, purchases_only: bool = False) -> DataFrame:
    """Price total and exact distinct products per month and category."""
    return (
        _purchases(event_window, purchases_only)
        .groupBy("year", "month", "category_id")
        .agg(
            money_sum("price").cast("double").alias("total_sales"),
            F.count_distinct("product_id").alias("unique_products_sold"),
        )
        .orderBy(
            F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("category_id").asc_nulls_first()
        )
    )


def category_spender_rank(user_behavior: DataFrame, purchases_only: bool = False) -> DataFrame:
    """Rank of every user within each category by price total, highest first.

    No cut-off: every (category, user) pair is ranked.  The rank is computed
    with :func:`rank_within`, so a dominant category does not land in one task.
    """
    totals = (
        _purchases(user_behavior, purchases_only)
        .groupBy("category_id", "user_id")
        .agg(money_sum("price").alias("total"))
    )
    ranked = rank_within(totals, ["category_id"], "total", "rank")
    return ranked.select("category_id", "user_id", "rank")


def user_conversion(user_behavior: DataFrame) -> DataFrame:
    """Per user and category: purchase spend, purchases, views and purchases per view.

    The ratio divides by ``max(views, 1)`` and can exceed 1; pairs with only
    carts or other types give zeros.
    """
    purchase = is_type(PURCHASE)
    return (
        user_behavior.groupBy("user_id", "category_id")
        .agg(
            money_sum_if(purchase, "price").cast("double").alias("total_spent_on_purchases"),
            F.count_if(purchase).alias("number_of_purchases"),
            F.count_if(is_type(VIEW)).alias("number_of_views"),
        )
        .withColumn("purchase_view_ratio", ratio(F.col("number_of_purchases"), F.col("number_of_views")))
    )


def user_category_spend(user_behavior: DataFrame, purchases_only: bool = False) -> DataFrame:
    """Price total per category and user, largest first."""
    return (
        _purchases(user_behavior, purchases_only)
        .groupBy("category_id", "user_id")
        .agg(money_sum("price").alias("total"))
        .orderBy(
            F.col("total").desc(), F.col("category_id").asc_nulls_first(), F.col("user_id").asc_nulls_first()
        )
        .select("category_id", "user_id", F.col("total").cast("double").alias("total_spent"))
    )


def _month_index(year: F.Column, month: F.Column) -> F.Column:
    return year * 12 + (month - 1)


def latest_month(event_window: DataFrame) -> F.Column:
    """Scalar subquery: month index (``year * 12 + month - 1``) of the latest dated row."""
    return event_window.where(F.col("year").isNotNull()).agg(
        F.max(_month_index(F.col("year"), F.col("month")))
    ).scalar()


def product_sales_growth(
    event_window: DataFrame, month: str | None = None, purchases_only: bool = False
) -> DataFrame:
    """Each product's price total in a month against the preceding calendar month.

    ``month`` is ``yyyy-MM``; by default the latest month with a dated row
    (after the purchase filter, when set).  One row per product with a row in
    the month; ``previous_month_sales`` is NULL when the product has none in
    the month before, and counts as 0 in ``sales_growth``.  Highest growth
    first, then product id.  Only the two months are read, and the default
    month is a scalar subquery that Spark evaluates once.
    """
    rows = _purchases(event_window, purchases_only)
    if month is None:
        target = latest_month(rows)
    else:
        y, m = (int(part) for part in month.split("-"))
        target = F.lit(y * 12 + m - 1)
    idx = _month_index(F.col("year"), F.col("month"))
    in_target = idx == target
    in_previous = idx == target - 1
    totals = (
        rows.where(in_target | in_previous)
        .groupBy("product_id")
        .agg(
            F.count_if(in_target).alias("_rows_in_month"),
            money_sum(F.when(in_target, F.col("price"))).alias("_total"),
            money_sum(F.when(in_previous, F.col("price"))).alias("_previous"),
        )
        .where(F.col("_rows_in_month") > 0)
    )
    # Both totals have four decimals, so rounding restores their exact difference.
    growth = F.round(F.col("_total") - F.coalesce(F.col("_previous"), F.lit(0.0)), 4)
    return totals.select(
        "product_id",
        F.col("_total").cast("double").alias("total_sales"),
        F.col("_previous").cast("double").alias("previous_month_sales"),
        growth.alias("_growth"),
    ).orderBy(F.col("_growth").desc(), F.col("product_id").asc_nulls_first()).select(
        "product_id", "total_sales", "previous_month_sales", F.col("_growth").cast("double").alias("sales_growth")
    )


def monthly_product_rank(event_window: DataFrame) -> DataFrame:
    """Purchase revenue per product and month, ranked within the month (no cut-off)."""
    totals = (
        event_window.where(is_type(PURCHASE))
        .groupBy("year", "month", "product_id")
        .agg(money_sum("price").alias("total"))
    )
    ranked = rank_within(totals, ["year", "month"], "total", "sales_rank")
    return ranked.select(
        "year", "month", "product_id", F.col("total").cast("double").alias("total_sales"), "sales_rank"
    )


def category_product_sales(price_rows: DataFrame, limit: int = 10, purchases_only: bool = False) -> DataFrame:
    """First ``limit`` rows of product price totals sorted by category, then total.

    The limit is global, as the report was written: usually only the first
    category or two in text order appear.  Spark plans it as a distributed
    top-k (each task keeps ``limit`` rows).  With ``purchases_only`` the input
    needs an ``event_type`` column.
    """
    return (
        _purchases(price_rows, purchases_only)
        .groupBy("category_id", "product_id")
        .agg(money_sum("price").alias("total"))
        .orderBy(F.col("category_id").asc_nulls_first(), F.col("total").desc(), F.col("product_id").asc_nulls_first())
        .limit(limit)
        .select("category_id", "product_id", F.col("total").cast("double").alias("total_sales"))
    )


def price_band_sales(event_window: DataFrame, low: float = BAND_LOW, high: float = BAND_HIGH) -> DataFrame:
    """Purchases per price band; an empty band has no row."""
    return (
        event_window.where(is_type(PURCHASE))
        .groupBy(price_band("price", low, high).alias("price_category"))
        .agg(F.count(F.lit(1)).alias("number_of_sales"))
    )


def cart_abandonment(user_behavior: DataFrame, limit: int = 50) -> DataFrame:
    """Top ``limit`` products by cart events minus purchase events.

    The value can be zero or negative; carts and purchases are not matched by
    user.  Ties are broken by product id.
    """
    return (
        user_behavior.groupBy("product_id")
        .agg((F.count_if(is_type(CART)) - F.count_if(is_type(PURCHASE))).alias("cart_without_purchase"))
        .orderBy(F.col("cart_without_purchase").desc(), F.col("product_id").asc_nulls_first())
        .limit(limit)
    )
