"""Reports that answer the questions the standard reports leave open.

The standard reports sum every event's price and cut their lists
globally.  These variants count purchases only, rank within groups and keep
the top entries of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clickstream import BAND_HIGH, BAND_LOW, CART, PURCHASE, VIEW, is_type, price_band
from shoplens.functions.money import money_sum, money_sum_if
from shoplens.operators import reports


def monthly_category_purchases(event_window: DataFrame) -> DataFrame:
    """Monthly purchase revenue and distinct purchased products per category."""
    return reports.monthly_category_sales(event_window, purchases_only=True)


def category_top_spenders(user_behavior: DataFrame, n: int = 1) -> DataFrame:
    """Users with the highest purchase spend in each category, ``rank <= n``.

    Ties at the cut all stay.  A rank filter with a literal lets Spark insert
    a partial group limit before the shuffle, so each task forwards at most
    the top ``n`` (plus ties) of every category.
    """
    totals = (
        user_behavior.where(is_type(PURCHASE))
        .groupBy("category_id", "user_id")
        .agg(money_sum("price").alias("total"))
    )
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("category_id").orderBy(F.col("total").desc()))
    ).where(F.col("rank") <= n)
    return ranked.select("category_id", "user_id", F.col("total").cast("double").alias("total_spent"), "rank")


def user_spend_per_view(user_behavior: DataFrame) -> DataFrame:
    """Per user, over all categories: purchase spend, views and spend per view."""
    return (
        user_behavior.groupBy("user_id")
        .agg(
            money_sum_if(is_type(PURCHASE), "price").alias("_spent"),
            F.count_if(is_type(VIEW)).alias("number_of_views"),
        )
        .select(
            "user_id",
            F.col("_spent").cast("double").alias("total_spent_on_purchases"),
            "number_of_views",
            (F.col("_spent").cast("double") / F.greatest(F.col("number_of_views"), F.lit(1))).alias(
                "spend_per_view"
            ),
        )
    )


def user_category_purchases(user_behavior: DataFrame) -> DataFrame:
    """Purchase spend per category and user, largest first."""
    return reports.user_category_spend(user_behavior, purchases_only=True)


def overall_product_rank(event_window: DataFrame, n: int = 100) -> DataFrame:
    """Products ranked by purchase revenue over the whole period, ``sales_rank <= n``.

    A global rank with a literal cut: every task keeps its local top ``n``
    before the single final ranking task, so that task sees a bounded input.
    """
    totals = (
        event_window.where(is_type(PURCHASE)).groupBy("product_id").agg(money_sum("price").alias("total"))
    )
    ranked = totals.withColumn("sales_rank", F.rank().over(Window.orderBy(F.col("total").desc()))).where(
        F.col("sales_rank") <= n
    )
    return ranked.select("product_id", F.col("total").cast("double").alias("total_sales"), "sales_rank")


def top_products_per_category(event_window: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest purchase revenue in each category.

    Ties are broken by product id, so each category returns at most ``n``
    rows; ``position`` runs from 1 to ``n``.
    """
    totals = (
        event_window.where(is_type(PURCHASE))
        .groupBy("category_id", "product_id")
        .agg(money_sum("price").alias("total"))
    )
    order = Window.partitionBy("category_id").orderBy(F.col("total").desc(), F.col("product_id").asc_nulls_first())
    ranked = totals.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select("category_id", "product_id", F.col("total").cast("double").alias("total_sales"), "position")


def category_price_band_sales(
    event_window: DataFrame, low: float = BAND_LOW, high: float = BAND_HIGH
) -> DataFrame:
    """Purchases per category and price band; empty bands have no row."""
    return (
        event_window.where(is_type(PURCHASE))
        .groupBy("category_id", price_band("price", low, high).alias("price_category"))
        .agg(F.count(F.lit(1)).alias("number_of_sales"))
    )


def carted_never_purchased(user_behavior: DataFrame, limit: int = 50) -> DataFrame:
    """Top ``limit`` products by cart events of users who never bought that product.

    A (user, product) pair qualifies with at least one cart event and no
    purchase; every cart event of a qualifying pair counts.  Rows without a
    user or product are ignored.  The first aggregate is keyed by user and
    product, so a popular product is spread over many tasks.
    """
    pairs = (
        user_behavior.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("event_type").isin(CART, PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(F.count_if(is_type(CART)).alias("_carts"), F.count_if(is_type(PURCHASE)).alias("_purchases"))
        .where((F.col("_carts") > 0) & (F.col("_purchases") == 0))
    )
    return (
        pairs.groupBy("product_id")
        .agg(F.sum("_carts").cast("long").alias("carts_without_purchase"))
        .orderBy(F.col("carts_without_purchase").desc(), F.col("product_id").asc())
        .limit(limit)
    )


def category_product_purchases(event_window: DataFrame, limit: int = 10) -> DataFrame:
    """The category/product revenue list with its global limit, over purchases only."""
    return reports.category_product_sales(event_window, limit=limit, purchases_only=True)


def product_purchase_growth(event_window: DataFrame, month: str | None = None) -> DataFrame:
    """Each product's purchase revenue in a month against the month before."""
    return reports.product_sales_growth(event_window, month=month, purchases_only=True)
