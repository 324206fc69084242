"""Shopping-behaviour reports beyond the ten standard reports: funnels, conversion,
price ranges, active users, and sketch-based estimates for very large inputs.

All of them read the cleaned rows (or a mart with the needed columns).
Distinct counts that must be exact deduplicate with a keyed aggregate first,
so a busy group is combined map-side instead of being held by one task;
estimated counts use mergeable HyperLogLog sketches, which are exact for
small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clickstream import CART, PURCHASE, REMOVE_FROM_CART, VIEW, is_type
from shoplens.functions.money import money_sum, money_sum_if, ratio

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8 %
# relative standard error, and the sketch stays exact for small groups.
HLL_LG_K = 14

# Rank accuracy of approximate quantiles: the returned value's rank lies
# within n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000


def category_monthly_funnel(event_window: DataFrame) -> DataFrame:
    """Views, carts, removals and purchases per month and category, with step rates.

    ``cart_rate`` is carts per view and ``purchase_rate`` purchases per cart,
    each divided by at least 1.  Other event types make their group appear
    but count in no column.
    """
    return (
        event_window.groupBy("year", "month", "category_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("views"),
            F.count_if(is_type(CART)).alias("carts"),
            F.count_if(is_type(REMOVE_FROM_CART)).alias("removals"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
        )
        .withColumn("cart_rate", ratio(F.col("carts"), F.col("views")))
        .withColumn("purchase_rate", ratio(F.col("purchases"), F.col("carts")))
    )


def product_conversion(user_behavior: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases, purchase revenue and purchases per view."""
    return (
        user_behavior.groupBy("product_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("views"),
            F.count_if(is_type(CART)).alias("carts"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
            money_sum_if(is_type(PURCHASE), "price").cast("double").alias("revenue"),
        )
        .withColumn("view_to_purchase", ratio(F.col("purchases"), F.col("views")))
    )


def cart_removal_rate(user_behavior: DataFrame) -> DataFrame:
    """Per product with cart activity: additions, removals and removals per addition.

    Removals are not matched to additions; the rate can exceed 1.
    """
    return (
        user_behavior.where(is_type(CART) | is_type(REMOVE_FROM_CART))
        .groupBy("product_id")
        .agg(F.count_if(is_type(CART)).alias("carts"), F.count_if(is_type(REMOVE_FROM_CART)).alias("removals"))
        .withColumn("removal_rate", ratio(F.col("removals"), F.col("carts")))
    )


def daily_event_type_counts(event_window_with_users: DataFrame) -> DataFrame:
    """Events and distinct users per day and event type, types exactly as written."""
    return event_window_with_users.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def daily_product_price_range(price_rows: DataFrame) -> DataFrame:
    """Lowest, highest and distinct prices per product and day, and the day-on-day change.

    ``change_from_previous`` is the day's highest price minus the highest
    price of the product's latest earlier day with rows (NULL on its first
    day).  Rows without a date or product are ignored.  The window holds one
    row per product and day, so even the busiest product stays small.
    """
    daily = (
        price_rows.where(F.col("event_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "event_date")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("price").alias("distinct_prices"),
        )
    )
    previous = F.lag("max_price").over(Window.partitionBy("product_id").orderBy("event_date"))
    return daily.withColumn("change_from_previous", F.col("max_price") - previous)


def product_price_range(price_rows: DataFrame) -> DataFrame:
    """Price range of each product over the whole period, with first and last day seen."""
    return (
        price_rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count(F.lit(1)).alias("observations"),
        )
        .select(
            "product_id",
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).alias("spread"),
            "distinct_prices",
            "first_date",
            "last_date",
            "observations",
        )
    )


def monthly_category_active_users(event_window_with_users: DataFrame) -> DataFrame:
    """Exact distinct active users, viewers and buyers per month and category.

    Instead of three distinct aggregates (which Spark expands to three copies
    of every row), rows are first reduced to one per (month, category, user)
    with two flags; the final aggregate then counts users and flags.
    """
    groups = ["year", "month", "category_id"]
    per_user = (
        event_window_with_users.groupBy(*groups, "user_id")
        .agg(F.max(is_type(VIEW)).alias("_viewed"), F.max(is_type(PURCHASE)).alias("_bought"))
    )
    return per_user.groupBy(*groups).agg(
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_viewed")).alias("viewers"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_bought")).alias("buyers"),
    )


def distinct_estimate(c: str) -> F.Column:
    """Estimated count of distinct non-NULL values (HyperLogLog sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def monthly_category_sales_approx(event_window: DataFrame) -> DataFrame:
    """Monthly category sales with the distinct product count estimated by a sketch.

    Sketches merge map-side, so no shuffle carries one row per product.
    """
    return event_window.groupBy("year", "month", "category_id").agg(
        money_sum("price").cast("double").alias("total_sales"),
        distinct_estimate("product_id").alias("unique_products_est"),
    )


def daily_category_viewers_approx(event_window_with_users: DataFrame) -> DataFrame:
    """Views and estimated distinct viewers per day and category."""
    return (
        event_window_with_users.where(is_type(VIEW))
        .groupBy("event_date", "category_id")
        .agg(F.count(F.lit(1)).alias("views"), distinct_estimate("user_id").alias("viewers_est"))
    )


def category_purchase_price_quantiles(event_window: DataFrame) -> DataFrame:
    """Purchases and approximate 25th, 50th, 75th and 95th price percentiles per category.

    Each percentile is a price that occurs in the category; its rank is
    within ``n / QUANTILE_ACCURACY`` of the exact rank.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return (
        event_window.where(is_type(PURCHASE))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
        .select(
            "category_id",
            "purchases",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def session_funnel(cleaned_with_sessions: DataFrame) -> DataFrame:
    """Per day: sessions, and the sessions that viewed, carted and bought, with their shares.

    Needs the cleaned rows with ``user_session``.  A session counts on every
    day it has a dated event; rows without a session id or date are ignored.
    Rows are first reduced to one per (day, session) with three flags, so a
    very long session is combined map-side.
    """
    per_session = (
        cleaned_with_sessions.where(F.col("user_session").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("event_date", "user_session")
        .agg(
            F.max(is_type(VIEW)).alias("_viewed"),
            F.max(is_type(CART)).alias("_carted"),
            F.max(is_type(PURCHASE)).alias("_bought"),
        )
    )
    daily = per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_viewed")).alias("view_sessions"),
        F.count_if(F.col("_carted")).alias("cart_sessions"),
        F.count_if(F.col("_bought")).alias("purchase_sessions"),
    )
    return daily.select(
        "event_date",
        "sessions",
        "view_sessions",
        "cart_sessions",
        "purchase_sessions",
        ratio(F.col("cart_sessions"), F.col("sessions")).alias("cart_share"),
        ratio(F.col("purchase_sessions"), F.col("sessions")).alias("purchase_share"),
    )


def brand_monthly_sales(cleaned_with_brands: DataFrame) -> DataFrame:
    """Purchase revenue, purchases and distinct buyers per month and brand.

    Needs the cleaned rows with ``brand``.  Brands are compared as written;
    NULL brand and NULL month are groups.
    """
    return (
        cleaned_with_brands.where(is_type(PURCHASE))
        .groupBy("year", "month", "brand")
        .agg(
            money_sum("price").cast("double").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def hourly_activity_profile(cleaned_with_times: DataFrame) -> DataFrame:
    """Events, purchases and purchase revenue per weekday and hour of day (UTC).

    Needs the cleaned rows with the raw ``event_time``.  Only rows whose time
    starts with a valid ``yyyy-MM-dd HH:mm:ss`` (or ``T`` instead of the
    space) count; ``weekday`` runs from 1 (Monday) to 7 (Sunday).
    """
    text = F.col("event_time")
    timed = cleaned_with_times.where(
        F.col("event_date").isNotNull()
        & text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d")
    ).select(
        (F.weekday("event_date") + 1).alias("weekday"),
        F.substring(text, 12, 2).cast("int").alias("hour"),
        "event_type",
        "price",
    )
    return timed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        money_sum_if(is_type(PURCHASE), "price").cast("double").alias("revenue"),
    )
