"""Which shopping sessions end in a purchase: a model learned from earlier months.

A session is described by what happened in it other than purchases, so the
outcome cannot leak into the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clickstream import CART, PURCHASE, REMOVE_FROM_CART, VIEW, is_type, is_valid_price, parsed_price
from shoplens.functions.text import leading_iso_date
from shoplens.operators.behaviour import distinct_estimate
from shoplens.operators.buyers import event_instant
from shoplens.sources.checkpoints import reliable_checkpoint

_SIGNALS = ("views", "carts", "removals", "products", "categories", "minutes", "price", "has_cart", "left_in_cart", "hour_sin", "hour_cos", "weekend")


def session_signals(events: DataFrame) -> DataFrame:
    """One row per session of the raw log: its month, whether it purchased, and signals from its other rows.

    Sessions without a date, or without a view, cart or removal, are left out.
    """
    browsing = is_type(VIEW) | is_type(CART) | is_type(REMOVE_FROM_CART)
    seen = lambda c: F.when(browsing, c)
    key = lambda c: seen(F.when(F.col(c).isNotNull(), F.xxhash64(c)))
    price = parsed_price("price")
    rows = events.where("user_session IS NOT NULL").select(
        "user_session", "event_type", leading_iso_date("event_time").alias("date"), seen(event_instant()).alias("at"),
        seen(F.when(is_valid_price(price), F.log1p(price))).alias("price"), key("product_id").alias("product"), key("category_id").alias("category"),
    )
    count = lambda t: F.count_if(is_type(t)).cast("double")
    sessions = rows.groupBy("user_session").agg(
        F.min("date").alias("date"), (count(PURCHASE) > 0).alias("purchased"),
        count(VIEW).alias("views"), count(CART).alias("carts"), count(REMOVE_FROM_CART).alias("removals"),
        # Few distinct products are counted exactly; of very many, an estimate will do as a signal.
        # These sketches grow with what they have seen, so the many short sessions take little memory.
        distinct_estimate("product").alias("products"), distinct_estimate("category").alias("categories"),
        F.min("at").alias("start"), F.max("at").alias("end"), F.avg("price").alias("price"),
    ).where("date IS NOT NULL AND views + carts + removals > 0")
    angle = F.hour("start") * (3.141592653589793 / 12)
    signals = {
        **{n: F.log1p(n) for n in ("views", "carts", "removals", "products", "categories")},
        "minutes": F.log1p((F.unix_seconds("end") - F.unix_seconds("start")) / 60),
        "price": F.col("price"),
        "has_cart": (F.col("carts") > 0).cast("double"),
        "left_in_cart": (F.col("carts") > F.col("removals")).cast("double"),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "weekend": F.dayofweek("start").isin(1, 7).cast("double"),
    }
    month = F.trunc("date", "month").alias("month")
    return sessions.select("user_session", month, "purchased", *[F.coalesce(signals[n], F.lit(0.0)).alias(n) for n in _SIGNALS])


def session_purchase_forecast(events: DataFrame, month: str | None = None) -> DataFrame:
    """Probability that each session of ``month`` (``yyyy-MM``, default the latest one) ends in a purchase.

    A logistic regression learns from the sessions of all earlier months.
    Where these are missing or all had the same outcome, every session gets
    their smoothed share of purchases (one half without any session).
    """
    sessions = reliable_checkpoint(session_signals(events))
    scored_month = dt.date.fromisoformat(f"{month}-01") if month else sessions.agg(F.max("month")).first()[0]
    earlier, scored = sessions.where(F.col("month") < F.lit(scored_month)), sessions.where(F.col("month") == F.lit(scored_month))
    count, bought = earlier.agg(F.count("*"), F.count_if("purchased")).first()
    if bought in (0, count):
        return scored.select("user_session", "purchased", F.lit((bought + 1) / (count + 2)).alias("purchase_probability"))
    gather = VectorAssembler(inputCols=list(_SIGNALS), outputCol="signals")
    learner = LogisticRegression(featuresCol="signals", labelCol="label", regParam=1e-4, maxIter=50)
    model = learner.fit(gather.transform(earlier).select("signals", F.col("purchased").cast("double").alias("label")))
    forecast = model.transform(gather.transform(scored))
    return forecast.select("user_session", "purchased", vector_to_array("probability")[1].alias("purchase_probability"))
