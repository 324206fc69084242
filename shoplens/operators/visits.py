"""Visits: a user's events, cut wherever the user was inactive for longer than a gap.

A visit is described by sums that can be joined, so visits found in parts of a
log -- its partitions, or the micro-batches of a stream -- become those of the
whole log by the same rule, in whatever order the parts come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clickstream import PURCHASE, is_type, is_valid_price, parsed_price
from shoplens.operators.buyers import EXACT, event_instant

GAP_MINUTES = 30
VISIT_COLUMNS = ("user_id", "visit_start", "visit_end", "events", "purchases", "revenue")


def join_visits(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join a user's visits that lie at most ``gap_minutes`` apart."""
    # Times are whole seconds; half a second more lets an event at exactly the gap belong to the visit.
    lasting = F.unix_seconds("visit_end") - F.unix_seconds("visit_start") + gap_minutes * 60 + 0.5
    visit = F.session_window("visit_start", F.make_interval(secs=lasting))
    return parts.groupBy("user_id", visit).agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *(F.sum(c).alias(c) for c in VISIT_COLUMNS[3:])
    ).select(*VISIT_COLUMNS)


def visitor_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each user's visits in the raw log: first and last time, events, purchases and their exact revenue.

    Rows without a user or a full time are left out; those with a bad price
    count as events.  Repeated rows count again.
    """
    price = parsed_price("price")
    paid = F.when(is_type(PURCHASE) & is_valid_price(price), price.cast(EXACT))
    single = events.select(
        "user_id", event_instant().alias("visit_start"), F.lit(1).cast("long").alias("events"),
        F.when(paid.isNotNull(), 1).otherwise(0).cast("long").alias("purchases"), F.coalesce(paid, F.lit(0).cast(EXACT)).alias("revenue"),
    )
    known = single.where("user_id IS NOT NULL AND visit_start IS NOT NULL").withColumn("visit_end", F.col("visit_start"))
    return join_visits(known, gap_minutes)


def in_shop_currency(visits: DataFrame) -> DataFrame:
    """The visits with their revenue as a double."""
    return visits.withColumn("revenue", F.col("revenue").cast("double"))
