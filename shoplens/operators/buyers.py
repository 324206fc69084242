"""What buyers do over time: products bought together, loyalty scores, cohorts, prices between cart and checkout.

A purchase is a cleaned event (see :mod:`shoplens.operators.marts`) of type
``purchase`` with a user.  Users and products are compared as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clickstream import CART, PURCHASE, is_type
from shoplens.functions.text import utc_timestamp
from shoplens.sources.checkpoints import reliable_checkpoint

#: Products of one buyer that a single row holds while pairs are counted.
BASKET_BLOCK = 500
#: Exact money, wide enough for any sensible price with up to ten decimals.
EXACT = "decimal(38,10)"
SCORES = 5


def _purchases(cleaned: DataFrame, *columns: str) -> DataFrame:
    present = [F.col(c).isNotNull() for c in columns]
    return cleaned.where(is_type(PURCHASE)).where(_all(present))


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def also_bought_products(cleaned: DataFrame, limit: int = 10, block: int = BASKET_BLOCK) -> DataFrame:
    """For each product the ``limit`` other products that most of its buyers also bought.

    ``shared_buyers`` counts users, whatever number of times they bought;
    ``buyer_share`` is its share of the product's buyers.  Ties go to the
    smaller product id.

    A buyer's products are dealt into blocks, and every two blocks become a
    row of their own before pairs are formed, so someone who bought the whole
    range is spread over many tasks.
    """
    bought = _purchases(cleaned, "user_id", "product_id").select("user_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))

    sizes = bought.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = bought.join(sizes, "user_id", "left").withColumn("block", F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1))))
    blocks = reliable_checkpoint(dealt.groupBy("user_id", "block").agg(F.collect_list("product_id").alias("products")))
    alone = blocks.where(F.size("products") > 1).select(F.col("products").alias("one"), F.col("products").alias("two"), F.lit(True).alias("same"))
    # Only buyers of more than one block have other blocks to meet.
    later = blocks.join(sizes.select("user_id"), "user_id", "left_semi").select("user_id", F.col("block").alias("other"), F.col("products").alias("two"))
    across = blocks.join(later, "user_id").where("block < other").select(F.col("products").alias("one"), "two", F.lit(False).alias("same"))

    met = alone.union(across.repartition(F.xxhash64("one", "two")))
    pairs = met.select("two", "same", F.explode("one").alias("a")).select("same", "a", F.explode("two").alias("b")).where("NOT same OR a < b")
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared_buyers"))
    toward = lambda one, two: F.struct(F.col(one).alias("product_id"), F.col(two).alias("also_bought"))
    both_ways = F.inline(F.array(toward("a", "b"), toward("b", "a")))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "also_bought")
    ranked = shared.select("shared_buyers", both_ways).withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= limit)
    return ranked.join(buyers, "product_id").select(
        "product_id", "also_bought", "position", "shared_buyers", (F.col("shared_buyers") / F.col("buyers")).alias("buyer_share")
    )


def _score(buyers: DataFrame, value: str) -> Column:
    """Score 1 to 5 of a value, by the share of buyers whose value is smaller.

    The score rises at four values.  They are found exactly: buyers are
    counted per value, the counts are summed along ranges of sorted values in
    parallel, and the ranges' own totals, few as they are, are summed last.
    """
    counted = buyers.groupBy(value).agg(F.count("*").alias("n"))
    sliced = reliable_checkpoint(counted.repartitionByRange(F.col(value)).withColumn("slice", F.spark_partition_id()))
    totals = sliced.groupBy("slice").agg(F.sum("n").alias("n"))  # one row per slice
    until = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("slice", F.coalesce(F.sum("n").over(until), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    smaller = F.sum("n").over(Window.partitionBy("slice").orderBy(value)) - F.col("n")
    worse = sliced.withColumn("smaller", smaller).join(F.broadcast(before), "slice").withColumn("worse", F.col("smaller") + F.col("before"))
    steps = worse.agg(*(F.min(F.when(F.col("worse") * SCORES >= F.col("all") * s, F.col(value))).alias(str(s)) for s in range(1, SCORES))).first()
    score = F.lit(1)
    for step in steps:
        if step is not None:
            score = score + F.when(F.col(value) >= F.lit(step), 1).otherwise(0)
    return score


def buyer_rfm_scores(cleaned: DataFrame) -> DataFrame:
    """Recency, frequency and money of every buyer, each scored from 1 (worst) to 5 (best).

    A score is ``floor(5 * worse / buyers) + 1``, with the number of buyers
    that are strictly worse, so equal values score equally.  Purchases without
    a date are left out; repeated rows count again.
    """
    dated = _purchases(cleaned, "user_id", "event_date")
    totals = dated.groupBy("user_id").agg(
        F.max("event_date").alias("last_purchase"), F.count("*").alias("purchases"), F.sum(F.col("price").cast(EXACT)).alias("spent")
    )
    buyers = reliable_checkpoint(totals)
    latest = buyers.agg(F.max("last_purchase")).first()[0]
    return buyers.select(
        "user_id",
        "last_purchase",
        F.datediff(F.lit(latest), "last_purchase").alias("recency_days"),
        "purchases",
        F.col("spent").cast("double").alias("total_spent"),
        _score(buyers, "last_purchase").alias("recency_score"),
        _score(buyers, "purchases").alias("frequency_score"),
        _score(buyers, "spent").alias("monetary_score"),
    )


def buyer_cohort_retention(cleaned: DataFrame) -> DataFrame:
    """How many buyers of each first-purchase month buy again in every later month, silent months included."""
    month = F.trunc("event_date", "month")
    active = _purchases(cleaned, "user_id", "event_date").select("user_id", month.alias("month")).distinct()
    # A user has at most one row a month.
    users = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    seen = users.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count("*").alias("active_buyers"))
    apart = F.months_between("month", "cohort_month").cast("int")
    counts = reliable_checkpoint(seen.select("cohort_month", apart.alias("month_number"), "month", "active_buyers"))

    sizes = counts.where("month_number = 0").select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    last = F.broadcast(counts.agg(F.max("month").alias("last")))  # one row
    numbers = F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))
    grid = sizes.join(last).select("cohort_month", "cohort_size", F.explode(numbers).alias("month_number"))
    filled = F.coalesce("active_buyers", F.lit(0))
    return grid.join(counts.drop("month"), ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_size", filled.alias("active_buyers"), (filled / F.col("cohort_size")).alias("retention")
    )


def event_instant(event_time: Column | str = "event_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with or without ``UTC`` after it, as a UTC instant; else NULL."""
    return utc_timestamp(F.regexp_replace(event_time, " UTC$", ""))


def cart_price_change(cleaned: DataFrame) -> DataFrame:
    """Each purchase beside the price at which its buyer last put the product in the cart.

    ``cleaned`` needs ``event_time``.  A cart entry at the time of the
    purchase counts; of several at one time, the cheapest.  A purchase
    without an earlier cart entry has none (NULL).

    Carts and purchases are lined up in one pass over each buyer's product in
    time order, so no purchase is paired with more than one cart entry.
    """
    at = event_instant()
    rows = cleaned.where(is_type(CART) | is_type(PURCHASE)).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    timed = rows.select("user_id", "product_id", at.alias("at"), is_type(PURCHASE).alias("bought"), "price").where("at IS NOT NULL")
    entry = F.when(~F.col("bought"), F.struct("at", "price"))
    # Carts come before purchases of the same time, the cheapest of them last.
    so_far = Window.partitionBy("user_id", "product_id").orderBy("at", "bought", F.desc("price")).rowsBetween(Window.unboundedPreceding, 0)
    lined_up = timed.withColumn("cart", F.last(entry, ignorenulls=True).over(so_far)).where("bought")
    change = F.col("price").cast(EXACT) - F.col("cart.price").cast(EXACT)
    return lined_up.select(
        "user_id",
        "product_id",
        F.col("at").alias("purchased_at"),
        F.col("price").alias("price_paid"),
        F.col("cart.at").alias("carted_at"),
        F.col("cart.price").alias("cart_price"),
        change.cast("double").alias("price_change"),
    )
