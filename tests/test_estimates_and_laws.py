"""Queries without an exact SQL statement: estimates within their error, and laws.

* sketch-based distinct counts: within 5 % of the exact count, exact up to 100;
* approximate quantiles: a price of the group whose rank is close to q * n;
* publishing: decoding a published message gives back the line's typed fields;
* the parallel rank equals a plain window rank, ties and NULL groups included;
* report laws: changes sum to the last count, band counts sum to purchases.
"""

from __future__ import annotations

import bisect
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck, duck_rows, normalized, spark_rows
from shoplens.operators import clickstream_sql as sql
from shoplens.operators import orders as order_ops
from shoplens.operators.ranking import rank_within
from shoplens.plans import folder


def _close(estimate: int, exact: int) -> bool:
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_monthly_sales_estimate(spark, sf001, odd):
    for data_dir in (sf001, odd):
        est = {r[:3]: (r[3], r[4]) for r in spark_rows(folder.monthly_category_sales_approx(spark, data_dir))}
        exact = {r[:3]: (r[3], r[4]) for r in duck_rows(duck(data_dir), sql.MONTHLY_CATEGORY_SALES_EXACT_SQL)}
        assert est.keys() == exact.keys()
        for key, (total, n) in exact.items():
            assert round(est[key][0], 6) == round(total, 6)
            assert _close(est[key][1], n), (key, est[key][1], n)


def test_daily_viewers_estimate(spark, sf001, odd):
    for data_dir in (sf001, odd):
        est = {r[:2]: (r[2], r[3]) for r in spark_rows(folder.daily_category_viewers_approx(spark, data_dir))}
        exact = {r[:2]: (r[2], r[3]) for r in duck_rows(duck(data_dir), sql.DAILY_CATEGORY_VIEWERS_EXACT_SQL)}
        assert est.keys() == exact.keys()
        for key, (views, viewers) in exact.items():
            assert est[key][0] == views
            assert _close(est[key][1], viewers), (key, est[key][1], viewers)


def test_distinct_estimate_on_large_groups(spark):
    # Made-up ids: one group far above the exact range, one at its edge.
    rows = [("big", f"user-{i}") for i in range(60_000)] + [("edge", f"u{i}") for i in range(100)]
    df = spark.createDataFrame(rows * 2, "g string, u string")
    from shoplens.operators.behaviour import distinct_estimate

    got = dict(df.groupBy("g").agg(distinct_estimate("u").alias("n")).collect())
    assert got["edge"] == 100
    assert abs(got["big"] - 60_000) <= 0.05 * 60_000


def test_price_quantiles(spark, sf001, odd):
    for data_dir in (sf001, odd):
        prices: dict[object, list[float]] = {}
        for category, price in duck_rows(duck(data_dir), sql.CATEGORY_PURCHASE_PRICES_SQL):
            prices.setdefault(category, []).append(price)
        result = spark_rows(folder.category_purchase_price_quantiles(spark, data_dir))
        assert {r[0] for r in result} == set(prices)
        for category, n, *qs in result:
            values = sorted(prices[category])
            assert n == len(values)
            slack = max(0.01 * n, 1)
            for q, value in zip((0.25, 0.5, 0.75, 0.95), qs):
                assert value in values
                low = bisect.bisect_left(values, value) + 1
                high = bisect.bisect_right(values, value)
                target = q * n
                assert low - slack <= target <= high + slack, (category, q, value, low, high, target)


def test_publish_round_trip(spark, sf001, odd):
    for data_dir in (sf001, odd):
        lines = folder.order_lines(spark, data_dir)
        messages = order_ops.encode_orders(lines).select(
            F.lit(0).alias("msg_partition"),
            F.monotonically_increasing_id().alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.col("key").alias("msg_key"),
            "value",
        )
        decoded = order_ops.parse_orders(messages).drop("msg_partition", "msg_offset")
        typed = order_ops.typed_order_lines(lines)
        assert normalized(spark_rows(decoded)) == normalized(spark_rows(typed))


def test_published_json_is_compact_and_skips_nulls(spark):
    # A made-up order line with a quote, a backslash and non-ASCII letters.
    line = spark.createDataFrame(
        [("12.0", "Lamp", "many", '1"5\\', None, "Zoë Street", "Austin", "Home", None, None, "0,15")],
        ", ".join(f"{c} string" for c in order_ops.ORDER_FIELDS),
    )
    text = order_ops.encode_orders(line).first().value_text
    assert text == (
        '{"OrderID":12,"Product":"Lamp","PriceEach":"1\\"5\\\\",'
        '"CustomerShippingAddress":"Zoë Street","CityStore":"Austin","Category":"Home","Discount":"0,15"}'
    )


def test_parallel_rank_equals_window_rank(spark):
    rng = random.Random(7)
    groups = ["a", "b", None, "hot"]
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rng.choice(groups)
        rows.append((g, f"u{i}", rng.choice([1, 2, 3, 5, 8, 13, 21]) * 1.0))
    df = spark.createDataFrame(rows, "g string, u string, total double")
    ours = rank_within(df, ["g"], "total", "rank", slices=7)
    window = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("total").desc())))
    assert normalized(spark_rows(ours.select("g", "u", "total", "rank"))) == normalized(spark_rows(window))


def test_report_laws(spark, sf001):
    changes = folder.daily_view_change(spark, sf001)
    last = Window.partitionBy("category_id").orderBy(F.col("event_date").desc_nulls_last())
    per_category = changes.groupBy("category_id").agg(F.sum("change_in_daily_views").alias("s"))
    latest = changes.withColumn("r", F.row_number().over(last)).where("r = 1")
    joined = per_category.join(latest, on=per_category.category_id.eqNullSafe(latest.category_id))
    assert joined.where(F.col("s") != F.col("daily_views")).count() == 0

    bands = folder.price_band_sales(spark, sf001).agg(F.sum("number_of_sales")).first()[0]
    purchases = folder.event_window(spark, sf001).where("event_type = 'purchase'").count()
    assert bands == purchases
    per_category_bands = folder.category_price_band_sales(spark, sf001)
    assert per_category_bands.agg(F.sum("number_of_sales")).first()[0] == purchases
