"""Buyer reports, visits and forecasts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.clickstream import RAW_EVENT_COLUMNS
from shoplens.operators import buyers, forecast, marts, visits
from shoplens.sources.clickstream import stream_events_parquet
from shoplens.streaming.consumer import ConsumerSettings
from shoplens.streaming.visits import VISIT_PARTS, start_visits, visits_so_far

RANDOM = random.Random(7)
RAW = ", ".join(f"{c} string" for c in RAW_EVENT_COLUMNS)


def raw(spark, rows):
    """Raw events from dicts; columns that are not given are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_EVENT_COLUMNS) for r in rows], RAW)


def purchase(user, product="p", time="2020-01-05 10:00:00 UTC", price="9.99", kind="purchase"):
    return {"user_id": user, "product_id": product, "event_time": time, "price": price, "event_type": kind}


def test_also_bought_matches_brute_force_with_a_buyer_of_every_product(spark):
    products = [f"p{i}" for i in range(40)]
    bought = [(f"u{u}", p) for u in range(30) for p in RANDOM.sample(products, RANDOM.randint(1, 6))] + [("all", p) for p in products]
    rows = [purchase(u, p) for u, p in bought + bought[:20]] + [purchase(None, "p1"), purchase("u1", None), purchase("u1", "p39", price="0"), purchase("u2", "p39", kind="cart")]
    baskets = defaultdict(set)
    for user, product in bought:
        baskets[user].add(product)
    shared = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    holders = Counter(p for basket in baskets.values() for p in basket)
    expected = {}
    for product in products:
        others = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:10]
        expected.update({(product, b): (k, -n, -n / holders[product]) for k, (n, b) in enumerate(others, start=1)})
    for block in (7, 500):
        got = buyers.also_bought_products(marts.clean_events(raw(spark, rows)), block=block).collect()
        assert {(r.product_id, r.also_bought): (r.position, r.shared_buyers, r.buyer_share) for r in got} == expected
        assert len(got) == len(expected)


def test_rfm_scores_of_equal_buyers_are_equal(spark):
    rows = [purchase(f"u{i}", time=f"2020-01-{1 + i // 2:02d} 00:00:00", price=str(5 + i // 5)) for i in range(20)]
    rows += [purchase("u0", time="2020-01-01"), purchase("nobody", time="not-a-date"), purchase(None)]
    scores = lambda rs: {r.user_id: r for r in buyers.buyer_rfm_scores(marts.clean_events(raw(spark, rs))).collect()}
    got = scores(rows)
    spent = {u: r.total_spent for u, r in got.items()}
    count = {u: r.purchases for u, r in got.items()}
    for user, r in got.items():
        assert r.recency_days == 9 - int(user[1:]) // 2
        assert r.recency_score == 5 * sum(o.last_purchase < r.last_purchase for o in got.values()) // 20 + 1
        assert r.frequency_score == 5 * sum(n < count[user] for n in count.values()) // 20 + 1
        assert r.monetary_score == 5 * sum(s < spent[user] for s in spent.values()) // 20 + 1
    doubled = scores([{**r, "price": str(2 * float(r["price"]))} for r in rows])
    assert {u: r[5:] for u, r in doubled.items()} == {u: r[5:] for u, r in got.items()}
    assert buyers.buyer_rfm_scores(marts.clean_events(raw(spark, []))).count() == 0


def test_cohorts_show_silent_months(spark):
    months = {"a": ["2019-11", "2020-01", "2020-01"], "b": ["2019-11"], "c": ["2020-02"]}
    rows = [purchase(u, time=f"{m}-15 00:00:00") for u, ms in months.items() for m in ms]
    got = buyers.buyer_cohort_retention(marts.clean_events(raw(spark, rows))).orderBy("cohort_month", "month_number").collect()
    november = dt.date(2019, 11, 1)
    assert [tuple(r) for r in got] == [
        (november, 0, 2, 2, 1.0), (november, 1, 2, 0, 0.0), (november, 2, 2, 1, 0.5), (november, 3, 2, 0, 0.0), (dt.date(2020, 2, 1), 0, 1, 1, 1.0)
    ]


def test_cart_price_is_the_last_one_before_the_purchase(spark):
    minute = lambda m: f"2020-01-05 {m // 60:02d}:{m % 60:02d}:00 UTC"
    # One product holds most rows.
    rows = [purchase(f"u{RANDOM.randint(0, 5)}", RANDOM.choice(["hot"] * 5 + ["p"]), minute(RANDOM.randint(0, 99)), f"{RANDOM.randint(1, 9)}.10", RANDOM.choice(["cart", "purchase", "view"])) for _ in range(400)]
    expected = Counter()
    for r in rows:
        if r["event_type"] == "purchase":
            carts = [(c["event_time"], -float(c["price"])) for c in rows if c["event_type"] == "cart" and all(c[k] == r[k] for k in ("user_id", "product_id")) and c["event_time"] <= r["event_time"]]
            at, price = max(carts, default=(None, None))
            change = None if price is None else round(float(r["price"]) + price, 2)
            expected[r["user_id"], r["product_id"], r["event_time"], float(r["price"]), at, price and -price, change] += 1
    written = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss 'UTC'").alias(c)
    for events in (rows, rows + [r for r in rows if r["event_type"] == "cart"]):
        got = buyers.cart_price_change(marts.clean_events(raw(spark, events), extra_columns=("event_time",)))
        assert Counter(map(tuple, got.select("user_id", "product_id", written("purchased_at"), "price_paid", written("carted_at"), "cart_price", "price_change").collect())) == expected


def sessions_of_months(months):
    """Sessions in which a cart usually leads to a purchase."""
    rows = []
    for n in range(900):
        month, carted = months[n % len(months)], n % 5 == 0
        bought = RANDOM.random() < (0.7 if carted else 0.02)
        kinds = ["view", "view"] + ["cart"] * carted + ["purchase"] * bought
        rows += [{**purchase("u", time=f"{month}-03 10:0{k}:00 UTC", kind=kind), "user_session": f"s{n}"} for k, kind in enumerate(kinds)]
    return rows


def test_forecast_learns_from_earlier_months_and_ignores_the_outcome(spark):
    rows = sessions_of_months(["2020-01", "2020-02", "2020-03"])
    score = lambda rs: {r.user_session: r for r in forecast.session_purchase_forecast(raw(spark, rs)).collect()}
    got = score(rows)
    assert len(got) == 300 and all(0 <= r.purchase_probability <= 1 for r in got.values())
    assert min(r.purchase_probability for s, r in got.items() if int(s[1:]) % 5 == 0) > 0.5 > 0.1 > max(r.purchase_probability for s, r in got.items() if int(s[1:]) % 5)
    without = score([r for r in rows if not (r["event_time"] > "2020-03" and r["event_type"] == "purchase")])
    assert {s: round(r.purchase_probability, 9) for s, r in without.items()} == {s: round(r.purchase_probability, 9) for s, r in got.items()}
    assert not any(r.purchased for r in without.values())


def test_forecast_without_earlier_months(spark):
    got = forecast.session_purchase_forecast(raw(spark, sessions_of_months(["2020-01"])[:30])).collect()
    assert got and {r.purchase_probability for r in got} == {0.5}


@pytest.fixture(scope="module")
def browsing():
    start = dt.datetime(2020, 1, 5)
    time = lambda: (start + dt.timedelta(seconds=60 * RANDOM.randint(0, 3000))).strftime("%Y-%m-%d %H:%M:%S UTC")
    return [purchase(f"u{RANDOM.randint(0, 3)}", time=time(), price=RANDOM.choice(["1.5", "x"]), kind=RANDOM.choice(["view", "purchase"])) for _ in range(300)]


def plain_visits(rows):
    out, by_user = Counter(), defaultdict(list)
    for r in rows:
        by_user[r["user_id"]].append((dt.datetime.strptime(r["event_time"], "%Y-%m-%d %H:%M:%S UTC"), r["event_type"] == "purchase" and r["price"] == "1.5"))
    for user, seen in by_user.items():
        seen.sort()
        visit = [seen[0]]
        for event in [*seen[1:], None]:
            if event is None or event[0] - visit[-1][0] > dt.timedelta(minutes=30):
                bought = sum(b for _, b in visit)
                out[user, str(visit[0][0]), str(visit[-1][0]), len(visit), bought, 1.5 * bought] += 1
                visit = []
            visit.append(event)
    return out


def collected(df):
    text = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
    rows = visits.in_shop_currency(df).select("user_id", text("visit_start"), text("visit_end"), "events", "purchases", "revenue")
    return Counter(map(tuple, rows.collect()))


def test_visits_are_the_same_in_batch_and_in_a_stream_of_shuffled_rows(spark, scratch, browsing):
    assert collected(visits.visitor_sessions(raw(spark, browsing))) == plain_visits(browsing)
    place = scratch / f"visits-{uuid.uuid4().hex[:8]}"
    database = f"visits_{uuid.uuid4().hex[:8]}"
    settings = ConsumerSettings(str(place / "checkpoints"), database, available_now=True)
    for part in range(3):  # each run resumes; times are spread over all parts
        raw(spark, browsing[part::3]).coalesce(1).write.mode("append").parquet(str(place / "events"))
        start_visits(stream_events_parquet(spark, str(place / "events")), settings).awaitTermination()
        assert collected(visits_so_far(spark.table(f"{database}.{VISIT_PARTS}"))) == plain_visits([r for p in range(part + 1) for r in browsing[p::3]])
