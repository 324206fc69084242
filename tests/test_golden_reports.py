"""The ten reports and the marts on sixteen hand-written rows with known answers.

The rows cover a day gap, a tie, purchases without views, a skipped month, a
year boundary, both band edges, negative values and every kind of bad price.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import marts, quality, reports
from shoplens.sources.clickstream import read_events_csv

# Made-up clickstream rows for the test; the extra column must be ignored.
CSV = """event_time,event_type,product_id,category_id,category_code,price,user_id,extra
2019-11-30 09:00:00 UTC,view,p1,c1,home.lamp,100.00,u1,x
2019-11-30 09:05:00 UTC,view,p1,c1,home.lamp,100.00,u2,x
2019-11-30 09:10:00 UTC,cart,p1,c1,home.lamp,100.00,u1,x
2019-11-30 23:59:59 UTC,purchase,p1,c1,home.lamp,100.00,u1,x
2019-12-02 10:00:00 UTC,view,p2,c1,home.lamp,200.00,u2,x
2019-12-02 10:05:00 UTC,purchase,p2,c1,home.lamp,200.00,u3,x
2019-12-31 11:00:00 UTC,purchase,p3,c2,,400.00,u1,x
2020-01-01 00:00:00 UTC,purchase,p3,c2,,400.01,u2,x
2020-01-02 08:00:00 UTC,purchase,p1,c1,home.lamp,199.99,u4,x
2020-01-02 08:30:00 UTC,cart,p4,c2,,0.50,u3,x
2020-01-02 09:00:00 UTC,view,p5,c2,,0,u3,x
2020-01-02 09:01:00 UTC,view,p5,c2,,-5,u3,x
2020-01-02 09:02:00 UTC,view,p5,c2,,,u3,x
2020-01-02 09:03:00 UTC,view,p5,c2,,abc,u3,x
2020-01-02 09:04:00 UTC,view,p5,c2,,NaN,u3,x
not-a-date,view,p3,c2,,400.00,u1,x
"""


def d(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def raw(spark, scratch):
    path = scratch / "golden_events.csv"
    path.write_text(CSV)
    return read_events_csv(spark, str(path))


@pytest.fixture(scope="module")
def cleaned(raw):
    return marts.clean_events(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_marts_keep_eleven_rows(raw, cleaned):
    assert cleaned.count() == 11
    assert marts.event_window(marts.clean_events(raw, min_price=1)).count() == 10
    assert rows(marts.price_variation(cleaned).where("product_id = 'p4'")) == [
        (d("2020-01-02"), "p4", "c2", None, 0.5)
    ]
    # The bad date stays, as NULL.
    assert rows(cleaned.where("event_date IS NULL").select("product_id", "year")) == [("p3", None)]


def test_rejected_rows_complement_the_marts(raw, cleaned):
    rejected = quality.rejected_events(raw)
    assert rejected.count() + cleaned.count() == raw.count()
    assert sorted(r.reason for r in rejected.collect()) == [
        "missing",
        "not_a_number",
        "not_finite",
        "not_positive",
        "not_positive",
    ]


def test_daily_view_change(cleaned):
    assert rows(reports.daily_view_change(cleaned)) == [
        (None, "c2", 1, 1),
        (d("2019-11-30"), "c1", 2, 2),
        (d("2019-12-02"), "c1", 1, -1),
    ]


def test_monthly_category_sales(cleaned):
    assert rows(reports.monthly_category_sales(cleaned)) == [
        (None, None, "c2", 400.0, 1),
        (2019, 11, "c1", 400.0, 1),
        (2019, 12, "c1", 400.0, 1),
        (2019, 12, "c2", 400.0, 1),
        (2020, 1, "c1", 199.99, 1),
        (2020, 1, "c2", 400.51, 2),
    ]


def test_category_spender_rank(cleaned):
    assert sorted(rows(reports.category_spender_rank(cleaned))) == [
        ("c1", "u1", 1),
        ("c1", "u2", 1),
        ("c1", "u3", 3),
        ("c1", "u4", 4),
        ("c2", "u1", 1),
        ("c2", "u2", 2),
        ("c2", "u3", 3),
    ]


def test_user_conversion(cleaned):
    assert sorted(rows(reports.user_conversion(cleaned))) == [
        ("u1", "c1", 100.0, 1, 1, 1.0),
        ("u1", "c2", 400.0, 1, 1, 1.0),
        ("u2", "c1", 0.0, 0, 2, 0.0),
        ("u2", "c2", 400.01, 1, 0, 1.0),
        ("u3", "c1", 200.0, 1, 0, 1.0),
        ("u3", "c2", 0.0, 0, 0, 0.0),
        ("u4", "c1", 199.99, 1, 0, 1.0),
    ]


def test_user_category_spend_is_sorted(cleaned):
    assert rows(reports.user_category_spend(cleaned)) == [
        ("c2", "u1", 800.0),
        ("c2", "u2", 400.01),
        ("c1", "u1", 300.0),
        ("c1", "u2", 300.0),
        ("c1", "u3", 200.0),
        ("c1", "u4", 199.99),
        ("c2", "u3", 0.5),
    ]


def test_product_sales_growth(cleaned):
    assert rows(reports.product_sales_growth(cleaned)) == [
        ("p1", 199.99, None, 199.99),
        ("p4", 0.5, None, 0.5),
        ("p3", 400.01, 400.0, 0.01),
    ]
    # Only products with a row in the target month appear: p1 sold in
    # November only, so December lists p2 and p3 without a previous month.
    assert rows(reports.product_sales_growth(cleaned, month="2019-12")) == [
        ("p2", 400.0, None, 400.0),
        ("p3", 400.0, None, 400.0),
    ]


def test_monthly_product_rank(cleaned):
    assert sorted(rows(reports.monthly_product_rank(cleaned))) == [
        (2019, 11, "p1", 100.0, 1),
        (2019, 12, "p2", 200.0, 2),
        (2019, 12, "p3", 400.0, 1),
        (2020, 1, "p1", 199.99, 2),
        (2020, 1, "p3", 400.01, 1),
    ]


def test_category_product_sales_has_a_global_limit(cleaned):
    price_rows = marts.price_variation(cleaned)
    assert rows(reports.category_product_sales(price_rows)) == [
        ("c1", "p1", 599.99),
        ("c1", "p2", 400.0),
        ("c2", "p3", 1200.01),
        ("c2", "p4", 0.5),
    ]
    assert rows(reports.category_product_sales(price_rows, limit=2)) == [("c1", "p1", 599.99), ("c1", "p2", 400.0)]


def test_price_band_sales_includes_both_band_edges(cleaned):
    assert sorted(rows(reports.price_band_sales(cleaned))) == [
        ("200e-400e", 2),
        ("Less than 200e", 2),
        ("More than 400e", 1),
    ]


def test_cart_abandonment(cleaned):
    assert rows(reports.cart_abandonment(cleaned)) == [("p4", 1), ("p1", -1), ("p2", -1), ("p3", -2)]
