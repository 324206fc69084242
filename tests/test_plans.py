"""Physical-plan expectations: pruning, pushdown, partial aggregation, no Python.

These pin down the properties that matter on large inputs: scans read only
the needed columns and receive the event-type filter, every aggregate is
partial before its shuffle, per-group top-n is cut before the shuffle, and no
row ever leaves the JVM for Python.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame

from compare import normalized, spark_rows
from shoplens.operators import marts, reports
from shoplens.plans import folder


def formatted(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "daily_view_change",
        "monthly_category_sales",
        "user_conversion",
        "top_products_per_category",
        "carted_never_purchased",
        "parse_orders",
        "product_avg_quantity",
        "clickstream_quality_summary",
        "session_funnel",
    ],
)
def test_no_python_in_the_plan(spark, sf0001, name):
    text = formatted(getattr(folder, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns_and_gets_the_type_filter(spark, sf0001):
    text = formatted(folder.monthly_category_purchases(spark, sf0001))
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "brand" not in read_schema and "user_session" not in read_schema and "user_id" not in read_schema
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(event_type,purchase)" in pushed
    assert "IsNotNull(price)" in pushed


def test_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    text = formatted(folder.user_category_spend(spark, sf0001))
    assert "partial_sum" in text
    text = formatted(folder.monthly_category_active_users(spark, sf0001))
    # Distinct users are counted after a keyed reduction, not by expanding rows.
    assert "Expand" not in text


def test_top_n_is_cut_before_the_shuffle(spark, sf0001):
    text = formatted(folder.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text
    text = formatted(folder.category_top_spenders(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_global_limit_is_a_distributed_top_k(spark, sf0001):
    text = formatted(folder.cart_abandonment(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_growth_reads_two_months_after_a_scalar_subquery(spark, sf0001):
    text = formatted(folder.product_sales_growth(spark, sf0001))
    assert "Subquery" in text


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = folder.events(spark, sf0001)
    base = marts.clean_events(raw)
    for parts in (1, 7):
        cleaned = marts.clean_events(raw.repartition(parts))
        for report in (reports.category_spender_rank, reports.monthly_category_sales):
            assert normalized(spark_rows(report(cleaned))) == normalized(spark_rows(report(base)))
