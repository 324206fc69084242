"""What tasks hold in memory while they combine a large log; all rows are made up for the tests."""

from __future__ import annotations

import math

from shoplens.functions.clickstream import RAW_EVENT_COLUMNS
from shoplens.operators import forecast, quality

RAW = ", ".join(f"{c} string" for c in RAW_EVENT_COLUMNS)


def aggregates(df):
    """The aggregations of a plan, the last one first."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]


def test_quality_summary_groups_rows_without_holding_their_texts(spark):
    row = lambda *first: first + (None,) * (9 - len(first))
    rows = [row("ab", "c"), row("a", "bc"), row(None, "a"), row("a", None), row("a", None), row("", "a"), row("-", "a"), row()]
    summary = quality.quality_summary(spark.createDataFrame(rows, RAW))
    assert not any("user_session" in a for a in aggregates(summary))
    got = {r.check_name: r.row_count for r in summary.collect()}
    assert (got["rows"], got["repeated_rows"], got["null_event_time"], got["unknown_event_type"]) == (8, 1, 2, 8)


def test_sessions_hold_no_sketches_of_fixed_size(spark):
    row = lambda session, product, category, kind="view": ("2020-01-05 10:00:00 UTC", kind, product, category, None, None, "9.99", "u", session)
    rows = [row("many", f"p{i % 700}", f"c{i % 300}") for i in range(1400)]
    rows += [row("few", "p1", None), row("few", "p1", "c1", "cart"), row("few", "p2", "c1", "purchase"), row("few", "", "c1"), row(None, "p3", "c3")]
    signals = forecast.session_signals(spark.createDataFrame(rows, RAW))
    assert not any("approx_count_distinct" in a for a in aggregates(signals))
    counts = {r.user_session: tuple(round(math.expm1(x), 6) for x in (r.views, r.carts, r.products, r.categories)) for r in signals.collect()}
    assert counts == {"many": (1400, 0, 700, 300), "few": (2, 1, 2, 1)}
