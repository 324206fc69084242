"""Readers and writers: CSV exports read back exactly, tables replace themselves.

The odd-rows sample holds NULLs, very long brand values, addresses with
quotes and non-ASCII letters, and repeated rows.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid

from compare import normalized, spark_rows
from shoplens.plans import batch, folder
from shoplens.sources.clickstream import read_events_csv
from shoplens.sources.orders import read_order_lines_csv
from shoplens.sources.tables import read_table, write_table


def write_csv(df, path):
    """Write the rows as CSV with a header, keeping leading and trailing spaces."""
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def test_clickstream_csv_round_trip(spark, odd, scratch):
    rows = folder.events(spark, odd)
    path = str(scratch / f"events-{uuid.uuid4().hex[:8]}")
    write_csv(rows, path)
    back = read_events_csv(spark, path)
    assert back.columns == rows.columns
    # An empty string and NULL are the same cell in CSV; compare with both as NULL.
    blank_as_null = [
        tuple(None if v == "" else v for v in r) for r in spark_rows(rows)
    ]
    assert normalized(spark_rows(back)) == normalized(blank_as_null)


def test_csv_cells_keep_quotes_backslashes_commas_and_line_breaks(spark, scratch):
    # Brand names made up to hold every special character.
    brands = ['a "q", b', '"', '""', ",", "back\\slash", "ends\\", '\\"', '\\",x', "two\nlines", "cr\rhere", "both\r\nbreaks", " spaces ", "#hash", "'", "\u200b"]
    rows = [(b, str(i), f"1{i}.50") for i, b in enumerate(brands)]
    path = str(scratch / f"special-{uuid.uuid4().hex[:8]}")
    write_csv(spark.createDataFrame(rows, "brand string, product_id string, price string").coalesce(1), path)
    back = read_events_csv(spark, path)
    assert sorted(tuple(r) for r in back.select("brand", "product_id", "price").collect()) == sorted(rows)


def test_mart_load_from_a_csv_file(spark, scratch):
    # An export made up by hand: other column order, quoted empty cell, a record over two lines.
    export = scratch / f"export-{uuid.uuid4().hex[:8]}.csv"
    export.write_text(
        'price,brand,event_time,event_type,product_id,user_id,extra\n'
        '5.50,"a ""q"",\nb\\",2019-10-01 00:00:00 UTC,view,1,7,x\n'
        '"12,99",c,2019-10-01 00:00:00 UTC,view,2,7,x\n'
        '1e1,d,not-a-date,"",3,,x\n'
    )
    database = f"csv_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        loaded = batch.load_marts_from_csv(spark, str(export), database)
        got = {tuple(r) for r in loaded.select("event_date", "event_type", "product_id", "user_id", "price").collect()}
        assert got == {(dt.date(2019, 10, 1), "view", "1", "7", 5.5), (None, None, "3", None, 10.0)}
        assert [spark.table(f"{database}.{n}").count() for n in ("event_window", "user_behavior", "price_variation")] == [2, 2, 2]


def test_order_file_csv_round_trip(spark, odd, scratch):
    lines = folder.order_lines(spark, odd)
    path = str(scratch / f"lines-{uuid.uuid4().hex[:8]}")
    write_csv(lines, path)
    back = read_order_lines_csv(spark, path)
    blank_as_null = [tuple(None if v == "" else v for v in r) for r in spark_rows(lines)]
    assert normalized(spark_rows(back)) == normalized(blank_as_null)


def test_write_table_replaces_and_reads_in_order(spark, sf0001):
    database = f"io_{uuid.uuid4().hex[:8]}"
    cleaned = folder.cleaned(spark, sf0001)
    write_table(cleaned.limit(0), "marts_probe", database, partition_by=("year", "month"))
    write_table(cleaned, "marts_probe", database, partition_by=("year", "month"))
    back = read_table(spark, "marts_probe", database, cleaned.columns)
    assert back.columns == cleaned.columns
    assert normalized(spark_rows(back)) == normalized(spark_rows(cleaned))
    # A month filter prunes partition directories.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        back.where("year = 2019 AND month = 11").explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()
