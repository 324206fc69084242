"""Batch jobs over the clickstream: load the marts, then refresh the reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import marts, quality, reports
from shoplens.sources.checkpoints import stored_copy
from shoplens.sources.clickstream import read_events_csv
from shoplens.sources.tables import read_table, write_table

EVENT_WINDOW = "event_window"
USER_BEHAVIOR = "user_behavior"
PRICE_VARIATION = "price_variation"
REJECTED_EVENTS = "clickstream_rejected_rows"


def load_marts(events: DataFrame, database: str | None = None) -> DataFrame:
    """Clean the raw log once and replace the three marts; returns the cleaned rows.

    The cleaned rows are stored first; the marts and the returned rows are
    read from that copy, so the export is parsed once, and a later run that
    replaces the marts leaves the returned rows alone.
    ``event_window`` is partitioned by year and month, so month filters prune
    directories.  Running the job twice leaves the same tables.
    """
    cleaned = stored_copy(marts.clean_events(events))
    write_table(marts.event_window(cleaned), EVENT_WINDOW, database, partition_by=("year", "month"))
    write_table(marts.user_behavior(cleaned), USER_BEHAVIOR, database)
    write_table(marts.price_variation(cleaned), PRICE_VARIATION, database)
    return cleaned


def load_marts_from_csv(spark: SparkSession, path: str, database: str | None = None) -> DataFrame:
    """Replace the three marts from the CSV export at ``path``; returns the cleaned rows."""
    return load_marts(read_events_csv(spark, path), database)


def read_marts(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """The three marts, columns in their logical order."""
    return {
        EVENT_WINDOW: read_table(spark, EVENT_WINDOW, database, marts.EVENT_WINDOW_COLUMNS),
        USER_BEHAVIOR: read_table(spark, USER_BEHAVIOR, database, marts.USER_BEHAVIOR_COLUMNS),
        PRICE_VARIATION: read_table(spark, PRICE_VARIATION, database, marts.PRICE_VARIATION_COLUMNS),
    }


def quarantine_events(events: DataFrame, database: str | None = None) -> DataFrame:
    """Write the rows the marts drop to the quarantine table and return them."""
    rejected = quality.rejected_events(events)
    write_table(rejected, REJECTED_EVENTS, database)
    return rejected


# The ten standard reports in order: name, source mart and function.
REPORTS: tuple[tuple[str, str, Callable[[DataFrame], DataFrame]], ...] = (
    ("daily_view_change", EVENT_WINDOW, reports.daily_view_change),
    ("monthly_category_sales", EVENT_WINDOW, reports.monthly_category_sales),
    ("category_spender_rank", USER_BEHAVIOR, reports.category_spender_rank),
    ("user_conversion", USER_BEHAVIOR, reports.user_conversion),
    ("user_category_spend", USER_BEHAVIOR, reports.user_category_spend),
    ("product_sales_growth", EVENT_WINDOW, reports.product_sales_growth),
    ("monthly_product_rank", EVENT_WINDOW, reports.monthly_product_rank),
    ("category_product_sales", PRICE_VARIATION, reports.category_product_sales),
    ("price_band_sales", EVENT_WINDOW, reports.price_band_sales),
    ("cart_abandonment", USER_BEHAVIOR, reports.cart_abandonment),
)


def refresh_reports(events: DataFrame, database: str | None = None) -> DataFrame:
    """Replace the marts, then write every report to a table named after it.

    Reports read the freshly written marts.  Returns one row per report with
    the number of rows it wrote, counted from the written tables; a failing
    report fails the run.
    """
    spark = events.sparkSession
    load_marts(events, database)
    sources = read_marts(spark, database)
    written = []
    for name, mart, report in REPORTS:
        target = write_table(report(sources[mart]), name, database)
        written.append(
            spark.table(target).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        )
    return reduce(DataFrame.unionByName, written)
