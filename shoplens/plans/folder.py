"""Every query as a job over a folder of Parquet tables.

Each function takes a session and a folder holding ``shop_events.parquet``
(the clickstream export, all text), ``order_messages.parquet`` (topic
records) and ``order_lines.parquet`` (the order file, all text), and returns
a lazy DataFrame.  Jobs that write tables use the catalog's ``shoplens``
database; jobs that keep streaming state use the session's checkpoint folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import behaviour, buyers, forecast, marts, orders, quality, reports, variants, visits, windows
from shoplens.plans import batch, orders as order_jobs
from shoplens.sources.clickstream import read_events_parquet, stream_events_parquet
from shoplens.sources.orders import read_order_lines_parquet, read_topic, stream_topic_files
from shoplens.sources.tables import read_table
from shoplens.streaming import schedule
from shoplens.streaming.consumer import (
    ARCHIVE_TABLE,
    ConsumerSettings,
    await_order_consumer,
    catch_up_schedule,
    start_archive,
    start_catch_up_aggregate,
    stop_all,
)
from shoplens.streaming.distinct import DISTINCT_TABLE, start_distinct_archive
from shoplens.streaming.progress import job_settings, own_session, stream_table
from shoplens.streaming.sinks import latest_window_values
from shoplens.streaming.visits import VISIT_PARTS, start_visits, visits_so_far

DATABASE = "shoplens"
EVENTS = "shop_events.parquet"
MESSAGES = "order_messages.parquet"
ORDER_LINES = "order_lines.parquet"
ORDER_FILE_TOPIC = "order_file_topic.parquet"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events_parquet(spark, posixpath.join(data_dir, EVENTS))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clean_events(events(spark, data_dir))


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, posixpath.join(data_dir, MESSAGES))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines_parquet(spark, posixpath.join(data_dir, ORDER_LINES))


def decoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.parse_orders(topic(spark, data_dir))


def scheduled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders with the minute of receipt that fixes their micro-batch."""
    return schedule.with_batch_minute(orders.parse_orders_with_receipt(topic(spark, data_dir)))


# -- batch marts and quality -------------------------------------------------


def clickstream_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.load_marts(events(spark, data_dir), DATABASE)


def event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.event_window(cleaned(spark, data_dir))


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.user_behavior(cleaned(spark, data_dir))


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.price_variation(cleaned(spark, data_dir))


def event_window_subunit_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.event_window(marts.clean_events(events(spark, data_dir), min_price=1))


def clickstream_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    batch.quarantine_events(events(spark, data_dir), DATABASE)
    return read_table(spark, batch.REJECTED_EVENTS, DATABASE)


def clickstream_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(events(spark, data_dir))


# -- the ten reports -------------------------------------------------------------


def daily_view_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_view_change(cleaned(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_sales(cleaned(spark, data_dir))


def category_spender_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_spender_rank(cleaned(spark, data_dir))


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_conversion(cleaned(spark, data_dir))


def user_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_category_spend(cleaned(spark, data_dir))


def product_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_sales_growth(cleaned(spark, data_dir))


def monthly_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_product_rank(cleaned(spark, data_dir))


def category_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_product_sales(marts.price_variation(cleaned(spark, data_dir)))


def price_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_sales(cleaned(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cart_abandonment(cleaned(spark, data_dir))


def clickstream_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.refresh_reports(events(spark, data_dir), DATABASE)


# -- purchase-based variants -----------------------------------------------------


def monthly_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.monthly_category_purchases(cleaned(spark, data_dir))


def category_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.category_top_spenders(cleaned(spark, data_dir))


def user_spend_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.user_spend_per_view(cleaned(spark, data_dir))


def user_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.user_category_purchases(cleaned(spark, data_dir))


def overall_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.overall_product_rank(cleaned(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.top_products_per_category(cleaned(spark, data_dir))


def category_price_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.category_price_band_sales(cleaned(spark, data_dir))


def carted_never_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.carted_never_purchased(cleaned(spark, data_dir))


def category_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.category_product_purchases(cleaned(spark, data_dir))


def product_purchase_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.product_purchase_growth(cleaned(spark, data_dir))


# -- behaviour reports -----------------------------------------------------------


def category_monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.category_monthly_funnel(cleaned(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.product_conversion(cleaned(spark, data_dir))


def cart_removal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.cart_removal_rate(cleaned(spark, data_dir))


def daily_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.daily_event_type_counts(cleaned(spark, data_dir))


def daily_product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.daily_product_price_range(cleaned(spark, data_dir))


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.product_price_range(cleaned(spark, data_dir))


def monthly_category_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.monthly_category_active_users(cleaned(spark, data_dir))


def monthly_category_sales_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.monthly_category_sales_approx(cleaned(spark, data_dir))


def daily_category_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.daily_category_viewers_approx(cleaned(spark, data_dir))


def category_purchase_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.category_purchase_price_quantiles(cleaned(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = marts.clean_events(events(spark, data_dir), extra_columns=("user_session",))
    return behaviour.session_funnel(rows)


def brand_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.brand_monthly_sales(marts.clean_events(events(spark, data_dir), extra_columns=("brand",)))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = marts.clean_events(events(spark, data_dir), extra_columns=("event_time",))
    return behaviour.hourly_activity_profile(rows)


# -- buyers -------------------------------------------------------------------------


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.also_bought_products(cleaned(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_rfm_scores(cleaned(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_cohort_retention(cleaned(spark, data_dir))


def cart_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.cart_price_change(marts.clean_events(events(spark, data_dir), extra_columns=("event_time",)))


def session_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.session_purchase_forecast(events(spark, data_dir))


# -- the order file ---------------------------------------------------------------


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.typed_order_lines(order_lines(spark, data_dir))


def order_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    order_jobs.quarantine_order_lines(order_lines(spark, data_dir), DATABASE)
    return read_table(spark, order_jobs.REJECTED_ORDER_LINES, DATABASE)


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_jobs.publish_order_lines(order_lines(spark, data_dir), DATABASE)


def order_lines_vs_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    published = read_topic(spark, posixpath.join(data_dir, ORDER_FILE_TOPIC))
    return orders.unmatched_order_lines(order_lines(spark, data_dir), published)


# -- the order topic, batch ---------------------------------------------------------


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_orders(spark, data_dir)


def product_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.product_avg_quantity(decoded_orders(spark, data_dir))


def city_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.city_order_count(decoded_orders(spark, data_dir))


def category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.category_order_count(decoded_orders(spark, data_dir))


def category_units_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.category_units_ordered(decoded_orders(spark, data_dir))


def city_distinct_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.city_distinct_order_count(decoded_orders(spark, data_dir))


def malformed_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    order_jobs.quarantine_messages(topic(spark, data_dir), DATABASE)
    return read_table(spark, order_jobs.MALFORMED_MESSAGES, DATABASE)


def redelivered_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.redelivered_messages(topic(spark, data_dir))


def customer_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_group_sales(topic(spark, data_dir))


# -- the order topic, as the minute-trigger stream sees it ------------------------------


def _files(data_dir: str, table: str) -> str:
    """A pattern that keeps the folder as the base path of a single table file."""
    return posixpath.join(data_dir, "{" + table + "}")


def _read_topic(spark: SparkSession, data_dir: str, job: str, metrics: Sequence[windows.WindowedMetric], archive: bool) -> ConsumerSettings:
    """Run a job's archive and aggregates over what is new in the topic files."""
    session = own_session(spark)
    files = _files(data_dir, MESSAGES)
    settings = job_settings(session, f"{DATABASE}_{job}", files)
    stream = stream_topic_files(session, files, base_path=data_dir)
    minutes = catch_up_schedule(topic(session, data_dir)) if metrics else None
    queries = [start_archive(stream, settings)] if archive else []
    try:
        for metric in metrics:
            queries.append(start_catch_up_aggregate(stream, minutes, metric, settings))
    except Exception:
        stop_all(queries)
        raise
    await_order_consumer(session, queries)
    return settings


def _latest_values(spark: SparkSession, metric: windows.WindowedMetric, settings: ConsumerSettings) -> DataFrame:
    log = stream_table(spark, metric.output, settings)
    return latest_window_values(log, [metric.key, "window_start", "window_end"], [metric.value_name])


def _stream_values(spark: SparkSession, data_dir: str, job: str, metric: windows.WindowedMetric) -> DataFrame:
    return _latest_values(spark, metric, _read_topic(spark, data_dir, job, [metric], archive=False))


def order_stream_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and fill the three aggregates' tables; returns all final values."""
    settings = _read_topic(spark, data_dir, "order_stream_consumer", windows.STREAM_METRICS, archive=True)
    outputs = [
        _latest_values(spark, m, settings).select(
            F.lit(m.output).alias("output"), F.col(m.key).alias("key"), "window_start", "window_end", F.col(m.value_name).cast("double").alias("value")
        )
        for m in windows.STREAM_METRICS
    ]
    return reduce(DataFrame.union, outputs)


def order_window_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.stream_change_log(scheduled_orders(spark, data_dir))


def stream_product_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_values(spark, data_dir, "stream_product_avg_quantity", windows.PRODUCT_AVG_QUANTITY)


def stream_city_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_values(spark, data_dir, "stream_city_order_count", windows.CITY_ORDER_COUNT)


def stream_category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_values(spark, data_dir, "stream_category_order_count", windows.CATEGORY_ORDER_COUNT)


def stream_category_units_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_values(spark, data_dir, "stream_category_units_ordered", windows.CATEGORY_UNITS_ORDERED)


def late_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.late_records(scheduled_orders(spark, data_dir))


def order_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive what is new in the topic files and return the whole archive."""
    settings = _read_topic(spark, data_dir, "order_archive_stream", [], archive=True)
    return stream_table(spark, ARCHIVE_TABLE, settings).drop("batch_id")


def distinct_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive what is new in the published topic, copies left out, and return the whole archive."""
    session = own_session(spark)
    files = _files(data_dir, ORDER_FILE_TOPIC)
    settings = job_settings(session, f"{DATABASE}_distinct_order_stream", files)
    stored = read_topic(session, posixpath.join(data_dir, ORDER_FILE_TOPIC)).schema
    await_order_consumer(session, [start_distinct_archive(stream_topic_files(session, files, base_path=data_dir, schema=stored), settings)])
    return stream_table(spark, DISTINCT_TABLE, settings).drop("batch_id")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits in the finished log; the stream's table of visits is brought up to date as well."""
    stream_visits(spark, data_dir)
    return visits.in_shop_currency(visits.visitor_sessions(events(spark, data_dir)))


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits from the log read as a stream, which resumes with new files."""
    session = own_session(spark)
    files = _files(data_dir, EVENTS)
    settings = job_settings(session, f"{DATABASE}_visitor_sessions", files)
    await_order_consumer(session, [start_visits(stream_events_parquet(session, files, base_path=data_dir), settings)])
    return visits.in_shop_currency(visits_so_far(stream_table(spark, VISIT_PARTS, settings)))
