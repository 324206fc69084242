"""Readers and writers at the edges of the jobs."""

from shoplens.sources.clickstream import read_events_csv, read_events_parquet, select_raw_events
from shoplens.sources.orders import (
    TOPIC_COLUMNS,
    TOPIC_SCHEMA,
    kafka_records,
    publish_to_kafka,
    read_order_lines_csv,
    read_order_lines_parquet,
    read_topic,
    select_order_lines,
    stream_topic_files,
    stream_topic_kafka,
)
from shoplens.sources.tables import ensure_database, qualified, read_table, write_table

__all__ = [
    "TOPIC_COLUMNS",
    "TOPIC_SCHEMA",
    "ensure_database",
    "kafka_records",
    "publish_to_kafka",
    "qualified",
    "read_events_csv",
    "read_events_parquet",
    "read_order_lines_csv",
    "read_order_lines_parquet",
    "read_table",
    "read_topic",
    "select_order_lines",
    "select_raw_events",
    "stream_topic_files",
    "stream_topic_kafka",
    "write_table",
]
