"""Batch jobs over orders: publishing the order file and quarantining bad input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.operators import orders
from shoplens.sources.tables import write_table

TOPIC_TABLE = "order_topic"
REJECTED_ORDER_LINES = "order_lines_rejected"
MALFORMED_MESSAGES = "malformed_order_messages"


def publish_order_lines(lines: DataFrame, database: str | None = None, table: str = TOPIC_TABLE) -> DataFrame:
    """Encode every order line as a JSON message and write the messages as UTF-8.

    The messages go to a table that stands in for the topic (``key`` and
    ``value`` binary columns, as Kafka takes them); with a broker, pass the
    same DataFrame to :func:`shoplens.sources.publish_to_kafka`.  Returns the
    message texts.
    """
    messages = orders.encode_orders(lines)
    write_table(messages.select("key", "value"), table, database)
    return messages.select("value_text").withColumnRenamed("value_text", "value")


def quarantine_order_lines(lines: DataFrame, database: str | None = None) -> DataFrame:
    """Write the order-file lines with failing fields to a quarantine table."""
    rejected = orders.rejected_order_lines(lines)
    write_table(rejected, REJECTED_ORDER_LINES, database)
    return rejected


def quarantine_messages(messages: DataFrame, database: str | None = None) -> DataFrame:
    """Write the topic records that are not one JSON object to a quarantine table."""
    malformed = orders.malformed_messages(messages)
    write_table(malformed, MALFORMED_MESSAGES, database)
    return malformed
