"""The live order-stream consumer: archive plus three watermarked window aggregates.

Four independent streaming queries read the topic:

* ``raw`` -- every decoded record, no filter, watermark or deduplication;
* ``avg_quantity`` -- mean quantity per product, 10/5-minute windows, 10-minute watermark;
* ``total_orders_by_city`` -- order lines per city, 20/10-minute windows, 20-minute watermark;
* ``orders_by_category`` -- order lines per category, 10/5-minute windows, 10-minute watermark.

Aggregates run in update mode: every micro-batch appends the new value of
each window it changed, tagged with the batch id.  Each query has its own
checkpoint, so a restart resumes after the last committed batch, and its
sink replaces a repeated batch's rows instead of appending them twice.  A
failed query stops the whole job.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.orders import order_times, parse_orders, parse_orders_with_receipt
from shoplens.operators.windows import STREAM_METRICS, WindowedMetric, flatten_window, windowed_aggregate
from shoplens.sources.checkpoints import stored_copy
from shoplens.streaming import schedule
from shoplens.streaming.sinks import BatchTable

ARCHIVE_TABLE = "raw"
DEFAULT_TRIGGER = "1 minute"
MULTIPLE_STATEFUL = "spark.sql.streaming.statefulOperator.allowMultiple"

# Spark's RocksDB state store: keeps aggregation state on local disk instead
# of the executor heap, for streams with very many keys and windows.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class ConsumerSettings:
    """Where the consumer keeps its state and tables, and how often it runs.

    ``checkpoint_root`` must be on storage every node shares (it holds
    offsets, commits and aggregation state).  ``available_now`` processes
    what the source holds and stops, in batches no larger than the source's
    own limit -- for backfills and tests.  ``state_store`` names a state
    store provider such as :data:`ROCKSDB_STATE_STORE`; it must be chosen
    before a checkpoint's first run.
    """

    checkpoint_root: str
    database: str | None = None
    trigger: str = DEFAULT_TRIGGER
    available_now: bool = False
    state_store: str | None = None


def start_query(
    df: DataFrame, name: str, mode: str, settings: ConsumerSettings, sink: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Start writing a streaming DataFrame to the table ``name``, or to ``sink``, with a checkpoint of its own."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(sink or BatchTable(name, settings.database))
        .option("checkpointLocation", posixpath.join(settings.checkpoint_root, name))
    )
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime=settings.trigger)
    return writer.start()


def start_archive(topic: DataFrame, settings: ConsumerSettings) -> StreamingQuery:
    """Start the archive query: every decoded record, appended with its batch id."""
    return start_query(parse_orders(topic), ARCHIVE_TABLE, "append", settings)


def start_window_aggregate(topic: DataFrame, metric: WindowedMetric, settings: ConsumerSettings) -> StreamingQuery:
    """Start one watermarked sliding-window aggregate in update mode."""
    agg = windowed_aggregate(parse_orders(topic), metric, with_watermark=True)
    with _own_watermark(topic.sparkSession):
        return start_query(flatten_window(agg, metric), metric.output, "update", settings)


@contextmanager
def _own_watermark(spark: SparkSession) -> Iterator[None]:
    """Start queries that drop late records by the current batch's watermark.

    With support for chained stateful operators, which these queries don't
    need, Spark filters late records by the watermark of the batch before.
    """
    before = spark.conf.get(MULTIPLE_STATEFUL, None)
    spark.conf.set(MULTIPLE_STATEFUL, "false")
    try:
        yield
    finally:
        spark.conf.unset(MULTIPLE_STATEFUL) if before is None else spark.conf.set(MULTIPLE_STATEFUL, before)


def catch_up_schedule(received: DataFrame) -> DataFrame:
    """The minutes of a stored topic, read as a batch, with the latest order time before each.

    It is stored, so that the topic is decoded once for all aggregates that share it.
    """
    return stored_copy(schedule.minute_schedule(schedule.with_batch_minute(order_times(received))))


def start_catch_up_aggregate(topic: DataFrame, minutes: DataFrame, metric: WindowedMetric, settings: ConsumerSettings) -> StreamingQuery:
    """Start an aggregate that works through a stored topic in few large batches.

    The live job runs one batch a minute, and its watermark moves with each.
    Here ``minutes``, the :func:`catch_up_schedule` of the same topic, gives the
    watermark that each minute's batch would have had, so the final values are
    the same however the files are cut into batches.  A window's state is kept until
    no later minute can count in it.
    """
    records = schedule.with_batch_minute(parse_orders_with_receipt(topic)).join(minutes, schedule.BATCH_MINUTE, "left")
    windows = schedule.expand_windows(records, [metric]).withColumnRenamed("key", metric.key)
    size, delay = (int(x.split()[0]) for x in (metric.size, metric.delay))
    keys = [metric.key, "window_start", "window_end"]
    counted = windows.withWatermark("window_end", f"{size + delay} minutes").groupBy(*keys).agg(*schedule.partial_sums())
    value = metric.value_from(F.col("_sum"), F.col("_n"), F.col("_ids")).cast(metric.value_type).alias(metric.value_name)
    with _own_watermark(topic.sparkSession):
        return start_query(counted.select(*keys, value), metric.output, "update", settings)


def start_order_consumer(
    topic: DataFrame, settings: ConsumerSettings, metrics: Sequence[WindowedMetric] = STREAM_METRICS
) -> list[StreamingQuery]:
    """Start the archive and the window aggregates on a streaming topic DataFrame."""
    spark = topic.sparkSession
    if settings.state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", settings.state_store)
    queries = [start_archive(topic, settings)]
    try:
        for metric in metrics:
            queries.append(start_window_aggregate(topic, metric, settings))
    except Exception:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_order_consumer(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query ends; the first failure stops the others and is raised."""
    try:
        remaining = list(queries)
        while remaining:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in list(remaining):
                if not q.isActive:
                    remaining.remove(q)
                    if q.exception() is not None:
                        raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
    finally:
        stop_all(queries)


def run_order_consumer(
    topic: DataFrame, settings: ConsumerSettings, metrics: Sequence[WindowedMetric] = STREAM_METRICS
) -> None:
    """Start the consumer and block until it ends (with ``available_now``, once the topic is read)."""
    queries = start_order_consumer(topic, settings, metrics)
    await_order_consumer(topic.sparkSession, queries)
