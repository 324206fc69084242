"""The live streaming consumer: late data, restarts, replayed batches, and
agreement with the batch evaluation of its minute schedule.

Topic files are written one per micro-batch, with increasing modification
times, and read with one file per trigger.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoplens.operators.orders import parse_orders_with_receipt
from shoplens.plans import folder
from shoplens.sources.orders import read_topic, stream_topic_files
from shoplens.streaming.consumer import (
    ConsumerSettings,
    await_order_consumer,
    start_archive,
)

TOPIC_ARROW = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def write_batches(folder: Path, batches: list[list[dict]], first_offset: int = 0, first_index: int = 0) -> None:
    """One Parquet file per micro-batch; later batches get later modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    offset = first_offset
    base = 1_700_000_000
    for i, batch in enumerate(batches, start=first_index):
        table = pa.Table.from_pylist(
            [
                {
                    "msg_partition": 0,
                    "msg_offset": offset + j,
                    "msg_time": r["msg_time"],
                    "msg_key": None,
                    "value": r["value"],
                }
                for j, r in enumerate(batch)
            ],
            schema=TOPIC_ARROW,
        )
        offset += len(batch)
        path = folder / f"batch-{i:05d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (base + i * 10, base + i * 10))


def order(order_id, category, event_time, quantity=1, product="Lamp", city="Austin"):
    # A made-up order line for the test.
    return json.dumps(
        {
            "OrderID": order_id,
            "Product": product,
            "QuantityOrdered": quantity,
            "OrderDate": event_time,
            "CityStore": city,
            "Category": category,
        }
    ).encode()


def settings(root: Path, database: str) -> ConsumerSettings:
    return ConsumerSettings(checkpoint_root=str(root / "checkpoints"), database=database, available_now=True)


# Event times per micro-batch, and the counts each batch emits per window start.
LATE_TRACE = [
    (["12:01", "12:06"], {"11:55": 1, "12:00": 2, "12:05": 1}),
    (["12:07"], {"12:00": 3, "12:05": 2}),
    (["12:21"], {"12:15": 1, "12:20": 1}),
    (["12:02", "12:08"], {"12:05": 3}),
    (["13:00"], {"12:55": 1, "13:00": 1}),
]


def trace_batches():
    batches = []
    n = 0
    for b, (times, _) in enumerate(LATE_TRACE):
        batch = []
        for t in times:
            n += 1
            batch.append(
                {
                    "msg_time": dt.datetime(2024, 1, 1, 14, b, 30, tzinfo=dt.timezone.utc),
                    "value": order(n, "Home", f"2024-01-01 {t}:00"),
                }
            )
        batches.append(batch)
    return batches


def test_restart_resumes_after_last_committed_batch(spark, scratch):
    root = scratch / f"restart-{uuid.uuid4().hex[:8]}"
    batches = trace_batches()
    write_batches(root / "topic", batches[:3])
    database = f"restart_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")

    def run():
        source = stream_topic_files(spark, str(root / "topic"), files_per_batch=1)
        await_order_consumer(spark, [start_archive(source, settings(root, database))])

    run()
    first = spark.table(f"{database}.raw").count()
    run()  # Nothing new: the archive must not grow.
    assert spark.table(f"{database}.raw").count() == first
    # A new process starts with a catalog that has forgotten the table; the
    # sink must pick up the batches already in its folder.
    spark.sql(f"DROP TABLE {database}.raw")
    write_batches(root / "topic", batches[3:], first_offset=first, first_index=3)
    run()
    archive = spark.table(f"{database}.raw")
    total = sum(len(b) for b in batches)
    assert archive.count() == total
    assert archive.select("msg_partition", "msg_offset").distinct().count() == total


@pytest.fixture(scope="module")
def real_slice(spark, sf0001, scratch):
    """The first 25 minutes of the smallest topic sample, one file per receipt minute."""
    topic = read_topic(spark, os.path.join(sf0001, "order_messages.parquet"))
    minutes = topic.select(F.window("msg_time", "1 minute").start.alias("m")).distinct().orderBy("m").limit(25)
    last = minutes.agg(F.max("m")).first()[0]
    rows = topic.where(F.col("msg_time") < last + dt.timedelta(minutes=1)).orderBy("msg_time").collect()
    batches: dict[dt.datetime, list[dict]] = {}
    for r in rows:
        key = r.msg_time.replace(second=0, microsecond=0)
        batches.setdefault(key, []).append(
            {"msg_time": r.msg_time.replace(tzinfo=dt.timezone.utc), "value": r.value}
        )
    root = scratch / f"slice-{uuid.uuid4().hex[:8]}"
    write_batches(root / "topic", [batches[k] for k in sorted(batches)])
    return root


STREAM_JOBS = (
    folder.order_stream_consumer,
    folder.order_archive_stream,
    folder.stream_product_avg_quantity,
    folder.stream_city_order_count,
    folder.stream_category_order_count,
    folder.stream_category_units_ordered,
)


def test_stream_jobs_run_side_by_side_and_resume(spark, sf0001):
    run = lambda job: job(spark, sf0001)
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        tables = list(pool.map(run, STREAM_JOBS))
    first = [Counter(map(repr, t.collect())) for t in tables]
    assert all(first)
    again = [Counter(map(repr, run(job).collect())) for job in STREAM_JOBS]
    assert again == first
    assert tables[1].count() == first[1].total()  # nothing was added to the archive


def test_stream_jobs_read_new_files_and_start_afresh_when_one_changed(spark, scratch):
    place = scratch / f"replaced-{uuid.uuid4().hex[:8]}"
    files = place / folder.MESSAGES
    received = dt.datetime(2024, 1, 1, 14, 0, tzinfo=dt.timezone.utc)
    batch = lambda *ids: [{"msg_time": received, "value": order(n, "Home", "2024-01-01 12:01:00")} for n in ids]
    ids = lambda: sorted(r.OrderID for r in folder.order_archive_stream(spark, str(place)).collect())
    counts = lambda: {r.order_count for r in folder.stream_category_order_count(spark, str(place)).collect()}

    write_batches(files, [batch(1, 2)])
    assert ids() == [1, 2] and counts() == {2}
    write_batches(files, [batch(3)], first_offset=2, first_index=1)
    assert ids() == [1, 2, 3] and counts() == {3}
    write_batches(files, [batch(7, 8, 9, 10)], first_index=0)
    assert ids() == [3, 7, 8, 9, 10] and counts() == {5}
