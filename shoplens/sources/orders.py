"""The order file and the order topic.

The topic is read through Spark's Kafka source when a broker is given, or
from files that stand in for it: Parquet files with the Kafka record columns
(``partition``/``offset``/``timestamp`` named ``msg_partition``,
``msg_offset`` and ``msg_time``, plus ``msg_key`` and ``value``).  Both give
the same columns, so the consumer does not care which one feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.orders import ORDER_FIELDS

# Columns of one topic record, as the consumer sees them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)


def select_order_lines(df: DataFrame) -> DataFrame:
    """The eleven order fields by name, as text; a missing field is NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in ORDER_FIELDS
        ]
    )


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """The order CSV file with a header, every column as text.

    Long addresses may hold quotes and non-ASCII letters, so the reader
    treats doubled quotes inside quoted cells as escapes.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", False)
        .csv(path)
    )
    return select_order_lines(raw)


def read_order_lines_parquet(spark: SparkSession, path: str) -> DataFrame:
    return select_order_lines(spark.read.parquet(path))


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the topic record columns."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A batch read of topic records stored as files; the partition number keeps the width it was stored with."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def stream_topic_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None, base_path: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """A streaming read of topic records from Parquet files.

    ``schema`` is needed where the files store other types than :data:`TOPIC_SCHEMA`.

    ``path`` is a folder or a glob pattern; with a pattern, ``base_path``
    names the folder it is relative to.  Files are taken in order of
    modification time; ``files_per_batch`` bounds each micro-batch, as
    ``maxOffsetsPerTrigger`` does for Kafka.
    """
    reader = spark.readStream.schema(schema or TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path).select(*TOPIC_COLUMNS)


def stream_topic_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A streaming read of the order topic from Kafka (needs the Kafka connector).

    Where the job resumes is kept in its checkpoint; ``starting_offsets``
    applies only to a new checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return kafka_records(reader.load())


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key``/``value`` messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
