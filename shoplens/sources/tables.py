"""Catalog tables: replace-on-write sinks and column-ordered readers.

Tables are written at an explicit folder inside their database's location.
A catalog that does not outlive its session (Spark's in-memory catalog)
then finds and replaces an earlier run's table instead of refusing to
create a table over an existing folder; a persistent metastore behaves the
same either way.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def table_location(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The folder of a table: ``<database location>/<name>``."""
    db = database or spark.catalog.currentDatabase()
    return posixpath.join(spark.catalog.getDatabase(db).locationUri, name)


def write_table(
    df: DataFrame,
    name: str,
    database: str | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Create or replace a catalog table with the DataFrame's rows; returns its name.

    Running the same write twice leaves the same table.  ``partition_by``
    lays the table out in directories, so filters on those columns prune
    whole directories at read time.  Rows are first rebalanced on those
    columns: each task then writes to few directories instead of all of
    them, and adaptive execution splits a directory that holds a large share
    of the rows over several tasks instead of giving it to one.
    """
    ensure_database(df.sparkSession, database)
    target = qualified(name, database)
    location = table_location(df.sparkSession, name, database)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)
    return target


def read_table(
    spark: SparkSession, name: str, database: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """A catalog table, with its columns in ``columns`` order when given.

    Partitioned tables store their partition columns last; selecting by name
    restores the logical order.
    """
    df = spark.table(qualified(name, database))
    return df.select(*columns) if columns else df
