"""Reliable checkpoints: cutting lineage on storage that every node shares.

A checkpoint written to the cluster's checkpoint folder survives the loss of
executors, and it fixes a result whose recomputation could differ (such as
a range partitioning whose bounds come from a sample).
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the SQL warehouse -- the
    session's shared table storage -- is registered and used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it from there.

    Unlike :func:`reliable_checkpoint`, later steps read only the columns and
    row groups that they need.
    """
    path = posixpath.join(checkpoint_dir(df.sparkSession), f"copy-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
