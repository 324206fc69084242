"""Intermediate tables in the folder that all nodes share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from shoplens.sources.checkpoints import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write the rows once as Parquet in the checkpoint folder and read them from there.

    Later steps then read single columns, and a lost executor costs no step before.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
