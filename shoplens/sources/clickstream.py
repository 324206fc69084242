"""Readers for the raw clickstream export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.clickstream import RAW_EVENT_COLUMNS


def select_raw_events(df: DataFrame) -> DataFrame:
    """The export's columns by name, as text; other columns are ignored.

    A column missing from the export is supplied as NULL text.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in RAW_EVENT_COLUMNS
        ]
    )


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clickstream CSV export with a header, every column read as text.

    Cells in quotes may hold commas, line breaks, backslashes and doubled
    quotes.  White space is kept; an empty cell is NULL, quoted or not.  No
    schema inference (which would need an extra pass over the file and could
    type ids as numbers).

    As a record may go on in the next line, one task reads a whole file: give
    a large export as a folder of many files.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return select_raw_events(raw).select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_EVENT_COLUMNS])


def read_events_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The clickstream export stored as Parquet text columns."""
    return select_raw_events(spark.read.parquet(path))


def stream_events_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """A streaming read of the clickstream export; ``path`` is a folder, or a pattern relative to ``base_path``."""
    reader = spark.readStream.schema(", ".join(f"{c} STRING" for c in RAW_EVENT_COLUMNS))
    return (reader.option("basePath", base_path) if base_path else reader).parquet(path)
