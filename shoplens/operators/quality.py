"""Data-quality checks on the raw clickstream log.

``rejected_events`` is the exact complement of the cleaned rows, so the
quarantine and the marts together account for every input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clickstream import EVENT_TYPES, RAW_EVENT_COLUMNS, price_reject_reason
from shoplens.functions.text import leading_iso_date


def rejected_events(events: DataFrame) -> DataFrame:
    """Raw rows whose price fails cleaning, with the reason (repeats kept).

    ``reason`` is ``missing``, ``not_a_number``, ``not_finite`` or
    ``not_positive``.  Rows with a valid price are never listed, whatever
    else is wrong with them.
    """
    reason = price_reject_reason("price")
    return events.select(*RAW_EVENT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


# The checks of the quality summary, in report order.
QUALITY_CHECKS = (
    "rows",
    "invalid_price",
    "null_event_time",
    "bad_event_time",
    "unknown_event_type",
    "null_product",
    "repeated_rows",
)


def _row_digest() -> Column:
    """SHA-256 of a raw row; each text follows its length, so no two rows give the same bytes."""
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_EVENT_COLUMNS]
    return F.unhex(F.sha2(F.concat(*cells).cast("binary"), 256))


def quality_summary(events: DataFrame) -> DataFrame:
    """One row per check with the number of rows it flags; a row can fail several checks.

    Rows are repeated when all nine columns are equal (NULLs too).  They are
    told apart by the SHA-256 of their columns, so that tasks hold 32 bytes for
    each distinct row instead of its texts.  Copies are combined map-side, so a
    row repeated many times never reaches one task whole.
    """
    flags = {
        "invalid_price": price_reject_reason("price").isNotNull(),
        "null_event_time": F.col("event_time").isNull(),
        "bad_event_time": F.col("event_time").isNotNull() & leading_iso_date("event_time").isNull(),
        "unknown_event_type": ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)),
        "null_product": F.col("product_id").isNull(),
    }
    # The failed checks as bits of one number, as equal rows fail the same ones.
    failed = reduce(Column.__add__, [F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(flags.values())])
    groups = events.select(_row_digest().alias("_row"), failed.alias("_failed")).groupBy("_row", "_failed").agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("rows"),
        *[F.sum(F.when(F.col("_failed").bitwiseAND(1 << i) != 0, F.col("_n")).otherwise(0)).alias(name) for i, name in enumerate(flags)],
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
    )
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("row_count"))
                    for name in QUALITY_CHECKS
                ]
            )
        )
    )
    return stacked
