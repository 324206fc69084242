"""Ranking within groups that stays parallel when one group is huge.

``rank() OVER (PARTITION BY g ORDER BY m DESC)`` sends a whole group to one
task.  When one category (or one month) holds a large share of all rows that
task becomes the job.  :func:`rank_within` computes the same rank with the
group split across tasks:

1. range-partition the rows on ``(g, m DESC)``, so every group is cut into
   contiguous slices of the sorted order and equal ``(g, m)`` keys never
   straddle two slices.  The range bounds come from a sample, so the sliced
   rows are checkpointed once and both later steps read the same slices;
2. rank inside each slice with a window partitioned by ``(slice, g)``;
3. count the rows of each ``(g, slice)`` and add, to every rank, the rows of
   the same group in earlier slices -- all of which have a larger ``m``.

The correction table has one row per group and slice, so it stays small; its
join is left to adaptive execution, which broadcasts it once its real size is
known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import reliable_checkpoint

_SLICE = "_rank_slice"
_LOCAL = "_rank_local"
_ROWS = "_rank_rows"
_BEFORE = "_rank_before"


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    rank_col: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows of the same group with a larger ``order_col``.

    Ties share a rank and leave a gap (1, 1, 3).  NULL group values form a
    group.  ``order_col`` must not be NULL.  ``slices`` defaults to the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    sliced = reliable_checkpoint(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in groups], F.col(order_col).desc()).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )

    local = sliced.withColumn(
        _LOCAL, F.rank().over(Window.partitionBy(_SLICE, *groups).orderBy(F.col(order_col).desc()))
    )
    sizes = sliced.groupBy(*groups, _SLICE).agg(F.count(F.lit(1)).alias(_ROWS))
    earlier = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(c) for c in groups],
        F.col(_SLICE),
        F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)).alias(_BEFORE),
    )
    joined = local.join(
        offsets,
        on=[*_null_safe_keys(local, offsets, groups), local[_SLICE] == offsets[_SLICE]],
        how="inner",
    )
    return joined.select(
        *[local[c] for c in df.columns],
        (local[_LOCAL] + offsets[_BEFORE]).cast("int").alias(rank_col),
    )
