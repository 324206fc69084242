"""Mixing sources to target sizes with as little distortion as possible.

Every document gets a rate, the number of times that the mix takes it.
Entropy balancing picks the rates closest (in relative entropy) to given base
rates that meet the size wanted of each source.  The solution tilts the base
rates exponentially: each is multiplied by the exponential of the document's
size times the source's multiplier.  Newton's method finds the multipliers:
each iteration sums sizes under the current rates over the whole collection,
for all sources at once.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.checkpoints import reliable_checkpoint

#: Documents that are rounded together in one task.
ROUNDED_TOGETHER = 10_000


def reachable_targets(sizes: DataFrame, *, max_copies: int) -> DataFrame:
    """Share the total size over sources by ``weight``, none above ``max_copies`` times its own size.

    ``sizes`` has one row per source with ``source_size`` and ``weight``.
    Adds ``target``; what a full source can't take is shared by the others
    in proportion to their weights.
    """
    # Sources fill up in the order of size over weight; one window row per source.
    fill = F.col("source_size") / F.col("weight")
    earlier = Window.orderBy(fill, "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full_size, full_weight = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("source_size", "weight"))
    left = F.sum("source_size").over(everything) - max_copies * full_size
    level = left / (F.sum("weight").over(everything) - full_weight)
    leveled = sizes.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("source_size") * F.lit(float(max_copies)), F.col("level") * F.col("weight"))
    return leveled.withColumn("target", target).drop("level")


def balanced_multipliers(cells: DataFrame, targets: DataFrame, *, max_copies: int, tolerance: float = 1e-9, max_iterations: int = 60) -> DataFrame:
    """Solve for each source's multiplier: columns ``source``, ``multiplier`` and ``scale``.

    ``cells`` holds the number ``n`` of each source's documents of one
    ``size`` and ``base`` rate.  A rate is ``base * exp(multiplier * size /
    scale)``, at most ``max_copies``; the scale is about the source's mean size.
    Steps that leave the interval known to hold the solution are replaced by
    its middle.
    """
    tilt = F.col("size") / F.col("scale")
    totals = cells.groupBy("source").agg(F.ceil(F.sum(F.col("n") * F.col("size")) / F.sum("n")).cast("double").alias("scale"), F.min("size").alias("least"), F.min("base").alias("lowest"))
    # At the ends of the interval even the smallest document has the highest rate, or next to none.
    widest = F.col("scale") / F.col("least")
    high = F.greatest(F.log(max_copies / F.col("lowest")), F.lit(0.0)) * widest
    state = totals.join(targets.select("source", "target"), "source").select(
        "source", "target", "scale", (-50.0 * widest).alias("low"), high.alias("high"), F.lit(0.0).alias("multiplier"), F.lit(False).alias("done")
    )
    fixed = ["source", "target", "scale", "low", "high", "multiplier"]
    for _ in range(max_iterations):
        rate = F.col("base") * F.exp(F.col("multiplier") * tilt)
        weight = F.col("n") * F.col("size")
        taken = F.sum(weight * F.least(rate, F.lit(float(max_copies))))
        slope = F.sum(F.when(rate < max_copies, weight * rate * tilt).otherwise(0.0))
        most = F.sum(weight * max_copies)
        now = cells.join(F.broadcast(state), "source").groupBy(*fixed).agg(taken.alias("taken"), slope.alias("slope"), most.alias("most"))  # one state row per source
        gap = F.col("target") - F.col("taken")
        now = now.withColumn("low", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))).withColumn("high", F.when(gap < 0, F.col("multiplier")).otherwise(F.col("high")))
        close = tolerance * F.greatest("target", F.lit(1.0))
        step = F.when(F.col("slope") > 0, F.col("multiplier") + gap / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        full = F.col("target") >= F.col("most") - close
        moved = F.when(full, F.col("high")).when(F.abs(gap) <= close, F.col("multiplier")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = reliable_checkpoint(now.select(*fixed[:-1], moved.alias("multiplier"), (full | (F.abs(gap) <= close)).alias("done")))
        if state.where("NOT done").isEmpty():
            break
    return state.select("source", F.round("multiplier", 9).alias("multiplier"), "scale")


def mix_sources(
    documents: DataFrame, targets: DataFrame, *, source_column: str = "source", id_column: str = "doc_id", size: str = "size", base: str | None = None, max_copies: int = 3
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``targets`` gives ``source`` and ``target``, the size wanted of it.
    ``base`` names a column of positive base rates, 1 by default.  Returns
    one row per input row: ``id``, ``size``, ``source``, ``rate`` and
    ``copies``, from 0 to ``max_copies``.  Copies are a rate's neighbouring
    whole numbers, chosen so that the running total of each source stays
    near its target.  Null sources are one source; a null size is 0; a
    document of size 0 is taken once.  Equal input gives equal output.
    """
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        source_key(F.col(source_column)).alias("source"),
        (F.col(base) if base else F.lit(1.0)).cast("double").alias("base"),
    )
    targets = targets.select(source_key(F.col("source")).alias("source"), "target")
    cells = reliable_checkpoint(rows.where("size > 0").groupBy("source", "base", "size").agg(F.count("*").alias("n")))
    multipliers = balanced_multipliers(cells, targets, max_copies=max_copies)
    counts = rows.groupBy("source").agg(F.ceil(F.count("*") / ROUNDED_TOGETHER).cast("int").alias("parts"))
    # One row per source, like the targets that the caller sets for each.
    rated = rows.join(F.broadcast(counts.join(multipliers, "source", "left")), "source")
    rate = F.least(F.col("base") * F.exp(F.col("multiplier") * F.col("size") / F.col("scale")), F.lit(float(max_copies)))
    rated = rated.select("id", "size", "source", F.coalesce(rate, F.lit(1.0)).alias("rate"), F.pmod(F.xxhash64("id", "size"), "parts").alias("part"))
    schema = T.StructType([rated.schema[n] for n in ("id", "size", "source", "rate")]).add("copies", T.IntegerType())
    return rated.groupBy("source", "part").applyInPandas(_round, schema).withColumn("source", source_name(F.col("source")))


def source_key(source):
    """A text that is never null, so that null sources join."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_name(key):
    return F.when(key != "", F.substring(key, 2, 1 << 30))


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, largest documents first, so that small ones even out what is left."""
    group = group.sort_values(["size", "id"], ascending=[False, True], ignore_index=True)
    copies, owed = np.zeros(len(group), dtype=np.int32), 0.0
    for i, (size, rate) in enumerate(zip(group["size"], group["rate"])):
        if size == 0:
            copies[i] = 1
            continue
        low = math.floor(rate + 1e-6)
        copies[i] = min(max(round(rate + owed / size), low), low + (rate - low > 1e-6))
        owed += (rate - copies[i]) * size
    return group[["id", "size", "source", "rate"]].assign(copies=copies)
