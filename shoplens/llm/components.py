"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import reliable_checkpoint


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``component``.

    Alternates two rewiring steps until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Chains shrink to stars in about a logarithmic number of rounds, and the
    number of links never grows.  Each round is written to the checkpoint
    folder, so a lost executor repeats one round at most.  Links with a null
    end are ignored; a node without a link to another node is not returned.
    """
    pairs = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    pairs = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
    pairs, before = reliable_checkpoint(pairs.distinct()), None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = reliable_checkpoint(_small_star(_large_star(pairs)))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count("*"), total).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("at"), F.col("low").alias("to")).union(pairs.select("low", "high"))
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    return both.join(least, "at").where("to > at").select(F.col("to").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()
