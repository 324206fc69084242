"""A uniform random order of a collection too large for memory, in equal shards.

First every record is thrown into a random bucket that fits into memory,
chosen by a seeded hash.  Then each bucket is shuffled on its own (Fisher-Yates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    records: DataFrame, *, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deal all records in random order to shards whose counts differ by one at most.

    Returns the input columns plus ``shard`` (from 0) and ``slot`` (a
    record's place in its shard, gapless from 0); input columns of these names
    are replaced.  The order depends on the seed, the ids and the texts, not on
    how the input is partitioned.  Ids need not be unique or present, but records of equal
    id and text share a bucket.  A null text has size 0.  Columns must be
    of types that can be sorted, so no maps.
    """
    kept = [n for n in records.columns if n not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 64
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    bucket = F.pmod(key, F.lit(buckets)).cast("int")

    # One row per bucket, that is one for every `bucket_bytes` of text.
    counts = records.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    offsets = counts.select("bucket", before.alias("before"))

    packed = records.select(bucket.alias("bucket"), F.struct(F.xxhash64(F.lit(seed + 1), F.col(id_column)).alias("key"), F.struct(*kept).alias("record")).alias("entry"))
    # Partition k holds bucket k alone, so the seeded shuffle is the same in every run.
    together = packed.repartitionById(buckets, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    dealt = together.select("bucket", F.posexplode(F.shuffle("entries", F.lit(seed))).alias("place", "entry"))
    rank: Column = F.col("before") + F.col("place")
    return dealt.join(F.broadcast(offsets), "bucket").select(
        "entry.record.*", F.pmod(rank, F.lit(shards)).cast("int").alias("shard"), F.floor(rank / shards).cast("long").alias("slot")
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own, its files in slot order."""
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").mode("errorifexists").parquet(path)
