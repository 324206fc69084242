"""From raw documents to token ids for model training, in five stages.

Each stage is a function of (spark, documents, folder of tables).  Between
stages the documents are written as Parquet and read again, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs, mixing, near_duplicates, quality, secrets, tokens
from shoplens.sources.checkpoints import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(posixpath.join(folder, "labels.parquet"))
    labels = labels.where(~jobs.held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_texts(docs, jobs.quality_model(docs, labels), output="_quality")
    return scored.where(F.col("_quality") >= jobs.GOOD_QUALITY).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and one of repeated rows."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; copied examples stay."""
    found = secrets.scan_secrets(docs, owner_column="source").where(F.exists("secrets", lambda x: x["live"]))
    found = found.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("secrets"))).alias("_secrets"))
    clean = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), F.col("_secrets")))
    redacted = docs.join(found, "doc_id", "left").withColumn("text", clean)
    length = F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target sizes."""
    sized = docs.select("doc_id", "source", jobs.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, jobs.source_targets(sized), max_copies=jobs.MAX_COPIES)
    copies = mixed.groupBy(F.col("id").alias("doc_id")).agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
    return repeated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by their token ids."""
    return tokens.encode_texts(docs, jobs.tokenizer_definition()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; their results are kept in the checkpoint folder."""
    place = posixpath.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(posixpath.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        written = posixpath.join(place, str(number))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
