"""Each text operator as a job over a folder of tables.

``folder`` holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet.
The jobs apply an operator to the whole table and reduce texts, spans and
tokens to counts and digests, so that two runs can be compared.
"""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import line_frequency, mixing, near_duplicates, quality, repeated_passages, secrets, shuffling, token_alignment, tokens, toxicity, vector_links, whitening
from shoplens.llm.labelled import labelled_sample, train_on_sample

#: Labelled documents of each class that a model is trained on, at most.
QUALITY_SAMPLE = 1500
TOXICITY_SAMPLE = 1200
GOOD_QUALITY = 0.3
MAX_COPIES = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def held_out(identifier: Column) -> Column:
    """One document in five, chosen by its id, from which no model learns."""
    return F.crc32(identifier.cast("string").cast("binary")) % 5 == 0


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), line_frequency.BREAK), "")).cast("long")


def _learnable(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def line_frequency_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents survive the rules on repetition and on lines common to their source."""
    return line_frequency.line_frequency_rules(_table(spark, folder, "documents"), host_column="source")


def source_targets(documents: DataFrame) -> DataFrame:
    """Target sizes of the sources of ``documents`` (with a column ``size``), weighing 1, 2, 3 in turn by name."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return mixing.reachable_targets(sizes.withColumn("weight", F.pmod(turn, F.lit(3)) + 1), max_copies=MAX_COPIES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with fixed source weights takes of every document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sized)
    mixed = mixing.mix_sources(sized, targets, max_copies=MAX_COPIES).withColumn("key", mixing.source_key(F.col("source")))
    totals = targets.select(mixing.source_key(F.col("source")).alias("key"), "source_size", "target")
    taken = (F.col("size") * F.col("copies")).cast("long")
    return mixed.join(F.broadcast(totals), "key").select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "rate", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    tagger = train_on_sample(labelled_sample(documents, _learnable(spark, folder, "toxic"), limit=TOXICITY_SAMPLE), toxicity.train)
    scored = toxicity.score_texts(documents, tagger, output="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order over eight shards of equal counts."""
    dealt = shuffling.shuffle_into_shards(_table(spark, folder, "documents"), shards=8)
    raw = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file, by default the word-based one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = tokenizer_definition(tokenizer)
    encoded = tokens.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    decoded = tokens.decode_tokens(encoded, definition)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier ones."""
    return repeated_passages.kept_text_digests(repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, each document being a repository of its source."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"), owner_column="source")
    named = F.filter("secrets", lambda x: x["kind"].isin(*secrets.KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    live = F.size(F.filter("secrets", lambda x: x["live"])).cast("long")
    return found.select(
        "doc_id", *(count(kind) for kind in secrets.KINDS), F.sha2(joined(named), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), live.alias("n_live")
    )


def quality_model(documents: DataFrame, labels: DataFrame):
    return train_on_sample(labelled_sample(documents, labels, limit=QUALITY_SAMPLE), quality.train)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_texts(documents, quality_model(documents, _learnable(spark, folder, "quality")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that links of cosine 0.98 or more connect."""
    return vector_links.link_vectors(_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the byte-level tokenizer and the piece model cut every document, and how common the links of their tokens are.

    ``byte_level`` and ``pieces`` are paths, by default the files in the folder TOKENIZER_DIR.
    """
    place = os.environ.get("TOKENIZER_DIR", "")
    definition = Path(byte_level or os.path.join(place, "byte_bpe_50k.json")).read_text(encoding="utf-8")
    model = Path(pieces or os.path.join(place, "piece_bpe_32k.model")).read_bytes()
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents").select("doc_id", "text"), definition, model)
    written = F.col("alignment.groups")
    digest = F.when(written != "", F.sha2(written, 256)).otherwise("").alias("groups_sha256")
    counts = ("n_a", "n_b", "n_groups", "n_links")
    return token_alignment.add_link_counts(aligned.select("doc_id", *(f"alignment.{n}" for n in counts), digest, "alignment.pairs")).select(
        "doc_id", *counts, "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to sixteen whitened components, one row for each."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
