"""Removal of long word passages that an earlier document already has.

Every window of 50 consecutive words is hashed (Rabin-Karp).  A window whose
words also begin somewhere in a document with a smaller id is repeated, and
the union of a document's repeated windows is what it loses.

Only windows that can repeat are shuffled.  Each window is first filed under
the smallest hash of the short word runs in it, its anchor: equal windows
have equal anchors, and long stretches of neighbouring windows share one.
Windows whose anchor stands in a single document are unique, so their hashes
need not leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.wordhash import SECOND_WORD_BASE, WORD_BASE, slices, span_hashes, split_words, windows
from shoplens.sources.checkpoints import reliable_checkpoint

#: Words of the short runs that anchors are taken from.
ANCHOR_WORDS = 16


def remove_repeated_passages(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window_words: int = 50
) -> DataFrame:
    """Remove every word that a repeated window of ``window_words`` words covers.

    Returns one row per document: the id, ``n_words``, ``n_removed`` and
    ``text``, the words that stay joined by one space.  Windows are judged on
    the input, not on what earlier removals leave.  A null text has no words.
    Rows that share an id count as one document, so they lose nothing to each
    other; a row without an id keeps all its words and takes none from others.
    Other columns are ignored.
    """
    if window_words < ANCHOR_WORDS:
        raise ValueError(f"a window needs {ANCHOR_WORDS} words or more")
    ids = documents.schema[id_column].dataType
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("content"))
    # The same filter on every use of the texts lets Spark shuffle them by id only once.
    named = rows.where("id IS NOT NULL")
    anchored = reliable_checkpoint(_anchor(named, ids, window_words))

    # A document with the words of an earlier one is repeated as a whole.
    first = anchored.groupBy("digest", "digest2").agg(F.min("id").alias("first"))
    copies = anchored.join(first, ["digest", "digest2"]).where("id > first").select("id", "digest", "digest2").distinct()
    originals = anchored.join(copies, ["id", "digest", "digest2"], "left_anti")
    runs = originals.select("id", F.explode(F.arrays_zip("anchors", "starts", "ends")).alias("run"))
    runs = runs.select("id", F.col("run.anchors").alias("anchor"), F.col("run.starts").alias("start"), F.col("run.ends").alias("end"))
    shared = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    places = runs.join(shared, "anchor").groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("places"))

    found = _hash_windows(named.join(places, "id"), ids, window_words)
    earliest = found.groupBy("hash", "hash2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = found.join(earliest.drop("last"), ["hash", "hash2"]).where("id > first")
    repeated = repeated.groupBy("id").agg(F.collect_set("start").alias("repeated"))
    whole = copies.groupBy("id").agg(F.lit(True).alias("whole"))
    nameless = rows.where("id IS NULL").select("*", F.lit(None).cast("array<int>").alias("repeated"), F.lit(None).cast("boolean").alias("whole"))
    judged = named.join(repeated, "id", "left").join(whole, "id", "left").union(nameless)
    return _cut(judged, ids, id_column, window_words)


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each ``reach`` neighbouring values."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchor(rows: DataFrame, ids: T.DataType, window_words: int) -> DataFrame:
    reach = window_words - ANCHOR_WORDS + 1

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["content"]):
                words = split_words(texts)
                hashes = words.hashes()
                digests = [span_hashes(hashes, words.offsets[:-1], words.offsets[1:], base) for base in (WORD_BASE, SECOND_WORD_BASE)]
                short, _ = windows(hashes, np.array([0, len(hashes)]), ANCHOR_WORDS)
                least = _smallest_in_reach(short, reach) if len(short) >= reach else short[:0]
                counts = np.maximum(words.counts - window_words + 1, 0)
                document = np.repeat(np.arange(len(texts)), counts)
                at = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
                least = least[at + words.offsets[document]]
                new = np.ones(len(least), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1])
                new = np.flatnonzero(new)
                ends = np.append(at, 0)[np.append(new[1:], len(at)) - 1] + 1
                cuts = pa.array(np.searchsorted(document[new], np.arange(len(texts) + 1)).astype(np.int32))
                lists = (least[new].view(np.int64), at[new].astype(np.int32), ends[: len(new)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, len(texts)),
                        *(pa.array(x.view(np.int64)) for x in digests),
                        *(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in lists),
                    ],
                    names=["id", "digest", "digest2", "anchors", "starts", "ends"],
                )

    schema = T.StructType([T.StructField("id", ids), T.StructField("digest", T.LongType()), T.StructField("digest2", T.LongType())])
    schema = schema.add("anchors", T.ArrayType(T.LongType()))
    return rows.mapInArrow(anchor, schema.add("starts", T.ArrayType(T.IntegerType())).add("ends", T.ArrayType(T.IntegerType())))


def _hash_windows(rows: DataFrame, ids: T.DataType, window_words: int) -> DataFrame:
    """Two hashes of every window that begins in one of the document's places."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["content"]):
                words = split_words(texts)
                hashes = words.hashes()
                places = batch["places"].slice(start, len(texts))
                document = np.repeat(np.arange(len(texts)), np.diff(places.offsets.to_numpy()))
                first, last = (places.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "end"))
                last = np.minimum(last, words.counts[document] - window_words + 1)  # a repeated id may bring another text
                counts = np.maximum(last - first, 0)
                at = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                document = np.repeat(document, counts)
                begin = words.offsets[document] + at
                both = [span_hashes(hashes, begin, begin + window_words, base).view(np.int64) for base in (WORD_BASE, SECOND_WORD_BASE)]
                own = batch["id"].slice(start, len(texts)).take(pa.array(document))
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, both), pa.array(at.astype(np.int32))], names=["id", "hash", "hash2", "start"])

    schema = T.StructType([T.StructField("id", ids), T.StructField("hash", T.LongType()), T.StructField("hash2", T.LongType())])
    return rows.mapInArrow(hash_windows, schema.add("start", T.IntegerType()))


def _cut(rows: DataFrame, ids: T.DataType, id_column: str, window_words: int) -> DataFrame:
    def keep(text: str | None, starts: np.ndarray | None, whole: bool | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        kept = words
        if whole and len(words) >= window_words:
            kept = []
        elif starts is not None and len(starts):
            change = np.zeros(len(words) + window_words + 1, dtype=np.int64)
            starts = starts[starts <= len(words) - window_words]
            change[starts] += 1
            change[starts + window_words] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[: len(words)] == 0)]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [keep(*x) for x in zip(batch["content"], batch["repeated"], batch["whole"])]
            yield pd.DataFrame({id_column: batch["id"], **{k: [x[i] for x in done] for i, k in enumerate(("n_words", "n_removed", "text"))}})

    schema = T.StructType([T.StructField(id_column, ids), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return rows.mapInPandas(cut, schema.add("text", T.StringType()))


def kept_text_digests(cut: DataFrame) -> DataFrame:
    """Replace the kept text by its SHA-256, to compare runs without storing texts."""
    return cut.withColumn("kept_sha256", F.sha2(F.col("text"), 256)).drop("text")
