"""Near-duplicate documents by the weighted Jaccard similarity of their word runs.

A document is the multiset of its runs of five words.  BagMinHash signatures
cut into bands bring likely matches together; the texts of such a family are
then compared with each other exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.bagminhash import band_keys, count_equal, signatures
from shoplens.llm.components import connected_components
from shoplens.llm.wordhash import SECOND_WORD_BASE, WORD_BASE, Words, slices, span_hashes, split_words, windows
from shoplens.sources.checkpoints import reliable_checkpoint

#: Text and documents that one comparison task holds of each of its two blocks.
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 512


def near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.8,
    run_words: int = 5,
    bands: int = 22,
    band_rows: int = 6,
) -> DataFrame:
    """Group documents that are linked by a chain of near-duplicates.

    Returns one row per distinct id: the id, ``class_id`` (smallest id of the
    group), ``n_links`` (differing texts that the document's text is linked
    to directly) and ``kept`` (true for one document of each group).  Two
    texts are linked when their weighted Jaccard similarity is at least
    ``similarity``.  Texts with the same words are always one group.  A text
    of fewer than ``run_words`` words is one run.  Null texts and texts
    without a word are near-duplicates of nothing.  Rows that share an id are
    one document; rows without an id are one kept row with a null class.
    Other columns are ignored.

    With the default bands a pair at 0.8 is missed about once in 800 pairs
    unless other documents connect it, and closer pairs practically never.
    """
    ids = documents.schema[id_column].dataType
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = reliable_checkpoint(_sign(rows.where("id IS NOT NULL"), ids, run_words, bands, band_rows))
    # Copies of a text follow its first document, which alone is compared.
    first = signed.where("n_words > 0").groupBy("digest", "digest2").agg(F.min("id").alias("first"), F.min("keys").alias("keys"))
    copies = signed.join(first.select("digest", "digest2", "first"), ["digest", "digest2"]).select("id", "first")
    keyed = first.select("first", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("first").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(keyed.join(hubs, "key").select("first", "hub"), "first", "hub")
    compared = reliable_checkpoint(_compare(rows, families, signed, ids, similarity, run_words))
    links = compared.select("id", "other").union(copies.where("id != first"))
    classes = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    counted = compared.groupBy("id").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("id", "first")
    everyone = rows.select("id").distinct()
    linked = copies.join(counted, "first").groupBy("id").agg(F.max("n_links").alias("n_links"))
    return (
        everyone.join(classes, "id", "left")
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
        )
    )


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every run of words; a shorter text is one run."""
    hashes = words.hashes()
    values, offsets = windows(hashes, words.offsets, length)
    owner = np.repeat(np.arange(len(words.counts)), np.diff(offsets))
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = span_hashes(hashes, words.offsets[short], words.offsets[short + 1], WORD_BASE)
    return np.concatenate([owner, short]), np.concatenate([values, whole])


def _sign(rows: DataFrame, ids: T.DataType, run_words: int, bands: int, band_rows: int) -> DataFrame:
    """Per row: number of words, two hashes of the whole word sequence, bytes and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                words = split_words(texts)
                owner, elements, counts = count_equal(*_runs(words, run_words))
                keys = band_keys(signatures(owner, elements, counts, len(texts), bands * band_rows), band_rows)
                hashes = words.hashes()
                digests = [span_hashes(hashes, words.offsets[:-1], words.offsets[1:], base) for base in (WORD_BASE, SECOND_WORD_BASE)]
                cuts = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, len(texts)),
                        pa.array(words.counts),
                        *(pa.array(x.view(np.int64)) for x in digests),
                        pa.array(np.diff(words.text_starts)),
                        pa.ListArray.from_arrays(cuts, pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    names=["id", "n_words", "digest", "digest2", "size", "keys"],
                )

    schema = T.StructType([T.StructField("id", ids)])
    for name in ("n_words", "digest", "digest2", "size"):
        schema.add(name, T.LongType())
    return rows.mapInArrow(sign, schema.add("keys", T.ArrayType(T.LongType())))


def _compare(rows: DataFrame, families: DataFrame, signed: DataFrame, ids: T.DataType, similarity: float, run_words: int) -> DataFrame:
    """Compare all texts of each family, a large one in pairs of blocks.

    Gives, per task and text with a link, the number of its links there and
    the smallest text connected to it: no more rows than texts, however many
    links there are.
    """
    members = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    sized = members.join(signed.groupBy("id").agg(F.max("size").alias("size")), "id")
    blocks = sized.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_BYTES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "family").withColumn("block", F.expr("int(pmod(xxhash64(id), greatest(blocks, 1)))"))
    dealt = (
        rows.join(placed, "id")
        .withColumn("with", F.explode(F.expr("sequence(0, greatest(blocks, 1) - 1)")))
        .select("id", "text", "family", "block", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["id", "text"]).sort_values("id", ignore_index=True)
        links = similar(group["text"], similarity, run_words)
        if group["a"][0] != group["b"][0]:  # pairs inside one block have a task of their own
            block = group["block"].to_numpy()
            links &= block[:, None] != block[None, :]
        label = np.arange(len(group))
        while True:  # spread the smallest position along the links
            least = np.minimum(label, np.where(links, label[None, :], len(label)).min(axis=1))
            least = least[least]
            if (least == label).all():
                break
            label = least
        linked = np.flatnonzero(links.any(axis=1))
        return pd.DataFrame({"id": group["id"].to_numpy()[linked], "other": group["id"].to_numpy()[label[linked]], "n_links": links.sum(axis=1)[linked]})

    schema = T.StructType([T.StructField("id", ids), T.StructField("other", ids), T.StructField("n_links", T.LongType())])
    return dealt.groupBy("family", "a", "b").applyInPandas(compare, schema)


def similar(texts: pd.Series, similarity: float, run_words: int = 5) -> np.ndarray:
    """Which of the texts have a weighted Jaccard similarity of at least ``similarity``, as a square matrix."""
    words = split_words(pa.array(texts, type=pa.large_string()))
    owner, elements, counts = count_equal(*_runs(words, run_words))
    # The k-th copy of a run is an element of its own, so plain set sizes weigh repeats.
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, elements = np.repeat(owner, counts), np.repeat(elements, counts) + copy.astype(np.uint64) * np.uint64(WORD_BASE)
    sizes = np.bincount(owner, minlength=len(texts)).astype(np.float64)
    _, column, shared = np.unique(elements, return_inverse=True, return_counts=True)
    common = shared[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    overlap = np.zeros((len(texts), len(texts)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        at = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(texts), 4096), dtype=np.float32)
        present[owner[at], column[at] - start] = 1
        overlap += present @ present.T
    total = sizes[:, None] + sizes[None, :] - overlap
    links = (overlap >= similarity * total - 1e-9) & (overlap > 0)
    np.fill_diagonal(links, False)
    return links
