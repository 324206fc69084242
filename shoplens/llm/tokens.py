"""Byte-pair encoding of whole texts, and its decoding.

Reads a ``tokenizer.json`` whose model is BPE with an end-of-word mark over
lower-cased, NFC-normalised text.  Such an encoding never crosses white
space, so a text's ids are those of its words in turn.  The corpus's frequent
words are encoded once and compiled into a :mod:`~shoplens.llm.lexicon`;
every other word is merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import posixpath
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.lexicon import Lexicon, compile_lexicon
from shoplens.llm.storage import stored
from shoplens.llm.wordhash import slices
from shoplens.sources.checkpoints import checkpoint_dir

#: Words kept in the lexicon.  It only saves time: any other word gives the same ids by merging.
LEXICON_WORDS = 60_000
#: Merged pieces of words that a process remembers before it starts anew.
REMEMBERED_PIECES = 300_000
_NO_MERGE = 1 << 62
SLICE_BYTES = 2 << 20
DECODED_ROWS = 256


def _pack(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class BytePairModel:
    """The merges of a tokenizer file, applied to single words."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._mark = model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        # A pair's value is its rank and, in the low bits, the id that it merges to.
        self._merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self._known: dict[str, bytes] = {}
        parts = content["pre_tokenizer"]["pretokenizers"]
        self._pieces = regex.compile(parts[0]["pattern"]["Regex"])
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Printable bytes stand for themselves, the others for characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self._letters = [chr(b) if b in printable else chr(next(others)) for b in range(256)]

    def tokens(self) -> list[str]:
        """Token text by id."""
        known = {**self.vocabulary, **self.special}
        out = [""] * (max(known.values()) + 1)
        for token, number in known.items():
            out[number] = token
        return out

    def encode(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers in a row, merged without the lexicon."""
        if self._specials is None or "<" not in word:
            return self._encode_plain(word)
        parts = self._specials.split(word)
        return b"".join(_pack([self.special[x]]) if x in self.special else self._encode_plain(x) for x in parts)

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma
        return b"".join([self._known.get(piece) or self._encode_piece(piece) for piece in self._pieces.findall(text)])

    def _encode_piece(self, piece: str) -> bytes:
        letters = [self._letters[b] for b in piece.encode()]
        letters[-1] += self._mark
        ids = [self.vocabulary[x] for x in letters]
        if len(ids) >= 64:
            return _pack(self._merge_long(ids))
        if len(self._known) >= REMEMBERED_PIECES:
            self._known.clear()
        packed = self._known[piece] = _pack(self._merge(ids))
        return packed

    def _merge(self, ids: list[int]) -> list[int]:
        find = self._merges.get
        merges = [find(a << 32 | b, _NO_MERGE) for a, b in zip(ids, ids[1:])]
        while merges and (best := min(merges)) != _NO_MERGE:
            at = merges.index(best)
            ids[at] = best & 0xFFFFFFFF
            del ids[at + 1], merges[at]
            if at:
                merges[at - 1] = find(ids[at - 1] << 32 | ids[at], _NO_MERGE)
            if at < len(merges):
                merges[at] = find(ids[at] << 32 | ids[at + 1], _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges through a queue, for words whose length would make scanning slow."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := self._merges.get(ids[at] << 32 | ids[after[at]])):
                heapq.heappush(queue, (found, at, ids[at], ids[after[at]]))

        for at in range(len(ids) - 1):
            offer(at)
        while queue:
            found, at, left, right = heapq.heappop(queue)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue
            ids[at], ids[gone] = found & 0xFFFFFFFF, -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            after[gone] = -1
            offer(before[at])
            offer(at)
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=2)
def _model(definition: str) -> BytePairModel:
    return BytePairModel(definition)


def _words(texts: pa.Array) -> list[list[bytes]]:
    return [(x or b"").split() for x in texts.cast(pa.binary()).to_pylist()]


def frequent_words(documents: DataFrame, text_column: str, limit: int) -> DataFrame:
    """The commonest words of all texts, at most ``limit``.

    They are those above a frequency that is chosen from the numbers of words
    by frequency, so no task or driver has to hold more than the result.
    Each task counts its own share first and leaves out the words of a batch
    that it saw only once there, so the counts are approximate.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for words in _words(batch[0]):
                counts.update(words)
            often = [(w, n) for w, n in counts.items() if n > 1 and len(w) < 64]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.binary()), pa.array([n for _, n in often], pa.int64())], names=["word", "n"])

    counted = documents.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Eight levels for every doubling: a few hundred at most.
    levelled = stored(counted.select("word", F.floor(8 * F.log2("n")).cast("int").alias("level")))
    least, total = None, 0
    for row in levelled.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return levelled.where(F.col("level") >= F.lit(least)).select("word")


def _publish_lexicon(documents: DataFrame, text_column: str, rules: Broadcast[str], limit: int) -> str:
    """Compile the lexicon in one task and hand it to the executors; returns the name of its file there."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(rules.value)
        words = [w for batch in batches for w in batch[0].to_pylist()]  # at most `limit`
        content = compile_lexicon({w: memoryview(model.encode(w.decode())).cast("i") for w in words})
        yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

    words = frequent_words(documents, text_column, limit)
    compiled = words.repartition(1).mapInArrow(build, "content binary").first()
    content = bytes(compiled["content"]) if compiled else compile_lexicon({})
    spark = documents.sparkSession
    context = spark.sparkContext
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = context._jvm.org.apache.hadoop.fs.Path(posixpath.join(checkpoint_dir(spark), name))
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    context.addFile(path.toString())
    return name


def _encode_slice(texts: list[list[bytes]], known: Lexicon, model: BytePairModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of each text's ids."""
    number = {w: i for i, w in enumerate(set().union(*texts))}
    distinct = list(number)
    ranks = known.find(distinct)
    rare = np.flatnonzero(ranks < 0)
    merged = [model.encode(distinct[i].decode()) for i in rare]
    # Every distinct word has a stretch in one table: first the lexicon's, then the merged ones.
    frequent = np.flatnonzero(ranks >= 0)
    looked_up, sizes = known.numbers(ranks[frequent])
    table = np.concatenate([looked_up, np.frombuffer(b"".join(merged), np.int32)])
    size = np.zeros(len(distinct), dtype=np.int64)
    size[frequent], size[rare] = sizes, [len(x) // 4 for x in merged]
    order = np.concatenate([frequent, rare])
    begin = np.zeros(len(distinct), dtype=np.int64)
    begin[order] = np.cumsum(size[order]) - size[order]

    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
    each = size[words]
    ends = np.append(0, np.cumsum(each))
    ids = table[np.repeat(begin[words] - ends[:-1], each) + np.arange(ends[-1])]
    return ids, np.diff(ends[np.append(0, np.cumsum([len(x) for x in texts]))])


def encode_texts(
    documents: DataFrame, definition: str, *, text_column: str = "text", output: str = "token_ids", lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    ``definition`` is the content of the tokenizer's JSON file.  Special
    tokens written out in a text become their ids; none are added.  A null or
    empty text gives an empty array.  All input columns stay; one named like
    ``output`` is replaced.
    """
    spark = documents.sparkSession
    rules = spark.sparkContext.broadcast(definition)
    lexicon = _publish_lexicon(documents, text_column, rules, lexicon_words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _model(rules.value), Lexicon(SparkFiles.get(lexicon))
        for batch in batches:
            for start, texts in slices(batch[text_column], SLICE_BYTES):
                ids, counts = _encode_slice(_words(texts), known, model)
                column = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in others), column], names=[*others, output])

    others = [n for n in documents.columns if n != output]
    schema = T.StructType([documents.schema[n] for n in others]).add(output, T.ArrayType(T.IntegerType()))
    return documents.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, definition: str, *, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text of token ids: their tokens joined by one space, marks and special tokens included.

    A null or empty array gives an empty text.  All input columns stay; one
    named like ``output`` is replaced.
    """
    rules = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_model(rules.value).tokens(), pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(start, DECODED_ROWS)
                ids = rows[ids_column]
                cuts = pc.subtract(ids.offsets, ids.offsets[0])
                joined = pc.binary_join(pa.ListArray.from_arrays(cuts, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in others), joined], names=[*others, output])

    others = [n for n in encoded.columns if n != output]
    return encoded.mapInArrow(decode, T.StructType([encoded.schema[n] for n in others]).add(output, T.StringType()))
