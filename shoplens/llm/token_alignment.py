"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both sequences of token ends are merged in byte order.  Where a token of each
ends at the same byte, a group closes: the shortest stretch that both cut at
its borders.  The merge follows its path through the grid of A ends by B ends:
binary searches along evenly spaced diagonals cut the path into pieces of
equal work, each piece finds the groups that close in it, and a group open at
a border is closed by the next piece.

A is a byte-level byte-pair tokenizer (JSON definition), B a piece model that
puts a space before the text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm.storage import stored
from shoplens.llm.wordhash import slices

SLICE_BYTES = 1 << 20
#: Token ends that one piece of the merge handles.
PIECE_ENDS = 1 << 14
#: Words whose tokens a task remembers.
REMEMBERED_WORDS = 1 << 17
#: Id pairs whose counts travel to every task; the others are joined by a shuffle.
FREQUENT_PAIRS = 200_000

#: No token of either tokenizer reaches over a single space between two words.
_WORD_BORDER = re.compile(r"(?<=\S)(?= \S)")

ALIGNMENT = T.StructType(
    [
        T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()),
        T.StructField("n_groups", T.LongType()),
        T.StructField("n_links", T.LongType()),
        T.StructField("groups", T.StringType()),
        T.StructField(
            "pairs",
            T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("links", T.LongType())])),
        ),
    ]
)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Ragged:
    """Many short integer sequences in one array, to be gathered at once."""

    def __init__(self, rows: list[list[int]]) -> None:
        self.sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self._begin = np.cumsum(self.sizes) - self.sizes
        self._values = np.fromiter((x for row in rows for x in row), np.int64, int(self.sizes.sum()))

    def gather(self, which: np.ndarray) -> np.ndarray:
        each = self.sizes[which]
        done = np.cumsum(each)
        return self._values[np.repeat(self._begin[which] - done + each, each) + np.arange(done[-1] if len(done) else 0)]


class PairedTokenizers:
    """Both tokenizers, with the bytes of every token and a memory of words."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pieces)
        splitter = json.loads(byte_level).get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("the first tokenizer must be byte-level and split texts into words")
        names = [self._b.id_to_piece(i) for i in range(len(self._b))]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError("the second tokenizer has pieces that reach over the space between two words")
        known = _byte_of_character()
        vocabulary = self._a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(known[c] for c in token) if all(c in known for c in token) else token.encode()
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self._b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self._memory: dict[str, int] = {}
        self._ids: tuple[list[list[int]], list[list[int]]] = ([], [])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A in all texts in a row and their number in each text, and the same of B."""
        words = [_WORD_BORDER.split(" " + x) if x else [] for x in texts]
        if len(self._memory) > REMEMBERED_WORDS:
            self._memory, self._ids = {}, ([], [])
        new = [w for w in dict.fromkeys(w for row in words for w in row) if w not in self._memory]
        if new:
            for w in new:
                self._memory[w] = len(self._memory)
            self._ids[0].extend(x.ids for x in self._a.encode_batch_fast(new, add_special_tokens=False))
            self._ids[1].extend(self._b.encode([w[1:] for w in new], num_threads=1))
        used = np.fromiter((self._memory[w] for row in words for w in row), np.int64)
        distinct, which = np.unique(used, return_inverse=True)
        in_text = np.append(0, np.cumsum([len(row) for row in words]))
        out = []
        for ids in self._ids:
            table = Ragged([ids[i] for i in distinct])
            ends = np.append(0, np.cumsum(table.sizes[which]))
            out += [table.gather(which), np.diff(ends[in_text])]
        return tuple(out)


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> PairedTokenizers:
    return PairedTokenizers(byte_level, pieces)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two ascending sequences into pieces of ``piece`` elements.

    Returns how many elements of ``a`` and of ``b`` come before each border;
    of equal elements, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)]
        low = np.where(searching & before, middle + 1, low)
        high = np.where(searching & ~before, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of A and B tokens up to each end that both sequences have; both must rise strictly."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    from_a, from_b = merge_path(a, b, piece) if len(a) and len(b) else ([], [])
    for k in range(len(from_a) - 1):
        own_a, own_b = a[from_a[k] : from_a[k + 1]], b[from_b[k] : from_b[k + 1]]
        if from_a[k] and len(own_b) and a[from_a[k] - 1] == own_b[0]:  # the border separates two equal ends
            found_a.append([from_a[k]])
            found_b.append([from_b[k] + 1])
        if len(own_a) and len(own_b):
            at = np.minimum(np.searchsorted(own_b, own_a), len(own_b) - 1)
            both = np.flatnonzero(own_b[at] == own_a)
            found_a.append(from_a[k] + both + 1)
            found_b.append(from_b[k] + at[both] + 1)
    return np.concatenate(found_a), np.concatenate(found_b)


def _number_table(count: int) -> pa.Array:
    """Every id as text with each of the four marks that can follow it."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(count)], pa.large_string())


def _spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first, first + 1, ... of each stretch, in a row."""
    done = np.cumsum(sizes)
    return np.repeat(firsts - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self._both = _tokenizers(byte_level, pieces)
        self._a_tokens, self._b_tokens = (pa.array(x, pa.large_binary()) for x in (self._both.a_bytes, self._both.b_bytes))
        self._a_length, self._b_length = (np.array([len(x) for x in y]) for y in (self._both.a_bytes, self._both.b_bytes))
        self._width = max(len(self._a_length), len(self._b_length))
        self._numbers = _number_table(self._width)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        rows = texts.cast(pa.large_string()).fill_null("")
        a, n_a, b, n_b = self._both.encode(rows.to_pylist())
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        expected = pc.if_else(pc.equal(rows, nothing), nothing, pc.binary_join_element_wise(space, rows, nothing)).cast(pa.large_binary())
        same = self._spells(self._a_tokens, a, n_a, expected) & self._spells(self._b_tokens, b, n_b, expected)
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        n_a, n_b = np.where(same, n_a, 0), np.where(same, n_b, 0)

        # A text ends where both have a token end, so all texts are merged as one.
        until_a, until_b = common_ends(np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b]))
        group_a, group_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        ends_a = np.cumsum(n_a)
        groups_until = np.searchsorted(until_a, ends_a, side="right")
        n_groups = np.diff(groups_until, prepend=0)
        links_until = np.append(0, np.cumsum(group_a * group_b))[groups_until]
        columns = [
            pa.array(n_a),
            pa.array(n_b),
            pa.array(n_groups),
            pa.array(np.diff(links_until, prepend=0)),
            self._written(a, b, until_a, until_b, n_a + n_b, groups_until[n_groups > 0]),
            self._pairs(a, b, group_a, group_b, until_a, until_b, n_groups),
        ]
        return pa.StructArray.from_arrays(columns, names=ALIGNMENT.names)

    @staticmethod
    def _spells(tokens: pa.Array, ids: np.ndarray, counts: np.ndarray, expected: pa.Array) -> np.ndarray:
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts))), tokens.take(pa.array(ids)))
        return pc.equal(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())), expected).to_numpy(zero_copy_only=False).astype(bool)

    def _written(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray, counts: np.ndarray, last_groups: np.ndarray) -> pa.Array:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        out = np.zeros(len(a) + len(b), dtype=np.int64)
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        place_a = np.arange(len(a)) + np.repeat(until_b - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(until_a, size_b)
        out[place_a], out[place_b] = a, b
        out[place_a[until_a - 1]] += self._width
        out[place_b[until_b - 1]] += 2 * self._width
        out[place_b[until_b[last_groups - 1] - 1]] += self._width
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts))), self._numbers.take(pa.array(out)))
        return pc.binary_join(lists, pa.scalar("", pa.large_string())).cast(pa.string())

    def _pairs(self, a, b, group_a, group_b, until_a, until_b, n_groups) -> pa.Array:
        """Each text's distinct pairs of linked ids and how often they are linked."""
        text = np.repeat(np.arange(len(n_groups)), n_groups)
        # Every A token meets every B token of its group.
        left = np.repeat(np.arange(len(a)), np.repeat(group_b, group_a))
        right = _spread(np.repeat(until_b - group_b, group_a), np.repeat(group_b, group_a))
        of_text = np.repeat(text, group_a * group_b)
        key, links = np.unique((of_text * self._width + a[left]) * self._width + b[right], return_counts=True)
        pair = key % self._width**2
        counts = np.bincount(key // self._width**2, minlength=len(n_groups))
        values = [pa.array((pair // self._width).astype(np.int32)), pa.array((pair % self._width).astype(np.int32)), pa.array(links.astype(np.int64))]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.StructArray.from_arrays(values, names=["a", "b", "links"]))


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes, *, text_column: str = "text", output: str = "alignment") -> DataFrame:
    """Add what the two tokenizers' tokens of every whole text have to do with each other.

    ``byte_level`` is the content of A's JSON file, ``pieces`` that of B's
    model.  The new column holds the numbers of tokens, groups and links (each
    A token with each B token of its group), the groups as text
    (``a1,a2|b1;a3|b2,b3``: ids of A and B) and the distinct linked id pairs.
    A null or empty text, or one that either tokenizer does not spell out byte
    for byte, has no tokens.  Special tokens written out in a text are plain
    text.  All input columns stay; one named like ``output`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    rules = context.broadcast((byte_level, pieces))
    others = [n for n in documents.columns if n != output]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*rules.value)
        for batch in batches:
            for start, texts in slices(batch[text_column], SLICE_BYTES):
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in others), aligner(texts)], names=[*others, output])

    return documents.mapInArrow(align, T.StructType([documents.schema[n] for n in others]).add(output, ALIGNMENT))


def add_link_counts(aligned: DataFrame, *, pairs_column: str = "pairs", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add how common each document's links are among all documents.

    An id pair's count is the number of rows that link it.  ``n_best`` is the
    number of links whose count is the highest of their A id (ties included),
    ``count_sum`` the sum of the counts over all links; both are 0 without
    links.  Repeated rows count as rows.  ``pairs_column`` is dropped, and
    other columns named like the new ones are replaced.

    The counts of the commonest pairs, at most ``frequent_pairs``, are sent to
    every task; they stand for most links.  The rest is joined by id pair.
    """
    kept = [n for n in aligned.columns if n not in (pairs_column, "n_best", "count_sum")]
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("record"), F.col(pairs_column).alias("pairs")))
    linked = rows.select("row", F.inline("pairs"))
    counted = stored(linked.groupBy("a", "b").agg(F.count("*").alias("rows")))
    highest = F.broadcast(counted.groupBy("a").agg(F.max("rows").alias("highest")))  # one row per id of A
    counts = counted.join(highest, "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))

    least = _frequency_limit(counted, frequent_pairs)
    looked_up = linked.join(F.broadcast(counts.where(F.col("rows") >= least)), ["a", "b"], "left")
    rare = looked_up.where("rows IS NULL").select("row", "a", "b", "links").join(counts.where(F.col("rows") < least), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("rows")).alias("count_sum")]
    parts = looked_up.where("rows IS NOT NULL").groupBy("row").agg(*sums).union(rare.groupBy("row").agg(*sums))
    totals = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    filled = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_best", "count_sum")]
    return rows.select("row", "record").join(totals, "row", "left").select("record.*", *filled)


def _frequency_limit(counted: DataFrame, limit: int) -> int:
    """The lowest power of two that at most ``limit`` pairs reach or exceed."""
    power = F.floor(F.log2("rows")).cast("int")
    sizes = {r["power"]: r["n"] for r in counted.groupBy(power.alias("power")).agg(F.count("*").alias("n")).collect()}  # up to 64 rows
    chosen, total = max(sizes, default=0) + 1, 0
    while chosen and (total := total + sizes.get(chosen - 1, 0)) <= limit:
        chosen -= 1
    return 1 << chosen
