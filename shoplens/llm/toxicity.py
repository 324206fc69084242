"""Toxic spans and scores from a linear-chain conditional random field.

Each word is in one of two states, harmless or toxic.  Hashed features of the
word (its letters, beginnings and ending) vote for a state, and a transition
weight ties neighbouring words together.  The forward-backward algorithm
gives each word's probability of being toxic; a document scores as its most
toxic word does.

Sequences are sentences, cut at 128 words at most, so that many are worked
on side by side whatever the length of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.near_duplicates import similar
from shoplens.llm.wordhash import BYTE_BASE, SpanHasher, Words, scramble, slices, split_words

BUCKETS = 1 << 21
LONGEST_SEQUENCE = 128
BEGINNINGS = (4, 5, 6)
ENDING = 5

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_EDGE = np.zeros(256, dtype=bool)
_EDGE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_STOP = np.isin(np.arange(256), [33, 46, 63])  # ! . ?


def _features(words: Words) -> np.ndarray:
    """Buckets of every word, one column per feature; the first is the whole word."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(4):  # marks around a word don't belong to it
        starts += _EDGE[words.data[starts]] & (starts < ends - 1)
        ends -= _EDGE[words.data[ends - 1]] & (ends - 1 > starts)
    hasher = SpanHasher(_LOWER[words.data] + np.uint64(1), BYTE_BASE)
    spans = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in BEGINNINGS), (np.maximum(ends - ENDING, starts), ends)]
    columns = [scramble(hasher(*span) + np.uint64(k)) for k, span in enumerate(spans)]
    return np.stack([(c >> np.uint64(43)).astype(np.int32) for c in columns], axis=1)


def _sequences(words: Words) -> np.ndarray:
    """First word of every sequence."""
    count = len(words.starts)
    begins = np.zeros(count + 1, dtype=bool)
    begins[words.offsets] = True
    begins[1:] |= _STOP[words.data[words.ends - 1]]
    firsts = np.flatnonzero(begins[:-1])
    position = np.arange(count) - np.repeat(firsts, np.diff(np.append(firsts, count)))
    begins[:-1] |= position % LONGEST_SEQUENCE == 0
    return np.flatnonzero(begins[:-1])


def _marginals(votes: np.ndarray, firsts: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and the expected number of each pair of states.

    ``votes`` is the log-odds that a word's own features give; ``transition``
    the 2 x 2 weights from a word's state to the next one's.
    """
    count = len(votes)
    if not count:
        return np.zeros(0), np.zeros((2, 2))
    lengths = np.diff(np.append(firsts, count))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    alive = [int(np.searchsorted(-lengths, -step, side="left")) for step in range(lengths[0])]
    emit = np.stack([np.ones(count), np.exp(np.clip(votes, -30, 30))], axis=1)
    move = np.exp(transition)
    forward, backward = np.empty((count, 2)), np.ones((count, 2))
    for step, n in enumerate(alive):
        at = firsts[:n] + step
        now = emit[at] if step == 0 else (forward[at - 1] @ move) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(alive) - 1, 0, -1):
        at = firsts[: alive[step]] + step
        now = (emit[at] * backward[at]) @ move.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    toxic = both[:, 1] / both.sum(axis=1)
    later = np.ones(count, dtype=bool)
    later[firsts] = False
    later = np.flatnonzero(later)
    pairs = forward[later - 1][:, :, None] * move * (emit[later] * backward[later])[:, None, :]
    return toxic, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class Tagger:
    """Trained weights: one per feature bucket, the intercept last, and the transitions."""

    votes: np.ndarray
    transition: np.ndarray

    def tag(self, words: Words) -> np.ndarray:
        """Probability of every word to be toxic."""
        votes = self.votes[_features(words)].sum(axis=1) + self.votes[-1]
        return _marginals(votes, _sequences(words), self.transition)[0]


def label_words(features: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which words of toxic documents are the toxic ones.

    Documents are labelled as a whole.  A word is toxic there when it or its
    beginning occurs in toxic documents so much more often than in others that
    chance is no explanation: the log-likelihood ratio against one common
    rate is above what the luckiest of all features would reach.
    """
    features = features[:, :-1]
    totals = np.bincount(labels, minlength=2).astype(float)
    document, feature = np.divmod(np.unique(owner[:, None] * BUCKETS + features), BUCKETS)
    found = [np.bincount(feature[labels[document] == k], minlength=BUCKETS).astype(float) for k in (0, 1)]
    rate = (found[0] + found[1]) / max(totals.sum(), 1)
    ratio = np.zeros(BUCKETS)
    for hits, total in zip(found, totals):
        for part, whole, expected in ((hits, total, rate), (total - hits, total, 1 - rate)):
            present = part > 0
            ratio[present] += 2 * part[present] * np.log(part[present] / (whole * expected[present]))
    evidence = 3 + 2 * np.log(max(np.count_nonzero(found[1] >= 3), 1))
    telling = (ratio >= evidence) & (found[1] / max(totals[1], 1) > 20 * found[0] / max(totals[0], 1))
    return telling[features].any(axis=1) & (labels[owner] == 1)


def without_copies(sample: pd.DataFrame, similarity: float = 0.8) -> pd.DataFrame:
    """Rows of ``text`` and ``label`` without near-duplicates of earlier rows with the same label."""
    labels = sample["label"].to_numpy()
    kept = np.zeros(len(sample), dtype=bool)
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        links = similar(sample["text"].iloc[own], similarity)
        for at, row in enumerate(own):
            kept[row] = not kept[own[links[at]]].any()
    return sample[kept]


def train(sample: pd.DataFrame, *, rounds: int = 40, rate: float = 0.4, harmless_share: int = 10) -> Tagger:
    """Learn from rows of ``text`` and ``label`` (1: toxic, 0: harmless).

    Words are labelled by :func:`label_words`; copies of a text would make
    any of its words look telling, so near-duplicates of one label count
    once.  Sequences without a toxic word are far more common, so one in
    ``harmless_share`` of them is used.
    """
    sample = without_copies(sample.dropna(subset="text"))
    words = split_words(pa.array(sample["text"], pa.large_string()))
    owner = np.repeat(np.arange(len(sample)), words.counts)
    features, firsts = _features(words), _sequences(words)
    truth = label_words(features, owner, sample["label"].to_numpy().astype(np.int64))
    lengths = np.diff(np.append(firsts, len(truth)))
    used = np.logical_or.reduceat(truth, firsts) if len(firsts) else np.zeros(0, dtype=bool)
    used[::harmless_share] = True
    words_used = np.repeat(used, lengths)
    features, truth, lengths = features[words_used], truth[words_used].astype(float), lengths[used]
    firsts = np.cumsum(lengths) - lengths
    later = np.ones(len(truth), dtype=bool)
    later[firsts] = False
    later = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[later - 1].astype(int), truth[later].astype(int)), 1)

    buckets, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    weights, transition = np.zeros(len(buckets) + 1), np.zeros((2, 2))
    weights[-1] = -3.0
    squares, transition_squares = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds if len(truth) else 0):
        toxic, pairs = _marginals(weights[:-1][place].sum(axis=1) + weights[-1], firsts, transition)
        error = truth - toxic
        slope = np.bincount(place.reshape(-1), weights=np.repeat(error, place.shape[1]), minlength=len(buckets))
        slope = np.append(slope, error.sum()) - 0.01 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        slope = seen - pairs - 0.01 * transition
        transition_squares += slope**2
        transition += rate * slope / np.sqrt(transition_squares)
    votes = np.zeros(BUCKETS + 1, dtype=np.float32)
    votes[buckets], votes[-1] = weights[:-1], weights[-1]
    return Tagger(votes, transition)


def score_texts(
    documents: DataFrame, tagger: Tagger, *, text_column: str = "text", output: str = "toxicity", spans_output: str = "toxic_spans", threshold: float = 0.5
) -> DataFrame:
    """Add a score from 0 to 1 and the toxic spans of every whole text.

    The score is the probability of the text's most toxic word; a span is a
    run of words of at least ``threshold``, as start and end in characters,
    end exclusive.  A null text, or one without words, gets 0 and no span.
    All input columns stay; those named like an output are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    others = [n for n in documents.columns if n not in (output, spans_output)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch[text_column]):
                words = split_words(texts)
                toxic = shared.value.tag(words)
                filled = np.flatnonzero(words.counts)
                scores = np.zeros(len(texts))
                scores[filled] = np.maximum.reduceat(toxic, words.offsets[filled]) if len(filled) else 0
                rows = batch.slice(start, len(texts))
                columns = [*(rows[n] for n in others), pa.array(scores), _spans(words, toxic >= threshold)]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, output, spans_output])

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([documents.schema[n] for n in others]).add(output, T.DoubleType()).add(spans_output, T.ArrayType(span))
    return documents.mapInArrow(score, schema)


def _spans(words: Words, marked: np.ndarray) -> pa.Array:
    """Runs of marked words of each text, in characters."""
    opens, closes = marked.copy(), marked.copy()
    inner = np.ones(len(marked), dtype=bool)
    inner[words.offsets[:-1][words.counts > 0]] = False
    opens[1:] &= ~(marked[:-1] & inner[1:])
    closes[:-1] &= ~(marked[1:] & inner[1:])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    base = characters[words.text_starts[np.searchsorted(words.offsets, first, side="right") - 1]]
    ends = [characters[words.starts[first]] - base, characters[words.ends[last]] - base]
    spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in ends], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.offsets).astype(np.int32)), spans)
