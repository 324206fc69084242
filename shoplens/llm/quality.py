"""Document quality from learned vectors of words and character runs.

Each word, each run of four bytes and each immediate repetition of a word
picks a vector from a hashed table.  A document is the mean of its vectors,
and a softmax over a linear map of that mean gives the probability of each
class.  Vectors and map are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.wordhash import Words, slices, split_words

BUCKETS = 1 << 17
DIMENSIONS = 8
_AGAIN = 0  # the bucket of a word that repeats the one before it


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Owner and bucket of everything that counts in the texts."""
    texts = np.arange(len(words.counts))
    hashes = words.hashes()
    owner = np.repeat(texts, words.counts)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    data = words.data.astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    sizes = np.diff(words.text_starts)
    run_owner = np.repeat(texts, sizes)[: len(runs)]
    inside = np.arange(len(runs)) + 4 <= words.text_starts[run_owner + 1]
    runs = (runs[inside] * np.uint32(0x9E3779B1)) >> np.uint32(15)
    buckets = np.concatenate([(hashes >> np.uint64(47)).astype(np.int64), np.full(len(again), _AGAIN), runs.astype(np.int64)])
    return np.concatenate([owner, owner[again], run_owner[inside]]), buckets


def train(sample: pd.DataFrame, *, epochs: int = 6, least_steps: int = 3000, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Learn from rows of ``text`` and ``label`` (0 or 1).

    Returns what each bucket adds to the log-odds of label 1, the last entry
    being the intercept.  That is all the trained vectors and the map are
    needed for, as the mean and the map are linear.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    out, intercept = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    examples = []
    for text, label in zip(sample["text"], sample["label"]):
        _, buckets = _features(split_words(pa.array([text], pa.large_string())))
        if len(buckets):
            distinct, counts = np.unique(buckets, return_counts=True)
            examples.append((distinct, counts / counts.sum(), int(label)))
    steps = max(epochs * len(examples), least_steps) if examples else 0
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, share, label = examples[order[step % len(examples)]]
        mean = share @ vectors[buckets]
        score = mean @ out + intercept
        chance = np.exp(score - score.max())
        error = chance / chance.sum()
        error[label] -= 1
        now = rate * (1 - step / steps)
        vectors[buckets] -= now * 40 * share[:, None] * (out @ error)
        out -= now * np.outer(mean, error)
        intercept -= now * 0.1 * error
    return np.append(vectors @ (out[:, 1] - out[:, 0]), intercept[1] - intercept[0]).astype(np.float32)


def score_texts(documents: DataFrame, model: np.ndarray, *, text_column: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    A text without words, or a null one, gets 0.  All input columns stay; one
    named like ``output`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [n for n in documents.columns if n != output]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for start, texts in slices(batch[text_column]):
                words = split_words(texts)
                owner, buckets = _features(words)
                total = np.bincount(owner, weights=weights[buckets], minlength=len(texts))
                count = np.bincount(owner, minlength=len(texts))
                odds = np.clip(total / np.maximum(count, 1) + weights[-1], -500, 500)
                chance = np.where(words.counts > 0, 1 / (1 + np.exp(-odds)), 0.0)
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in others), pa.array(chance)], names=[*others, output])

    return documents.mapInArrow(score, T.StructType([documents.schema[n] for n in others]).add(output, T.DoubleType()))
