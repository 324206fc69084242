"""Token alignment, whitening and fingerprints against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import sketches, token_alignment, whitening
from shoplens.llm.spectra import Spectrum, update_diagonal

RANDOM = random.Random(11)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder) / "byte_bpe_50k.json", Path(folder) / "piece_bpe_32k.model"


TEXTS = [
    None, "", " ", "  ", "plain words here", "plain words here", "trailing ", "a  b\n c\t\td", "▁ not spelled", "<|endoftext|> <s> <0x41>",
    "unhyphenatedly 漢字 и ещё 🙂", "x\x1c y\x00z", "'s it's", "aaaa" * 300, *("".join(RANDOM.choices(" ab\n\té'.1漢", k=30)) for _ in range(60)),
]


def align_plainly(text, a, b):
    """Groups of ids by walking through both token sequences."""
    if not text:
        return []
    decoder = {c: bytes([x]) for c, x in token_alignment._byte_of_character().items()}
    left = [(i, b"".join(decoder[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (left, right)):
        return []
    groups, own, done = [], ([], []), [0, 0]
    sides = [iter(left), iter(right)]
    while done[0] < len((" " + text).encode()) or done[0] != done[1]:
        side = 0 if done[0] <= done[1] else 1
        i, raw = next(sides[side])
        own[side].append(i)
        done[side] += len(raw)
        if done[0] == done[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_alignment_matches_a_walk_through_both_tokenizations(spark, tokenizers):
    a = Tokenizer.from_file(str(tokenizers[0]))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=str(tokenizers[1]))
    rows = [(i // 2, t, "x", 5) for i, t in enumerate(TEXTS)] + [(None, "plain words", "x", None)]
    documents = spark.createDataFrame(rows, "id long, text string, rows string, links int").repartition(3)
    aligned = token_alignment.align_tokens(documents, tokenizers[0].read_text(), tokenizers[1].read_bytes())
    wide = aligned.select("*", "alignment.*").drop("alignment")

    expected, holders, links = {}, Counter(), {}
    for _, text, *_ in rows:
        groups = align_plainly(text, a, b)
        links[text] = Counter((x, y) for left, right in groups for x in left for y in right)
        holders.update(links[text].keys())
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        expected[text] = [sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links[text].total(), written]
    highest = {}
    for (x, _), n in holders.items():
        highest[x] = max(n, highest.get(x, 0))
    for text, found in links.items():
        expected[text] += [sum(n for p, n in found.items() if holders[p] == highest[p[0]]), sum(n * holders[p] for p, n in found.items())]

    for limit in (0, 10, 200_000):  # whichever pairs travel to all tasks
        got = token_alignment.add_link_counts(wide, frequent_pairs=limit).collect()
        assert len(got) == len(rows)
        for r in got:
            assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum] == expected[r.text], r.text
            assert r.rows == "x"


def test_alignment_of_an_empty_table(spark, tokenizers):
    empty = spark.createDataFrame([], "id long, text string")
    aligned = token_alignment.align_tokens(empty, tokenizers[0].read_text(), tokenizers[1].read_bytes())
    assert token_alignment.add_link_counts(aligned.select("id", "alignment.pairs")).count() == 0


def test_merge_pieces_find_the_common_ends_whatever_their_length():
    for _ in range(100):
        a, b = (np.array(sorted(RANDOM.sample(range(60), RANDOM.randint(0, 40))), dtype=np.int64) for _ in range(2))
        for piece in (1, 2, 7, 1000):
            until_a, until_b = token_alignment.common_ends(a, b, piece)
            assert a[until_a - 1].tolist() == b[until_b - 1].tolist() == np.intersect1d(a, b).tolist()


def test_rank_one_updates_keep_the_decomposition():
    numbers = np.random.default_rng(3)
    for _ in range(300):
        size = numbers.integers(1, 12)
        d = np.sort(numbers.choice([0, 0, 1, 1, 2.5, 1e-9, 1e5 * numbers.random()], size))
        z = numbers.choice([0, 1, 1e-9, numbers.normal(), 1e3], size)
        values, vectors = update_diagonal(d, z)
        matrix = np.diag(d) + np.outer(z, z)
        assert np.abs(vectors * values @ vectors.T - matrix).max() <= 1e-12 * max(np.abs(matrix).max(), 1)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12


def test_joined_spectra_equal_the_whole():
    rows = np.random.default_rng(4).normal(size=(90, 6)) * [9, 5, 1, 1, 0.1, 0] + 1000
    whole = Spectrum.empty(6)
    for part in (rows[:1], rows[1:4], rows[4:]):
        own = Spectrum.empty(6)
        own.add_vectors(part)
        whole.add_spectrum(own)
    centred = rows - rows.mean(axis=0)
    assert whole.count == 90 and np.allclose(whole.mean, rows.mean(axis=0))
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, atol=1e-8)


@pytest.fixture(scope="module")
def vectors():
    numbers = np.random.default_rng(8)
    made = [list(map(float, x)) for x in numbers.normal(size=(300, 5)) * [3, 2, 1, 1, 0.4] + 7]
    return [(i, v, 1) for i, v in enumerate([*made, made[0], made[0]])] + [(None, made[1], 1)]


def test_whitening_matches_numpy(spark, vectors):
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1), (903, [], 1), (904, [1.0, 2.0], 1), (905, [float("inf")] * 5, 1)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, deviation int").repartition(11)
    model = whitening.fit_whitening(df, components=4)
    got = whitening.whiten(df, model).collect()
    x = np.floor(np.array([v for _, v, _ in vectors]) * 64).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    plain = (x - total / n) @ (directions[:, :4] / np.sqrt(values[:4]))
    expected = {i: (np.abs(w), int(d)) for (i, *_), w, d in zip(vectors, plain, ((n * x - total) ** 2).sum(axis=1))}
    assert model.count == n == 300 and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, *_ in vectors)
    for r in got:
        assert np.allclose(np.abs(r.whitened), expected[r.vec_id][0], atol=1e-9) and r.deviation == expected[r.vec_id][1]


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit_whitening(same)
    assert [(r.vec_id, r.whitened, r.deviation) for r in whitening.whiten(same, model).orderBy("vec_id").collect()] == [(1, [], 0), (2, [], 0)]
    line = spark.createDataFrame([(i, [float(i), float(i)]) for i in range(5)], schema)
    assert len(whitening.fit_whitening(line).variances) == 1


def fingerprints(spark, texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "fingerprint int, text string").withColumnRenamed("fingerprint", "id")
    return sketches.add_fingerprint(df.withColumn("record", F.lit(1)), **options)


def test_fingerprints_estimate_containment(spark):
    words = [f"w{i}" for i in range(30_000)]
    texts = [None, "", " \n", "one", "one", "one two three", " one\ttwo\n three ", " ".join(words), " ".join(words[:15_000]), " ".join(words[100:400]), " ".join(words[::-1])]
    made = fingerprints(spark, texts)
    kept = {r.id: r.fingerprint for r in made.collect()}
    assert kept[0] == kept[1] == kept[2] == [] and kept[3] == kept[4] and kept[5] == kept[6] and len(kept[5]) == 3
    assert 0.8 < len(kept[7]) / (30_000 * sketches.SHARE) < 1.2 and len(kept[9]) == sketches.LEAST_HASHES
    pairs = made.alias("a").join(made.alias("b"), F.col("a.id") <= F.col("b.id"))
    like = {(r[0], r[1]): r[2] for r in pairs.select("a.id", "b.id", sketches.containment(F.col("a.fingerprint"), F.col("b.fingerprint"))).collect()}
    assert like[0, 1] == 1.0 and like[0, 3] == 0.0 and like[3, 4] == 1.0 and like[3, 5] == 1.0
    assert like[7, 8] > 0.97 and like[7, 9] > 0.9 and like[7, 10] == 0.0 and like[7, 7] == 1.0


def test_merged_fingerprints_are_those_of_both_texts(spark):
    one, two = (" ".join(RANDOM.choices("abcdefghij", k=k)) for k in (900, 4000))
    made = fingerprints(spark, [one, two])
    a, b = (r.fingerprint for r in made.orderBy("id").collect())
    joined = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(sketches.merged(F.col("a"), F.col("b"))).first()[0]
    every = {r.id: set(r.fingerprint) for r in fingerprints(spark, [one, two], least=100_000).collect()}
    union = sorted(every[0] | every[1])
    limit = -(2**63) + 2**64 // 16
    assert joined == union[: max(64, sum(h < limit for h in union))]
