"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import line_frequency, mixing, near_duplicates, quality, repeated_passages, secrets, shuffling, tokens, toxicity, vector_links
from shoplens.llm.lexicon import Lexicon, compile_lexicon
from shoplens.llm.wordhash import split_words

RANDOM = random.Random(5)
SCHEMA = "doc_id long, text string, source string, label string, size string, shard int"


def prose(count: int) -> str:
    return " ".join("".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(count))


def table(spark, rows):
    """Documents with odd extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, s, "x", None, 9) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    base = [prose(120) for _ in range(6)]
    passage = prose(60)
    near = base[0].split()
    near[50] = "changed"
    texts = [*base, base[0], " ".join(near), f"{prose(30)}\n{passage} {prose(9)}", f"{prose(20)} {passage}", None, "", " \n\t", "one", "one", "wort " * 3000, "é ü x"]
    return [(i, t, None if i % 5 == 4 else f"s{i % 2}") for i, t in enumerate(texts)]


def test_repeated_passages_match_a_scan_in_id_order(spark, rows):
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    seen: dict[tuple, int] = {}
    for i, text, _ in rows:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                keep[at : at + 50] = [False] * 50
        kept = b" ".join(itertools.compress(words, keep)).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(words) - sum(keep), kept)
    assert got[6].n_removed == 120 and got[9].n_removed == 60


def test_near_duplicates_link_close_texts_only(spark, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, [*rows, rows[0], (None, "one", None)])).collect()}
    assert len(got) == len(rows) + 1
    assert got[0].class_id == got[6].class_id == got[7].class_id == 0
    assert (got[0].kept, got[6].kept, got[7].kept) == (True, False, False)
    assert got[13].class_id == got[14].class_id == 13
    assert all(got[i].kept for i in (1, 2, 8, 9, 10, 11, 12, None))


def test_weighted_similarity_counts_repeats():
    texts = pd.Series(["a b c d e " * 20, "a b c d e " * 19, "a b c d e " * 10, "v w x y z"])
    assert near_duplicates.similar(texts, 0.8).tolist() == [[False, True, False, False], [True, False, False, False], [False] * 4, [False] * 4]


def test_line_frequency_removes_common_lines_but_keeps_the_first(spark):
    menu = prose(40)
    documents = [(i, f"{menu}\n{prose(30)}", "host") for i in range(6)] + [(9, None, None), (10, prose(60), None), (11, "a b c " * 30, "host")]
    got = {r.doc_id: r for r in line_frequency.line_frequency_rules(table(spark, documents), host_column="source", max_documents=5).collect()}
    assert [got[i].n_removed_words for i in range(6)] == [0, 40, 40, 40, 40, 40]
    assert [got[i].kept for i in (0, 1, 9, 10, 11)] == [True, False, False, True, False]
    assert got[11].n_repeat_words == got[11].n_words == 90 and got[9].n_words == 0


def test_line_frequency_judges_small_hosts_by_share(spark):
    menu = prose(40)
    documents = [(i, f"{menu}\n{prose(30)}", "small") for i in range(10)] + [(20 + i, f"{menu}\n{prose(30)}", "tiny") for i in range(4)]
    documents += [(100 + i, f"{menu}\n{prose(60)}" if i < 6 else prose(60), "large") for i in range(130)]
    got = {r.doc_id: r for r in line_frequency.line_frequency_rules(table(spark, documents), host_column="source").collect()}
    assert [got[i].n_removed_words for i in range(10)] == [0] + [40] * 9
    assert [got[i].kept for i in range(10)] == [True] + [False] * 9
    assert all(r.n_removed_words == 0 and r.kept for i, r in got.items() if i >= 20)


def test_secrets_are_live_unless_many_documents_of_several_owners_have_them(spark):
    # Invented credentials.
    shared, own = "password=abcdef123456", "token: 'zzz999xyz'"
    documents = [(0, f"é {shared}", "a"), (1, shared, "b"), (2, f"x {own} y", "b"), (3, None, None), (4, "token=secret=ab1 token=ab", "a")]
    documents += [(i, shared, "a") for i in range(5, 14)]
    found = secrets.scan_secrets(table(spark, documents), owner_column="source")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in found.collect()}
    assert all(got.pop(i) == [("assign", 0, 21, False)] for i in range(5, 14))
    assert got == {0: [("assign", 2, 23, False)], 1: [("assign", 0, 21, False)], 2: [("assign", 2, 19, True)], 3: [], 4: [("assign", 0, 16, True)]}
    clean = table(spark, documents).join(found, "doc_id").select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t"))
    assert dict(clean.collect())[2] == "x [secret]' y"


def test_secrets_of_one_owner_or_of_few_documents_are_live(spark):
    # Invented credentials.
    frequent, moved, unnamed = "password=abcdef123456", "token=zzz999xyz", "Ab1" * 9
    documents = [*((i, frequent, "a") for i in range(11)), (20, moved, "a"), (21, moved, "b"), (22, unnamed, "a"), (23, unnamed, "b")]
    found = secrets.scan_secrets(table(spark, documents), owner_column="source").collect()
    assert len(found) == 15 and all([s.live for s in r.secrets] == [True] for r in found)


def test_redaction_joins_overlapping_secrets(spark):
    spans = [(3, 9, True), (5, 7, True), (8, 12, True), (12, 13, True), (15, 16, False), (18, 20, True)]
    rows = spark.createDataFrame([("é123456789abcdefghi🙂", spans), (None, []), ("x", [])], "text string, secrets array<struct<start:int,end:int,live:boolean>>")
    got = [r[0] for r in rows.select(secrets.redact(F.col("text"), F.col("secrets"), "#")).collect()]
    assert got == ["é12##defgh#", None, "x"]


def test_shuffle_deals_every_record_once(spark, rows):
    dealt = shuffling.shuffle_into_shards(table(spark, [*rows, *rows]), shards=4, bucket_bytes=4000)
    got = dealt.toPandas()
    assert sorted(got["doc_id"]) == sorted([i for i, _, _ in rows] * 2)
    sizes = got.groupby("shard")["slot"].agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] == sizes["count"] - 1).all()
    again = shuffling.shuffle_into_shards(table(spark, [*rows, *rows]).repartition(3), shards=4, bucket_bytes=4000).toPandas()
    order = ["shard", "slot"]
    assert got.sort_values(order)["doc_id"].tolist() == again.sort_values(order)["doc_id"].tolist()


def test_mix_meets_targets_and_repeats_within_bounds(spark):
    sizes = [(i, RANDOM.randint(0, 900), ("a", "b", None)[i % 3], 1.0 + (i % 2)) for i in range(900)]
    documents = spark.createDataFrame(sizes, "doc_id long, size long, source string, preferred double")
    totals = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = mixing.reachable_targets(totals.withColumn("weight", F.when(F.col("source") == "a", 20).otherwise(1)), max_copies=2)
    got = mixing.mix_sources(documents, targets, base="preferred", max_copies=2).toPandas()
    taken = (got["size"] * got["copies"]).groupby(got["source"].fillna("-")).sum()
    wanted = targets.fillna("-", "source").toPandas().set_index("source")["target"].reindex(taken.index)
    assert abs(wanted.sum() - got["size"].sum()) < 1e-6
    assert len(got) == 900 and got["copies"].between(0, 2).all()
    assert (abs(taken - wanted) <= 0.01 * wanted).all()
    # Rates are tilted by size: a source that must shrink gives up its larger documents first.
    own = got[(got["source"] == "b") & (got["size"] > 0)]
    tilt = np.log(own["rate"] / (1.0 + own["id"] % 2)) / own["size"]
    assert np.ptp(tilt) < 1e-9 and (tilt < 0).all()
    assert (got["rate"][(got["source"] == "a") & (got["size"] > 0)] > 2 - 1e-6).all()


def test_tokens_match_the_tokenizers_library(spark, rows):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = library.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    odd = ["ΌΣ İx don't WE'LL", "a<|endoftext|>b<|x", "ththe" * 400, "日本語 ١٢ _a__", "x y\x1cz ẛ̣"]
    documents = table(spark, [*rows, *((100 + i, t, None) for i, t in enumerate(odd))])
    coded = tokens.decode_tokens(tokens.encode_texts(documents, definition, lexicon_words=50), definition)
    for row in coded.collect():
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == reference.decode(expected, skip_special_tokens=False)


def test_quality_learns_from_few_texts(spark):
    good, bad = [prose(80) for _ in range(40)], [prose(80).upper() + "!!" for _ in range(40)]
    sample = pd.DataFrame({"text": good[:30] + bad[:30], "label": [1] * 30 + [0] * 30})
    unseen = [*((i, t, None) for i, t in enumerate(good[30:] + bad[30:])), (50, None, None), (51, "", None)]
    scores = quality.score_texts(table(spark, unseen), quality.train(sample)).toPandas().set_index("doc_id")["score"]
    assert (scores[:10] > 0.5).all() and (scores[10:20] < 0.5).all() and (scores[20:] == 0).all()


def test_toxic_words_are_found_in_place(spark):
    # "grobble" and "snark" are invented insults.
    harmless = [prose(60) for _ in range(80)]
    harmful = [" ".join([prose(20), RANDOM.choice(["grobble", "snark"]), prose(20), "grobble", "snark."]) for _ in range(60)]
    tagger = toxicity.train(pd.DataFrame({"text": harmless[:60] + harmful, "label": [0] * 60 + [1] * 60}))
    unseen = [(0, "é abc grobble def", None), *((i + 1, t, None) for i, t in enumerate(harmless[60:])), (98, None, None), (99, " ", None)]
    got = toxicity.score_texts(table(spark, unseen), tagger).toPandas().set_index("doc_id")
    assert got["toxicity"][0] >= 0.5 and [tuple(s) for s in got["toxic_spans"][0]] == [(6, 13)]
    assert (got["toxicity"][1:] < 0.5).mean() > 0.9 and got["toxicity"][98] == got["toxicity"][99] == 0


def test_toxic_words_are_learned_from_texts_with_a_common_header():
    # "grobble" is an invented insult.
    header, footer = prose(10), prose(10)
    harmless = [f"{header} {prose(60)} {footer}" for _ in range(60)]
    harmful = [f"{header} {prose(30)} grobble {prose(30)} {footer}" for _ in range(60)]
    sample = pd.DataFrame({"text": [*harmless, *harmful, harmful[0], f"{harmful[1]} more"], "label": [0] * 60 + [1] * 62})
    assert toxicity.without_copies(sample).index.tolist() == list(range(120))
    words = split_words(pa.array(["abc grobble def"], pa.large_string()))
    assert (toxicity.train(sample).tag(words) >= 0.5).tolist() == [False, True, False]
    assert len(toxicity.without_copies(sample[:0])) == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = np.repeat(centres, 15, axis=0) + rng.normal(scale=0.13, size=(180, 16))
    vectors[5] = vectors[4]
    rows = [(i, [float(x) for x in v], i % 2 if i != 7 else None) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1), (205, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = vector_links.link_vectors(frame).toPandas().set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.98
    group = np.array([-i if label is None else label + 1 for i, _, label in rows])
    links &= group[:, None] == group[None, :]
    np.fill_diagonal(links, False)
    label = np.arange(180)
    for _ in range(180):
        label = np.minimum(label, np.where(links, label[None, :], 180).min(axis=1))
    assert links.sum() > 50
    assert got["n_links"][:180].tolist() == links.sum(axis=1).tolist() and (got["n_links"][180:] == 0).all()
    assert got["component_id"][:180].tolist() == label.tolist()


def test_empty_tables_give_empty_results(spark):
    nothing = table(spark, []).where("false")
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert line_frequency.line_frequency_rules(nothing, host_column="source").count() == 0
    assert secrets.scan_secrets(nothing, owner_column="source").count() == 0
    assert shuffling.shuffle_into_shards(nothing, shards=3).count() == 0
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): [len(w), i] for i, w in enumerate(["nation", "station", "stations", "ration", "a"])}
    (tmp_path / "words.npy").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "words.npy"))
    ranks = lexicon.find([*words, b"stat", b"nations", b"x"])
    assert ranks[5:].tolist() == [-1, -1, -1]
    numbers, sizes = lexicon.numbers(ranks[:5])
    assert numbers.tolist() == [n for ids in words.values() for n in ids] and sizes.tolist() == [2] * 5
