"""Quality rules from lines that many documents of a host share.

Menus, notices and licence texts are lines that stand in many documents of
one host, or in a large share of a small host's.  They count as removed,
except in the host's first document that has them, and a document that loses
most of its words goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import reliable_checkpoint

BREAK = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and hand it to ``use``, which may name it many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words inside runs of three words that the text has twice or more."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            ordered,
            lambda s: F.array_sort(
                F.transform(
                    F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        # Neighbouring runs overlap, so each adds the words past the one before.
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(again, start, step, lambda a: a["n"])

    counted = _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def text_profile(text: Column) -> dict[str, Column]:
    """Simple counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    words = F.array_remove(F.split(text, BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, BREAK, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _let(words, _repeated_words),
    }


def line_frequency_rules(
    documents: DataFrame,
    *,
    host_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 100,
    max_share: float = 0.05,
    min_documents: int = 5,
    min_share_left: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Judge every document by its own repetitions and by its host's common lines.

    Lines are compared in lower case with single spaces.  A line is common
    when it stands in more than ``max_documents`` documents of a host, or in
    more than ``max_share`` of them and at least ``min_documents``.  It is
    removed from all of them but the one with the smallest id.  A document is
    kept when it has ``min_words`` words, when at most ``max_repeat_percent``
    of them are in repeated runs of three, and when ``min_share_left`` of
    them stay.

    Returns one row per input row: the id, the counts of
    :func:`text_profile`, ``n_removed_words``, ``base_failed`` and ``kept``.
    A null text has no words and fails.  A null host is a host of its own,
    and repeated rows are documents of their own, so the first ones of equal
    id all keep their lines.  Other columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    plain = F.split(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")), "\n")
    lines = F.filter(F.transform(plain, lambda x: F.trim(x)), lambda x: x != "")
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")))
    profile = {name: count.cast("long").alias(name) for name, count in text_profile(text).items()}
    judged = documents.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), *profile.values(), F.array_sort(hashed).alias("lines"))
    # Stored rows keep their order, so a row's number names it from here on.
    judged = reliable_checkpoint(judged).withColumn("row", F.monotonically_increasing_id())

    first = lambda s: F.transform(s, lambda x, k: F.struct(x["line"].alias("line"), x["words"].alias("words"), (~x.eqNullSafe(F.get(s, k - 1))).alias("new")))
    host = F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host")
    found = judged.select("row", "id", host, F.inline(_let(F.col("lines"), first)))
    sizes = judged.select(host).groupBy("host").agg(F.count("*").alias("size"))
    common = found.where("new").groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
    # Few lines stand in enough documents to need their host's size.
    common = common.where(F.col("documents") >= min(min_documents, max_documents + 1)).join(sizes, "host")
    shared = (F.col("documents") >= min_documents) & (F.col("documents") > max_share * F.col("size"))
    common = common.where((F.col("documents") > max_documents) | shared).select("host", "line", "first")
    removed = found.join(common, ["host", "line"]).where(~F.col("id").eqNullSafe(F.col("first")))
    removed = removed.groupBy("row").agg(F.sum("words").alias("n_removed_words"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.coalesce("n_removed_words", F.lit(0).cast("long"))
    return judged.join(removed, "row", "left").select(
        F.col("id").alias(id_column),
        *profile,
        lost.alias("n_removed_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - lost >= min_share_left * F.col("n_words"))).alias("kept"),
    )
