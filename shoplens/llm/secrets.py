"""Credentials in texts, told from copied examples by who else has them.

Patterns find candidates: values assigned to names such as ``password``,
access keys, long hexadecimal strings and other long random-looking strings.
Each candidate's hash is then counted over the whole collection.  A value in
many repositories of several owners is an example that people copy; one that
belongs to a single owner, or that few repositories have, looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import reliable_checkpoint

#: Pattern, group that holds the value, and least length of that value, by kind in order of precedence.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Long strings that mix capitals, small letters and digits; reported only if they look live.
UNNAMED = ("unnamed", (r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{24,}", 0, 24))


def _find(text: Column, order: int, pattern: str, group: int, least: int, mixed: bool) -> Column:
    """Matches of one kind, left to right: characters since the match before, own characters, and the value's hash.

    The hash is null where the value is too short or lacks the mix that its kind needs.
    """
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # The text after the last match pairs with no match, which ends the list.
    pairs = F.filter(F.arrays_zip(between.alias("before"), matches.alias("match")), lambda x: x["match"].isNotNull())

    def describe(pair: Column) -> Column:
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        good = F.length(value) >= least
        if mixed:
            good = good & value.rlike(r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])")
        size = F.length(pair["match"])
        return F.struct(F.lit(order).alias("order"), F.length(pair["before"]).alias("gap"), size.alias("size"), F.when(good, F.xxhash64(value)).alias("value"))

    empty = F.array().cast("array<struct<order:int,gap:int,size:int,value:bigint>>")
    return F.when(text.rlike(pattern), F.transform(pairs, describe)).otherwise(empty)


def _candidates(text: Column) -> Column:
    rules = [*KINDS.values(), UNNAMED[1]]
    return F.concat(*(_find(text, order, *rule, mixed=order == len(KINDS)) for order, rule in enumerate(rules)))


def _placed(found: DataFrame) -> DataFrame:
    """One row per candidate, its place being the sum of all lengths before it."""
    so_far = Window.partitionBy("row", "order").orderBy("pos")
    matches = found.select("row", "owner", "repository", F.posexplode("found").alias("pos", "x")).select("row", "owner", "repository", "pos", "x.*")
    ended = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).where("value IS NOT NULL")
    kind = F.element_at(F.array(*map(F.lit, (*KINDS, UNNAMED[0]))), F.col("order") + 1)
    return ended.select("row", "owner", "repository", (F.col("end") - F.col("size")).alias("start"), "order", "end", kind.alias("kind"), "value")


def scan_secrets(
    documents: DataFrame,
    *,
    owner_column: str,
    repository_column: str = "doc_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_owners: int = 1,
    max_repositories: int = 10,
) -> DataFrame:
    """Find credentials in every whole text and judge each by its spread.

    Returns one row per input row: the id and ``secrets``, an array in order
    of place with ``start`` and ``end`` in characters (end exclusive),
    ``kind``, ``owners`` and ``repositories`` that have the value, and
    ``live``: at most ``max_owners`` or at most ``max_repositories`` have it.
    Unnamed strings are listed only when live.  A null text has no secrets.
    A null owner or repository is one of its own.  Repeated rows of a
    repository count once.  Other columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    owner, repository = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (owner_column, repository_column))
    found = documents.select(F.col(id_column).alias("id"), owner.alias("owner"), repository.alias("repository"), _candidates(text).alias("found"))
    # Stored rows keep their order, so a row's number names it from here on.
    found = reliable_checkpoint(found).withColumn("row", F.monotonically_increasing_id())
    spans = _placed(found)
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    live = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)
    judged = spans.join(spread, "value").withColumn("live", live).where(F.col("live") | (F.col("kind") != UNNAMED[0]))
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind", "owners", "repositories", "live"))).alias("secrets"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.join(judged, "row", "left").select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """Replace the live secrets of a text by a mark; overlapping ones become one."""
    live = F.filter(secrets, lambda x: x["live"])

    def join(parts: Column) -> Column:
        letters, starts, ends = parts["letters"], parts["starts"], parts["ends"]
        # With starts and ends each in order, text lies before a start if all spans that began earlier have ended.
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        piece = lambda start, i: F.array_join(F.slice(letters, before(i) + 1, F.greatest(start - before(i), F.lit(0))), "")
        pieces = F.transform(starts, lambda start, i: F.when(before(i) <= start, piece(start, i)))
        rest = F.array_join(F.slice(letters, F.element_at(ends, -1) + 1, F.size(letters)), "")
        return F.array_join(F.concat(F.filter(pieces, lambda x: x.isNotNull()), F.array(rest)), mark)

    # An array of one element, so that its fields are computed once and not for every piece.
    parts = F.struct(F.split(text, "").alias("letters"), *(F.array_sort(live.getField(n)).alias(n + "s") for n in ("start", "end")))
    return F.when(F.size(live) > 0, F.element_at(F.transform(F.array(parts), join), 1)).otherwise(text)
