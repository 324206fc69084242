"""Document fingerprints that can be merged, and compared between very unequal texts.

Every word stands for the run of up to five words that ends with it.  A
fingerprint keeps all run hashes below a fixed share of the hash range, so a
text of a million words has a long one and a short text a short one, and what
both have in common is sampled alike.  Where that leaves fewer than a minimum,
the smallest hashes fill up to it, so short texts are compared by all their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"[\x20\x09-\x0D]+"
RUN_WORDS = 5
#: Share of all hashes that fingerprints keep, and the hashes that each keeps at least if the text has them.
SHARE = 1 / 16
LEAST_HASHES = 64

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _limit(share: float) -> int:
    return _LOWEST + int(share * 2**64) - 1


def _keep(hashes: Column, share: float, least: int) -> Column:
    """The hashes of an ascending array that a fingerprint has."""
    low = F.size(F.filter(hashes, lambda h: h <= F.lit(_limit(share))))
    return F.slice(hashes, 1, F.greatest(low, F.lit(least)))


def add_fingerprint(
    documents: DataFrame, *, text_column: str = "text", output: str = "fingerprint", share: float = SHARE, least: int = LEAST_HASHES
) -> DataFrame:
    """Add the fingerprint of every whole text: distinct run hashes, ascending.

    Words are separated by white space and compared as written.  A null text
    or one without a word has an empty array.  Equal words in equal order give
    equal fingerprints.  All input columns stay; one named like ``output`` is
    replaced.
    """
    kept = [n for n in documents.columns if n != output]
    words = F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), BREAK), "")
    # Before the first word there is null, which a hash passes over.
    run = lambda word, i: F.xxhash64(word, *(F.get("words", i - back) for back in range(1, RUN_WORDS)))
    split = documents.select(F.struct(*kept).alias("record"), words.alias("words"))
    hashed = split.select("record", F.sort_array(F.array_distinct(F.transform("words", run))).alias("hashes"))
    return hashed.select("record.*", _keep(F.col("hashes"), share, least).alias(output))


def merged(one: Column, two: Column, *, share: float = SHARE, least: int = LEAST_HASHES) -> Column:
    """The fingerprint of everything that two fingerprints stand for."""
    return _keep(F.sort_array(F.array_union(one, two)), share, least)


def containment(one: Column, two: Column, *, share: float = SHARE, least: int = LEAST_HASHES) -> Column:
    """Estimated share of the smaller text's runs that the other has too, 0 to 1.

    Only hashes up to the lower of the two fingerprints' own limits are
    compared, as both keep all of those.  Two empty fingerprints are alike (1);
    with one empty, or no hash in that range, the result is 0.
    """
    complete = lambda s: F.when(F.size(s) < least, F.lit(_HIGHEST)).otherwise(F.greatest(F.element_at(s, -1), F.lit(_limit(share))))
    limit = F.least(complete(one), complete(two))
    a, b = (F.filter(s, lambda h: h <= limit) for s in (one, two))
    smaller = F.least(F.size(a), F.size(b))
    return F.when((F.size(one) == 0) & (F.size(two) == 0), 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)
