"""All pairs of vectors within an angle, by an epsilon grid order join.

Unit vectors whose cosine is high are close, and so are their shadows on any
few directions.  Vectors are filed in a grid of cells as wide as the largest
allowed distance, laid on the leading principal directions; a pair can only
lie in one cell or in two that touch.  Inside such a pair of cells both sides
are sorted in grid order and halved again and again, and two stretches whose
bounds are too far apart are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import connected_components
from shoplens.sources.checkpoints import reliable_checkpoint

#: Vectors whose spread chooses the grid's directions.  Any directions give the same links.
PRINCIPAL_SAMPLE = 4096
#: Directions on which stretches are bounded; the first two make the cells.
DIRECTIONS = 8
BLOCK_VECTORS = 2048
LEAF_VECTORS = 128


def link_vectors(
    vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label", min_cosine: float = 0.98
) -> DataFrame:
    """Link vectors of one group whose cosine, in double precision, is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    to it), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept``, true when that is its own.  Vectors that are
    null, empty or zero, or that hold null or non-finite components, and
    vectors with a null group link with nothing; so do vectors of different
    lengths.  Ids must be unique and not null.  Other columns are ignored.
    """
    ids = vectors.schema[id_column].dataType
    values = F.col(vector_column).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), values.alias("vector"))
    rows = rows.where(usable & F.col("group").isNotNull() & F.col("id").isNotNull())
    # Equal vectors are linked to each other and to the same others, so one stands for all.
    distinct = reliable_checkpoint(rows.groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    members = rows.join(distinct, ["group", "vector"]).select("id", "first", "copies")

    found = reliable_checkpoint(_join(_file(distinct), ids, min_cosine))
    links = found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(members.where("id != first").select("id", "first"))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    counted = found.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n"))
    counted = members.join(counted, "first", "left").select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        vectors.select(F.col(id_column).alias("id"))
        .join(counted, "id", "left")
        .join(components, "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )


def _principal_directions(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions of a bounded sample, by vector length."""
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(PRINCIPAL_SAMPLE).toPandas()["vector"]
    out = {}
    for length in sample.map(len).unique():
        unit = _unit(np.stack(sample[sample.map(len) == length]))
        out[int(length)] = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _reach(min_cosine: float) -> float:
    """Largest distance of two unit vectors of that cosine, with room for rounding."""
    return math.sqrt(max(2 - 2 * min_cosine, 0)) + 1e-6


def _file(distinct: DataFrame) -> DataFrame:
    """Add each vector's shadow on the leading directions."""
    directions = _principal_directions(distinct)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shadows = []
            for vector in batch["vector"]:
                along = directions.get(len(vector), np.eye(len(vector))[:, :DIRECTIONS])
                shadow = (_unit(vector[None, :]) @ along)[0]
                shadows.append(np.pad(shadow, (0, max(0, 2 - len(shadow)))))
            yield batch.assign(shadow=shadows)

    return distinct.mapInPandas(project, T.StructType([*distinct.schema.fields]).add("shadow", T.ArrayType(T.DoubleType())))


def _join(filed: DataFrame, ids: T.DataType, min_cosine: float) -> DataFrame:
    """Compare touching cells.  Per task and linked vector: the number of links there and a vector of its cluster."""
    reach = _reach(min_cosine)
    cell = [F.floor(F.get("shadow", F.lit(k)) / reach).cast("int") for k in (0, 1)]
    placed = reliable_checkpoint(filed.select("*", F.size("vector").alias("length"), cell[0].alias("x"), cell[1].alias("y")))
    keys = ["group", "length", "x", "y"]
    sizes = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocks = sizes.select(*keys, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # A cell meets itself and four of its neighbours; the other four meet it.
    steps = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    near = blocks.select("*", F.inline(steps)).select(
        "group", "length", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"),
        F.struct("x", "y", "block").alias("left"),
    )
    tasks = near.join(blocks, keys).withColumn("right", F.struct("x", "y", "block")).where("left <= right OR left.x != right.x OR left.y != right.y")
    tasks = tasks.select("group", "length", "left", "right", F.xxhash64("group", "length", "left", "right").alias("task"))
    sides = tasks.select("group", "length", "task", F.lit(0).alias("side"), "left.*").union(
        tasks.where("left != right").select("group", "length", "task", F.lit(1).alias("side"), "right.*")
    )
    owned = placed.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int")).drop("blocks")
    dealt = owned.join(sides, [*keys, "block"]).select("task", "side", F.col("first").alias("id"), "copies", "vector", "shadow")

    def join(group: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort([*np.floor(np.stack(group["shadow"]) / reach).T[::-1], group["side"]])
        group = group.iloc[order]
        unit, shadow = _unit(np.stack(group["vector"])), np.stack(group["shadow"])
        cut = int((group["side"] == 0).sum())
        alone = cut == len(group)
        links = np.zeros((len(group), len(group)), dtype=bool)
        _join_stretches(unit, shadow, (0, cut), (0, cut) if alone else (cut, len(group)), reach, min_cosine, links)
        links |= links.T
        np.fill_diagonal(links, False)
        names, label = group["id"].to_numpy(), np.arange(len(group))
        linked = np.flatnonzero(links.any(axis=1))
        while len(linked):  # spread the smallest position along the links
            least = np.minimum(label, np.where(links, label[None, :], len(label)).min(axis=1))
            least = least[least]
            if (least == label).all():
                break
            label = least
        counts = links[linked].astype(np.float64) @ group["copies"].to_numpy().astype(np.float64)
        return pd.DataFrame({"id": names[linked], "other": names[label[linked]], "n_links": counts.astype(np.int64)})

    schema = T.StructType([T.StructField("id", ids), T.StructField("other", ids), T.StructField("n_links", T.LongType())])
    return dealt.groupBy("task").applyInPandas(join, schema)


def _join_stretches(
    unit: np.ndarray, shadow: np.ndarray, a: tuple[int, int], b: tuple[int, int], reach: float, min_cosine: float, links: np.ndarray
) -> None:
    """Mark the links between two stretches of the grid order, halving the longer one until both are short."""
    if a[0] == a[1] or b[0] == b[1]:
        return
    one, two = shadow[a[0] : a[1]], shadow[b[0] : b[1]]
    gap = np.maximum(np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)), 0)
    if gap @ gap > reach * reach:
        return
    if max(a[1] - a[0], b[1] - b[0]) <= LEAF_VECTORS:
        links[a[0] : a[1], b[0] : b[1]] |= unit[a[0] : a[1]] @ unit[b[0] : b[1]].T >= min_cosine
        return
    if a == b:
        middle = (a[0] + a[1]) // 2
        halves = (a[0], middle), (middle, a[1])
        for left, right in ((halves[0], halves[0]), (halves[0], halves[1]), (halves[1], halves[1])):
            _join_stretches(unit, shadow, left, right, reach, min_cosine, links)
    elif a[1] - a[0] >= b[1] - b[0]:
        middle = (a[0] + a[1]) // 2
        _join_stretches(unit, shadow, (a[0], middle), b, reach, min_cosine, links)
        _join_stretches(unit, shadow, (middle, a[1]), b, reach, min_cosine, links)
    else:
        middle = (b[0] + b[1]) // 2
        _join_stretches(unit, shadow, a, (b[0], middle), reach, min_cosine, links)
        _join_stretches(unit, shadow, a, (middle, b[1]), reach, min_cosine, links)
