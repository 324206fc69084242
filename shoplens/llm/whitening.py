"""Whitening of embeddings: uncorrelated directions of equal spread, strongest first.

Every task keeps the spectrum of its own share of the vectors and updates it
by rank-one terms; the shares' spectra are joined in a tree the same way.  The
directions found so span all dimensions; one more pass over the vectors writes
their covariance in these directions and diagonalises what small error is left
(Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.spectra import Spectrum
from shoplens.llm.storage import stored

#: Entries are rounded down to whole steps of 1 / STEPS, so that sums are exact.
STEPS = 64
#: Spectra that one task joins.
JOINED_SPECTRA = 8
#: A direction whose variance is a smaller share of the largest one's is taken to have none.
LEAST_VARIANCE = 1e-10

_SPECTRUM = "part int, count long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """What whitening learned from the distinct vectors.

    ``count`` and ``sums`` are the number of distinct vectors and their exact
    sums per dimension, in steps.  ``directions`` has one column per component,
    ``variances`` their eigenvalues and ``explained`` these as shares of the
    whole variance.  ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity, at the worst entry.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.directions / np.sqrt(self.variances))


def _steps(vector: Column, steps: int) -> Column:
    """Entries in whole steps; null for a vector that is null or holds null or non-finite entries."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(2**31 - 1)
    return F.when(usable, F.transform(values, lambda x: F.floor(F.greatest(F.least(x * steps, F.lit(limit)), F.lit(-limit))).cast("int")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _spectra(fit: DataFrame) -> DataFrame:
    """The spectrum of each task's vectors."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = None, None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch[0])
                own = own or Spectrum.empty(rows.shape[1])
                sums = rows.sum(axis=0) + (0 if sums is None else sums)
                own.add_vectors(rows.astype(np.float64))
        if own:
            yield pa.RecordBatch.from_pandas(_spectrum_row(TaskContext.get().partitionId(), own, sums))

    return stored(fit.mapInArrow(grow, _SPECTRUM))


def _spectrum_row(part: int, own: Spectrum, sums: np.ndarray) -> pd.DataFrame:
    row = {"part": np.int32(part), "count": own.count, "sums": sums, "mean": own.mean, "eigenvalues": own.values, "eigenvectors": own.vectors.ravel()}
    return pd.DataFrame([row]).astype({"part": "int32"})


def _join_spectra(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    rows = group.sort_values("part").itertuples()
    joined, sums = None, 0
    for row in rows:
        size = len(row.mean)
        other = Spectrum(row.count, row.mean, row.eigenvalues, row.eigenvectors.reshape(size, size))
        sums = sums + row.sums
        if joined is None:
            joined = other
        else:
            joined.add_spectrum(other)
    return _spectrum_row(key[0], joined, sums)


def _outer_products(fit: DataFrame, seen: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of y y' over all vectors, y being what ``seen`` makes of one; tasks only send their own sum."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = seen(_matrix(batch[0]))
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    cells = fit.mapInArrow(multiply, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = cells.orderBy("cell").toPandas()["value"].to_numpy()  # as many as a covariance matrix has
    size = int(np.sqrt(len(values)))
    return values.reshape(size, size)


def fit_whitening(vectors: DataFrame, *, vector_column: str = "embedding", components: int = 16, steps: int = STEPS) -> Whitening | None:
    """Learn up to ``components`` whitening directions from the distinct vectors, strongest first.

    Entries are rounded down to steps of ``1 / steps`` first (beyond 2^31
    steps they count as that).  Vectors that are null or empty or hold null or
    non-finite entries are left out, and so are those whose length is not the
    commonest (of equally common lengths, the longest).  Directions without
    variance give no component.  None when no vector is left.
    """
    distinct = vectors.select(_steps(F.col(vector_column), steps).alias("steps")).where(F.size("steps") > 0).distinct()
    fit = stored(distinct)
    length = fit.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return None
    fit = fit.where(F.size("steps") == length["length"])

    spectra = _spectra(fit)
    while (last := spectra.agg(F.max("part")).first()[0]) > 0:
        # Parts are numbered without large gaps, so each turn leaves an eighth of them.
        grouped = spectra.groupBy(F.floor(F.col("part") / JOINED_SPECTRA).cast("int").alias("next"))
        spectra = stored(grouped.applyInPandas(_join_spectra, _SPECTRUM))
    found = spectra.first()
    count, sums = found["count"], np.array(found["sums"])
    mean = sums / count
    size = len(mean)
    basis = np.linalg.qr(np.array(found["eigenvectors"]).reshape(size, size))[0]

    covariance = _outer_products(fit, lambda rows: (rows - mean) @ basis) / count
    variances, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], (basis @ turn)[:, ::-1]
    kept = variances[:components] > LEAST_VARIANCE * variances[0]
    variances, directions = variances[:components][kept], directions[:, :components][:, kept]
    explained = variances / np.trace(covariance) if len(variances) else variances
    model = Whitening(count, sums, directions, variances, explained, 0.0)
    if not len(variances):
        return model
    error = np.abs(_outer_products(fit, model.project) / count - np.eye(len(variances))).max()
    return Whitening(count, sums, directions, variances, explained, float(error))


def whiten(vectors: DataFrame, model: Whitening, *, vector_column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """Add ``whitened``, an array with one number per component, and ``deviation``.

    ``deviation`` is the sum over dimensions of (count * x - sum)^2 in whole
    steps, exact, or null beyond 63 bits.  Rows whose vector whitening leaves
    out (see :func:`fit_whitening`) are dropped; repeated rows stay.  Other
    columns stay; ones named like the new ones are replaced.
    """
    kept = [n for n in vectors.columns if n not in ("whitened", "deviation")]
    coded = vectors.select(F.struct(*kept).alias("record"), _steps(F.col(vector_column), steps).alias("steps")).where(F.size("steps") == len(model.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["steps"])
                apart = model.count * rows - model.sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
                whitened = model.project(rows)
                cuts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1])
                columns = [batch["record"], pa.ListArray.from_arrays(cuts, pa.array(whitened.ravel())), pa.array((apart * apart).sum(axis=1), mask=~fits)]
                yield pa.RecordBatch.from_arrays(columns, names=["record", "whitened", "deviation"])

    schema = T.StructType([coded.schema["record"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    return coded.mapInArrow(project, schema).select("record.*", "whitened", "deviation")
