"""Whitening embeddings: principal components with unit variance.

Entries become whole numbers first, so copies of a vector are equal and sums over
all vectors come out the same in any order. Every distinct vector counts once.
Tasks add up products of centred entries; only a matrix of the vectors' width
reaches the driver, which splits it into components by spectral divide and conquer
(``spectral``) and sends them back to whiten every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spectral import EPS, eigenvectors
from tallyframe.llm.storage import saved

#: Vectors that a task multiplies at once.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the sums ``sums`` in each dimension.
    ``axes`` has a column for each component, scaled to unit variance, and
    ``explained`` their shares of the whole variance. ``error`` is how far the
    whitened vectors' covariance is from the identity, at most."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each row of ``x`` from the mean, exactly."""
        sums = np.array(self.sums, dtype=object)
        near = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=np.int64)
        apart = x - near
        if len(x) and int(np.abs(apart).max(initial=0)) > 2**62 // max(1, self.n):
            return self.n * x.astype(object) - sums
        return self.n * apart - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x).astype(np.float64) / self.n @ self.axes


def whole_entries(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * entry) + offset`` for each entry of an array column. Null
    if the array or an entry is null, not finite or beyond 2**52 after scaling."""
    scaled = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < 2.0**52, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: c + F.lit(offset).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix, one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product_sums(x: DataFrame, rows_of) -> np.ndarray:
    """The sum of v v^T over the vectors v that ``rows_of`` makes of ``x``.
    Sums of whole numbers are exact below 2**53."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                v = rows_of(_matrix(batch.column("x").slice(at, ROWS)))
                total = total + v.T @ v
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "s"])

    found = x.select("x").mapInArrow(run, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((found["i"].max() + 1,) * 2) if len(found) else np.zeros((0, 0))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["s"]
    return out


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The first ``components`` components of the distinct vectors in the column
    ``x`` (``whole_entries``); None without vectors. Vectors of another than the
    commonest length, and null ones, don't count. Directions without variance
    are no components."""
    distinct = saved(vectors.filter("x IS NOT NULL AND size(x) > 0").select("x").distinct(), "whitening")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not lengths:
        return None
    width, n = lengths
    x = distinct.filter(F.size("x") == width)
    sums = x.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).collect()
    sums = tuple(int(r["sum"]) for r in sorted(sums))
    near = np.array([round(s / n) for s in sums], dtype=np.int64)
    # What is left of the sums after centring on whole numbers.
    rest = np.array([float(s - int(m) * n) for s, m in zip(sums, near, strict=True)]) / n
    covariance = _product_sums(x, lambda rows: (rows - near).astype(np.float64)) / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    used = values[:components] > width * EPS * max(values[0], 0.0)
    values, axes = values[:components][used], axes[:, :components][:, used]
    whitening = Whitening(n, sums, axes / np.sqrt(values), values / np.trace(covariance) if len(values) else values)
    error = np.abs(_product_sums(x, whitening.whiten) / n - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0
    return Whitening(n, sums, whitening.axes, whitening.explained, float(error))


def whitened(vectors: DataFrame, whitening: Whitening | None) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id`` and ``x``) that has a
    vector of the fitted length: ``vec_id``, ``whitened`` (its place along each
    component) and ``deviation`` (the sum over dimensions of the squared distance
    from the mean times ``n``, exact)."""
    schema = "vec_id long, whitened array<double>, deviation decimal(38,0)"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    if whitening is None:
        return vectors.limit(0).select("vec_id", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = whitening.centred(_matrix(batch.column("x")))
            placed = apart.astype(np.float64) / whitening.n @ whitening.axes
            if int(np.abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) > 2**62:
                apart = apart.astype(object)
            deviation = [Decimal(int(s)) for s in (apart * apart).sum(axis=1)]
            offsets = np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1]
            columns = [batch.column("vec_id"), pa.ListArray.from_arrays(offsets, placed.ravel()), pa.array(deviation, pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whitened", "deviation"])

    return vectors.filter(F.size("x") == len(whitening.sums)).mapInArrow(run, schema)
