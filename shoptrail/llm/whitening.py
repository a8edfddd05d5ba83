"""Whitened embeddings: uncorrelated components of unit variance.

Entries are rounded down to whole steps first, so that sums over any number of
vectors are exact and do not depend on how the rows are spread. The covariance is
added up over all tasks. Its eigenvectors are first found in single precision and
then corrected by matrix products in extended precision, each of which about doubles
the right digits (the iteration of Ogita and Aishima). Vectors of eigenvalues too
close to be told apart that way are turned within the space they span, by a small
eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS, SHIFT = 1024, 100_000   # an entry c becomes floor(1024 c) + 100000
LARGEST = 2.0**40              # entries of this size or more count as not finite
COMPONENTS = 8
_LEAST_SHARE = 1e-12           # of the largest eigenvalue; below it lies rounding


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors (columns)."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    size, last = len(matrix), np.inf
    for _ in range(rounds):
        lacking = np.eye(size) - vectors.T @ vectors
        product = vectors.T @ exact @ vectors
        values = np.diag(product) / (1 - np.diag(lacking))
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        lacking, product = lacking[np.ix_(order, order)], product[np.ix_(order, order)]
        error = product - np.diag(values)
        bound = 2 * (np.linalg.norm(error.astype(float)) + np.linalg.norm(lacking.astype(float)))
        # Sorted values closer than the bound form one cluster.
        cluster = np.concatenate([[0], np.cumsum(np.diff(values) > bound)])
        apart = cluster[:, None] != cluster[None, :]
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        change = np.where(apart, (product + values[None, :] * lacking) / gaps, lacking / 2)
        # Both halves add up to what lacks, exactly, so small gaps don't cost right angles.
        change = np.triu(change) + np.tril(lacking - change.T, -1)
        vectors = vectors + vectors @ change
        turned = 0.0
        for first, count in zip(*np.unique(cluster, return_index=True, return_counts=True)[1:]):
            if count > 1:
                part = vectors[:, first:first + count]
                within = part.T @ exact @ part - values[first] * (part.T @ part)
                # Only what tells the cluster's values apart is left, so double precision does.
                turn = np.linalg.eigh((within + within.T).astype(float) / 2)[1]
                vectors[:, first:first + count] = part @ turn
                turned = max(turned, float(np.abs(np.abs(turn).max(axis=0) - 1).max()))
        step = max(float(np.abs(change).max(initial=0)), turned)
        # Between close values, rounding keeps turning the vectors a little.
        if np.abs(lacking).max(initial=0) < 1e-17 * size and (step < 1e-15 or step > last / 2):
            break
        last = step
    values = np.diag(vectors.T @ exact @ vectors) / np.diag(vectors.T @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order]**2).sum(axis=0))
    return (values[order] * scale).astype(float), vectors.astype(float)


def usable(column: str, size: int | None = None) -> Column:
    """Whether a vector has entries, all of them finite (and ``size`` of them)."""
    length = F.size(column) > 0 if size is None else F.size(column) == size
    return F.coalesce(length & F.forall(column, lambda c: F.abs(c.cast("double")) < LARGEST),
                      F.lit(False))


def _steps(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(entries.reshape(-1, size) * STEPS).astype(np.int64) + SHIFT


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns: rows, sums per dimension, and the components."""

    count: int
    sums: tuple[int, ...]
    values: np.ndarray      # of all components, falling
    vectors: np.ndarray     # one column for each component that has a variance

    @property
    def explained(self) -> list[float]:
        total = self.values.sum()
        return [value / total for value in self.values[:self.vectors.shape[1]]]


def fit(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the components from every usable vector; none if there is none.

    Of vectors of several lengths, those of the most frequent one count (of the
    longest, if several are). There are fewer ``components`` where the vectors vary
    in fewer directions.
    """
    found = (rows.where(usable(column)).groupBy(F.size(column).alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    if found is None:
        return None
    size, count = found
    vectors = rows.where(usable(column, size)).select(F.col(column).alias("vector"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _steps(batch["vector"], size).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "total": total})

    added = vectors.mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total").alias("s"))
    sums = [row["s"] for row in added.orderBy("i").collect()]
    # Vectors are centred on the whole number next to their mean, which keeps products
    # exact, and what is left of the mean is taken off afterwards.
    centre = np.array([round(s / count) for s in sums])
    rest = np.array([s - int(c) * count for s, c in zip(sums, centre)]) / count

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_steps(batch["vector"], size) - centre).astype(float)
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({
            "i": np.repeat(np.arange(size), size), "j": np.tile(np.arange(size), size),
            "total": total.ravel()})

    cells = (vectors.mapInArrow(multiply, "i long, j long, total double").where("i <= j")
             .groupBy("i", "j").agg(F.sum("total").alias("s")).collect())
    covariance = np.zeros((size, size))
    for i, j, total in cells:
        covariance[i, j] = covariance[j, i] = total / count - rest[i] * rest[j]
    values, basis = eigenvectors(covariance)
    kept = int((values[:components] > max(values[0], 0) * _LEAST_SHARE).sum())
    return Whitening(count, tuple(sums), np.maximum(values, 0), basis[:, :kept])


def whitened(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Usable ``rows`` plus ``whitened`` (one entry a component) and ``deviation``.

    ``deviation`` is the squared distance from the mean in steps, times the squared
    number of fitted rows, exactly; null where that does not fit 64 bits. Existing
    columns of these names are replaced.
    """
    size, count = len(model.sums), model.count
    sums = np.array(model.sums)
    mean = np.array([s // count for s in model.sums]), np.array([s % count for s in model.sums]) / count
    scaled = model.vectors / np.sqrt(model.values[:model.vectors.shape[1]])
    rows = rows.drop("whitened", "deviation")
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch[column], size)
            centred = (x - mean[0]) - mean[1]
            rough = (centred**2).sum(axis=1) * float(count)**2
            far = x * count - sums
            squares = pa.array((far * far).sum(axis=1), mask=rough > 9.2e18)
            values = centred @ scaled
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, squares], names=schema.names)

    return rows.where(usable(column, size)).mapInArrow(project, schema)


def identity_error(rows: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = rows.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)
                     ).first() if pairs else []
    return max((abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)
