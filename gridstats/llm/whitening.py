"""Whiten embeddings with eigenvectors refined to full precision.

The covariance is summed over all vectors by Spark; only that matrix, whose
size depends on the number of dimensions alone, reaches the driver. Its
eigenvectors are found fast in single precision and then corrected by
Ogita and Aishima's refinement: each step is a few matrix products in extended
precision and squares the error. Where eigenvalues lie closer together than the
current error, single directions cannot be told apart yet; the small matrix of
such a cluster is solved by itself, shifted so that its differences count.

Entries are taken as whole steps of ``1 / STEPS``. Sums of whole numbers do not
depend on the order in which tasks finish, so a lost executor or another number
of partitions cannot change the result.

Contract for odd input: vectors that are NULL or hold NULL, NaN or infinite
entries are left out, and so are those whose length is not the most frequent
one (of equally frequent ones, the longest); directions without any variance
are left out; every other row counts and comes back, equal ones and repeated
ids too; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
COMPONENTS = 32
OUT = "vec_id long, n long, deviation long, whitened array<double>"
_NO_VARIANCE = 1e-13


def _steps(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as whole steps, one row each."""
    return np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, width)


def _summed(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum ``measure`` of all batches, an array of ``size`` numbers."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(_steps(batch["embedding"], width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parts = vectors.select("embedding").mapInArrow(each, "part array<double>")
    sums = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


def _covariance(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, n: int, width: int) -> np.ndarray:
    """Covariance, divided by ``n``, of the ``size`` numbers that ``of`` makes of each vector.

    ``of`` centres them up to a remainder, which is measured and taken off.
    """
    def moments(rows: np.ndarray) -> np.ndarray:
        values = of(rows)
        return np.vstack([values.sum(axis=0), values.T @ values])

    total = _summed(vectors, size * (size + 1), moments, width).astype(np.longdouble).reshape(size + 1, size) / n
    return total[1:] - np.outer(total[0], total[0])


def _clusters(values: np.ndarray, distance: float) -> Iterator[np.ndarray]:
    """Places of eigenvalues that follow each other within ``distance``, where there are several."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > distance) + 1):
        if len(cluster) > 1:
            yield cluster


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    exact = matrix.astype(np.longdouble)
    scale = np.abs(exact).max() or np.longdouble(1)
    exact = exact / scale
    one = np.eye(len(exact), dtype=np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    size = np.linalg.norm(exact.astype(np.float64), 2)
    for left in reversed(range(steps)):
        skew = one - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        # Rounding differs on both sides of the diagonal, and close eigenvalues would magnify that.
        turned, skew = (turned + turned.T) / 2, (skew + skew.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm((turned - np.diag(values)).astype(np.float64), 2)
                     + size * np.linalg.norm(skew.astype(np.float64), 2))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > error
        change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ change
        mixed = np.where(apart | (one > 0), 0, turned)
        if not left or max(np.abs(change).max(), np.abs(mixed).max()) < np.finfo(np.float64).eps / 16:
            break
        for cluster in _clusters(values, error) if mixed.any() else ():
            inside = vectors[:, cluster]
            small = inside.T @ (exact @ inside - values[cluster].mean() * inside)
            vectors[:, cluster] = inside @ np.linalg.eigh(small.astype(np.float64))[1]
    values = np.diag(vectors.T @ exact @ vectors) / np.diag(vectors.T @ vectors)
    order = np.argsort(-values)
    return values[order] * scale, vectors[:, order]


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id",
           embedding: str = "embedding") -> tuple[DataFrame, list[float], float]:
    """Every vector in ``components`` uncorrelated directions of variance one.

    Returns three things: ``(vec_id, n, deviation, whitened)`` for each of the
    ``n`` vectors, where ``deviation`` is its squared distance from the mean in
    steps, times ``n`` squared (NULL beyond a long); the share of all variance
    that each direction explains; and the largest difference between the
    covariance measured on the whitened vectors and the identity.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")).where(
        "forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x)) and size(embedding) > 0")
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], OUT), [], 0.0
    width, n = common["width"], common["count"]
    usable = usable.where(F.size("embedding") == width)
    sums = _summed(usable, width, lambda rows: rows.sum(axis=0), width)
    centre = np.round(sums / n)
    rest = (sums - n * centre) / n

    covariance = _covariance(usable, lambda rows: rows - centre, width, n, width)
    values, directions = refined_eigenvectors(covariance)
    variance = np.trace(covariance)
    kept = np.flatnonzero(values > variance * _NO_VARIANCE)[:components]
    explained = (values[kept] / variance).astype(float).tolist() if len(kept) else []
    weights = (directions[:, kept] / np.sqrt(values[kept])).astype(np.float64)

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - centre - rest) @ weights

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _steps(batch["embedding"], width)
            scaled = n * (rows - centre) - (sums - n * centre)
            fits = (scaled**2).sum(axis=1) < 2.0**62
            deviation = (np.where(fits[:, None], scaled, 0).astype(np.int64)**2).sum(axis=1)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * len(kept)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.array(np.full(len(rows), n)), pa.array(deviation, mask=~fits),
                pa.ListArray.from_arrays(ends, project(rows).ravel())], names=["vec_id", "n", "deviation", "whitened"])

    left = _covariance(usable, project, len(kept), n, width) - np.eye(len(kept)) if len(kept) else np.zeros(1)
    return usable.mapInArrow(each, OUT), explained, float(np.abs(left).max())
