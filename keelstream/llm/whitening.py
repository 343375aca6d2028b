"""Whitening: vectors along the directions in which they vary most, scaled to variance 1 and no correlation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage
from keelstream.llm.vectors import as_matrix, integer_vectors

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors kept, each eigenvalue replaced by its sign.

    The dynamically weighted Halley iteration, by QR decompositions. ``low`` bounds the smallest singular value from
    below and sets the weights, so that six or seven steps do for any matrix that isn't singular to rounding.
    """
    x, low, eye = a / np.linalg.norm(a), EPS, np.eye(len(a))
    for _ in range(12):
        s = low * low
        d = np.cbrt(4 * (1 - s) / (s * s))
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - s) / (s * root), 0))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        before, x = x, q / r * x + (p - q / r) / np.sqrt(r) * both[: len(a)] @ both[len(a):].T
        x = (x + x.T) / 2
        low = min(low * (p + q * s) / (1 + r * s), 1.0)
        if low > 0.99 and np.linalg.norm(x - before) < 1e-10:
            break
    return x


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    The polar factor of the matrix less its mean eigenvalue gives the projector on the eigenvectors above the mean.
    Its range and the rest are invariant, so each is solved by itself, and only as far as leading components lie there.
    """
    scale = np.linalg.norm(a)

    def split(m: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        n, mean = len(m), np.trace(m) / len(m)
        shifted = m - mean * np.eye(n)
        if n == 1 or np.linalg.norm(shifted) <= 4 * n * EPS * scale:
            return [(mean, basis[:, k]) for k in range(min(n, wanted))]
        above = (polar_factor(shifted) + np.eye(n)) / 2
        rank = min(max(int(round(np.trace(above))), 1), n - 1)
        q = np.random.default_rng(n).standard_normal((n, rank))
        for _ in range(3):
            q = np.linalg.qr(above @ q[:, :rank], mode="complete")[0]
        parts = []
        for part in (q[:, :rank], q[:, rank:]):
            if wanted > len(parts):
                inner = part.T @ m @ part
                parts += split((inner + inner.T) / 2, basis @ part, wanted - len(parts))
        return parts

    found = sorted(split(a, np.eye(len(a)), count), key=lambda p: -p[0])
    return np.array([e for e, _ in found]), np.array([v / np.linalg.norm(v) for _, v in found]).T


def _added_up(fit: DataFrame, centre: np.ndarray | None) -> np.ndarray:
    """Sums of each dimension, or with a ``centre`` the sums of the products of each two, over all vectors.

    Each task adds up its own vectors. Only one number per dimension, or per two of them, reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = as_matrix(batch.column("x"))
            part = x.sum(axis=0) if centre is None else (x - centre).T @ (x - centre)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = fit.select("x").mapInArrow(add, f"place long, total {'long' if centre is None else 'double'}")
    return np.array([r.total for r in sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Each vector's sum of ``(n * x - sums)^2``, exact; None beyond 64 bits."""
    d = n * x - sums
    if not d.size or int(np.abs(d).max()) ** 2 * d.shape[1] < 2**63:
        return (d * d).sum(axis=1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in d]
    return [v if v < 2**63 else None for v in exact]


def whiten(rows: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector along each of the leading ``components``: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors are taken as integers, each component times 256 and rounded down. Mean and covariance count each distinct
    one once: ``n`` of them. ``deviation`` is n^2 times the squared distance from the mean, ``explained`` the component's
    share of the whole variance. ``identity_error`` is the largest difference of the whitened vectors' covariance from
    the identity matrix. Components are numbered from 1 by falling variance. Their number is bounded by the variance
    there is: if all vectors are equal, the result is empty.

    Vectors that are null or hold null or non-finite components are left out. Shorter ones end in zeros. Repeated rows
    give repeated results.
    """
    spark = rows.sparkSession
    vectors, length = integer_vectors(rows, embedding, [F.col(f"`{vec_id}`").alias("vec_id")])
    fit = cut_lineage(vectors.select("x").distinct())
    n = fit.count()
    sums = _added_up(fit, None) if n and length else np.zeros(0, dtype=np.int64)
    mean = sums / max(n, 1)
    covariance = _added_up(fit, mean).reshape(length, length) / n if sums.size else np.zeros((0, 0))
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(vectors.schema["vec_id"].dataType.simpleString())
    if not covariance.any():
        return spark.createDataFrame([], schema)
    variance, directions = leading_components((covariance + covariance.T) / 2, components)
    real = variance > 8 * length * EPS * np.trace(covariance)
    variance, directions = variance[real], directions[:, real]
    scaled, explained = directions / np.sqrt(variance), variance / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (as_matrix(batch.column("x")) - mean) @ scaled
            yield pa.RecordBatch.from_arrays([pa.array(list(white), pa.list_(pa.float64()))], ["w"])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = as_matrix(batch.column("x")), variance.size
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    error = _distance_from_identity(fit.mapInArrow(project, "w array<double>"), F.col("w"), variance.size)
    return vectors.mapInArrow(report, schema)


def _distance_from_identity(vectors: DataFrame, w: Column, size: int) -> float:
    """The largest difference between the covariance of the first ``size`` components of ``w`` and the identity matrix."""
    entries = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(size) for j in range(i + 1)]
    return max(vectors.agg(*[e.alias(f"e{k}") for k, e in enumerate(entries)]).first())
