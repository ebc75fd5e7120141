"""Whitens embeddings: projects them on the main components of their covariance, each scaled to a variance of 1.

Spark takes the sums and the covariance over all vectors.  Its main components come from contour integration: the
resolvent of the covariance, integrated along an ellipse around an interval, is a projection on the components whose
variance lies in the interval.  The interval is found, and the number of components in it checked, by counting
eigenvalues with the signs of pivots.  This part works on a matrix whose size is the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.storage import cut_lineage


@dataclass(frozen=True)
class Whitening:
    """`n` distinct vectors with their `sums` for each dimension, and the main components of their covariance."""
    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector in each column
    variances: np.ndarray
    total_variance: float
    identity_error: float | None = None  # of the covariance of the whitened vectors


def whole_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """`embeddings` with a column `x`, the vector in whole steps of 1 / `scale`.

    Rows whose vector is null, or holds a null, an infinite value or none that is a number, are left out.
    """
    def finite(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return embeddings.where(F.col(vector).isNotNull() & F.forall(vector, finite)).withColumn("x", steps)


def learn_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The main components of the distinct whole vectors in column `x`; None without any vector.

    Where vectors differ in length, those of the most frequent length count, the shorter one on ties.  There are
    fewer components if the vectors vary in fewer directions.
    """
    distinct = cut_lineage(vectors.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n"))
    length = lengths.where("d > 0").orderBy(F.desc("n"), "d").first()
    if length is None:
        return None
    fit = distinct.where(F.size("x") == length.d)
    sums = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at")
    sums = [row.s for row in sums.collect()]  # one for each dimension
    covariance = _covariance(fit.select(array_to_vector("x").alias("v")), length.n, length.d)
    variances, basis = main_components(covariance, components)
    model = Whitening(length.n, sums, basis, variances, float(np.trace(covariance)))
    if not len(variances):
        return model
    pairs = [(a, b) for a in range(len(variances)) for b in range(a + 1)]
    found = whiten(fit, model, []).agg(*[
        F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) for a, b in pairs]).first()
    return replace(model, identity_error=max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs, strict=True)))


def whiten(vectors: DataFrame, model: Whitening, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row of whole vectors, with `deviation` and `whitened`.

    `whitened` holds the value of the vector on each component.  `deviation` is the exact sum over dimensions of
    (n * x - sum)^2, or null if that takes more than 64 bits.  Both are null for vectors of another length.
    """
    keep = [c for c in keep if c not in ("deviation", "whitened")]
    sent = vectors.select(*[F.col(f"`{c}`") for c in keep], "x")
    schema = T.StructType([*sent.schema.fields[:-1], T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    n, sums, weights = model.n, np.array(model.sums, np.int64), model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(len(keep))
            fits = pc.equal(pc.list_value_length(x), len(sums))
            offset = x.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums)) * n - sums
            whitened = offset / n @ weights
            long = (offset.astype(float) ** 2).sum(axis=1) >= 2.0 ** 62
            found = pa.StructArray.from_arrays(
                [pa.array((offset * offset).sum(axis=1), mask=long),
                 pa.ListArray.from_arrays(np.arange(len(offset) + 1, dtype=np.int32) * weights.shape[1], whitened.ravel())],
                ["deviation", "whitened"])
            place = pc.subtract(pc.cumulative_sum(pc.cast(fits, pa.int64())), 1)
            found = found.take(pc.if_else(fits, place, pa.scalar(None, pa.int64())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found.flatten()], names=schema.names)

    return sent.mapInArrow(run, schema)


def _covariance(vectors: DataFrame, n: int, d: int) -> np.ndarray:
    """Covariance of the vectors in the only column, with divisor n; it centres them before multiplying."""
    if n < 2:
        return np.zeros((d, d))
    rows = MLUtils.convertVectorColumnsFromML(vectors, "v")
    return RowMatrix(rows, n, d).computeCovariance().toArray() * ((n - 1) / n)


def main_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a covariance matrix, falling, with unit eigenvectors in columns.

    Eigenvalues that cannot be told from zero are left out.  The largest entry of each eigenvector is positive.
    """
    size, total = len(matrix), float(np.trace(matrix))
    noise = 1e-13 * size * total
    wanted = min(wanted, eigenvalues_above(matrix, noise)) if total > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    high = _edge(matrix, 1, noise, total * (1 + 1e-9) + noise)[1]
    low = _edge(matrix, wanted, noise, high)[0]
    inside = eigenvalues_above(matrix, low)  # none lie above `high`

    centre, radius = (high + low) / 2, (high - low) / 2 or noise
    nodes, weights = np.polynomial.legendre.leggauss(12)
    angles = np.pi / 2 * (nodes + 1)  # the lower half of the contour mirrors the upper one
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(60):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights, strict=True):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + turn) * np.eye(size) - matrix, basis)
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = (basis @ rotation)[:, ::-1], values[::-1]
        among = values > low
        left = np.linalg.norm(matrix @ basis[:, among] - basis[:, among] * values[among], axis=0)
        if among.sum() == inside and left.max() <= 1e-13 * np.sqrt(size) * total:
            vectors = basis[:, :wanted]
            signs = np.sign(vectors[abs(vectors).argmax(axis=0), np.arange(wanted)])
            return values[:wanted], vectors * signs
    raise ArithmeticError(f"found {among.sum()} of {inside} components of the covariance")


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `bound`: the positive pivots of the shifted matrix."""
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * (abs(rest).max() or 1.0)
    above = 0
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        above += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return int(above)


def _edge(matrix: np.ndarray, count: int, low: float, high: float) -> tuple[float, float]:
    """Bounds just below and above the eigenvalue with this place from the top, which lies between `low` and `high`."""
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        if eigenvalues_above(matrix, middle) >= count:
            low = middle
        else:
            high = middle
    return low, high
