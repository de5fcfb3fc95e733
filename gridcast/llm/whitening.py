"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

The components are the eigenvectors of the covariance. Its scatter matrix is added up by Spark,
factored as ``L L'`` by Cholesky with pivoting, and the columns of ``L`` are rotated until they
are orthogonal. They are then the components, scaled by their deviation.

Embeddings are first put on a grid of whole numbers, so that sums over them are exact and do not
depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns
from gridcast.llm.vectors import matrix
from gridcast.session import ship_package

STEPS, OFFSET = 64, 1_000_000  # grid steps in one unit, and the whole number that stands for zero
COMPONENTS = 32
_LARGEST = float(1 << 40)


def grid_codes(embedding: str, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """The vector in whole grid steps, rounded down.

    Null if it is null or empty, or if an entry is null, not finite or beyond 2**40.
    """
    vector = F.col(f"`{embedding}`").cast("array<double>")
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST)
    return F.when(F.forall(vector, usable) & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x * steps) + offset))


@dataclass
class Moments:
    """Count, sums, and centred sums of products of vectors."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        sums = x.sum(0)
        centred = x - sums / len(x)
        return cls(len(x), sums, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        apart = self.sums / self.n - other.sums / other.n
        between = np.outer(apart, apart) * (self.n * other.n / (self.n + other.n))
        return Moments(self.n + other.n, self.sums + other.sums,
                       self.scatter + other.scatter + between)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n


def moments(table: DataFrame, column: str) -> Moments | None:
    """Moments of an array column without nulls; None for an empty table.

    Each task adds up its own rows. Its sums are added in two further steps, so that neither a
    task nor the driver holds more than one matrix at a time besides its own.
    """
    ship_package(table.sparkSession)
    kind = table.schema[column].dataType.elementType
    ddl = f"n bigint, sums array<{kind.simpleString()}>, scatter array<double>"

    def total(parts: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in parts:
            found = part if found is None else found + part
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([found.n]), pa.array([found.sums]), pa.array([found.scatter.ravel()])],
                names=["n", "sums", "scatter"])

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(Moments.of(matrix(b[column])) for b in batches if b.num_rows)

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(Moments(b["n"][i].as_py(), b["sums"][i].values.to_numpy(),
                                 b["scatter"][i].values.to_numpy()
                                 .reshape(len(b["sums"][i]), -1))
                         for b in batches for i in range(b.num_rows))

    parts = table.select(column).mapInArrow(add_rows, ddl)
    for width in (32, 1):
        parts = parts.repartition(width).mapInArrow(add_parts, ddl)
    row = parts.first()
    return row and Moments(row.n, np.array(row.sums),
                           np.array(row.scatter).reshape(len(row.sums), -1))


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower triangle ``l`` and order ``p`` with ``a[p][:, p] == l @ l.T``.

    Takes the largest remaining diagonal entry each time and stops when only rounding is left,
    so ``l`` has as many columns as ``a`` has rank.
    """
    a, order = a.copy(), np.arange(len(a))
    least = len(a) * np.finfo(float).eps * a.diagonal().max(initial=0.0)
    for k in range(len(a)):
        best = k + int(a.diagonal()[k:].argmax())
        if a[best, best] <= least:
            return np.tril(a)[:, :k], order
        swap = [best, k]
        a[[k, best]], order[[k, best]] = a[swap], order[swap]
        a[:, [k, best]] = a[:, swap]
        a[k, k] = np.sqrt(a[k, k])
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k + 1:, k])
    return np.tril(a), order


def orthogonal_columns(l: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    In each of ``n - 1`` turns of a sweep, all columns are paired off, and every two columns
    meet once. Pairs of a turn share no column, so they are rotated together.
    """
    l = np.hstack([l, np.zeros((len(l), l.shape[1] % 2))])
    n = l.shape[1]
    ring = np.arange(n)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(n - 1):
            i, j = ring[:n // 2], ring[:n // 2 - 1:-1]
            a, b = l[:, i], l[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            cosine = np.abs(np.divide(ab, size, out=np.zeros_like(ab), where=size > 0))
            largest = max(largest, cosine.max(initial=0.0))
            turn = cosine > np.finfo(float).eps
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            sign = np.where(ratio < 0, -1.0, 1.0)
            tangent = np.where(turn, sign / (np.abs(ratio) + np.hypot(1, ratio)), 0.0)
            cos = 1 / np.hypot(1, tangent)
            sin = cos * tangent
            l[:, i], l[:, j] = cos * a - sin * b, sin * a + cos * b
            ring = np.concatenate([ring[:1], np.roll(ring[1:], 1)])
        if largest < 1e-15 * len(l):
            break
    return l


@dataclass
class Whitening:
    """Components (columns, unit length, strongest first) of vectors with these moments."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    variance: float  # of all components together

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def learn_whitening(found: Moments, components: int = COMPONENTS) -> Whitening:
    """The strongest components; fewer where the vectors vary in fewer directions."""
    triangle, order = pivoted_cholesky(found.covariance)
    columns = np.empty_like(turned := orthogonal_columns(triangle))
    columns[order] = turned
    variances = (columns ** 2).sum(0)
    first = np.argsort(-variances, kind="stable")[:min(components, triangle.shape[1])]
    return Whitening(found.n, found.sums, columns[:, first] / np.sqrt(variances[first]),
                     variances[first], float(found.covariance.trace()))


def whiten(table: DataFrame, model: Whitening, codes: str = "codes") -> DataFrame:
    """``table`` with ``whitened`` in place of the vectors in column ``codes``."""
    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(model.whiten(matrix(column))), pa.list_(pa.float64()))]

    return add_columns(table, "whitened array<double>", compute, codes, drop=[codes])


def squared_deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of ``(n x - sums)**2`` of each vector, exact; None if it has more than 63 bits."""
    apart = x * model.n - model.sums
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0 ** 62:
        apart = apart.astype(object)
    return [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(1)]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest 32 whitened components of every usable embedding, one row each.

    Embeddings without variance in any direction have no components, and so no rows.
    """
    table = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
             .select("vec_id", grid_codes("embedding").alias("codes")).where("codes is not null"))
    found = moments(table, "codes")
    model = learn_whitening(found) if found else None
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    after = moments(whiten(table, model), "whitened").covariance
    error = float(np.abs(after - np.eye(len(after))).max())
    deviations = add_columns(table, "deviation bigint",
                             lambda c: [pa.array(squared_deviation(matrix(c), model), pa.int64())],
                             "codes")
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.variances])
    return (whiten(deviations, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long")
                    .alias("n"), "deviation", "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))
