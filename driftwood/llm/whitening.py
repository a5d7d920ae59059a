"""Whitening of embeddings: components of equal variance that don't vary together.

The centred rows are made orthonormal by shifted Cholesky QR. Each pass adds up the rows' Gram matrix, a small
square one whatever the number of rows, and takes its triangular factor out of the rows by a solve. A shift on
the diagonal makes sure that the factor exists, even for rows that hardly span all dimensions; later passes
remove the error this leaves. The product of the factors has the singular values and right singular vectors
of the centred rows themselves, and those give the components: their precision isn't lost to a squared
condition number, as it is with the eigenvectors of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

PASSES = 4
# Matrices that one task, or the driver, adds up.
FAN_IN = 32
# Singular values below this share of the largest, times the dimensions, are rounding errors.
NO_VARIANCE = 1e-14

INTEGERS = ("byte", "short", "integer", "long")


@dataclass
class Whitening:
    """What vectors of one length are whitened by: their number and sums, and components by falling variance."""

    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Deviations from the mean. It is taken off in two parts, which keeps digits if it is large."""
        means = [Fraction(s) / self.n for s in self.sums]
        whole = [round(m) for m in means]
        return vectors - np.array(whole, float) - np.array([float(m - w) for m, w in zip(means, whole)])

    def apply(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` whitened components of each row; NaN for those without variance."""
        variances = self.variances[:count]
        return self.centred(vectors) @ (self.components[:, :count] / np.sqrt(np.where(variances > 0, variances, np.nan)))

    def explained(self, count: int) -> list[float]:
        """The share of the total variance that each of the first components has."""
        return (self.variances[:count] / (self.total_variance or 1.0)).tolist()


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has components, none of them NULL or non-finite."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where((F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False)))


def fit_whitenings(rows: DataFrame, vector_col: str = "embedding") -> dict[int, Whitening]:
    """The whitening for each length of vector, fitted on all usable rows of that length; repeated rows count again."""
    vectors = usable_vectors(rows, vector_col).select(F.col(vector_col).alias("vector"))
    lengths = vectors.select(F.size("vector").alias("length")).distinct().collect()
    return {r.length: _fit(vectors.where(F.size("vector") == r.length), r.length) for r in lengths}


def whiten(rows: DataFrame, whitening: Whitening, count: int, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of the whitening's vector length with a column ``whitened``, an array, at the end.

    It has the first ``count`` components, or as many as there are dimensions. Components in which the
    fitted vectors don't vary are NULL. A column ``whitened`` of the input is replaced.
    """
    size = len(whitening.sums)
    rows = usable_vectors(rows.drop("whitened"), vector_col).where(F.size(vector_col) == size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whitening.apply(_matrix(batch[vector_col], size), count)
            values = pa.array(found.ravel(), mask=np.isnan(found).ravel())
            column = pa.FixedSizeListArray.from_arrays(values, found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(rows: DataFrame, whitening: Whitening, count: int, vector_col: str = "embedding") -> float:
    """By how much the whitened components' covariance differs from the identity: its largest entry that is off.

    Components without variance are left out.
    """
    count = int((whitening.variances[:count] > 0).sum())
    vectors = usable_vectors(rows, vector_col).select(F.col(vector_col).alias("vector"))
    vectors = vectors.where(F.size("vector") == len(whitening.sums))
    gram = _gram(vectors, len(whitening.sums), count, lambda m: whitening.apply(m, count))
    return float(np.abs(gram / whitening.n - np.eye(count)).max(initial=0.0))


def _fit(vectors: DataFrame, size: int) -> Whitening:
    integers = vectors.schema["vector"].dataType.elementType.typeName() in INTEGERS
    n, sums = _sums(vectors, size, integers)
    whitening = Whitening(n, sums, np.eye(size), np.zeros(size), 0.0)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):

        def orthogonalised(matrix: np.ndarray) -> np.ndarray:
            columns = whitening.centred(matrix).T
            for factor in factors:
                columns = np.linalg.solve(factor.T, columns)
            return columns.T

        gram = _gram(vectors, size, size, orthogonalised)
        spread = float(np.trace(gram))
        if not factors:
            whitening.total_variance = spread / n
            if not spread:
                return whitening
        gram[np.diag_indices(size)] += 11 * (size + 1) * np.finfo(float).eps * spread
        factors.append(np.linalg.cholesky(gram).T)
    composed = np.eye(size)
    for factor in factors:
        composed = factor @ composed
    _, singular, right = np.linalg.svd(composed)
    whitening.components = right.T
    whitening.variances = np.where(singular > singular[0] * size * NO_VARIANCE, singular**2 / n, 0.0)
    return whitening


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, size: int, integers: bool) -> tuple[int, list]:
    """The number of vectors and the sum of each dimension, exact for integers of up to 48 bits."""
    kind = "decimal(38,0)" if integers else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _matrix(batch["vector"], size).sum(axis=0, dtype=np.int64 if integers else np.float64)
            columns = [pa.array(range(size), pa.int32()), pa.array([batch.num_rows] * size, pa.int64()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["place", "n", "total"])

    parts = vectors.mapInArrow(add, f"place int, n bigint, total {'bigint' if integers else 'double'}")
    summed = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast(kind)).alias("total")).orderBy("place").collect()
    return summed[0].n, [int(r.total) if integers else r.total for r in summed]


def _gram(vectors: DataFrame, size: int, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the prepared rows' outer products. Every task hands on one matrix, and tasks add those up in turn."""

    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gram"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = prepare(_matrix(batch["vector"], size).astype(np.float64))
            total += rows.T @ rows
        yield packed(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for gram in batch["gram"]:
                total += np.frombuffer(gram.as_py()).reshape(width, width)
        yield packed(total)

    grams, tasks = vectors.mapInArrow(add, "gram binary"), vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        grams = grams.repartition(tasks).mapInArrow(merge, "gram binary")
    return sum((np.frombuffer(r.gram).reshape(width, width) for r in grams.collect()), np.zeros((width, width)))
