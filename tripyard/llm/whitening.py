"""Whitens embeddings: uncorrelated components of unit variance, by falling share of the variance.

The scatter of the centred vectors is summed over the cluster, a matrix as wide as a vector. A pivoted
Cholesky factor of it is then made orthogonal by one-sided Jacobi rotations of its columns:
their norms give the eigenvalues and the normalised columns the components, without squaring
the factor again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import held

_ROWS = 4096


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``matrix`` = L @ L.T, as many columns as the rank; triangular in the order of its pivots."""
    factor = np.zeros_like(matrix, dtype=np.float64)
    left = matrix.diagonal().astype(np.float64)
    enough = len(matrix) * np.finfo(np.float64).eps * left.max(initial=0)
    for k in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= enough:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        column[pivot] = np.sqrt(left[pivot])
        factor[:, k] = column
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def _rounds(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two of ``count`` columns once, in rounds of pairs that share none."""
    ring = list(range(count + count % 2))
    for _ in range(len(ring) - 1):
        pairs = [(a, b) for a, b in zip(ring[: len(ring) // 2], ring[::-1]) if max(a, b) < count]
        yield tuple(np.array(side, dtype=np.int64) for side in zip(*pairs))
        ring[1:] = [ring[-1], *ring[1:-1]]


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """``factor`` times the rotations that make its columns orthogonal (one-sided Jacobi)."""
    turned = factor.copy()
    for _ in range(sweeps if turned.shape[1] > 1 else 0):
        largest = 0.0
        for a, b in _rounds(turned.shape[1]):
            one, other = turned[:, a], turned[:, b]
            norm_one, norm_other, product = (one**2).sum(axis=0), (other**2).sum(axis=0), (one * other).sum(axis=0)
            cosine = np.abs(product) / np.sqrt(np.maximum(norm_one * norm_other, np.finfo(np.float64).tiny))
            largest = max(largest, float(cosine.max()))
            skewed = cosine > 1e-16
            slope = (norm_other - norm_one) / (2 * np.where(skewed, product, 1.0))
            tangent = np.where(skewed, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            turned[:, a], turned[:, b] = cos * one - sin * other, sin * one + cos * other
        if largest < 1e-14:
            break
    return turned


@dataclass
class Whitening:
    """Centre, components (rows of unit length) and eigenvalues of fitted vectors, with what they were fitted on."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.rows, 1)) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            part = batch.column("vector").slice(low, _ROWS)
            yield np.asarray(part.flatten(), dtype=np.float64).reshape(-1, width)


def _sums(vectors: DataFrame, width: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for part in _matrices(batches, width):
            total += part.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["i", "total"])

    sums = np.zeros(width)
    for row in vectors.select("vector").mapInArrow(run, "i int, total double").groupBy("i").agg(F.sum("total").alias("total")).collect():
        sums[row.i] = row.total
    return sums


def centred_scatter(vectors: DataFrame, center: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of their ``vector``'s entries, less ``center``. A task sends on one matrix."""
    width = len(center)
    i, j = np.tril_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part in _matrices(batches, width):
            away = part - center
            total += away.T @ away
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "total"])

    scatter = np.zeros((width, width))
    for row in vectors.select("vector").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        scatter[row.i, row.j] = scatter[row.j, row.i] = row.total
    return scatter


def fit_whitening(vectors: DataFrame, most: int) -> Whitening:
    """The first ``most`` components of ``vector`` (array<double>, all of one length); fewer where the rank is less.

    Sums of whole numbers are exact up to 2**53. Of a component's two signs, its largest entry is positive.
    """
    shape = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows, width = shape[0], shape[1] or 0
    sums = _sums(vectors, width) if width else np.zeros(0)
    scatter = centred_scatter(vectors, sums / rows) if width else np.zeros((0, 0))
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((turned**2).sum(axis=0))
    chosen = np.argsort(-norms, kind="stable")[:most]
    components = (turned[:, chosen] / norms[chosen]).T
    largest = np.abs(components).argmax(axis=1) if components.size else np.zeros(0, np.int64)
    components *= np.sign(components[np.arange(len(components)), largest])[:, None]
    return Whitening(rows, sums, components, norms[chosen] ** 2 / max(rows, 1), float(scatter.trace()) / max(rows, 1))


def usable_vectors(table: DataFrame) -> DataFrame:
    """The rows of ``table`` (vec_id, vector array<double>) whose vector holds finite numbers only and has the table's usual length.

    The usual length is the most frequent one, of equally frequent ones the smallest. Null and empty vectors are left out.
    """
    sound = table.where("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usual = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return sound.where(F.size("vector") == (usual.width if usual else 0))


def whitened_vectors(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: each one's place along the fitted components, in standard deviations."""
    width = len(fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                places = fitted.apply(np.asarray(part.column("vector").flatten(), dtype=np.float64).reshape(-1, width))
                bounds = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(bounds, pa.array(places.ravel()))], names=[*part.schema.names, "whitened"])

    return vectors.mapInArrow(run, vectors.withColumn("whitened", F.array().cast("array<double>")).schema)


def identity_error(whitened: DataFrame, count: int, rows: int) -> float:
    """How far the covariance of ``whitened`` (arrays of ``count`` numbers) is from the identity: its largest difference in one entry."""
    placed = whitened.select(F.col("whitened").alias("vector"))
    if not rows or not count:
        return 0.0
    covariance = centred_scatter(placed, _sums(placed, count) / rows) / rows
    return float(np.abs(covariance - np.eye(count)).max())


def embedding_components(spark: SparkSession, root: str, most: int = 8) -> DataFrame:
    """Every usable embedding along the first eight components: one row per embedding and component.

    Entries are taken in steps of 1/1024. deviation is the exact squared distance from the mean, times the
    square of the number of rows; null if it does not fit a long.
    """
    table = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    steps = usable_vectors(table).withColumn("vector", F.expr("transform(vector, c -> double(floor(1024 * c) + 100000))"))
    vectors = held(steps, "vectors")
    fitted = fit_whitening(vectors, most)
    rows = held(whitened_vectors(vectors, fitted), "whitened")
    error = identity_error(rows, len(fitted.variances), fitted.rows)

    shares = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    sums = F.array(*(F.lit(int(s)) for s in fitted.sums))
    apart = F.zip_with("vector", sums, lambda x, s: (F.lit(fitted.rows) * x.cast("long") - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    placed = rows.select("vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).cast("double").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
