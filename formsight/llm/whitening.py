"""Whiten embeddings: turn them to their directions of largest spread, with unit variance along each.

The directions are the right singular vectors of the matrix of centred vectors.
Its rows are never gathered.  Each task reduces its own, block by block, to the
triangle of a QR factorisation, and triangles are stacked and reduced again until
a few are left.  The last triangle has the singular values and vectors of the
whole matrix, and only it is decomposed in one place.  No covariance matrix is
formed, so small directions keep their accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.bidiagonal import leading_directions
from formsight.session import work_dir

COMPONENTS = 4
# Numbers factorised at once, and triangles stacked at once.
BLOCK_VALUES = 1 << 21
FAN_IN = 16


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded pieces of the batches, with their ``vector`` column as a matrix."""
    for batch in batches:
        step = max(1, BLOCK_VALUES // width)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, width)


def _column_sums(vectors: DataFrame, width: int, made, size: int) -> np.ndarray:
    """The sum over all vectors of ``made(matrix)``, an array of ``size`` numbers for each block."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(made(x) for _, x in _matrices(batches, width))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "total"])

    kind = "long" if made(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    sums = vectors.mapInArrow(add, f"place long, total {kind}").groupBy("place").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(sums)])


def _triangle(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(0, width - len(rows)), width))]), mode="r")


def centred_triangle(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangle ``R`` of a QR factorisation of all vectors less their mean."""
    spark, width = vectors.sparkSession, len(mean)
    schema = "part long, triangle array<double>"

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for _, x in _matrices(batches, width):
            triangle = _triangle(x - mean if triangle is None else np.vstack([triangle, x - mean]))
        if triangle is not None:
            part = pyspark.TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([triangle.ravel()])], ["part", "triangle"])

    def stacked(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.column("triangle").combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"part": pa.array([key[0].as_py()]), "triangle": pa.array([_triangle(rows).ravel()])})

    def stored(parts: DataFrame) -> DataFrame:
        folder = work_dir(spark, "triangles")
        parts.write.parquet(folder)
        return spark.read.parquet(folder)

    parts = stored(vectors.mapInArrow(reduced, schema))
    while (n := parts.count()) > FAN_IN:
        parts = stored(parts.groupBy(F.pmod("part", F.lit(-(-n // FAN_IN))).alias("group")).applyInArrow(stacked, schema))
    return _triangle(np.vstack([np.reshape(r["triangle"], (width, width)) for r in parts.collect()]))


@dataclass
class Whitening:
    """What turns a vector into its whitened components, one row of ``directions`` each."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions.T / self.deviations


def fit(vectors: DataFrame, width: int, k: int = COMPONENTS) -> Whitening:
    """Find the ``k`` directions of largest spread among the rows of ``vector``, of ``width`` numbers each.

    There are fewer if the vectors spread in fewer directions, none if all are equal.
    """
    n = vectors.count()
    sums = _column_sums(vectors, width, lambda x: x.sum(axis=0), width) if n else np.zeros(width)
    triangle = centred_triangle(vectors, sums / n) if n else np.zeros((width, width))
    squares, directions = leading_directions(triangle, k)
    return Whitening(n, sums, directions, np.sqrt(squares / max(n, 1)), squares / max(np.sum(triangle**2), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, in any entry."""
    k = len(model.directions)

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.apply(x)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    if not k:
        return 0.0
    total = _column_sums(vectors, len(model.sums), moments, k + k * k) / model.n
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())


def whole_vectors(vector: Column, scale: int) -> Column:
    """``scale`` times each entry, rounded down to whole numbers; NULL if an entry is NULL or not finite."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(sound, F.transform(vector, lambda c: F.floor(scale * c.cast("double"))))


def whiten(rows: DataFrame, vectors: DataFrame, width: int, k: int = COMPONENTS) -> DataFrame:
    """``rows`` with ``component, n, deviation, whitened, explained, identity_error``: a row for each direction.

    Both tables have a ``vector`` of ``width`` whole numbers; ``vectors`` are
    those that the directions are fitted to.  ``n`` is their number and
    ``deviation`` the exact squared distance of ``n`` times the row's vector from
    their sum.  Vectors without any spread have no directions and give no rows.
    """
    model = fit(vectors, width, k)
    error, found = identity_error(vectors, model), len(model.directions)
    kept = [c for c in rows.columns if c != "vector"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, width):
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found, pa.array(model.apply(x).ravel()))
            deviation = np.square(model.n * x - model.sums).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(deviation), whitened], [*kept, "deviation", "all"])

    schema = rows.select(*kept, F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("all")).schema
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.mapInArrow(project, schema).select(*kept, "deviation", F.posexplode("all").alias("place", "whitened")).select(
        *kept, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(table: DataFrame, scale: int = 256, k: int = COMPONENTS) -> DataFrame:
    """The whitened ``embedding`` of each ``vec_id``, a row for each component (see :func:`whiten`).

    Entries are counted in steps of ``1 / scale``, so equal vectors are equal
    exactly, and each distinct one is fitted to once, however often it is
    repeated.  Rows whose vector is NULL, has a NULL or non-finite entry, or is not
    of the most frequent length are left out.  Repeated rows are returned once
    each; other columns are ignored.
    """
    spark = table.sparkSession
    rows = table.select("vec_id", whole_vectors(F.col("embedding"), scale).alias("vector")).where(F.size("vector") > 0)
    width = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    rows = rows.where(F.size("vector") == width)
    folder = work_dir(spark, "distinct-vectors")
    rows.select("vector").distinct().write.parquet(folder)
    return whiten(rows, spark.read.parquet(folder), width, k)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
