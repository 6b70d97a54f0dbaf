"""Whitening of embedding vectors with distributed block matrices.

Whitened vectors have components that vary equally and independently. Entries are first turned to
whole numbers, so that sums are exact and every run gives the same. The scatter of the centred
vectors is a product of block matrices; only that small square matrix is decomposed in one place,
and a second product projects all vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import global_position, materialize

#: Steps of an entry between two whole numbers, and the whole number that stands for 0.
STEPS, ORIGIN = 64, 1_000_000
#: Vectors in one block, and blocks multiplied in one task.
BLOCK_ROWS, BLOCKS_A_TASK = 4096, 8
#: Components that vary less than this share of all variance are rounding errors.
LEAST_SHARE = 1e-12


class Spread(NamedTuple):
    """The centre of distinct vectors (their number and sums) and how to project on their components."""

    n: int
    sums: list[int]
    shares: np.ndarray
    projection: np.ndarray


def whole_numbers(vector: Column) -> Column:
    """floor(STEPS * entry) + ORIGIN for each entry."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)


def _usable(vector: Column) -> Column:
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """rows (index, vector as an array of double) as a matrix; rows that are left out count as zero."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(rows: DataFrame, width: int) -> np.ndarray:
    """The product of the matrix of rows, transposed, with itself."""
    blocks = _blocks(rows, width)
    tasks = -(-blocks.numRowBlocks // BLOCKS_A_TASK)
    # The Python method has no place for the number of tasks, without which one would get all rows.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _project(rows: DataFrame, projection: np.ndarray) -> DataFrame:
    """index and vector, the product of each row with projection."""
    width, components = projection.shape
    matrix = Matrices.dense(width, components, projection.ravel(order="F"))
    right = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), matrix)], 1), width, components)
    product = _blocks(rows, width).multiply(right).toIndexedRowMatrix()
    vectors = MLUtils.convertVectorColumnsToML(callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model), "vector")
    return vectors.select("index", vector_to_array("vector").alias("vector"))


def _spread(distinct: DataFrame, components: int) -> Spread:
    n = distinct.count()
    sums = [r.total for r in distinct.select(F.posexplode("codes")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    covariance = _scatter(distinct.select("index", _centred(n, sums).alias("vector")), len(sums)) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    used = variances > LEAST_SHARE * max(np.trace(covariance), 0)
    return Spread(n, sums, variances[used] / max(np.trace(covariance), 1e-300), directions[:, used] / np.sqrt(variances[used]))


def _offsets(n: int, sums: list[int]) -> Column:
    """n times the distance of each entry from the mean, exactly."""
    return F.zip_with("codes", F.array(*map(F.lit, sums)), lambda x, s: x.cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)") - s)


def _centred(n: int, sums: list[int]) -> Column:
    return F.transform(_offsets(n, sums), lambda x: x.cast("double") / n)


def whiten(vectors: DataFrame, carry: list[str], components: int = 16) -> DataFrame:
    """Project vectors (embedding and the columns in carry) on the components in which they vary most.

    Centre and components come from the distinct vectors, so copies do not pull them. Returns a row for
    each vector and component, numbered from 1 by falling variance: carried (a struct), component, n
    (distinct vectors), deviation (the squared distance of the vector from the mean, times n squared,
    exactly), whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity at most).

    Vectors that are null, hold null or non-finite entries or differ in length from most are left
    out. Components without variance are too, so a table of equal vectors gives no rows.
    """
    good = vectors.filter(_usable(F.col("embedding"))).select(F.struct(*carry).alias("carried"), whole_numbers(F.col("embedding")).alias("codes"))
    length = good.groupBy(F.size("codes").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None or not length["length"]:
        return _rows(good.select("carried", F.lit(0).cast("long").alias("index"), "codes").limit(0), None, Spread(1, [0], np.zeros(0), np.zeros((1, 0))), 0.0)
    rows = global_position(good.filter(F.size("codes") == length["length"]), [F.xxhash64("carried", "codes")], "index", start=0)
    distinct = materialize(rows.groupBy("codes").agg(F.min("index").alias("index")))
    spread = _spread(distinct, components)
    if not len(spread.shares):
        return _rows(rows.limit(0), None, spread, 0.0)
    projected = materialize(_project(rows.select("index", _centred(spread.n, spread.sums).alias("vector")), spread.projection))
    scatter = _scatter(projected.join(distinct.select("index"), "index"), len(spread.shares))
    return _rows(rows, projected, spread, float(np.abs(scatter / spread.n - np.eye(len(spread.shares))).max()))


def _rows(rows: DataFrame, projected: DataFrame | None, spread: Spread, error: float) -> DataFrame:
    if projected is None:
        projected = rows.select("index", F.array().cast("array<double>").alias("vector"))
    square = F.aggregate(_offsets(spread.n, spread.sums), F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    shares = F.array(*map(F.lit, spread.shares.tolist())).cast("array<double>")
    return (rows.select("index", "carried", square.alias("deviation")).join(projected, "index")
            .select("carried", "deviation", F.posexplode("vector").alias("k", "whitened"))
            .select("carried", (F.col("k") + 1).alias("component"), F.lit(spread.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, "k").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The embeddings table whitened to 16 components, a row for each vector and component."""
    found = whiten(spark.read.parquet(f"{location}/embeddings.parquet"), ["vec_id"])
    return found.select("carried.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
