"""Whitened embeddings: principal components with unit variance, computed with distributed block matrices.

Vectors become fixed-point numbers first (``floor(64 * c) + 1000000``), so that sums and distances
from the mean are exact integers. The centred rows are indexed into a block matrix; its transpose
times itself is the scatter matrix, the only thing that reaches the driver (one row and column for
each dimension). Its eigenvectors, scaled to unit variance, make a second block matrix that projects
the rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import materialize

COMPONENTS = 32
BLOCK_ROWS = 1024
SCALE, SHIFT = 64, 1_000_000
NO_VARIANCE = 1e-12
"""Components with less than this share of the largest variance have none; they are left out."""

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: finite vectors as integers. Rows with a null vector, entry or infinite entry are left out."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + SHIFT).alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``row`` that counts them from 0 without gaps.

    The rows must stand in a checkpoint or table, so that their order in each partition is fixed.
    """
    place = F.monotonically_increasing_id()
    marked = rows.withColumns({"_part": F.shiftright(place, 33), "_place": place.bitwiseAND((1 << 33) - 1)})
    sizes = marked.groupBy("_part").count().orderBy("_part").collect()  # one row a partition
    before = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    starts = rows.sparkSession.createDataFrame([(r["_part"], b) for r, b in zip(sizes, before)], "_part long, _before long")
    return marked.join(F.broadcast(starts), "_part").withColumn("row", F.col("_before") + F.col("_place")).drop(
        "_part", "_place", "_before")


def block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """A block matrix of ``rows`` (row, vector), where ``vector`` is an array of doubles."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. Products of row blocks are made in many tasks and then added up."""
    groups = max(1, min(ceil(matrix.numRows() / BLOCK_ROWS), matrix.blocks.getNumPartitions()))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    """The rows of ``matrix`` times a small local matrix."""
    height, width = directions.shape
    local = Matrices.dense(height, width, directions.ravel(order="F"))
    block = matrix._java_matrix_wrapper._sc.parallelize([((0, 0), local)], 1)
    return matrix.multiply(BlockMatrix(block, height, width, height, width))


def matrix_rows(matrix: BlockMatrix) -> DataFrame:
    """``row, vector`` of a block matrix."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("row", "vector").select("row", vector_to_array("vector").alias("vector"))


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component (numbered from 1 by falling variance).

    ``n`` is the number of vectors, ``deviation`` the exact sum of ``(n * x - sum of x)**2`` over the
    dimensions (null where it exceeds a long), ``explained`` the component's share of all variance and
    ``identity_error`` how far the result's covariance is from the identity at most. Vectors shorter
    than the longest count as if zeros followed. Components without variance have no rows, so a table
    without two different vectors gives an empty result. Repeated rows count and are returned as often
    as they occur; other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = materialize(fixed_point(embeddings))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not width:
        return spark.createDataFrame([], WHITENED)
    padded = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.coalesce(F.get("x", k), F.lit(SHIFT)))
    rows = rows.withColumn("x", padded)
    totals = dict(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())  # one row a dimension
    sums = F.array(*[F.lit(totals[k]).cast("long") for k in range(width)])
    offsets = F.zip_with("x", sums, lambda x, total: x * n - total)
    rows = materialize(numbered(rows).select("vec_id", "row", offsets.alias("offsets")))

    centred = block_matrix(rows.select("row", F.transform("offsets", lambda x: x / n).alias("vector")), n, width)
    centred.cache()
    variances, directions = np.linalg.eigh(scatter(centred) / n)
    total = variances.sum()
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    kept = variances > max(variances[0], 0) * NO_VARIANCE
    if not kept.any():
        return spark.createDataFrame([], WHITENED)
    variances, directions = variances[kept], directions[:, kept]
    result = projected(centred, directions / np.sqrt(variances))
    error = float(np.abs(scatter(result) / n - np.eye(len(variances))).max())

    shares = F.array(*[F.lit(float(v / total)) for v in variances])
    squares = F.aggregate("offsets", F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    return (rows.select("vec_id", "row", squares.alias("deviation")).join(matrix_rows(result), "row")
            .select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every vector in ``embeddings``, whitened."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
