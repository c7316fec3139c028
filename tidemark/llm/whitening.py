"""Whitening of embeddings: rows of uncorrelated components, each with variance one.

Vectors are fixed-point numbers, so their sums are exact in any order of addition. The centred
rows become a distributed matrix of blocks; its transpose times itself is the scatter, whose
eigenvectors, scaled, make the small whitening matrix. The blocks times that matrix are the
whitened rows. Only sums and matrices of dimensions by dimensions reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered

COMPONENTS = 32
#: Most numbers in a block of rows, and blocks that one task multiplies at once.
BLOCK_NUMBERS = 1 << 18
BLOCKS_PER_TASK = 8
#: A component with less variance than this share of the greatest is rounding error.
LEAST_VARIANCE = 1e-10
#: Block matrices number their rows with 32 bits when they become rows again.
MOST_ROWS = (1 << 31) - 1
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vector: str | Column, scale: int, shift: int = 0) -> Column:
    """Each entry c as the whole number ``floor(scale * c) + shift``; null for a null vector or one with a null or non-finite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long")))


def _product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """``left`` times ``right``, the blocks that add up to one dealt to ``splits`` tasks.

    PySpark's own method has no argument for the splits and gives all of them to one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _second_moments(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The transpose of ``matrix`` times itself, over its ``n`` rows."""
    splits = 1 + -(-n // matrix.rowsPerBlock) // BLOCKS_PER_TASK
    return _product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray() / n


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance, ``components`` at most.

    ``vectors`` has vec_id and vector, an array of whole numbers (see :func:`fixed_point`). Next to
    ``whitened`` stand the number of vectors ``n``; ``deviation``, the exact squared distance between n
    times the vector and the sum of all; the share of variance ``explained`` by the component; and ``identity_error``, the
    largest difference between the covariance of what is returned and the identity.

    Rows without a vector, with an empty one or with a null entry are left out, and so are those
    of another length than most (of equally common lengths, the longest counts). Null and repeated ids
    keep their rows. Components without variance are left out, so equal vectors give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.select("vec_id", "vector").where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    common = whole.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    d, n = common
    if n > MOST_ROWS:
        raise ValueError(f"{n} vectors are more than one matrix holds: fit them in parts")
    rows = numbered(whole.where(F.size("vector") == d), [], [])
    sums = rows.select(F.posexplode("vector").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("s"))
    total = [s for _, s in sorted(sums.collect())]

    apart = F.zip_with("vector", F.lit(total), lambda x, s: x * n - s)
    centred = rows.select(F.col("place").alias("index"), array_to_vector(F.transform(apart, lambda a: a / n)).alias("vector"))
    centred = MLUtils.convertVectorColumnsFromML(centred, "vector")
    matrix = IndexedRowMatrix(centred, n, d).toBlockMatrix(max(1, BLOCK_NUMBERS // d), d)
    variance, directions = np.linalg.eigh(_second_moments(matrix, n))
    variance, directions = variance[::-1], directions[:, ::-1]
    k = int(np.sum(variance[:components] > LEAST_VARIANCE * variance[0]))
    if variance[0] <= 0 or k == 0:
        return spark.createDataFrame([], WHITENED)

    whitening = (directions[:, :k] / np.sqrt(variance[:k])).ravel(order="F")
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(d, k, whitening))], 1), d, k)
    projected = _product(matrix, whitening)
    error = float(np.abs(_second_moments(projected, n) - np.eye(k)).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("place"), vector_to_array("vector").alias("values"))
    known = rows.select("place", "vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda t, a: t + a * a).alias("deviation"))
    out = known.join(found, "place").select("vec_id", "deviation", F.posexplode("values").alias("c", "whitened"))
    share = F.get(F.lit((variance[:k] / variance.sum()).tolist()), F.col("c"))
    return out.select(
        "vec_id", (F.col("c") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).alias("identity_error"),
    )
