"""Whitening of embeddings with distributed block matrices.

The centred vectors form a ``BlockMatrix`` of many rows and few columns.  Its
transpose times itself is the scatter matrix, small enough to take apart on
one machine; the block matrix times the whitening matrix then projects every
row onto the leading components, scaled to unit variance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.session import reliable_checkpoint

ROWS_PER_BLOCK = 4096
SPLITS = 512  # tasks, at most, that share the sum over the rows of a scatter matrix
LEAST_VARIANCE = 1e-10  # components below this part of the largest variance are rounding noise
FURTHEST = 10**12  # grid coordinates end here


def on_grid(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Coordinates of a vector as whole numbers of ``1 / steps``, shifted by ``offset``.

    Whole numbers make sums exact, so they do not depend on the order in which
    tasks add them.  Coordinates too large for the grid are put on its edge;
    those that are null or not finite become null.
    """
    edge = F.lit(float(FURTHEST))

    def place(c: Column) -> Column:
        step = F.floor(F.greatest(-edge, F.least(edge, c.cast("double") * steps)))
        return F.when(F.abs(c) < float("inf"), step.cast("long") + offset)

    return F.transform(vector, place)


@dataclass
class Whitening:
    """Whitened rows and what they explain.

    ``rows`` is ``(vec_id, deviation, whitened)``.  ``deviation`` is the sum of
    ``(n * x - sum of x) ** 2`` over all dimensions, exact, or null beyond 64
    bits.  ``whitened`` has one value per component, by falling variance.
    ``explained`` is each component's part of the whole variance, and
    ``identity_error`` the largest entry by which the covariance of the
    whitened rows departs from the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` written as a table with a gapless ``index`` from 0; only one count per partition is gathered."""
    placed = reliable_checkpoint(df.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = np.concatenate([[0], np.cumsum([r["count"] for r in counts])])
    offsets = df.sparkSession.createDataFrame([(r.part, int(s)) for r, s in zip(counts, starts)], "part long, start long")
    inside = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("index", F.col("start") + inside).drop("part", "start", "place")


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix.  The rows are summed in several tasks first; one task would hold them all otherwise."""
    other = matrix._java_matrix_wrapper._java_model
    splits = min(SPLITS, matrix.numRowBlocks)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> Whitening:
    """Whiten ``vectors (vec_id, x)``, with ``x`` an array of longs as of :func:`on_grid`.

    Rows whose ``x`` is null or holds a null take no part, nor do those of
    another length than most.  At most ``components`` components are returned,
    fewer if the vectors span fewer dimensions; equal vectors span none.
    Repeated rows and ids count as often as they come.  Other columns are
    ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    full = vectors.select("vec_id", "x").where("x is not null and size(x) > 0 and not exists(x, c -> c is null)")
    common = full.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(full.select("vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")), 0, [], 0.0)
    width, n = common["size"], common["count"]
    rows = _numbered(full.where(F.size("x") == width))

    total = rows.agg(*[F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")) for i in range(width)]).first()
    sums, means = F.array(*[F.lit(s) for s in total]), F.array(*[F.lit(float(s / n)) for s in total])
    centred = rows.select("index", array_to_vector(F.zip_with("x", means, lambda c, m: c - m)).alias("vector"))
    table = reliable_checkpoint(MLUtils.convertVectorColumnsFromML(centred, "vector"))
    matrix = IndexedRowMatrix(table, n, width).toBlockMatrix(ROWS_PER_BLOCK, width)

    variances, axes = np.linalg.eigh(_scatter(matrix) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    count = min(components, int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum()))
    explained = (variances[:count] / variances.sum()).tolist() if count else []
    if not count:
        return Whitening(rows.limit(0).select("vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")), n, [], 0.0)

    scaled = axes[:, :count] / np.sqrt(variances[:count])
    block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, count, scaled.ravel(order="F")))], 1)
    product = matrix.multiply(BlockMatrix(block, width, count))
    white = BlockMatrix(product._java_matrix_wrapper._java_model, ROWS_PER_BLOCK, count)
    indexed = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = reliable_checkpoint(indexed.select("index", "vector"))
    again = IndexedRowMatrix(projected, n, count).toBlockMatrix(ROWS_PER_BLOCK, count)
    error = float(np.abs(_scatter(again) / n - np.eye(count)).max())

    apart = F.zip_with("x", sums, lambda c, s: c.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s)
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, d: F.try_add(t, F.try_multiply(d, d)).cast("decimal(38,0)"))
    measured = rows.select("index", "vec_id", squares.try_cast("long").alias("deviation"))
    joined = measured.join(projected.select("index", vector_to_array("vector").alias("whitened")), "index")
    return Whitening(joined.select("vec_id", "deviation", "whitened"), n, explained, error)
