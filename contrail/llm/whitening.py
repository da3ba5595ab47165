"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are read in fixed steps, so equal vectors are found and sums are exact.  The
centred vectors form a distributed block matrix.  Its product with its own transpose
is the scatter matrix, as wide as a vector is long, whose eigenvectors are found in
one process.  A second block product projects every vector on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_dir

STEPS, BASE = 64, 1_000_000
COMPONENTS = 16
BLOCK_ROWS = 4096


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared folder."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(vectors: DataFrame) -> DataFrame:
    """Add ``row``, counting from 0 without gaps, and ``fit``, true for one row of each distinct vector."""
    tagged = _stored(vectors.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}),
                     "vectors")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy("_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    rows = tagged.join(F.broadcast(starts), "_part").withColumn("row", F.col("_at") + F.col("_shift"))
    # Two 64-bit hashes stand for a vector: no shuffle of whole vectors, and no hot key.
    firsts = (rows.groupBy(F.xxhash64("x"), F.xxhash64(F.lit(1), "x")).agg(F.min("row").alias("row"))
              .select("row", F.lit(True).alias("fit")))
    return _stored(rows.join(firsts, "row", "left").select("row", "id", "x", F.coalesce("fit", F.lit(False)).alias("fit")),
                   "numbered-vectors")


def _blocks(rows: DataFrame, centre: Column, width: int, block_rows: int) -> BlockMatrix:
    """The vectors minus ``centre`` as a distributed matrix, each at its row number."""
    centred = rows.select(F.col("row").alias("index"), array_to_vector(
        F.zip_with(F.col("x"), centre, lambda x, c: x.cast("double") - c)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(block_rows, width)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the inner dimension dealt over ``splits`` tasks per result block.

    Python's ``BlockMatrix.multiply`` cannot set the splits, and without them one task
    would get every row of a product that is a single block.
    """
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           steps: int = STEPS, base: int = BASE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Project every vector on the strongest components of all distinct vectors.

    An entry ``c`` is read as the whole number ``x = floor(steps * c) + base``.  Rows
    whose vector is null or holds a null or non-finite entry are left out.  Means and
    covariance are taken over the distinct vectors, however often each occurs.

    Returns one row per remaining row: the id, ``n`` (distinct vectors), ``deviation``
    (the exact sum over all entries of ``(n * x - sum of x) ** 2``), ``whitened`` and
    ``explained`` (per component, strongest first), and ``identity_error``, the largest
    entry by which the covariance of the distinct whitened vectors differs from the
    identity.  Components without variance are left out, so equal vectors alone give
    empty arrays.  An empty table gives no rows.  Repeated rows and ids stay, each with
    its own result.  Vectors are expected to have one length, which bounds what is
    solved in one process: the square of that length.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = _numbered(vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * steps) + base).alias("x")))
    sums = (rows.filter("fit").select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col"))
            .orderBy("pos").collect())
    total, n, width = [r[1] for r in sums], sums[0][2] if sums else 0, len(sums)
    centre = F.array(*[F.lit(t / n) for t in total]).cast("array<double>")

    values, axes = np.zeros(0), np.zeros((width, 0))
    if n > 1:
        fit = _blocks(rows.filter("fit"), centre, width, block_rows)
        splits = min(fit.numRowBlocks, spark.sparkContext.defaultParallelism * 4)
        scatter = _product(fit.transpose(), fit, splits).toLocalMatrix().toArray()
        trace = np.trace(scatter) / n
        values, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        strong = values > 1e-12 * max(trace, 1e-300)
        values, axes = values[strong], axes[:, strong]
    k = len(values)
    if k:
        onto = BlockMatrix(spark.sparkContext.parallelize(
            [((0, 0), DenseMatrix(width, k, (axes / np.sqrt(values)).ravel(order="F")))], 1), width, k)
        projected = _product(_blocks(rows, centre, width, block_rows), onto, 1).toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
            F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
        rows = rows.join(found, "row")
    else:
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))

    spread = F.zip_with("x", F.array(*[F.lit(t).cast("long") for t in total]), lambda x, s: n * x - s)
    out = _stored(rows.select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"),
        F.aggregate(spread, F.lit(0).cast("long"), lambda a, d: a + d * d).alias("deviation"), "whitened", "fit"),
        "whitened-vectors")
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    error = 0.0
    if k:
        w = F.col("whitened")
        got = out.filter("fit").agg(*[F.avg(w[i]) for i in range(k)], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
        error = max(abs(got[k + p] - got[i] * got[j] - (i == j)) for p, (i, j) in enumerate(pairs))
    explained = F.array(*[F.lit(float(e / trace)) for e in values]).cast("array<double>") if k else F.array().cast("array<double>")
    return out.drop("fit").withColumns({"explained": explained, "identity_error": F.lit(float(error))})
