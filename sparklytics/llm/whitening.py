"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated entries of variance 1, so that distances are not
dominated by the few directions in which all embeddings vary together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.operators.ordering import global_positions
from sparklytics.session import work_path

COMPONENTS = 16
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 64


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of different vectors, their sums by dimension, the
    variances along the components, each one's share of the total, and the largest entry by
    which the covariance of the whitened vectors misses the identity."""

    n: int
    sums: list
    variances: list[float]
    explained: list[float]
    identity_error: float


def _tall(blocks: RDD, n_blocks: int, width: int) -> BlockMatrix:
    """Blocks of rows, numbered from 0, one below the other."""
    return BlockMatrix(blocks.map(lambda b: ((b[0], 0), b[1])), BLOCK_ROWS, width,
                       n_blocks * BLOCK_ROWS, width)


def _scatter(rows: BlockMatrix, n_blocks: int) -> np.ndarray:
    """The product of the transposed matrix with itself, summed up in many tasks."""
    parts = math.ceil(n_blocks / BLOCKS_A_TASK)
    # The Scala method can split the summed dimension; the Python one would use a single task.
    product = rows.transpose()._java_matrix_wrapper.call(
        "multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _project(blocks: RDD, n_blocks: int, weights: np.ndarray) -> RDD:
    """Each block of rows times ``weights``, by block number.

    Spark deals the blocks of a product out by rows and columns. The blocks are laid out as
    a square, with copies of the weights on the diagonal, to use as many tasks as there are.
    """
    side = math.isqrt(n_blocks - 1) + 1
    width, found = weights.shape
    local = DenseMatrix(width, found, weights.ravel(order="F"))
    square = BlockMatrix(blocks.map(lambda b: ((b[0] // side, b[0] % side), b[1])),
                         BLOCK_ROWS, width, side * BLOCK_ROWS, side * width)
    diagonal = BlockMatrix(blocks.context.range(side).map(lambda i: ((i, i), local)),
                           width, found, side * width, side * found)
    return square.multiply(diagonal).blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1]))


def whiten(vectors: DataFrame, vector_col: str, components: int = COMPONENTS
           ) -> tuple[DataFrame, Whitening | None]:
    """Fit on the different vectors of ``vector_col`` and whiten each of them.

    The column is an array of numbers; whole numbers are summed exactly. Returns
    one row for each different vector, with an array ``whitened`` of up to ``components``
    entries by falling variance, and what was fitted. Null vectors, and vectors shorter than
    the longest, are left out. Directions without variance are left out too; if
    nothing varies the table is empty and the fit None.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vector_col).alias("vector")).where("vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    target = work_path(spark, "vectors")
    global_positions(rows.where(F.size("vector") == F.lit(width)).distinct(),
                     [F.xxhash64("vector")]).write.parquet(f"{target}/different")
    fit = spark.read.parquet(f"{target}/different")
    totals = (fit.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
              .agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("i").collect())
    n, sums = (totals[0]["n"], [t["sum"] for t in totals]) if totals else (0, [])
    nothing = spark.createDataFrame([], f"{vector_col} {fit.schema['vector'].dataType.simpleString()}, "
                                        "whitened array<double>")
    if n < 2:
        return nothing, None

    def block(row) -> tuple[int, DenseMatrix]:
        values = np.zeros((BLOCK_ROWS, width))
        for at, vector in row["rows"]:
            values[at] = vector
        return row["block"], DenseMatrix(BLOCK_ROWS, width, values.ravel(order="F"))

    at = F.col("position") - 1
    centred = F.zip_with("vector", F.lit(sums), lambda x, total: (x * n - total) / n)
    blocks = (fit.select(F.floor(at / BLOCK_ROWS).alias("block"), (at % BLOCK_ROWS).alias("at"),
                         centred.alias("centred"))
              .groupBy("block").agg(F.collect_list(F.struct("at", "centred")).alias("rows"))
              .rdd.map(block))
    n_blocks = math.ceil(n / BLOCK_ROWS)
    variances, axes = np.linalg.eigh(_scatter(_tall(blocks, n_blocks, width), n_blocks) / n)
    varied = variances > variances[-1] * width * np.finfo(float).eps
    total = variances.sum()
    variances, axes = (x[..., varied][..., ::-1][..., :components] for x in (variances, axes))
    if not len(variances):
        return nothing, None

    whitened = _project(blocks, n_blocks, axes / np.sqrt(variances))
    entries = whitened.flatMap(lambda b: [
        (b[0] * BLOCK_ROWS + i + 1, row) for i, row in enumerate(b[1].toArray().tolist())])
    (spark.createDataFrame(entries, "position long, whitened array<double>")
     .write.parquet(f"{target}/whitened"))
    covariance = _scatter(_tall(whitened, n_blocks, len(variances)), n_blocks) / n
    fitted = Whitening(n, sums, variances.tolist(), (variances / total).tolist(),
                       float(np.abs(covariance - np.eye(len(variances))).max()))
    out = fit.join(spark.read.parquet(f"{target}/whitened"), "position")
    return out.select(F.col("vector").alias(vector_col), "whitened"), fitted
