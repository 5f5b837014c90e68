"""Isotonic regression over ranges of x, without bringing points to the Spark driver.

Neighbouring blocks in the wrong order always belong to one block of the solution, so they can
be pooled in any order. Each round numbers the blocks and pools within ranges of neighbours;
the next one shifts the ranges by half, until no two neighbours are in the wrong order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklytics.operators.ordering import global_positions
from sparklytics.session import reliable_checkpoint

BLOCKS_A_RANGE = 1 << 17
POINTS_A_BUCKET = 1 << 16


def pooled(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where the blocks begin after pooling all neighbours whose means fall."""
    begin: list[int] = []
    total: list[float] = []
    count: list[int] = []
    for i, (t, n) in enumerate(zip(totals.tolist(), counts.tolist())):
        at = i
        while total and total[-1] * n >= t * count[-1]:
            at, t, n = begin.pop(), t + total.pop(), n + count.pop()
        begin.append(at)
        total.append(t)
        count.append(n)
    return np.array(begin)


def _pool_range(number: int, blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("first")
    totals, counts = blocks["total"].to_numpy(), blocks["n"].to_numpy()
    begin = pooled(totals, counts)
    end = np.append(begin[1:], len(blocks)) - 1
    return pa.table({"range": np.full(len(begin), number),
                     "first": blocks["first"].to_numpy()[begin], "last": blocks["last"].to_numpy()[end],
                     "total": np.add.reduceat(totals, begin), "n": np.add.reduceat(counts, begin)})


def _in_order(blocks: DataFrame) -> bool:
    """Whether means rise from each range to the next; within ranges they do after pooling."""
    mean = (F.col("total") / F.col("n")).alias("mean")
    ends = blocks.groupBy("range").agg(F.min(F.struct("first", mean)).alias("low"),
                                       F.max(F.struct("last", mean)).alias("high"))
    above = ends.select((F.col("low.first") - 1).alias("at"), F.col("low.mean").alias("next"))
    return ends.join(above, F.col("at") == F.col("high.last")).where("next <= high.mean").isEmpty()


def isotonic_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """The non-decreasing function of ``x`` with the least squared error from ``y``.

    One row for each different ``x``: ``x``, the number ``n`` of its points, and the value
    ``fitted``. Points without a ``y`` do not count.
    """
    values = reliable_checkpoint(global_positions(
        points.groupBy(F.col(x).alias("x")).agg(F.sum(F.col(y).cast("double")).alias("total"),
                                                F.count(y).alias("n")).where("n > 0"), ["x"]))
    blocks = values.select(F.col("position").alias("first"), F.col("position").alias("last"),
                           "total", "n")
    shift, done = 0, False
    while not done:
        numbered = global_positions(blocks, ["first"], "number")
        blocks = reliable_checkpoint(
            numbered.groupBy(F.floor((F.col("number") + shift) / BLOCKS_A_RANGE).alias("range"))
            .applyInArrow(lambda key, part: _pool_range(key[0].as_py(), part),
                          "range long, first long, last long, total double, n long"))
        done = _in_order(blocks)
        shift = BLOCKS_A_RANGE // 2 - shift
        blocks = blocks.drop("range")

    # Every point takes the value of the last block that begins at or before it, bucket by bucket.
    bucket = F.floor(F.col("position") / POINTS_A_BUCKET)
    begin, end = (F.floor(F.col(c) / POINTS_A_BUCKET) for c in ("first", "last"))
    begins = blocks.select(
        F.explode(F.sequence(begin, end)).alias("bucket"),
        F.greatest("first", F.col("bucket") * POINTS_A_BUCKET).alias("position"),
        (F.col("total") / F.col("n")).alias("fitted"))
    both = values.select(bucket.alias("bucket"), "position", "x", "n").unionByName(
        begins, allowMissingColumns=True)
    order = Window.partitionBy("bucket").orderBy("position", F.col("fitted").asc_nulls_last())
    return (both.withColumn("fitted", F.last("fitted", ignorenulls=True).over(order))
            .where("n is not null").select("x", "n", "fitted"))
