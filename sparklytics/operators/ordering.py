"""Global ordering operators that stay distributed.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves the
whole table into one task. The operators here instead range-partition the
data, count each partition, turn the small per-partition table into offsets
and add those offsets back, so every task handles only its own slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklytics.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[Column | str],
                     position_col: str = "position") -> DataFrame:
    """Add a 1-based position in the global order given by ``order``.

    Rows tied on every order column take consecutive positions in an
    unspecified order. The sorted table is checkpointed once so that the
    partition counts and the numbered rows come from the same physical sort,
    even if tasks are re-run.
    """
    tie = "__tie"
    mid = "__mid"
    sorted_df = (df.withColumn(tie, F.monotonically_increasing_id())
                 .orderBy(*_as_columns(order), F.col(tie))
                 .withColumn(mid, F.monotonically_increasing_id())
                 .drop(tie))
    sorted_df = reliable_checkpoint(sorted_df)
    part = F.shiftrightunsigned(F.col(mid), _LOCAL_BITS)
    counts = sorted_df.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: small and bounded by the partition count.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    numbered = (sorted_df.join(F.broadcast(offsets), part == F.col("__part"))
                .withColumn(position_col,
                            F.col("__offset") + F.col(mid).bitwiseAND(F.lit(_LOCAL_MASK)) + 1)
                .drop("__part", "__offset", mid))
    return numbered


def running_totals(df: DataFrame, order: Sequence[Column | str],
                   sums: Sequence[str], suffix: str = "_cum",
                   position_col: str | None = None) -> DataFrame:
    """Inclusive running sums of ``sums`` in the global order ``order``.

    Meant for tables already reduced to one row per distinct order key
    (thresholds, distinct values); each row gets ``<col><suffix>`` totals of
    itself and every earlier row, and optionally its 1-based position.
    """
    numbered = global_positions(df, order, "__pos")
    part = F.floor((F.col("__pos") - 1) / F.lit(1 << 20)).alias("__blk")
    blocked = numbered.withColumn("__blk", part)
    block_totals = blocked.groupBy("__blk").agg(*[F.sum(c).alias(f"__bt_{c}") for c in sums])
    before = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of 2^20 positions: small, bounded by rows / 2^20.
    block_offsets = block_totals.select(
        "__blk", *[F.coalesce(F.sum(f"__bt_{c}").over(before), F.lit(0)).alias(f"__bo_{c}")
                   for c in sums])
    within = Window.partitionBy("__blk").orderBy("__pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(F.broadcast(block_offsets), "__blk")
    for c in sums:
        out = out.withColumn(f"{c}{suffix}", F.col(f"__bo_{c}") + F.sum(c).over(within))
    if position_col is not None:
        out = out.withColumnRenamed("__pos", position_col)
    return out.drop("__blk", "__pos", *[f"__bo_{c}" for c in sums])


def top_k(df: DataFrame, k: int, order: Sequence[Column | str],
          position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions.

    Runs as a take-ordered plan: each task keeps its own best ``k`` and only
    those reach the final merge.
    """
    cols = _as_columns(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(position_col,
                           F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int,
                    order: Sequence[Column | str],
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_as_columns(order))
    return (df.withColumn(position_col, F.row_number().over(w).cast("int"))
            .where(F.col(position_col) <= k))
