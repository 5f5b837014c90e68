"""Wide-column cell tables as DataFrames: newest versions and matched-only merges.

A cell table has ``row_key, family, qualifier, value, ts``. Plain Parquet has
no row-level update, so a merge returns a new snapshot: every input cell
unchanged plus one new version per updated row, written to a fresh location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.functions.strings import is_integer_text

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]


def newest_versions(cells: DataFrame, family: str) -> DataFrame:
    """One row per (row_key, qualifier) of ``family``: value and ts of the latest version.

    Versions with equal ts are copies of one cell, so ``max_by`` is exact. The
    aggregate is partial before the shuffle.
    """
    fam = cells.where(F.col("family") == F.lit(family))
    return fam.groupBy("row_key", "qualifier").agg(
        F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts"))


def newest_cell(cells: DataFrame, family: str, qualifier: str, value_name: str) -> DataFrame:
    """Latest value of one column ``family:qualifier`` per row key."""
    one = cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    return one.groupBy("row_key").agg(F.max_by("value", "ts").alias(value_name))


def add_to_integer_cells(target: DataFrame, increments: DataFrame, run_ts: int,
                         family: str = "cf", qualifier: str = "cid"
                         ) -> tuple[DataFrame, DataFrame]:
    """Add per-key integer increments to the newest ``family:qualifier`` cell.

    ``increments`` has ``row_key`` and ``delta BIGINT`` (at most one row per
    key; callers sum duplicates first). A key matches when the target has any
    cell with that row key; matched keys whose current value is missing or not
    an integer text are quarantined. Returns (new snapshot, quarantine).
    """
    keys = target.select("row_key").distinct()
    current = newest_cell(target, family, qualifier, "current")
    matched = increments.join(keys, "row_key", "left_semi").join(current, "row_key", "left")
    ok = is_integer_text(F.col("current")) & F.col("current").try_cast("bigint").isNotNull() \
        & F.col("delta").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    added = matched.where(ok).select(
        "row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        (F.col("current").try_cast("bigint") + F.col("delta")).cast("string").alias("value"),
        F.lit(run_ts).cast("bigint").alias("ts"))
    quarantine = matched.where(~ok).select("row_key", "current", "delta")
    return target.select(*CELL_COLUMNS).unionByName(added), quarantine


def integer_increments(source_cells: DataFrame, family: str = "cf",
                       qualifier: str = "cid") -> tuple[DataFrame, DataFrame]:
    """Newest source values that are integer texts, as (row_key, delta); plus rejects."""
    newest = newest_cell(source_cells, family, qualifier, "value")
    ok = F.coalesce(is_integer_text("value") & F.col("value").try_cast("bigint").isNotNull(),
                    F.lit(False))
    good = newest.where(ok).select("row_key", F.col("value").try_cast("bigint").alias("delta"))
    return good, newest.where(~ok)
