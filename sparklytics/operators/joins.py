"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.session import reliable_checkpoint


def frequent_keys(counts: DataFrame, key: str, count_col: str, most: int | None = None) -> DataFrame:
    """Keys that hold more than one ``most``-th of all rows, of which there are fewer than ``most``.

    ``counts`` has one row for each key. Unless given, ``most`` is the number of shuffle
    partitions, so that the keys are those with more than a partition's fair share.
    """
    most = most or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    return counts.where(F.col(count_col) * most > total).select(key)


def join_frequent(rows: DataFrame, table: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """Inner join in which rows with ``frequent`` keys stay where they are.

    ``table`` has at most a few rows for each key. Its rows for frequent keys, of which
    ``frequent_keys`` bounds the number, are broadcast; all others meet in a shuffle.
    """
    frequent = F.broadcast(reliable_checkpoint(frequent))
    hot = rows.join(F.broadcast(table.join(frequent, key, "left_semi")), key)
    return hot.unionByName(rows.join(frequent, key, "left_anti").join(table, key))
