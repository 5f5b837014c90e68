"""Typed rows from delimited text lines, with a quarantine for malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.functions.strings import INTEGER_TEXT


def parse_integer_csv(lines: DataFrame, names: Sequence[str], header_marker: str = "Channel",
                      line_col: str = "line", keep: Sequence[str] = ("file_name",)
                      ) -> tuple[DataFrame, DataFrame]:
    """Split comma-separated lines of base-10 integers into double columns.

    Lines containing ``header_marker`` are headers and dropped, as are empty or
    all-space lines. Other lines are split on every comma (empty fields are
    kept, so fields never shift), each field trimmed of spaces; a line is valid
    when it has exactly ``len(names)`` fields that are all integers.
    Returns (valid rows, quarantined lines with their kept columns and raw text).
    """
    k = len(names)
    body = lines.where(~F.col(line_col).contains(header_marker)
                       & (F.trim(F.col(line_col)) != ""))
    fields = F.transform(F.split(F.col(line_col), ",", -1), lambda x: F.trim(x))
    with_f = body.withColumn("__f", fields)
    all_int = F.forall(F.col("__f"), lambda x: x.rlike(INTEGER_TEXT))
    valid = (F.size("__f") == k) & all_int
    good = with_f.where(valid).select(
        *keep, *[F.try_element_at(F.col("__f"), F.lit(i + 1)).try_cast("double").alias(n) for i, n in enumerate(names)])
    bad = with_f.where(~valid).select(*keep, F.col(line_col).alias("raw"))
    return good, bad
