"""Named Parquet tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast wall-clock (``TIMESTAMP_NTZ``) columns to session-zone timestamps.

    Watermarks and ``window`` need ``TIMESTAMP``; the session zone is UTC.
    """
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            out = out.withColumn(field.name, F.col(field.name).cast("timestamp"))
    return out


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
