"""Relational database tables over JDBC, read in parallel ranges and written back.

Connection settings (URL, user, password, driver) always come from the
caller. The column list is pushed into the query text so the database only
ships the projected columns; a numeric partition column with bounds splits
the read into ``num_partitions`` range queries that run in parallel tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def projected_query(table: str, columns: Sequence[str], where: str | None = None) -> str:
    """A derived-table expression selecting only ``columns`` (usable as ``dbtable``)."""
    cols = ", ".join(columns)
    cond = f" WHERE {where}" if where else ""
    return f"(SELECT {cols} FROM {table}{cond}) projected"


def jdbc_options(url: str, table: str, columns: Sequence[str],
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, where: str | None = None,
                 connection: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader options for a projected, optionally range-partitioned table read."""
    opts = {"url": url, "dbtable": projected_query(table, columns, where),
            "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    opts.update(dict(connection or {}))
    return opts


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                    **kwargs) -> DataFrame:
    """Read ``columns`` of ``table``; see ``jdbc_options`` for partitioning."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, columns, **kwargs)).load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                     connection: Mapping[str, str] | None = None,
                     column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table; each task inserts its partition in batches."""
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (connection or {}).items():
        writer = writer.option(key, value)
    writer.save()
