"""Jobs over account movements (a catalog table) and the account cell store.

* newest version of each cell of one column family
* per-name totals folded from a starting value
* per-name co-grouping of movements and stored cid values
* bulk load of CSV fields into numbered rows of cells
* matched-only merges that add movements to stored integer cells
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.strings import split_fields
from sparklytics.operators.cells import (
    CELL_COLUMNS, add_to_integer_cells, integer_increments, newest_versions,
)
from sparklytics.operators.ordering import global_positions
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_cells", CELL_COLUMNS)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts", ["name", "account"])


def cell_family_scan(spark: SparkSession, data_dir: str, family: str = "cf") -> DataFrame:
    return newest_versions(cells(spark, data_dir), family)


CELL_FAMILY_SCAN_SQL = """
SELECT row_key, qualifier, ARG_MAX(value, ts) AS value, MAX(ts) AS ts
FROM account_cells WHERE family = 'cf' GROUP BY row_key, qualifier
"""


def fold_totals(df: DataFrame, zero: int = 2) -> DataFrame:
    """zero + the sum of each name's movements (added once per name)."""
    named = df.where(F.col("name").isNotNull())
    return named.groupBy("name").agg(
        (F.lit(zero).cast("bigint") + F.coalesce(F.sum(F.col("account").cast("bigint")),
                                                 F.lit(0).cast("bigint"))).alias("total"))


def account_fold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_totals(accounts(spark, data_dir))


FOLD_TOTALS_SQL = """
SELECT name, CAST(2 + COALESCE(SUM(account), 0) AS BIGINT) AS total
FROM accounts WHERE name IS NOT NULL GROUP BY name
"""


def cogroup_accounts(acc: DataFrame, cell_table: DataFrame) -> DataFrame:
    """Per key on either side: sorted movement values and sorted cf:cid texts.

    Each side is aggregated to one row per key before the full outer join, so
    the join moves one row per key, never the raw rows.
    """
    left = acc.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.sort_array(F.collect_list("account")).alias("accounts"))
    is_cid = (F.col("family") == "cf") & (F.col("qualifier") == "cid")
    right = cell_table.groupBy(F.col("row_key").alias("name")).agg(
        F.sort_array(F.collect_list(F.when(is_cid, F.col("value")))).alias("cids"))
    joined = left.join(right, "name", "full_outer")
    return joined.select(
        "name",
        F.coalesce("accounts", F.array().cast("array<int>")).alias("accounts"),
        F.coalesce("cids", F.array().cast("array<string>")).alias("cids"))


def account_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cogroup_accounts(accounts(spark, data_dir), cells(spark, data_dir))


ACCOUNT_COGROUP_SQL = """
WITH a AS (SELECT name, LIST(account ORDER BY account) FILTER (WHERE account IS NOT NULL) AS accounts
           FROM accounts WHERE name IS NOT NULL GROUP BY name),
c AS (SELECT row_key AS name,
             LIST(value ORDER BY value) FILTER (WHERE family = 'cf' AND qualifier = 'cid') AS cids
      FROM account_cells GROUP BY row_key)
SELECT COALESCE(a.name, c.name) AS name,
       COALESCE(a.accounts, CAST([] AS INTEGER[])) AS accounts,
       COALESCE(c.cids, CAST([] AS VARCHAR[])) AS cids
FROM a FULL OUTER JOIN c ON a.name = c.name
"""


# --------------------------------------------------------------------------- bulk load

def numbered_field_cells(lines: DataFrame, order: list, prefix: str = "row",
                         family: str = "info",
                         qualifiers: tuple[str, ...] = ("c11", "c12", "c13", "c14")
                         ) -> tuple[DataFrame, DataFrame]:
    """Cells from the first fields of comma-separated lines, under numbered row keys.

    Lines with fewer fields than qualifiers are skipped (and returned second).
    Numbering follows ``order`` over the whole input, computed with
    range-partitioned positions rather than a single-task window.
    """
    k = len(qualifiers)
    with_fields = lines.withColumn("__f", split_fields(F.col("line"), ","))
    keep = with_fields.where(F.size("__f") >= k)
    skipped = with_fields.where(F.size("__f") < k).drop("__f")
    numbered = global_positions(keep, order, "__pos")
    cells_out = numbered.select(
        F.concat(F.lit(prefix), (F.col("__pos") - 1).cast("string")).alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"),
                                     F.try_element_at(F.col("__f"), F.lit(i + 1)).alias("value"))
                            for i, q in enumerate(qualifiers)])).alias("c"))
    out = cells_out.select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value",
                           F.lit(0).cast("bigint").alias("ts"))
    return out, skipped


def recreate_cell_table(df: DataFrame, path: str) -> DataFrame:
    """Drop and recreate a cell table at ``path`` (partitioned by family), then read it."""
    df.write.mode("overwrite").partitionBy("family").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*CELL_COLUMNS)


def cells_bulk_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the first four fields of each quote line as cells c11..c14 of rows row0, row1, ..."""
    lines = read_table(spark, data_dir, "quote_lines", ["recv_ts", "line"])
    loaded, skipped = numbered_field_cells(lines, [F.col("recv_ts"), F.col("line")])
    base = out_path or work_path(spark, "cells-bulk-load")
    skipped.write.mode("overwrite").parquet(f"{base}/skipped")
    return recreate_cell_table(loaded, f"{base}/table")


CELLS_BULK_LOAD_SQL = """
WITH l AS (SELECT recv_ts, line, STRING_SPLIT(line, ',') AS parts FROM quote_lines),
f AS (SELECT recv_ts, line,
             CASE WHEN LEN(parts) = 1 THEN parts
                  ELSE parts[1:COALESCE(LIST_MAX(LIST_TRANSFORM(GENERATE_SERIES(1, LEN(parts)),
                                  lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)] END AS f
      FROM l),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY recv_ts, line) - 1 AS i FROM f WHERE LEN(f) >= 4)
SELECT 'row' || CAST(i AS VARCHAR) AS row_key, 'info' AS family, q.qualifier,
       f[q.k] AS value, CAST(0 AS BIGINT) AS ts
FROM n, (VALUES ('c11', 1), ('c12', 2), ('c13', 3), ('c14', 4)) AS q(qualifier, k)
"""


# --------------------------------------------------------------------------- merges

def account_sums(acc: DataFrame) -> DataFrame:
    """Per-name 64-bit sums of non-null movements (duplicate names summed first)."""
    return (acc.where(F.col("name").isNotNull() & F.col("account").isNotNull())
            .groupBy(F.col("name").alias("row_key"))
            .agg(F.sum(F.col("account").cast("bigint")).alias("delta")))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot (never over the table being read) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*CELL_COLUMNS)


def merge_accounts_into_cells(spark: SparkSession, accounts_table: str, cell_table: DataFrame,
                              run_ts: int, out_path: str) -> DataFrame:
    """Add each catalog account name's summed movements to its cf:cid cell.

    Only row keys already present are updated (never inserted); matched rows
    whose cid is missing or not an integer are quarantined next to the snapshot.
    """
    sums = account_sums(spark.table(accounts_table))
    snapshot, quarantine = add_to_integer_cells(cell_table, sums, run_ts)
    quarantine.write.mode("errorifexists").parquet(f"{out_path}/quarantine")
    return write_snapshot(snapshot, f"{out_path}/snapshot")


def next_version_ts(cell_table: DataFrame) -> int:
    """A version stamp later than every cell (largest ts plus one)."""
    latest = cell_table.agg(F.max("ts").alias("m")).first()["m"]
    return 0 if latest is None else int(latest) + 1


def cells_merge_from_accounts(spark: SparkSession, data_dir: str,
                              out_path: str | None = None) -> DataFrame:
    """Whole merge job with the accounts table registered in the catalog."""
    accounts(spark, data_dir).createOrReplaceTempView("accounts")
    target = cells(spark, data_dir)
    base = out_path or work_path(spark, "cells-merge-accounts")
    return merge_accounts_into_cells(spark, "accounts", target, next_version_ts(target), base)


MERGE_FROM_ACCOUNTS_SQL = """
WITH s AS (SELECT name AS row_key, SUM(CAST(account AS BIGINT)) AS delta FROM accounts
           WHERE name IS NOT NULL AND account IS NOT NULL GROUP BY name),
k AS (SELECT DISTINCT row_key FROM account_cells),
c AS (SELECT row_key, ARG_MAX(value, ts) AS cur FROM account_cells
      WHERE family = 'cf' AND qualifier = 'cid' GROUP BY row_key),
t AS (SELECT MAX(ts) + 1 AS run_ts FROM account_cells)
SELECT row_key, family, qualifier, value, ts FROM account_cells
UNION ALL
SELECT s.row_key, 'cf', 'cid', CAST(CAST(c.cur AS BIGINT) + s.delta AS VARCHAR), t.run_ts
FROM s JOIN k ON s.row_key = k.row_key JOIN c ON s.row_key = c.row_key, t
WHERE REGEXP_FULL_MATCH(c.cur, '-?[0-9]+') AND TRY_CAST(c.cur AS BIGINT) IS NOT NULL
"""


def merge_cells(target: DataFrame, source: DataFrame, run_ts: int,
                out_path: str) -> DataFrame:
    """Add source cf:cid integers to target cf:cid cells for keys in both tables."""
    increments, rejected = integer_increments(source)
    snapshot, quarantine = add_to_integer_cells(target, increments, run_ts)
    rejected.write.mode("errorifexists").parquet(f"{out_path}/rejected_source")
    quarantine.write.mode("errorifexists").parquet(f"{out_path}/quarantine")
    return write_snapshot(snapshot, f"{out_path}/snapshot")
