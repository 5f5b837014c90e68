"""Jobs over CSV exports of annual wholesale customer spend.

Each file starts with the header ``Channel,Region,Fresh,Milk,Grocery,Frozen,
Detergents_Paper,Delicassen`` followed by integer rows. Parsing drops headers
and blank lines and quarantines malformed lines; the jobs then cluster,
scale, summarise, correlate, test and sample the valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.operators import clustering, sampling, stats
from sparklytics.session import reliable_checkpoint, work_path
from sparklytics.sources.delimited import parse_integer_csv
from sparklytics.sources.tables import read_table

# Output names of the eight header fields, in header order.
WHOLESALE_COLUMNS = ["channel", "region", "fresh", "milk", "grocery", "frozen",
                     "detergents_paper", "delicassen"]
SPEND_COLUMNS = WHOLESALE_COLUMNS[2:]
ROW_COLUMNS = ["file_name"] + WHOLESALE_COLUMNS

# Default sampling fractions per region.
REGION_FRACTIONS = {1.0: 0.1, 2.0: 0.6, 3.0: 0.3}


def parse_lines(lines: DataFrame, header_marker: str = "Channel") -> tuple[DataFrame, DataFrame]:
    return parse_integer_csv(lines, WHOLESALE_COLUMNS, header_marker)


def wholesale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "wholesale_lines", ["file_name", "line"])
    return parse_lines(lines)[0]


def wholesale_csv_scan(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "wholesale_lines", ["file_name", "line"])
    good, bad = parse_lines(lines)
    bad.write.mode("overwrite").parquet(quarantine_path or work_path(spark, "wholesale-bad"))
    return good


# The valid rows as SQL; other checks build on this view.
VALID_ROWS_SQL = """
WITH l AS (SELECT file_name, line,
                  LIST_TRANSFORM(STRING_SPLIT(line, ','), lambda x: TRIM(x, ' ')) AS f
           FROM wholesale_lines
           WHERE NOT CONTAINS(line, 'Channel') AND TRIM(line, ' ') <> '')
SELECT file_name,
       CAST(f[1] AS DOUBLE) AS channel, CAST(f[2] AS DOUBLE) AS region,
       CAST(f[3] AS DOUBLE) AS fresh, CAST(f[4] AS DOUBLE) AS milk,
       CAST(f[5] AS DOUBLE) AS grocery, CAST(f[6] AS DOUBLE) AS frozen,
       CAST(f[7] AS DOUBLE) AS detergents_paper, CAST(f[8] AS DOUBLE) AS delicassen
FROM l
WHERE LEN(f) = 8 AND LIST_BOOL_AND(LIST_TRANSFORM(f, lambda x: REGEXP_FULL_MATCH(x, '-?[0-9]+')))
"""

WHOLESALE_SCAN_SQL = VALID_ROWS_SQL


def points(rows: DataFrame) -> DataFrame:
    return rows.withColumn("point", F.array(*[F.col(c) for c in WHOLESALE_COLUMNS]))


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 2, iterations: int = 20,
               seed: int = 42) -> DataFrame:
    return clustering.kmeans_with_sizes(points(wholesale_rows(spark, data_dir)), k, iterations,
                                        seed)


def _fitted_centres(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    pts = points(wholesale_rows(spark, data_dir))
    centres = clustering.collect_centres(kmeans_fit(spark, data_dir))
    return pts, centres


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre and squared distance for every valid row."""
    pts, centres = _fitted_centres(spark, data_dir)
    return clustering.assign(pts, centres).select("file_name", "point", "cluster", "distance")


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, centres = _fitted_centres(spark, data_dir)
    return clustering.cost(pts, centres)


def segmentation(rows: DataFrame, k: int = 8, iterations: int = 30, train_share: float = 0.7,
                 seed: int = 42, report_path: str | None = None) -> DataFrame:
    """Fit k-means on a seeded share of the rows and assign every row a cluster."""
    flagged = reliable_checkpoint(
        points(rows).withColumn("in_train", F.rand(seed) < F.lit(train_share)))
    centres = clustering.fit_kmeans_centres(flagged.where("in_train"), k, iterations, seed)
    out = clustering.assign(flagged, centres)
    if report_path is not None:
        held = clustering.cost(flagged.where(~F.col("in_train")), centres)
        held.write.mode("overwrite").json(report_path)
    return out.select(*ROW_COLUMNS, "cluster", "in_train")


def wholesale_segmentation(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "wholesale_lines", ["file_name", "line"])
    good, bad = parse_lines(lines)
    base = out_path or work_path(spark, "wholesale-segmentation")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return segmentation(good, report_path=f"{base}/held_out_cost")


def scaling_stats(rows: DataFrame, columns=SPEND_COLUMNS) -> DataFrame:
    """Fitted mean and sample standard deviation per column (one row per column)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("mean"),
                 F.col(f"{c}__s").alias("std")) for c in columns])).alias("s")).select("s.*")


def standard_scale(rows: DataFrame, with_mean: bool = False,
                   columns=SPEND_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(scaled rows, fitted statistics); a zero deviation scales to 0."""
    fitted = scaling_stats(rows, columns)
    s = {r["column"]: (r["mean"], r["std"]) for r in fitted.collect()}
    scaled = []
    for c in columns:
        mean, sd = s[c]
        x = F.col(c) - F.lit(mean) if with_mean else F.col(c)
        scaled.append(F.when(F.lit(sd) == 0, F.lit(0.0)).otherwise(x / F.lit(sd))
                      if sd is not None else F.lit(None).cast("double"))
    return rows.select("file_name", F.array(*scaled).alias("scaled")), fitted


def standard_scale_job(spark: SparkSession, data_dir: str, with_mean: bool = False,
                       stats_path: str | None = None) -> DataFrame:
    scaled, fitted = standard_scale(wholesale_rows(spark, data_dir), with_mean)
    fitted.write.mode("overwrite").parquet(stats_path or work_path(spark, "scaler-stats"))
    return scaled


STANDARD_SCALE_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
s AS (SELECT STDDEV_SAMP(fresh) AS s1, STDDEV_SAMP(milk) AS s2, STDDEV_SAMP(grocery) AS s3,
             STDDEV_SAMP(frozen) AS s4, STDDEV_SAMP(detergents_paper) AS s5,
             STDDEV_SAMP(delicassen) AS s6 FROM v)
SELECT file_name, [CASE WHEN s1 = 0 THEN 0 ELSE fresh / s1 END,
                   CASE WHEN s2 = 0 THEN 0 ELSE milk / s2 END,
                   CASE WHEN s3 = 0 THEN 0 ELSE grocery / s3 END,
                   CASE WHEN s4 = 0 THEN 0 ELSE frozen / s4 END,
                   CASE WHEN s5 = 0 THEN 0 ELSE detergents_paper / s5 END,
                   CASE WHEN s6 = 0 THEN 0 ELSE delicassen / s6 END] AS scaled
FROM v, s
"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_summary(wholesale_rows(spark, data_dir), WHOLESALE_COLUMNS)


COLUMN_SUMMARY_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
u AS (UNPIVOT v ON channel, region, fresh, milk, grocery, frozen, detergents_paper, delicassen
      INTO NAME col VALUE x)
SELECT CAST(CASE col WHEN 'channel' THEN 0 WHEN 'region' THEN 1 WHEN 'fresh' THEN 2
            WHEN 'milk' THEN 3 WHEN 'grocery' THEN 4 WHEN 'frozen' THEN 5
            WHEN 'detergents_paper' THEN 6 ELSE 7 END AS INTEGER) AS dim,
       AVG(x) AS mean, VAR_SAMP(x) AS variance, COUNT(*) FILTER (WHERE x <> 0) AS num_nonzeros
FROM u GROUP BY col
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(wholesale_rows(spark, data_dir), SPEND_COLUMNS)


def _corr_matrix_sql() -> str:
    parts = []
    for i, a in enumerate(SPEND_COLUMNS):
        for j, b in enumerate(SPEND_COLUMNS):
            r = f"CORR({a}, {b})"
            if i == j:
                r = f"CASE WHEN STDDEV_SAMP({a}) > 0 THEN 1.0 END"
            parts.append(f"SELECT CAST({i} AS INTEGER) AS i, CAST({j} AS INTEGER) AS j, "
                         f"{r} AS r FROM v")
    return f"WITH v AS ({VALID_ROWS_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_matrix_sql()


def chisq_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chisq_independence(wholesale_rows(spark, data_dir), "channel", "region")


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.stratified_sample(wholesale_rows(spark, data_dir), "region",
                                      REGION_FRACTIONS, seed)


def stratified_sample_exact(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = wholesale_rows(spark, data_dir)
    return sampling.stratified_sample_exact(rows, "region", REGION_FRACTIONS, seed,
                                            ROW_COLUMNS).select(*ROW_COLUMNS)
