"""Jobs over the visit log (name, gender, stay_time in minutes).

* dwell-time report: total stay per female visitor above a threshold, in SQL
* stay-time range query over a registered view
* per-gender row counts exported as JSON lines
* secondary sort: name ascending, stay time descending, with global positions
* Kolmogorov-Smirnov statistic and kernel density of stay times
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.operators import stats
from sparklytics.operators.ordering import global_positions
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table

VISIT_COLUMNS = ["name", "gender", "stay_time"]


def read_visit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV visit log, types inferred, columns named by position.

    White space inside fields is kept as written.
    """
    raw = spark.read.csv(path, header=False, inferSchema=True,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return raw.toDF(*VISIT_COLUMNS)


def write_visit_csv(visits: DataFrame, path: str) -> None:
    """Write visits as headerless CSV, keeping leading and trailing spaces."""
    (visits.select(*VISIT_COLUMNS).write.mode("overwrite")
     .csv(path, header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


DWELL_TIME_QUERY = """
SELECT name, SUM(stay_time) AS stay_time
FROM visits
WHERE gender = 'female'
GROUP BY name
"""


def dwell_time_report(spark: SparkSession, csv_path: str, threshold: int = 120) -> DataFrame:
    """Total stay per female visitor, kept when at or above ``threshold`` minutes.

    The gender test is exact ('Female' or ' female' do not match); a null name
    is a group of its own, and a group whose stay times are all null has a null
    total and drops out. One partial and one final aggregate, a single shuffle.
    """
    read_visit_csv(spark, csv_path).createOrReplaceTempView("visits")
    totals = spark.sql(DWELL_TIME_QUERY)
    return totals.where(F.col("stay_time") >= F.lit(threshold)).select(
        "name", F.col("stay_time").cast("bigint").alias("stay_time"))


# Expected dwell-time result, for checking against the visit_log table.
DWELL_TIME_SQL = """
SELECT name, CAST(SUM(stay_time) AS BIGINT) AS stay_time
FROM visit_log WHERE gender = 'female'
GROUP BY name HAVING SUM(stay_time) >= 120
"""


def stay_between(spark: SparkSession, visits: DataFrame, low: int = 13,
                 high: int = 19) -> DataFrame:
    """Visits whose stay time lies in [low, high], via SQL over a registered view."""
    visits.createOrReplaceTempView("visit_log_view")
    return spark.sql(
        "SELECT name, gender, stay_time FROM visit_log_view "
        "WHERE stay_time BETWEEN :low AND :high",
        args={"low": low, "high": high})


def visit_stay_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_between(spark, read_table(spark, data_dir, "visit_log", VISIT_COLUMNS))


STAY_BETWEEN_SQL = """
SELECT name, gender, stay_time FROM visit_log WHERE stay_time BETWEEN 13 AND 19
"""


def gender_counts(visits: DataFrame) -> DataFrame:
    """Rows per gender value exactly as stored; null is one group."""
    return visits.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines (replacing earlier output) and read them back."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def visit_gender_counts_export(spark: SparkSession, data_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Count visits per gender and export the counts as JSON lines."""
    counts = gender_counts(read_table(spark, data_dir, "visit_log", ["gender"]))
    target = out_path or work_path(spark, "visit-gender-counts")
    return export_json_lines(counts, target)


GENDER_COUNTS_SQL = """
SELECT gender, COUNT(*) AS n FROM visit_log GROUP BY gender
"""


def secondary_sort(visits: DataFrame) -> DataFrame:
    """Name ascending (nulls last), stay time descending (nulls last), with positions.

    Gender breaks the remaining ties so that reruns give the same positions.

    Positions come from a range-partitioned sort plus per-partition offsets, so
    a visitor with a huge number of rows is spread over several tasks.
    """
    ordered = global_positions(
        visits, [F.col("name").asc_nulls_last(), F.col("stay_time").desc_nulls_last(),
                 F.col("gender").asc_nulls_last()])
    return ordered.select("position", "name", "stay_time", "gender")


def visit_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return secondary_sort(read_table(spark, data_dir, "visit_log", VISIT_COLUMNS))


SECONDARY_SORT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name ASC NULLS LAST, stay_time DESC NULLS LAST,
                               gender ASC NULLS LAST)
       AS BIGINT) AS position, name, stay_time, gender
FROM visit_log
"""


def stay_time_ks(visits: DataFrame,
                 cdf: Callable[[Column], Column] | None = None) -> DataFrame:
    """KS statistic of stay times against ``cdf`` (default exponential, scale 60)."""
    return stats.ks_statistic(visits, "stay_time", cdf or stats.exponential_cdf(60.0))


def ks_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_time_ks(read_table(spark, data_dir, "visit_log", ["stay_time"]))


KS_CUSTOM_SQL = """
WITH v AS (SELECT CAST(stay_time AS DOUBLE) AS x FROM visit_log WHERE stay_time IS NOT NULL),
d AS (SELECT x, COUNT(*) AS c FROM v GROUP BY x),
r AS (SELECT x, c, SUM(c) OVER (ORDER BY x) AS cum, (SELECT COUNT(*) FROM v) AS n FROM d),
f AS (SELECT *, CASE WHEN x >= 0 THEN 1 - EXP(-x / 60.0) ELSE 0 END AS fx FROM r)
SELECT CAST((SELECT COUNT(*) FROM v) AS BIGINT) AS n,
       MAX(GREATEST(fx - (cum - c) / n, cum / n - fx)) AS statistic
FROM f
"""


DEFAULT_DENSITY_POINTS = (0.0, 15.0, 30.0, 60.0, 120.0)


def stay_time_density(visits: DataFrame, points: Sequence[float] = DEFAULT_DENSITY_POINTS,
                      bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of stay times at the given points."""
    return stats.kernel_density(visits, "stay_time", points, bandwidth)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_time_density(read_table(spark, data_dir, "visit_log", ["stay_time"]))


KERNEL_DENSITY_SQL = """
WITH s AS (SELECT CAST(stay_time AS DOUBLE) AS s FROM visit_log WHERE stay_time IS NOT NULL),
p AS (SELECT UNNEST([0.0, 15.0, 30.0, 60.0, 120.0]) AS point)
SELECT p.point, AVG(EXP(-0.5 * ((p.point - s.s) / 3.0) * ((p.point - s.s) / 3.0))
                    / (3.0 * SQRT(2 * PI()))) AS density
FROM p, s GROUP BY p.point
"""
