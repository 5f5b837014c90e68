"""Jobs over per-security figures from a relational source.

Features are four logs: log10 of the current amount and natural logs of the
yearly turnover, the average business price and the business frequency; a
feature is undefined where its figure is missing or not positive. The
segmentation job fits k-means on the rows whose features are all defined and
labels every row.

The source is a database table reached over JDBC when the caller supplies a
connection (``sources.jdbc``); without one the jobs read the same table from
a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.arrays import unit_scale
from sparklytics.operators import clustering, stats
from sparklytics.session import reliable_checkpoint, work_path
from sparklytics.sources.jdbc import read_jdbc_table, write_jdbc_table
from sparklytics.sources.tables import read_table

SECURITY_COLUMNS = ["stock_code", "current_amount_billion", "business_amount_year_billion",
                    "turnover_year", "avg_business_price", "business_freq_100"]
FEATURES = ["log_amount", "log_turnover", "log_price", "log_freq"]


def read_securities(spark: SparkSession, data_dir: str | None = None,
                    jdbc: dict | None = None) -> DataFrame:
    """The securities table: over JDBC when ``jdbc`` holds url/table (and optional
    partitioning), else from ``data_dir``. Only the six columns are read."""
    if jdbc is not None:
        opts = dict(jdbc)
        return read_jdbc_table(spark, opts.pop("url"), opts.pop("table", "securities"),
                               SECURITY_COLUMNS, **opts)
    return read_table(spark, data_dir, "securities", SECURITY_COLUMNS)


def securities_jdbc_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_securities(spark, data_dir)


SECURITIES_READ_SQL = """
SELECT stock_code, current_amount_billion, business_amount_year_billion, turnover_year,
       avg_business_price, business_freq_100 FROM securities
"""


def _positive_log(c: str, base10: bool = False):
    x = F.col(c).cast("double")
    return F.when(x > 0, F.log10(x) if base10 else F.log(x))


def log_features(df: DataFrame) -> DataFrame:
    return df.select(
        "stock_code",
        _positive_log("current_amount_billion", True).alias("log_amount"),
        _positive_log("turnover_year").alias("log_turnover"),
        _positive_log("avg_business_price").alias("log_price"),
        _positive_log("business_freq_100").alias("log_freq"))


def log_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_features(read_securities(spark, data_dir))


LOG_FEATURES_SQL = """
SELECT stock_code,
       CASE WHEN current_amount_billion > 0 THEN LOG10(current_amount_billion) END AS log_amount,
       CASE WHEN turnover_year > 0 THEN LN(turnover_year) END AS log_turnover,
       CASE WHEN avg_business_price > 0 THEN LN(avg_business_price) END AS log_price,
       CASE WHEN business_freq_100 > 0 THEN LN(business_freq_100) END AS log_freq
FROM securities
"""


def feature_points(df: DataFrame) -> DataFrame:
    """Rows whose four features are all defined, with ``point`` = the feature array."""
    feats = log_features(df)
    defined = F.lit(True)
    for c in FEATURES:
        defined = defined & F.col(c).isNotNull()
    return feats.where(defined).withColumn("point", F.array(*FEATURES))


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = feature_points(read_securities(spark, data_dir))
    return pts.select("stock_code", unit_scale("point").alias("features"))


NORMALIZE_SQL = f"""
WITH f AS ({LOG_FEATURES_SQL}),
d AS (SELECT stock_code, [log_amount, log_turnover, log_price, log_freq] AS p FROM f
      WHERE log_amount IS NOT NULL AND log_turnover IS NOT NULL AND log_price IS NOT NULL
        AND log_freq IS NOT NULL),
n AS (SELECT stock_code, p, SQRT(LIST_SUM(LIST_TRANSFORM(p, lambda x: x * x))) AS norm FROM d)
SELECT stock_code, CASE WHEN norm = 0 THEN p ELSE LIST_TRANSFORM(p, lambda x: x / norm) END
       AS features FROM n
"""


def correlation(spark: SparkSession, data_dir: str, method: str = "pearson") -> DataFrame:
    return stats.correlation(read_securities(spark, data_dir), "current_amount_billion",
                             "business_amount_year_billion", method)


CORRELATION_SQL = """
SELECT 'pearson' AS method, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(current_amount_billion) > 0
                 AND STDDEV_SAMP(business_amount_year_billion) > 0
            THEN CORR(current_amount_billion, business_amount_year_billion) END AS r
FROM securities
WHERE current_amount_billion IS NOT NULL AND business_amount_year_billion IS NOT NULL
"""


def kmeans_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """k-means cost for k = 2..20 (30 iterations) on the defined feature points."""
    pts = feature_points(read_securities(spark, data_dir)).select("point")
    return clustering.cost_sweep(pts, range(2, 21), 30, seed)


def gaussian_mixture(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    pts = feature_points(read_securities(spark, data_dir)).select("point")
    return clustering.gaussian_mixture(pts, 2, seed, 0.01, 100)


def segment(df: DataFrame, k: int = 6, iterations: int = 30, train_share: float = 1.0,
            seed: int = 42) -> DataFrame:
    """(stock_code, cluster) for every row; rows with an undefined feature get null."""
    feats = log_features(df).withColumn("point", F.array(*FEATURES))
    defined = F.lit(True)
    for c in FEATURES:
        defined = defined & F.col(c).isNotNull()
    feats = reliable_checkpoint(feats.withColumn("__ok", defined))
    train = feats.where("__ok")
    if train_share < 1.0:
        train = train.where(F.rand(seed) < F.lit(train_share))
    centres = clustering.fit_kmeans_centres(train, k, iterations, seed)
    cluster, _ = clustering.nearest(F.col("point"), centres)
    return feats.select("stock_code", F.when(F.col("__ok"), cluster).alias("cluster"))


def securities_segmentation(spark: SparkSession, data_dir: str, jdbc: dict | None = None,
                            out_path: str | None = None) -> DataFrame:
    """Read, featurise, fit, label; report sizes and store the labels.

    With ``jdbc`` the labels go to the database table ``jdbc['out_table']``;
    otherwise to a folder.
    """
    source = {k: v for k, v in (jdbc or {}).items() if k != "out_table"} or None
    labels = segment(read_securities(spark, data_dir, source))
    base = out_path or work_path(spark, "securities-segmentation")
    labels.groupBy("cluster").count().write.mode("overwrite").json(f"{base}/sizes")
    if jdbc is not None:
        write_jdbc_table(labels, jdbc["url"], jdbc.get("out_table", "security_clusters"),
                         connection=jdbc.get("connection"),
                         column_types="stock_code VARCHAR(64)")
        return labels
    labels.write.mode("overwrite").parquet(f"{base}/labels")
    return spark.read.parquet(f"{base}/labels")


def table_preview(spark: SparkSession, data_dir: str, table: str = "securities") -> DataFrame:
    """Column names and SQL types of a source table in declared order."""
    schema = read_table(spark, data_dir, table).schema
    rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position INT, name STRING, type STRING")


TABLE_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER () AS INTEGER) AS position, column_name AS name,
       CASE column_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP'
            WHEN 'DOUBLE[]' THEN 'ARRAY<DOUBLE>' ELSE column_type END AS type
FROM (DESCRIBE securities)
"""
