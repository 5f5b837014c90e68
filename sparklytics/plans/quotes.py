"""Batch reports over quote lines (the same transforms the streaming jobs run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.times import epoch_seconds, parse_compact_time
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table
from sparklytics.streaming import quotes


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines", ["recv_ts", "line"])


def quote_window_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.window_extrema(quotes.parse_quotes(quote_lines(spark, data_dir)))


def quote_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.volatility_alerts(quotes.parse_quotes(quote_lines(spark, data_dir)))


def quote_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.window_totals(quotes.parse_quotes(quote_lines(spark, data_dir)))


def trade_times(lines: DataFrame) -> DataFrame:
    """Field 2 of each line with at least two fields, parsed strictly (no trimming)."""
    f = F.split("line", ",", -1)
    raw = F.try_element_at(f, F.lit(2))
    return (lines.where(F.size(f) >= 2)
            .select("recv_ts", raw.alias("raw_time"))
            .withColumn("trade_ts", parse_compact_time(F.col("raw_time")))
            .withColumn("epoch_s", epoch_seconds("trade_ts")))


def quote_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_times(quote_lines(spark, data_dir))


# DuckDB form of the well-formed-line rule.
_PARSED = r"""
l AS (SELECT recv_ts, line, STRING_SPLIT(line, ',') AS parts FROM quote_lines),
f AS (SELECT recv_ts,
             CASE WHEN LEN(parts) = 1 THEN parts
                  ELSE parts[1:COALESCE(LIST_MAX(LIST_TRANSFORM(GENERATE_SERIES(1, LEN(parts)),
                                  lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)] END AS f
      FROM l),
q AS (SELECT recv_ts, f[1] AS code, f[3] AS market, TRY_CAST(TRIM(f[6], ' ') AS DOUBLE) AS price
      FROM f WHERE LEN(f) = 6
        AND REGEXP_FULL_MATCH(TRIM(f[6], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(TRIM(f[6], ' ') AS DOUBLE) > 0),
w AS (SELECT q.*, s.ws AS window_start, s.ws + INTERVAL 30 SECOND AS window_end FROM q,
      LATERAL (SELECT TIME_BUCKET(INTERVAL 10 SECOND, q.recv_ts) - INTERVAL 10 SECOND * k AS ws
               FROM RANGE(0, 3) t(k)) s
      WHERE q.recv_ts < s.ws + INTERVAL 30 SECOND)"""

WINDOW_EXTREMA_SQL = f"""WITH {_PARSED}
SELECT window_start, window_end, code, MAX(price) AS max_price, MIN(price) AS min_price
FROM w GROUP BY window_start, window_end, code"""

VOLATILITY_SQL = f"""WITH {_PARSED},
e AS (SELECT window_start, window_end, code, MAX(price) AS max_price, MIN(price) AS min_price
      FROM w GROUP BY window_start, window_end, code)
SELECT *, (max_price - min_price) / min_price AS ratio FROM e
WHERE (max_price - min_price) / min_price > 0.3"""

WINDOW_TOTALS_SQL = f"""WITH {_PARSED}
SELECT window_start, window_end, market, COUNT(*) AS n_lines, SUM(price) AS price_sum
FROM w GROUP BY window_start, window_end, market"""

TIME_PARSE_SQL = r"""
WITH f AS (SELECT recv_ts, STRING_SPLIT(line, ',') AS f FROM quote_lines)
SELECT recv_ts, f[2] AS raw_time,
       CASE WHEN REGEXP_FULL_MATCH(f[2], '[0-9]{14}')
            THEN TRY_STRPTIME(f[2], '%Y%m%d%H%M%S')::TIMESTAMPTZ END AS trade_ts,
       CASE WHEN REGEXP_FULL_MATCH(f[2], '[0-9]{14}')
            THEN EPOCH(TRY_STRPTIME(f[2], '%Y%m%d%H%M%S'))::BIGINT END AS epoch_s
FROM f WHERE LEN(f) >= 2
"""


QUALITY_SQL = r"""
WITH l AS (SELECT recv_ts, line, STRING_SPLIT(line, ',') AS parts FROM quote_lines),
f AS (SELECT recv_ts, line,
             CASE WHEN LEN(parts) = 1 THEN parts
                  ELSE parts[1:COALESCE(LIST_MAX(LIST_TRANSFORM(GENERATE_SERIES(1, LEN(parts)),
                                  lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)] END AS f
      FROM l),
t AS (SELECT *, TRIM(f[6], ' ') AS price, TRIM(f[2], ' ') AS traded FROM f),
s AS (SELECT recv_ts, CASE WHEN REGEXP_FULL_MATCH(traded, '[0-9]{14}')
                           THEN TRY_STRPTIME(traded, '%Y%m%d%H%M%S') END AS traded,
             CASE WHEN REGEXP_FULL_MATCH(line, '\s*') THEN 'empty' WHEN LEN(f) <> 6 THEN 'fields'
                  WHEN NOT REGEXP_FULL_MATCH(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       OR COALESCE(TRY_CAST(price AS DOUBLE), 0) <= 0 THEN 'price' END AS fault
      FROM t),
r AS (SELECT *, COALESCE(fault, CASE WHEN traded IS NULL THEN 'time' ELSE 'ok' END) AS status FROM s)
SELECT DATE_TRUNC('hour', recv_ts) AS hour_start, status, COUNT(*) AS n_lines,
       MAX(CASE WHEN status = 'ok' THEN EPOCH_US(recv_ts) - EPOCH_US(traded) END) / 1e6 AS max_delay_s
FROM r GROUP BY ALL
"""


def daily_bars(lines: DataFrame) -> DataFrame:
    """Open, high, low and close, volume and average price per code, currency and UTC day.

    Lines that were sent twice count once; prices without a volume do not
    enter the average.
    """
    trades = quotes.parse_quotes(lines.dropDuplicates(["recv_ts", "line"])).where(
        F.col("trade_time").isNotNull())
    moment = F.struct("trade_time", "recv_ts", "price")
    volume = F.sum("volume")
    spent = F.sum(F.col("price") * F.col("volume"))
    return (trades.withColumns({"code": F.upper(F.trim("code")),
                                "trade_date": F.to_date("trade_time")})
            .groupBy("code", "currency", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min(moment)["price"].alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(moment)["price"].alias("close"), volume.alias("volume"),
                 F.when(volume != 0, spent / volume).alias("avg_price")))


def quote_daily_bars(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    target = out_path or work_path(spark, "quote-bars")
    daily_bars(quote_lines(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)
