"""Quote feed: parsing socket lines, sliding-window reports and a recoverable sink.

A line is ``code,trade_time,market,currency,volume,price``. It is well formed
when, split on ',' with trailing empty fields dropped, it has exactly six
fields and the trimmed price is a finite decimal greater than 0. Windows run
on the receive time ``recv_ts``.

The window transforms take any DataFrame of lines, batch or streaming; the
streaming jobs add a watermark so window state is dropped once it can no
longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklytics.functions.strings import decimal_or_null, integer_or_null, split_fields
from sparklytics.functions.times import parse_compact_time

PARSED_COLUMNS = ["recv_ts", "code", "trade_time", "market", "currency", "volume", "price"]


def quote_fields(lines: DataFrame) -> DataFrame:
    """Each line split into ``fields``, with its ``price`` where that is a finite number above 0."""
    fields = split_fields(F.col("line"), ",")
    price = decimal_or_null(F.trim(F.try_element_at(fields, F.lit(6))))
    return lines.select("recv_ts", "line", fields.alias("fields"),
                        F.when(price > 0, price).alias("price"))


def _field(i: int) -> Column:
    return F.try_element_at("fields", F.lit(i))


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Well-formed lines only, typed: code as written, other fields trimmed.

    ``market_as_written`` keeps the untrimmed market field for reports keyed on it.
    """
    good = quote_fields(lines).where((F.size("fields") == 6) & F.col("price").isNotNull())
    return good.select(
        "recv_ts", _field(1).alias("code"),
        parse_compact_time(F.trim(_field(2))).alias("trade_time"),
        F.trim(_field(3)).alias("market"), F.trim(_field(4)).alias("currency"),
        integer_or_null(F.trim(_field(5))).alias("volume"),
        "price", _field(3).alias("market_as_written"))


def hourly_quality(lines: DataFrame) -> DataFrame:
    """Lines by hour of arrival (UTC) and status, and the longest delay of usable trades.

    The first status that applies counts: 'empty' (white space only), 'fields' (not six),
    'price' (not a finite number above 0), 'time' (no valid trade time), else 'ok'.
    """
    traded = parse_compact_time(F.trim(_field(2)))
    status = (F.when(F.col("line").rlike(r"^\s*\z"), "empty").when(F.size("fields") != 6, "fields")
              .when(F.col("price").isNull(), "price").when(traded.isNull(), "time").otherwise("ok"))
    arrived = F.col("recv_ts").cast("timestamp")
    delay = (F.unix_micros(arrived) - F.unix_micros(traded)) / 1e6
    return (quote_fields(lines).select(F.window(arrived, "1 hour")["start"].alias("hour_start"),
                                       status.alias("status"), delay.alias("delay"))
            .groupBy("hour_start", "status")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max(F.when(F.col("status") == "ok", F.col("delay"))).alias("max_delay_s")))


def _windowed(parsed: DataFrame, key: str, window: str, slide: str,
              aggs: dict) -> DataFrame:
    w = F.window("recv_ts", window, slide)
    grouped = parsed.groupBy(w.alias("w"), key).agg(*[a.alias(n) for n, a in aggs.items()])
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), key, *aggs)


def window_extrema(parsed: DataFrame, window: str = "30 seconds",
                   slide: str = "10 seconds") -> DataFrame:
    """Max and min price per code in each sliding window."""
    return _windowed(parsed, "code", window, slide,
                     {"max_price": F.max("price"), "min_price": F.min("price")})


def volatility_alerts(parsed: DataFrame, threshold: float = 0.3, window: str = "30 seconds",
                      slide: str = "10 seconds") -> DataFrame:
    """Codes whose (max - min) / min within a window exceeds ``threshold``.

    One aggregate gives both extremes, so no join of a max stream with a min
    stream is needed.
    """
    ext = window_extrema(parsed, window, slide)
    ratio = (F.col("max_price") - F.col("min_price")) / F.col("min_price")
    return ext.withColumn("ratio", ratio).where(F.col("ratio") > F.lit(threshold))


def window_totals(parsed: DataFrame, window: str = "30 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    """Number of well-formed lines and sum of prices per market field and window."""
    keyed = parsed.select("recv_ts", F.col("market_as_written").alias("market"), "price")
    return _windowed(keyed, "market", window, slide,
                     {"n_lines": F.count(F.lit(1)), "price_sum": F.sum("price")})


# --------------------------------------------------------------------------- streaming jobs

def start_sink(lines: DataFrame, out_dir: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append parsed quotes to a Parquet folder; the checkpoint and the sink's own
    log make a restart continue without gaps or duplicates."""
    writer = (parse_quotes(lines).select(*PARSED_COLUMNS).writeStream.format("parquet")
              .outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_quality_report(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Store the hourly quality of each micro-batch under its batch id.

    Counts of several batches can be added up, so lines that arrive late change their own
    hour, however old, and no state is kept. A replayed batch overwrites itself.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_quality(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quality_report(spark, out_dir: str) -> DataFrame:
    """The hourly quality over all micro-batches so far."""
    return spark.read.parquet(out_dir).groupBy("hour_start", "status").agg(
        F.sum("n_lines").alias("n_lines"), F.max("max_delay_s").alias("max_delay_s"))


def start_windowed_report(lines: DataFrame, report, out_dir: str, checkpoint: str,
                          watermark: str = "10 minutes", key: str = "code",
                          available_now: bool = True) -> StreamingQuery:
    """Run a window report in update mode; each micro-batch's changed rows are
    written under its batch id (a replayed batch overwrites itself). The
    watermark bounds the window state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    stream = report(parse_quotes(lines).withWatermark("recv_ts", watermark))
    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_window_rows(spark, out_dir: str, key: str) -> DataFrame:
    """Final value of every (window, key) from an update-mode report folder."""
    rows = spark.read.parquet(out_dir)
    last = Window.partitionBy("window_start", key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__r", F.row_number().over(last)).where("__r = 1") \
        .drop("__r", "batch_id")
