"""Streaming jobs on small landing folders, stopped and started again between deliveries."""

from datetime import datetime, timedelta

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.plans import quotes as reports
from sparklytics.streaming import quotes
from sparklytics.streaming.sources import file_stream

MESSAGES = "topic string, kafka_partition int, kafka_offset long, value string, ts timestamp"
START = datetime(2026, 3, 2, 10)


def deliver(parts, landing, start):
    for part in parts:
        part.write.mode("append").parquet(landing)
        start().awaitTermination()


def test_quality_report_equals_the_batch_result(spark, tmp_path):
    for folder in (SMALL, ODD):
        lines = reports.quote_lines(spark, folder)
        base = str(tmp_path / folder.split("/")[-1])
        # Later lines first: the second delivery changes hours that were already reported.
        parts = [lines.where("hour(recv_ts) >= 5"), lines.where("hour(recv_ts) < 5"), lines.limit(0)]
        deliver(parts, f"{base}/in", lambda: quotes.start_quality_report(
            file_stream(spark, f"{base}/in", lines.schema), f"{base}/out", f"{base}/checkpoint"))
        assert_same_rows(quotes.read_quality_report(spark, f"{base}/out").selectExpr(
            "cast(hour_start as timestamp_ntz)", "status", "n_lines", "max_delay_s"),
            duck_rows(folder, reports.QUALITY_SQL))


def test_each_status(spark):
    # Quote lines made up for the test.
    lines = {" \t ": "empty", "": "empty", "a,b": "fields", ",,,,,,": "fields",
             "c,20260302100000,m,x,1,2,3": "fields", "c,20260302100000,m,x,1,NaN": "price",
             "c,bad,m,x,1,0": "price", "c,20260230100000,m,x,1,5": "time", "c,,m,x,1,5": "time",
             "c, 20260302095958 ,m,x,1, 5 ,": "ok"}
    for line, status in lines.items():
        df = spark.createDataFrame([(START + timedelta(minutes=59, milliseconds=500), line)], "recv_ts timestamp, line string")
        row, = quotes.hourly_quality(df).collect()
        assert (row.hour_start, row.status, row.n_lines) == (START, status, 1)
        assert row.max_delay_s == (3542.5 if status == "ok" else None)


def test_windowed_report_keeps_the_latest_rows(spark, tmp_path):
    lines = reports.quote_lines(spark, SMALL)
    middle = lines.selectExpr("percentile_approx(recv_ts, 0.5)").first()[0]
    parts = [lines.where(lines.recv_ts <= middle), lines.where(lines.recv_ts > middle)]
    deliver([p.selectExpr("cast(recv_ts as timestamp)", "line") for p in parts], str(tmp_path / "in"),
            lambda: quotes.start_windowed_report(
                file_stream(spark, str(tmp_path / "in"), "recv_ts timestamp, line string"),
                quotes.window_extrema, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    found = quotes.latest_window_rows(spark, str(tmp_path / "out"), "code")
    assert_same_rows(found.selectExpr("cast(window_start as timestamp_ntz)", "cast(window_end as timestamp_ntz)",
                                      "code", "max_price", "min_price"),
                     duck_rows(SMALL, reports.WINDOW_EXTREMA_SQL))
