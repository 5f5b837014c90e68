"""Small hand-written inputs with hand-written results. All values are made up."""

import math

import pytest

from sparklytics.functions.strings import decimal_or_null, integer_or_null
from sparklytics.operators import stats, supervised
from sparklytics.plans import events, people, quotes, ratings, securities
from sparklytics.streaming import feed as feed_jobs
from sparklytics.streaming.sources import file_stream


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_numbers_hold_nothing_else(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1e400",), ("1.5",)], "t string")
    assert rows(df.select(integer_or_null("t"), decimal_or_null("t"))) == [
        (12, 12.0), (None, None), (None, None), (None, 1.5)]


def test_json_properties_are_strict(spark):
    texts = ['{"k": 1}', "{'k': 1}", '{"k": 1} x', '{"k": 1}, {"k": 2}', '{"K": 1}', '{"k": "1"}',
             '{"k": 1.5}', '{"a": {"k": 3}, "k": 2}', "[]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, props string")
    got = [r[1] for r in sorted(rows(df.select("i", events.json_integer_field("props", "k"))))]
    assert got == [1, None, None, None, None, None, None, 2, None, None, None]


def test_trade_time_needs_two_fields_even_if_empty(spark):
    df = spark.createDataFrame([("a,",), ("a",), ("a,20260302013000",)], "line string") \
        .selectExpr("timestamp'2026-03-02' as recv_ts", "line")
    assert sorted(r[1] for r in rows(quotes.trade_times(df))) == ["", "20260302013000"]


def test_unseen_class_counts_as_an_error(spark):
    train = spark.createDataFrame([(5.0,), (7.0,)], "label double")
    test = spark.createDataFrame([(7.0,), (9.0,)], "label double")
    _, (mapped,), _ = supervised.index_labels(train, [test])
    assert sorted(rows(mapped)) == [(-1.0,), (1.0,)]


def test_sample_depends_on_rows_only(spark):
    df = spark.range(5000).selectExpr("id % 4000 as user_id", "id % 7 as movie_id",
                                      "double(id % 5) as rating", "id % 4000 as ts")
    samples = [sorted(rows(ratings.sample_rows(df.repartition(n), 0.1))) for n in (1, 3, 8)]
    assert samples[0] == samples[1] == samples[2] and 390 < len(samples[0]) < 610


def test_large_totals_do_not_overflow(spark):
    df = spark.range(8).selectExpr("id % 2 as a", "id % 4 as b")
    assert rows(stats.chisq_independence(df, "a", "b"))[0][0] == pytest.approx(8.0)


def test_people_with_missing_parts(spark):
    lines = ['{"name": "A\\u00e9", "age": 3, "address": {"city": "X", "zip": 1}}', '  {"age": null} ',
             '{"address": {}}', '{"address": null, "tags": ["t"]}', '{"name": "B"} x', '{"name"', "5", " "]
    good, bad, schema = people.parse_people(
        spark.createDataFrame([(x,) for x in lines], "line string"))
    got = [(r.name, r.age, r.address and tuple(r.address)) for r in good.collect()]
    assert got == [("Aé", 3, ("X", None)), (None, None, None), (None, None, (None, None)),
                   (None, None, None)]
    assert sorted(rows(bad)) == [("5",), ('{"name"',), ('{"name": "B"} x',)]
    assert "tags" in schema and "zip" in schema


def test_late_messages_stay_and_replays_add_nothing(spark, tmp_path):
    def deliver(messages):
        spark.createDataFrame(messages, "topic string, kafka_partition int, kafka_offset long, "
                              "value string, hour int").selectExpr(
            "topic", "kafka_partition", "kafka_offset", "value",
            "timestamp'2026-03-02 12:00:00' + make_interval(0, 0, 0, 0, hour) as ts") \
            .write.mode("append").parquet(str(tmp_path / "landing"))
        schema = spark.read.parquet(str(tmp_path / "landing")).schema
        feed_jobs.start_ingest(file_stream(spark, str(tmp_path / "landing"), schema),
                               str(tmp_path / "history"), str(tmp_path / "bad"),
                               str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((r.kafka_offset, r.user_id) for r in
                      feed_jobs.read_history(spark, str(tmp_path / "history")).collect())

    first = [("t", 0, 1, "1::1::5", 0), ("t", 0, 2, "2::1::5", 0)]
    assert deliver(first) == [(1, 1), (2, 2)]
    assert deliver([("t", 0, 3, "3::1::5", -11), first[1]]) == [(1, 1), (2, 2), (3, 3)]
    assert deliver(first) == [(1, 1), (2, 2), (3, 3)]


def test_jdbc_labels_get_the_connection(spark, monkeypatch, tmp_path):
    seen = {}
    labels = spark.createDataFrame([("a", 1)], "stock_code string, cluster int")
    monkeypatch.setattr(securities, "read_securities", lambda s, d, jdbc: seen.update(read=jdbc))
    monkeypatch.setattr(securities, "segment", lambda df: labels)
    monkeypatch.setattr(securities, "write_jdbc_table",
                        lambda df, url, table, **options: seen.update(table=table, **options))
    connection = {"user": "made-up"}
    securities.securities_segmentation(
        spark, "", {"url": "u", "out_table": "o", "connection": connection}, str(tmp_path))
    assert seen["read"] == {"url": "u", "connection": connection}
    assert (seen["table"], seen["connection"]) == ("o", connection)
