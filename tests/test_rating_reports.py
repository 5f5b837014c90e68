from datetime import datetime

import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.plans import orders, quotes
from sparklytics.plans import rating_reports as R


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", [
    (orders.join_orders_customers, orders.JOIN_ORDERS_CUSTOMERS_SQL),
    (R.subtract_ratings, R.SUBTRACT_RATINGS_SQL), (R.genre_yearly_ratings, R.GENRE_YEARLY_SQL)])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_files_with_double_colons(spark, tmp_path):
    lines = ["1::2::3.5::4", "1::2::::4", "1::2::3", "1::2::3::4::5", "x::2::3::4", "1::2::3.5::4"]
    for name, content in (("r", lines), ("m", ["7::A: \"b\" :: c ", "8::é"])):
        (tmp_path / name).write_text("\n".join(content) + "\n")
    got = R.load_rating_files(spark, str(tmp_path / "r"), str(tmp_path / "m"), str(tmp_path / "o"))
    assert [tuple(r) for r in got.collect()] == [(1, 2, 3.5, 4)] * 2
    assert {r.value for r in spark.read.text(str(tmp_path / "o/quarantine")).collect()} == set(lines[1:5])
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "o/movies")).collect()} == {
        (7, "A: \"b\" :: c "), (8, "é")}


def test_chart_lines(spark):
    ratings = spark.createDataFrame([(1, 7, 4.0, 0), (2, 7, 3.25, 0), (1, 8, 5.0, 0)],
                                    "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(7, "😀"), (8, "x" * 70)], "movie_id long, title string")
    got = {(r.section, r.position): r.line for r in R.chart_lines(ratings, movies, 1).collect()}
    assert got == {
        (0, 1): "Got 3 ratings from 2 users on 2 movies.",
        (1, 1): " 1: " + " " * 58 + "😀---->    2", (1, 2): " 2: " + "x" * 70 + "---->    1",
        (2, 1): " 1: " + "x" * 70 + "----> 5.00", (2, 2): " 2: " + " " * 58 + "😀----> 3.63",
        (3, 1): " 1: " + " " * 58 + "😀----> 3.63"}


def test_latest_rating_wins(spark):
    history = spark.createDataFrame([(1, 1, 2.0, 100), (1, 2, 3.0, 100), (1, 2, None, 900)],
                                    "user_id long, movie_id long, rating double, ts long")
    feed = spark.createDataFrame([(1, 1, 4.0, 50), (1, 2, 1.0, 100), (1, 2, 2.0, 100)],
                                 "user_id long, movie_id long, rating double, s long") \
        .selectExpr("user_id", "movie_id", "rating", "timestamp_seconds(s) as ts")
    got = {(r.movie_id, r.rating, r.source) for r in R.latest_ratings(history, feed).collect()}
    assert got == {(1, 2.0, "batch"), (2, 2.0, "feed")}


def test_daily_bars(spark):
    day = "20260302"
    lines = [(0, f"a,{day}100000,m,C,10,2"), (0, f"a,{day}100000,m,C,10,2"), (1, f" A ,{day}090000,m,C,,3"),
             (2, f"A,{day}110000,m,C,30,1"), (3, "A,bad,m,C,30,9")]
    df = spark.createDataFrame(lines, "s long, line string").selectExpr(
        "timestamp_seconds(s) as recv_ts", "line")
    assert [tuple(r) for r in quotes.daily_bars(df).collect()] == [
        ("A", "C", datetime(2026, 3, 2).date(), 3, 3.0, 3.0, 1.0, 1.0, 40, 1.25)]
