"""Jobs that combine ratings with other sources, load them from text, or report on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.strings import decimal_or_null, integer_or_null
from sparklytics.plans import ratings as jobs
from sparklytics.plans.feed import feed_records
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table

NO_GENRE = "(no genres listed)"


# --------------------------------------------------------------------------- without leaks

def subtract(ratings: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose user, movie and rating do not occur in ``others``, as often as they occur.

    Null ratings are equal to each other.
    """
    keys = ["user_id", "movie_id", "rating"]
    other = others.select(*keys).distinct().toDF(*[f"__{k}" for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return ratings.join(other, same, "left_anti")


def subtract_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that do not occur among the test ratings."""
    rows = jobs.ratings(spark, data_dir)
    return subtract(rows, rows.where(F.pmod("ts", F.lit(10)) >= 8))


SUBTRACT_RATINGS_SQL = """
SELECT * FROM ratings r WHERE NOT EXISTS (
  SELECT 1 FROM ratings t WHERE t.ts % 10 >= 8 AND t.user_id = r.user_id
     AND t.movie_id = r.movie_id AND t.rating IS NOT DISTINCT FROM r.rating)
"""


# --------------------------------------------------------------------------- current ratings

def latest_ratings(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie; at equal times the feed, then the larger wins.

    ``history`` has epoch seconds ``ts``, or is an earlier result of this function.
    """
    def candidates(rows: DataFrame, time: Column, source: Column) -> DataFrame:
        return rows.where(F.col("rating").isNotNull()).select(
            "user_id", "movie_id", F.struct(time.cast("timestamp").alias("rated_at"),
                                            source.alias("source"), "rating").alias("c"))
    merged = "rated_at" in history.columns
    # 'feed' sorts after 'batch'.
    both = candidates(history, F.col("rated_at") if merged else F.timestamp_seconds("ts"),
                      F.col("source") if merged else F.lit("batch")).unionByName(
        candidates(feed, F.col("ts"), F.lit("feed")))
    return both.groupBy("user_id", "movie_id").agg(F.max("c").alias("c")).select(
        "user_id", "movie_id", "c.rating", "c.rated_at", "c.source")


def current_ratings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    merged = latest_ratings(jobs.ratings(spark, data_dir), feed_records(spark, data_dir))
    target = out_path or work_path(spark, "current-ratings")
    merged.write.parquet(target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------- genres by year

def genre_years(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating of each genre in each year (UTC)."""
    named = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != ""))
    genres = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(NO_GENRE)))
    listed = movies.select("movie_id", F.coalesce(genres, F.array(F.lit(NO_GENRE))).alias("genres"))
    year = F.year(F.timestamp_seconds("ts")).alias("year")
    rows = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", year)
    return (rows.join(listed, "movie_id").select("user_id", "rating", "year",
                                                 F.explode("genres").alias("genre"))
            .groupBy("genre", "year")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating")))


def genre_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_years(jobs.ratings(spark, data_dir),
                       read_table(spark, data_dir, "movies", ["movie_id", "genres"]))


GENRE_YEARLY_SQL = f"""
WITH g AS (SELECT movie_id, UNNEST(CASE WHEN LEN(l) > 0 THEN l ELSE ['{NO_GENRE}'] END) AS genre
           FROM (SELECT movie_id, LIST_DISTINCT(LIST_FILTER(STRING_SPLIT(COALESCE(genres, ''), '|'),
                                                            lambda x: x <> '')) AS l FROM movies))
SELECT genre, CAST(YEAR(TO_TIMESTAMP(ts)) AS INTEGER) AS year, COUNT(*) AS n_ratings,
       COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM ratings JOIN g USING (movie_id) WHERE rating IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------- text files

def load_rating_files(spark: SparkSession, ratings_path: str, movies_path: str, out_path: str
                      ) -> DataFrame:
    """Ratings and catalogue from text files with ``::`` between fields.

    Both become typed tables below ``out_path``. Rating lines without exactly
    four fields of the right kinds go to ``quarantine`` as they are.
    """
    lines = spark.read.text(ratings_path)
    fields = F.split("value", "::", -1)
    user, movie, ts = (integer_or_null(F.get(fields, F.lit(i))) for i in (0, 1, 3))
    typed = lines.select("value", user.alias("user_id"), movie.alias("movie_id"),
                         decimal_or_null(F.get(fields, F.lit(2))).alias("rating"), ts.alias("ts"),
                         F.size(fields).alias("__n"))
    good = (F.col("__n") == 4)
    for name in jobs.RATING_COLUMNS:
        good = good & F.col(name).isNotNull()
    typed.where(good).select(*jobs.RATING_COLUMNS).write.parquet(f"{out_path}/ratings")
    typed.where(~good).select("value").write.text(f"{out_path}/quarantine")
    entry = F.split("value", "::", 2)
    spark.read.text(movies_path).select(
        integer_or_null(F.get(entry, F.lit(0))).alias("movie_id"),
        F.get(entry, F.lit(1)).alias("title")).write.parquet(f"{out_path}/movies")
    return spark.read.parquet(f"{out_path}/ratings")


# --------------------------------------------------------------------------- charts

def padded(text: Column, width: int) -> Column:
    """Spaces on the left up to ``width`` UTF-16 units; longer text is not cut."""
    beyond = F.length(F.regexp_replace(text, r"[^\x{10000}-\x{10FFFF}]", ""))
    missing = F.greatest(F.lit(width) - F.length(text) - beyond, F.lit(0))
    return F.concat(F.repeat(F.lit(" "), missing), text)


def chart_lines(ratings: DataFrame, movies: DataFrame, supported: int = 1000) -> DataFrame:
    """The size of the data and three top-ten charts as lines of fixed-width columns."""
    def chart(section: int, rows: DataFrame, value: Column) -> DataFrame:
        line = F.concat(padded(F.col("position").cast("string"), 2), F.lit(": "),
                        padded(F.col("title"), 60), F.lit("---->"), padded(value.cast("string"), 5))
        return rows.select(F.lit(section).alias("section"), "position", line.alias("line"))

    mean = F.round(F.round("mean_rating", 9).cast("decimal(18,9)"), 2)
    size = jobs.profile(ratings).select(
        F.lit(0).alias("section"), F.lit(1).alias("position"),
        F.format_string("Got %d ratings from %d users on %d movies.",
                        "n_ratings", "n_users", "n_movies").alias("line"))
    return (size.unionByName(chart(1, jobs.most_rated(ratings, movies), F.col("n_ratings")))
            .unionByName(chart(2, jobs.best_rated(ratings, movies), mean))
            .unionByName(chart(3, jobs.best_rated(ratings, movies, 10, supported), mean)))


def movie_charts_report(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        supported: int = 1000) -> DataFrame:
    """Write the charts as text, with the number of movies above ``supported`` ratings."""
    rows, movies = jobs.ratings(spark, data_dir), jobs.movies(spark, data_dir)
    base = out_path or work_path(spark, "movie-charts")
    chart_lines(rows, movies, supported).write.parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    # At most 31 lines.
    lines.coalesce(1).sortWithinPartitions("section", "position").select("line") \
        .write.text(f"{base}/report")
    jobs.movie_stats(rows).where(F.col("n_ratings") > supported).agg(
        F.count(F.lit(1)).alias("movies")).write.json(f"{base}/supported")
    return lines
