"""Batch jobs over explicit movie ratings and the movie catalogue.

ratings(user_id, movie_id, rating, ts epoch seconds) may hold null ratings,
exact repeats and re-ratings; movies(movie_id, title, genres) is a bounded
catalogue, which Spark broadcasts on its own when it joins it (its size is
known from the scan statistics, and adaptive execution re-checks it at run
time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.times import format_twelve_hour
from sparklytics.operators import stats
from sparklytics.operators.ordering import global_positions, top_k
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", RATING_COLUMNS)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", ["movie_id", "title"])


def rated(df: DataFrame) -> DataFrame:
    return df.where(F.col("rating").isNotNull())


# --------------------------------------------------------------------------- profile

def profile(df: DataFrame) -> DataFrame:
    """Counts of ratings, users and movies; sum, mean, extremes, population variance."""
    r = rated(df)
    return r.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.var_pop("rating").alias("var_rating"))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(ratings(spark, data_dir))


RATINGS_PROFILE_SQL = """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT movie_id) AS n_movies, SUM(rating) AS rating_sum,
       AVG(rating) AS mean_rating, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       VAR_POP(rating) AS var_rating
FROM ratings WHERE rating IS NOT NULL
"""


def modes(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent rating values; ties go to the larger value."""
    counts = rated(df).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, k, [F.col("n").desc(), F.col("rating").desc()])
    return best.select("position", "rating", "n")


def rating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return modes(ratings(spark, data_dir))


RATING_MODES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, rating DESC) AS INTEGER) AS position, rating, n
FROM (SELECT rating, COUNT(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating)
ORDER BY n DESC, rating DESC LIMIT 3
"""


def movie_stats(df: DataFrame) -> DataFrame:
    """Number and mean of non-null ratings per movie id (one partial + final aggregate)."""
    return rated(df).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def mean_rating_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_stats(ratings(spark, data_dir))


MEAN_RATING_BY_MOVIE_SQL = """
SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def most_rated(df: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The n catalogue movies with the most ratings (ties: title, then id, descending)."""
    counts = movie_stats(df).join(catalogue, "movie_id")
    best = top_k(counts, n, [F.col("n_ratings").desc(), F.col("title").desc(),
                             F.col("movie_id").desc()])
    return best.select("position", "movie_id", "title", "n_ratings")


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated(ratings(spark, data_dir), movies(spark, data_dir))


MOST_RATED_SQL = """
WITH c AS (SELECT r.movie_id, m.title, COUNT(*) AS n_ratings
           FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
           WHERE r.rating IS NOT NULL GROUP BY r.movie_id, m.title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, title DESC, movie_id DESC) AS INTEGER)
       AS position, movie_id, title, n_ratings
FROM c ORDER BY position LIMIT 10
"""


def best_rated(df: DataFrame, catalogue: DataFrame, n: int = 10,
               min_count: int | None = None) -> DataFrame:
    """The n highest-mean catalogue movies, optionally among those with more
    than ``min_count`` ratings. Means are compared at 9 decimals."""
    cand = movie_stats(df).join(catalogue, "movie_id")
    if min_count is not None:
        cand = cand.where(F.col("n_ratings") > F.lit(min_count))
    best = top_k(cand, n, [F.round("mean_rating", 9).desc(), F.col("title").desc(),
                           F.col("movie_id").desc()])
    cols = ["position", "movie_id", "title", "mean_rating"]
    return best.select(*(cols + (["n_ratings"] if min_count is not None else [])))


def best_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_rated(ratings(spark, data_dir), movies(spark, data_dir))


def best_rated_supported(spark: SparkSession, data_dir: str, min_count: int = 1000) -> DataFrame:
    return best_rated(ratings(spark, data_dir), movies(spark, data_dir), 10, min_count)


BEST_RATED_SQL = """
WITH c AS (SELECT r.movie_id, m.title, AVG(r.rating) AS mean_rating
           FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
           WHERE r.rating IS NOT NULL GROUP BY r.movie_id, m.title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(mean_rating, 9) DESC, title DESC, movie_id DESC)
       AS INTEGER) AS position, movie_id, title, mean_rating
FROM c ORDER BY position LIMIT 10
"""

BEST_RATED_SUPPORTED_SQL = """
WITH c AS (SELECT r.movie_id, m.title, AVG(r.rating) AS mean_rating, COUNT(*) AS n_ratings
           FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
           WHERE r.rating IS NOT NULL GROUP BY r.movie_id, m.title HAVING COUNT(*) > 1000)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(mean_rating, 9) DESC, title DESC, movie_id DESC)
       AS INTEGER) AS position, movie_id, title, mean_rating, n_ratings
FROM c ORDER BY position LIMIT 10
"""


def attach_titles(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every rating row with its catalogue title (null when the id is unknown)."""
    return df.join(catalogue, "movie_id", "left").select(*RATING_COLUMNS, "title")


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_titles(ratings(spark, data_dir), movies(spark, data_dir))


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""


# --------------------------------------------------------------------------- splits

def split_label():
    """'train' for ts mod 10 in 0..5, 'validation' for 6..7, 'test' for 8..9."""
    digit = F.pmod(F.col("ts"), F.lit(10))
    return (F.when(digit < 6, "train").when(digit < 8, "validation").otherwise("test"))


def time_split(df: DataFrame) -> DataFrame:
    return rated(df).withColumn("split", split_label())


def write_splits(split: DataFrame, path: str) -> DataFrame:
    """Write the sets as separate tables (one folder per split) and read them back."""
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    back = split.sparkSession.read.parquet(path)
    return back.select(*RATING_COLUMNS, F.col("split").cast("string").alias("split"))


def ratings_time_split(spark: SparkSession, data_dir: str,
                       out_path: str | None = None) -> DataFrame:
    target = out_path or work_path(spark, "ratings-split")
    return write_splits(time_split(ratings(spark, data_dir)), target)


TIME_SPLIT_SQL = """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END
       AS split
FROM ratings WHERE rating IS NOT NULL
"""


def split_part(df: DataFrame, *names: str) -> DataFrame:
    return time_split(df).where(F.col("split").isin(*names)).drop("split")


def most_active_user(df: DataFrame) -> int:
    """The user with the most positive ratings (smallest id on ties)."""
    row = (df.where(F.col("rating") > 0).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("user_id")).first())
    if row is None:
        raise ValueError("no user has a positive rating")
    return int(row["user_id"])


def with_personal_ratings(df: DataFrame, user: int) -> DataFrame:
    """Training rows of other users plus every positive rating of ``user``.

    Fails when ``user`` has no positive rating.
    """
    personal = df.where((F.col("user_id") == F.lit(user)) & (F.col("rating") > 0))
    if personal.isEmpty():
        raise ValueError(f"user {user} has no positive rating")
    train = split_part(df, "train").where(F.col("user_id") != F.lit(user))
    return train.unionByName(personal.select(*RATING_COLUMNS))


def personal_ratings(spark: SparkSession, data_dir: str, user: int | None = None) -> DataFrame:
    df = ratings(spark, data_dir)
    return with_personal_ratings(df, most_active_user(df) if user is None else user)


PERSONAL_RATINGS_SQL = """
WITH u AS (SELECT user_id FROM ratings WHERE rating > 0 GROUP BY user_id
           ORDER BY COUNT(*) DESC, user_id LIMIT 1)
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE rating IS NOT NULL AND ts % 10 < 6 AND user_id <> (SELECT user_id FROM u)
UNION ALL
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE user_id = (SELECT user_id FROM u) AND rating > 0
"""


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample without replacement that depends on the rows and the seed only.

    Equal rows are counted, and each of them draws from a hash of its values
    and its number, so files may be split in any way.
    """
    draw = F.pmod(F.xxhash64(*df.columns, "__copy", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    each = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), "__n")).alias("__copy"))
    return each.where(draw < fraction).drop("__copy")


def ratings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows(ratings(spark, data_dir))


# --------------------------------------------------------------------------- per user

def rating_lists(df: DataFrame) -> DataFrame:
    """Each user's rated movie ids, ascending with repeats, and their number."""
    return df.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        F.count(F.lit(1)).alias("n"))


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lists(ratings(spark, data_dir))


USER_RATING_LISTS_SQL = """
SELECT user_id, LIST(movie_id ORDER BY movie_id) AS movie_ids, COUNT(*) AS n
FROM ratings GROUP BY user_id
"""


def successions(df: DataFrame) -> DataFrame:
    """Pair each rating with the same user's next one (ts, movie_id, rating nulls first).

    Rows are numbered in one global range-partitioned order, then each row is
    joined to the row one position later; no single task holds a whole user,
    however many ratings that user has.
    """
    order = [F.col("user_id"), F.col("ts"), F.col("movie_id"), F.col("rating").asc_nulls_first()]
    numbered = global_positions(df.select(*RATING_COLUMNS), order, "pos")
    nxt = numbered.select(F.col("user_id").alias("__u"), (F.col("pos") - 1).alias("pos"),
                          F.col("movie_id").alias("next_movie_id"), F.col("ts").alias("next_ts"))
    joined = numbered.join(nxt, "pos").where(F.col("user_id") == F.col("__u"))
    return joined.select("user_id", "movie_id", "ts", "next_movie_id", "next_ts")


def user_rating_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    return successions(ratings(spark, data_dir))


SUCCESSIONS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, ts,
         LEAD(movie_id) OVER w AS next_movie_id, LEAD(ts) OVER w AS next_ts
  FROM ratings
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id, rating NULLS FIRST))
WHERE next_ts IS NOT NULL
"""


def rating_times(df: DataFrame) -> DataFrame:
    return df.select("user_id", "movie_id", "ts", format_twelve_hour("ts").alias("ts_text"))


def rating_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_times(ratings(spark, data_dir))


RATING_TIME_FORMAT_SQL = """
SELECT user_id, movie_id, ts, STRFTIME(TO_TIMESTAMP(ts), '%Y-%m-%d %I:%M:%S') AS ts_text
FROM ratings
"""


def rating_value_goodness(df: DataFrame) -> DataFrame:
    return stats.chisq_goodness(df, "rating")


def chisq_goodness(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_value_goodness(ratings(spark, data_dir))


# --------------------------------------------------------------------------- sparse export

def latest_by_pair(df: DataFrame) -> DataFrame:
    """One rating for each user and movie: the latest, at equal times the larger."""
    return rated(df).groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.struct("ts", "rating")).alias("rating"))


def user_rows(df: DataFrame) -> DataFrame:
    """One sparse row per user: latest rating per (user, movie), ids ascending.

    size is the largest movie id among all entries plus one.
    """
    latest = latest_by_pair(df)
    width = latest.agg((F.max("movie_id") + 1).alias("size"))
    rows = latest.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("e"))
    size = width.first()["size"]
    return rows.select("user_id", F.lit(size).cast("bigint").alias("size"),
                       F.col("e.movie_id").alias("indices"), F.col("e.rating").alias("values"))


def libsvm_lines(rows: DataFrame) -> DataFrame:
    """'user_id index:value ...' text with 1-based indices."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda p: F.concat((p["indices"] + 1).cast("string"), F.lit(":"),
                                           p["values"].cast("string")))
    return rows.select(F.concat_ws(" ", F.col("user_id").cast("string"),
                                   F.array_join(pairs, " ")).alias("value"))


def ratings_to_libsvm(spark: SparkSession, data_dir: str,
                      out_path: str | None = None) -> DataFrame:
    rows = user_rows(ratings(spark, data_dir))
    target = out_path or work_path(spark, "ratings-libsvm")
    libsvm_lines(rows).write.mode("overwrite").text(target)
    return rows


RATINGS_TO_LIBSVM_SQL = """
WITH latest AS (SELECT user_id, movie_id, ARG_MAX(rating, (ts, rating)) AS rating
                FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id)
SELECT user_id, (SELECT MAX(movie_id) + 1 FROM latest) AS size,
       LIST(movie_id ORDER BY movie_id) AS indices, LIST(rating ORDER BY movie_id) AS "values"
FROM latest GROUP BY user_id
"""


# --------------------------------------------------------------------------- baseline

def mean_baseline(df: DataFrame) -> DataFrame:
    """Test RMSE of predicting the mean of train and validation ratings."""
    mean = split_part(df, "train", "validation").agg(F.avg("rating").alias("m")).first()["m"]
    test = split_part(df, "test")
    m = F.lit(mean).cast("double")
    return test.agg(m.alias("mean_rating"), F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg((F.col("rating") - m) ** 2)).alias("baseline_rmse"))


def rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_baseline(ratings(spark, data_dir))


RATING_BASELINE_SQL = """
WITH m AS (SELECT AVG(rating) AS mean_rating FROM ratings
           WHERE rating IS NOT NULL AND ts % 10 < 8)
SELECT m.mean_rating, COUNT(*) AS n_test,
       SQRT(AVG((r.rating - m.mean_rating) * (r.rating - m.mean_rating))) AS baseline_rmse
FROM ratings r, m WHERE r.rating IS NOT NULL AND r.ts % 10 >= 8 GROUP BY m.mean_rating
"""
