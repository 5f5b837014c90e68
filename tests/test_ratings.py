import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.plans import ratings as R

ORACLE_CASES = [
    (R.ratings_profile, R.RATINGS_PROFILE_SQL),
    (R.rating_modes, R.RATING_MODES_SQL),
    (R.mean_rating_by_movie, R.MEAN_RATING_BY_MOVIE_SQL),
    (R.most_rated_movies, R.MOST_RATED_SQL),
    (R.best_rated_movies, R.BEST_RATED_SQL),
    (R.best_rated_supported, R.BEST_RATED_SUPPORTED_SQL),
    (R.ratings_with_titles, R.RATINGS_WITH_TITLES_SQL),
    (R.ratings_time_split, R.TIME_SPLIT_SQL),
    (R.personal_ratings, R.PERSONAL_RATINGS_SQL),
    (R.user_rating_lists, R.USER_RATING_LISTS_SQL),
    (R.user_rating_successions, R.SUCCESSIONS_SQL),
    (R.rating_time_format, R.RATING_TIME_FORMAT_SQL),
    (R.ratings_to_libsvm, R.RATINGS_TO_LIBSVM_SQL),
    (R.rating_baseline, R.RATING_BASELINE_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_best_rated_supported_with_low_threshold(spark):
    got = R.best_rated_supported(spark, SMALL, min_count=3)
    sql = R.BEST_RATED_SUPPORTED_SQL.replace("> 1000", "> 3")
    assert_same_rows(got, duck_rows(SMALL, sql))


def test_personal_ratings_fails_without_positive_rating(spark):
    df = spark.createDataFrame([(1, 10, 0.0, 5), (2, 10, 4.0, 5)],
                               "user_id bigint, movie_id bigint, rating double, ts bigint")
    with pytest.raises(ValueError):
        R.with_personal_ratings(df, 1)


def test_sample_fraction_and_repeatability(spark):
    df = R.ratings(spark, SMALL)
    n = df.count()
    a = R.sample_rows(df, 0.1, 3)
    b = R.sample_rows(df, 0.1, 3)
    k = a.count()
    assert abs(k - 0.1 * n) <= 5 * (n * 0.1 * 0.9) ** 0.5
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_successions_small_case(spark):
    rows = [(1, 5, 3.0, 10), (1, 6, None, 10), (1, 7, 2.0, 5), (2, 1, 1.0, 1), (1, 7, 2.0, 5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    got = sorted(map(tuple, R.successions(df).collect()))
    assert got == [(1, 5, 10, 6, 10), (1, 7, 5, 5, 10), (1, 7, 5, 7, 5)]


def test_chisq_goodness_small_case(spark):
    rows = [(float(v),) for v, c in zip(range(1, 6), [1, 2, 3, 4, 5]) for _ in range(c)]
    df = spark.createDataFrame(rows, "rating double")
    got = R.rating_value_goodness(df).first()
    assert got["statistic"] == pytest.approx(3.333333, abs=1e-6)
    assert got["df"] == 4
    assert got["p_value"] == pytest.approx(0.503668, abs=1e-6)
