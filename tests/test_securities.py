import math

import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.operators import stats
from sparklytics.plans import securities as S
from sparklytics.sources.jdbc import jdbc_options

CASES = [
    (S.securities_jdbc_read, S.SECURITIES_READ_SQL),
    (S.log_features_job, S.LOG_FEATURES_SQL),
    (S.normalize, S.NORMALIZE_SQL),
    (S.correlation, S.CORRELATION_SQL),
    (S.table_preview, S.TABLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_jdbc_options_project_and_partition():
    opts = jdbc_options("jdbc:example://db", "securities", ["stock_code", "turnover_year"],
                        "id", 0, 1000, 8, connection={"user": "u"})
    assert opts["dbtable"] == "(SELECT stock_code, turnover_year FROM securities) projected"
    assert opts["numPartitions"] == "8" and opts["user"] == "u"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:example://db", "t", ["a"], "id")


def test_spearman_average_ranks(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 22.0), (3.0, 33.0), (3.0, 33.0), (5.0, 55.0)],
                               "x double, y double")
    assert stats.correlation(df, "x", "y", "pearson").first()["r"] == pytest.approx(1.0)
    df2 = spark.createDataFrame([(1.0, 5.0), (2.0, 3.0), (3.0, 3.0), (4.0, 1.0)],
                                "x double, y double")
    # ranks of y: 4, 2.5, 2.5, 1 against 1..4
    r = stats.correlation(df2, "x", "y", "spearman").first()["r"]
    xs, ys = [1, 2, 3, 4], [4, 2.5, 2.5, 1]
    mx, my = sum(xs) / 4, sum(ys) / 4
    cov = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    expected = cov / math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert r == pytest.approx(expected)


def test_segmentation_labels_valid_rows_only(spark):
    df = S.read_securities(spark, SMALL)
    out = S.segment(df, k=2)
    assert out.count() == df.count()
    n_valid = S.feature_points(df).count()
    assert out.where("cluster IS NOT NULL").count() == n_valid


def test_sweep_and_mixture_invariants(spark):
    sweep = {r["k"]: r["cost"] for r in S.kmeans_sweep(spark, ODD).collect()}
    assert sorted(sweep) == list(range(2, 21))
    pts = S.feature_points(S.read_securities(spark, ODD))
    one = stats.column_summary(pts.select([pts.point[i].alias(f"p{i}") for i in range(4)]),
                               [f"p{i}" for i in range(4)]).collect()
    n = pts.count()
    single = sum(r["variance"] * (n - 1) for r in one)
    assert all(c <= single * (1 + 1e-9) for c in sweep.values())
    mix = S.gaussian_mixture(spark, ODD).collect()
    assert sum(r["weight"] for r in mix) == pytest.approx(1.0, abs=1e-9)
    for r in mix:
        cov = r["cov"]
        assert all(cov[i * 4 + i] > 0 for i in range(4))
        assert all(abs(cov[i * 4 + j] - cov[j * 4 + i]) < 1e-9 for i in range(4) for j in range(4))
