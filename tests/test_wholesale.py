import math

import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.operators import clustering, stats
from sparklytics.plans import wholesale as W

CASES = [
    (W.wholesale_csv_scan, W.WHOLESALE_SCAN_SQL),
    (W.standard_scale_job, W.STANDARD_SCALE_SQL),
    (W.column_summary, W.COLUMN_SUMMARY_SQL),
    (W.correlation_matrix, W.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_parse_quarantines_bad_lines(spark):
    lines = spark.createDataFrame(
        [("f", "Channel,Region,Fresh,Milk,Grocery,Frozen,Detergents_Paper,Delicassen"),
         ("f", "1,2,3,4,5,6,7,8"), ("f", " 1, 2 ,3,4,5,6,7,8"), ("f", "1,,3,4,5,6,7,8"),
         ("f", "1,2,3,4,5,6,7,8,"), ("f", "   "), ("f", "1,2,3,4,5,6,7,n/a")],
        "file_name string, line string")
    good, bad = W.parse_lines(lines)
    assert good.count() == 2
    assert sorted(r["raw"] for r in bad.collect()) == sorted(
        ["1,,3,4,5,6,7,8", "1,2,3,4,5,6,7,8,", "1,2,3,4,5,6,7,n/a"])


def test_kmeans_fit_and_assign_invariants(spark):
    fitted = W.kmeans_fit(spark, SMALL)
    rows = W.wholesale_rows(spark, SMALL)
    assert sum(r["size"] for r in fitted.collect()) == rows.count()
    centres = clustering.collect_centres(fitted)
    assigned = W.points(rows)
    pts = [list(r["point"]) for r in assigned.collect()]
    brute = sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres) for p in pts)
    got = clustering.cost(assigned, centres).first()["cost"]
    assert got == pytest.approx(brute, rel=1e-9)


def test_assign_ties_to_lower_index(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([5.0, 5.0],)], "point array<double>")
    got = [(r["cluster"], r["distance"])
           for r in clustering.assign(df, [[0.0, 0.0], [2.0, 0.0], [5.0, 5.0]]).collect()]
    assert got == [(0, 1.0), (2, 0.0)]


def test_segmentation_share_and_cost(spark):
    rows = W.wholesale_rows(spark, SMALL)
    out = W.segmentation(rows, k=3)
    n = out.count()
    share = out.where("in_train").count() / n
    assert n == rows.count()
    assert abs(share - 0.7) <= 5 * math.sqrt(0.21 / n)


def test_chisq_independence_small_case(spark):
    rows = []
    for (a, b), c in {("r1", "c1"): 1, ("r1", "c2"): 2, ("r2", "c1"): 3, ("r2", "c2"): 4,
                      ("r3", "c1"): 5, ("r3", "c2"): 6}.items():
        rows += [(a, b)] * c
    df = spark.createDataFrame(rows, "a string, b string")
    got = stats.chisq_independence(df, "b", "a").first()
    assert got["statistic"] == pytest.approx(0.141414, abs=1e-6)
    assert got["df"] == 2
    assert got["p_value"] == pytest.approx(0.931734, abs=1e-6)


def test_stratified_exact_on_table(spark):
    got = W.stratified_sample_exact(spark, SMALL)
    rows = W.wholesale_rows(spark, SMALL)
    n = {r["region"]: r["count"] for r in rows.groupBy("region").count().collect()}
    k = {r["region"]: r["count"] for r in got.groupBy("region").count().collect()}
    for region, f in W.REGION_FRACTIONS.items():
        if region in n:
            assert k.get(region, 0) == math.ceil(round(f * n[region], 9))


def test_correlation_matrix_small_case(spark):
    df = spark.createDataFrame([(1.0, 10.0, 100.0), (2.0, 20.0, 200.0), (5.0, 33.0, 366.0)],
                               "a double, b double, c double")
    r = {(x["i"], x["j"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[(0, 1)] == pytest.approx(0.978883, abs=1e-6)
    assert r[(0, 2)] == pytest.approx(0.990390, abs=1e-6)
    assert r[(1, 2)] == pytest.approx(0.997748, abs=1e-6)
    assert r[(2, 1)] == r[(1, 2)] and r[(0, 0)] == 1.0
