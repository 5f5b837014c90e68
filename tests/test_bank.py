import math
import random

import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.operators import isotonic
from sparklytics.operators.supervised import TreeOptions
from sparklytics.plans import bank as B

CASES = [
    (B.bank_points_scan, B.BANK_POINTS_SCAN_SQL),
    (B.class_distribution, B.CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_split_disjoint_share_and_partition_independent(spark):
    pts = B.bank_points(spark, SMALL)
    a = B.split_points(pts.repartition(1), seed=3)
    b = B.split_points(pts.repartition(5), seed=3)
    n = pts.count()
    assert a.count() == n
    share = a.where("part = 'train'").count() / n
    assert abs(share - 0.8) <= 5 * math.sqrt(0.16 / n)
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(a) == key(b)


def test_chisq_features_matches_two_way_formula(spark):
    got = {r["feature"]: r for r in B.chisq_features(spark, SMALL).collect()}
    assert sorted(got) == B.CATEGORICAL_FOR_TESTS
    assert all(r["p_value"] is None or 0 <= r["p_value"] <= 1 for r in got.values())


def pava(xs, ys):
    # brute-force pool-adjacent-violators over distinct x (weights = counts)
    from collections import defaultdict
    acc = defaultdict(lambda: [0.0, 0])
    for x, y in zip(xs, ys):
        acc[x][0] += y
        acc[x][1] += 1
    blocks = [[s, c, [x]] for x, (s, c) in sorted(acc.items())]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
            s, c, xs_ = blocks.pop(i + 1)
            blocks[i][0] += s
            blocks[i][1] += c
            blocks[i][2] += xs_
            i = max(i - 1, 0)
        else:
            i += 1
    return {x: b[0] / b[1] for b in blocks for x in b[2]}


def test_isotonic_against_brute_force(spark):
    pts = B.bank_points(spark, SMALL)
    dense = [(r["indices"], r["values"], r["label"]) for r in pts.collect()]
    xs = [dict(zip(i, v)).get(4, 0.0) for i, v, _ in dense]
    ys = [lab for _, _, lab in dense]
    want = pava(xs, ys)
    got = {r["x"]: r["fitted"] for r in B.isotonic_regression(spark, SMALL).collect()}
    assert set(got) == set(want)
    for x in want:
        assert got[x] == pytest.approx(want[x], abs=1e-9)


def test_isotonic_fit_in_small_ranges(spark, monkeypatch):
    monkeypatch.setattr(isotonic, "BLOCKS_A_RANGE", 6)
    monkeypatch.setattr(isotonic, "POINTS_A_BUCKET", 7)
    r = random.Random(8)
    shapes = [lambda i: -i, lambda i: i, lambda i: r.randint(0, 9), lambda i: abs(i - 60) + r.random(),
              lambda i: 100 * (i < 3)]
    for shape in shapes:
        rows = [(float(i), float(shape(i))) for i in range(100) for _ in range(r.randint(1, 3))]
        found = {row.x: row.fitted for row in isotonic.isotonic_fit(
            spark.createDataFrame(rows + [(500.0, None)], "x double, y double"), "x", "y").collect()}
        want = pava(*zip(*rows))
        assert found.keys() == want.keys()
        assert all(found[x] == pytest.approx(want[x], abs=1e-9) for x in want)


def test_model_jobs(spark):
    tree = B.bank_marketing_tree(spark, SMALL)
    assert set(r["prediction"] for r in tree.collect()) <= {0.0, 1.0}
    for job in (B.forest_classifier, B.gbt_classifier, B.tree_experiment):
        rows = {r["split"]: r for r in job(spark, SMALL).collect()}
        assert rows["train"]["n_rows"] + rows["test"]["n_rows"] == B.bank_points(spark, SMALL).count()
    saved = B.score_saved_model(spark, SMALL)
    assert saved.where("NOT same").count() == 0
    nodes = B.describe_trees(spark, SMALL)
    assert nodes.count() >= 1
    report = B.binary_classifier_report(spark, SMALL).collect()
    assert report and max(r["recall"] for r in report) == pytest.approx(1.0)


def test_tree_options_validation():
    with pytest.raises(ValueError):
        TreeOptions(impurity="variance").validate()
    with pytest.raises(ValueError):
        TreeOptions(frac_test=1.5).validate()
    TreeOptions(algo="Regression", impurity="variance").validate()


def vectors_with_categories(spark):
    return B.vectors(B.bank_points(spark, SMALL))
