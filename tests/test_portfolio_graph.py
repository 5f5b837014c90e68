import pytest
from sparklytics.plans import graph as G


def _instruments(spark):
    # made-up instruments for the test: (id, min, max, weights)
    return spark.createDataFrame(
        [(1, 0.0, 30.0, [1.0, 1.0, 1.0]), (2, 0.0, 100.0, [-1.0, 0.0, 0.0]),
         (3, None, 7.8, [0.5, 0.5, 0.5]), (4, 0.0, None, [1.0, 2.0])],
        "instrument_id bigint, min_value double, max_value double, weights array<double>")


def test_graph_small_case(spark):
    cust = spark.createDataFrame([(1, "c1", 6000.0), (2, "c2", 10.0)],
                                 "c_custkey bigint, c_name string, c_acctbal double")
    supp = spark.createDataFrame([(1, "s1", 7000.0)], "s_suppkey bigint, s_name string, s_acctbal double")
    orders = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "o_orderkey bigint, o_custkey bigint")
    lines = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 1), (13, 1)],
                                  "l_orderkey bigint, l_suppkey bigint")
    v, e = G.build_graph(cust, supp, orders, lines)
    assert sorted(map(tuple, e.collect())) == [(2, 3, 2), (6, 5, 1)]
    ids = {r["id"]: r["name"] for r in v.collect()}
    assert ids == {2: "c1", 4: "c2", 3: "s1", 6: None, 5: None}
    assert sorted(r["id"] for r in G.filter_vertices(v).collect()) == [2, 3]


def test_ks_normal_small_case(spark):
    from sparklytics.operators import stats
    df = spark.createDataFrame([(v,) for v in [0.1, 0.15, 0.2, 0.3, 0.25]], "x double")
    row = stats.ks_normal(df, "x").first()
    assert row["n"] == 5
    assert row["statistic"] == pytest.approx(0.539828, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.068215, abs=1e-4)
