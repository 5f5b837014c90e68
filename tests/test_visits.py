import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.plans import visits
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_dwell_time_matches_sql(spark, folder):
    path = work_path(spark, "visits-csv")
    visits.write_visit_csv(read_table(spark, folder, "visit_log", visits.VISIT_COLUMNS), path)
    got = visits.dwell_time_report(spark, path, 120)
    assert_same_rows(got, duck_rows(folder, visits.DWELL_TIME_SQL))


def test_dwell_time_exact_gender_and_null_name(spark, tmp_path):
    rows = [("a", "female", 100), ("a", "female", 30), ("b", " female", 500),
            ("c", "Female", 500), (None, "female", 200), ("d", "female", None),
            ("e", "female", -5), ("e", "female", 130)]
    df = spark.createDataFrame(rows, "name string, gender string, stay_time int")
    path = str(tmp_path / "v")
    visits.write_visit_csv(df, path)
    got = sorted(visits.dwell_time_report(spark, path, 120).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("a", 130), (None, 200), ("e", 125)], key=repr)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_stay_between_and_gender_counts(spark, folder):
    assert_same_rows(visits.visit_stay_between(spark, folder),
                     duck_rows(folder, visits.STAY_BETWEEN_SQL))
    assert_same_rows(visits.visit_gender_counts_export(spark, folder),
                     duck_rows(folder, visits.GENDER_COUNTS_SQL))


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_secondary_sort_positions(spark, folder):
    assert_same_rows(visits.visit_secondary_sort(spark, folder),
                     duck_rows(folder, visits.SECONDARY_SORT_SQL))


def test_secondary_sort_same_after_repartition(spark):
    df = read_table(spark, SMALL, "visit_log", visits.VISIT_COLUMNS)
    a = visits.secondary_sort(df.repartition(1)).collect()
    b = visits.secondary_sort(df.repartition(7)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_ks_and_density(spark, folder):
    assert_same_rows(visits.ks_custom(spark, folder), duck_rows(folder, visits.KS_CUSTOM_SQL))
    assert_same_rows(visits.kernel_density(spark, folder),
                     duck_rows(folder, visits.KERNEL_DENSITY_SQL))


def test_kernel_density_small_case(spark):
    values = [1, 1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 9]
    df = spark.createDataFrame([(v,) for v in values], "stay_time int")
    got = {r["point"]: r["density"] for r in visits.stay_time_density(df, [-1, 2, 5], 3.0).collect()}
    assert got[-1.0] == pytest.approx(0.041459, abs=1e-6)
    assert got[2.0] == pytest.approx(0.079020, abs=1e-6)
    assert got[5.0] == pytest.approx(0.089629, abs=1e-6)


def test_split_fields_follows_java_rules(spark):
    from sparklytics.functions.strings import split_fields
    cases = {"a,,b,,": ["a", "", "b"], ",a": ["", "a"], "": [""], ",,": [], "a": ["a"],
             "a,b": ["a", "b"], " ,x, ": [" ", "x", " "]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["f"] for r in df.select("s", split_fields("s", ",").alias("f")).collect()}
    assert got.pop(None) is None
    assert got == cases
