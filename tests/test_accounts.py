import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.operators.cells import add_to_integer_cells
from sparklytics.plans import accounts as A

CASES = [
    (A.cell_family_scan, A.CELL_FAMILY_SCAN_SQL),
    (A.account_fold_totals, A.FOLD_TOTALS_SQL),
    (A.account_cogroup, A.ACCOUNT_COGROUP_SQL),
    (A.cells_bulk_load, A.CELLS_BULK_LOAD_SQL),
    (A.cells_merge_from_accounts, A.MERGE_FROM_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_merge_adds_only_to_matched_integer_cells(spark):
    target = spark.createDataFrame(
        [("a", "cf", "cid", "10", 1), ("a", "cf", "cid", "7", 0), ("b", "cf", "cid", "5", 1),
         ("d", "info", "c11", "x", 1), ("e", "cf", "cid", "n/a", 1)],
        "row_key string, family string, qualifier string, value string, ts bigint")
    # source a appears twice and is summed first; c has no target row
    deltas = spark.createDataFrame([("a", 3), ("c", 7), ("d", 4), ("e", 1)],
                                   "row_key string, delta bigint")
    snap, quarantine = add_to_integer_cells(target, deltas, 99)
    added = sorted(tuple(r) for r in snap.where("ts = 99").collect())
    assert added == [("a", "cf", "cid", "13", 99)]
    assert snap.count() == 6
    assert sorted(r["row_key"] for r in quarantine.collect()) == ["d", "e"]


def test_fold_totals_small_case(spark):
    df = spark.createDataFrame([("A", 3), ("A", 2), ("B", 1), ("B", 3), ("C", None), (None, 4)],
                               "name string, account int")
    got = dict(map(tuple, A.fold_totals(df).collect()))
    assert got == {"A": 7, "B": 6, "C": 2}


def test_cogroup_empty_sides(spark):
    acc = spark.createDataFrame([("A", 1), ("A", 2), ("B", None)], "name string, account int")
    cells = spark.createDataFrame([("A", "cf", "cid", "9", 1), ("Z", "info", "c11", "q", 1)],
                                  "row_key string, family string, qualifier string, value string, ts bigint")
    got = {r["name"]: (r["accounts"], r["cids"]) for r in A.cogroup_accounts(acc, cells).collect()}
    assert got == {"A": ([1, 2], ["9"]), "B": ([], []), "Z": ([], [])}
