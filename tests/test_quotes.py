import pytest

from conftest import ODD, SMALL, assert_same_rows, duck_rows
from sparklytics.plans import quotes as Q
from sparklytics.streaming import quotes as S

CASES = [
    (Q.quote_window_extrema, Q.WINDOW_EXTREMA_SQL),
    (Q.quote_volatility_alerts, Q.VOLATILITY_SQL),
    (Q.quote_window_totals, Q.WINDOW_TOTALS_SQL),
    (Q.quote_time_parse, Q.TIME_PARSE_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_alert_small_case(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, 1, 30, 1)
    # made-up quote lines for the test
    rows = [(t, "x,20260302013000,M,C,1,10"), (t, "x,20260302013000,M,C,1,14"),
            (t, "y,20260302013000,M,C,1,10"), (t, "y,20260302013000,M,C,1,12"),
            (t, "z,20260302013000,M,C,1,0"), (t, "z,20260302013000,M,C,1,5"),
            (t, "w,20260302013000,M,C,1,NaN"), (t, "v,1,2,3,4,5,6")]
    lines = spark.createDataFrame(rows, "recv_ts timestamp, line string")
    got = {(r["code"], round(r["ratio"], 9)) for r in S.volatility_alerts(S.parse_quotes(lines)).collect()}
    assert got == {("x", 0.4)}


def test_time_parse_rejects_bad_values(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    # made-up trade-time fields for the test
    rows = [(t, "a,20151021235349,x"), (t, "a,20260230120000,x"), (t, "a, 20151021235349,x"),
            (t, "a,1445471629000,x"), (t, "a,,x"), (t, "a")]
    got = {r["raw_time"]: r["epoch_s"] for r in Q.trade_times(
        spark.createDataFrame(rows, "recv_ts timestamp, line string")).collect()}
    assert got == {"20151021235349": 1445471629, "20260230120000": None,
                   " 20151021235349": None, "1445471629000": None, "": None}
