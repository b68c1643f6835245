import pytest

from portolan.plans import presence as P
from tests.oracle import assert_same

CASES = [
    (P.visitors_present_by_day_job, P.VISITORS_PRESENT_BY_DAY_SQL),
    (P.dashboard_summary_job, P.DASHBOARD_SUMMARY_SQL),
    (P.missing_departures_job, P.MISSING_DEPARTURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_stays_across_the_ends_of_the_year(spark):
    day = 20454  # 2016-01-01 as days since 1960
    rows = [("A", day - 10.0, day + 2.0), ("A", day + 365.0, day + 400.0), ("A", day - 9.0, float(day)), ("A", day + 5.5, day + 5.9),
            ("A", day + 370.0, None), (None, day + 364.0, None), ("A", None, day + 9.0), ("B", day + 3.0, day + 1.0)]
    current = spark.createDataFrame(rows, "i94addr string, arrdate double, depdate double")
    got = sorted((str(r.state_code), str(r.day), r.present, r.no_departure) for r in P.visitors_present_by_day(current).collect())
    assert got == [("A", "2016-01-01", 1, 0), ("A", "2016-01-02", 1, 0), ("A", "2016-12-31", 1, 0), ("None", "2016-12-30", 0, 1), ("None", "2016-12-31", 0, 1)]


def test_each_grouping_adds_up_to_all_records(spark, odd):
    rows = P.dashboard_summary_job(spark, odd).collect()
    sums = {}
    for r in rows:
        flags = (r.all_months, r.all_states, r.all_visas)
        sums[flags] = sums.get(flags, 0) + r.records
    assert len(sums) == 8 and len(set(sums.values())) == 1
