import math

import pytest
from pyspark.sql import functions as F

from portolan.plans import arrivals as A
from portolan.plans.tables import Tables
from tests.oracle import assert_same, duck_rows

CASES = [
    (A.arrivals_by_country_visa_job, A.ARRIVALS_BY_COUNTRY_VISA_SQL),
    (A.stay_length_by_visa_job, A.STAY_LENGTH_BY_VISA_SQL),
    (A.overstay_candidates_job, A.OVERSTAY_CANDIDATES_SQL),
    (A.overstay_rate_by_country_job, A.OVERSTAY_RATE_BY_COUNTRY_SQL),
    (A.departure_match_rate_by_month_job, A.DEPARTURE_MATCH_RATE_BY_MONTH_SQL),
    (A.age_bands_by_visa_job, A.AGE_BANDS_BY_VISA_SQL),
    (A.gender_share_by_country_job, A.GENDER_SHARE_BY_COUNTRY_SQL),
    (A.airline_share_by_port_job, A.AIRLINE_SHARE_BY_PORT_SQL),
    (A.daily_arrivals_rolling_job, A.DAILY_ARRIVALS_ROLLING_SQL),
    (A.country_rank_by_month_job, A.COUNTRY_RANK_BY_MONTH_SQL),
    (A.repeat_travellers_job, A.REPEAT_TRAVELLERS_SQL),
    (A.arrivals_by_port_month_job, A.ARRIVALS_BY_PORT_MONTH_SQL),
    (A.top_ports_by_month_job, A.TOP_PORTS_BY_MONTH_SQL),
    (A.arrivals_per_capita_by_state_job, A.ARRIVALS_PER_CAPITA_BY_STATE_SQL),
    (A.arrivals_vs_origin_temperature_job, A.ARRIVALS_VS_ORIGIN_TEMPERATURE_SQL),
    (A.port_to_state_flows_job, A.PORT_TO_STATE_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _exact(folder, sql):
    return {r[0]: r[1:] for r in duck_rows(folder, sql)[1]}


def test_distinct_travellers_within_error(spark, odd):
    got = {r[0]: r[1] for r in A.approx_distinct_travellers_by_port_job(spark, odd).collect()}
    from portolan.plans.sql_base import ALL_CTES
    exact = _exact(odd, ALL_CTES + "SELECT i94port, count(DISTINCT admnum) FROM current "
                                   "WHERE i94port IS NOT NULL GROUP BY 1")
    assert set(got) == set(exact)
    for port, (n,) in exact.items():
        assert abs(got[port] - n) <= 0.05 * n, (port, got[port], n)


def test_heavy_hitters_within_error(spark, odd):
    from portolan.plans.sql_base import ALL_CTES
    exact = _exact(odd, ALL_CTES + "SELECT i94port, count(*) FROM current WHERE i94port IS NOT NULL GROUP BY 1")
    total = sum(n for (n,) in exact.values())
    got = {r[0]: r[1] for r in A.heavy_hitter_ports_job(spark, odd).collect()}
    for port, (n,) in exact.items():
        if n >= 0.012 * total:
            assert port in got
        if n < 0.008 * total:
            assert port not in got
    for port, approx in got.items():
        assert abs(approx - exact[port][0]) <= 0.01 * total


def test_stay_quantiles_rank_within_error(spark, odd):
    t = Tables.from_folder(spark, odd)
    stays = {}
    for visa, stay in A.with_stays(t.current).where(F.col("i94visa").isNotNull()).select("i94visa", "stay").collect():
        stays.setdefault(visa, []).append(stay)
    got = {r[0]: r[1:] for r in A.approx_stay_quantiles_by_visa_job(spark, odd).collect()}
    assert set(got) == set(stays)
    for visa, values in stays.items():
        values.sort()
        n = len(values)
        for q, v in zip([0.5, 0.9, 0.99], got[visa]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_rate_per_month_and_repeatable(spark, odd):
    t = Tables.from_folder(spark, odd)
    sizes = {r[0]: r[1] for r in t.current.groupBy("i94mon").count().collect()}
    s1 = A.sample_by_month(t.current, 0.01, seed=7)
    got = {r[0]: r[1] for r in s1.groupBy("i94mon").count().collect()}
    for month, n in sizes.items():
        k = got.get(month, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sorted(s1.collect()) == sorted(A.sample_by_month(t.current, 0.01, seed=7).collect())
    # a larger rate is checked too, so that a sample that is always empty cannot pass
    big = A.sample_by_month(t.current, 0.5, seed=7).count()
    total = sum(sizes.values())
    assert abs(big - 0.5 * total) <= 4 * math.sqrt(0.25 * total)
