import pytest

from portolan.plans import climate as C
from tests.oracle import assert_same

CASES = [
    (C.country_monthly_normals_job, C.COUNTRY_MONTHLY_NORMALS_SQL),
    (C.country_warming_trend_job, C.COUNTRY_WARMING_TREND_SQL),
    (C.temperature_coverage_gaps_job, C.TEMPERATURE_COVERAGE_GAPS_SQL),
    (C.city_temperature_latest_job, C.CITY_TEMPERATURE_LATEST_SQL),
    (C.impute_missing_temperatures_job, C.IMPUTE_MISSING_TEMPERATURES_SQL),
    (C.match_country_names_job, C.MATCH_COUNTRY_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_labels_that_extend_a_name(spark):
    names = spark.createDataFrame([(x,) for x in ["CHINA", "GUINEA", " Côte  d'ivoire", "KOREA", "", "  ", "NOWHERE"]], "country string")
    labels = ["CHINA, PRC", "CHINA (TAIWAN)", "GUINEA-BISSAU", "COTE D'IVOIRE", "COTE D'IVOIRE, NORTH", "KOREAN ISLES", ""]
    countries = spark.createDataFrame(list(enumerate(labels)), "code int, country string")
    got = {(r.country, r.code, r.match) for r in C.match_country_names(names, countries).collect()}
    assert got == {("CHINA", 0, "extended"), ("CHINA", 1, "extended"), ("GUINEA", None, "none"), (" Côte  d'ivoire", 3, "exact"),
                   ("KOREA", None, "none"), ("", None, "none"), ("  ", None, "none"), ("NOWHERE", None, "none")}
