import pytest
from pyspark.sql import functions as F

from portolan.plans import reports as R
from portolan.plans import staged as S
from portolan.sources.landing import Landing
from tests.oracle import assert_same

CASES = [
    (R.duplicate_records_report_job, R.DUPLICATE_RECORDS_SQL),
    (R.orphan_codes_report_job, R.ORPHAN_CODES_SQL),
    (R.quarantine_invalid_arrivals_job, R.QUARANTINE_SQL),
    (R.demographics_conflicts_job, R.DEMOGRAPHICS_CONFLICTS_SQL),
    (R.scan_arrival_files_job, R.SCAN_ARRIVAL_FILES_SQL),
    (R.distinct_key_counts_job, R.DISTINCT_KEY_COUNTS_SQL),
    (R.reconcile_files_job, R.RECONCILE_FILES_SQL),
    (S.scan_file_manifest_job, S.SCAN_FILE_MANIFEST_SQL),
    (S.stage_arrivals_job, S.STAGE_ARRIVALS_SQL),
    (S.stage_demographics_job, S.STAGE_DEMOGRAPHICS_SQL),
    (S.stage_temperatures_job, S.STAGE_TEMPERATURES_SQL),
    (S.fill_missing_measures_job, S.FILL_MISSING_MEASURES_SQL),
    (S.labels_extract_job, S.LABELS_EXTRACT_SQL),
    (S.lookup_countries_job, S.LOOKUP_COUNTRIES_SQL),
    (S.lookup_states_job, S.LOOKUP_STATES_SQL),
    (S.lookup_ports_job, S.LOOKUP_PORTS_SQL),
    (S.lookup_visas_job, S.LOOKUP_VISAS_SQL),
    (S.lookup_modes_job, S.LOOKUP_MODES_SQL),
    (S.dim_temperatures_job, S.DIM_TEMPERATURES_SQL),
    (S.dim_temperature_statistics_job, S.DIM_TEMPERATURE_STATISTICS_SQL),
    (S.format_fixed_width_job, S.FORMAT_FIXED_WIDTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


KEYED = [
    (S.fact_immigrations_job, S.FACT_IMMIGRATIONS_SQL, "immigration_id"),
    (S.dim_immigrants_job, S.DIM_IMMIGRANTS_SQL, "immigrants_id"),
    (S.dim_airports_job, S.DIM_AIRPORTS_SQL, "airports_id"),
    (S.dim_populations_job, S.DIM_POPULATIONS_SQL, "population_id"),
    (S.dim_population_statistics_job, S.DIM_POPULATION_STATISTICS_SQL, "pop_statistics_id"),
]


@pytest.mark.parametrize("job,sql,key", KEYED, ids=[c[0].__name__ for c in KEYED])
def test_keyed_tables(spark, odd, job, sql, key):
    df = job(spark, odd)
    assert df.columns[-1] == key
    n = assert_same(df.drop(key), odd, sql)
    assert df.select(key).distinct().count() == n


def test_profile_columns_counts_every_column(spark, odd):
    raw = Landing.from_folder(spark, odd).arrival_records
    got = {r.column_name: r for r in R.profile_columns_job(spark, odd).collect()}
    assert list(got) == raw.columns
    total = raw.count()
    for name, kind in raw.dtypes:
        assert got[name].data_type == kind
        assert got[name].rows == total
        assert got[name].non_null == raw.where(F.col(f"`{name}`").isNotNull()).count()


def test_infer_column_types(spark, odd):
    got = {(r.table_name, r.column_name): (r.inferred_type, r.non_null)
           for r in R.infer_column_types_job(spark, odd).collect()}
    assert got[("city_temperatures", "City")][0] == "string"
    assert got[("city_demographics", "race")][0] == "string"
    assert len(got) == 12 + 7


def test_infer_types_on_made_up_columns(spark):
    df = spark.createDataFrame(
        [("1", "3000000000", "1.5", "2016-02-29", "x", ""),
         ("-2", "4", "2e3", "2016-01-01", "1", None),
         (None, None, "7", None, None, "")],
        "a string, b string, c string, d string, e string, f string",
    )
    from portolan.operators.profile import infer_text_types
    got = {r.column_name: (r.inferred_type, r.non_null) for r in infer_text_types(df, "t").collect()}
    assert got == {"a": ("int", 2), "b": ("bigint", 2), "c": ("double", 3), "d": ("date", 2),
                   "e": ("string", 2), "f": ("string", 0)}


def test_strict_cast_fails_naming_the_column(spark, odd):
    df = S.strict_cast_demographics_job(spark, odd)
    with pytest.raises(Exception) as err:
        df.collect()
    assert "column " in str(err.value)


def test_strict_cast_equals_lenient_on_valid_rows(spark, odd):
    from portolan.operators import staging
    raw = Landing.from_folder(spark, odd).city_demographics
    ints = ["male_population", "female_population", "total_population", "number_of_veterans", "foreign_born"]
    lenient = staging.stage_demographics(raw)
    ok = raw
    for c in ints:
        ok = ok.where(F.col(c).isNotNull() & F.col(c).rlike(r"^\s*[0-9]+(\.[0-9]*)?\s*$"))
    for c in ["median_age", "average_household_size"]:
        ok = ok.where(F.col(c).isNull() | F.col(c).rlike(r"^\s*[0-9]+(\.[0-9]*)?\s*$"))
    assert ok.count() > 0
    from collections import Counter
    assert Counter(staging.strict_demographics(ok).collect()) == Counter(staging.stage_demographics(ok).collect())
    assert lenient.count() == raw.count()


def test_cast_to_inferred_types(spark):
    from portolan.operators.profile import cast_to_inferred
    df = spark.createDataFrame([("1", "2.5", "2016-01-01", "x"), ("", "3", None, "y")],
                               "a string, b string, c string, d string")
    out = cast_to_inferred(df)
    assert out.dtypes == [("a", "int"), ("b", "double"), ("c", "date"), ("d", "string")]
    assert [tuple(r) for r in out.collect()][1][:2] == (None, 3.0)


def _python_type(values):
    import datetime
    import re
    present = [v for v in values if v is not None and v != ""]
    if not present:
        return "string", 0
    def is_int(v, lo, hi):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and lo <= int(v) <= hi
    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            datetime.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if all(is_int(v, -2**31, 2**31 - 1) for v in present):
        kind = "int"
    elif all(is_int(v, -2**63, 2**63 - 1) for v in present):
        kind = "bigint"
    elif all(re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
        kind = "double"
    elif all(is_date(v) for v in present):
        kind = "date"
    else:
        kind = "string"
    return kind, len(present)


def test_infer_column_types_by_brute_force(spark, odd):
    landing = Landing.from_folder(spark, odd)
    got = {(r.table_name, r.column_name): (r.inferred_type, r.non_null)
           for r in R.infer_column_types_job(spark, odd).collect()}
    for name, df in [("city_demographics", landing.city_demographics),
                     ("city_temperatures", landing.city_temperatures)]:
        rows = df.collect()
        for i, col in enumerate(df.columns):
            assert got[(name, col)] == _python_type([r[i] for r in rows]), (name, col)


def test_duplicates_compare_all_values_but_shuffle_only_checksums(spark, capsys):
    nan = float("nan")
    rows = [(1.0, "a", None, -0.0), (1.0, "a", None, 0.0), (2.0, "x", "y", nan), (2.0, "x", "y", nan), (2.0, "x", None, nan), (3.0, "a", "b", 1.0), (4.0, None, "z", 1.0), (4.0, "z", None, 1.0)]
    records = spark.createDataFrame([(*r, f"{k % 2}", None) for k, r in enumerate(rows)], "cicid double, occup string, visapost string, biryear double, source_file string, received_at timestamp")
    found = R.duplicate_records(records)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1), (2, 3, 2, 2), (4, 2, 2, 2)]
    capsys.readouterr()
    found.explain("formatted")
    steps = [x for x in capsys.readouterr().out.split("\n\n") if "Exchange" in x.split("\n")[0] and "\nInput" in x]
    assert steps and not any("occup" in x for x in steps)
