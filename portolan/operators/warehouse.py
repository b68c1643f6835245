"""Builders of the star-schema tables from staged inputs.

Each builder projects, removes exact duplicates (NULL equals NULL) with a
partial-then-final hash aggregate, and appends a surrogate key.  Keys come
from ``monotonically_increasing_id``: unique within a build, no shuffle, but
not repeatable across builds; ``stable_key`` gives a content hash for
incremental loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.casts import sas_date

FACT_SOURCE = [
    ("cicid", "cic_id"), ("i94yr", "year"), ("i94mon", "month"), ("i94addr", "state_code"),
    ("i94port", "port_code"), ("i94mode", "mode_code"), ("i94visa", "visa_code"),
    ("arrdate", "arrival_date"), ("depdate", "departure_date"), ("matflag", "match_flag"),
]
FACT_COLUMNS = [dst for _, dst in FACT_SOURCE]
IMMIGRANT_SOURCE = [
    ("cicid", "cic_id"), ("i94cit", "citizen_country"), ("i94res", "residence_country"),
    ("i94bir", "age"), ("gender", "gender"), ("insnum", "ins_num"),
]
AIRPORT_SOURCE = [
    ("cicid", "cic_id"), ("airline", "airline"), ("fltno", "flight_number"), ("admnum", "admin_number"),
    ("visatype", "visa_type"),
]
POPULATION_SOURCE = [
    ("city", "city"), ("state", "state"), ("state_code", "state_code"), ("male_population", "male_population"),
    ("female_population", "female_population"), ("total_population", "total_population"),
    ("number_of_veterans", "num_of_veterans"), ("foreign_born", "foreign_born"), ("race", "race"),
]
POPULATION_STATISTICS_SOURCE = [
    ("city", "city"), ("state", "state"), ("state_code", "state_code"), ("median_age", "median_age"),
    ("average_household_size", "avg_household_size"),
]
TEMPERATURE_SOURCE = [
    ("dt", "date"), ("year", "year"), ("month", "month"), ("Country", "country"), ("City", "city"),
    ("Latitude", "latitude"), ("Longitude", "longitude"),
]
TEMPERATURE_STATISTICS_SOURCE = [
    ("dt", "date"), ("year", "year"), ("month", "month"), ("Country", "country"), ("City", "city"),
    ("AverageTemperature", "avg_temp"), ("AverageTemperatureUncertainty", "avg_temp_uncertainty"),
]


def _project(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Append a unique bigint key; computed per partition, no shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def stable_key(cols: list[str]) -> Column:
    """A repeatable 64-bit key from a row's values.

    The row is hashed as JSON, so (NULL, 'a') and ('a', NULL) differ; a plain
    ``xxhash64`` over the columns skips NULLs and would collide there.
    """
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in cols])))


def fact_rows(staged: DataFrame, identity: str | None = None) -> DataFrame:
    """Distinct arrival facts with decoded dates, before the key is added.

    ``identity`` names a column for a checksum of the values before dates are decoded.  Two facts are the same only if
    these agree: day numbers that differ by half a day give one date, yet two facts.  Rows are dealt out by it, so that a
    join on it needs no further shuffle.
    """
    rows = _project(staged, FACT_SOURCE)
    if identity:
        # Adding 0 turns -0.0 into 0.0, its equal.
        rows = rows.withColumns({c: F.col(c) + F.lit(0.0) for c in ("arrival_date", "departure_date")})
        rows = rows.withColumn(identity, F.md5(F.to_json(F.struct(*FACT_COLUMNS)))).repartition(identity)
    return rows.distinct().withColumns(
        {
            "arrival_date": sas_date("arrival_date"),
            "departure_date": sas_date("departure_date"),
        }
    )


def fact_immigrations(staged: DataFrame) -> DataFrame:
    """Arrival fact: distinct records (one row per version of a restated record), dated and keyed."""
    return with_surrogate_key(fact_rows(staged), "immigration_id")


def dim_immigrants(staged: DataFrame) -> DataFrame:
    return with_surrogate_key(_project(staged, IMMIGRANT_SOURCE).distinct(), "immigrants_id")


def dim_airports(staged: DataFrame) -> DataFrame:
    return with_surrogate_key(_project(staged, AIRPORT_SOURCE).distinct(), "airports_id")


def dim_populations(staged_demographics: DataFrame) -> DataFrame:
    return with_surrogate_key(_project(staged_demographics, POPULATION_SOURCE).distinct(), "population_id")


def dim_population_statistics(staged_demographics: DataFrame) -> DataFrame:
    return with_surrogate_key(
        _project(staged_demographics, POPULATION_STATISTICS_SOURCE).distinct(), "pop_statistics_id"
    )


def dim_temperatures(staged_temperatures: DataFrame) -> DataFrame:
    return _project(staged_temperatures, TEMPERATURE_SOURCE).distinct()


def dim_temperature_statistics(staged_temperatures: DataFrame) -> DataFrame:
    """Every reading, repeats and missing measures kept (never filled with 0)."""
    return _project(staged_temperatures, TEMPERATURE_STATISTICS_SOURCE)
