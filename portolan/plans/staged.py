"""Jobs that expose staged inputs, code lists and warehouse tables as frames.

These are the building blocks the warehouse build writes; they are also
useful on their own for inspecting a landing before a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.functions.text import fixed_width
from portolan.model import IMMIGRATIONS, POPULATION_STATISTICS, POPULATIONS, TableSpec
from portolan.operators import labels, staging
from portolan.plans.sql_base import ALL_CTES
from portolan.plans.tables import Tables
from portolan.session import new_work_dir
from portolan.sources import tables as store
from portolan.sources.landing import Landing


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


def scan_file_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).manifest


def stage_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).arrivals


def stage_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).demographics


def stage_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).temperatures


def fill_missing_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.fill_missing_counts(_t(spark, folder).demographics)


def strict_cast_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed demographics that fail on the first bad or missing number (lazily, at the first action)."""
    return staging.strict_demographics(Landing.from_folder(spark, folder).city_demographics)


def labels_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return labels.extract_labels(Landing.from_folder(spark, folder).label_files)


def lookup_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).countries


def lookup_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).states


def lookup_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).ports


def lookup_visas_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).visas


def lookup_modes_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).modes


def _stored(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Write a new table, partitioned as declared, and open what is stored."""
    path = store.table_path(new_work_dir(df.sparkSession, "table"), spec.name)
    store.write_table(df.select(*spec.column_names), path, spec.partition_by)
    return store.read_table(df.sparkSession, path, spec).select(*df.columns)


def fact_immigrations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_t(spark, folder).fact, IMMIGRATIONS)


def dim_immigrants_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).immigrants


def dim_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).airports


def dim_populations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_t(spark, folder).populations, POPULATIONS)


def dim_population_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_t(spark, folder).population_statistics, POPULATION_STATISTICS)


def dim_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).temperature_places


def dim_temperature_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).readings


def format_fixed_width_job(spark: SparkSession, folder: str) -> DataFrame:
    """Admission numbers printed right-aligned in 18 characters, one row per flight-dimension row."""
    return _t(spark, folder).airports.select("cic_id", fixed_width("admin_number", 18).alias("admin_number_text"))


# reference SQL (DuckDB) ---------------------------------------------------
# Tables with a surrogate key are compared without the key, which is unique
# but not fixed.

SCAN_FILE_MANIFEST_SQL = ALL_CTES + "SELECT path, size_bytes FROM manifest"
STAGE_ARRIVALS_SQL = ALL_CTES + "SELECT * FROM staged"
STAGE_DEMOGRAPHICS_SQL = ALL_CTES + "SELECT * FROM demographics"
STAGE_TEMPERATURES_SQL = ALL_CTES + """
SELECT *, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month FROM staged_temps
"""
FILL_MISSING_MEASURES_SQL = ALL_CTES + """
SELECT city, state, median_age, coalesce(male_population, 0) AS male_population,
       coalesce(female_population, 0) AS female_population, total_population,
       coalesce(number_of_veterans, 0) AS number_of_veterans, coalesce(foreign_born, 0) AS foreign_born,
       average_household_size, state_code, race, count
FROM demographics
"""
LABELS_EXTRACT_SQL = ALL_CTES + "SELECT file, format, code, label FROM all_labels"
LOOKUP_COUNTRIES_SQL = ALL_CTES + "SELECT * FROM countries"
LOOKUP_STATES_SQL = ALL_CTES + "SELECT * FROM states"
LOOKUP_PORTS_SQL = ALL_CTES + "SELECT * FROM ports"
LOOKUP_VISAS_SQL = ALL_CTES + "SELECT * FROM visas"
LOOKUP_MODES_SQL = ALL_CTES + "SELECT * FROM modes"
FACT_IMMIGRATIONS_SQL = ALL_CTES + "SELECT * FROM fact"
DIM_IMMIGRANTS_SQL = ALL_CTES + "SELECT * FROM immigrants"
DIM_AIRPORTS_SQL = ALL_CTES + "SELECT * FROM airports"
DIM_POPULATIONS_SQL = ALL_CTES + """
SELECT DISTINCT city, state, state_code, male_population, female_population, total_population,
       number_of_veterans AS num_of_veterans, foreign_born, race
FROM demographics
"""
DIM_POPULATION_STATISTICS_SQL = ALL_CTES + """
SELECT DISTINCT city, state, state_code, median_age, average_household_size AS avg_household_size FROM demographics
"""
DIM_TEMPERATURES_SQL = ALL_CTES + """
SELECT DISTINCT dt AS date, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       Country AS country, City AS city, Latitude AS latitude, Longitude AS longitude
FROM staged_temps
"""
DIM_TEMPERATURE_STATISTICS_SQL = ALL_CTES + "SELECT * FROM readings"
FORMAT_FIXED_WIDTH_SQL = ALL_CTES + """
SELECT cic_id, CASE WHEN admin_number IS NOT NULL THEN lpad(CAST(admin_number AS VARCHAR),
       CAST(greatest(18, length(CAST(admin_number AS VARCHAR))) AS INTEGER), ' ') END AS admin_number_text
FROM airports
"""
