"""Climate analytics over temperature readings (the temperature statistics table).

Readings here are staged rows with a parsed date: upper-cased names, repeats
counted, missing measures kept as NULL.  Each question aggregates per city or
country first; the per-series work after that is bounded by the months of a
series, not by the number of readings.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portolan.plans.sql_base import ALL_CTES
from portolan.plans.tables import Tables


def dated(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("date").isNotNull())


def country_monthly_normals(readings: DataFrame) -> DataFrame:
    """Mean temperature per country and calendar month over all non-null readings."""
    return (
        dated(readings).where(F.col("avg_temp").isNotNull())
        .groupBy("country", "month")
        .agg(F.count("avg_temp").alias("readings"), F.avg("avg_temp").alias("mean_temp"))
    )


def country_warming_trend(readings: DataFrame, first_year: int = 1900, last_year: int = 2012,
                          min_years: int = 10) -> DataFrame:
    """Least-squares slope of annual mean temperature on year, in degrees per century."""
    annual = (
        dated(readings).where(F.col("year").between(first_year, last_year) & F.col("avg_temp").isNotNull())
        .groupBy("country", "year")
        .agg(F.avg("avg_temp").alias("annual_mean"))
    )
    return (
        annual.groupBy("country")
        .agg(F.count(F.lit(1)).alias("years"),
             (F.regr_slope("annual_mean", F.col("year").cast("double")) * 100).alias("slope_per_century"))
        .where(F.col("years") >= min_years)
    )


def temperature_coverage_gaps(readings: DataFrame) -> DataFrame:
    """First and last month of each city series and the months in between without a reading."""
    month_index = F.year("date") * 12 + F.month("date")
    return (
        dated(readings)
        .groupBy("city", "country")
        .agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count_distinct(F.when(F.col("avg_temp").isNotNull(), F.col("date"))).alias("months_with_reading"),
            (F.max(month_index) - F.min(month_index) + 1).alias("span"),
        )
        .select("city", "country", "first_month", "last_month", "months_with_reading",
                (F.col("span") - F.col("months_with_reading")).cast("bigint").alias("missing_months"))
    )


def city_temperature_latest(readings: DataFrame) -> DataFrame:
    """Latest date with a reading per city, and the greatest reading on that date."""
    known = dated(readings).where(F.col("avg_temp").isNotNull())
    return known.groupBy("city", "country").agg(
        F.max("date").alias("latest_date"),
        F.max_by("avg_temp", F.struct("date", "avg_temp")).alias("avg_temp"),
    )


def impute_missing_temperatures(readings: DataFrame) -> DataFrame:
    """Fill dates without any reading by the city's mean for the same calendar month."""
    r = dated(readings)
    missing = (
        r.groupBy("city", "country", "date")
        .agg(F.count("avg_temp").alias("known"))
        .where(F.col("known") == 0)
        .withColumn("month", F.month("date"))
    )
    normals = (
        r.where(F.col("avg_temp").isNotNull())
        .groupBy("city", "country", "month")
        .agg(F.avg("avg_temp").alias("imputed_temp"))
    )
    return missing.join(normals, ["city", "country", "month"], "left").select(
        "city", "country", "date", "imputed_temp"
    )


@F.arrow_udf(StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """Names in upper case, without accents, with single blanks and none at the ends; for lists of distinct names."""
    plain = lambda x: "".join(c for c in unicodedata.normalize("NFD", x.upper()) if not unicodedata.combining(c))
    return pa.array([None if x is None else " ".join(plain(x).split()) for x in names.to_pylist()], pa.string())


def match_country_names(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Link each ``country`` of ``names`` to the codes of the lookup, as ``country, code, label, match``.

    ``exact``: equal but for case, accents and blanks.  A name without such a label may be ``extended`` by one: the label
    goes on with a blank, a comma or a bracket, as CHINA, PRC does for CHINA, but GUINEA-BISSAU not for GUINEA.  All
    labels that fit are kept; ``none`` marks a name without any.

    Each label lists the starts that a name may equal, so names are found by equality and not by comparing all pairs.
    """
    names = names.select("country").distinct().withColumn("name", plain_name("country"))
    labels = countries.select("code", F.col("country").alias("label")).withColumn("plain", plain_name("label"))
    ends = F.filter(F.sequence(F.lit(1), F.length("plain")), lambda k: F.substring("plain", k + 1, F.lit(1)).isin(" ", ",", "("))
    starts = F.transform(ends, lambda k: F.struct(F.substring("plain", F.lit(1), k).alias("name"), F.lit("extended").alias("match")))
    keys = labels.where("plain != ''").select("code", "label", F.inline(F.concat(F.array(F.struct(F.col("plain").alias("name"), F.lit("exact").alias("match"))), starts)))
    found = names.join(F.broadcast(keys), "name", "left")  # a few starts for each entry of the code list
    exact = F.max(F.col("match") == "exact").over(Window.partitionBy("country"))
    return found.withColumn("has_exact", F.coalesce(exact, F.lit(False))).where(~F.col("has_exact") | (F.col("match") == "exact")).select(
        "country", "code", "label", F.coalesce("match", F.lit("none")).alias("match"))


# reference SQL (DuckDB) ---------------------------------------------------

COUNTRY_MONTHLY_NORMALS_SQL = ALL_CTES + """
SELECT country, month, count(avg_temp) AS readings, avg(avg_temp) AS mean_temp
FROM readings WHERE date IS NOT NULL AND avg_temp IS NOT NULL GROUP BY ALL
"""

COUNTRY_WARMING_TREND_SQL = ALL_CTES + """
, a AS (SELECT country, year, avg(avg_temp) AS annual_mean FROM readings
        WHERE date IS NOT NULL AND avg_temp IS NOT NULL AND year BETWEEN 1900 AND 2012 GROUP BY ALL)
SELECT country, count(*) AS years, regr_slope(annual_mean, year) * 100 AS slope_per_century
FROM a GROUP BY country HAVING count(*) >= 10
"""

TEMPERATURE_COVERAGE_GAPS_SQL = ALL_CTES + """
SELECT city, country, min(date) AS first_month, max(date) AS last_month,
       count(DISTINCT date) FILTER (WHERE avg_temp IS NOT NULL) AS months_with_reading,
       CAST(max(year(date) * 12 + month(date)) - min(year(date) * 12 + month(date)) + 1
            - count(DISTINCT date) FILTER (WHERE avg_temp IS NOT NULL) AS BIGINT) AS missing_months
FROM readings WHERE date IS NOT NULL GROUP BY ALL
"""

CITY_TEMPERATURE_LATEST_SQL = ALL_CTES + """
, k AS (SELECT * FROM readings WHERE date IS NOT NULL AND avg_temp IS NOT NULL),
l AS (SELECT city, country, max(date) AS latest_date FROM k GROUP BY ALL)
SELECT l.city, l.country, l.latest_date, max(k.avg_temp) AS avg_temp
FROM l JOIN k ON k.city = l.city AND k.country = l.country AND k.date = l.latest_date GROUP BY ALL
"""

IMPUTE_MISSING_TEMPERATURES_SQL = ALL_CTES + """
, d AS (SELECT * FROM readings WHERE date IS NOT NULL),
m AS (SELECT city, country, date FROM d GROUP BY ALL HAVING count(avg_temp) = 0),
n AS (SELECT city, country, month, avg(avg_temp) AS imputed_temp FROM d WHERE avg_temp IS NOT NULL GROUP BY ALL)
SELECT m.city, m.country, m.date, n.imputed_temp
FROM m LEFT JOIN n ON n.city = m.city AND n.country = m.country AND n.month = month(m.date)
"""

_PLAIN_NAME = "trim(regexp_replace(strip_accents(upper({})), '\\s+', ' ', 'g'))"
MATCH_COUNTRY_NAMES_SQL = ALL_CTES + f"""
, names AS (SELECT DISTINCT country, {_PLAIN_NAME.format("country")} AS name FROM readings),
coded AS (SELECT code, country AS label, {_PLAIN_NAME.format("country")} AS plain FROM countries),
exact AS (SELECT n.country, c.code, c.label, 'exact' AS match FROM names n JOIN coded c ON n.name = c.plain AND n.name <> ''),
extended AS (
  SELECT n.country, c.code, c.label, 'extended' AS match FROM names n JOIN coded c
  ON n.name <> '' AND starts_with(c.plain, n.name) AND substr(c.plain, length(n.name) + 1, 1) IN (' ', ',', '(')
  WHERE n.country NOT IN (SELECT country FROM exact)
),
found AS (SELECT * FROM exact UNION ALL SELECT * FROM extended)
SELECT * FROM found UNION ALL SELECT country, NULL, NULL, 'none' FROM names WHERE country NOT IN (SELECT country FROM found)
"""


# jobs ----------------------------------------------------------------------

def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.from_folder(spark, folder).readings


def country_monthly_normals_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_monthly_normals(_readings(spark, folder))


def country_warming_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_warming_trend(_readings(spark, folder))


def temperature_coverage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_coverage_gaps(_readings(spark, folder))


def city_temperature_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_temperature_latest(_readings(spark, folder))


def impute_missing_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute_missing_temperatures(_readings(spark, folder))


def match_country_names_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return match_country_names(t.readings, t.countries)
