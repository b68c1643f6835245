"""Who is in the country when: visitors on each day, the summary behind a daily dashboard, and departures nobody recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.casts import sas_date, text_to_date_mdy
from portolan.plans.arrivals import stay_days
from portolan.plans.sql_base import ALL_CTES
from portolan.plans.sql_base import sas_date as sql_sas_date
from portolan.plans.tables import Tables
from portolan.session import new_work_dir
from portolan.sources import tables as store


def visitors_present_by_day(current: DataFrame, year: int = 2016) -> DataFrame:
    """Visitors in each destination state on each day of ``year``; days without any are left out.

    ``present``: records that have arrived and depart later than the day.  ``no_departure``: records that have arrived
    and have no departure date, so nobody knows whether they left.  A null state is a value of its own.

    Each stay adds one on its first day and takes one away on the day it ends.  These changes are summed by state and
    day first; the running sums then run over at most one row for each day of the year and state, never over records.
    """
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    stays = current.select(F.col("i94addr").alias("state_code"), sas_date("arrdate").alias("arrival"), sas_date("depdate").alias("departure"))
    stays = stays.where(F.col("arrival") <= last).withColumn("start", F.greatest("arrival", first))
    stays = stays.where(F.col("departure").isNull() | (F.col("departure") > F.col("start")))
    leaves = F.col("departure").isNotNull().cast("long")
    change = lambda day, present, unknown: F.struct(day.alias("day"), present.alias("present"), unknown.alias("no_departure"))
    zero = F.lit(0).cast("long")
    changes = stays.select("state_code", F.explode(F.array(change(F.col("start"), leaves, 1 - leaves), change(F.col("departure"), -leaves, zero))).alias("c"))
    changes = changes.where(F.col("c.day") <= last).groupBy("state_code", F.col("c.day").alias("day")).agg(
        F.sum("c.present").alias("present"), F.sum("c.no_departure").alias("no_departure"))
    order = Window.partitionBy("state_code").orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.date_add(last, 1))
    levels = changes.select("state_code", "day", F.date_sub(until, 1).alias("until"), *[F.sum(c).over(order).alias(c) for c in ("present", "no_departure")])
    return levels.where("present > 0 or no_departure > 0").select(
        "state_code", F.explode(F.sequence("day", "until")).alias("day"), "present", "no_departure")


def dashboard_summary(current: DataFrame) -> DataFrame:
    """Records, departures and mean stay by month, state and visa category, and by every subset of the three.

    ``all_months``, ``all_states`` and ``all_visas`` tell a total from a null value.  Records are counted once for each
    combination; the eight groupings are built from these counts.
    """
    stay = stay_days(current)
    one = current.groupBy(F.col("i94mon").alias("month"), F.col("i94addr").alias("state_code"), F.col("i94visa").alias("visa_code")).agg(
        F.count("*").alias("records"), F.count("depdate").alias("departed"),
        F.count_if(stay >= 0).alias("stays"), F.sum(F.when(stay >= 0, stay.cast("long"))).alias("days"))
    total = {"month": "all_months", "state_code": "all_states", "visa_code": "all_visas"}
    cube = one.cube(*total).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in total.items()], *[F.sum(c).alias(c) for c in ("records", "departed", "stays", "days")])
    return cube.select(*[x for pair in total.items() for x in pair], "records", "departed",
                       F.when(F.col("stays") > 0, F.col("days") / F.col("stays")).alias("mean_stay_days"))


def missing_departures(current: DataFrame) -> DataFrame:
    """Records without a departure whose traveller arrived again later, and so must have left by then.

    One admission number is one traveller.  ``left_by``: the traveller's next arrival date; ``next_cicid``: the record
    that arrived then; ``in_time``: whether that is within the admitted stay, null if its end is not known.

    Arrivals are reduced to one row for each traveller and date first, so the search for the next date never runs over
    more rows than there are days, even for a number that very many records share.
    """
    rows = current.select("cicid", "admnum", sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date"),
                          text_to_date_mdy("dtaddto").alias("admitted_until")).where("admnum is not null and arrival_date is not null")
    days = rows.groupBy("admnum", "arrival_date").agg(F.min("cicid").alias("cicid"))
    order = Window.partitionBy("admnum").orderBy("arrival_date")
    later = days.select("admnum", "arrival_date", F.lead("arrival_date").over(order).alias("left_by"), F.lead("cicid").over(order).alias("next_cicid"))
    found = rows.where("departure_date is null").join(later.where("left_by is not null"), ["admnum", "arrival_date"])
    return found.select("cicid", "arrival_date", "left_by", "next_cicid", "admitted_until", (F.col("left_by") <= F.col("admitted_until")).alias("in_time"))


# reference SQL (DuckDB) ---------------------------------------------------

VISITORS_PRESENT_BY_DAY_SQL = ALL_CTES + f"""
, stays AS (SELECT i94addr AS state_code, {sql_sas_date("arrdate")} AS arrival, {sql_sas_date("depdate")} AS departure FROM current),
days AS (SELECT CAST(unnest(range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT state_code, day, count(*) FILTER (departure > day) AS present, count(*) FILTER (departure IS NULL) AS no_departure
FROM stays JOIN days ON arrival <= day GROUP BY ALL HAVING present > 0 OR no_departure > 0
"""

DASHBOARD_SUMMARY_SQL = ALL_CTES + f"""
, stays AS (SELECT *, {sql_sas_date("depdate")} - {sql_sas_date("arrdate")} AS stay FROM current)
SELECT i94mon AS month, grouping(i94mon) = 1 AS all_months, i94addr AS state_code, grouping(i94addr) = 1 AS all_states,
       i94visa AS visa_code, grouping(i94visa) = 1 AS all_visas,
       count(*) AS records, count(depdate) AS departed, avg(stay) FILTER (stay >= 0) AS mean_stay_days
FROM stays GROUP BY CUBE (i94mon, i94addr, i94visa)
"""

_UNTIL = "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END"
MISSING_DEPARTURES_SQL = ALL_CTES + f"""
, r AS (SELECT cicid, admnum, {sql_sas_date("arrdate")} AS arrival_date, {sql_sas_date("depdate")} AS departure_date,
               {_UNTIL} AS admitted_until FROM current)
SELECT a.cicid, a.arrival_date, min(b.arrival_date) AS left_by, arg_min(b.cicid, (b.arrival_date, b.cicid)) AS next_cicid,
       a.admitted_until, min(b.arrival_date) <= a.admitted_until AS in_time
FROM r a JOIN r b ON a.admnum = b.admnum AND b.arrival_date > a.arrival_date
WHERE a.departure_date IS NULL GROUP BY a.cicid, a.arrival_date, a.admitted_until
"""


# jobs ----------------------------------------------------------------------

def visitors_present_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_present_by_day(Tables.from_folder(spark, folder).current_with("i94addr", "arrdate", "depdate"))


def dashboard_summary_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the summary table at ``path``, replacing the earlier one, and open it."""
    path = path or store.table_path(new_work_dir(spark, "dashboard"), "arrivals_summary")
    current = Tables.from_folder(spark, folder).current_with("i94mon", "i94addr", "i94visa", "arrdate", "depdate")
    store.write_table(dashboard_summary(current), path)
    return store.read_table(spark, path)


def missing_departures_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_departures(Tables.from_folder(spark, folder).current_with("admnum", "arrdate", "depdate", "dtaddto"))
