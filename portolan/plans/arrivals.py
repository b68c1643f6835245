"""Arrival analytics over current records (one row per record id) and the fact.

Every grouping here first reduces rows with a partial (map-side) aggregate;
windows and rankings run only on the aggregated rows, whose number is bounded
by ports, countries, months or days rather than by arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.casts import sas_date, text_to_date_mdy
from portolan.operators.relational import lookup_join, rank_within
from portolan.plans.sql_base import ALL_CTES
from portolan.plans.tables import Tables

AGE_BANDS = [(0, 17, "0-17"), (18, 29, "18-29"), (30, 44, "30-44"), (45, 64, "45-64"), (65, 120, "65-120")]


def stay_days(df: DataFrame) -> Column:
    """Days from arrival to departure (both SAS day numbers, floored to dates)."""
    return F.datediff(sas_date("depdate"), sas_date("arrdate"))


def with_stays(current: DataFrame) -> DataFrame:
    """Records with both dates and a stay of zero days or more, with ``stay``."""
    return current.withColumn("stay", stay_days(current)).where(F.col("stay") >= 0)


def arrivals_by_country_visa(current: DataFrame, countries: DataFrame) -> DataFrame:
    counts = current.groupBy("i94cit", "i94visa").agg(F.count(F.lit(1)).alias("records"))
    return lookup_join(counts, countries, "i94cit", "code").select(
        F.col("i94cit").alias("citizen_country"), "country", F.col("i94visa").alias("visa_code"), "records"
    )


def stay_length_by_visa(current: DataFrame) -> DataFrame:
    """Count, mean, range and lower median of stays per visa category.

    Stays are counted per (visa, stay) first; the median is the smallest stay
    whose cumulative count reaches half the group.  Work after the first
    aggregate is bounded by the number of distinct stay lengths, so a visa
    category holding most records never gathers its rows in one task.
    """
    per_stay = (
        with_stays(current).where(F.col("i94visa").isNotNull())
        .groupBy("i94visa", "stay").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("i94visa")
    cum = F.sum("n").over(w.orderBy("stay").rowsBetween(Window.unboundedPreceding, 0))
    marked = per_stay.withColumn("cum", cum).withColumn("total", F.sum("n").over(w))
    return marked.groupBy("i94visa").agg(
        F.first("total").alias("records"),
        (F.sum(F.col("stay") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.min("stay").alias("min_days"),
        F.max("stay").alias("max_days"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("stay"))).alias("median_days"),
    ).select(F.col("i94visa").alias("visa_code"), "records", "mean_days", "min_days", "max_days", "median_days")


def overstay_candidates(current: DataFrame, cutoff: str = "2017-01-31") -> DataFrame:
    """Records without a departure whose admitted-until date is before ``cutoff``."""
    until = text_to_date_mdy("dtaddto")
    cut = F.lit(cutoff).cast("date")
    return (
        current.where(F.col("depdate").isNull())
        .withColumn("admitted_until", until)
        .where(F.col("admitted_until") < cut)
        .select(
            "cicid", F.col("i94port").alias("port_code"), "visatype", sas_date("arrdate").alias("arrival_date"),
            "admitted_until", F.datediff(cut, F.col("admitted_until")).alias("days_over"),
        )
    )


def overstay_rate_by_country(current: DataFrame, countries: DataFrame, cutoff: str = "2017-01-31") -> DataFrame:
    """Share of each citizenship country's records that overstayed at ``cutoff``, ranked; equal rates share a rank.

    Records without a readable admitted-until date count as records, never as
    overstays.  The ranking runs on one row per country.
    """
    over = F.col("depdate").isNull() & (text_to_date_mdy("dtaddto") < F.lit(cutoff).cast("date"))
    rates = (
        current.where(F.col("i94cit").isNotNull())
        .groupBy("i94cit")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(over).alias("overstays"))
        .withColumn("rate", F.col("overstays") / F.col("records"))
        .withColumn("rank", F.rank().over(Window.orderBy(F.desc("rate"))))
    )
    return lookup_join(rates, countries, "i94cit", "code").select(
        F.col("i94cit").alias("citizen_country"), "country", "records", "overstays", "rate", "rank")


def departure_match_rate_by_month(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("i94mon").isNotNull())
        .groupBy("i94mon")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("matflag") == "M", 1)).alias("matched"),
        )
        .select(F.col("i94mon").alias("month"), "records", "matched",
                (F.col("matched") / F.col("records")).alias("rate"))
    )


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), "unknown").when((age < 0) | (age > 120), "invalid")
    for lo, hi, name in AGE_BANDS:
        out = out.when(age.between(lo, hi), name)
    return out


def age_bands_by_visa(current: DataFrame) -> DataFrame:
    return (
        current.groupBy(F.col("i94visa").alias("visa_code"), age_band(F.col("i94bir")).alias("band"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def gender_share_by_country(current: DataFrame) -> DataFrame:
    female = F.count(F.when(F.col("gender") == "F", 1))
    male = F.count(F.when(F.col("gender") == "M", 1))
    return (
        current.groupBy(F.col("i94cit").alias("citizen_country"))
        .agg(F.count(F.lit(1)).alias("records"), female.alias("female"), male.alias("male"))
        .select(
            "citizen_country", "records", "female", "male",
            (F.col("records") - F.col("female") - F.col("male")).alias("other"),
            F.when(F.col("female") + F.col("male") > 0,
                   F.col("female") / (F.col("female") + F.col("male"))).alias("female_share"),
        )
    )


def airline_share_by_port(current: DataFrame, air_mode: int = 1) -> DataFrame:
    counts = (
        current.where((F.col("i94mode") == air_mode) & F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port_code"), "airline")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    share = F.col("records") / F.sum("records").over(Window.partitionBy("port_code"))
    return counts.withColumn("share", share)


def daily_arrivals_rolling(current: DataFrame, days: int = 7) -> DataFrame:
    """Arrivals per port and day with a trailing ``days``-day total (calendar days, gaps add 0)."""
    daily = (
        current.withColumn("arrival_date", sas_date("arrdate"))
        .where(F.col("i94port").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy(F.col("i94port").alias("port_code"), "arrival_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    w = Window.partitionBy("port_code").orderBy(F.unix_date("arrival_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d", F.sum("arrivals").over(w))


def country_rank_by_month(current: DataFrame, top: int = 10) -> DataFrame:
    counts = (
        current.where(F.col("i94mon").isNotNull() & F.col("i94cit").isNotNull())
        .groupBy(F.col("i94mon").alias("month"), F.col("i94cit").alias("citizen_country"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    ranked = rank_within(counts, ["month"], [F.col("records").desc()], name="dense_rank", kind="dense_rank")
    return ranked.where(F.col("dense_rank") <= top)


def repeat_travellers(current: DataFrame) -> DataFrame:
    arrival = sas_date("arrdate")
    return (
        current.where(F.col("admnum").isNotNull())
        .groupBy("admnum")
        .agg(F.count(F.lit(1)).alias("records"), F.min(arrival).alias("first_arrival"),
             F.max(arrival).alias("last_arrival"))
        .where(F.col("records") >= 2)
    )


def approx_distinct_travellers_by_port(current: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct admission numbers per port.

    One mergeable sketch per port, all of the same kind: it keeps few values
    nearly exactly and many with a relative error of about 0.8 % at
    2 ** 14 registers.  A port without any admission number counts 0.
    """
    sketch = F.hll_sketch_agg(F.col("admnum").cast("string"), lg_registers)
    return (
        current.where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port_code"))
        .agg(F.hll_sketch_estimate(sketch).alias("distinct_admissions"))
    )


def approx_stay_quantiles_by_visa(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of stay per visa from a mergeable quantile sketch."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return (
        with_stays(current).where(F.col("i94visa").isNotNull())
        .groupBy(F.col("i94visa").alias("visa_code"))
        .agg(q.alias("q"))
        .select("visa_code", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_hitter_ports(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports holding at least ``min_share`` of records.

    Counts per port are exact: a partial aggregate over a key set bounded by
    the port list costs no more than a sketch, and exact counts meet any error
    budget.
    """
    counts = (
        current.where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port_code"))
        .agg(F.count(F.lit(1)).alias("approx_records"))
    )
    # Runs on one row per port after the aggregate.
    total = F.sum("approx_records").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("approx_records") >= F.col("_total") * min_share)
        .select("port_code", "approx_records")
    )


def sample_by_month(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of records with the same rate in every month stratum.

    Inclusion hashes (seed, record id), so a record's fate does not depend on
    partitioning or task order, and the same seed gives the same sample.
    """
    u = (F.xxhash64(F.lit(seed), F.col("cicid")).bitwiseAND(F.lit(0xFFFFFFFFFF)) / float(1 << 40))
    return current.where(u < fraction).select("cicid", "i94mon", "i94port", "i94cit", "i94visa")


def arrivals_by_port_month(fact: DataFrame, ports: DataFrame) -> DataFrame:
    counts = (
        fact.where(F.col("port_code").isNotNull() & F.col("month").isNotNull())
        .groupBy("port_code", "month")
        .agg(F.count_distinct("cic_id").alias("arrivals"))
    )
    p = ports.select(F.col("port_code").alias("_p"), "port_city")
    return lookup_join(counts, p, "port_code", "_p").select("port_code", "month", "port_city", "arrivals")


def top_ports_by_month(port_month: DataFrame, top: int = 5) -> DataFrame:
    ranked = rank_within(port_month, ["month"], [F.col("arrivals").desc()])
    return ranked.where(F.col("rank") <= top).select("month", "port_code", "arrivals", "rank")


def arrivals_per_capita_by_state(fact: DataFrame, demographics: DataFrame, states: DataFrame) -> DataFrame:
    arrivals = fact.where(F.col("state_code").isNotNull()).groupBy("state_code").agg(
        F.count_distinct("cic_id").alias("arrivals"))
    cities = demographics.groupBy("state_code", "city", "state").agg(F.max("total_population").alias("pop"))
    population = cities.groupBy("state_code").agg(F.sum("pop").alias("population"))
    out = (
        states.select("state_code")
        .join(arrivals, "state_code", "left")
        .join(population, "state_code", "left")
        .withColumn("arrivals", F.coalesce("arrivals", F.lit(0)).cast("bigint"))
    )
    per = F.when(F.col("population") > 0, F.col("arrivals") * 100000 / F.col("population"))
    return out.select("state_code", "arrivals", F.col("population").cast("bigint").alias("population"),
                      per.alias("per_100k"))


def arrivals_vs_origin_temperature(fact: DataFrame, immigrants: DataFrame, countries: DataFrame,
                                   normals: DataFrame) -> DataFrame:
    """Distinct travellers per citizenship country and month beside the country's normal for the month.

    Both sides are reduced to distinct (record id, month) and (record id,
    country) pairs before they meet, so the join never multiplies versions.
    """
    months = fact.where(F.col("month").isNotNull()).select("cic_id", "month").distinct()
    cit = immigrants.where(F.col("citizen_country").isNotNull()).select("cic_id", "citizen_country").distinct()
    counts = months.join(cit, "cic_id").groupBy("citizen_country", "month").agg(
        F.count_distinct("cic_id").alias("arrivals"))
    named = lookup_join(counts, countries, "citizen_country", "code")
    n = normals.select(F.col("country").alias("_c"), F.col("month").alias("_m"), "mean_temp")
    out = named.join(n, (F.col("country") == F.col("_c")) & (F.col("month") == F.col("_m")), "left")
    return out.select("citizen_country", "month", "country", "arrivals", "mean_temp")


def port_to_state_flows(fact: DataFrame, ports: DataFrame, states: DataFrame) -> DataFrame:
    """Where travellers go from each port of entry: distinct travellers per (port, destination state),
    with the port's city, the state's name and the flow's share of the port's travellers.

    Travellers are counted per (port, state) with a partial aggregate on
    (port, state, id); the share divides by the port's distinct travellers,
    counted the same way, so a traveller who entered one port towards two
    states counts once for the port.
    """
    known = fact.where(F.col("port_code").isNotNull() & F.col("state_code").isNotNull())
    # One rollup computes both levels from a single pass over the fact.
    levels = (
        known.rollup("port_code", "state_code")
        .agg(F.count_distinct("cic_id").alias("n"), F.grouping_id().alias("_level"))
        .where(F.col("port_code").isNotNull())
    )
    flows = levels.where(F.col("_level") == 0).select("port_code", "state_code", F.col("n").alias("travellers"))
    per_port = levels.where(F.col("_level") == 1).select("port_code", F.col("n").alias("port_travellers"))
    p = ports.select(F.col("port_code").alias("_p"), "port_city")
    s = states.select(F.col("state_code").alias("_s"), F.col("state").alias("state_name"))
    out = flows.join(per_port, "port_code")
    out = lookup_join(out, p, "port_code", "_p")
    out = lookup_join(out, s, "state_code", "_s")
    return out.select("port_code", "port_city", "state_code", "state_name", "travellers",
                      (F.col("travellers") / F.col("port_travellers")).alias("share"))


# reference SQL (DuckDB) ---------------------------------------------------

PORT_TO_STATE_FLOWS_SQL = ALL_CTES + """
, k AS (SELECT * FROM fact WHERE port_code IS NOT NULL AND state_code IS NOT NULL),
f AS (SELECT port_code, state_code, count(DISTINCT cic_id) AS travellers FROM k GROUP BY ALL),
t AS (SELECT port_code, count(DISTINCT cic_id) AS n FROM k GROUP BY ALL)
SELECT f.port_code, p.port_city, f.state_code, s.state AS state_name, f.travellers, f.travellers / t.n AS share
FROM f JOIN t USING (port_code) LEFT JOIN ports p ON f.port_code = p.port_code
LEFT JOIN states s ON f.state_code = s.state_code
"""

ARRIVALS_BY_COUNTRY_VISA_SQL = ALL_CTES + """
SELECT c0.i94cit AS citizen_country, c.country, c0.i94visa AS visa_code, c0.records
FROM (SELECT i94cit, i94visa, count(*) AS records FROM current GROUP BY ALL) c0
LEFT JOIN countries c ON c0.i94cit = c.code
"""

_STAYS = """
, stays AS (
  SELECT *, (DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER)) - (DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) AS stay
  FROM current WHERE depdate IS NOT NULL AND arrdate IS NOT NULL AND NOT isnan(depdate) AND NOT isnan(arrdate)
)
"""

STAY_LENGTH_BY_VISA_SQL = ALL_CTES + _STAYS + """
SELECT i94visa AS visa_code, count(*) AS records, avg(stay) AS mean_days, CAST(min(stay) AS INTEGER) AS min_days,
       CAST(max(stay) AS INTEGER) AS max_days, CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_days
FROM stays WHERE stay >= 0 AND i94visa IS NOT NULL GROUP BY i94visa
"""

OVERSTAY_CANDIDATES_SQL = ALL_CTES + """
, o AS (
  SELECT cicid, i94port AS port_code, visatype,
         CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
           AS admitted_until
  FROM current WHERE depdate IS NULL
)
SELECT *, CAST(DATE '2017-01-31' - admitted_until AS INTEGER) AS days_over FROM o
WHERE admitted_until < DATE '2017-01-31'
"""

OVERSTAY_RATE_BY_COUNTRY_SQL = ALL_CTES + """
, r AS (
  SELECT i94cit, count(*) AS records, count(*) FILTER (
    WHERE depdate IS NULL AND regexp_full_match(dtaddto, '[0-9]{8}')
      AND CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) < DATE '2017-01-31') AS overstays
  FROM current WHERE i94cit IS NOT NULL GROUP BY 1
)
SELECT r.i94cit AS citizen_country, c.country, records, overstays, overstays / records AS rate,
       CAST(rank() OVER (ORDER BY overstays / records DESC) AS INTEGER) AS rank
FROM r LEFT JOIN countries c ON r.i94cit = c.code
"""

DEPARTURE_MATCH_RATE_BY_MONTH_SQL = ALL_CTES + """
SELECT i94mon AS month, count(*) AS records, count(*) FILTER (WHERE matflag = 'M') AS matched,
       count(*) FILTER (WHERE matflag = 'M') / count(*) AS rate
FROM current WHERE i94mon IS NOT NULL GROUP BY 1
"""

AGE_BANDS_BY_VISA_SQL = ALL_CTES + """
SELECT i94visa AS visa_code,
       CASE WHEN i94bir IS NULL THEN 'unknown' WHEN i94bir < 0 OR i94bir > 120 THEN 'invalid'
            WHEN i94bir <= 17 THEN '0-17' WHEN i94bir <= 29 THEN '18-29' WHEN i94bir <= 44 THEN '30-44'
            WHEN i94bir <= 64 THEN '45-64' ELSE '65-120' END AS band,
       count(*) AS records
FROM current GROUP BY ALL
"""

GENDER_SHARE_BY_COUNTRY_SQL = ALL_CTES + """
SELECT i94cit AS citizen_country, count(*) AS records, count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) - count(*) FILTER (WHERE gender = 'F') - count(*) FILTER (WHERE gender = 'M') AS other,
       CASE WHEN count(*) FILTER (WHERE gender IN ('F', 'M')) > 0 THEN
         count(*) FILTER (WHERE gender = 'F') / count(*) FILTER (WHERE gender IN ('F', 'M')) END AS female_share
FROM current GROUP BY 1
"""

AIRLINE_SHARE_BY_PORT_SQL = ALL_CTES + """
SELECT port_code, airline, records, records / sum(records) OVER (PARTITION BY port_code) AS share
FROM (SELECT i94port AS port_code, airline, count(*) AS records FROM current
      WHERE i94mode = 1 AND i94port IS NOT NULL GROUP BY ALL)
"""

DAILY_ARRIVALS_ROLLING_SQL = ALL_CTES + """
, d AS (
  SELECT i94port AS port_code, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrival_date, count(*) AS arrivals
  FROM current WHERE i94port IS NOT NULL AND arrdate IS NOT NULL AND NOT isnan(arrdate) GROUP BY ALL
)
SELECT a.port_code, a.arrival_date, a.arrivals, sum(b.arrivals) AS rolling_7d
FROM d a JOIN d b ON a.port_code = b.port_code AND b.arrival_date BETWEEN a.arrival_date - 6 AND a.arrival_date
GROUP BY ALL
"""

COUNTRY_RANK_BY_MONTH_SQL = ALL_CTES + """
SELECT * FROM (
  SELECT month, citizen_country, records,
         CAST(dense_rank() OVER (PARTITION BY month ORDER BY records DESC) AS INTEGER) AS dense_rank
  FROM (SELECT i94mon AS month, i94cit AS citizen_country, count(*) AS records FROM current
        WHERE i94mon IS NOT NULL AND i94cit IS NOT NULL GROUP BY ALL)
) WHERE dense_rank <= 10
"""

REPEAT_TRAVELLERS_SQL = ALL_CTES + """
SELECT admnum, count(*) AS records,
       min(CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS first_arrival,
       max(CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS last_arrival
FROM current WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(*) >= 2
"""

ARRIVALS_BY_PORT_MONTH_SQL = ALL_CTES + """
SELECT f.port_code, f.month, p.port_city, f.arrivals
FROM (SELECT port_code, month, count(DISTINCT cic_id) AS arrivals FROM fact
      WHERE port_code IS NOT NULL AND month IS NOT NULL GROUP BY ALL) f
LEFT JOIN ports p ON f.port_code = p.port_code
"""

TOP_PORTS_BY_MONTH_SQL = ALL_CTES + """
SELECT * FROM (
  SELECT month, port_code, arrivals, CAST(rank() OVER (PARTITION BY month ORDER BY arrivals DESC) AS INTEGER) AS rank
  FROM (SELECT port_code, month, count(DISTINCT cic_id) AS arrivals FROM fact
        WHERE port_code IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = ALL_CTES + """
, a AS (SELECT state_code, count(DISTINCT cic_id) AS arrivals FROM fact WHERE state_code IS NOT NULL GROUP BY 1),
c AS (SELECT state_code, city, state, max(total_population) AS pop FROM demographics GROUP BY ALL),
p AS (SELECT state_code, sum(pop) AS population FROM c GROUP BY 1)
SELECT s.state_code, coalesce(a.arrivals, 0) AS arrivals, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population > 0 THEN coalesce(a.arrivals, 0) * 100000 / p.population END AS per_100k
FROM states s LEFT JOIN a ON s.state_code = a.state_code LEFT JOIN p ON s.state_code = p.state_code
"""

ARRIVALS_VS_ORIGIN_TEMPERATURE_SQL = ALL_CTES + """
, n AS (SELECT country, month, avg(avg_temp) AS mean_temp FROM readings
        WHERE date IS NOT NULL AND avg_temp IS NOT NULL GROUP BY ALL),
g AS (SELECT i.citizen_country, f.month, count(DISTINCT f.cic_id) AS arrivals
      FROM fact f JOIN immigrants i ON f.cic_id = i.cic_id
      WHERE i.citizen_country IS NOT NULL AND f.month IS NOT NULL GROUP BY ALL)
SELECT g.citizen_country, g.month, c.country, g.arrivals, n.mean_temp
FROM g LEFT JOIN countries c ON g.citizen_country = c.code LEFT JOIN n ON n.country = c.country AND n.month = g.month
"""


# jobs ----------------------------------------------------------------------

def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return Tables.from_folder(spark, folder).current_with(*columns)


def arrivals_by_country_visa_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return arrivals_by_country_visa(t.current_with("i94cit", "i94visa"), t.countries)


def stay_length_by_visa_job(spark: SparkSession, folder: str) -> DataFrame:
    return stay_length_by_visa(_current(spark, folder, "arrdate", "depdate", "i94visa"))


def overstay_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return overstay_candidates(_current(spark, folder, "i94port", "visatype", "arrdate", "depdate", "dtaddto"))


def overstay_rate_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return overstay_rate_by_country(t.current_with("i94cit", "depdate", "dtaddto"), t.countries)


def departure_match_rate_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return departure_match_rate_by_month(_current(spark, folder, "i94mon", "matflag"))


def age_bands_by_visa_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_bands_by_visa(_current(spark, folder, "i94visa", "i94bir"))


def gender_share_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return gender_share_by_country(_current(spark, folder, "i94cit", "gender"))


def airline_share_by_port_job(spark: SparkSession, folder: str) -> DataFrame:
    return airline_share_by_port(_current(spark, folder, "i94mode", "i94port", "airline"))


def daily_arrivals_rolling_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_arrivals_rolling(_current(spark, folder, "i94port", "arrdate"))


def country_rank_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_rank_by_month(_current(spark, folder, "i94mon", "i94cit"))


def repeat_travellers_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_travellers(_current(spark, folder, "admnum", "arrdate"))


def approx_distinct_travellers_by_port_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_travellers_by_port(_current(spark, folder, "i94port", "admnum"))


def approx_stay_quantiles_by_visa_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_stay_quantiles_by_visa(_current(spark, folder, "arrdate", "depdate", "i94visa"))


def heavy_hitter_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_ports(_current(spark, folder, "i94port"))


def sample_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_by_month(_current(spark, folder, "i94mon", "i94port", "i94cit", "i94visa"))


def arrivals_by_port_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return arrivals_by_port_month(t.fact, t.ports)


def top_ports_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_ports_by_month(arrivals_by_port_month_job(spark, folder))


def arrivals_per_capita_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return arrivals_per_capita_by_state(t.fact, t.demographics, t.states)


def port_to_state_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return port_to_state_flows(t.fact, t.ports, t.states)


def arrivals_vs_origin_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    from portolan.plans.climate import country_monthly_normals

    t = Tables.from_folder(spark, folder)
    return arrivals_vs_origin_temperature(t.fact, t.immigrants, t.countries, country_monthly_normals(t.readings))
