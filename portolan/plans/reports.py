"""Data-quality reports over the raw and staged inputs.

These reports find what a build would silently absorb: repeated and
restated records, codes missing from the code lists, rows that break basic
rules, conflicting demographic lines, and the shape of each input column.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.casts import double_to_int, sas_date
from portolan.model import DRIFT_COLUMNS
from portolan.operators.profile import distinct_counts, infer_text_types, profile_columns
from portolan.plans.sql_base import ALL_CTES, double_int
from portolan.plans.tables import Tables
from portolan.sources import tables as store
from portolan.sources.landing import Landing, conform_raw_arrivals, file_manifest
from portolan.session import new_work_dir

KEY_COLUMNS = ["i94mon", "i94port", "i94addr", "i94cit", "i94res", "i94visa", "visatype"]


def duplicate_records(records: DataFrame) -> DataFrame:
    """Record ids on two or more raw rows: rows, landing files, and distinct versions.

    A version is a distinct row once ``source_file`` and ``received_at`` are
    set aside (NULL equals NULL, NaN equals NaN, as in Spark grouping).  A
    128-bit checksum stands for a row's values, so no shuffle carries the wide
    rows.  Ids are counted first on the id column alone; only rows of repeated
    ids then take part in the distinct counts.
    """
    payload = [c for c in records.columns if c not in ("source_file", "received_at", "cicid")]
    kinds = dict(records.dtypes)
    # Adding 0 turns -0.0 into 0.0, its equal.
    values = [(F.col(f"`{c}`") + F.lit(0).cast(kinds[c]) if kinds[c] in ("double", "float") else F.col(f"`{c}`")).cast("string") for c in payload]
    keyed = records.select(double_to_int("cicid").alias("cicid"), "source_file", F.unhex(F.md5(F.to_json(F.array(*values)))).alias("version")).where("cicid is not null")
    repeated = keyed.groupBy("cicid").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    candidates = keyed.join(repeated.select("cicid"), "cicid", "left_semi")
    return (
        candidates.groupBy("cicid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("version").alias("versions"),
        )
    )


CODE_CHECKS = [
    ("state", "i94addr"), ("port", "i94port"), ("mode", "i94mode"), ("visa", "i94visa"),
    ("citizenship", "i94cit"), ("residence", "i94res"),
]


def orphan_codes(staged: DataFrame, states: DataFrame, ports: DataFrame, modes: DataFrame,
                 visas: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes used by arrival rows that have no entry in the matching lookup, with row counts.

    One scan: each row yields its six (code type, code) pairs, which are
    counted with a partial aggregate; the counted codes then meet the listed
    codes of all lookups (a set fixed by the code list, broadcast) in one
    anti-join.  Codes compare as text exactly; integer codes print without
    decimals on both sides.
    """
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("code_type"), F.col(col).cast("string").alias("code"))
        for kind, col in CODE_CHECKS
    ])
    counts = (
        staged.select(F.inline(pairs))
        .where(F.col("code").isNotNull())
        .groupBy("code_type", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = [
        states.select(F.lit("state").alias("code_type"), F.col("state_code").alias("code")),
        ports.select(F.lit("port").alias("code_type"), F.col("port_code").alias("code")),
        modes.select(F.lit("mode").alias("code_type"), F.col("mode_code").cast("string").alias("code")),
        visas.select(F.lit("visa").alias("code_type"), F.col("visa_code").cast("string").alias("code")),
        countries.select(F.lit("citizenship").alias("code_type"), F.col("code").cast("string").alias("code")),
        countries.select(F.lit("residence").alias("code_type"), F.col("code").cast("string").alias("code")),
    ]
    known = listed[0]
    for part in listed[1:]:
        known = known.unionByName(part)
    return counts.join(F.broadcast(known.where(F.col("code").isNotNull())), ["code_type", "code"], "left_anti")


def quarantine_reason(df: DataFrame):
    arrival = sas_date("arrdate")
    return (
        F.when(F.col("cicid").isNull(), "no_record_id")
        .when(F.col("arrdate").isNull() | F.isnan("arrdate"), "no_arrival_date")
        .when(~F.coalesce(F.col("i94mon") == F.month(arrival), F.lit(False)), "bad_month")
        .when(F.col("depdate") < F.col("arrdate"), "departure_before_arrival")
        .when((F.col("i94bir") < 0) | (F.col("i94bir") > 120), "bad_age")
    )


def split_invalid(staged_with_landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); the first failing rule is the reason."""
    marked = staged_with_landing.withColumn("reason", quarantine_reason(staged_with_landing))
    valid = marked.where(F.col("reason").isNull()).drop("reason")
    quarantined = marked.where(F.col("reason").isNotNull())
    return valid, quarantined


def demographics_conflicts(staged_demographics: DataFrame) -> DataFrame:
    """City population groups whose repeated lines disagree on the group size."""
    return (
        staged_demographics.groupBy("city", "state", "race")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("count").alias("distinct_counts"))
        .where(F.col("distinct_counts") >= 2)
    )


def scan_arrival_files(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listed data file: its rows, and whether any row carries a drift column value.

    Records are reduced per file first; the manifest (one row per file) then
    meets one row per file, and files without rows report 0.
    """
    conformed = conform_raw_arrivals(records)
    drift = F.greatest(*[F.col(c).isNotNull() for c in DRIFT_COLUMNS])
    per_file = conformed.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(drift).alias("drift"))
    return manifest.select("path").join(per_file, "path", "left").select(
        "path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("drift", F.lit(False)).alias("drift"),
    )


def reconcile_files(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Where each row of each landing file went: without an id, repeated, superseded or current.

    A record id is ``current`` in the file of its newest version and ``superseded`` in every other file that has it;
    further rows of an id in one file are ``repeats``.  Rows are counted by file and id first, and only these counts are
    compared by id.  Files that are listed but hold no rows, and unlisted ones, are there too.
    """
    held = records.select("source_file", double_to_int("cicid").alias("id"), "received_at").groupBy("source_file", "id").agg(
        F.count("*").alias("n"), F.max("received_at").alias("received_at"))
    newest = held.where("id is not null").groupBy("id").agg(F.max(F.struct("received_at", "source_file")).alias("newest")).select("id", "newest.source_file")
    won = newest.groupBy("source_file").agg(F.count("*").alias("current"))
    files = held.groupBy("source_file").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("without_id"), F.count("id").alias("ids"))
    files = files.join(won, "source_file", "left").join(
        manifest.select(F.col("path").alias("source_file"), F.lit(True).alias("listed")), "source_file", "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return files.select(
        F.col("source_file").alias("path"), F.coalesce("listed", F.lit(False)).alias("listed"), count("rows").alias("rows"),
        count("without_id").alias("without_id"), (count("rows") - count("without_id") - count("ids")).alias("repeats"),
        (count("ids") - count("current")).alias("superseded"), count("current").alias("current"))


# reference SQL (DuckDB) ---------------------------------------------------

DUPLICATE_RECORDS_SQL = ALL_CTES + f"""
SELECT {double_int("cicid")} AS cicid, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa,
             count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender,
             insnum, airline, admnum, fltno, visatype, validres, delete_days, delete_mexl, delete_dup,
             delete_visa, delete_recdup)) AS versions
FROM arrival_records WHERE {double_int("cicid")} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_CODES_SQL = ALL_CTES + """
SELECT 'state' AS code_type, i94addr AS code, count(*) AS rows FROM staged
WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT state_code FROM states WHERE state_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'port', i94port, count(*) FROM staged
WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT port_code FROM ports WHERE port_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'mode', CAST(i94mode AS VARCHAR), count(*) FROM staged
WHERE i94mode IS NOT NULL AND i94mode NOT IN (SELECT mode_code FROM modes WHERE mode_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'visa', CAST(i94visa AS VARCHAR), count(*) FROM staged
WHERE i94visa IS NOT NULL AND i94visa NOT IN (SELECT visa_code FROM visas WHERE visa_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'citizenship', CAST(i94cit AS VARCHAR), count(*) FROM staged
WHERE i94cit IS NOT NULL AND i94cit NOT IN (SELECT code FROM countries WHERE code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'residence', CAST(i94res AS VARCHAR), count(*) FROM staged
WHERE i94res IS NOT NULL AND i94res NOT IN (SELECT code FROM countries WHERE code IS NOT NULL) GROUP BY 2
"""

QUARANTINE_SQL = ALL_CTES + """
SELECT cicid, source_file,
  CASE WHEN cicid IS NULL THEN 'no_record_id'
       WHEN arrdate IS NULL OR isnan(arrdate) THEN 'no_arrival_date'
       WHEN i94mon IS NULL OR abs(arrdate) >= 2900000
            OR i94mon <> month(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) THEN 'bad_month'
       WHEN depdate < arrdate THEN 'departure_before_arrival'
       WHEN i94bir < 0 OR i94bir > 120 THEN 'bad_age' END AS reason
FROM staged_landing
"""
QUARANTINE_SQL = "SELECT * FROM (" + QUARANTINE_SQL + ") WHERE reason IS NOT NULL"

DEMOGRAPHICS_CONFLICTS_SQL = ALL_CTES + """
SELECT city, state, race, count(*) AS rows, count(DISTINCT count) AS distinct_counts
FROM demographics GROUP BY ALL HAVING count(DISTINCT count) >= 2
"""

SCAN_ARRIVAL_FILES_SQL = ALL_CTES + """
SELECT m.path, count(r.source_file) AS rows,
       coalesce(bool_or(r.validres IS NOT NULL OR r.delete_days IS NOT NULL OR r.delete_mexl IS NOT NULL
                        OR r.delete_dup IS NOT NULL OR r.delete_visa IS NOT NULL OR r.delete_recdup IS NOT NULL),
                false) AS drift
FROM manifest m LEFT JOIN arrival_records r ON r.source_file = m.path GROUP BY m.path
"""

_DK = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values, bool_or({c} IS NULL) AS has_null FROM staged"
    for c in KEY_COLUMNS
)
DISTINCT_KEY_COUNTS_SQL = ALL_CTES + f"SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values, has_null FROM ({_DK})"

RECONCILE_FILES_SQL = ALL_CTES + f"""
, held AS (SELECT source_file, received_at, {double_int("cicid")} AS id FROM arrival_records),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC) AS newest,
                  row_number() OVER (PARTITION BY id, source_file ORDER BY received_at DESC) AS own FROM held),
marked AS (SELECT *, first_value(source_file) OVER (PARTITION BY id ORDER BY newest) AS winner FROM ranked),
files AS (SELECT path FROM manifest UNION SELECT source_file FROM arrival_records)
SELECT path, path IN (SELECT path FROM manifest) AS listed, count(source_file) AS rows,
       count(*) FILTER (source_file IS NOT NULL AND id IS NULL) AS without_id, count(*) FILTER (id IS NOT NULL AND own > 1) AS repeats,
       count(*) FILTER (id IS NOT NULL AND own = 1 AND winner <> source_file) AS superseded,
       count(*) FILTER (id IS NOT NULL AND own = 1 AND winner = source_file) AS current
FROM files LEFT JOIN marked ON source_file = path GROUP BY path
"""


# jobs ----------------------------------------------------------------------

def duplicate_records_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_records(Landing.from_folder(spark, folder).arrival_records)


def orphan_codes_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.from_folder(spark, folder)
    return orphan_codes(t.arrivals, t.states, t.ports, t.modes, t.visas, t.countries)


def quarantine_invalid_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid staged rows and quarantined rows to two tables; return the quarantine."""
    t = Tables.from_folder(spark, folder)
    # Both tables come from one staging pass; the staged rows spill to disk if needed.
    staged = t.arrivals_with_landing.persist(StorageLevel.MEMORY_AND_DISK)
    root = new_work_dir(spark, "quarantine")
    try:
        valid, quarantined = split_invalid(staged)
        store.write_table(valid, store.table_path(root, "arrivals_valid"))
        store.write_table(quarantined, store.table_path(root, "arrivals_quarantine"))
    finally:
        staged.unpersist()
    stored = store.read_table(spark, store.table_path(root, "arrivals_quarantine"))
    return stored.select("cicid", "source_file", "reason")


def demographics_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return demographics_conflicts(Tables.from_folder(spark, folder).demographics)


def scan_arrival_files_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    return scan_arrival_files(landing.arrival_records, file_manifest(landing.arrival_files))


def profile_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(Landing.from_folder(spark, folder).arrival_records)


def infer_column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    return infer_text_types(landing.city_demographics, "city_demographics").unionByName(
        infer_text_types(landing.city_temperatures, "city_temperatures"))


def distinct_key_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_counts(Tables.from_folder(spark, folder).arrivals, KEY_COLUMNS)


def reconcile_files_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    return reconcile_files(landing.arrival_records, file_manifest(landing.arrival_files))
