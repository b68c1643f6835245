"""What later landing files changed, and whether a new file looks like those before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.casts import sas_date
from portolan.model import ARRIVAL_COLUMNS
from portolan.operators.relational import build_side
from portolan.operators.staging import stage_landed_arrivals
from portolan.plans.sql_base import LANDED
from portolan.plans.sql_base import sas_date as sql_sas_date
from portolan.session import new_work_dir
from portolan.sources import tables as store
from portolan.sources.landing import Landing

#: Columns of an arrival record other than its id; dates among them are day numbers.
LOGGED_COLUMNS = [name for name, _ in ARRIVAL_COLUMNS if name != "cicid"]
DATE_COLUMNS = ("arrdate", "depdate")
CODE_COLUMNS = ["i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype", "matflag"]


def _as_text(name: str) -> Column:
    return (sas_date(name) if name in DATE_COLUMNS else F.col(name)).cast("string").alias(name)


def change_log(landed: DataFrame) -> DataFrame:
    """One row for each value that a later file changed in an arrival record.

    A record has one version for each file that delivers it, by ``received_at``, then ``source_file``; each is compared
    with the one before.  Values are text, dates as ``yyyy-MM-dd``; null differs from everything but null.  Copies within
    a file are reduced before versions are compared, so no record has more versions than there are files.  Only records
    of two or more files can have changed; they are found by id and file alone, and no other row is shuffled whole.
    """
    file = F.xxhash64("source_file")
    restated = landed.where("cicid is not null").groupBy("cicid").agg(F.min(file).alias("low"), F.max(file).alias("high")).where("low != high").select("cicid")
    restated, _ = build_side(store.materialize(restated))
    rows = landed.join(restated, "cicid", "left_semi").select("cicid", "source_file", "received_at", F.struct(*map(_as_text, LOGGED_COLUMNS)).alias("now"))
    versions = rows.groupBy("cicid", "source_file").agg(F.max(F.struct("received_at", "now")).alias("v")).select("cicid", "source_file", "v.*")
    order = Window.partitionBy("cicid").orderBy("received_at", "source_file")
    pairs = versions.withColumn("before", F.lag("now").over(order)).where("before is not null")
    change = lambda c: F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")))
    return pairs.select("cicid", "source_file", "received_at", F.inline(F.array_compact(F.array(*map(change, LOGGED_COLUMNS))))).select(
        "cicid", "column_name", "old_value", "new_value", "source_file", "received_at")


def delivery_drift(landed: DataFrame) -> DataFrame:
    """How the codes of each landing file differ from those of all files before it, column by column.

    ``new_rows``: rows with a value that no earlier file has.  ``distance``: 0 for the same mix of values, 1 for no common
    one, null for the first file.  Rows are counted by file and value first.  A value that the file lacks adds its earlier
    share, and these shares are what the values it has leave of one; so no file is joined with all earlier values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODE_COLUMNS]))
    counts = landed.select(F.col("source_file").alias("path"), "received_at", values.alias("v")).groupBy("path", "v.column_name", "v.value").agg(
        F.count("*").alias("n"), F.min("received_at").alias("received_at"))
    files = counts.where(F.col("column_name") == CODE_COLUMNS[0]).groupBy("path").agg(F.min("received_at").alias("landed"), F.sum("n").alias("rows"))
    in_order = Window.orderBy("landed", "path")  # one row for each file
    files = files.select("path", "rows", F.row_number().over(in_order).alias("place"), (F.sum("rows").over(in_order) - F.col("rows")).alias("earlier_rows"))
    earlier = Window.partitionBy("column_name", "value").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.join(files, "path").withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    share, before = F.col("n") / F.col("rows"), F.when(F.col("earlier_rows") > 0, F.col("earlier") / F.col("earlier_rows"))
    return counts.groupBy("path", "column_name", "rows").agg(
        F.sum(F.when(F.col("earlier") == 0, F.col("n")).otherwise(0)).alias("new_rows"),
        F.round((F.sum(F.abs(share - before)) + 1 - F.sum(before)) / 2, 6).alias("distance")).select("path", "column_name", "rows", "new_rows", "distance")


# reference SQL (DuckDB) ---------------------------------------------------

_TEXTS = ", ".join(f"CAST({sql_sas_date(c) if c in DATE_COLUMNS else c} AS VARCHAR) AS {c}" for c in LOGGED_COLUMNS)
CHANGE_LOG_SQL = LANDED + f"""
, versions AS (SELECT DISTINCT cicid, source_file, received_at, {_TEXTS} FROM landed WHERE cicid IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY received_at, source_file) AS place FROM versions),
changes AS (""" + " UNION ALL ".join(
    f"SELECT b.cicid, '{c}' AS column_name, a.{c} AS old_value, b.{c} AS new_value, b.source_file, b.received_at "
    f"FROM placed a JOIN placed b ON a.cicid = b.cicid AND b.place = a.place + 1 WHERE a.{c} IS DISTINCT FROM b.{c}" for c in LOGGED_COLUMNS) + """)
SELECT * FROM changes
"""

_CODES = " UNION ALL ".join(f"SELECT source_file AS path, '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), '(null)') AS value FROM landed" for c in CODE_COLUMNS)
DELIVERY_DRIFT_SQL = LANDED + f"""
, files AS (SELECT source_file AS path, count(*) AS rows, row_number() OVER (ORDER BY min(received_at), source_file) AS place FROM landed GROUP BY source_file),
codes AS (SELECT path, column_name, value, count(*) AS n FROM ({_CODES}) GROUP BY ALL),
own AS (SELECT f.path, f.place, f.rows, k.column_name, k.value FROM files f JOIN (SELECT DISTINCT column_name, value FROM codes) k ON true),
shares AS (
  SELECT o.path, o.column_name, o.value, o.rows, coalesce(max(c.n) FILTER (c.path = o.path), 0) AS n,
         coalesce(sum(c.n) FILTER (c.path <> o.path), 0) AS earlier, (SELECT sum(rows) FROM files e WHERE e.place < o.place) AS earlier_rows
  FROM own o LEFT JOIN (SELECT codes.*, place FROM codes JOIN files USING (path)) c
       ON c.column_name = o.column_name AND c.value = o.value AND c.place <= o.place GROUP BY ALL
)
SELECT path, column_name, rows, CAST(coalesce(sum(n) FILTER (earlier = 0), 0) AS BIGINT) AS new_rows, round(sum(abs(n / rows - earlier / earlier_rows)) / 2, 6) AS distance
FROM shares GROUP BY ALL
"""


# jobs ----------------------------------------------------------------------

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return stage_landed_arrivals(Landing.from_folder(spark, folder).arrival_records)


def change_log_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the log as a table at ``path`` and open it; a later run replaces it by the log of all files."""
    path = path or store.table_path(new_work_dir(spark, "audit"), "arrival_changes")
    store.write_table(change_log(_landed(spark, folder)), path)
    return store.read_table(spark, path)


def delivery_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_drift(_landed(spark, folder))
