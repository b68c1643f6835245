"""Warehouse builds: stage the raw inputs and write the star schema as Parquet.

Each pipeline writes its tables under a warehouse root, replacing earlier
output, and reports ``table_name, row_count`` as stored.  The full build runs
demographics, temperatures, code lists and arrivals, then the quality report,
and fails when a check fails.

Incremental loads live here too: reloading one arrival month in place,
ingesting newly landed files with a durable log, merging restated records
into a current-records table, and keeping a dated history of code lists.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan.model import (
    AIRPORTS,
    ARRIVAL_COLUMNS,
    COUNTRIES,
    IMMIGRANTS,
    IMMIGRATIONS,
    LANDING_COLUMNS,
    MODES,
    PORTS,
    POPULATION_STATISTICS,
    POPULATIONS,
    STATES,
    TEMPERATURE_STATISTICS,
    TEMPERATURES,
    VISAS,
    WAREHOUSE_TABLES,
    TableSpec,
    schema_of,
)
from portolan.operators import current as current_ops
from portolan.operators import labels as label_ops
from portolan.operators import quality, staging, warehouse
from portolan.plans.sql_base import LABELS, with_ctes
from portolan.plans.tables import Tables
from portolan.session import new_work_dir, small_reads
from portolan.sources import tables as store
from portolan.sources.landing import Landing, is_data_file, records_of_files
from portolan.sources.versions import VersionedTables

LOOKUP_SPECS = {"countries": COUNTRIES, "states": STATES, "ports": PORTS, "visas": VISAS, "modes": MODES}


def _write(df: DataFrame, root: str, spec: TableSpec) -> str:
    path = store.table_path(root, spec.name)
    store.write_table(df.select(*spec.column_names), path, spec.partition_by)
    return path


def _write_all(tables: list[tuple[DataFrame, TableSpec]], root: str) -> None:
    """Write independent tables with their jobs submitted together."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(_write, df, root, spec) for df, spec in tables]:
            done.result()


def _report(spark: SparkSession, root: str, specs: list[TableSpec]) -> DataFrame:
    return store.row_counts(spark, {s.name: store.table_path(root, s.name) for s in specs})


def build_demographics(spark: SparkSession, t: Tables, root: str, report: bool = True) -> DataFrame | None:
    """Populations and population statistics, both partitioned by state."""
    staged = t.demographics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all([(warehouse.dim_populations(staged), POPULATIONS),
                    (warehouse.dim_population_statistics(staged), POPULATION_STATISTICS)], root)
    finally:
        staged.unpersist()
    return _report(spark, root, [POPULATIONS, POPULATION_STATISTICS]) if report else None


def build_temperatures(spark: SparkSession, t: Tables, root: str, report: bool = True) -> DataFrame | None:
    """Temperatures (distinct places and dates) and temperature statistics (every reading)."""
    staged = t.temperatures.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all([(warehouse.dim_temperatures(staged), TEMPERATURES),
                    (warehouse.dim_temperature_statistics(staged), TEMPERATURE_STATISTICS)], root)
    finally:
        staged.unpersist()
    return _report(spark, root, [TEMPERATURES, TEMPERATURE_STATISTICS]) if report else None


def build_lookups(spark: SparkSession, t: Tables, root: str, report: bool = True) -> DataFrame | None:
    """The five code-list lookups from the newest edition; the text is parsed once."""
    entries = t.labels.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all([(label_ops.LOOKUP_BUILDERS[name](entries), spec) for name, spec in LOOKUP_SPECS.items()], root)
    finally:
        entries.unpersist()
    return _report(spark, root, list(LOOKUP_SPECS.values())) if report else None


def build_arrivals(spark: SparkSession, t: Tables, root: str, report: bool = True,
                   persist_staged: bool = False) -> DataFrame | None:
    """Fact (partitioned by state code) and the traveller and flight dimensions.

    With a columnar landing each table's scan reads only its own columns
    (10, 6 and 5 of 28), which is cheaper than keeping all staged columns;
    ``persist_staged`` keeps the staged rows (spilling to disk) instead, for
    row-format landings such as SAS files that would otherwise be decoded
    three times.
    """
    staged = t.arrivals
    if persist_staged:
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all([(warehouse.fact_immigrations(staged), IMMIGRATIONS),
                    (warehouse.dim_immigrants(staged), IMMIGRANTS),
                    (warehouse.dim_airports(staged), AIRPORTS)], root)
    finally:
        if persist_staged:
            staged.unpersist()
    return _report(spark, root, [IMMIGRATIONS, IMMIGRANTS, AIRPORTS]) if report else None


def build_warehouse(spark: SparkSession, t: Tables, root: str, check: bool = True) -> DataFrame:
    """All twelve tables, then the quality report; raises when a check fails.

    Returns ``table_name, row_count`` as stored, taken from the report's
    non-empty check, so the tables are counted once.
    """
    # The four pipelines read disjoint inputs and write disjoint tables, so their
    # jobs are submitted together and share the executors.
    pipelines = [build_demographics, build_temperatures, build_lookups, build_arrivals]
    with ThreadPoolExecutor(max_workers=len(pipelines)) as pool:
        for done in [pool.submit(step, spark, t, root, False) for step in pipelines]:
            done.result()
    results = quality.quality_report(spark, root, WAREHOUSE_TABLES).collect()
    failed = [r for r in results if not r.passed]
    if check and failed:
        raise quality.QualityCheckFailed(f"quality checks failed: {failed}")
    counts = [(r.table_name, r.observed) for r in results if r.check_name == "non_empty"]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# period refresh ------------------------------------------------------------

PERIOD_COLUMNS = ["year", "month"]


def write_fact_by_period(staged: DataFrame, path: str) -> None:
    """Write the fact partitioned by year and month, replacing the table."""
    fact = warehouse.fact_immigrations(staged)
    store.write_table(fact.select(*IMMIGRATIONS.column_names), path, PERIOD_COLUMNS)


def refresh_period(spark: SparkSession, staged: DataFrame, path: str, year: int, month: int) -> None:
    """Rebuild one (year, month) partition of a period-partitioned fact from its arrival rows.

    Only that partition's files are replaced, also when the month has no rows
    any more; other partitions and their keys stay as stored.  New keys start above the
    greatest stored key, that of rows without a month included, so they never
    collide with kept rows.  Running it twice gives the same table.
    """
    rows = staged.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    stored = store.read_table_or_none(spark, path)
    top = None if stored is None else stored.agg(F.max("immigration_id")).first()[0]
    base = 0 if top is None else top + 1
    fact = warehouse.fact_rows(rows).withColumn(
        "immigration_id", F.lit(base).cast("bigint") + F.monotonically_increasing_id()
    )
    store.replace_partition(fact.select(*IMMIGRATIONS.column_names), path, {"year": year, "month": month})


# incremental file ingestion -----------------------------------------------

#: Stored with each fact of an incremental load: what tells it from others.
FACT_IDENTITY = "row_identity"


def next_files(spark: SparkSession, listing: DataFrame, log_path: str, most: int) -> DataFrame:
    """``path, modified_at`` of the first ``most`` data files that the log lacks, by time, then path."""
    manifest = listing.where(is_data_file(F.col("path"))).select("path", "modified_at")
    log = store.read_table_or_none(spark, log_path)
    if log is not None:
        manifest = manifest.join(log.select("path"), "path", "left_anti")
    return manifest.orderBy("modified_at", "path").limit(most)


def ingest_files(spark: SparkSession, records: DataFrame, listing: DataFrame, fact_path: str, log_path: str,
                 files_per_batch: int = 64, stop_after_batches: int | None = None) -> None:
    """Append the fact rows of newly landed files, then record the files in the log.

    A batch of files is appended to the fact before it enters the log, so a
    stop between the two steps only means the batch is read again on the next
    run.  The append leaves out facts that are stored already; ``row_identity``
    tells them apart, so the replayed batch adds nothing twice and the fact
    stays equal to a full build.  The scan is told the first and last name of
    the batch's files and skips what lies outside.  A batch has
    ``files_per_batch`` files, or as many as the log if that is more: the stored
    facts are read for each batch, and with batches that grow along they are
    read about twice in all, however many files land.  ``stop_after_batches``
    ends a run early, as a stopped run would.
    """
    schema = StructType(IMMIGRATIONS.schema.fields).add(FACT_IDENTITY, "string")
    for _ in count() if stop_after_batches is None else range(stop_after_batches):
        log = store.read_table_or_none(spark, log_path)
        batch = store.materialize(next_files(spark, listing, log_path, max(files_per_batch, log.count() if log is not None else 0)))
        first, last = batch.agg(F.min("path"), F.max("path")).first()
        if first is None:
            return
        batch_records = records_of_files(records.where(F.col("source_file").between(first, last)), batch)
        new_rows = warehouse.fact_rows(staging.stage_landed_arrivals(batch_records, keep_landing=False), FACT_IDENTITY)
        base = 0
        if store.read_table_or_none(spark, fact_path) is not None:
            stored = spark.read.schema(schema).parquet(fact_path)  # text codes such as 99 stay text
            new_rows = new_rows.join(stored.select(FACT_IDENTITY), FACT_IDENTITY, "left_anti")
            top = stored.agg(F.max("immigration_id")).first()[0]
            base = 0 if top is None else top + 1
        keyed = new_rows.withColumn("immigration_id", F.lit(base).cast("bigint") + F.monotonically_increasing_id())
        store.append_rows(keyed.select(*schema.names), fact_path, IMMIGRATIONS.partition_by)
        counts = batch_records.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows_read"))
        store.append_rows(batch.join(counts, "path", "left").select(
            "path", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"), "modified_at").coalesce(1), log_path)


# temperature refresh -----------------------------------------------------------

def temperature_tables(spark: SparkSession, root: str) -> VersionedTables:
    """Both temperature tables, stored by year and month and refreshed together."""
    return VersionedTables(spark, root, PERIOD_COLUMNS, {spec.name: spec.schema for spec in (TEMPERATURES, TEMPERATURE_STATISTICS)})


def _temperature_rows(staged: DataFrame) -> dict[str, DataFrame]:
    return {TEMPERATURES.name: warehouse.dim_temperatures(staged), TEMPERATURE_STATISTICS.name: warehouse.dim_temperature_statistics(staged)}


def load_temperatures(tables: VersionedTables, staged: DataFrame) -> None:
    """Store every month that ``staged`` holds; rows without a date form a part of their own."""
    tables.replace(_temperature_rows(staged))


def refresh_temperatures(tables: VersionedTables, staged: DataFrame, year: int, month: int) -> None:
    """Rebuild one month of both temperature tables from its readings.

    Both change in one step, and no file of another month is touched.  Without readings the month ends up empty.
    """
    tables.replace(_temperature_rows(staged.where((F.col("year") == year) & (F.col("month") == month))), [(year, month)])


# current records -------------------------------------------------------------

def current_table(spark: SparkSession, root: str) -> VersionedTables:
    """The stored current-records table, in buckets by record id."""
    columns = [(name, kind) for name, kind in ARRIVAL_COLUMNS + LANDING_COLUMNS if name in current_ops.CURRENT_COLUMNS]
    return VersionedTables(spark, root, ["bucket"], {"current": schema_of([*columns, ("bucket", "int")])})


def upsert_records(spark: SparkSession, root: str, incoming: DataFrame, buckets: int = 64) -> None:
    """Merge conformed rows (with landing columns) into the current-records table below ``root``.

    Only buckets that hold an incoming record id are read and written again, and all of them are published in one step,
    so a stop at any point leaves the table as it was.  ``buckets`` has to stay the same for one table.
    """
    table = current_table(spark, root)
    bucket = F.pmod(F.xxhash64("cicid"), F.lit(buckets)).cast("int")
    with small_reads(spark):
        incoming = store.materialize(current_ops.newest_versions(incoming.select(*current_ops.CURRENT_COLUMNS)))
    touched = [r.bucket for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        merged = current_ops.merge_current(table.read("current").where(F.col("bucket").isin(touched)), incoming, bucket)
        table.replace({"current": merged}, [(x,) for x in touched], arranged=True)


# code-list history -----------------------------------------------------------

def merge_history_editions(spark: SparkSession, label_files: DataFrame, path: str,
                           lineage_every: int = 8) -> None:
    """Fold every edition newer than the stored history into it, oldest first.

    Only edition paths and times come to the driver; the merges are planned
    as Spark joins, their lineage cut every ``lineage_every`` editions, and
    the result replaces the stored history.
    """
    stored = store.read_table_or_none(spark, path)
    newest = None
    if stored is not None:
        # An edition that only drops codes shows in valid_to alone.
        newest = stored.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    editions = label_files.select("path", "modified_at")
    if newest is not None:
        editions = editions.where(F.col("modified_at") > F.lit(newest))
    history = stored if stored is not None else spark.createDataFrame([], label_ops.HISTORY_SCHEMA)
    pending = [(r.path, r.modified_at) for r in editions.orderBy("modified_at").collect()]
    for n, (edition_path, edition_time) in enumerate(pending, start=1):
        one = label_files.where(F.col("path") == edition_path)
        entries = label_ops.extract_labels(one).select("format", "code", "label")
        history = label_ops.merge_edition(history, entries, edition_time)
        if n % lineage_every == 0:
            history = store.materialize(history)
    store.write_table(store.materialize(history), path)


# reference SQL (DuckDB) ---------------------------------------------------

LOOKUP_HISTORY_SQL = with_ctes(LABELS) + """
, editions AS (
  SELECT modified_at, dense_rank() OVER (ORDER BY modified_at) AS ed FROM (SELECT DISTINCT modified_at FROM label_files)
),
e AS (SELECT a.format, a.code, a.label, a.modified_at, x.ed FROM all_labels a JOIN editions x USING (modified_at)),
s AS (
  SELECT *, CASE WHEN lag(ed) OVER w IS NULL OR lag(ed) OVER w <> ed - 1
                      OR lag(label) OVER w IS DISTINCT FROM label THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY format, code ORDER BY ed)
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY format, code ORDER BY ed ROWS UNBOUNDED PRECEDING) AS version FROM s),
g AS (SELECT format, code, version, any_value(label) AS label, min(modified_at) AS valid_from, max(ed) + 1 AS next_ed
      FROM v GROUP BY ALL)
SELECT g.format, g.code, g.label, g.valid_from, x.modified_at AS valid_to
FROM g LEFT JOIN editions x ON x.ed = g.next_ed
"""


# jobs ----------------------------------------------------------------------

def _build(spark: SparkSession, folder: str, name: str):
    return Tables.from_folder(spark, folder), new_work_dir(spark, name)


def etl_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    t, root = _build(spark, folder, "warehouse")
    return build_demographics(spark, t, root)


def etl_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    t, root = _build(spark, folder, "warehouse")
    return build_temperatures(spark, t, root)


def etl_lookups_job(spark: SparkSession, folder: str) -> DataFrame:
    t, root = _build(spark, folder, "warehouse")
    return build_lookups(spark, t, root)


def etl_immigration_job(spark: SparkSession, folder: str) -> DataFrame:
    t, root = _build(spark, folder, "warehouse")
    return build_arrivals(spark, t, root)


def etl_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    t, root = _build(spark, folder, "warehouse")
    return build_warehouse(spark, t, root)


def built_warehouse(spark: SparkSession, folder: str, check: bool = True) -> str:
    """Build the warehouse of a landing into a new folder and return its root; with ``check``, a failed check is an error."""
    t, root = _build(spark, folder, "warehouse")
    build_warehouse(spark, t, root, check=check)
    return root


def check_non_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_empty(spark, built_warehouse(spark, folder, check=False), WAREHOUSE_TABLES)


def check_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_check(spark, built_warehouse(spark, folder, check=False), WAREHOUSE_TABLES)


def check_month_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months in the arrival fact; no other table is built."""
    t, root = _build(spark, folder, "warehouse")
    _write(warehouse.fact_immigrations(t.arrivals), root, IMMIGRATIONS)
    return quality.month_coverage(spark, root)


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(spark, built_warehouse(spark, folder), WAREHOUSE_TABLES)


def profile_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored table's schema as rows (partition columns after the others)."""
    root = built_warehouse(spark, folder)
    rows = []
    for spec in WAREHOUSE_TABLES:
        for pos, (name, kind) in enumerate(quality.stored_schema(spark, root, spec), start=1):
            rows.append((spec.name, pos, name, kind))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def etl_incremental_files_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    root = new_work_dir(spark, "incremental")
    log_path = store.table_path(root, "processed_files")
    ingest_files(spark, landing.arrival_records, landing.arrival_files, store.table_path(root, "immigrations"),
                 log_path)
    return store.read_table(spark, log_path).select("path", "rows_read")


def upsert_arrival_records_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    root = new_work_dir(spark, "current")
    upsert_records(spark, root, staging.stage_landed_arrivals(landing.arrival_records))
    return current_table(spark, root).read("current").select(*current_ops.CURRENT_COLUMNS)


def lookup_history_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing.from_folder(spark, folder)
    path = store.table_path(new_work_dir(spark, "code_lists"), "label_history")
    merge_history_editions(spark, landing.label_files, path)
    return store.read_table(spark, path).select("format", "code", "label", "valid_from", "valid_to")

