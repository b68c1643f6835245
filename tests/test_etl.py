from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from portolan.model import WAREHOUSE_TABLES
from portolan.operators import labels as label_ops
from portolan.operators import current, quality
from portolan.plans import etl
from portolan.plans.tables import Tables
from portolan.session import new_work_dir
from portolan.sources import tables as store
from portolan.sources import versions
from portolan.sources.landing import Landing
from portolan.operators import staging, warehouse
from tests.oracle import duck_rows
from portolan.plans.sql_base import ALL_CTES

EXPECTED_COUNTS = {
    "immigrations": "SELECT count(*) FROM fact",
    "immigrants": "SELECT count(*) FROM immigrants",
    "airports": "SELECT count(*) FROM airports",
    "populations": "SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, male_population, "
                   "female_population, total_population, number_of_veterans, foreign_born, race FROM demographics)",
    "population_statistics": "SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, median_age, "
                             "average_household_size FROM demographics)",
    "temperatures": "SELECT count(*) FROM (SELECT DISTINCT dt, Country, City, Latitude, Longitude FROM staged_temps)",
    "temperature_statistics": "SELECT count(*) FROM readings",
    "countries": "SELECT count(*) FROM countries",
    "states": "SELECT count(*) FROM states",
    "ports": "SELECT count(*) FROM ports",
    "visas": "SELECT count(*) FROM visas",
    "modes": "SELECT count(*) FROM modes",
}


@pytest.fixture(scope="module")
def built(spark, odd):
    t = Tables.from_folder(spark, odd)
    root = new_work_dir(spark, "test-warehouse")
    report = {r.table_name: r.row_count for r in etl.build_warehouse(spark, t, root).collect()}
    return root, report


def test_build_counts_match_reference(built, odd):
    _, report = built
    assert set(report) == {s.name for s in WAREHOUSE_TABLES}
    for name, sql in EXPECTED_COUNTS.items():
        assert report[name] == duck_rows(odd, ALL_CTES + sql)[1][0][0], name


def test_checks_pass_on_a_correct_build(spark, built):
    root, _ = built
    assert all(r.passed for r in quality.quality_report(spark, root, WAREHOUSE_TABLES).collect())
    assert all(r.passed for r in quality.schema_check(spark, root, WAREHOUSE_TABLES).collect())
    assert all(r.passed for r in quality.non_empty(spark, root, WAREHOUSE_TABLES).collect())
    (row,) = quality.month_coverage(spark, root).collect()
    assert row.months == 12 and row.passed


def test_checks_fail_on_missing_and_empty_tables(spark, built):
    root, _ = built
    empty_root = new_work_dir(spark, "test-empty")
    store.write_table(spark.createDataFrame([], WAREHOUSE_TABLES[0].schema), store.table_path(empty_root, "immigrations"),
                      ("state_code",))
    rows = {r.table_name: r for r in quality.non_empty(spark, empty_root, WAREHOUSE_TABLES).collect()}
    assert rows["immigrations"].row_count == 0 and not rows["immigrations"].passed
    assert rows["modes"].row_count == 0 and not rows["modes"].passed
    report = quality.quality_report(spark, empty_root, WAREHOUSE_TABLES).collect()
    assert not all(r.passed for r in report)


def test_month_coverage_fails_with_a_month_left_out(spark, odd):
    t = Tables.from_folder(spark, odd)
    root = new_work_dir(spark, "test-eleven")
    staged = t.arrivals.where(F.col("i94mon").isNull() | (F.col("i94mon") != 6))
    store.write_table(warehouse.fact_immigrations(staged), store.table_path(root, "immigrations"), ("state_code",))
    (row,) = quality.month_coverage(spark, root).collect()
    assert row.months == 11 and not row.passed


def test_rebuild_replaces_tables(spark, built, odd):
    root, report = built
    again = {r.table_name: r.row_count for r in etl.build_warehouse(spark, Tables.from_folder(spark, odd), root).collect()}
    assert again == report


def test_partition_round_trip_keeps_text_codes(spark):
    root = new_work_dir(spark, "test-partitions")
    from portolan.model import STATES, TableSpec
    spec = TableSpec("codes", (("v", "int"), ("code", "string")), distinct=False, partition_by=("code",))
    df = spark.createDataFrame([(1, None), (2, ""), (3, "060")], "v int, code string")
    path = store.table_path(root, "codes")
    store.write_table(df, path, spec.partition_by)
    got = {r.v: r.code for r in store.read_table(spark, path, spec).collect()}
    assert got == {1: None, 2: None, 3: "060"}
    del STATES


def _fact_multiset(df):
    return Counter(tuple(r) for r in df.select(*warehouse.FACT_COLUMNS).collect())


def test_period_refresh_replaces_only_one_month(spark, odd):
    t = Tables.from_folder(spark, odd)
    path = store.table_path(new_work_dir(spark, "test-refresh"), "immigrations")
    staged = t.arrivals
    outside = staged.where(~(F.col("i94yr").eqNullSafe(2016) & F.col("i94mon").eqNullSafe(6)))
    etl.write_fact_by_period(outside, path)
    before = {r.immigration_id for r in store.read_table(spark, path).where(F.col("month") != 6).collect()}
    etl.refresh_period(spark, staged, path, 2016, 6)
    after = store.read_table(spark, path)
    assert _fact_multiset(after) == _fact_multiset(warehouse.fact_immigrations(staged))
    kept = {r.immigration_id for r in after.where(F.col("month") != 6).collect()}
    assert before == kept
    assert after.select("immigration_id").distinct().count() == after.count()
    etl.refresh_period(spark, staged, path, 2016, 6)
    assert _fact_multiset(store.read_table(spark, path)) == _fact_multiset(warehouse.fact_immigrations(staged))
    etl.refresh_period(spark, staged.where("i94mon != 6"), path, 2016, 6)
    assert store.read_table(spark, path).where("year = 2016 and month = 6").count() == 0


def test_incremental_ingest_resumes_without_loss(spark, odd):
    landing = Landing.from_folder(spark, odd)
    root = new_work_dir(spark, "test-incremental")
    fact_path, log_path = store.table_path(root, "immigrations"), store.table_path(root, "log")
    etl.ingest_files(spark, landing.arrival_records, landing.arrival_files, fact_path, log_path,
                     files_per_batch=5, stop_after_batches=2)
    first = store.read_table(spark, log_path).count()
    assert first == 10
    etl.ingest_files(spark, landing.arrival_records, landing.arrival_files, fact_path, log_path, files_per_batch=5)
    log = {r.path: r.rows_read for r in store.read_table(spark, log_path).collect()}
    expected = dict(duck_rows(odd, ALL_CTES + "SELECT m.path, count(r.source_file) FROM manifest m "
                                              "LEFT JOIN arrival_records r ON r.source_file = m.path GROUP BY 1")[1])
    assert log == expected
    fact = store.read_table(spark, fact_path)
    t = Tables.from_folder(spark, odd)
    assert _fact_multiset(fact) == _fact_multiset(t.fact)
    assert fact.select("immigration_id").distinct().count() == fact.count()


def test_incremental_replay_of_an_unlogged_batch_adds_nothing(spark, odd):
    landing = Landing.from_folder(spark, odd)
    root = new_work_dir(spark, "test-replay")
    fact_path, log_path = store.table_path(root, "immigrations"), store.table_path(root, "log")
    etl.ingest_files(spark, landing.arrival_records, landing.arrival_files, fact_path, log_path, files_per_batch=4)
    n = store.read_table(spark, fact_path).count()
    # a run that stopped after appending the fact but before logging: drop the log and run again
    other_log = store.table_path(root, "log2")
    etl.ingest_files(spark, landing.arrival_records, landing.arrival_files, fact_path, other_log, files_per_batch=4)
    assert store.read_table(spark, fact_path).count() == n


def test_upsert_is_order_and_replay_independent(spark, odd):
    landing = Landing.from_folder(spark, odd)
    rows = staging.stage_landed_arrivals(landing.arrival_records)
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    one, two = new_work_dir(spark, "test-upsert"), new_work_dir(spark, "test-upsert")
    etl.upsert_records(spark, one, rows)
    for chunk in [files[1::2], files[::2], files[:3]]:
        etl.upsert_records(spark, two, rows.where(F.col("source_file").isin(chunk)))
    a, b = (Counter(tuple(r) for r in etl.current_table(spark, root).read("current").collect()) for root in (one, two))
    assert a == b
    expected = duck_rows(odd, ALL_CTES + "SELECT count(*), count(DISTINCT cicid) FROM staged_landing WHERE cicid IS NOT NULL")
    total, distinct = expected[1][0]
    assert sum(a.values()) == distinct


def test_upsert_writes_touched_buckets_and_survives_a_stop(spark, odd, monkeypatch):
    rows = staging.stage_landed_arrivals(Landing.from_folder(spark, odd).arrival_records)
    root = new_work_dir(spark, "test-upsert")
    etl.upsert_records(spark, root, rows, buckets=8)
    read = lambda: {r.cicid: r for r in etl.current_table(spark, root).read("current").collect()}
    before = read()
    one = rows.where(F.col("cicid") == min(before)).withColumn("received_at", F.expr("timestamp'2030-01-01'")).withColumn("gender", F.lit("Q"))
    # The run ends after the rows are written, before they are published.
    with monkeypatch.context() as m:
        m.setattr(versions.VersionedTables, "_partition", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.VersionedTables.replace(etl.current_table(spark, root), {"current": one.select(*current.CURRENT_COLUMNS).withColumn("bucket", F.lit(0))}, [(0,)])
    assert read() == before
    etl.upsert_records(spark, root, one, buckets=8)
    after = read()
    assert after.pop(min(before)).gender == "Q" and after == {k: r for k, r in before.items() if k != min(before)}
    newest = max(r.version for r in spark.read.parquet(f"{root}/published").collect())
    assert spark.read.parquet(f"{root}/published").where(F.col("version") == newest).count() == 1


def test_upsert_shuffles_stored_rows_once(spark, odd, monkeypatch):
    first = staging.stage_landed_arrivals(Landing.from_folder(spark, odd).arrival_records).where("cicid is not null").dropDuplicates(["cicid"]).limit(200).persist()
    root = new_work_dir(spark, "test-upsert")
    etl.upsert_records(spark, root, first, buckets=4)
    stored = {r.cicid: r for r in etl.current_table(spark, root).read("current").collect()}
    newer = first.where(F.col("cicid").isin(sorted(stored)[:50])).withColumns({"received_at": F.expr("timestamp'2030-01-01'"), "gender": F.lit("Q")})
    older = first.withColumns({"received_at": F.lit(None).cast("timestamp"), "gender": F.lit("R")})
    no_id = newer.withColumn("cicid", F.lit(None).cast("int"))
    shuffles, parquet = {}, DataFrameWriter.parquet

    def written(self, path):
        shuffles[path.split("/version=")[0]] = self._df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        parquet(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    etl.upsert_records(spark, root, newer.unionByName(newer).unionByName(older).unionByName(no_id), buckets=4)
    assert shuffles[f"{root}/current"] == 1
    merged = etl.current_table(spark, root).read("current").collect()
    assert len(merged) == len(stored) == 200
    assert all(r.gender == "Q" if r.cicid in sorted(stored)[:50] else r == stored[r.cicid] for r in merged)


def _files(folder):
    return {str(x.relative_to(folder)): x.stat().st_mtime_ns for x in Path(folder.removeprefix("file:")).rglob("*.parquet")}


def test_temperature_refresh_replaces_one_month_of_both_tables(spark, odd):
    staged = Tables.from_folder(spark, odd).temperatures.where("year is null or year >= 2011").persist()
    root = new_work_dir(spark, "test-temperatures")
    tables = etl.temperature_tables(spark, root)
    in_month = (F.col("year") == 2013) & (F.col("month") == 9)
    etl.load_temperatures(tables, staged.withColumn("City", F.when(in_month, F.lit("OLD")).otherwise(F.col("City"))))
    rows = lambda name: Counter(tuple(r) for r in tables.read(name).collect())
    full = {"temperatures": warehouse.dim_temperatures(staged), "temperature_statistics": warehouse.dim_temperature_statistics(staged)}
    expected = {name: Counter(tuple(r) for r in df.collect()) for name, df in full.items()}
    files = _files(root)
    assert rows("temperature_statistics") != expected["temperature_statistics"]
    for _ in range(2):
        etl.refresh_temperatures(tables, staged, 2013, 9)
        assert {name: rows(name) for name in expected} == expected
    assert files.items() <= _files(root).items()
    added = {x for x in _files(root) if x not in files and not x.startswith("published")}
    assert added and all("year=2013/month=9/" in x for x in added)
    etl.refresh_temperatures(tables, staged.where(~in_month), 2013, 9)
    for name, old in expected.items():
        assert rows(name) == Counter({r: n for r, n in old.items() if r[1:3] != (2013, 9)})


def test_first_load_of_many_months_takes_few_tasks(spark):
    months = spark.range(120).select(F.expr("add_months(date'2001-01-01', int(id))").alias("dt"), F.lit(1.5).alias("AverageTemperature"))
    staged = months.unionByName(months.limit(1).withColumn("dt", F.lit(None).cast("date"))).withColumns({
        "year": F.year("dt"), "month": F.month("dt"), "AverageTemperatureUncertainty": F.lit(None).cast("double"),
        **{c: F.lit("X") for c in ("City", "Country", "Latitude", "Longitude")}})
    root, names = new_work_dir(spark, "test-temperatures"), ["shuffle.partitions", "adaptive.advisoryPartitionSizeInBytes"]
    tables = etl.temperature_tables(spark, root)
    before = [spark.conf.get(f"spark.sql.{x}") for x in names]
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        etl.load_temperatures(tables, staged)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
    assert [spark.conf.get(f"spark.sql.{x}") for x in names] == before
    for name in ("temperatures", "temperature_statistics"):
        assert tables.read(name).count() == 121
        writers = {Path(x).name.split("-")[1] for x in _files(root) if x.startswith(f"{name}/")}
        assert 1 < len(writers) <= 2 * spark.sparkContext.defaultParallelism


def test_refreshed_keys_stay_unique_with_rows_that_lack_a_month(spark, odd):
    staged = Tables.from_folder(spark, odd).arrivals
    staged = staged.withColumn("i94mon", F.when(F.col("cicid") % 2 == 0, F.col("i94mon")))
    path = store.table_path(new_work_dir(spark, "test-refresh"), "immigrations")
    etl.write_fact_by_period(staged.where("i94mon is null or i94mon != 6"), path)
    etl.refresh_period(spark, staged, path, 2016, 6)
    stored = store.read_table(spark, path)
    assert stored.select("immigration_id").distinct().count() == stored.count()


def test_incremental_ingest_keeps_facts_that_differ_by_half_a_day(spark, odd):
    landing = Landing.from_folder(spark, odd)
    one = landing.arrival_records.where(F.col("cicid").isNotNull() & F.col("arrdate").isNotNull()).limit(1)
    parts = [one.withColumns({"source_file": F.lit(f"{k}.sas7bdat"), "arrdate": F.lit(20600 + k / 2), "i94addr": F.lit(state)}) for k, state in enumerate(["99", "99", "AD"])]
    records = parts[0].unionByName(parts[1]).unionByName(parts[2])
    listing = records.select(F.col("source_file").alias("path"), F.lit(1).alias("size_bytes"), F.col("received_at").alias("modified_at"))
    root = new_work_dir(spark, "test-incremental")
    for _ in range(2):
        etl.ingest_files(spark, records, listing, f"{root}/fact", f"{root}/log", files_per_batch=1)
    assert sorted(r.state_code for r in spark.read.schema(etl.IMMIGRATIONS.schema).parquet(f"{root}/fact").collect()) == ["99", "99", "AD"]


def test_history_merge_equals_one_pass_build(spark, odd):
    files = Landing.from_folder(spark, odd).label_files
    path = store.table_path(new_work_dir(spark, "test-history"), "history")
    etl.merge_history_editions(spark, files, path)
    merged = Counter(tuple(r) for r in store.read_table(spark, path).collect())
    one_pass = Counter(tuple(r) for r in label_ops.label_history(files).collect())
    assert merged == one_pass
    assert any(r[4] is not None for r in merged)
    etl.merge_history_editions(spark, files, path)
    assert Counter(tuple(r) for r in store.read_table(spark, path).collect()) == merged


def test_history_rerun_after_dropped_codes_changes_nothing(spark):
    text = "value i94cntyl\n 1 = 'A'\n 2 = 'B'\n;\n"
    files = spark.createDataFrame([("a", 1, text), ("b", 2, text), ("c", 3, text.replace(" 2 = 'B'\n", ""))], "path string, day int, content string")
    files = files.select("path", F.expr("timestamp'2020-01-01' + make_dt_interval(day)").alias("modified_at"), "content")
    path = store.table_path(new_work_dir(spark, "test-history"), "label_history")
    etl.merge_history_editions(spark, files, path)
    once = Counter(tuple(r) for r in store.read_table(spark, path).collect())
    etl.merge_history_editions(spark, files, path)
    assert len(once) == 2 and Counter(tuple(r) for r in store.read_table(spark, path).collect()) == once


def test_history_unchanged_edition_changes_nothing(spark, odd):
    files = Landing.from_folder(spark, odd).label_files
    newest = label_ops.newest_edition(files)
    repeat = newest.select(F.concat("path", F.lit(".copy")).alias("path"),
                           (F.col("modified_at") + F.expr("INTERVAL 1 DAY")).alias("modified_at"), "content")
    base = Counter(tuple(r) for r in label_ops.label_history(files).collect())
    more = Counter(tuple(r) for r in label_ops.label_history(files.unionByName(repeat)).collect())
    assert base == more


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_lookup_history_matches_reference_sql(spark, request, which):
    from tests.oracle import assert_same
    folder = request.getfixturevalue(which)
    assert_same(etl.lookup_history_job(spark, folder), folder, etl.LOOKUP_HISTORY_SQL)


def test_profile_schema_lists_stored_columns(spark, built):
    root, _ = built
    assert all(ok for *_, ok in quality.schema_rows(spark, root, WAREHOUSE_TABLES))
    for spec in WAREHOUSE_TABLES:
        stored = spark.read.parquet(store.table_path(root, spec.name))
        assert [(f.name, f.dataType.simpleString()) for f in stored.schema.fields] == \
            quality.stored_schema(spark, root, spec)
        if spec.partition_by:
            assert stored.columns[-1] == spec.partition_by[0]


def test_incremental_ingest_reads_stored_facts_for_few_batches(spark, odd, monkeypatch):
    one = Landing.from_folder(spark, odd).arrival_records.where("cicid is not null").limit(1)
    records = one.drop("source_file", "cicid").crossJoin(spark.range(8).select(F.concat("id", F.lit(".sas7bdat")).alias("source_file"), F.col("id").cast("double").alias("cicid")))
    listing = records.select(F.col("source_file").alias("path"), F.lit(1).alias("size_bytes"), F.col("received_at").alias("modified_at"))
    batches, next_files = [], etl.next_files
    monkeypatch.setattr(etl, "next_files", lambda *args: batches.append(args[-1]) or next_files(*args))
    root = new_work_dir(spark, "test-batches")
    etl.ingest_files(spark, records, listing, f"{root}/fact", f"{root}/log", files_per_batch=1)
    assert batches == [1, 1, 2, 4, 8]
    assert store.read_table(spark, f"{root}/fact").count() == store.read_table(spark, f"{root}/log").count() == 8


def test_upsert_reads_many_files_in_small_tasks(spark, odd, monkeypatch):
    rows = Landing.from_folder(spark, odd).arrival_records
    path = f"{new_work_dir(spark, 'test-reads')}/records"
    rows.limit(1000).repartition(12).write.parquet(path)
    records, tasks, materialize = spark.read.parquet(path), [], store.materialize

    def counted(df):
        tasks.append(spark.read.parquet(path).rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(store, "materialize", counted)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        etl.upsert_records(spark, new_work_dir(spark, "test-upsert"), staging.stage_landed_arrivals(records), buckets=2)
        assert spark.read.parquet(path).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tasks[0] >= 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
