"""Physical-plan checks: native expressions only, broadcast lookups, pruned scans."""

import pytest
from pyspark.sql import functions as F

from portolan.model import IMMIGRATIONS
from portolan.operators.current import CURRENT_COLUMNS
from portolan.plans import arrivals
from portolan.plans.tables import Tables
from portolan.session import new_work_dir
from portolan.sources import tables as store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,columns", [
    (arrivals.departure_match_rate_by_month_job, {"cicid", "i94mon", "matflag"}),
    (arrivals.gender_share_by_country_job, {"cicid", "i94cit", "gender"}),
    (arrivals.repeat_travellers_job, {"cicid", "admnum", "arrdate"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_current_records_read_only_the_columns_of_the_job(spark, tiny, job, columns):
    scans = [line for line in plan_text(job(spark, tiny)).splitlines() if "arrival_records" in line and "ReadSchema" in line]
    read = {name for line in scans for name in CURRENT_COLUMNS if f"{name}:" in line.split("ReadSchema:")[1]}
    assert read - {"source_file", "received_at"} == columns


def test_manifest_filter_reaches_the_scan(spark, tiny):
    text = plan_text(Tables.from_folder(spark, tiny).arrivals)
    assert "StringEndsWith(path,.sas7bdat)" in text


def test_stored_fact_prunes_state_partitions(spark, tiny):
    t = Tables.from_folder(spark, tiny)
    path = store.table_path(new_work_dir(spark, "test-prune"), "immigrations")
    store.write_table(t.fact, path, IMMIGRATIONS.partition_by)
    df = store.read_table(spark, path, IMMIGRATIONS).where(F.col("state_code") == "AD")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(state_code" in text and "AD" in text
    assert df.count() == t.fact.where(F.col("state_code") == "AD").count()
