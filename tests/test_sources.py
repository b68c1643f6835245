import os
import tempfile

from pyspark.sql import functions as F

from portolan.operators import labels as label_ops
from portolan.operators import staging
from portolan.sources import files
from portolan.sources.landing import Landing, conform_raw_arrivals, file_manifest


def test_listing_finds_data_files_at_any_depth(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for rel in ["2016/01/a.sas7bdat", "2016/02/deep/b.sas7bdat", "2016/_SUCCESS", "2016/c.sas7bdat.tmp",
                "note.txt", "2016/03/D.SAS7BDAT"]:
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(b"x" * 7)
    listing = files.list_landing_files(spark, root)
    got = {os.path.relpath(r.path.removeprefix("file:"), root): r.size_bytes
           for r in file_manifest(listing).collect()}
    assert got == {"2016/01/a.sas7bdat": 7, "2016/02/deep/b.sas7bdat": 7}


def test_demographics_csv_round_trip(spark, odd):
    raw = Landing.from_folder(spark, odd).city_demographics
    folder = tempfile.mkdtemp(prefix="demo-")
    headers = ["City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
               "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"]
    raw.toDF(*headers).coalesce(1).write.mode("overwrite").csv(
        folder, sep=";", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = files.read_demographics_csv(spark, folder)
    assert back.columns == raw.columns
    assert sorted(map(tuple, staging.stage_demographics(back).collect()), key=str) == \
        sorted(map(tuple, staging.stage_demographics(raw).collect()), key=str)


def test_temperature_csv_round_trip(spark, odd):
    raw = Landing.from_folder(spark, odd).city_temperatures
    folder = tempfile.mkdtemp(prefix="temps-")
    raw.repartition(3).write.mode("overwrite").csv(folder, header=True, ignoreLeadingWhiteSpace=False,
                                                    ignoreTrailingWhiteSpace=False)
    back = files.read_temperatures_csv(spark, f"{folder}/*.csv")
    assert back.count() == raw.count()
    assert set(back.columns) == set(raw.columns)


def test_label_text_round_trip(spark, odd):
    label_files = Landing.from_folder(spark, odd).label_files
    folder = tempfile.mkdtemp(prefix="labels-")
    for i, row in enumerate(label_files.collect()):
        with open(os.path.join(folder, f"edition_{i}.sas"), "w", newline="") as fh:
            fh.write(row.content)
    back = files.read_label_texts(spark, folder)
    assert back.count() == label_files.count()
    a = label_ops.extract_labels(label_files).groupBy("format").count().collect()
    b = label_ops.extract_labels(back).groupBy("format").count().collect()
    assert sorted(a) == sorted(b)


def test_drifting_columns_conform_by_name(spark):
    from portolan.model import RAW_ARRIVAL_COLUMNS, DRIFT_COLUMNS
    base = [n for n, _ in RAW_ARRIVAL_COLUMNS if n not in DRIFT_COLUMNS]
    plain = spark.createDataFrame([tuple([1.0] + [None] * (len(base) - 1) + ["f1", None])],
                                  ", ".join(f"`{n}` {'string' if n in ('i94port',) else 'double'}"
                                            for n in base) + ", source_file string, received_at timestamp")
    # a file with extra columns in the middle and a different column order
    cols = list(reversed(base[:10])) + DRIFT_COLUMNS + base[10:]
    wide = plain.withColumns({c: F.lit(2.0) for c in DRIFT_COLUMNS}).select(*cols, "source_file", "received_at")
    union = conform_raw_arrivals(plain).unionByName(conform_raw_arrivals(wide))
    assert union.count() == 2
    assert union.where(F.col("cicid") == 1.0).count() == 2


def test_sas_reader_converts_decoded_chunks(monkeypatch, tmp_path):
    import pandas as pd
    import pyarrow as pa

    from portolan.model import RAW_ARRIVAL_COLUMNS

    # Made-up decoded chunks standing in for pandas' SAS7BDAT decoder: upper-case names,
    # a blank string, a NaN, and a file without the drift columns.
    chunk = pd.DataFrame({"CICID": [1.0, 2.0], "I94PORT": ["P01", "  "], "ARRDATE": [20545.0, float("nan")],
                          "GENDER": ["F", None]})
    monkeypatch.setattr(pd, "read_sas", lambda *a, **k: iter([chunk]))
    target = tmp_path / "a.sas7bdat"
    target.write_bytes(b"")
    source = files._sas_source()
    reader = source(options={"paths": str(target)}).reader(None)
    (part,) = reader.partitions()
    (batch,) = list(reader.read(part))
    assert isinstance(batch, pa.RecordBatch)
    assert batch.schema.names == [n for n, _ in RAW_ARRIVAL_COLUMNS] + ["source_file", "received_at"]
    rows = batch.to_pylist()
    assert rows[0]["cicid"] == 1.0 and rows[0]["i94port"] == "P01" and rows[0]["gender"] == "F"
    assert rows[1]["i94port"] is None and rows[1]["arrdate"] is None and rows[1]["gender"] is None
    assert rows[0]["validres"] is None and rows[0]["source_file"] == str(target)


def test_landing_opens_only_the_tables_a_job_uses(spark, odd):
    from portolan.plans import climate
    folder = tempfile.mkdtemp(prefix="partial-landing-")
    spark.read.parquet(f"{odd}/city_temperatures.parquet").write.parquet(f"{folder}/city_temperatures.parquet")
    assert climate.country_monthly_normals_job(spark, folder).count() > 0


def test_landing_from_frames(spark, odd):
    from portolan.plans.tables import Tables
    source = Landing.from_folder(spark, odd)
    landing = Landing.from_frames(label_files=source.label_files)
    assert Tables(landing).countries.count() > 0


def test_missing_tables_are_reported_not_raised(spark):
    import pytest

    from portolan.sources import tables as store
    missing = os.path.join(tempfile.mkdtemp(prefix="nothing-"), "absent")
    assert store.read_table_or_none(spark, missing) is None
    counts = {r.table_name: r.row_count for r in store.row_counts(spark, {"absent": missing}).collect()}
    assert counts == {"absent": 0}
    with pytest.raises(ValueError):
        Landing.from_frames().arrival_records
