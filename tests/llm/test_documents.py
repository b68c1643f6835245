import re
import time

import pytest
from pyspark.sql import functions as F

from portolan.llm import documents


def test_numbers_take_a_free_name(spark):
    rows, name = documents.numbered(spark.createDataFrame([(1, 2)], "ROW int, row_ int"))
    assert name == "row__" and rows.columns == ["ROW", "row_", "row__"]


def test_rows_of_a_table_are_numbered_without_a_copy(spark, tmp_path, monkeypatch):
    spark.range(300).repartition(3).write.parquet(f"{tmp_path}/table")
    monkeypatch.setattr(documents, "stored", None)
    rows, name = documents.numbered(spark.read.parquet(f"{tmp_path}/table"), as_read=True)
    first = {r.id: r[name] for r in rows.collect()}
    assert len(set(first.values())) == 300
    assert first == {r.id: r[name] for r in rows.repartition(7).collect()}


def test_stored_steps_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+", blocks.getAllBlocks().toString()))
    before = shuffles()
    documents.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # files are removed in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
