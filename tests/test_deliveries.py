import pytest
from pyspark.sql import functions as F

from portolan.plans import deliveries as D
from tests.oracle import assert_same

CASES = [
    (D.change_log_job, D.CHANGE_LOG_SQL),
    (D.delivery_drift_job, D.DELIVERY_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_change_log_looks_closely_only_at_records_of_several_files(spark, odd, monkeypatch):
    looked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        looked.add(1)
        return text

    landed = D._landed(spark, odd)
    several = landed.where("cicid is not null").groupBy("cicid").agg(F.count_distinct("source_file").alias("files"), F.count("*").alias("n")).where("files > 1").agg(F.sum("n")).first()[0]
    as_text = D._as_text
    monkeypatch.setattr(D, "_as_text", lambda name: seen(as_text(name)).alias(name) if name == "i94port" else as_text(name))
    D.change_log(landed).write.format("noop").mode("overwrite").save()
    assert 0 < looked.value <= several
