from pyspark.sql import functions as F

import corpus_pipeline
from portolan.llm.documents import open_table


def test_stages_narrow_the_corpus_and_pack_the_rest(spark, tiny, tmp_path):
    documents = open_table(spark, tiny)
    docs, kept = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tiny).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "packing":
            assert left == kept
        else:
            assert left <= kept and len(left) > 0.8 * len(kept) and docs.columns == documents.columns
        kept = left
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
