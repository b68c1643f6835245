"""Toxicity: folding, exceptions and accuracy on documents that were not learned from."""

from pyspark.sql import functions as F

from portolan.llm.documents import open_table
from portolan.llm.toxicity import Lexicon, fold, learn_lexicon, toxic_weight, toxicity_job


def test_fold():
    assert fold("You 1D10T, l0ser! in 2024; ѕсum") == " you idiot loser in scum "
    assert fold("") == "  "


def test_exceptions_and_whole_words():
    lexicon = Lexicon((("trash", 2.0),), 0.1)
    assert toxic_weight("such trash", lexicon) > 0
    assert toxic_weight("the trash can", lexicon) == toxic_weight("trashy", lexicon) == toxic_weight("", lexicon) == 0
    assert toxic_weight("trash trash", lexicon) > toxic_weight("trash" + " word" * 5000 + " trash", lexicon)


def test_held_out_accuracy(spark, tiny):
    folder = tiny.replace("sf0.001", "sf0.1")
    rows = toxicity_job(spark, folder).where("held_out").join(open_table(spark, folder, "labels"), "doc_id").join(
        open_table(spark, folder).select("doc_id", "lang"), "doc_id").where("lang = 'en'")
    right, wrong, missed = rows.agg(*[F.count_if(F.expr(f"predicted {sign} toxic")) for sign in "=><"]).first()
    assert wrong <= 0.01 * right and missed <= 0.03 * right


def test_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert learn_lexicon(none).terms == ()
    assert learn_lexicon(spark.createDataFrame([(1, None, 1), (2, "", None)], "doc_id long, text string, toxic int")).terms == ()
