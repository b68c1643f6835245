import re
from collections import Counter

from portolan.llm.documents import open_table
from portolan.llm.quality import COLUMN, MEASURES, fit_votes, good_documents, with_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_as_counted_one_by_one(spark, tiny):
    texts = [r.text for r in open_table(spark, tiny).select("text").collect()]
    texts += [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h i a b c d e f g h", "a " * 20_000, " x y", "x\n x\nx\n\n \n\x0bx\r\n"]
    got = with_measures(spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")).select(
        "n_words", *[f"{COLUMN}.{m}" for m in MEASURES]).collect()
    for row in got:
        assert tuple(row)[1:] == measures(texts[row[0]])


def test_votes_tell_good_from_bad():
    model = fit_votes({(2, 2, 2): 800, (2, 2, 1): 60, (0, 0, 2): 70, (0, 0, 0): 60, (2, 0, 2): 10})
    assert model.log_odds((2, 2, 2)) > 0 > model.log_odds((0, 0, 0))
    assert model.log_odds((0, 0, 2)) < model.log_odds((2, 0, 2))
    assert fit_votes({}).odds == []


def test_good_documents_stay_unchanged(spark, tiny):
    documents = open_table(spark, tiny)
    kept = good_documents(documents)
    assert kept.columns == documents.columns
    labelled = open_table(spark, tiny, "labels").where("quality = 1").join(documents, "doc_id")
    assert labelled.join(kept, "doc_id").count() >= 0.9 * labelled.count()
    assert kept.count() < documents.count()
    assert good_documents(documents.limit(0)).count() == 0
