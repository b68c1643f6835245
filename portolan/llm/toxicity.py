"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits in words
become the letters they stand for.  The lexicon is learned from labelled
documents: words that occur in toxic documents far more often than chance
allows, each weighted by its log odds.  All its terms are found in one pass
with an Aho-Corasick automaton, whole words only, except where an exception
phrase shows a harmless use.  The sum of weights, normalised by the length of
the text, gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from portolan.llm.documents import open_table, stored, whole_text

#: Cyrillic, Greek and other letters that look like Latin ones, and the letters they stand for.
_LOOK_ALIKES = ("аеорсухіјѕԁһӏвкмнтɡαοερικνυχτ", "aeopcyxijsdhlbkmhtgaoepiknuxt")
#: Digits and signs written for letters; folded only next to a letter.
_SUBSTITUTES = ("013457@$!", "oieastasi")
_FOLD = str.maketrans(*_LOOK_ALIKES)
_LEET = str.maketrans(*_SUBSTITUTES)
_MIXED = re.compile(r"(?<![^\W\d_])[0-9@$]*[^\W\d_]+(?:[0-9@$!]+[^\W\d_]+)+[0-9@$]*|(?<!\w)[0-9@$]+[^\W\d_]+")
_WORD = re.compile(r"[^\W\d_]+")

#: Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "pond scum", "worthless check")


def fold(text: str) -> str:
    """The folded words of ``text``, each with one blank on either side."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    text = _MIXED.sub(lambda m: m[0].translate(_LEET), text)
    return " " + " ".join(_WORD.findall(text)) + " "


class Lexicon(NamedTuple):
    terms: tuple[tuple[str, float], ...]
    cut: float  # weight for each unit of length at which a text counts as toxic
    exceptions: tuple[str, ...] = EXCEPTIONS


@lru_cache(maxsize=2)
def _automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(f" {term} ", (len(term) + 2, weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    found.make_automaton()
    return found


def toxic_weight(text: str, lexicon: Lexicon, automaton=None) -> float:
    """Sum of the weights of all terms, normalised by the length of the text."""
    if not lexicon.terms:
        return 0.0
    folded = fold(text)
    automaton = automaton or _automaton(lexicon.terms, lexicon.exceptions)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    harmless = [(start, end) for start, end, weight in hits if weight is None]
    total = sum(weight for start, end, weight in hits if weight is not None and not (harmless and any(a <= start and end <= b for a, b in harmless)))
    return total / math.log2(64 + folded.count(" "))


def learn_lexicon(labelled: DataFrame, max_rows: int = 40_000, max_terms: int = 20_000) -> Lexicon:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1); rows without a label don't count.

    At most about ``max_rows`` rows are used, chosen by a hash of the text, and the ``max_terms`` most telling words kept.
    A word must be so telling that chance would give fewer than one such word in the whole vocabulary.
    """
    rows = labelled.where("toxic is not null").select(whole_text().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    share = max_rows / max(1, rows.count())
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                own = list({*fold(text).split(), ""})  # the empty word counts the documents
                yield pa.record_batch({"word": own, "toxic": pa.array([toxic] * len(own), pa.int32())})

    counts = rows.mapInArrow(words, "word string, toxic int").groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("yes"), F.count_if(F.col("toxic") != 1).alias("no"))
    totals = counts.where("word = ''").first()
    if not totals or not totals.yes or not totals.no:
        return Lexicon((), 1.0)
    base = totals.yes / (totals.yes + totals.no)
    n, y = F.col("yes") + F.col("no"), F.col("yes")
    part = lambda k, p: F.when(k > 0, k * F.log(k / n / p)).otherwise(0.0)
    telling = 2 * (part(y, base) + part(F.col("no"), 1 - base))  # likelihood ratio against the share of toxic documents
    weight = F.log((y + 0.5) / (totals.yes + 1)) - F.log((F.col("no") + 0.5) / (totals.no + 1))
    top = counts.where("word != '' and yes >= 3").withColumns({"weight": weight, "telling": telling}).where("weight > 1.5 and telling > 30")
    terms = tuple((r.word, r.weight) for r in top.orderBy(F.desc("telling"), "word").limit(max_terms).select("word", "weight").collect())
    lexicon = Lexicon(tuple(sorted(terms)), 1.0)
    # The cut that parts the labelled rows best, from counts by rounded weight.
    steps = rows.select(F.round(_weights(lexicon)("text") * 20).cast("int").alias("step"), "toxic").groupBy("step").agg(
        F.sum("toxic").alias("yes"), F.count("*").alias("all")).orderBy("step").collect()
    right, best = totals.yes, (totals.yes, 1)
    for row, after in zip(steps, [*[r.step for r in steps[1:]], steps[-1].step + 2]):
        right += row["all"] - 2 * row.yes
        best = max(best, (right, (row.step + after) / 2), key=lambda x: x[0])
    return lexicon._replace(cut=max(best[1], 1) / 20)


def _weights(lexicon: Lexicon):
    @F.arrow_udf(DoubleType())
    def weights(texts: pa.Array) -> pa.Array:
        automaton = _automaton(lexicon.terms, lexicon.exceptions) if lexicon.terms else None  # looked up once a batch
        return pa.array([toxic_weight(x.as_py() or "", lexicon, automaton) for x in texts], pa.float64())

    return weights


def toxic_score(text, lexicon: Lexicon):
    """Column from 0 to 1, 0.5 at the lexicon's cut; 0 for null and empty texts and those without any term."""
    ratio = _weights(lexicon)(text) / lexicon.cut
    return ratio / (1 + ratio)


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``most`` labelled documents, stored.

    They are chosen from ``labels`` alone, by a hash of the id, so their ids are few enough to be sent to every task and no
    text is shuffled.  An id with several labels counts as toxic if one of them does.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = int(most / max(1, known.count()) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus; documents whose id has a checksum divisible by 5 are never learned from.

    Repeated rows are scored one by one; columns other than ``doc_id`` and ``text`` play no part.
    """
    documents, labels = open_table(spark, folder), open_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = learn_lexicon(labelled_sample(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxic_score(whole_text(), lexicon).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
