"""Document quality by weak supervision.

Simple rules vote good or bad on each document, or abstain.  Expectation
maximisation over the votes of the whole corpus estimates how often each rule
votes which way on good and on bad documents, and the probability that a
document is good follows from all its votes together, so one doubtful rule
does not reject a document.  No labels are used.

Everything is built from DataFrame functions.  Only the number of documents
with each combination of votes goes to the driver: at most 3 to the power of
the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.documents import open_table, whole_text
from portolan.sources.tables import materialize

_SPACE = r"[ \x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8

#: The column that holds what this module adds to a row.
COLUMN = "_quality"


def rules() -> list[tuple[str, Column, Column]]:
    """Name, condition for a vote "bad", condition for a vote "good" of each rule; neither: it abstains."""
    own = lambda name: F.col(f"{COLUMN}.{name}")
    share = lambda part, whole="n_words": own(part) / F.greatest(own(whole), F.lit(1))
    return [
        ("length", own("n_words") < 20, own("n_words") >= 50),
        ("word_length", (share("word_chars") < 2.5) | (share("word_chars") > 14), share("word_chars").between(3, 11)),
        ("symbols", share("n_symbols") > 0.1, share("n_symbols") < 0.02),
        ("repeated_lines", share("n_dup_lines", "n_lines") > 0.3, own("n_dup_lines") == 0),
        ("repeated_words", share("n_repeat_words") > 0.3, share("n_repeat_words") < 0.05),
        ("capitals", share("n_capitals", "word_chars") > 0.4, share("n_capitals", "word_chars") < 0.15),
        ("shouting", share("n_marks") > 0.2, share("n_marks") < 0.02),
    ]


def with_measures(documents: DataFrame) -> DataFrame:
    """Adds a struct of measures to each row, over the whole text; a null text has no words.

    ``n_repeat_words`` counts the words in windows of 8 words that occur twice or more in the text.  Window hashes
    are built by doubling, repeated ones found by sorting, so long texts take little more than linear time.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    rows = documents.withColumns({"_words": F.array_remove(F.split(text, _SPACE), ""), "_lines": lines})
    joined = lambda column, step: F.transform(column, lambda x, k: F.xxhash64(x, F.get(F.col(column), k + step)))
    rows = rows.withColumn("_hashes", F.when(F.size("_words") >= WINDOW, joined("_words", 1)))
    rows = rows.withColumn("_hashes4", joined("_hashes", 2))
    rows = rows.withColumn("_hashes8", joined("_hashes4", 4))
    rows = rows.withColumn("_windows", F.slice("_hashes8", F.lit(1), F.greatest(F.size("_hashes8") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda x, k: F.struct(x.alias("hash"), k.alias("place"))))))
    like = lambda x, k: F.coalesce(F.get(F.col("_sorted"), k)["hash"] == x["hash"], F.lit(False))
    rows = rows.withColumn("_places", F.array_sort(F.transform(
        F.filter("_sorted", lambda x, k: like(x, k - 1) | like(x, k + 1)), lambda x: x["place"])))
    steps = F.transform("_places", lambda x, k: F.least(F.coalesce(F.get(F.col("_places"), k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    measures = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_lines": F.size("_lines"), "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")), "n_marks": F.regexp_count(text, F.lit("!"))}
    # Exploding one struct keeps later filters from being moved down, where they would count everything again.
    one = F.explode(F.array(F.struct(*[x.cast("long").alias(k) for k, x in measures.items()]))).alias(COLUMN)
    return rows.select(*[f"`{c}`" for c in documents.columns], one)


def votes() -> list[Column]:
    """0 bad, 1 abstains, 2 good, for each rule."""
    return [F.when(bad, 0).when(good, 2).otherwise(1).alias(name) for name, bad, good in rules()]


class VoteModel(NamedTuple):
    """``odds[rule][vote]``: log of how much likelier a vote is on a good document; ``prior``: log odds of a good one."""

    prior: float
    odds: list[list[float]]

    def log_odds(self, own: Iterable[int]) -> float:
        return self.prior + sum(odds[vote] for odds, vote in zip(self.odds, own))


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> VoteModel:
    """Expectation maximisation over the number of documents with each combination of votes.

    It starts from nine good documents in ten and rules that are right four times in five.  A rule never counts
    against its own vote, which keeps good and bad from changing places.
    """
    n_rules = len(next(iter(counts), ()))
    model = VoteModel(math.log(9), [[-math.log(4), 0.0, math.log(4)]] * n_rules)
    total = sum(counts.values())
    for _ in range(rounds if total else 0):
        good = {own: n / (1 + math.exp(-max(-500, min(500, model.log_odds(own))))) for own, n in counts.items()}
        n_good = sum(good.values())
        odds = []
        for rule in range(n_rules):
            share = [[(1 + sum(x for own, x in part.items() if own[rule] == vote)) / (3 + size) for vote in range(3)]
                     for part, size in ((good, n_good), ({own: n - good[own] for own, n in counts.items()}, total - n_good))]
            bad, none, fine = (math.log(share[0][vote] / share[1][vote]) for vote in range(3))
            odds.append([min(bad, 0.0), none, max(fine, 0.0)])
        model = VoteModel(math.log((n_good + 9) / (total - n_good + 1)), odds)
    return model


def vote_counts(measured: DataFrame) -> dict[tuple[int, ...], int]:
    """How many measured rows have each combination of votes."""
    names = [name for name, *_ in rules()]
    return {tuple(r)[:-1]: r["n"] for r in measured.select(*votes()).groupBy(*names).agg(F.count("*").alias("n")).collect()}


def with_verdict(measured: DataFrame, model: VoteModel) -> DataFrame:
    """Adds ``good_probability``, ``base_failed`` and ``kept`` to the struct of measures.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows; such a document is never kept.
    """
    own = lambda name: F.col(f"{COLUMN}.{name}")
    log_odds = F.lit(model.prior)
    for vote, odds in zip(votes(), model.odds):
        log_odds = log_odds + F.element_at(F.array(*map(F.lit, odds)), vote + 1)
    failed = (own("n_words") < 20) | (100 * own("n_repeat_words") > 30 * own("n_words"))
    return measured.withColumn(COLUMN, F.struct(
        f"{COLUMN}.*", (1 / (1 + F.exp(-log_odds))).alias("good_probability"), failed.alias("base_failed"), (~failed & (log_odds >= 0)).alias("kept")))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, unchanged; an empty table stays empty."""
    measured = with_measures(documents)
    return with_verdict(measured, fit_votes(vote_counts(measured))).where(f"{COLUMN}.kept").drop(COLUMN)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    measured = materialize(with_measures(open_table(spark, folder)).select("doc_id", COLUMN))
    return with_verdict(measured, fit_votes(vote_counts(measured))).select(
        "doc_id", *[f"{COLUMN}.{name}" for name in (*MEASURES, "base_failed", "kept", "good_probability")])
