"""Benchmark items inside training documents.

Every window of a document that has an item's size is a candidate if it can
reach the wanted similarity at all, that is, if enough of its 5-word shingles
occur in the benchmark.  A document shorter than an item is one window as a
whole, and the similarity counts the real lengths of both.  Windows and items get a 64-bit SimHash of their words.
Its 8 blocks of 8 bits are indexed with all keys at a distance of at most one,
so every item within 15 bits of a window meets it in some block.  The exact
similarity of the two shingle multisets then decides.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.documents import numbered, open_table, small_side, text_rows, whole_text
from portolan.sources.tables import materialize

SHINGLE = 5
RADIUS, _BLOCKS, _BITS = 15, 8, 8
#: Up to so many benchmark shingles are sent to every executor; beyond that the join shuffles.
_MAX_BROADCAST = 1_000_000


def _with_hashes(rows: DataFrame) -> DataFrame:
    """Adds ``words`` (hashes) and ``shingles`` (hashes of each run of 5 words) of ``text`` in lower case."""
    joined = lambda column, other, step: F.transform(column, lambda x, k: F.xxhash64(x, F.get(F.col(other), k + step)))
    rows = rows.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[ \x09-\x0D]+"), "")).drop("text")
    rows = rows.withColumn("pairs", joined("words", "words", 1)).withColumn("fours", joined("pairs", "pairs", 2))
    return rows.withColumn("fives", joined("fours", "words", 4)).withColumn(
        "shingles", F.slice("fives", F.lit(1), F.greatest(F.size("fives") - (SHINGLE - 1), F.lit(0)))).drop("pairs", "fours", "fives")


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``print``: the SimHash of all ``word`` rows of each key.

    Sixteen sums count four bits each, in lanes of 16 bits, so a window may have up to 65,535 words.
    """
    lanes = 0x0001000100010001
    word = F.xxhash64("word")
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(F.shiftrightunsigned(word, k).bitwiseAND(F.lit(lanes))).alias(f"s{k}") for k in range(16)])
    majority = lambda k, lane: F.when(F.shiftrightunsigned(f"s{k}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.col("n"), F.lit((1 << (16 * lane + k)) - (1 << 64 if 16 * lane + k == 63 else 0))).otherwise(F.lit(0))
    value = F.lit(0).cast("long")
    for k in range(16):
        for lane in range(4):
            value = value.bitwiseOR(majority(k, lane).cast("long"))
    return sums.select(*keys, value.alias("print"))


def _block(value: Column, k: int) -> Column:
    return F.shiftrightunsigned(value, _BITS * k).bitwiseAND(F.lit((1 << _BITS) - 1)).cast("int")


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Searches all rows; see ``leaks``."""
    return leaks(text_rows(*numbered(documents, "doc_id", "text")), benchmark, similarity)


def leaks(rows: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For stored rows of ``row``, ``doc_id`` and ``text``: ``row``, ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the best window.

    One row for each document and item that it holds.  Null and empty texts, and items of fewer than 5 words, match
    nothing.  Rows that repeat an id are searched one by one; items with the same text are all reported.
    """
    items = benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", whole_text().alias("text"))
    items = materialize(_with_hashes(items).where(F.size("words") >= SHINGLE).withColumn("length", F.size("shingles")))
    known = items.select(F.explode("shingles").alias("hash")).distinct()
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most as many as an item has words
    # Two sets that are similar enough share at least this part of their sizes' sum.
    need = similarity / (1 + similarity)
    if known.count() <= _MAX_BROADCAST:
        known = F.broadcast(known)

    # The outer form: the plain one adds a filter for empty lists, which would compute all hashes a second time.
    hits = _with_hashes(rows.select("row", "text")).select("row", F.posexplode_outer("shingles").alias("at", "hash")).join(known, "hash")
    # A shorter document that is similar enough shares at least this part of the item.
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("hits")).where(F.size("hits") >= math.ceil(similarity * min(lengths, default=1) - 1e-9))
    near = _with_hashes(rows.join(small_side(materialize(hits), 100_000), "row")).withColumn("words", F.transform("words", lambda x: F.xxhash64(x)))
    near = materialize(near)

    # A window's first hit is the k-th; the window starts there or so few words before it that enough others still fit in.
    # Each window takes its own words along, so that long documents with many windows aren't copied for each of them.
    def windows_of(length: int) -> Column:
        least = math.ceil(2 * need * length - 1e-9)
        own = F.transform("hits", lambda hit, k: F.struct(
            hit.alias("hit"), F.coalesce(F.get("hits", k - 1) + 1, F.lit(0)).alias("free"), F.get("hits", k + (least - 1)).alias("last")))
        own = F.filter(own, lambda x: x["last"] - x["hit"] < length)
        starts = F.flatten(F.transform(own, lambda x: F.sequence(F.greatest(x["free"], x["last"] - (length - 1)), x["hit"])))
        starts = F.filter(starts, lambda x: x + length <= F.size("shingles"))
        whole = F.when(F.size("hits") >= need * (F.size("shingles") + length) - 1e-9, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
        starts = F.when(F.size("shingles") < length, whole).otherwise(starts)
        return F.transform(starts, lambda x: F.struct(x.alias("start"), F.lit(length).alias("length"), F.least(F.size("shingles"), F.lit(length)).alias("size")))

    part = lambda column, w, more: F.transform(F.sequence(w["start"], w["start"] + w["size"] + (more - 1)), lambda k: F.get(F.col(column), k))
    starts = near.withColumn("w", F.concat(*[windows_of(n) for n in lengths]) if lengths else F.expr("cast(array() as array<struct<start:int,length:int,size:int>>)"))
    windows = materialize(starts.select("row", F.inline(F.transform("w", lambda w: F.struct(
        w["start"].alias("start"), w["length"].alias("length"), w["size"].alias("size"), part("words", w, SHINGLE - 1).alias("words"), part("shingles", w, 0).alias("shingles"))))))
    prints = _fingerprints(windows.select("row", "start", "length", F.explode("words").alias("word")), ["row", "start", "length"])
    item_prints = _fingerprints(items.select("item", "length", F.explode("words").alias("word")).withColumn("word", F.xxhash64("word")), ["item", "length"])

    own = prints.select("*", F.posexplode(F.array(*[_block(F.col("print"), k) for k in range(_BLOCKS)])).alias("block", "key"))
    near_keys = F.array(F.lit(0), *[F.lit(1 << k) for k in range(_BITS)])
    index = item_prints.select("item", "length", F.col("print").alias("item_print"), F.posexplode(F.array(*[_block(F.col("print"), k) for k in range(_BLOCKS)])).alias("block", "own"))
    index = index.select("*", F.explode(near_keys).alias("flip")).withColumn("key", F.col("own").bitwiseXOR(F.col("flip"))).drop("own", "flip")
    close = own.join(index, ["length", "block", "key"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    close = close.select("row", "start", "length", "item").distinct()

    counted = close.join(windows.drop("words"), ["row", "start", "length"]).select("row", "start", "length", "size", "item", F.explode("shingles").alias("hash"))
    counted = counted.groupBy("row", "start", "length", "size", "item", "hash").agg(F.count("*").alias("n"))
    wanted = items.select("item", F.explode("shingles").alias("hash")).groupBy("item", "hash").agg(F.count("*").alias("m"))
    shared = counted.join(wanted, ["item", "hash"]).groupBy("row", "start", "length", "size", "item").agg(F.sum(F.least("n", "m")).alias("both"))
    found = shared.withColumn("similarity", F.col("both") / (F.col("size") + F.col("length") - F.col("both"))).where(F.col("similarity") >= similarity)
    best = found.groupBy("row", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best"))
    return best.join(near.select("row", "doc_id"), "row").join(items.select("item", "item_id"), "item").select(
        "row", "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("first_word"), (F.col("best.size") + SHINGLE - 1).alias("n_words"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, as_read: bool = False) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; for ``as_read`` see ``numbered``."""
    rows, number = numbered(documents, as_read=as_read)
    found = materialize(leaks(text_rows(rows, number), benchmark).select(F.col("row").alias(number)).distinct())
    return rows.join(found, number, "left_anti").select(*[f"`{c}`" for c in documents.columns])


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in the documents of the corpus."""
    return find_leaks(open_table(spark, folder), open_table(spark, folder, "benchmark")).drop("row")
