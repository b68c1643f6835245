"""Packing documents into training sequences of bounded length by best fit.

Longer documents are cut into full sequences and a rest.  The rests are placed
in rounds.  Each round sorts the unplaced documents and the gaps of all open
sequences by size and gives every document, the largest first, the smallest
free gap that holds it; a gap takes one document a round, so documents that want
the same gap are ranked and the later ones move on to the next gap.  Then gaps
shrink and the next round begins.

The sweep is a matching of brackets: in descending order of size a gap opens a
bracket and a document closes the one opened last.  Brackets that belong
together are neighbours at the same depth, so one window over each depth finds
them.  A depth is crossed at most twice for each size, so no window holds more
than two rows for each token of a sequence, however many documents there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.documents import open_table, whole_text
from portolan.llm.tokens import encoder
from portolan.sources.tables import in_sized_tasks, materialize

#: Rows of one size are ranked in so many parts, so a size that many documents share is no single task.
_PARTS = 16


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces of up to ``capacity`` tokens.

    Each document ends with ``end_id``, so null and empty texts are pieces of one token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = [(doc, k, at // 4, min(4 * capacity, len(ids) - at) // 4, zlib.crc32(ids[at:at + 4 * capacity]))
                    for doc, own in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"].to_pylist()))
                    for ids in [own + end] for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _matched(units: DataFrame, gaps: DataFrame, n_rows: int) -> DataFrame:
    """One sweep over ``units`` (id, size) and ``gaps`` (id, size), together ``n_rows``.

    Returns both with ``is_unit`` and ``other``/``other_size``: the partner's id and size, or null.
    """
    rows = gaps.select("id", "size", F.lit(False).alias("is_unit")).unionByName(units.select("id", "size", F.lit(True).alias("is_unit")))
    rows = in_sized_tasks(rows, n_rows).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))
    group = ["size", "is_unit", "part"]
    counts = rows.groupBy(*group).count()  # at most 2 * capacity * _PARTS rows
    before = Window.orderBy(F.desc("size"), "is_unit", "part").rowsBetween(Window.unboundedPreceding, -1)
    signed = F.when(F.col("is_unit"), -F.col("count")).otherwise(F.col("count"))
    starts = counts.select(*group, F.coalesce(F.sum(signed).over(before), F.lit(0)).alias("depth"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("id"))
    deep = in_sized_tasks(rows.withColumn("rank", rank), n_rows).join(F.broadcast(starts), group).withColumn(
        "depth", F.when(F.col("is_unit"), F.col("depth") - F.col("rank") + 1).otherwise(F.col("depth") + F.col("rank")))
    near = Window.partitionBy("depth").orderBy(F.desc("size"), "is_unit")
    partner = lambda c: F.when(F.col("is_unit"), F.when(~F.lag("is_unit").over(near), F.lag(c).over(near))).otherwise(
        F.when(F.lead("is_unit").over(near), F.lead(c).over(near)))
    return deep.select("id", "size", "is_unit", partner("id").alias("other"), partner("size").alias("other_size"))


def _bundled(pieces: DataFrame, least: int) -> DataFrame:
    """``id``, ``length`` and ``unit``: pieces shorter than ``least`` are tied into units of up to twice that length."""
    shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    order = Window.partitionBy(shard).orderBy(F.desc("length"), "id")
    small = pieces.where(F.col("length") < least).select("id", "length", shard.alias("shard"), (F.sum("length").over(order) - F.col("length")).alias("before"))
    tied = small.select("id", "length", (-1 - F.col("shard") - F.lit(shards) * F.floor(F.col("before") / least)).cast("long").alias("unit"))
    return pieces.where(F.col("length") >= least).select("id", "length", F.col("id").alias("unit")).unionByName(tied)


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """``id``, ``sequence_id`` and ``offset`` for rows of ``id`` (unique) and ``length`` (1 to ``capacity``)."""
    spark = pieces.sparkSession
    members = materialize(_bundled(pieces.select("id", "length"), max(1, capacity // 16)))
    units = members.groupBy(F.col("unit").alias("id")).agg(F.sum("length").alias("size"))
    left, tokens = units.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    gaps = spark.range(0).select("id", F.lit(0).cast("long").alias("size"))
    placed, opened, found, turn = [], 0, 0, 0
    while left:
        if found * 50 < left or not turn:  # hardly any fits: open as many sequences as what is left needs at least
            more = -(-tokens // capacity)
            gaps = gaps.unionByName(spark.range(opened, opened + more).select("id", F.lit(capacity).cast("long").alias("size")))
            opened += more
        both = materialize(in_sized_tasks(_matched(units, gaps, left + opened), left + opened))
        done = both.where("is_unit and other is not null")
        placed.append(done.select(F.col("id").alias("unit"), F.col("other").alias("sequence_id"), F.lit(turn).alias("turn")))
        units = both.where("is_unit and other is null").select("id", "size")
        gaps = both.where("not is_unit").select("id", (F.col("size") - F.coalesce("other_size", F.lit(0))).alias("size")).where("size > 0")
        before = left
        left, tokens = units.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        found, turn = before - left, turn + 1
    if not placed:
        return members.select("id", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    where = placed[0]
    for more in placed[1:]:
        where = where.unionByName(more)
    order = Window.partitionBy("sequence_id").orderBy("turn", "id")
    return members.join(where, "unit").select("id", "sequence_id", (F.sum("length").over(order) - F.col("length")).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Repeated and null ids are packed row by row; an empty table gives no sequences.
    """
    pieces = materialize(document_pieces(documents, tokenizer, end_id, capacity)).withColumn("id", F.monotonically_increasing_id())
    pieces = materialize(pieces)
    full = pieces.where(F.col("length") == capacity)
    places = best_fit(pieces.where(F.col("length") < capacity), capacity)
    alone = full.select("id", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.join(places.unionByName(alone), "id").drop("id")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Sequences of 4,096 tokens of the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=4096)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus."""
    return pack_for_training(open_table(spark, folder))
