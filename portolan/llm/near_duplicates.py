"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link if the Jaccard similarity of their sets of 5-word shingles
reaches the threshold.  Shingles are put in one order, frequent ones last.
Linked documents then share at least m shingles among the first
``size - least overlap + m`` of each set, for every m.  A document whose first
shingles are frequent would meet many others, so its prefix is lengthened and
in return more of its shingles must match; the m with the lowest expected cost
is taken for each document.

Documents with equal sets are one class from the start.  Each class is first
verified against the one neighbour with which it shares most prefix shingles,
which ties groups of copies together without looking at all their pairs.  Then
every remaining candidate pair between different groups is verified, so no link
that could join two groups is missed.

A shingle that many classes share would make pairs of them all.  There, every
class is compared with one of them only, the hub, and stands for what sets it
apart from the hub.  Two variants of the hub that link, though one of them
doesn't link with the hub, have much of that in common.  So they meet in the
first shingles of these differences, where other variants don't.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from portolan.llm.documents import numbered, open_table, small_side, stored, text_rows
from portolan.llm.shingles import mix, shingle_set
from portolan.operators.graph import connected_components
from portolan.sources.tables import materialize

#: Shingles are counted in so many cells; they only order shingles, so shared cells cost time, never links.
_CELLS, _BLOCK = 1 << 22, 1 << 14
_MATCHES = (1, 2, 3, 4, 6, 8)
#: A shingle shared by more classes makes no pairs of them; they are compared by their differences from a hub.
_CROWD = 20


def _class_id(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield part, [shingle_set(x.as_py()) for x in part["text"]]


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row's size and class, and after all rows the number of shingles in each cell."""
    cells, seen = np.zeros(_CELLS, np.int32), set()
    empty = {"row": None, "size": None, "class": None, "block": None, "counts": None}
    types = pa.schema([("row", pa.int64()), ("size", pa.int64()), ("class", pa.int64()), ("block", pa.int32()), ("counts", pa.binary())])
    for batch, sets in _sets(batches):
        ids = [_class_id(x) if len(x) else None for x in sets]
        new = [x for k, x in zip(ids, sets) if k is not None and k not in seen and not seen.add(k)]
        if new:
            cells += np.bincount((np.concatenate(new) & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS).astype(np.int32)
        yield pa.record_batch([batch["row"], pa.array([len(x) for x in sets], pa.int64()), pa.array(ids, pa.int64()),
                               pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], schema=types)
    if seen:
        rows = [empty | {"block": k, "counts": zlib.compress(cells[at:at + _BLOCK].tobytes(), 1)} for k, at in enumerate(range(0, _CELLS, _BLOCK))]
        yield pa.RecordBatch.from_pylist(rows, schema=types)


def _added(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the cells of each block over the rows of a task, as 8-bit logarithms of counts when they are final."""
    total: dict[int, np.ndarray] = {}
    for part in parts:
        for block, counts in zip(part["block"], part["counts"]):
            counts = np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
            total[block] = total[block] + counts if block in total else counts
    if total:
        yield pd.DataFrame({"block": list(total), "counts": [np.round(8 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in total.values()]})


def _prefix(shingles: np.ndarray, cells: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """The first shingles of a set, how many of them a linked document must share, and how frequent the shingles of the set are."""
    often = cells[(shingles & np.uint64(_CELLS - 1)).astype(np.int64)]
    order = np.lexsort((shingles, often))
    spare = len(shingles) - -(-len(shingles) * percent // 100)
    weights = np.cumsum(np.exp2(often[order].astype(np.float64) / 8))
    cost = lambda m: weights[spare + m - 1] * (1 + 1 / m**2) / m  # postings to read, and pairs that reach m matches
    matches = min((m for m in _MATCHES if spare + m <= len(shingles)), key=cost)
    return shingles[order[:spare + matches]], matches, int(100 * often.mean())


def _with_sets(pairs: DataFrame, rows: DataFrame, one: DataFrame) -> DataFrame:
    """``pairs`` of classes with the packed sets ``a`` of ``left`` and ``b`` of ``right``; ``one`` has the ``row`` of a text for each class."""
    wanted = materialize(pairs.select(F.explode(F.array("left", "right")).alias("class")).distinct().join(one, "class"))

    @F.arrow_udf(BinaryType())
    def packed_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(x.as_py()).tobytes() for x in texts], pa.binary())

    sets = stored(rows.join(small_side(wanted), "row").select("class", packed_set("text").alias("set")))
    return pairs.join(sets.toDF("left", "a"), "left").join(sets.toDF("right", "b"), "right")


def _verified(pairs: DataFrame, rows: DataFrame, one: DataFrame, percent: int) -> DataFrame:
    """The ``left, right`` pairs of classes whose sets are similar enough; for ``one`` see ``_with_sets``."""
    @F.arrow_udf(LongType())
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), True)) for x, y in zip(a, b)], pa.int64())

    both = _with_sets(pairs, rows, one)
    both = both.select("left", "right", shared("a", "b").alias("both"), ((F.length("a") + F.length("b")) / 8).cast("long").alias("all"))
    return both.where(F.col("both") * 100 >= percent * (F.col("all") - F.col("both"))).select("left", "right")


def _apart(ours: np.ndarray, hub: np.ndarray, cells: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray, int]:
    """Whether a set links with its hub, the size of their difference, its first shingles, and how many of these can meet a set that doesn't link with the hub.

    Sets link if their difference has at most (100 - percent) / (100 + percent) of their sizes' sum.  The difference of two
    sets is also that of their differences from the hub, so these have the more in common the larger they are.
    """
    apart = np.setxor1d(ours, hub, True)
    n, more, less = len(apart), 100 + percent, 100 - percent
    linked = n * more <= less * (len(ours) + len(hub))
    least = (n * more + less * (len(hub) - len(ours))) // (2 * more) + 1  # in common with one that doesn't link with the hub
    near = max(0, n - least + 1)
    far = near if linked else n + 1 + (less * (len(ours) + len(hub)) - n * more) // (2 * more)  # with any other
    # Rare ones first: what the hub doesn't have, and last what only the hub has, as every difference holds it.
    often = cells[(apart & np.uint64(_CELLS - 1)).astype(np.int64)].astype(np.int64)
    order = np.lexsort((apart, np.where(np.isin(apart, hub, True), 512 - often, often)))
    return linked, n, apart[order[:max(near, far)]], near


def with_components(documents: DataFrame, percent: int = 80, as_read: bool = False) -> DataFrame:
    """Finds the groups of all rows; see ``components``, and ``numbered`` for ``as_read``."""
    return components(text_rows(*numbered(documents, F.col("doc_id").cast("long"), "text", as_read=as_read)), percent)


def components(rows: DataFrame, percent: int = 80) -> DataFrame:
    """For stored rows of ``row``, ``doc_id`` and ``text``: ``row``, ``component``, ``doc_id``, ``n_shingles`` and ``component_id``, one row per input row.

    ``component`` is null for texts without words.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts without words, and null ones, link with
    nothing; null ids are never the smallest unless all are null.
    """
    spark = rows.sparkSession
    found = materialize(rows.select("row", "text").mapInArrow(_classes, "row long, size long, class long, block int, counts binary"))
    classes = found.where("row is not null").select("row", "size", "class")
    parts = found.where("row is null").select("block", "counts").repartition("block").mapInPandas(_added, "block int, counts binary")
    cells = np.zeros(_CELLS, np.uint8)  # 4 MB, whatever the corpus
    for r in parts.collect():
        cells[r.block * _BLOCK:(r.block + 1) * _BLOCK] = np.frombuffer(r.counts, np.uint8)
    order = spark.sparkContext.broadcast(cells)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _sets(batches):
            out = [(k, len(x), *_prefix(x, order.value, percent)) for x in sets if len(x) for k in [_class_id(x)] if k not in seen and not seen.add(k)]
            if out:
                times = [len(x[2]) for x in out]
                yield pa.record_batch({"shingle": np.concatenate([x[2] for x in out]).view(np.int64), "class": np.repeat([x[0] for x in out], times),
                                       "size": np.repeat(np.array([x[1] for x in out], np.int32), times), "matches": np.repeat(np.array([x[3] for x in out], np.int32), times),
                                       "often": np.repeat(np.array([x[4] for x in out], np.int32), times)})

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row without a shingle for each link with a hub, and the first shingles of the differences in crowds."""
        for batch in batches:
            out = []
            for left, right, crowd, ours, hub in zip(*[batch[c].to_pylist() for c in ("left", "right", "crowd", "a", "b")]):
                ours, hub = np.frombuffer(ours, np.uint64), np.frombuffer(hub, np.uint64)
                linked, n, first, near = _apart(ours, hub, order.value, percent)
                if linked:
                    out.append((left, right, len(ours), n, True, None, 0, False))
                if crowd:
                    out += [(left, right, len(ours), n, linked, x, k, k < near) for k, x in enumerate(first.view(np.int64).tolist())]
            if out:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), apart_types.types)], schema=apart_types)

    apart_types = pa.schema([("class", pa.int64()), ("hub", pa.int64()), ("size", pa.int32()), ("apart", pa.int32()), ("linked", pa.bool_()),
                             ("shingle", pa.int64()), ("at", pa.int32()), ("near", pa.bool_())])
    near = Window.partitionBy("shingle")
    postings = rows.select(F.lit(0).cast("long").alias("row"), "text").mapInArrow(prefixes, "shingle long, class long, size int, matches int, often int")
    # What copies have in common is frequent, so the most frequent set is the one that the others vary.
    postings = postings.withColumns({"first": F.min("class").over(near), "last": F.max("class").over(near), "crowd": F.count("*").over(near) > _CROWD,
                                     "hub": F.max(F.struct("often", "class")).over(near)["class"]})
    postings = stored(postings.where("first != last").drop("first", "last", "often"))
    fits = lambda a, b: F.least(a, b) * 100 >= percent * F.greatest(a, b)

    one = classes.where("class is not null").groupBy("class").agg(F.min("row").alias("row"))
    texts = rows.select("row", "text")
    # Outside crowds, pairs that share little of their prefixes are left to the full search below.
    met = postings.where("class != hub").groupBy("class", "hub").agg(F.count("*").alias("n"), F.first("size").alias("size"), F.max("crowd").alias("crowd"))
    best = met.where("20 * n >= size").groupBy("class").agg(F.max_by("hub", "n").alias("hub")).withColumn("crowd", F.lit(False))
    hubs = met.where("crowd").select("class", "hub", "crowd").unionByName(best).groupBy("class", "hub").agg(F.max("crowd").alias("crowd"))
    hubs = materialize(hubs.select(F.col("class").alias("left"), F.col("hub").alias("right"), "crowd"))
    apart = stored(_with_sets(hubs, texts, one).mapInArrow(differences, "class long, hub long, size int, apart int, linked boolean, shingle long, at int, near boolean"))
    links = apart.where("shingle is null").select(F.col("class").alias("left"), F.col("hub").alias("right"))
    groups = materialize(connected_components(links, "left", "right")).withColumnRenamed("node", "class")

    grouped = postings.where("not crowd").select("shingle", "class", "size", "matches").distinct().join(groups, "class", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class"))
    grouped = grouped.withColumns({"first": F.min("component").over(near), "last": F.max("component").over(near)}).where("first != last").drop("first", "last")
    a, b = grouped.alias("a"), grouped.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
                   & fits(F.col("a.size"), F.col("b.size")))
    pairs = pairs.groupBy(F.col("a.class").alias("left"), F.col("b.class").alias("right")).agg(
        F.count("*").alias("n"), F.min(F.least("a.matches", "b.matches")).alias("least")).where("n >= least").select("left", "right")

    # Two classes that both link with the hub are in one group already.  Behind the first shingle that two differences
    # have in common, enough of both must be left.
    apart = apart.where("shingle is not null")
    a, b = apart.where("near").alias("a"), apart.where("not linked").alias("b")
    left = F.least(F.col("a.apart") - F.col("a.at"), F.col("b.apart") - F.col("b.at"))
    enough = 2 * (100 + percent) * left >= (100 + percent) * (F.col("a.apart") + F.col("b.apart")) - (100 - percent) * (F.col("a.size") + F.col("b.size"))
    crowded = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle")) & enough & fits(F.col("a.size"), F.col("b.size"))
                     & (F.col("a.linked") | F.col("b.near") & (F.col("a.class") < F.col("b.class"))))
    crowded = crowded.select(F.least("a.class", "b.class").alias("left"), F.greatest("a.class", "b.class").alias("right"))
    more = _verified(materialize(pairs.unionByName(crowded).distinct()), texts, one, percent)
    groups = connected_components(links.unionByName(more), "left", "right").withColumnRenamed("node", "class")

    members = rows.select("row", "doc_id").join(classes, "row").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "component", "left").select("row", "component", "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, percent: int = 80, as_read: bool = False) -> DataFrame:
    """The first document of each group of near duplicates, by ``doc_id``, and all texts without words; unchanged.

    For ``as_read`` see ``numbered``.
    """
    rows, number = numbered(documents, as_read=as_read)
    found = materialize(components(text_rows(rows, number), percent).where("component is not null").select("row", "component", "doc_id"))
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("component", F.col("first.row").alias("stays"))
    gone = found.join(first, "component").where("row != stays").select(F.col("row").alias(number))
    return rows.join(gone, number, "left_anti").select(*[f"`{c}`" for c in documents.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document of the corpus."""
    return with_components(open_table(spark, folder), as_read=True).drop("row", "component")
