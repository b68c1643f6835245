"""Long passages that repeat across a corpus, removed but for their first occurrence.

This is a search in suffix trees that never exist as a whole.  A suffix is
sorted only if it can repeat: out of every 16 suffixes in a row the one whose
5-word prefix has the smallest hash stands for its neighbours, and it is kept
only if that prefix occurs twice in the corpus.  Kept suffixes are split by
prefix into groups that tasks sort and walk one after the other.  In a group,
suffixes branch by longer prefixes, the hashes of the 20-word windows around
the short one; a branch reached a second time at that depth is an inner node of
the tree, and its words repeat an earlier passage.

A task holds the branches of one group in memory.  Suffixes are counted by
prefix first, and where there are more than ``CROWDED``, each of the longer
prefixes is a group of its own.

Copies inside one batch of documents are settled before the shuffle, so a
passage in a third of all documents sends one suffix a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.documents import numbered, open_table, text_rows
from portolan.llm.shingles import run_hashes, word_hashes
from portolan.sources.tables import materialize

WINDOW, PREFIX = 20, 5
#: So many suffixes of one prefix share a group at most; each has up to 16 windows of 8 bytes, about 100 in a Python set.
CROWDED = 10_000
#: A fixed 4 MB of bits tells which prefixes may repeat; a full one costs time, never repeats.
_BITS, _BLOCK = 1 << 25, 1 << 15
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _suffixes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window; and where runs of windows with one prefix start, with the prefix' hash."""
    words = word_hashes(text.encode("utf-8", "replace"))
    windows = run_hashes(words, WINDOW)
    if not len(windows):
        return windows, np.empty(0, np.int64), windows
    prefixes = run_hashes(words, PREFIX)
    at = np.lib.stride_tricks.sliding_window_view(prefixes, WINDOW - PREFIX + 1).argmin(axis=1) + np.arange(len(windows))
    starts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    return windows, starts, prefixes[at[starts]]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            found = [_suffixes(x.as_py())[2] for x in batch["text"].slice(at, 500)]
            yield pa.record_batch({"prefix": np.concatenate(found).view(np.int64)})


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits that the prefixes of whole blocks set; and, without bits, each crowded prefix in place of a block."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        crowded = batch["prefix"].filter(batch["crowded"])
        if len(crowded):
            yield pa.record_batch({"block": crowded, "bits": pa.nulls(len(crowded), pa.binary())})
        place = batch["prefix"].to_numpy().view(np.uint64) & np.uint64(_BITS - 1)
        for block in np.unique(place // _BLOCK).tolist():
            own = blocks.setdefault(block, np.zeros(_BLOCK, bool))
            own[(place[place // _BLOCK == block] % _BLOCK).astype(np.int64)] = True
    if blocks:
        yield pa.record_batch({"block": pa.array(list(blocks), pa.int64()), "bits": pa.array([np.packbits(x).tobytes() for x in blocks.values()], pa.binary())})


_ROWS = "prefix long, doc_id long, row long, start int, windows binary, repeats binary"


def _repeats_of(walk: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by prefix, then in order of the corpus: the windows that were seen before, as places in their document."""
    now, seen = None, set()
    for batch in walk:
        rows, places = [], []
        for prefix, row, start, windows, repeats in zip(*[batch[c].to_pylist() for c in ("prefix", "row", "start", "windows", "repeats")]):
            if repeats is None:
                if prefix != now:
                    now, seen = prefix, set()
                own = np.frombuffer(windows, np.uint64).tolist()
                again = [start + k for k, x in enumerate(own) if x in seen or seen.add(x)]
                repeats = np.array(again, np.int32).tobytes()
            if repeats:
                rows.append(row)
                places.append(repeats)
        yield pa.record_batch({"row": pa.array(rows, pa.int64()), "places": pa.array(places, pa.binary())})


def grouped_suffixes(rows: DataFrame, most: int = CROWDED) -> DataFrame:
    """The suffixes that may repeat, not yet dealt out; those with one ``prefix`` form a group.

    More than ``most`` suffixes of one 5-word prefix are grouped by their windows instead.
    """
    twice = rows.select("text").mapInArrow(_prefixes, "prefix long").groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    block = F.floor(F.col("prefix").bitwiseAND(F.lit(_BITS - 1)) / _BLOCK)
    bits, crowded = np.zeros(_BITS // 8, np.uint8), []
    for r in twice.select("prefix", (F.col("n") > most).alias("crowded")).repartition(block).mapInArrow(_bits, "block long, bits binary").collect():
        if r.bits is None:
            crowded.append(r.block)
        else:
            bits[r.block * _BLOCK // 8:(r.block + 1) * _BLOCK // 8] |= np.frombuffer(r.bits, np.uint8)
    known = rows.sparkSession.sparkContext.broadcast((bits, np.array(crowded, np.int64).view(np.uint64)))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.lexsort((batch["row"].to_numpy(), batch["doc_id"].to_numpy()))
            batch = batch.take(pa.array(order))
            for at in range(0, len(batch), 2000):
                yield _settled(batch.slice(at, 2000), *known.value)

    return rows.select("row", F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "text").mapInArrow(kept, _ROWS)


def repeated_windows(rows: DataFrame, most: int = CROWDED) -> DataFrame:
    """``row`` and ``places`` (32-bit integers, several rows a document) of all 20-word windows that occur earlier.

    ``rows`` has ``row``, ``doc_id`` and ``text``.  Earlier means a smaller ``doc_id``, then a smaller ``row``, then an
    earlier place; null ids come first.
    """
    sent = grouped_suffixes(rows, most)
    return sent.repartition("prefix").sortWithinPartitions("prefix", "doc_id", "row", "start").mapInArrow(_repeats_of, "row long, places binary")


def _settled(batch: pa.RecordBatch, bits: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
    """Suffixes of documents in order that may repeat elsewhere, and windows known to repeat inside the batch."""
    out: list[tuple] = []
    seen: set[int] = set()
    for doc_id, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
        windows, starts, prefixes = _suffixes(text.as_py())
        place = (prefixes & np.uint64(_BITS - 1)).astype(np.int64)
        maybe = np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).tolist()
        ends, again = [*starts[1:].tolist(), len(windows)], []
        split = np.isin(prefixes, crowded)
        for k in maybe:
            start, end = int(starts[k]), ends[k]
            own = windows[start:end].tolist()
            old = [start + j for j, x in enumerate(own) if x in seen or seen.add(x)]
            again += old
            if split[k]:
                new = sorted(set(range(start, end)).difference(old))
                out += [(int(windows[j].view(np.int64)), doc_id, row, j, windows[j].tobytes(), None) for j in new]
            elif len(old) < len(own):  # windows settled here are sent along only between others
                out.append((int(prefixes[k].view(np.int64)), doc_id, row, start, windows[start:end].tobytes(), None))
        if again:
            out.append((hash(row), doc_id, row, 0, None, np.array(again, np.int32).tobytes()))
    columns = list(zip(*out)) or [[]] * 6
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], ["prefix", "doc_id", "row", "start", "windows", "repeats"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by one blank; one row per input row.

    Null and empty texts have no words.
    """
    rows = text_rows(*numbered(documents, F.col("doc_id").cast("long"), "text"))
    places = materialize(repeated_windows(rows)).groupBy("row").agg(F.collect_list("places").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch["text"], batch["places"].to_pylist()):
                words = _WORDS.findall(text.as_py())
                counts.append(len(words))
                if places:
                    edges = np.zeros(len(words) + 1, np.int32)
                    at = np.unique(np.frombuffer(b"".join(places), np.int32))
                    edges[at] += 1
                    edges[at + WINDOW] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                texts.append(" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    return rows.join(places, "row", "left").select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document of the corpus without passages of 20 words and more that occur earlier."""
    return without_repeats(open_table(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
