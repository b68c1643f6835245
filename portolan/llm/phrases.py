"""Phrases whose words stand together more often than apart, for each language.

Phrases of two to four words are counted in tries.  A task keeps the phrases of
one first word in one hash container, keyed by the words that follow; a
container that grows too large bursts into one for each next word.  When a task
holds too many phrases, it writes its largest subtrees out as sorted runs.  The
runs of all tasks meet by the first two words of their phrases and are merged
there.

A phrase can only be frequent if its parts are, so words are counted first,
then pairs of frequent words, then longer phrases made of frequent pairs.  What
is frequent goes to the tasks as a field of bits of fixed size: where it fills
up, more phrases are counted than needed, but the counts stay exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.documents import open_table, stored, whole_text

#: A container of more phrases bursts; a task that holds more phrases in all writes subtrees out.
BURST, HELD = 4_096, 1_500_000
#: 16 MB of bits.
_BITS = 1 << 27
#: A to Z in lower case, a line feed for everything that ends a piece, a blank for the tab.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0B\x0C\x0D\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: A word's number plus one takes so many bits; 0 stands for no word.
_WIDTH = 20
_WORD = (1 << _WIDTH) - 1
_BREAK, _NOTHING = -1, -2


class _Level(dict):
    """Containers, or further levels, by the next word."""


class PhraseTrie:
    """Counts phrases of up to ``words`` words: a first word, and the numbers of the others packed into one number."""

    def __init__(self, words: int, burst: int = BURST):
        self.burst, self.shift = burst, (words - 2) * _WIDTH
        self.clear()

    def clear(self) -> None:
        self.root, self.held = _Level(), 0

    def add(self, first: int, rests: list[int], counts: list[int]) -> None:
        """Add distinct phrases of one first word."""
        self._add(self.root, first, rests, counts, self.shift)

    def _add(self, level: _Level, word: int, rests: list[int], counts: list[int], shift: int) -> None:
        below = level.get(word)
        if below is None:
            below = level[word] = dict(zip(rests, counts))
            self.held += len(below)
        elif type(below) is _Level:
            self._deal(below, rests, counts, shift)
            return
        else:
            before, get = len(below), below.get
            for rest, n in zip(rests, counts):
                below[rest] = get(rest, 0) + n
            self.held += len(below) - before
        if shift and len(below) > self.burst:
            level[word] = _Level()
            self.held -= len(below)
            self._deal(level[word], below.keys(), below.values(), shift)

    def _deal(self, level: _Level, rests, counts, shift: int) -> None:
        parts: dict[int, tuple[list, list]] = {}
        for rest, n in zip(rests, counts):
            own = parts.setdefault(rest >> shift, ([], []))
            own[0].append(rest & ((1 << shift) - 1))
            own[1].append(n)
        for word, own in parts.items():
            self._add(level, word, *own, shift - _WIDTH)

    def take(self, keep: int) -> np.ndarray:
        """Remove whole subtrees, the largest first, until at most ``keep`` phrases are left; rows of first word, rest and count."""
        found = []
        by_size = sorted(((sum(len(x) for x, _ in self._containers(below, 0, self.shift)), first) for first, below in self.root.items()), reverse=True)
        for size, first in by_size:
            if self.held <= keep:
                break
            self.held -= size
            for own, start in self._containers(self.root.pop(first), 0, self.shift):
                rows = np.empty((3, len(own)), np.int64)
                rows[0], rows[1], rows[2] = first, np.fromiter(own.keys(), np.int64, len(own)) + start, np.fromiter(own.values(), np.int64, len(own))
                found.append(rows)
        return np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)

    def _containers(self, below: dict, start: int, shift: int) -> Iterator[tuple[dict, int]]:
        if type(below) is _Level:
            for word, more in below.items():
                yield from self._containers(more, start + (word << shift), shift - _WIDTH)
        else:
            yield below, start


def _words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in order, a line feed between two pieces, and some empty words."""
    return b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, up to 1,000 at a time."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            found: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"][at:at + 1000].to_pylist(), batch["text"][at:at + 1000].cast(pa.binary()).to_pylist()):
                found.setdefault(lang, []).append(text)
            yield from found.items()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, own in held.items():
            own.pop(b"", 0), own.pop(b"\n", 0)
            words = sorted(own)
            for at in range(0, len(words), 50_000):
                part = words[at:at + 50_000]
                yield pa.record_batch({"lang": [lang] * len(part), "phrase": pa.array(part, pa.binary()).cast(pa.string()), "n": [own[x] for x in part]})
        held.clear()

    for lang, texts in _by_language(batches):
        held.setdefault(lang, Counter()).update(_words(texts))
        if sum(map(len, held.values())) > HELD:
            yield from rows()
    yield from rows()


class _Numbers(dict):
    """Numbers of the words of one language that may be frequent, as far as the bits tell; other words break a phrase."""

    def __init__(self, lang: str, bits: np.ndarray):
        super().__init__({b"\n": _BREAK, b"": _NOTHING})
        self.lang, self.bits, self.names, self.sums = lang.encode() + b"\0", bits, [], []

    def __missing__(self, word: bytes) -> int:
        found, sum_ = _BREAK, crc32(self.lang + word)
        at = sum_ % _BITS
        if int(self.bits[at >> 6]) >> (at & 63) & 1:
            found = len(self.names)
            self.names.append(word)
            self.sums.append(sum_)
        self[word] = found
        return found


def _phrases_of(own: np.ndarray, sums: np.ndarray, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First words and packed rests of the pairs in a row of word numbers; or of the longer phrases made of frequent ``pairs``."""
    joined = (own[:-1] >= 0) & (own[1:] >= 0)
    if pairs is None:
        return own[:-1][joined], own[1:][joined] + 1
    at = (sums[own[:-1]] * 31 + sums[own[1:]]) % _BITS
    joined &= (pairs[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
    three = np.flatnonzero(joined[:-1] & joined[1:])
    four = three[:-1][(np.diff(three) == 1)] if len(three) else three
    code = lambda at, words: sum((own[at + k] + 1) << (3 - k) * _WIDTH for k in range(1, words))
    return np.concatenate([own[three], own[four]]), np.concatenate([code(three, 3), code(four, 4)])


def _phrase_counts(texts: DataFrame, words: np.ndarray, pairs: np.ndarray | None, burst: int = BURST, held: int = HELD) -> DataFrame:
    """``lang``, ``start`` (two words), ``rest`` and ``n`` of pairs of frequent words; or of the longer phrases made of frequent ``pairs``."""
    sent = texts.sparkSession.sparkContext.broadcast((words, pairs))

    def run(lang: str, numbers: _Numbers, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The taken phrases as text, sorted."""
        names = pa.array(numbers.names, pa.binary())
        places = np.empty(len(names) + 1, np.int64)
        places[pc.array_sort_indices(names).to_numpy() + 1] = np.arange(1, len(names) + 1)
        places[0] = 0
        parts = [rows[0] + 1, rows[1]] if pairs is None else [rows[0] + 1, *(rows[1] >> k * _WIDTH & _WORD for k in (2, 1, 0))]
        order = np.lexsort([places[x] for x in reversed(parts)])
        for at in range(0, len(order), 100_000):
            own = order[at:at + 100_000]
            word = [names.take(pa.array(x[own] - 1, mask=x[own] == 0)) for x in parts]
            start = pc.binary_join_element_wise(word[0], word[1], b" ")
            rest = pc.binary_join_element_wise(word[2], word[3], b" ", null_handling="skip") if len(word) > 2 else pa.array([b""] * len(own), pa.binary())
            yield pa.record_batch({"lang": [lang] * len(own), "start": start.cast(pa.string()), "rest": rest.cast(pa.string()), "n": rows[2][own]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[_Numbers, PhraseTrie]] = {}
        for lang, own in _by_language(batches):
            if lang not in tries:
                tries[lang] = _Numbers(lang, sent.value[0]), PhraseTrie(2 if pairs is None else 4, burst)
            numbers, trie = tries[lang]
            own = np.array(list(map(numbers.__getitem__, _words(own))), np.int64)
            first, rest = _phrases_of(own[own != _NOTHING], np.array(numbers.sums or [0], np.int64), sent.value[1])
            order = np.lexsort((rest, first))
            first, rest = first[order], rest[order]
            new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
            first, rest, n = first[new], rest[new].tolist(), np.diff(np.append(new, len(order))).tolist()
            starts = np.flatnonzero(np.diff(first, prepend=-1))
            for word, a, b in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(first)]):
                trie.add(word, rest[a:b], n[a:b])
            full = len(numbers) > _WORD // 2
            if full or sum(x.held for _, x in tries.values()) > held:
                yield from run(lang, numbers, trie.take(0 if full else trie.held // 4))
            if full:
                del tries[lang]
        for lang, (numbers, trie) in tries.items():
            yield from run(lang, numbers, trie.take(0))

    runs = texts.mapInArrow(count, "lang string, start string, rest string, n long")
    return runs.repartition("lang", "start").groupBy("lang", "start", "rest").agg(F.sum("n").alias("n"))


def _bits(at: Column, rows: DataFrame) -> np.ndarray:
    """One bit for ``at`` of each row; at most 16 MB, whatever the number of rows."""
    parts = rows.select((at % _BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
    found = parts.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(_BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def find_phrases(documents: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Everything is counted within one ``lang`` (null: ``und``) and within pieces between punctuation marks and line ends.
    ``n``: words; ``a``: occurrences of the phrase, at least ``least``; ``l`` and ``r``: occurrences of its two parts when
    cut where they hold together least; ``score``: 2,000,000 * a / (l + r), rounded down.  A phrase is left out if a
    longer one that holds it has at least ``share`` percent of its occurrences.  Null and empty texts have no words;
    repeated rows count as often as they stand there.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    often = lambda counts: counts.where(F.col("n") >= least)
    whole = lambda counts: stored(often(counts).select("lang", F.concat("start", F.when(F.col("rest") != "", F.lit(" ")).otherwise(""), "rest").alias("phrase"), "n"))
    sum_of = lambda word: F.crc32(F.concat(F.col("lang"), F.lit("\0"), word))
    word_bits = _bits(sum_of(F.col("phrase")), often(words))
    pairs = whole(_phrase_counts(texts, word_bits, None))
    pair_bits = _bits(sum_of(F.substring_index("phrase", " ", 1)) * 31 + sum_of(F.substring_index("phrase", " ", -1)), pairs)
    longer = whole(_phrase_counts(texts, word_bits, pair_bits))

    size = F.size(F.split("phrase", " "))
    candidates = pairs.unionByName(longer).withColumn("size", size)
    known = often(words).unionByName(pairs).unionByName(longer)
    part = lambda start, count: F.array_join(F.slice(F.split("phrase", " "), start, count), " ")

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Each longer phrase names the shorter ones inside it.
    inner = candidates.where("size > 2").withColumn("count", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("count") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("count")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {share} * cast(a as decimal(20, 0))")
    stay = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered).drop("longer")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return stay.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the corpus."""
    return find_phrases(open_table(spark, folder))
