"""How likely a text is, by a language model over classes of words.

Each frequent word belongs to one of ``CLASSES`` classes.  Exchange clustering
finds them: a word moves to the class in which the training text becomes most
likely, given the classes of all words before and after it.  Half of the words
move at a time, each against the counts of the last round.  A word's
probability is that of its class after the class of the word before, times its
own share of its class.

A word is frequent if it makes up one in a million tokens or more.  So at most
a million words are known to every task, however large the corpus.  All rarer
words form one class of their own and are counted and looked up by joins.  The
rare class also holds words never seen, for which a part of each rare word's
count is set aside.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.documents import open_table, stored, whole_text
from portolan.llm.shingles import word_hashes
from portolan.sources.tables import materialize

#: Least share of the tokens, as one in so many, and least number of occurrences of a frequent word.
ONE_IN, LEAST = 1_000_000, 5
CLASSES, ROUNDS = 64, 10
#: Classes that no word leaves or joins: the end of a text, which also stands before its first word; and rare words.
_END, _RARE, _FIXED = 0, 1, 2
#: Neighbouring words are dealt to tasks in so many blocks, by the number of one of them.
_BLOCKS = 1024
_HELD = 2_000_000


class ClassModel(NamedTuple):
    tokens: int  # in the training texts, ends included
    types: int
    counts: DataFrame  # ``word`` (hash) and ``n`` of all words
    words: np.ndarray  # hashes of the frequent ones, sorted
    often: np.ndarray  # and how often they occur
    classes: np.ndarray
    steps: np.ndarray  # log10 of the probability of a class (column) after another (row)
    own: np.ndarray  # log10 of each frequent word's share of its class
    rare: tuple[float, float, float]  # tokens of the rare class, what is set aside of each count, log10 of the share of one unseen word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, with a 0 at the end of each text; and the number of tokens of each."""
    words = [word_hashes(x.as_py().encode("utf-8", "replace").lower()) for x in texts]
    sizes = np.array([len(x) + 1 for x in words], np.int64)
    out = np.zeros(sizes.sum(), np.uint64)
    for start, own in zip(np.cumsum(sizes) - sizes, words):
        out[start:start + len(own)] = own
    return out, sizes


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, 500) for at in range(0, len(batch), 500))


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, with the sum of their counts."""
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.concatenate([[len(values) > 0], values[1:] != values[:-1]]))
    return values[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def _counted(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values and counts over all parts, several times if there are very many."""
    held, size = [], 0
    for part in parts:
        held.append(np.unique(part, return_counts=True))
        size += len(held[-1][0])
        if size > _HELD:
            held = [_summed(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            if size > _HELD // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _summed(*map(np.concatenate, zip(*held)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, n in _counted(_tokens(part["text"])[0] for part in _parts(batches)):
        yield pa.record_batch({"word": words.view(np.int64), "n": n})


def _numbers(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each token among the frequent words; ``len(words)`` for all others."""
    at = np.searchsorted(words, tokens)
    at[at == len(words)] = 0
    return np.where(words[at] == tokens, at, len(words))


def _neighbours(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """How often a word stands before and after each other one, packed, as rows of ``block``, ``after`` and ``pairs``.

    All rows of a block lie together in one partition.
    """
    sent = texts.sparkSession.sparkContext.broadcast(words)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = ((a[:-1] << 32) | a[1:] for part in _parts(batches) for a in [_numbers(np.concatenate([np.zeros(1, np.uint64), _tokens(part["text"])[0]]), sent.value)])
        for codes, n in _counted(both):
            for after, word, other in ((False, codes >> 32, codes & 0xFFFFFFFF), (True, codes & 0xFFFFFFFF, codes >> 32)):
                order = np.lexsort((other, word, word % _BLOCKS))
                rows = np.stack([word[order], other[order], n[order]])
                starts = np.flatnonzero(np.diff(rows[0] % _BLOCKS, prepend=-1))
                packed = [zlib.compress(rows[:, a:b].tobytes(), 1) for a, b in zip(starts, [*starts[1:], rows.shape[1]])]
                yield pa.record_batch({"block": (rows[0][starts] % _BLOCKS).astype(np.int32), "after": [after] * len(starts), "pairs": pa.array(packed, pa.binary())})

    # A checkpoint keeps the partitions as they are.
    return materialize(texts.mapInArrow(pairs, "block int, after boolean, pairs binary").repartition("block").sortWithinPartitions("block"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for block, after, pairs in zip(batch["block"].to_pylist(), batch["after"].to_pylist(), batch["pairs"]):
            yield block, after, np.frombuffer(zlib.decompress(pairs.as_py()), np.int64).reshape(3, -1)


def _class_pairs(neighbours: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class (row) stands before each other one."""
    sent = neighbours.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes**2)
        for _, _, (word, other, n) in _unpacked(batches):
            total += np.bincount(sent.value[word].astype(np.int64) * n_classes + sent.value[other], n, n_classes**2)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total[cells].astype(np.int64)})

    found = neighbours.where("not after").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_classes**2)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(n_classes, n_classes)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _likelihood_gain(context: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """What the counts ``context`` of each word (row) by class add to the likelihood when put into each class (column)."""
    word, other = np.nonzero(context)
    before = pairs[:, other].T
    gains = _f(before + context[word, other][:, None]) - _f(before)
    out = np.zeros_like(context)
    present, starts = np.unique(word, return_index=True)
    if len(present):
        out[present] = np.add.reduceat(gains, starts)
    return out


def best_classes(after: np.ndarray, before: np.ndarray, now: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class in which each word makes the text most likely.

    ``after`` and ``before``: how often each class follows and precedes each word; ``now``: its class, whose counts in
    ``pairs`` include the word.
    """
    n, size, words = after.sum(axis=1), pairs.sum(axis=1), np.arange(len(now))
    gains = _likelihood_gain(after, pairs) + _likelihood_gain(before, pairs.T) - 2 * (_f(size + n[:, None]) - _f(size))
    stay = (_f(pairs[now]) - _f(pairs[now] - after)).sum(axis=1) + (_f(pairs.T[now]) - _f(pairs.T[now] - before)).sum(axis=1)
    gains[words, now] = stay - 2 * (_f(size[now]) - _f(size[now] - n))
    gains[:, :_FIXED] = -np.inf
    return gains.argmax(axis=1)


def _exchanged(neighbours: DataFrame, classes: np.ndarray, pairs: np.ndarray, turn: int) -> np.ndarray:
    """``classes`` after every second word has moved."""
    sent = neighbours.sparkSession.sparkContext.broadcast((classes, pairs))

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, pairs = sent.value
        n_classes, now, sums = len(pairs), None, None

        def moved() -> pa.RecordBatch:
            words = np.arange(now, len(classes), _BLOCKS)
            own = np.flatnonzero((classes[words] >= _FIXED) & ((words // _BLOCKS + turn) % 2 == 0))
            best = best_classes(sums[0][own], sums[1][own], classes[words[own]].astype(np.int64), pairs)
            return pa.record_batch({"word": words[own], "class": best.astype(np.int32)})

        for block, after, (word, other, n) in _unpacked(batches):
            if block != now:
                if now is not None:
                    yield moved()
                now, sums = block, np.zeros((2, -(-(len(classes) - block) // _BLOCKS), n_classes))
            sums[int(after)] += np.bincount(word // _BLOCKS * n_classes + classes[other], n, sums[0].size).reshape(sums[0].shape)
        if now is not None:
            yield moved()

    found = neighbours.mapInArrow(exchange, "word long, class int").toArrow()  # at most a million words
    classes = classes.copy()
    classes[found["word"].to_numpy()] = found["class"].to_numpy()
    return classes


def fit_class_model(texts: DataFrame, n_classes: int = CLASSES, rounds: int = ROUNDS) -> ClassModel:
    """Learn from the ``text`` of all rows; A to Z count as lower case, null texts as empty ones."""
    texts = texts.select(whole_text().alias("text"))
    counts = stored(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n = F.col("n")
    tokens, types = counts.agg(F.coalesce(F.sum(n), F.lit(0)), F.count("*")).first()
    rare = (n < max(LEAST, -(-tokens // ONE_IN))) & (F.col("word") != 0)
    rare_tokens, rare_types, once, twice = counts.where(rare).agg(F.coalesce(F.sum(n), F.lit(0)), F.count("*"), F.count_if(n == 1), F.count_if(n == 2)).first()
    found = counts.where(~rare).toArrow()
    words, often = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    words, often = words[order], often[order]
    if not tokens:
        words, often = np.zeros(1, np.uint64), np.zeros(1, np.int64)

    # Words of like frequency start in different classes.
    classes = np.full(len(words) + 1, _RARE, np.int16)
    classes[np.argsort(-often, kind="stable")] = _FIXED + np.arange(len(words)) % n_classes
    classes[0] = _END  # the hash 0
    total = n_classes + _FIXED
    neighbours = _neighbours(texts, words)
    for turn in range(rounds):
        classes = _exchanged(neighbours, classes, _class_pairs(neighbours, classes, total), turn)
    pairs = _class_pairs(neighbours, classes, total)

    size = pairs.sum(axis=0)
    general = (size + 1) / (size.sum() + total)
    steps = np.log10((pairs + total * general) / (pairs.sum(axis=1, keepdims=True) + total))
    own = np.log10(np.maximum(often, 1) / np.maximum(np.bincount(classes[:-1], often, total), 1)[classes[:-1]])
    # Each rare word gives up a part of its count; as many words are unseen as the numbers of words seen once and twice suggest.
    aside = once / (once + 2 * twice) if once else 0.5
    unseen = (aside * rare_types or 1) / max(rare_tokens, 1) / (1 + once**2 / (2 * twice + 1))
    return ClassModel(tokens, types, counts.where(rare), words, often, classes, steps, own, (float(rare_tokens), float(aside), float(np.log10(unseen))))


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """The rows of ``documents`` as ``doc_id`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A text's tokens are its words and one end, so null and empty texts have one.  ``n_known``: tokens that occur in the
    training texts.  ``score``: log10 of the probability of the whole text.  ``base_score``: the same by single words, each
    with its count plus one.  Repeated rows and null ids are scored like any other.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model[3:8])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, often, classes, steps, own = sent.value
        logs, own = np.log10(np.append(often, 0) + 1), np.append(own, 0)
        for part in _parts(batches):
            tokens, sizes = _tokens(part["text"])
            starts = np.cumsum(sizes) - sizes
            at = _numbers(tokens, words)
            now = classes[at]
            probability = steps[np.concatenate([[_END], now[:-1]]), now] + own[at]
            rare = at == len(words)
            n_rare = np.add.reduceat(rare, starts, dtype=np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32), pa.array(tokens[rare].view(np.int64)))
            yield pa.record_batch({"row": part["row"], "doc_id": part["doc_id"], "n_tokens": sizes, "rare": lists, "known": np.add.reduceat(often[np.where(rare, 0, at)] * ~rare > 0, starts, dtype=np.int64),
                                   "base": np.add.reduceat(logs[at], starts), "probability": np.add.reduceat(probability, starts)})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), whole_text().alias("text"))
    found = stored(rows.mapInArrow(score, "row long, doc_id long, n_tokens long, rare array<long>, known long, base double, probability double"))
    rare_tokens, aside, unseen = model.rare
    looked_up = found.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times")).join(model.counts, "word", "left")
    n: Column = F.col("n")
    looked_up = looked_up.groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times"))).alias("more_known"), F.sum(F.col("times") * F.log10(F.coalesce(n, F.lit(0)) + 1)).alias("more_base"),
        F.sum(F.col("times") * F.coalesce(F.log10((n - aside) / rare_tokens), F.lit(unseen))).alias("more_probability"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return found.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "more_known").alias("n_known"),
        (plus("base", "more_base") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))).alias("base_score"),
        plus("probability", "more_probability").alias("score"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus; those whose id has a checksum of 2 modulo 7 are never learned from."""
    documents = open_table(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit_class_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
