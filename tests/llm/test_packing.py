import os
import random
from collections import defaultdict

from portolan.llm.packing import best_fit, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, x in enumerate(free) if x >= n]
        k = min(fits, key=free.__getitem__) if fits else len(free)
        free[k:k + 1] = [(free[k] if fits else capacity) - n]
    return len(free)


def check(rows, capacity):
    sequences = defaultdict(list)
    for offset, length, sequence in rows:
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_about_as_few_sequences_as_one_by_one(spark):
    dice = random.Random(5)
    lengths = [min(255, int(dice.lognormvariate(4, 1)) + 1) for _ in range(1500)] + [100] * 700 + [1] * 300
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    got = best_fit(pieces, 256).join(pieces, "id").select("offset", "length", "sequence_id").collect()
    assert len(got) == len(lengths)
    assert check(got, 256) <= 1.02 * best_fit_decreasing(lengths, 256) + 1


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "", 2), (None, "a b c", 3), (2, "word " * 100, 4), (2, "word " * 99, 5)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), TOKENIZER, 1, 10).collect()
    assert sum(r.length for r in got) == 1 + 1 + 4 + 101 + 100
    assert check([(r.offset, r.length, r.sequence_id) for r in got], 10) == 21
    assert sorted(r.start for r in got if r.doc_id == 2) == sorted([*range(0, 101, 10), *range(0, 100, 10)])
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 1, 10).count() == 0
