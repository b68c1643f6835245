import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from portolan.llm.class_model import best_classes, fit_class_model, score_texts
from portolan.llm.documents import open_table


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_held_out_likelihood(spark, tiny):
    rows = [tuple(r) for r in open_table(spark, tiny.replace("sf0.001", "sf0.01")).select("doc_id", "text").collect()]
    rows += [(5000, None), (5001, ""), (5002, "ÜBER the The neverseen neverseen"), (5002, "the"), (None, "the " * 40_000)]
    frame = spark.createDataFrame([(a, b, 1.0) for a, b in rows], "doc_id long, text string, score double").repartition(6)
    train = [r for r in rows if r[0] is not None and r[0] % 5]
    model = fit_class_model(frame.where("doc_id % 5 != 0"))
    counts = Counter(x for _, text in train for x in tokens(text))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    got = score_texts(frame, model).collect()
    total = counts.total() + len(counts) + 1
    expected = [(doc_id, len(own), sum(counts[x] > 0 for x in own), sum(math.log10((counts[x] + 1) / total) for x in own))
                for doc_id, text in rows for own in [tokens(text)]]
    by_id = lambda out: sorted(((-1 if r[0] is None else r[0], *r[1:4]) for r in out))
    for a, b in zip(by_id(got), by_id(expected), strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3])
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 5000]
    per_token = lambda name: sum(r[name] for r in held_out) / sum(r.n_tokens for r in held_out)
    score, base = per_token("score"), per_token("base_score")
    assert len(held_out) > 150
    assert score > base + 0.05


def test_probabilities_add_up(spark):
    dice = random.Random(4)
    texts = [(" ".join(dice.choice([f"a{dice.randrange(9)}", f"r{dice.randrange(4000)}"]) for _ in range(50)),) for _ in range(80)]
    model = fit_class_model(spark.createDataFrame(texts, "text string"), n_classes=6)
    assert np.allclose((10**model.steps).sum(axis=1), 1)
    shares = np.bincount(model.classes[:-1], 10**model.own)
    assert np.allclose(shares[shares > 0], 1)
    tokens, aside, _ = model.rare
    seen = sum((r.n - aside) / tokens for r in model.counts.collect())
    assert 0 < seen < 1 and seen + aside * model.counts.count() / tokens == pytest.approx(1)


def test_exchange_finds_words_that_alternate(spark):
    dice = random.Random(6)
    texts = [(" ".join(f"{'ab'[k % 2]}{dice.randrange(30)}" for k in range(60)),) for _ in range(200)]
    model = fit_class_model(spark.createDataFrame(texts, "text string"), n_classes=2)
    score = score_texts(spark.createDataFrame([(1, "a1 b2 a3 b4"), (2, "a1 a3 b2 b4")], "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert score[0].score > score[1].score + 2


def test_best_class_as_full_likelihood():
    dice = np.random.default_rng(1)
    text = dice.zipf(1.3, 60_000) % 200
    text = text[text != np.roll(text, 1)]
    table = np.zeros((200, 200))
    np.add.at(table, (text, np.roll(text, -1)), 1)
    classes = np.concatenate([[0, 1], dice.integers(2, 12, 198)])
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    one = lambda classes: np.eye(12)[classes]

    def likelihood(classes):
        own = one(classes).T @ table @ one(classes)
        return f(own) - 2 * f(own.sum(axis=0))

    best = best_classes((table @ one(classes))[2:], (table.T @ one(classes))[2:], classes[2:], one(classes).T @ table @ one(classes))
    found = [np.array([likelihood(np.concatenate([classes[:k], [to], classes[k + 1:]])) for to in range(2, 12)]) for k in range(2, 200)]
    # A word's own class is seen as if it kept its neighbours apart, so a few choices differ.
    assert np.mean([x[to - 2] >= np.sort(x)[-2] for x, to in zip(found, best)]) > 0.9


def test_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_class_model(empty)
    assert score_texts(empty, model).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and -50 < row.score < 0
