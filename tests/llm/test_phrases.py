import random
import re
from collections import Counter

from portolan.llm.documents import open_table
from portolan.llm.phrases import PhraseTrie, find_phrases


def brute_force(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = set()
        for q, n in candidates.items():
            covered.update(q[k:k + m] for m in range(2, len(q)) for k in range(len(q) - m + 1) if 100 * n >= 80 * f[q[k:k + m]])
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, x[2].decode(), -x[1], x[3], x[4], totals[lang], -x[0]) for k, x in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_as_counting_everything(spark, tiny):
    rows = [tuple(r) for r in open_table(spark, tiny).select("lang", "text").collect()]
    dice = random.Random(5)
    phrases = [[f"w{dice.randrange(40)}" for _ in range(dice.randrange(2, 7))] for _ in range(60)]
    for k in range(400):
        words = [x for _ in range(12) for x in dice.choice(phrases)]
        rows.append((dice.choice(["xx", None, "und"]), "".join(x + dice.choice([" ", " ", "  ", "\t ", ", ", "\r\n", "! "]) for x in words)))
    rows += [("xx", None), ("xx", ""), (None, "."), ("yy", "Ärger im März " * 40 + "x " * 50_000), *[("zz", "One two three")] * 6]
    frame = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string").repartition(5)
    for least, top in ((5, 10_000), (9, 40)):
        assert sorted(tuple(r) for r in find_phrases(frame, least, top=top).collect()) == brute_force(rows, least, top)


def test_a_trie_that_bursts_and_spills_counts_the_same():
    dice = random.Random(1)
    trie, taken, expected = PhraseTrie(words=4, burst=3), Counter(), Counter()
    for k in range(3000):
        first, rests = dice.randrange(6), {sum(dice.randrange(1, 5) << n * 20 for n in range(dice.randrange(3), 3)): dice.randrange(1, 4) for _ in range(3)}
        trie.add(first, list(rests), list(rests.values()))
        expected.update({(first, x): n for x, n in rests.items()})
        if k % 500 == 499:
            rows = trie.take(100 if k < 2999 else 0)
            taken.update({(a, b): 0 for a, b, _ in rows.T.tolist()})
            for a, b, n in rows.T.tolist():
                taken[a, b] += n
            assert trie.held <= 100
    assert taken == expected and trie.held == 0


def test_empty_table(spark):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
