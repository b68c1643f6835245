import random
import re

from portolan.llm import near_duplicates
from portolan.llm.documents import open_table
from portolan.llm.near_duplicates import one_of_each, with_components


def brute_force(rows):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (small + large - both):
                    parent[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), least[find(k)]) for k, (doc_id, _) in enumerate(rows))


def run(spark, rows):
    frame = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, component_id string")
    return sorted(tuple(r)[2:] for r in with_components(frame).collect())


def test_as_comparing_all_pairs(spark, tiny):
    rows = [tuple(r) for r in open_table(spark, tiny).select("doc_id", "text").collect()]
    dice = random.Random(3)
    for n in (12, 40, 200):  # chains of edits, near the threshold
        text = [f"w{dice.randrange(10**6)}" for _ in range(n)]
        for _ in range(25):
            text = list(text)
            for _ in range(dice.choice((1, 1, max(1, n // 50)))):
                text[dice.randrange(n)] = f"v{dice.randrange(10**6)}"
            rows.append((1000 + len(rows), " ".join(text)))
    rows += [(5000, None), (5001, ""), (5002, "One two"), (5003, "one  TWO"), (5004, "one"), (5003, "one two"), (5005, "a " * 30_000)]
    got = run(spark, rows)
    assert got == brute_force(rows)
    assert len({r[2] for r in got}) < len(got) - 40


def test_variants_of_one_text_are_not_all_compared(spark, monkeypatch):
    dice, compared, verified = random.Random(5), [], near_duplicates._verified

    def edited(words, times):
        places = dice.sample(range(200), times)
        return [f"v{dice.randrange(10**6)}" if k in places else word for k, word in enumerate(words)]

    text = [f"w{k}" for k in range(200)]
    variants = [edited(text, 3 + k % 7) for k in range(160)]  # most are just too far from the text and from each other
    rows = [(k, " ".join(words)) for k, words in enumerate([text, *variants, *[edited(x, 1) for x in variants[::4]]])]

    def counted(pairs, *more):
        compared.append(pairs.count())
        return verified(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    assert run(spark, rows) == brute_force(rows)
    assert sum(compared) < 5 * len(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(99))
    rows = [(3, text, "c"), (1, text + " more", "a"), (2, text + " other", "b"), (3, "quite another text", "d"), (4, None, "e"), (4, "", "f")]
    got = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert sorted(r.row for r in got.collect()) == ["a", "d", "e", "f"]
