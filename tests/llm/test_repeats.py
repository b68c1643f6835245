import random
import re

from portolan.llm.documents import open_table
from portolan.llm.repeats import PREFIX, grouped_suffixes, repeated_windows, without_repeats
from portolan.llm.shingles import run_hashes, word_hashes


def brute_force(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            own = tuple(words[k:k + 20])
            if own in seen:
                gone.update(range(k, k + 20))
            seen.add(own)
        out.append((-1 if doc_id is None else doc_id, len(words), len(gone), " ".join(x for k, x in enumerate(words) if k not in gone)))
    return sorted(out)


def test_as_reading_one_by_one(spark, tiny):
    rows = [tuple(r) for r in open_table(spark, tiny).select("doc_id", "text").collect()]
    dice = random.Random(1)
    passage = [f"w{dice.randrange(10**5)}" for _ in range(90)]
    for k in range(60):  # parts of one passage, of lengths around a window
        start = dice.randrange(60)
        rows.append((1000 + k, f"own{k} " + " ".join(passage[start:start + dice.randrange(15, 40)]) + f"\nend{k} a b c"))
    rows += [(2000, None), (2001, ""), (None, " ".join(passage)), (2002, "a b " * 20_000), (2003, "Übung " * 20), (2004, "Übung " * 21)]
    dice.shuffle(rows)
    got = without_repeats(spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, row int").repartition(5)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in got) == brute_force(rows)


def test_groups_of_a_common_phrase_stay_small(spark):
    dice = random.Random(3)
    words = lambda n: " ".join(f"w{dice.randrange(10**6)}" for _ in range(n))
    # The phrase with the smallest hash stands for all windows around it.
    phrase = min((words(PREFIX) for _ in range(2000)), key=lambda x: run_hashes(word_hashes(x.encode()), PREFIX)[0])
    texts = [f"{words(25)} {phrase} {words(25)}" for _ in range(300)]
    texts += texts[:20]
    rows = spark.createDataFrame([(k, k, x) for k, x in enumerate(texts)], "row long, doc_id long, text string").repartition(4)
    groups = {}
    for r in grouped_suffixes(rows, most=50).where("windows is not null").collect():
        groups.setdefault(r.prefix, set()).update(r.windows[k:k + 8] for k in range(0, len(r.windows), 8))
    assert max(len(x) for x in groups.values()) <= 50 * 16
    places = lambda most: {(r.row, bytes(r.places[k:k + 4])) for r in repeated_windows(rows, most).collect() for k in range(0, len(r.places), 4)}
    assert len(places(50)) == 20 * 36 and places(50) == places(10**6)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
