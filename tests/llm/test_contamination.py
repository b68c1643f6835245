from collections import Counter

from portolan.llm.contamination import find_leaks, without_leaks
from portolan.llm.documents import open_table


def shingles(words):
    return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]


def brute_force(documents, items):
    """(document, item) pairs with a window of the item's size, or a shorter document as a whole, that is similar enough."""
    found = set()
    for doc, text in documents:
        own = shingles((text or "").lower().split())
        for item, other in items:
            other = shingles((other or "").lower().split())
            n, wanted = len(other), Counter(other)
            if n and set(own) & set(other):
                for start in range(max(len(own) - n, 0) + 1):
                    window = own[start:start + n]
                    both = sum((Counter(window) & wanted).values())
                    if 5 * both >= 4 * (len(window) + n - both):
                        found.add((doc, item))
                        break
    return found


def test_as_trying_all_windows(spark, tiny):
    documents = [tuple(r) for r in open_table(spark, tiny).select("doc_id", "text").collect()]
    items = [tuple(r) for r in open_table(spark, tiny, "benchmark").select("item_id", "text").collect()]
    item = max((x[1] for x in items), key=len).split()
    for k in range(0, len(item), 2):  # the same passage with one word changed, anywhere
        own = list(item)
        own[k] = "other"
        documents.append((1000 + k, "before it " * 3 + " ".join(own) + " after it"))
    documents += [(2000, None), (2001, ""), (2002, " ".join(item * 300)), (2003, " ".join(item[:len(item) // 2]))]
    items += [(500, None), (501, "two words"), (502, " ".join(item))]
    found = find_leaks(spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string"))
    got, expected = {(r.doc_id, r.item_id) for r in found.collect()}, brute_force(documents, items)
    assert len(expected) > 20
    assert got <= expected and len(got) >= 0.98 * len(expected), (expected - got)


def test_documents_shorter_than_the_item(spark):
    item = [f"w{k}" for k in range(39)]
    documents = [(k, " ".join(item[:39 - k])) for k in range(12)] + [(20 + k, " ".join(item[k:])) for k in range(12)]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    got = {r.doc_id: (r.similarity, r.first_word, r.n_words) for r in found.collect()}
    assert got == {start + k: ((35 - k) / 35, 0, 39 - k) for start in (0, 20) for k in range(8)}


def test_clean_documents_stay(spark):
    rows = spark.createDataFrame([(1, "a b c d e f g h i j", "x"), (None, None, "y"), (3, "k l m", "z")], "doc_id long, text string, row string")
    items = spark.createDataFrame([(1, "B c d E f g h")], "item_id long, text string")
    assert sorted(r.row for r in without_leaks(rows, items).collect()) == ["y", "z"]
    assert without_leaks(rows, items.limit(0)).count() == 3
    assert without_leaks(rows.limit(0), items).count() == 0
