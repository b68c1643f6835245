import hashlib
import random

from portolan.llm.conversation_trie import ID, Path, common_beginnings, tree_nodes


def brute_force(conversations):
    """From a dict of conv_id to a tuple of (role, text)."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    out = []
    for start, members in nodes.items():
        below = [x for x in nodes if x[:len(start)] == start]
        parents = {x[:-1] for x in nodes if x}
        ends = ",".join(map(str, sorted(x for x in members if conversations[x] == start)))
        out.append((min(members), len(start), min(nodes[start[:-1]]) if start else None, len(members), sum(len(x) == len(start) + 1 for x in below),
                    sum(x not in parents for x in below), sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_as_comparing_all_beginnings(spark):
    dice = random.Random(2)
    # Turns made up for the test.
    words = ["", "hi", "Grüße", "yes", "no", *[f"answer {k}" for k in range(60)]]
    conversations = {}
    for k in range(400):
        start = conversations[dice.choice(list(conversations))] if k % 3 else ()
        start = start[:dice.randrange(len(start) + 1)]
        conversations[dice.randrange(-500, 10**6)] = start + tuple((dice.choice(["user", ""]), dice.choice(words)) for _ in range(dice.randrange(4)))
    conversations[-999] = tuple(("user", "again") for _ in range(300))
    conversations.update({k: (("user", "hi"),) for k in range(2_000_000, 2_000_050)})
    rows = [(k, None if not turn else turn * 3, role or None, text or None, "x") for k, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "x")]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(k,) for k in conversations] * 2, "conv_id long")
    expected = brute_force(conversations)
    for tree in (50_000, 7):
        assert sorted((tuple(r) for r in common_beginnings(turns, ids, tree).collect()), key=str) == expected


def test_nodes_with_many_children():
    keys = sorted(bytes([a, b]) + bytes(ID - 2) for a in range(256) for b in range(0, 256, 1 + a * 3 % 90))
    rows = tree_nodes([Path(x, [5], 2, k, "") for k, x in enumerate(keys)])
    root = rows[-1]
    assert len(rows) == len(keys) + 1 and root["n_children"] == root["n_leaves"] == len(keys) and root["saved_tokens"] == 5 * len(keys)


def test_equal_turns_and_repeated_rows(spark):
    rows = [(1, 1, "b", "x"), (1, 1, "a", "y"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 2, "a", "y")]
    got = common_beginnings(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in got] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_empty_table(spark):
    assert common_beginnings(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
