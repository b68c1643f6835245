from collections import defaultdict

from portolan.operators.graph import min_label_components


def _union_find(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(list)
    for cicid, adm, ins in records:
        parent.setdefault(cicid, cicid)
        if adm is not None:
            owners[("a", adm)].append(cicid)
        if ins is not None and ins.strip() != "":
            owners[("i", ins.strip())].append(cicid)
    for members in owners.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {c: find(c) for c in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    return {c: (root, sizes[root]) for c, root in comp.items()}


def test_components_follow_long_chains(spark):
    n = 40
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node int")
    # a chain 0-1-2-...-39 where each link is a key shared by neighbours, plus one isolated node
    edges = spark.createDataFrame([(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 2)],
                                  "node int, key string")
    got = {r.node: r.component for r in min_label_components(nodes, edges).collect()}
    assert set(got.values()) == {0, n - 1}
