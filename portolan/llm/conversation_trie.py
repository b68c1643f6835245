"""Common beginnings of conversations, found with adaptive radix trees.

Each turn gets an id of 16 bytes from its role and text, so a conversation is a
string of bytes and its beginnings are the prefixes at whole turns.  Equal
conversations are counted first; the distinct ones are dealt to tasks by ranges,
in order.  A task builds one tree after another, each from so many neighbours.
Only a beginning that runs on into the next tree is counted in parts, and these
few parts are added up afterwards.

A row holds 20 bytes for each turn of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.documents import small_side, stored
from portolan.sources.tables import materialize

ID = 16
#: Distinct conversations in one tree.
TREE = 50_000


class Path(NamedTuple):
    """All conversations with the same turns."""

    key: bytes  # the ids of the turns
    sizes: list[int]  # bytes of the text of each turn
    n: int
    conv_id: int  # the smallest
    ends: str  # checksum of all their ids


class _Sums:
    """What lies at and below a place in a tree."""

    __slots__ = ("n", "conv_id", "children", "leaves", "saved", "sample", "open")

    def __init__(self):
        self.n = self.children = self.leaves = self.saved = 0
        self.conv_id, self.sample, self.open = None, None, []

    def add(self, n: int, conv_id: int, sample: Path) -> None:
        self.n += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.sample = sample

    def add_child(self, other: _Sums) -> None:
        self.add(other.n, other.conv_id, other.sample)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.open += other.open


class _Node:
    """Bytes that lead here from the node above, what ends here, and the nodes below by their first byte.

    Up to 16 children are listed beside their bytes, up to 48 found through an index of 256 places, more have one place each.
    """

    __slots__ = ("path", "ends", "labels", "below", "sums")

    def __init__(self, path: bytes, ends: Path | None = None):
        self.path, self.ends, self.labels, self.below, self.sums = path, ends, bytearray(), [], _Sums()

    def child(self, label: int) -> _Node | None:
        if self.labels is None:
            return self.below[label]
        if len(self.labels) == 256:
            place = self.labels[label]
            return self.below[place - 1] if place else None
        place = self.labels.find(label)
        return self.below[place] if place >= 0 else None

    def put(self, label: int, node: _Node) -> None:
        """Add a child, or replace the one with this label."""
        if self.labels is None:
            self.below[label] = node
            return
        indexed = len(self.labels) == 256
        place = self.labels[label] - 1 if indexed else self.labels.find(label)
        if place >= 0:
            self.below[place] = node
            return
        self.below.append(node)
        if indexed and len(self.below) <= 48:
            self.labels[label] = len(self.below)
        elif indexed:
            places, own = self.labels, self.below
            places[label] = len(own)
            self.labels, self.below = None, [own[x - 1] if x else None for x in places]
        else:
            self.labels.append(label)
            if len(self.below) > 16:
                places = bytearray(256)
                for k, x in enumerate(self.labels):
                    places[x] = k + 1
                self.labels = places

    def children(self) -> Iterator[_Node]:
        return (x for x in self.below if x is not None)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start."""
    if a == b[:len(a)]:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def insert(root: _Node, key: bytes, ends: Path) -> None:
    """Add a key to the tree below ``root``, whose own path is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(key[at], _Node(key[at:], ends))
            return
        same = _shared(below.path, key[at:at + len(below.path)])
        if same < len(below.path):  # the key leaves the path, which is split there
            upper = _Node(below.path[:same])
            node.put(key[at], upper)
            below.path = below.path[same:]
            upper.put(below.path[0], below)
            below = upper
        node, at = below, at + same
    node.ends = ends


def tree_nodes(paths: list[Path], before: int = -1, after: int = -1) -> list[dict]:
    """All beginnings of these distinct ``paths``, which come in order of their keys.

    ``before`` and ``after``: how many turns the first path shares with the last one of the tree before, and the last
    path with the first one of the next tree; -1 without such a tree.  A beginning that other trees have too gets an
    ``id`` and holds only what this tree adds to it; ``above`` is the ``id`` of the beginning one turn shorter.
    """
    root = _Node(b"")
    for path in paths:
        insert(root, path.key, path)
    first, last = paths[0].key, paths[-1].key
    order, found = [(root, 0, None)], []
    for node, start, _ in order:  # the list grows while it is read
        order += [(x, start + len(node.path), node) for x in node.children()]
    for node, start, upper in reversed(order):
        own, end = node.sums, start + len(node.path)
        if node.ends:
            own.add(node.ends.n, node.ends.conv_id, node.ends)
            goes_on = own.children or (node.ends is paths[-1] and after * ID == end)
            own.leaves += not goes_on
        # Whole turns on the way here, the deepest first; depth 0 is the root alone.
        for depth in range(end // ID, start // ID if upper else -1, -1):
            start_key = own.sample.key[:depth * ID] if depth <= max(before, after) else None
            known = depth <= before and first.startswith(start_key)
            several = known or (depth <= after and last.startswith(start_key))
            own.saved += (own.n - (not known)) * (own.sample.sizes[depth - 1] if depth else 0)
            row = {"id": hashlib.md5(start_key).digest() if several else None, "above": None, "conv_id": own.conv_id, "depth": depth, "parent_conv_id": None,
                   "n_convs": own.n, "n_children": own.children, "n_leaves": own.leaves, "saved_tokens": own.saved,
                   "ends": node.ends.ends if node.ends and depth * ID == end else None}
            for child in own.open:
                child["above" if several else "parent_conv_id"] = row["id"] if several else own.conv_id
            found.append(row)
            own.children, own.open = int(not known), [row]
        if upper:
            upper.sums.add_child(own)
    return found


def _paths(turns: DataFrame, without_turns: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` and ``sizes`` of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("id"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), one.alias("one"))
    if without_turns is not None:
        rows = rows.unionByName(without_turns.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return rows.select("conv_id", F.unhex(F.array_join("all.id", "")).alias("key"), F.col("all.size").alias("sizes"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of equal conversations, which come one after the other; ids stream through, however many there are."""
    now, first, total = None, None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if key == now:
                total.update(b",%d" % conv_id)
            else:
                if total:
                    done.append((first, total.hexdigest()))
                now, first, total = key, conv_id, hashlib.sha256(b"%d" % conv_id)
        yield _checksum_rows(done)
    if total:
        yield _checksum_rows([(first, total.hexdigest())])


def _checksum_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch({"conv_id": pa.array([x for x, _ in rows], pa.int64()), "ends": pa.array([x for _, x in rows], pa.string())})


def common_beginnings(turns: DataFrame, without_turns: DataFrame | None = None, tree: int = TREE) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``without_turns`` the ``conv_id`` of conversations that may
    have none.  Turns are ordered by ``turn``, null first, equal ones by content; a null role or text is an empty one, and
    rows without a ``conv_id`` belong to no conversation.  Without conversations there is no beginning.

    ``conv_id``: the smallest conversation that begins so; with ``depth``, the number of turns, it names the beginning.
    ``parent_conv_id``: that of the beginning one turn shorter.  ``n_convs``: conversations that begin so; ``n_children``:
    beginnings one turn longer; ``n_leaves``: longest ones among those that start with this one, itself included;
    ``saved_tokens``: bytes of text saved below and at this one if each beginning is stored once; ``ends_sha256``: checksum
    of the comma-joined ids of conversations that end here.
    """
    paths = stored(_paths(turns, without_turns))
    ends = paths.select(F.unhex(F.md5("key")).alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    equal = paths.groupBy("key").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    equal = equal.join(ends.mapInArrow(_checksums, "conv_id long, ends string"), "conv_id")
    # A checkpoint keeps the partitions as they are, which a second sort might not.
    ordered = materialize(equal.select(*Path._fields).repartitionByRange("key").sortWithinPartitions("key"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [x for batch in batches if len(batch) for x in (batch["key"][0].as_py(), batch["key"][-1].as_py())]
        if ends:
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "first": ends[:1], "last": ends[-1:]})

    shared = {}
    found = sorted(ordered.select("key").mapInArrow(edges, "part long, first binary, last binary").collect())  # two keys a task
    for one, other in zip(found, found[1:]):
        shared[one.part, 1] = shared[other.part, 0] = _shared(bytes(one.last), bytes(other.first)) // ID

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), []
        before = shared.get((part, 0), -1)
        for batch in batches:
            held += map(Path._make, zip(*[batch[c].to_pylist() for c in Path._fields]))
            while len(held) > tree:
                after = _shared(held[tree - 1].key, held[tree].key) // ID
                yield pa.RecordBatch.from_pylist(tree_nodes(held[:tree], before, after), types)
                held, before = held[tree:], after
        if held:
            yield pa.RecordBatch.from_pylist(tree_nodes(held, before, shared.get((part, 1), -1)), types)

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    types = pa.schema([("id", pa.binary()), ("above", pa.binary()), *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *sums)], ("ends", pa.string())])
    nodes = stored(ordered.mapInArrow(build, "id binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"))
    several = nodes.where("id is not null").groupBy("id").agg(F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                                             F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends"))
    several = materialize(several)
    upper = small_side(several.select(F.col("id").alias("above"), F.col("conv_id").alias("upper")))
    return nodes.where("id is null").unionByName(several).join(upper, "above", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper").alias("parent_conv_id"), *sums, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
