"""How far conversations start with the same turns, as a trie of their prefixes.

A node at depth *d* stands for the first *d* turns that its members share.
Saved tokens are words that need no second pass when a prefix is computed once
for all its members.

1. Turns (role and text) get ids from a dictionary; from then on only ids move.
2. Equal conversations count as one sequence with a number of members.
3. Sequences are sorted and cut into shards.  Each shard puts its sequences
   into a ternary search tree, the middle one first so that the tree is
   balanced, and adds up members, leaves and savings from the leaves upward.
4. Only nodes on a shard's first or last path can belong to two shards.  They
   are merged in order, with one path in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumblecash.llm.common import stage
from tumblecash.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
# Turns in one shard, more or less.
SHARD_TURNS = 1 << 18

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# A shard's nodes: ``slot`` is set where other shards may hold the same node, ``parent_slot`` where the parent may be such a node.
_PARTIAL = f"{NODE}, shard long, slot long, parent_slot long, turn long, words long"
_NOBODY = hashlib.sha256(b"").hexdigest()


def coded_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (id, words) in the order of ``turn``, nulls first."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    told = turns.select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    told = stage(told, "turns")
    dictionary = told.groupBy("digest").agg(F.first("words").alias("words")).withColumn("id", F.monotonically_increasing_id())
    dictionary = stage(dictionary, "dictionary")
    coded = told.drop("words").join(dictionary, "digest").groupBy("conv_id")
    coded = coded.agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "id", "words"))).alias("turns"))
    coded = coded.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))
    if conversations is None:
        return coded
    everyone = conversations.select(F.col("conv_id").cast("long")).distinct().join(coded, "conv_id", "left")
    return everyone.select("conv_id", F.coalesce("turns", F.array().cast("array<struct<id:long,words:long>>")).alias("turns"))


def distinct_sequences(coded: DataFrame) -> DataFrame:
    """Each sequence of turns once: ``turns, n_convs, conv_id`` (the smallest) and ``ends_sha256`` of all its ids.

    The digest of ids in ascending order has to be taken one id after another,
    so the ids of equal conversations stream through one task.
    """
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = turns = digest = None
        count = least = 0

        def closed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(columns[0]), *[pa.array(c, pa.int64()) for c in columns[1:3]], pa.array(columns[3], pa.string())],
                names=["turns", "n_convs", "conv_id", "ends_sha256"],
            )

        for batch in batches:
            done = []
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            edges = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for a, b in zip(edges, [*edges[1:], len(keys)], strict=True):
                listed = ",".join(map(str, ids[a:b])).encode()
                if keys[a] == key:
                    digest.update(b"," + listed)
                    count += b - a
                    continue
                if key is not None:
                    done.append((turns, count, least, digest.hexdigest()))
                key, turns, digest, count, least = keys[a], batch.column("turns").slice(a, 1), hashlib.sha256(listed), b - a, ids[a]
            if done:
                yield closed(done)
        if key is not None:
            yield closed([(turns, count, least, digest.hexdigest())])

    key = F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: t["id"].cast("string")), ",")))
    rows = coded.select(key.alias("key"), "conv_id", "turns").repartition("key").sortWithinPartitions("key", "conv_id")
    return rows.mapInArrow(run, "turns array<struct<id:long,words:long>>, n_convs long, conv_id long, ends_sha256 string")


class TernaryTree:
    """Sequences of ids in a ternary search tree; node 0 is the empty sequence.

    ``inner`` leads to the ids that may follow a node, ``low`` and ``high`` to
    smaller and greater ids in the same place.  Parents come before children.
    """

    def __init__(self) -> None:
        self.id, self.words, self.depth, self.parent = [-1], [0], [0], [-1]
        self.low, self.high, self.inner = [-1], [-1], [-1]
        self.members, self.least, self.ends = [0], [None], [None]

    def _new(self, turn: int, words: int, parent: int) -> int:
        for column, value in (
            (self.id, turn), (self.words, words), (self.depth, self.depth[parent] + 1), (self.parent, parent), (self.low, -1),
            (self.high, -1), (self.inner, -1), (self.members, 0), (self.least, None), (self.ends, None),
        ):
            column.append(value)
        return len(self.id) - 1

    def _count(self, node: int, members: int, least: int) -> None:
        self.members[node] += members
        self.least[node] = least if self.least[node] is None else min(least, self.least[node])

    def _step(self, node: int, turn: int, words: int) -> int:
        links, at = self.inner, node
        while links[at] >= 0:
            at = links[at]
            if self.id[at] == turn:
                return at
            links = self.low if turn < self.id[at] else self.high
        links[at] = self._new(turn, words, node)
        return links[at]

    def insert(self, turns: list[int], words: list[int], members: int, least: int, ends: str) -> None:
        node = 0
        self._count(node, members, least)
        for turn, size in zip(turns, words, strict=True):
            node = self._step(node, turn, size)
            self._count(node, members, least)
        self.ends[node] = ends

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence that the tree has, the empty one first."""
        found = [0]
        for turn in turns:
            found.append(self._step(found[-1], turn, 0))
        return found


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard_nodes(shard: int, ids: list[int], words: list[int], bounds: list[int], members: list[int], least: list[int], ends: list[str]) -> dict[str, list]:
    """The nodes of one shard of sorted sequences, as columns."""
    tree = TernaryTree()
    for i in middle_first(len(members)):
        a, b = bounds[i], bounds[i + 1]
        tree.insert(ids[a:b], words[a:b], members[i], least[i], ends[i])
    first, last = (tree.path(ids[bounds[i] : bounds[i + 1]]) for i in (0, len(members) - 1))
    slots = {node: slot for slot, node in enumerate(dict.fromkeys(first + last))}
    size = len(tree.id)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if node in slots:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * tree.words[node]
        parent = tree.parent[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    parents = [slots.get(p) for p in tree.parent]
    return {
        "conv_id": tree.least, "depth": tree.depth, "parent_conv_id": [None if p < 0 else tree.least[p] for p in tree.parent], "n_convs": tree.members,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": [e or _NOBODY for e in tree.ends], "shard": [shard] * size,
        "slot": [slots.get(node) for node in range(size)], "parent_slot": parents, "turn": tree.id, "words": tree.words,
    }


def _in_shards(sequences: DataFrame, most: int) -> DataFrame:
    """Nodes of all shards; ``sequences`` lie sorted over the partitions."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting, turns = [], 0

        def shard() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            lists = rows.column("turns").chunk(0)
            flat = lists.flatten()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).tolist()
            columns = [flat.field(k).to_pylist() for k in ("id", "words")]
            nodes = _shard_nodes(number, *columns, bounds, *[rows.column(c).to_pylist() for c in ("n_convs", "conv_id", "ends_sha256")])
            return pa.RecordBatch.from_pydict({k: pa.array(v, pa.string() if k == "ends_sha256" else pa.int64()) for k, v in nodes.items()})

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            turns += len(batch.column("turns").flatten())
            if turns >= most:
                yield shard()
                waiting, turns, number = [], 0, number + 1
        if waiting:
            yield shard()

    return sequences.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(run, _PARTIAL)


def _merged(shared: DataFrame) -> DataFrame:
    """Nodes on the first and last paths of shards, each once, and under which slots the shards know them.

    The rows are two paths for each shard.  They pass through one task in the
    order of the sequences, which keeps one path open at a time.
    """
    import pyarrow as pa

    names = [c.split()[0] for c in _PARTIAL.split(", ")]
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[dict] = []
        done: list[dict] = []

        def close(depth: int) -> None:
            while len(path) > depth:
                node = path.pop()
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
                if path:
                    path[-1]["n_children"] += 1
                    path[-1]["n_leaves"] += node["n_leaves"]
                    path[-1]["saved_tokens"] += node["saved_tokens"]
                places = node.pop("places")
                done.append(node)
                done.extend({"conv_id": node["conv_id"], "shard": s, "slot": k} for s, k in places)

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: pa.array([n.get(c) for n in done], pa.string() if c == "ends_sha256" else pa.int64()) for c in names})

        for batch in batches:
            for row in batch.to_pylist():
                depth = row["depth"]
                if depth < len(path) and path[depth]["turn"] == row["turn"]:
                    node = path[depth]
                    for c in sums:
                        node[c] += row[c]
                    node["conv_id"] = min(node["conv_id"], row["conv_id"])
                    if row["ends_sha256"] != _NOBODY:
                        node["ends_sha256"] = row["ends_sha256"]
                    node["places"].append((row["shard"], row["slot"]))
                else:
                    close(depth)
                    path.append({**row, "places": [(row["shard"], row["slot"])]})
            if len(done) >= 10_000:
                yield table()
                done.clear()
        close(0)
        if done:
            yield table()

    return shared.repartition(1).sortWithinPartitions("shard", "slot").select(*names).mapInArrow(run, _PARTIAL)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones by a digest of role
    and text.  Null roles and texts count as empty, repeated rows as turns of
    their own.  ``conversations`` may list further ``conv_id`` that have no
    turns: they are members of the root only.  Other columns are not read, and
    an empty table gives no nodes.  A conversation's turn ids, 16 bytes each,
    must fit in one row.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (of the whole
    subtree), ``ends_sha256`` (of the ids of conversations that end here).
    """
    ship_package(turns.sparkSession)
    sequences = stage(distinct_sequences(coded_conversations(turns, conversations)), "sequences")
    nodes = stage(_in_shards(sequences, shard_turns), "nodes")
    merged = stage(_merged(nodes.where("slot is not null")), "merged")
    known = merged.where("depth is null").select("shard", F.col("slot").alias("parent_slot"), F.col("conv_id").alias("_parent"))
    names = [c.split()[0] for c in NODE.split(", ")]
    every = nodes.where("slot is null").unionByName(merged.where("depth is not null")).join(known, ["shard", "parent_slot"], "left")
    return every.withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")).select(*names)
