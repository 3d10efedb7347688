"""The prefix trie against plain loops, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from tumblecash.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, id string"


def plain_trie(conversations):
    """{(depth, smallest member): the other columns} of conversations given as {id: [(role, text), ...]}."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = {}
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        found[len(prefix), min(members)] = (
            min(nodes[prefix[:-1]]) if prefix else None, len(members), sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over few texts, so that many share their first turns; one has no turns, one is long."""
    rng = random.Random(9)
    texts = ["", "one", "two words", "now three words", "a  b\tc\nd"]
    draw = lambda n: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(n)]
    found = {c: draw(rng.choice([1, 1, 2, 3, 4])) for c in range(0, 400, 3)}
    common = draw(3)
    found |= {c: list(common) for c in range(1000, 1030)} | {c: common + draw(2) for c in range(1030, 1040)}
    return found | {7: [], 5: common + draw(300)}


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 1])
def test_nodes_match_plain_loops(spark, conversations, shard_turns):
    rows = [
        (c, t or None, role or None, text or None, 1, "x")
        for c, turns in conversations.items() for t, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_trie(conversations)
    assert len(got) == len(want)
    assert {(r["depth"], r["conv_id"]): (r["parent_conv_id"], *tuple(r)[3:]) for r in got} == want


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_middle_first():
    assert list(prefix_trie.middle_first(7)) == [3, 1, 0, 2, 5, 4, 6]
