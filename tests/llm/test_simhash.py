"""SimHash groups against plain loops, on made-up texts and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tumblecash.llm import simhash

SCHEMA = "doc_id long, text string, id string, print int, a int"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, lightly edited copies, chains of edits, odd white space, null and empty ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcÉdeß") for _ in range(rng.randint(1, 6)))
    found = [None, "", " \t\n", "one", "ONE", "one two", "x y z w", "same " * 50]
    for _ in range(12):
        words = [word() for _ in range(400)]
        for _ in range(rng.randint(1, 8)):
            found.append(" ".join(words))
            words[rng.randrange(400)] = word()
    return found


def test_groups_match_plain_loops(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(rows)], SCHEMA)
    prints = [plain_fingerprint(t) for t in rows]
    got = sorted(simhash.fingerprint_groups(docs).collect())
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == plain_groups(prints)
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch, rows):
    text = " ".join(t for t in rows if t)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_PIECE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)
    assert simhash.fingerprint("a" * 50 + " b") == plain_fingerprint("a" * 50 + " b")


@pytest.mark.parametrize("most", [simhash.BLOCK, 8])
def test_links_connect_all_close_fingerprints(spark, most):
    """Made-up fingerprints around a few centres, so that buckets are crowded."""
    rng = random.Random(11)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, id long")
    links = [tuple(r) for r in simhash.fingerprint_links(table, most).distinct().collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(prints)
