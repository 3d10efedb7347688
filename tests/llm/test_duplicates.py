"""Near duplicates, repeated strings and fingerprints against plain loops, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tumblecash.llm import fingerprints, jaccard, substrings

SCHEMA = "doc_id long, text string, id string, count int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, edited copies, a shared passage, repeats within a text and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    many = lambda n: [word() for _ in range(n)]
    base, passage = many(120), " ".join(many(60))
    edited = []
    for k in (1, 4, 9, 30):
        copy = list(base)
        for i in rng.sample(range(120), k):
            copy[i] = word()
        edited.append(" ".join(copy))
    own = [" ".join(many(40)) + " " + passage + " " + " ".join(many(40)) for _ in range(12)]
    return [None, "", " \t", "one two", "One  TWO", "For " * 300, *[" ".join(base)] * 3, *edited, *own, *[" ".join(many(90)) for _ in range(5)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("few", [jaccard.FEW, 4, 1])
def test_groups_of_near_duplicates(docs, texts, monkeypatch, few):
    monkeypatch.setattr(jaccard, "FEW", few)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = sorted(jaccard.near_duplicates(docs).collect())
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_linked_sets_share_differences_from_their_hub():
    rng = np.random.default_rng(3)
    checked = 0
    for _ in range(4000):
        size = int(rng.integers(1, 40))
        hub = np.arange(size, dtype=np.uint64)
        base = np.union1d(hub[rng.random(size) < rng.choice([0.2, 0.6, 0.9, 1])], rng.integers(100, 140, rng.integers(0, 12)).astype(np.uint64))
        a, b = (np.union1d(base[rng.random(len(base)) < rng.choice([0.9, 1])], rng.integers(200, 240, rng.integers(0, 4)).astype(np.uint64)) for _ in "ab")
        if not jaccard.linked(a, b):
            continue
        (x, far_x, near_x), (y, far_y, near_y) = jaccard.difference_prefix(hub, a), jaccard.difference_prefix(hub, b)
        assert near_x == jaccard.linked(hub, a)
        if not (near_x and near_y):
            checked += 1
            assert np.isin(x if near_y else x[:far_x], y if near_x else y[:far_y]).any()
    assert checked > 200


@pytest.mark.parametrize("most", [substrings.MOST, 1])
def test_repeated_strings_are_removed(docs, texts, monkeypatch, most):
    monkeypatch.setattr(substrings, "MOST", most)
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[s : s + 200] for d in data for s in range(len(d) - 199))
    for r, d in zip(sorted(substrings.remove_repeats(docs).collect()), data, strict=True):
        gone = set()
        for s in range(len(d) - 199):
            if counts[d[s : s + 200]] > 1:
                gone.update(range(s, s + 200))
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(r)[1:] == (len(d), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_fingerprints_follow_order_and_content(spark):
    words = [f"w{i}" for i in range(300)]
    rows = {
        "same": " ".join(words), "spaced": "  ".join(words), "edited": " ".join([*words[:280], *["new"] * 20]),
        "turned": " ".join(words[150:] + words[:150]), "other": " ".join(f"v{i}" for i in range(300)), "empty": None, "blank": " ",
    }
    df = spark.createDataFrame(list(rows.items()), "name string, text string")
    marked = fingerprints.with_fingerprint(df, "text", "f")
    same = marked.where("name = 'same'").select(F.col("f").alias("g"))
    near = {r["name"]: r["near"] for r in marked.crossJoin(same).select("name", fingerprints.likeness(F.col("f"), F.col("g")).alias("near")).collect()}
    assert near["same"] == near["spaced"] == 1 and near["other"] == near["empty"] == near["blank"] == 0
    assert near["edited"] > 0.6 and 0.2 < near["turned"] < 0.9


def test_fingerprints_need_no_blanks(spark):
    """Made-up texts of random Han characters and emoji."""
    rng = random.Random(5)
    draw = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) if rng.random() < 0.9 else "🙂" for _ in range(n))
    text, other = draw(900), draw(900)
    df = spark.createDataFrame([(text, text[:600] + other[:300], other)], "text string, edited string, other string")
    for c in df.columns:
        df = fingerprints.with_fingerprint(df, c, f"_{c}")
    edited, unlike = df.select(*[fingerprints.likeness(F.col("_text"), F.col(c)) for c in ("_edited", "_other")]).first()
    assert 0.1 < edited < 0.7 and unlike < 0.05


def test_next_rows_across_groups(spark):
    ids = [-5000, -3, 0, 1, 255, 256, 70_000, 10**12]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(rows, ["text"]).collect()}
    assert got == {i: str(ids[k - 1]) for k, i in enumerate(ids)}
    keys = spark.createDataFrame([(i,) for i in ids], "key long")
    assert dict(map(tuple, fingerprints.preceding(keys, most=2).collect())) == dict(zip(ids, [None, *ids[:-1]], strict=True))
