"""Licences, personal data, toxicity, mixing and vector search on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tumblecash.llm import licenses, mixing, pii, topk, toxicity

SCHEMA = "doc_id long, text string, source string, size string"


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", "x") for i, t in enumerate(texts)], SCHEMA)


def test_license_phrases_and_notices(spark):
    texts = [
        None, "", "The MIT-License. mit license!", "under the license of the\nversion 2.0 Apache, licensed",
        "Licensed under CC BY-NC 4.0.", "a mitä license", "licensed cars and a version of the apache", "gnu general public\nlicense",
    ]
    got = sorted(licenses.scan_licenses(_docs(spark, texts)).collect())
    assert [[tuple(p) for p in r["phrases"]] for r in got] == [[], [], [(1, "mit"), (3, "mit")], [], [(2, "cc-by")], [], [], [(0, "gpl")]]
    assert [r["n_words"] for r in got] == [0, 0, 5, 10, 7, 3, 8, 4]
    assert {n["label"] for n in got[3]["notices"]} == {"apache"} and "cc-by-nc" in {n["label"] for n in got[4]["notices"]}
    assert not got[6]["notices"]


def test_notices_are_found_across_lines_but_not_scattered(spark):
    notice = "redistribution and use in source and binary forms with or without modification are permitted"
    words = notice.split()
    texts = [
        "x " * 50 + "\n# " + "\n#\n# ".join(" ".join(words[i : i + 3]) for i in range(0, len(words), 3)) + "\n" + "y " * 50,
        " ".join(w + " x" * 9 for w in words), "\n\n".join(words), " ".join(words[:11]),
    ]
    got = licenses.scan_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [[(n["label"], n["share"]) for n in r["notices"]] for r in got] == [[("bsd", 1.0)], [], [("bsd", 1.0)], []]


def test_strict_spans_match_plain_patterns(spark):
    """The addresses and numbers are made up."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    rng = random.Random(3)
    parts = ["a@b.c", "@", ".", "x_y%", "+1 (555) 010-9999", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "4111111111111112", " ", "é", "🙂", "9", "-", "+"]
    texts = [None, "", "7" * 3000, "a" * 50_000 + "@", *["".join(rng.choice(parts) for _ in range(25)) for _ in range(60)]]

    def passes(kind, match):
        digits = [int(c) for c in re.sub("[^0-9]", "", match)]
        luhn = sum(d * (1 + i % 2) - 9 * (d * (1 + i % 2) > 9) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    for r, text in zip(sorted(pii.detect_personal_data(_docs(spark, texts)).collect()), texts, strict=True):
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if passes(k, m.group())]
        assert sorted((pii.KINDS[s["kind"]], s["start"], s["end"]) for s in r["base"]) == sorted(want)


def test_redaction_keeps_everything_else(spark):
    texts = [None, "plain text", "é mail a.b@mail.example.com or call +1 (555) 010-9999 now"]
    got = pii.redact(_docs(spark, texts))
    assert got.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [None, "plain text", "é mail [email] or call [phone] now"]


def test_loose_forms_go_whatever_else_the_corpus_holds(spark):
    """The numbers and addresses are made up."""
    loose = {
        "ring (555) 010-9999 now": "ring [number] now", "or 555-010-9999.": "or [number].", "call me at 5550109999": "call me at [number]",
        "Tél. 01 23 45 67 89": "Tél. [number]", "has 078-05-1120 as id": "has [number] as id", "SSN: 078051120": "SSN: [number]", "call on 2024-01-15": "call on 2024-01-15",
        "write a.b [at] example [dot] com": "write [contact]",
    }
    orders = [f"order {10**9 + 7919 * i} of the hotel 2024-01-15" for i in range(300)]
    for others in ([], orders):
        got = [r["text"] for r in pii.redact(_docs(spark, [*loose, *others])).orderBy("doc_id").collect()]
        assert got[: len(loose)] == list(loose.values())
    assert got[len(loose) :] == orders


def test_added_spans_are_the_best_of_overlapping_ones(spark):
    """The addresses, numbers and tokens are made up."""
    rng = random.Random(8)
    parts = ["a.b@c.org", "x1 [at] y22 [dot] com", "555-010-9999", "token=", "ab12_cd34-ef56-gh78-ij90", "0123456789", "10.0.0.1", " ", "-", "@", "é"]
    docs = _docs(spark, [None, "", *["".join(rng.choices(parts, k=20)) for _ in range(80)]])
    found = docs.select("doc_id", pii._found(F.coalesce("text", F.lit(""))).alias("found"))
    chosen = pii.learn_cells(found)
    overlap = lambda a, b: a["start"] < b["end"] and b["start"] < a["end"]
    want = {}
    for r in found.collect():
        base, candidates = r["found"]["base"], r["found"]["candidates"]
        free = [(-(1.0 if c["true"] else chosen[c["cell"]]), c["start"], c["kind"], c) for c in candidates if (c["true"] or c["cell"] in chosen) and not any(overlap(b, c) for b in base)]
        want[r["doc_id"]] = sorted((a[1], a[2]) for a in free if not any(overlap(a[3], b[3]) and b[:3] < a[:3] for b in free))
    got = {r["doc_id"]: sorted((s["start"], s["kind"]) for s in r["added"]) for r in pii.detect_personal_data(docs).collect()}
    assert got == want and any(want.values())


def test_long_texts_full_of_addresses(spark):
    """The addresses are made up."""
    text = lambda email, ip: " ".join(f"é{i} {email.format(i)}, {ip.format(i % 256)}" for i in range(5000))
    got = pii.redact(_docs(spark, [text("a{}@b.org", "10.0.{}.1")])).first()["text"]
    assert got == text("[email]", "[ip]")


def test_each_generator_has_its_own_threshold():
    number, secret = 0, 2 * pii.CELLS // 3
    assert set(pii.chosen_cells({number: (10, 1000), secret: (95, 5)})) == {secret}
    assert set(pii.chosen_cells({number: (50, 50), secret: (9500, 5)})) == {secret}


def test_toxic_texts_are_told_apart(spark):
    """Made-up texts; invented words stand for insults."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "ter", "sun", "ka"]) for _ in range(rng.randint(1, 4)))

    def text(toxic):
        words = [word() for _ in range(150)]
        for i in rng.sample(range(150), 6 if toxic else 0):
            words[i] = rng.choice(["grumpfel", "zwackoid", "plonkhead"])
        return " ".join(words)

    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.fit(list(zip(texts[:600], map(int, labels[:600]), strict=True)))
    rows = _docs(spark, [*texts[600:], None, ""])
    scores = [r["toxicity"] for r in toxicity.with_toxicity(rows, model).orderBy("doc_id").collect()]
    right = sum((s >= 0.5) == y for s, y in zip(scores, labels[600:], strict=False))
    assert right >= 285 and scores[-1] == scores[-2] < 0.5
    assert toxicity.with_toxicity(rows.limit(0), toxicity.fit([])).count() == 0


def test_long_labelled_texts_are_learned_in_full(spark):
    """Made-up texts whose invented insults stand only after 20,000 ordinary characters."""
    rng = random.Random(6)
    words = ["".join(rng.choices(["ba", "lo", "mi", "ter", "sun", "ka"], k=rng.randint(2, 4))) for _ in range(1500)]
    text = lambda toxic: " ".join(rng.choices(words, k=3200)) + " " + " ".join(["grumpfel", "zwackoid", "plonkhead"] * 3 if toxic else rng.choices(words, k=9))
    labels = [i % 3 == 0 for i in range(360)]
    docs = _docs(spark, [text(y) for y in labels])
    model = toxicity.fit_from_labels(docs, spark.createDataFrame(list(enumerate(map(int, labels))), "doc_id long, toxic int"))
    scores = [r["toxicity"] for r in toxicity.with_toxicity(docs, model).orderBy("doc_id").collect()]
    assert sum((s >= 0.5) == y for s, y in zip(scores, labels, strict=True)) >= 350


def test_every_place_of_a_text_is_scored():
    """Each segment as long as the overlap stands whole in one window, up to the last byte."""
    for size in (0, 1, 95, 96, 97, 119, 120, 200, 500):
        data = bytes(i % 251 for i in range(size))
        parts = toxicity.windows(data, 16)
        assert all(any(data[i : i + 16] in w for w in parts) for i in range(max(1, size - 15)))
        assert data.endswith(parts[-1]) and max(map(len, parts)) <= toxicity.WINDOW


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(2000)]
    texts = [None if i % 50 == 0 else "w " * rng.randint(0, 60) for i in range(2000)]
    rows = mixing.mix_sources(_docs(spark, texts, sources)).collect()
    sizes = {s: sum(len((t or "").split()) for t, u in zip(texts, sources, strict=True) if u == s) for s in set(sources)}
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    left, targets = 1.5 * sum(sizes.values()), {}
    while len(targets) < 4:
        share = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in weights if s not in targets and share * weights[s] >= 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] if full else share * weights[s] for s in (full or [s for s in weights if s not in targets])}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    for s, target in targets.items():
        own = [r for r in rows if r["source"] == s]
        assert abs(own[0]["target"] - target) < 1e-6 * target
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 60 and max(r["copies"] for r in own) <= 2
    assert len(rows) == 2000 and mixing.mix_sources(_docs(spark, texts, sources).limit(0)).count() == 0


def test_best_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = [[float(x) for x in v] for v in np.round(rng.normal(size=(400, 12)), 1)]
    odd = [None, [], [1.0, None], [float("nan")] * 12, [float("inf")] * 12, vectors[3], vectors[3], [0.5]]
    rows = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    got = topk.top_k(topk.usable_vectors(rows), F.col("vec_id") % 50 == 0).collect()
    known = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate([*vectors, *odd]) if i < 400 or i > 404}
    want = set()
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(known[q], v, strict=False)), i) for i, v in known.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert set(map(tuple, got)) == want


def test_vector_blocks_are_never_broadcast(spark, monkeypatch):
    """Blocks repeat all vectors, so they would not fit one machine.  Large query blocks give the same matches."""
    rows = spark.range(300).selectExpr("id as vec_id", "array(sin(id), cos(3 * id)) as embedding")
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    search = lambda: topk.top_k(topk.usable_vectors(rows), F.col("vec_id") % 5 == 0)
    small = search()
    assert "BroadcastExchange" not in small._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(topk, "MEETINGS", 1)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, search().collect()))
