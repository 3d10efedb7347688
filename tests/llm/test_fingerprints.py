"""Order min-hash fingerprints against a plain loop, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from tumblecash.llm import fingerprints


def _hash(data: bytes, seed: int = 42) -> int:
    value = xxhash.xxh64_intdigest(data, seed % (1 << 64))
    return value - (1 << 64) if value >> 63 else value


def _high(x: int) -> int:
    return x >> 32 << 32


def _number(x: int, size: int = 8) -> bytes:
    return x.to_bytes(size, "little", signed=True)


def plain_fingerprint(text: str | None) -> list[int]:
    text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "").strip(" ")
    seen, numbered = Counter(), []
    for i in range(len(text)):
        run = _high(_hash(text[i : i + fingerprints.LENGTH].encode()))
        times, seen[run] = seen[run], seen[run] + 1
        numbered.append((_high(_hash(_number(times, 4), _hash(_number(run)))) if times else run, i))
    numbered.sort()
    out = []
    for slot in range(fingerprints.SLOTS if numbered else 0):
        first = next((i for i, (x, _) in enumerate(numbered) if (x >> 58) + 32 >= slot), 0)
        pair = sorted((numbered[first], numbered[(first + 1) % len(numbered)]), key=lambda p: p[1])
        out.append(_hash(_number(pair[1][0]), _hash(_number(pair[0][0]))) & 0xFFFF)
    return out


def test_fingerprints_match_a_plain_loop(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a" * 3000, "ab " * 500, "é🙂漢字" * 9, "  two\t\twords \n"]
    texts += ["".join(rng.choices("abcdé \n漢", k=n)) for n in (5, 60, 700, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = fingerprints.with_fingerprint(docs, "text", "print").orderBy("doc_id").collect()
    assert [r["print"] for r in got] == [plain_fingerprint(t) for t in texts]
    assert fingerprints.with_fingerprint(docs.limit(0), "text", "print").count() == 0
