"""Conversation repair against a search through all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tumblecash.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def plain_repair(turns):
    """The row of one conversation, given as sorted (turn, role, text); tries audits in the order of cost, then letters."""
    blank = duplicate = truncated = 0
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    options, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(options)
        if (i, roles[-1:]) in visited and i < len(turns):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        visited.add((i, roles[-1:]))
        steps = [("I", 5, i, name, "") for name in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            steps.append(("D", 2, i + 1, None, ""))
            if faults[i] in ("", "t"):
                extra = 5 if faults[i] else 0
                steps += [("K", extra, i + 1, role, text), *[("R", 1 + extra, i + 1, name, text) for name in ("user", "assistant")]]
        for letter, more, j, role, text in steps:
            after = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("(s?(ua)*u?)?", after):
                heapq.heappush(options, (cost + more, audit + letter, j, after, lines if role is None else (*lines, f"{role}:{text}")))
    counts = [faults.count(f) for f in "bdt"]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    """Made-up chats with missing, repeated, blank, cut off and misattributed turns."""
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", " \t", "", "Größe 🙂.", "and"]
    found = {}
    for c in range(300):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 4)
        turns = []
        for t, role in enumerate(roles):
            role = rng.choice(["user", "assistant", "system", "", "tool"]) if rng.random() < 0.25 else role
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.randrange(10**6)}."
            turns += [(t if rng.random() < 0.95 else None, role, text)] * rng.choice([0, 1, 1, 1, 1, 2])
        found[c] = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return found


@pytest.mark.parametrize("piece", [chat_repair.PIECE_TURNS, 3])
def test_repairs_match_a_full_search(chats, monkeypatch, piece):
    monkeypatch.setattr(chat_repair, "PIECE_TURNS", piece)
    read = []
    for c, turns in chats.items():
        chat, seen = chat_repair.Conversation(c), set()
        for turn, role, text in turns:
            end = text.strip(" \t\n\x0b\x0c\r")
            chat.add(turn, role, text, 1 if not end else 2 if (role, text) in seen else 3 if end[-1] not in ".!?" else 0)
            seen.add((role, text))
        read.append(chat)
    got = {row[0]: row[1:] for row in chat_repair.repaired(read)}
    assert got == {c: plain_repair(turns) for c, turns in chats.items()}


def test_table_of_conversations(spark, chats):
    rows = [(c, t, role or None, text or None, 9) for c, turns in chats.items() for t, role, text in turns]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got == {c: plain_repair(turns) for c, turns in chats.items()}
    assert chat_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
