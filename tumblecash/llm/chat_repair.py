"""Conversations brought back to alternating turns at the least cost.

A repaired conversation has no turns, or pairs of a user's and an assistant's
turn, after a system turn if there is one.  Turns can be kept, given the other
role, deleted or inserted, at the costs below.  Of the cheapest ways the one
whose *audit*, the initials of its edits in order, is least is taken.

1. Costs are worked out from the last turn back: what each turn and each state
   of the pattern (nothing yet, after a system, user or assistant turn) costs at
   least to the end, and which edit starts that.
2. Each turn and state is then a node with a pointer to the next one.  Nodes are
   ranked by the first 1, 2, 4, ... letters of their audits, while pointers
   double their reach.  Audits of equal rank are the same and are spelled once,
   by following the doubled pointers.

A conversation's turns stream through one task in order, as the digest of the
repaired text needs them.  A long one is worked off in pieces, of which only
the best way to each state is kept.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumblecash.session import ship_package

REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after a turn whose role can be chosen.
CHOSEN = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL = {"su", "ua", "au"}
# Turns and bytes of one conversation that are held at a time.
PIECE_TURNS, PIECE_BYTES = 1 << 15, 1 << 25

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_WHITE = " \t\n\x0b\x0c\r"
Edit = tuple[float, str, int, int]


def _with_inserts(edits: list[Edit]) -> list[Edit]:
    """The better of each state's edit and inserting a turn first."""
    for _ in range(3):
        edits = [min(e, (INSERT + edits[CHOSEN[q]][0], "I", 0, CHOSEN[q])) for q, e in enumerate(edits)]
    return edits


@functools.cache
def edits_of(after: tuple[float, ...], initial: str, fault: int) -> tuple[tuple[float, ...], float, list[Edit]]:
    """For each state before a turn the cheapest edit, given the costs ``after`` the turn.

    An edit is its cost to the end, letter, how many turns it uses up, and the
    state it leads to.  Costs are also returned relative to their smallest.
    No two edits of a state have the same letter, so the letter decides ties.
    """
    found = []
    for q in range(4):
        options = [(DELETE + after[q], "D", 1, q)]
        if fault in (FINE, TRUNCATED):
            extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
            options.append((REROLE + extra + after[CHOSEN[q]], "R", 1, CHOSEN[q]))
            kept = KEPT.get(initial, {}).get(q)
            if kept is not None:
                options.append((extra + after[kept], "K", 1, kept))
        found.append(min(options))
    found = _with_inserts(found)
    least = min(e[0] for e in found)
    return tuple(e[0] - least for e in found), least, found


_STOP = [(0, "", 0, q) for q in range(4)]
# At the end of a conversation a system turn needs two more, a user's turn one.
_END = _with_inserts([(0 if q in (NOTHING, ASSISTANT) else math.inf, "", 0, q) for q in range(4)])


class EditGraph:
    """The cheapest edits of many conversations; turn by turn four nodes, the last turn first."""

    def __init__(self) -> None:
        self.letters: list[int] = []
        self.targets: list[int] = []

    def _add(self, edits: list[Edit]) -> None:
        at = len(self.letters)
        for _, letter, used, state in edits:
            self.letters.append(ord(letter) if letter else 0)
            self.targets.append(at - 4 * used + state)

    def add(self, turns: list[tuple], stop: int | None = None) -> tuple[int, list[float]]:
        """The first node of ``turns`` and what each state costs there.

        They end the conversation, or lead to the state ``stop`` of a later turn.
        """
        last = _END if stop is None else [(0 if q == stop else math.inf, *e[1:]) for q, e in enumerate(_STOP)]
        self._add(last)
        costs, total = tuple(e[0] for e in last), 0
        for initial, fault in reversed(turns):
            costs, more, edits = edits_of(costs, initial, fault)
            total += more
            self._add(edits)
        return len(self.letters) - 4, [total + c for c in costs]

    def audits(self, starts: list[int]) -> list[str]:
        """The letters on the way from each of the nodes ``starts``."""
        letters, jump = np.array(self.letters, dtype=np.uint8), np.array(self.targets, dtype=np.int64)
        rank, doubled = letters.astype(np.int64), []
        found: dict[int, str] = {}
        waiting = np.unique(np.array(starts, dtype=np.int64))
        while len(waiting):
            ended = letters[jump[waiting]] == 0
            ready, waiting = waiting[ended], waiting[~ended]
            if len(ready):
                _, firsts, same = np.unique(rank[ready], return_index=True, return_inverse=True)
                nodes = ready[firsts][:, None]
                for reach in reversed(doubled):
                    nodes = np.stack([nodes, reach[nodes]], axis=2).reshape(len(nodes), -1)
                spelled = [bytes(row).rstrip(b"\0").decode() for row in letters[nodes]]
                found.update(zip(ready.tolist(), [spelled[i] for i in same.tolist()], strict=True))
            if len(waiting):
                doubled.append(jump)
                _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
                jump = jump[jump]
        return [found[s] for s in starts]


def repaired_turns(turns: list[tuple[str, str]], audit: str, state: int = NOTHING) -> Iterator[str]:
    """``role:text`` of each turn that is left after the edits of ``audit``."""
    rows = iter(turns)
    for letter in audit:
        role, text = next(rows) if letter != "I" else ("", "")
        if letter == "K":
            state = KEPT[role[:1]][state]
        elif letter in "IR":
            state = CHOSEN[state]
            role = ROLES[state]
        if letter != "D":
            yield f"{role}:{text}"


@dataclass
class Way:
    """The best way so far to some state: its cost, audit and digest of the repaired turns."""

    cost: int = 0
    audit: str = ""
    digest: object = field(default_factory=hashlib.sha256)
    begun: bool = False

    def on(self, cost: int, audit: str, lines: list[str]) -> Way:
        digest = self.digest.copy()
        if lines:
            digest.update((("\n" if self.begun else "") + "\n".join(lines)).encode("utf-8", "replace"))
        return Way(cost, self.audit + audit, digest, self.begun or bool(lines))


class Conversation:
    """Faults and pending turns of one conversation, read in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.faults = [0, 0, 0, 0]
        self.illegal = self.numbers = self.size = 0
        self.before = self.lowest = self.highest = None
        self.turns: list[tuple[str, str]] = []
        self.kinds: list[tuple[str, int]] = []
        self.ways = {NOTHING: Way()}

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL
        self.before = initial
        if turn is not None and turn != self.highest:
            self.numbers += 1
            self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
        self.turns.append((role, text))
        self.kinds.append((initial, fault))
        self.size += len(text)
        if len(self.turns) >= PIECE_TURNS or self.size >= PIECE_BYTES:
            self._shorten()

    def _best(self, base: int, costs: list[float], audits: dict[int, str]) -> Way:
        """The best way on from any state, through the pending turns."""
        options = [(w.cost + costs[q], w.audit + audits[base + q], q) for q, w in self.ways.items() if costs[q] < math.inf]
        cost, _, state = min(options)
        audit = audits[base + state]
        return self.ways[state].on(int(cost), audit, list(repaired_turns(self.turns, audit, state)))

    def _shorten(self) -> None:
        """Replaces the pending turns by the best way through them to each state."""
        graph, ways = EditGraph(), {}
        for stop in range(4):
            base, costs = graph.add(self.kinds, stop)
            starts = [base + q for q in self.ways if costs[q] < math.inf]
            if starts:
                ways[stop] = self._best(base, costs, dict(zip(starts, graph.audits(starts), strict=True)))
        self.ways, self.turns, self.kinds, self.size = ways, [], [], 0


def repaired(conversations: list[Conversation]) -> list[tuple]:
    """A row of ``REPAIRED`` for each conversation, all of whose turns are read."""
    graph = EditGraph()
    places = [graph.add(c.kinds) for c in conversations]
    starts = [base + q for c, (base, _) in zip(conversations, places, strict=True) for q in c.ways]
    audits = dict(zip(starts, graph.audits(starts), strict=True))
    rows = []
    for c, (base, costs) in zip(conversations, places, strict=True):
        way = c._best(base, costs, audits)
        gaps = c.highest - c.lowest + 1 - c.numbers if c.numbers else 0
        rows.append((c.conv_id, gaps, *c.faults[1:], c.illegal, way.cost, way.audit, way.digest.hexdigest()))
    return rows


def _fault(seen: Column) -> Column:
    """The first fault of a turn; ``seen`` counts the turns with its role and text up to it."""
    end = F.rtrim(F.col("text"), F.lit(_WHITE))
    return F.when(end == "", BLANK).when(seen > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(FINE)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Turns are read in the order of ``turn``, null first, then role and text.
    Null roles and texts count as empty.  A turn is *blank* without anything but
    white space, else *duplicate* if the same role and text stood earlier, else
    *truncated* if it does not end in a full stop, question or exclamation
    mark.  Blank and duplicate turns must go; a truncated one costs more to keep.

    ``conversations`` may list further ``conv_id``; those without turns get
    zeros, an empty audit and the digest of an empty text.  Other columns are not
    read.  An empty table gives an empty result.
    """
    import pyarrow as pa

    ship_package(turns.sparkSession)
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(True).alias("real"))
    if conversations is not None:
        only = conversations.select(conv_id).distinct()
        rows = rows.unionByName(only.withColumn("real", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("same", F.when(F.col("real"), F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(order[0]))
    judged = rows.repartition("conv_id").withColumn("fault", _fault(seen)).drop("same").sortWithinPartitions("conv_id", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(done: list[Conversation]) -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*repaired(done), strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in REPAIRED.split(", ")])

        current = None
        for batch in batches:
            done = []
            for conv, turn, role, text, real, fault in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if current is None or current.conv_id != conv:
                    if current is not None:
                        done.append(current)
                    current = Conversation(conv)
                if real:
                    current.add(turn, role, text, fault)
            if done:
                yield table(done)
        if current is not None:
            yield table([current])

    return judged.select("conv_id", "turn", "role", "text", "real", "fault").mapInArrow(run, REPAIRED)
