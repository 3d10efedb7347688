r"""Personal data in documents: strict patterns, and boosted trees over looser candidates.

Spans that match one of four strict patterns and its check (``BASE``) always
count.  Beside them, generators with high recall propose further spans, which
may overlap: any long run of digits and separators, anything like an address
with an at sign, any long mix of letters and digits.  Boosted trees decide on
these from format and context features.

The trees learn from the corpus itself: a candidate counts as true if it
overlaps a strict match, is grouped as telephone or identity numbers are,
follows a word such as ``call`` or ``ssn``, spells out an address, or is
assigned to a name such as ``token``.  These are always personal data, whatever
else the corpus holds; the trees decide on the others.  All features are small
codes, so every candidate of the corpus is counted in one of ``CELLS`` cells;
the trees are fitted to these counts.  Each generator has its own threshold:
the lowest score at which its chosen candidates reach ``PRECISION``.

Everything per document is a column expression; nothing but the cell counts
reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.llm.common import let, read_documents, stage, texts

# Strict patterns.  They match the same spans as their plain forms
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+
#   phone  \+[0-9][ ().0-9-]+[0-9]
# but start only where a run of characters begins or the last match ended,
# and never give back, so that long runs take linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

GENERATORS = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "contact": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
_GENERATOR_NEEDS = {"number": r"[0-9][\x20().-]{0,2}[0-9]", "contact": r"@|[(\[]at[)\]]", "secret": r"[A-Za-z0-9_-]{20}"}

KINDS = (*BASE, *GENERATORS)
_SECRET_NAME = r"(?i)(?:token|secret|password|passwd|api[_-]?key)[\"']?\s*[:=]\s*[\"']?$"
_CONTEXT = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|account|iban|ssn|mail|contact|ip|host|token|secret|password|key)\W*$"
# Numbers grouped as telephone numbers (3-3-4, or pairs after a zero) or identity numbers (3-2-4) are.
_GROUPED = (
    r"\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"
    r"|(?<![0-9.-])(?:1[.-])?[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}(?![.-]?[0-9])"
    r"|^(?:1\x20)?[0-9]{3}\x20[0-9]{3}[\x20-][0-9]{4}$"
    r"|^0[0-9](?:[\x20.-][0-9]{2}){4}$"
    r"|(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![.-]?[0-9])"
)
# Words that announce a number, at most two words before it, and how many digits it has then.
_ANNOUNCED = {
    r"t[eé]l|t[eé]l[eé](?:phone|fono|fon)|phone|call|fax|mobile|cell|appele[rz]|anruf|handy|m[oó]vil|llam[ae]": (7, 15),
    r"ssn|social\x20security|passport|iban|account|tax\x20id": (9, 34),
    r"card|visa|mastercard|amex": (13, 19),
}
_DATE = r"^(?:(?:19|20)[0-9]{2}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-](?:19|20)[0-9]{2})(?![0-9])"
_SPELLED_OUT = r"[(\[]at[)\]].*(?:\.|[(\[]dot[)\]])"
# Features of a candidate: name and number of codes.
FEATURES = (("kind", 3), ("digits", 8), ("separators", 4), ("opening", 3), ("context", 2), ("letters", 2))
CELLS = math.prod(n for _, n in FEATURES)
PRECISION = 0.9
ROUNDS = 40
BLOCK_BITS = 12


def _powers(values: Column) -> Column:
    """The powers of two up to the size of ``values``, rising."""
    return F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda step: step <= F.size(values))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, over steps of doubling length."""

    def double(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(done, i - step))))

    return let(values, lambda v: F.aggregate(_powers(v), v, double))


def _below(values: Column, falling: Column, x: Column) -> Column:
    """How many of the sorted ``values`` are smaller than ``x``, by halving; ``falling`` are their ``_powers``, reversed."""
    return F.aggregate(falling, F.lit(0), lambda n, step: F.when(F.get(values, n + step - 1) < x, n + step).otherwise(n))


def _spans(text: Column, pattern: str, needs: str) -> Column:
    """(start, end, match, before) of each match, leftmost first, in code points.

    An end is the length of all that stands up to it: the pieces between the
    matches, and the matches.  ``before`` is the piece before the match.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"), F.split(text, pattern, -1).alias("before"))

    def placed(pairs: Column) -> Column:
        def span(p: Column, end: Column) -> Column:
            start = end - F.char_length(p["match"])
            return F.struct(start.alias("start"), end.alias("end"), p["match"].alias("match"), F.right(p["before"], F.lit(40)).alias("before"))

        ends = _running(F.transform(pairs, lambda p: F.char_length(p["before"]) + F.char_length(p["match"])), lambda x, y: x + y)
        return F.zip_with(pairs, ends, span)

    found = let(F.filter(pairs, lambda p: p["match"].isNotNull()), placed)
    return F.coalesce(F.when(text.rlike(needs), found), none)


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.char_length(digits)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(size.between(14, 19), _luhn(digits)).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _cover(spans: Column) -> Column:
    """What ``_touches`` needs to know of ``spans``: their starts in order, and how far those up to each one reach."""

    def of(ordered: Column) -> Column:
        reach = _running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        return F.struct(F.transform(ordered, lambda s: s["start"]).alias("starts"), reach.alias("reach"), F.reverse(_powers(ordered)).alias("falling"))

    return let(F.array_sort(_plain(spans)), of)


def _touches(cover: Column, span: Column) -> Column:
    """Whether ``span`` overlaps any of the covered spans."""
    begun = _below(cover["starts"], cover["falling"], span["end"])
    return F.coalesce(F.get(cover["reach"], begun - 1) > span["start"], F.lit(False))


def _cell(kind: str, span: Column) -> Column:
    """The number of the cell that a candidate's features put it in."""
    match = span["match"]
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    codes = (
        F.lit(list(GENERATORS).index(kind)),
        F.when(digits < 7, 0).when(digits < 9, 1).when(digits < 10, 2).when(digits < 12, 3).when(digits < 14, 4).when(digits < 17, 5).when(digits < 20, 6).otherwise(7),
        F.when(match.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), 3).when(match.rlike(r"[().-]"), 2).when(match.contains(" "), 1).otherwise(0),
        F.when(match.startswith("+"), 2).when(match.startswith("("), 1).otherwise(0),
        span["before"].rlike(_CONTEXT).cast("int"),
        match.rlike("[A-Za-z]").cast("int"),
    )
    cell = F.lit(0)
    for code, (_, size) in zip(codes, FEATURES, strict=True):
        cell = cell * size + code
    return cell


def _loosely_true(kind: str, span: Column) -> Column:
    """Whether form or context show a candidate to be personal data without a strict match."""
    match, before = span["match"], span["before"]
    if kind == "secret":
        return before.rlike(_SECRET_NAME)
    if kind == "contact":
        return match.rlike(_SPELLED_OUT)
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    announced = [digits.between(*sizes) & before.rlike(rf"(?i)(?<![\p{{L}}0-9])(?:{words})[^\p{{L}}0-9]+(?:\p{{L}}+[^\p{{L}}0-9]+){{0,2}}$") for words, sizes in _ANNOUNCED.items()]
    return match.rlike(_GROUPED) | (reduce(or_, announced) & ~match.rlike(_DATE))


def _found(text: Column) -> Column:
    """``base`` spans and ``candidates`` with their cells and whether they count as true."""
    base = F.concat(*[_named(k, F.filter(_spans(text, p, _NEEDS[k]), lambda s: _passes(k, s["match"]))) for k, p in BASE.items()])

    def proposed(known: Column, cover: Column) -> Column:
        def of(kind: str) -> Column:
            def candidate(s: Column) -> Column:
                true = _touches(cover, s) | _loosely_true(kind, s)
                return F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _cell(kind, s).alias("cell"), true.alias("true"))

            return F.transform(_spans(text, GENERATORS[kind], _GENERATOR_NEEDS[kind]), candidate)

        return F.struct(known.alias("base"), F.concat(*[of(kind) for kind in GENERATORS]).alias("candidates"))

    return let(base, lambda known: let(_cover(known), lambda cover: proposed(known, cover)))


def _codes(cell: int) -> tuple[int, ...]:
    out = []
    for _, size in reversed(FEATURES):
        cell, code = divmod(cell, size)
        out.append(code)
    return tuple(reversed(out))


def boost(counts: dict[int, tuple[int, int]], rounds: int = ROUNDS, rate: float = 0.3) -> dict[int, float]:
    """Scores of all cells seen, from trees of depth 2 boosted on (true, false) counts."""
    cells = {c: _codes(c) for c in counts}
    tests = [(f, v) for f, (_, size) in enumerate(FEATURES) for v in range(size)]
    odds = dict.fromkeys(counts, 0.0)

    def split(members: list[int], gradient: dict[int, tuple[float, float]]):
        def worth(group: list[int]) -> float:
            g, h = sum(gradient[c][0] for c in group), sum(gradient[c][1] for c in group)
            return g * g / (h + 1)

        def sides(test: tuple[int, int]) -> tuple[list[int], list[int]]:
            yes = [c for c in members if cells[c][test[0]] == test[1]]
            no = [c for c in members if cells[c][test[0]] != test[1]]
            return yes, no

        return max((sides(t) for t in tests), key=lambda s: worth(s[0]) + worth(s[1]))

    for _ in range(rounds):
        gradient = {}
        for c, (yes, no) in counts.items():
            p = 1 / (1 + math.exp(-odds[c]))
            gradient[c] = (yes - (yes + no) * p, (yes + no) * p * (1 - p))
        for side in split(list(counts), gradient):
            for leaf in split(side, gradient) if side else ():
                g, h = sum(gradient[c][0] for c in leaf), sum(gradient[c][1] for c in leaf)
                for c in leaf:
                    odds[c] += max(-4.0, min(4.0, rate * g / (h + 1)))
    return {c: 1 / (1 + math.exp(-o)) for c, o in odds.items()}


def chosen_cells(counts: dict[int, tuple[int, int]], precision: float = PRECISION) -> dict[int, float]:
    """Cells whose score reaches their generator's lowest threshold with ``precision`` among its candidates above it."""
    scores = boost(counts) if counts else {}
    chosen: dict[int, float] = {}
    for kind in range(len(GENERATORS)):
        kept: dict[int, float] = {}
        yes = total = 0
        for c in sorted((c for c in scores if _codes(c)[0] == kind), key=lambda c: (-scores[c], c)):
            kept[c] = scores[c]
            yes, total = yes + counts[c][0], total + sum(counts[c])
            if yes >= precision * total:
                chosen |= kept
    return chosen


def learn_cells(found: DataFrame, precision: float = PRECISION) -> dict[int, float]:
    """Cells to redact, with their scores, from all ``found`` candidates."""
    seen = found.select(F.explode("found.candidates").alias("c")).groupBy("c.cell")
    rows = seen.agg(F.count_if("c.true").alias("yes"), F.count_if(~F.col("c.true")).alias("no")).collect()
    return chosen_cells({r["cell"]: (r["yes"], r["no"]) for r in rows}, precision)


def _added(found: Column, chosen: dict[int, float]) -> Column:
    """Candidates that are true or in chosen cells, and overlap neither a base span nor a better candidate."""
    scores = F.create_map(*[F.lit(x) for pair in chosen.items() for x in pair]) if chosen else F.lit(None).cast("map<int,double>")
    score = lambda c: F.when(c["true"], 1.0).otherwise(F.try_element_at(scores, c["cell"]))
    scored = F.transform(found["candidates"], lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), score(c).alias("score")))
    free = let(_cover(found["base"]), lambda cover: F.filter(scored, lambda c: c["score"].isNotNull() & ~_touches(cover, c)))

    def family(spans: Column, kind: str) -> Column:
        """One generator's spans, which never overlap each other, with their starts and ends in order."""
        mine = F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))
        bounds = lambda own: [F.transform(own, lambda s: s[side]).alias(f"{side}s") for side in ("start", "end")]
        return let(mine, lambda own: F.struct(own.alias("spans"), *bounds(own), F.reverse(_powers(own)).alias("falling")))

    def best(spans: Column, families: Column) -> Column:
        def beaten(a: Column, b: Column) -> Column:
            first = (b["start"] < a["start"]) | ((b["start"] == a["start"]) & (b["kind"] < a["kind"]))
            return _overlap(a, b) & ((b["score"] > a["score"]) | ((b["score"] == a["score"]) & first))

        def beaten_by(a: Column, other: Column) -> Column:
            ended = _below(other["ends"], other["falling"], a["start"] + 1)
            begun = _below(other["starts"], other["falling"], a["end"])
            near = let(ended, lambda n: F.slice(other["spans"], n + 1, F.greatest(begun - n, F.lit(0))))
            return F.exists(near, lambda b: beaten(a, b))

        return F.filter(spans, lambda a: ~F.exists(families, lambda other: beaten_by(a, other)))

    return let(free, lambda spans: let(F.array(*[family(spans, kind) for kind in GENERATORS]), lambda families: best(spans, families)))


def detect_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``doc_id``, ``base`` spans and ``added`` spans (kind, start, end, score) of each document.

    Positions count code points; the end is exclusive; ``kind`` is an index
    into ``KINDS``.  Added spans overlap neither a base span nor each other:
    of overlapping ones the best stays, on ties the first.  A null or empty
    text has none.  Repeated rows give repeated results.
    """
    found = stage(texts(docs).select("doc_id", _found(F.col("text")).alias("found")), "spans")
    return found.select("doc_id", "found.base", _added(F.col("found"), learn_cells(found, precision)).alias("added"))


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(_plain(spans)), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    Of overlapping spans the first is named, and the others' characters go
    with it.  Null texts stay null; all other columns stay as they are.
    """
    text = F.col("text")
    chosen = learn_cells(texts(docs).select(_found(text).alias("found")), precision)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def replaced(spans: Column, reach: Column, blocks: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            """What stands between the spans so far and this one, and its name."""

            def of(at: Column) -> Column:
                block = F.shiftright(at, BLOCK_BITS)
                near = F.array_join(F.slice(blocks, block + 1, F.shiftright(s["start"], BLOCK_BITS) - block + 1), "")
                between = F.substring(near, at - F.shiftleft(block, BLOCK_BITS) + 1, s["start"] - at)
                return F.when(s["start"] >= at, F.concat(between, F.get(names, s["kind"]))).otherwise("")

            return let(F.coalesce(F.get(reach, i - 1), F.lit(0)), of)

        rest = F.substring(text, F.element_at(reach, -1) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    def redacted(spans: Column) -> Column:
        # A text is cut into blocks, as finding a place in it means reading all before it.
        blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{1 << BLOCK_BITS}}}"), 0)
        reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        done = let(reach, lambda ends: let(blocks, lambda cut: replaced(spans, ends, cut)))
        return F.when(F.size(spans) == 0, text).otherwise(done)

    spans = let(_found(text), lambda found: F.concat(_plain(found["base"]), _plain(_added(found, chosen))))
    return docs.withColumn("text", F.when(text.isNotNull(), let(F.array_sort(spans), redacted)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the strict kinds, a digest of the strict spans, and all spans of every document."""
    found = detect_personal_data(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    everything = F.concat(_plain(F.col("base")), _plain(F.col("added")))
    return found.select("doc_id", *[count(k) for k in BASE], F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"), joined_spans(everything).alias("spans"))
