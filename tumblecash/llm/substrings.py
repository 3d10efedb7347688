"""Removal of byte strings that occur more than once, found by induced suffix sorting.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else in the corpus.  Sorting every suffix of the corpus would need
many times its size on disk, so suffixes are sorted from anchors outward:

1. Each string of ``LENGTH`` bytes has an anchor: its ``GRAM``-byte piece with
   the smallest hash.  Equal strings have equal anchors at equal places.  The
   strings that share one anchor form a run, on average some 85 of them.
   Runs whose anchor occurs once hold no repeated string and are dropped.
2. Runs that are equal as a whole are repeated as a whole.
3. For the others, the suffixes that start at the anchors are put in order by
   Spark's external sort, which spills to disk.  The order of the suffixes
   that start one byte earlier is induced from it by that byte, and so on
   through the run, carrying the lengths of common prefixes along.  A string
   is repeated if it shares ``LENGTH`` bytes with a neighbour in its order.
4. An anchor with more than ``MOST`` different runs is not sorted in one
   place: its strings are hashed and counted across the cluster.

Strings are found on the input, never on what is left of it, and do not cross
documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.llm.common import read_documents, stage, texts
from tumblecash.llm.shingles import mix
from tumblecash.session import ship_package

LENGTH = 200
GRAM = 32
MOST = 256

_LOW = np.uint64(0xFFFFFFFF)
_FACTOR = 0xD6E8FEB86659FD93


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, built from pieces of doubling length."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    piece, length, factor = mix(data.astype(np.uint64) + np.uint64(1)), 1, _FACTOR
    total, done, rest = None, 0, size
    while rest:
        if rest & 1:
            head = piece[done : done + len(data) - size + 1]
            total = head if total is None else total * np.uint64(factor) + head
            done += length
        rest >>= 1
        if rest:
            piece = piece[:-length] * np.uint64(factor) + piece[length:]
            length, factor = 2 * length, factor * factor % (1 << 64)
    return mix(total)


def runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: anchor hash, first and last start, anchor's place."""
    grams = window_hashes(data, gram)
    count = len(data) - length + 1
    if count <= 0:
        none = np.zeros(0, dtype=np.int64)
        return grams[:0], none, none, none
    # The hash in the upper half decides; among equal ones the leftmost place.
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, length - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span : width - span + count])
    place = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], count) - 1
    return grams[place[first]], first, last, place[first]


def _run_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hash of each run's bytes and its anchor's place within them.

    Two overlapping pieces of ``LENGTH`` bytes cover every run, as it has less
    than twice that.
    """
    pieces = window_hashes(data, LENGTH)
    return mix(pieces[first] * np.uint64(_FACTOR) + pieces[end - LENGTH] + mix(((end - first) * 512 + place - first).astype(np.uint64)))


def repeated_starts(group: np.ndarray, left: np.ndarray, right: np.ndarray, reach: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings are repeated, for runs in the order of (group, right).

    ``right`` holds the bytes from the anchor on (``sizes`` of them), ``left``
    those before it, nearest first (``reach`` of them).  Returns a table:
    [i, d] tells whether the string that starts ``d`` bytes before anchor *i*
    also stands elsewhere in its group.
    """
    n, width = len(group), left.shape[1]
    out = np.zeros((n, width + 1), dtype=bool)
    rows = np.arange(n)
    differs = np.column_stack([right[1:] != right[:-1], np.ones(max(0, n - 1), dtype=bool)])
    common = np.minimum(differs.argmax(1), np.minimum(sizes[1:], sizes[:-1])) if n > 1 else np.zeros(0, dtype=np.int64)
    # common[i]: length of the prefix that row i shares with the row before it.
    common = np.append(0, np.where(group[1:] == group[:-1], common, -1)) if n else np.zeros(0, dtype=np.int64)
    common[:1] = -1
    for d in range(width + 1):
        if d:
            stays = reach[rows] >= d
            key = group[rows] * 256 + left[rows, d - 1]
            order = np.argsort(np.where(stays, key, np.iinfo(np.int64).max), kind="stable")[: int(stays.sum())]
            if len(order) < 2:
                break
            key = key[order]
            same = np.flatnonzero(key[1:] == key[:-1])
            ranges = np.column_stack([order[same] + 1, order[same + 1] + 1]).reshape(-1)
            induced = np.full(len(order), -1, dtype=np.int64)
            if len(same):
                induced[same + 1] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
            # A row that shares nothing with a neighbour now never will further left.
            alone = (induced < 0) & (np.append(induced[1:], -1) < 0)
            rows, common = rows[order[~alone]], induced[~alone]
        best = np.maximum(common, np.append(common[1:], -1))
        out[rows[best >= length], d] = True
    return out


def _covered(size: int, spans: list[tuple[int, int]]) -> np.ndarray:
    edges = np.zeros(size + 1, dtype=np.int64)
    for first, end in spans:
        edges[first] += 1
        edges[end] -= 1
    return np.cumsum(edges[:-1]) > 0


def _spans(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last) of each unbroken series in ascending ``starts``."""
    if len(starts):
        for part in np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1):
            yield int(part[0]), int(part[-1])


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def _all_runs(docs: DataFrame) -> DataFrame:
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            size = 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = _bytes(text.as_py())
                anchor, first, last, place = runs(data)
                if len(first):
                    whole = _run_hashes(data, first, last + LENGTH, place)
                    found.append((np.full(len(first), doc), anchor.astype(np.int64), whole.astype(np.int64), first, last, place))
                    size += len(first)
                if size > 100_000:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    def table(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "anchor", "whole", "first", "last", "place"])

    return texts(docs).mapInArrow(run, "doc_id long, anchor long, whole long, first long, last long, place long")


def _contents(runs_wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Bytes before and from the anchor on for each wanted run."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data = text.as_py().encode("utf-8", "replace")
                for w in wanted:
                    first, last, place = w["first"], w["last"], w["place"]
                    rows.append((doc, w["anchor"], w["single"], w["others"], first, data[first:place][::-1], data[place : last + LENGTH]))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "anchor", "single", "others", "first", "before", "after"])

    by_doc = runs_wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "single", "others", "first", "last", "place")).alias("wanted"))
    schema = "doc_id long, anchor long, single boolean, others long, first long, before binary, after binary"
    return texts(docs).join(by_doc, "doc_id").mapInArrow(run, schema)


def _padded(values: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(v) for v in values])
    out = np.zeros((len(values), width), dtype=np.uint8)
    out[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(values), dtype=np.uint8)
    return out, sizes


def _sorted_repeats(contents: DataFrame) -> DataFrame:
    """Repeated strings among the runs of each anchor: ``doc_id, first, end``."""
    import pyarrow as pa

    def found(rows: list[tuple]) -> pa.RecordBatch:
        doc, anchor, single, first, before, after = zip(*rows, strict=True)
        group = np.cumsum(np.append(0, np.array(anchor)[1:] != np.array(anchor)[:-1]))
        left, reach = _padded(before, LENGTH - GRAM)
        right, sizes = _padded(after, LENGTH)
        table = repeated_starts(group, left, right, reach, sizes)
        out = []
        for i in np.flatnonzero(table.any(1) & np.array(single)):
            at = first[i] + reach[i]
            starts = np.sort(at - np.flatnonzero(table[i][: reach[i] + 1]))
            out += [(doc[i], low, high + LENGTH) for low, high in _spans(starts[starts + LENGTH <= at + sizes[i]])]
        return pa.RecordBatch.from_arrays([pa.array([int(r[k]) for r in out], pa.int64()) for k in range(3)], names=["doc_id", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(batch.column(c).to_pylist() for c in ("doc_id", "anchor", "single", "first", "before", "after")), strict=True)
            if len(rows) > 20_000:  # all but the last anchor's runs are complete
                cut = len(rows)
                while cut and rows[cut - 1][1] == rows[-1][1]:
                    cut -= 1
                if cut:
                    yield found(rows[:cut])
                    rows = rows[cut:]
        if rows:
            yield found(rows)

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", "after")
    return ordered.mapInArrow(run, "doc_id long, first long, end long")


def _counted_repeats(contents: DataFrame, together: int = 8) -> DataFrame:
    """The same for anchors with very many runs, by counting their strings across the cluster.

    A few neighbouring strings are first counted as one piece.  Equal pieces
    are repeated as a whole; the strings of one piece of each kind are then
    counted one by one, for the pieces that stand alone.
    """
    import pyarrow as pa

    names = ("doc_id", "first", "single", "piece", "hashes")
    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, single, first, before, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "single", "first", "before", "after")), strict=True):
                h = window_hashes(np.frombuffer(before[::-1] + after, dtype=np.uint8), LENGTH)
                # Pieces are cut by distance from the anchor, which equal strings share.
                cuts = np.flatnonzero((len(before) - np.arange(len(h))) % together == 0)
                for at, part in zip([0, *cuts.tolist()], np.split(h, cuts), strict=True):
                    if len(part):
                        powers = np.multiply.accumulate(np.full(len(part), _FACTOR, dtype=np.uint64))
                        piece = mix((part * powers).sum(dtype=np.uint64, keepdims=True))[0]
                        rows.append((doc, first + at, single, int(piece.astype(np.int64)), part.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=list(names))

    pieces = contents.mapInArrow(run, "doc_id long, first long, single boolean, piece long, hashes array<long>")
    counted = stage(pieces.groupBy("piece").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "single", "hashes")).alias("at")), "pieces")
    repeated = pieces.where("single").join(counted.where("n > 1").select("piece"), "piece")
    spans = repeated.select("doc_id", "first", (F.col("first") + F.size("hashes") - 1 + LENGTH).alias("end"))
    strings = counted.select("n", "at.doc_id", "at.first", "at.single", F.posexplode("at.hashes").alias("i", "hash"))
    known = strings.groupBy("hash").agg(F.count("*").alias("kinds")).where("kinds > 1").select("hash")
    alone = strings.where("n = 1 and single").join(known, "hash").select("doc_id", (F.col("first") + F.col("i")).alias("first"))
    return spans.unionByName(alone.withColumn("end", F.col("first") + LENGTH))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, first, end`` in bytes: stretches all of whose strings of ``LENGTH`` bytes are repeated.

    Stretches may overlap.
    """
    everything = _all_runs(docs)
    anchors = everything.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stage(everything.join(anchors, "anchor"), "runs")
    place = F.min(F.struct("doc_id", "first", "last", "place")).alias("at")
    kinds = stage(shared.groupBy("anchor", "whole").agg(F.count("*").alias("n"), place), "kinds")
    whole = shared.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    spans = whole.select("doc_id", "first", (F.col("last") + LENGTH).alias("end"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("others"), F.min("n").alias("fewest")).where("others > 1 and fewest = 1")
    wanted = kinds.join(mixed, "anchor").select("anchor", (F.col("n") == 1).alias("single"), "others", "at.*")
    contents = stage(_contents(wanted, docs), "contents")
    few, many = contents.where(F.col("others") <= MOST), contents.where(F.col("others") > MOST)
    return spans.unionByName(_sorted_repeats(few)).unionByName(_counted_repeats(many))


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Each document without the bytes that repeated strings cover.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, and with
    ``keep_text`` the remaining bytes as ``kept``.  Null and empty texts have
    no bytes; texts shorter than ``LENGTH`` bytes stay whole.  ``doc_id`` is
    unique.
    """
    import pyarrow as pa

    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = _bytes(text.as_py())
                gone = _covered(len(data), [(s["first"], s["end"]) for s in spans or ()])
                kept = data[~gone].tobytes()
                begins = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            out = {"doc_id": batch.column("doc_id")}
            out |= {k: pa.array(columns[i], pa.int64()) for i, k in enumerate(("n_bytes", "n_removed", "n_spans"))}
            out["kept_sha256"] = pa.array(columns[3], pa.string())
            if keep_text:
                out["kept"] = pa.array(columns[4], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if keep_text else "")
    return texts(docs).join(spans, "doc_id", "left").mapInArrow(run, schema)


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to repeated strings, and a digest of what remains."""
    return remove_repeats(read_documents(spark, tables_dir))
