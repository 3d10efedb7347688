"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in at most three bits.

A fingerprint bit is set if more than half of a text's shingle hashes have it.
Of five groups of bits, at least two are equal in any two fingerprints that
differ in three bits or fewer, so fingerprints only meet others with the same
bits in one of the ten pairs of groups.

Those that meet are compared bit-sliced: one plane per bit holds that bit of
64 fingerprints in a word, and carry-save counters add up the planes in which
a fingerprint differs from 64 others at once.  A comparison ends as soon as
all counters are past the radius.  Each fingerprint is linked once to its
group, not to every member, so a large group of copies gives few links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.llm.common import read_documents, stage, texts
from tumblecash.llm.jaccard import connected
from tumblecash.session import ship_package

WORDS = 3
SEED = 42
RADIUS = 3
# Ends of the five groups of bits.
GROUPS = (0, 13, 26, 39, 52, 64)
# Fingerprints compared with each other at a time; larger buckets are cut into pieces.
BLOCK = 16_384
# Small buckets share a comparison up to this many fingerprints.
TOGETHER = 1_024
_QUERIES = 256
_PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: str, words: int = WORDS) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``words`` words of a text, repeats included, a piece of the text at a time.

    A text of fewer words has one hash of all its words, one without words has none.
    """
    data = text.encode("utf-8", "replace").lower()
    carried: list[bytes] = []
    start, some = 0, False
    while start < len(data):
        cut = _SPACE.search(data, start + _PIECE)
        end = cut.start() if cut else len(data)
        carried += data[start:end].split()
        start = end
        if len(carried) >= words:
            some = True
            runs = zip(*[carried[k:] for k in range(words)], strict=False)
            yield np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=np.uint64)
            carried = carried[len(carried) - words + 1 :]
    if carried and not some:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], dtype=np.uint64)


def fingerprint(text: str) -> int:
    """The 64 bits that over half of the text's shingle hashes have; 0 without words."""
    total, counts = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text):
        for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows: row b has bit b of every fingerprint, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within_radius(queries: np.ndarray, prints: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """For each query a row of booleans: which ``prints`` differ from it in at most three bits."""
    shape = (len(queries), planes.shape[1])
    ones, twos, over = (np.zeros(shape, dtype=np.uint64) for _ in range(3))
    over[:, -1] = ~np.uint64(0) << np.uint64(len(prints) % 64) if len(prints) % 64 else 0
    # Bits that all have in common add nothing.
    varying = np.bitwise_or.reduce(prints ^ prints[0]) | np.bitwise_or.reduce(queries ^ prints[0])
    order = [b for b in range(64) if int(varying) >> b & 1]
    own = [(np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))[:, None] for b in order]
    differs = [(planes[b], mask) for b, mask in zip(order, own, strict=True)]
    for k in range(0, len(differs), 2):
        first = differs[k][0] ^ differs[k][1]
        half = ones ^ first
        if k + 1 < len(differs):
            second = differs[k + 1][0] ^ differs[k + 1][1]
            carry = (ones & first) | (half & second)
            ones = half ^ second
        else:
            carry, ones = ones & first, half
        over |= twos & carry
        twos ^= carry
        if k % 8 == 6 and (over == ~np.uint64(0)).all():
            break
    return np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, : len(prints)].astype(bool)


def forest(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links (positions in two arrays) that connect all ``prints`` within the radius, each reached once."""
    planes = bit_planes(prints)
    social = [within_radius(prints[i : i + _QUERIES], prints, planes).sum(axis=1) > 1 for i in range(0, len(prints), _QUERIES)]
    left = np.flatnonzero(np.concatenate(social))
    found = []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            asking, reached = reached[:_QUERIES], reached[_QUERIES:]
            close = within_radius(prints[asking], prints[left], bit_planes(prints[left]))
            hit = close.any(axis=0)
            found.append((asking[close.argmax(axis=0)[hit]], left[hit]))
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]
    return found


def _links_in_buckets(rows: DataFrame, bucket: list[str], most: int) -> DataFrame:
    """Links ``a, b`` of ids within each bucket; the rows of buckets of over ``most`` come back with a null ``b``.

    ``rows`` has the bucket's columns, ``print`` and ``id``, and lies sorted by bucket.
    """
    import pyarrow as pa

    names = [*bucket, "print", "id"]

    def table(rows: np.ndarray, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        ids = pa.array(b, pa.int64()) if b is not None else pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in rows], pa.array(a, pa.int64()), ids], names=[*names[:-1], "a", "b"])

    def compared(block: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints, ids = block[-2].view(np.uint64), block[-1]
        links = forest(prints)
        if links:
            a, b = (np.concatenate([link[i] for link in links]) for i in (0, 1))
            yield table(block[:-1, a], ids[a], ids[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, large = np.zeros((len(names), 0), dtype=np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([waiting, np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])], axis=1)
            if large is not None:
                same = (rows[: len(bucket)] == large[:, None]).all(axis=0)
                yield table(rows[:-1, same], rows[-1, same], None)
                rows = rows[:, ~same]
                if not rows.shape[1]:
                    waiting = rows
                    continue
                large = None
            edges = np.flatnonzero((rows[: len(bucket), 1:] != rows[: len(bucket), :-1]).any(axis=0)) + 1
            last = int(edges[-1]) if len(edges) else 0
            yield from blocks(rows[:, :last], edges)
            waiting = rows[:, last:]
            if waiting.shape[1] > most:
                large = waiting[: len(bucket), 0].copy()
                yield table(waiting[:-1], waiting[-1], None)
                waiting = waiting[:, :0]
        yield from blocks(waiting, np.array([waiting.shape[1]]))

    def blocks(rows: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Whole buckets of two or more rows, small ones together."""
        starts = np.concatenate([[0], edges[edges < rows.shape[1]]])
        sizes = np.diff(np.append(starts, rows.shape[1]))
        alone = np.repeat(sizes < 2, sizes)
        rows, sizes = rows[:, ~alone], sizes[sizes >= 2]
        start = end = 0
        for size in sizes.tolist():
            if end > start and end + size - start > TOGETHER:
                yield from compared(rows[:, start:end])
                start = end
            end += size
        if end > start:
            yield from compared(rows[:, start:end])

    schema = ", ".join(f"{c} long" for c in [*names[:-1], "a", "b"])
    return rows.select(*[F.col(c).cast("long") for c in names]).mapInArrow(run, schema)


def fingerprint_links(prints: DataFrame, most: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between ids that connect all fingerprints within the radius.

    ``prints`` has ``print`` (each once) and ``id``.  A bucket of over ``most``
    fingerprints is cut into pieces by hash, and each two pieces meet in a
    group of their own.
    """
    groups = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(GROUPS[:-1], GROUPS[1:], strict=True)]
    masks = [(a | b) - ((a | b) >> 63 << 64) for a, b in combinations(groups, len(groups) - RADIUS)]
    shared = F.array(*[F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(masks)])
    bucket = ["part", "bits"]
    rows = prints.select("print", "id", F.inline(shared)).repartition(*bucket).sortWithinPartitions(*bucket)
    met = stage(_links_in_buckets(rows, bucket, most), "links")
    large = met.where("b is null").select(*bucket, "print", F.col("a").alias("id"))
    pieces = large.groupBy(*bucket).agg(F.ceil(F.count("*") * 2 / most).alias("pieces"))
    own = F.pmod(F.xxhash64("print"), F.col("pieces"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1), lambda p: F.struct(F.least(p, "own").alias("low"), F.greatest(p, "own").alias("high")))
    cut = large.join(pieces, bucket).withColumn("own", own).select(*bucket, "print", "id", F.inline(pair))
    bucket = [*bucket, "low", "high"]
    rest = _links_in_buckets(cut.repartition(*bucket).sortWithinPartitions(*bucket), bucket, 1 << 62)
    return met.where("b is not null").select("a", "b").union(rest.select("a", "b"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""
    import pyarrow as pa

    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": pa.array(prints, pa.int64())})

    return texts(docs).mapInArrow(run, "doc_id long, print long")


def fingerprint_groups(docs: DataFrame, most: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and
    empty texts, and texts of white space only, have the fingerprint zero and
    are linked like any other.  Repeated rows are kept; an empty table gives
    an empty result.  Other columns of ``docs`` are not read.
    """
    prints = stage(fingerprints(docs), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct")
    groups = connected(fingerprint_links(distinct, most))
    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints, over all documents."""
    return fingerprint_groups(read_documents(spark, tables_dir))
