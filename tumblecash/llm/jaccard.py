"""Documents that share most of their word shingles, found exactly.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least ``PERCENT`` percent.  The join uses prefix filters
under several global orders of the shingles: whatever the order, two such sets
must share one of the first shingles of each.  All orders put frequent
shingles last (by a count over the whole corpus in a table of fixed size) and
differ in how they arrange the others.

1. Texts with equal sets count as one.
2. Under the first order, texts that share a prefix shingle are candidates.
   Each is first compared with one of them only, the one that has most in
   common with others.  In a group of edited copies that is the least edited
   one, so most of the group is settled without listing its pairs.
3. Candidates that are still in different groups after that are all compared
   if few texts hold the shingle.  Those of frequent shingles are told apart by
   how they differ from the text both were compared with: if they are linked,
   they share some of these differences (``difference_prefix``).  Edited copies
   of one text have few in common, so hardly any of their pairs are listed.

Pairs whose sizes or numbers of shared prefix shingles rule a link out are
dropped before any text is fetched.  A comparison intersects the prefixes
under the other orders first and the whole sets last.  Components of the links
follow by passing on smallest ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.llm.common import read_documents, stage, texts
from tumblecash.llm.shingles import Shingler, mix
from tumblecash.session import ship_package

PERCENT = 75
CELLS = 1 << 22
PARTS = 64
ORDERS = (0, 0x5851F42D4C957F2D, 0x14057B7EF767814F)
TOGETHER = 64
# Holders of a shingle up to which its pairs are simply listed, at most half as many for each.
# The other way takes a row for each shingle of a difference prefix, usually more than a hundred.
FEW = 256


def _survey(docs: DataFrame) -> DataFrame:
    """Two kinds of rows from one pass over the texts.

    For each document ``doc_id, n_shingles, set_hash`` (null for an empty
    set); for each task ``part, counts``, its shingles counted in ``CELLS``
    cells, compressed.
    """
    import pyarrow as pa

    names = ("doc_id", "n_shingles", "set_hash", "part")

    def table(*columns: list) -> pa.RecordBatch:
        arrays = [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=[*names, "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, shingler = np.zeros(CELLS, dtype=np.uint32), Shingler()
        for batch in batches:
            sizes, hashes = [], []
            for s in shingler.sets(batch.column("text").to_pylist()):
                whole = mix(mix(s).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(s)))[0]
                sizes.append(len(s))
                hashes.append(int(whole.astype(np.int64)) if len(s) else None)
                np.add.at(cells, (s & np.uint64(CELLS - 1)).astype(np.int64), np.uint32(1))
            nothing = [None] * len(sizes)
            yield table(batch.column("doc_id").to_pylist(), sizes, hashes, nothing, nothing)
        if cells.any():
            counts = [zlib.compress(c.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes(), 1) for c in np.split(cells, PARTS)]
            nothing = [None] * PARTS
            yield table(nothing, nothing, nothing, list(range(PARTS)), counts)

    return texts(docs).mapInArrow(run, "doc_id long, n_shingles long, set_hash long, part long, counts binary")


def shingle_classes(survey: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash cell are: 0, or a power of two above the usual.

    The result has one byte for each of ``CELLS`` cells, whatever the input's
    size.
    """
    import pyarrow as pa

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                own = np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint8).reshape(4, -1)
                sums[part] = sums.get(part, 0) + np.ascontiguousarray(own.T).view("<u4").reshape(-1).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int64()), "counts": pa.array([c.astype("<i8").tobytes() for c in sums.values()], pa.binary())})

    rows = survey.where("part is not null").select("part", "counts").repartition("part").mapInArrow(add, "part long, counts binary").collect()
    cells = np.zeros((PARTS, CELLS // PARTS), dtype=np.int64)
    for row in rows:
        cells[row["part"]] = np.frombuffer(row["counts"], dtype="<i8")
    usual = 2 * cells.mean() + 16
    return np.floor(np.log2(np.maximum(cells.reshape(-1) / usual, 0.5)) + 1).astype(np.uint8)


def needed(size: int, percent: int = PERCENT) -> int:
    """Shingles that a set of ``size`` must share with any set it links to."""
    return -(-percent * size // 100)


def prefix(shingles: np.ndarray, classes: np.ndarray, order: int, percent: int = PERCENT) -> np.ndarray:
    """The first shingles under one order: enough that linked sets share one of them."""
    first = classes[(shingles & np.uint64(CELLS - 1)).astype(np.int64)]
    place = mix(shingles ^ np.uint64(order))
    size = len(shingles) - needed(len(shingles), percent) + 1
    return shingles[np.lexsort((place, first))[:size]]


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets of shingles reach the similarity."""
    if not len(a) or not len(b):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _prefix_tokens(docs: DataFrame, classes, percent: int) -> DataFrame:
    """``doc_id, token`` for each shingle of a document's prefix under the first order."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = shingler.sets(batch.column("text").to_pylist())
            tokens = [prefix(s, classes.value, ORDERS[0], percent).astype(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "tokens": pa.array(tokens, pa.list_(pa.int64()))})

    return texts(docs).mapInArrow(run, "doc_id long, tokens array<long>").select("doc_id", F.explode("tokens").alias("token"))


def _gathered(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``a, b, text`` of the ``pairs`` of ids, in groups that begin with the text of *a* itself (there *b* is *a*).

    A group holds about ``TOGETHER`` texts: one *a* with some of its *b*.
    """
    pairs = stage(pairs, "pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / TOGETHER).alias("groups"))
    dealt = pairs.join(groups, "a").select("a", "b", F.pmod(F.xxhash64("b"), "groups").alias("group"))
    firsts = groups.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    wanted = texts(docs).join(ids, "doc_id", "left_semi").withColumnRenamed("doc_id", "b")
    members = dealt.unionByName(firsts).join(wanted, "b")
    ordered = members.repartition("a", "group").sortWithinPartitions("a", "group", F.col("a") != F.col("b"))
    return ordered.select("a", "b", "text")


def _compare(pairs: DataFrame, docs: DataFrame, classes, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ids that are linked."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, first, own, prefixes = Shingler(), None, None, []
        for batch in batches:
            found = []
            ids = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
            for (a, b), s in zip(ids, shingler.sets(batch.column("text").to_pylist()), strict=True):
                if a == b:
                    first, own = a, s
                    prefixes = [prefix(s, classes.value, order, percent) for order in ORDERS[1:]]
                elif a == first and min(len(s), len(own)) >= needed(max(len(s), len(own)), percent):
                    others = (prefix(s, classes.value, order, percent) for order in ORDERS[1:])
                    if all(np.isin(x, y).any() for x, y in zip(others, prefixes, strict=True)) and linked(own, s, percent):
                        found.append((a, b))
            yield pa.RecordBatch.from_pydict({k: pa.array([f[i] for f in found], pa.int64()) for i, k in enumerate("ab")})

    return _gathered(pairs, docs).mapInArrow(run, "a long, b long")


def difference_prefix(hub: np.ndarray, own: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int, bool]:
    """What a set must share with others that it links to, beside the ``hub`` that all were compared with.

    Two linked sets differ in at most ``q = (100 - percent) / (100 + percent)``
    of their summed sizes.  If one of them is not linked to the hub, it
    differs more from the hub than from the other, so both differ from the hub
    in some of the same shingles.  These differences are ordered too, those
    that the hub lacks first, and only the first of them need be looked at.

    Returns these shingles, how many of them count for partners that are not
    linked to the hub, and whether ``own`` is linked to it.  Two sets that are
    both linked to the hub need no comparison.
    """
    added, missing = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    differing = len(added) + len(missing)
    less, whole = 100 - percent, 100 + percent
    near = differing * whole <= less * (len(own) + len(hub))
    # Largest sum of sizes with a partner, in 1 / percent.
    far_sum, near_sum = len(own) * whole, len(own) * percent + 100 * min(len(own), len(hub))
    # By the triangle inequality no more than q times that sum, rounded down, plus one.
    far = min(-(-(differing * whole + less * (len(own) - len(hub))) // (2 * whole)), less * far_sum // (percent * whole) + 1)
    close = min(less * near_sum, (differing * whole * percent + less * near_sum) // 2) // (percent * whole) + 1
    first = np.concatenate([x[np.argsort(mix(x ^ np.uint64(ORDERS[0])))] for x in (added, missing)])
    far = max(far, 0)
    return first[: far if near else max(far, close)], far, near


def _differences(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``id, near, key, deep`` for each shingle of the difference prefix of *b* against its hub *a*.

    ``key`` stands for the hub and the shingle; ``deep`` ones count only for
    partners that are linked to the hub, as ``near`` ones are.
    """
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, first, own = Shingler(), None, None
        for batch in batches:
            ids, nears, keys, fars = [], [], [], []
            both = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
            for (a, b), s in zip(both, shingler.sets(batch.column("text").to_pylist()), strict=True):
                if a == b:
                    first, own = a, s
                elif a == first:
                    shingles, far, near = difference_prefix(own, s, percent)
                    ids.append(b)
                    nears.append(near)
                    fars.append(far)
                    keys.append(mix(shingles ^ mix(np.array([a], dtype=np.int64).view(np.uint64))).view(np.int64))
            columns = {"id": pa.array(ids, pa.int64()), "near": pa.array(nears, pa.bool_()), "far": pa.array(fars, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    found = _gathered(pairs, docs).mapInArrow(run, "id long, near boolean, far long, keys array<long>")
    return found.select("id", "near", "far", F.posexplode("keys").alias("place", "key")).select("id", "near", "key", (F.col("place") >= F.col("far")).alias("deep"))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to over any number of links (a, b)."""
    both = stage(links.union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        stepped = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("to"))
        ahead = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        moved = stepped.join(ahead, "to").select("id", F.least("to", "further").alias("component"), (F.least("to", "further") < F.col("component")).alias("changed"))
        moved = stage(moved, "labels")
        labels = moved.select("id", "component")
        if not moved.where("changed").limit(1).count():
            return labels


def _may_reach(shared: str, n: str, m: str, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with ``shared`` common ones in their prefixes can be linked.

    All common shingles up to the end of the shorter-reaching prefix are
    known, so the rest of that prefix is missing in the other set.
    """
    most = F.ceil(F.lit(percent) * F.greatest(n, m) / 100) - 1 + F.col(shared)
    return most * (100 + percent) >= percent * (F.col(n) + F.col(m))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null or
    empty texts, and texts of white space only, have no shingles and stay
    alone.  ``doc_id`` is unique; equal texts share a component.  Sets of
    shingles are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    survey = stage(_survey(docs), "survey")
    classes = spark.sparkContext.broadcast(shingle_classes(survey))
    sets = survey.where("part is null").select("doc_id", "n_shingles", "set_hash")
    first = sets.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    first = stage(first, "sets")
    tokens = _prefix_tokens(docs, classes, percent)
    repeated = tokens.groupBy("token").count().where("count > 1").select("token")
    held = stage(tokens.join(repeated, "token").join(first, F.col("doc_id") == F.col("id")).select("token", "id", "n"), "held")
    several = held.groupBy("token").count().where("count > 1").select("token")
    common = F.count("*").over(Window.partitionBy("id")) / F.col("n")
    held = stage(held.join(several, "token").withColumn("common", common), "held")
    hubs = held.groupBy("token").agg(F.min(F.struct(-F.col("common"), "id", "n")).alias("hub"))
    held = held.join(hubs, "token").drop("common")
    close = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)

    stars = held.where((F.col("id") != F.col("hub.id")) & close("n", "hub.n"))
    stars = stage(stars.select(F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.n").alias("n"), F.col("n").alias("m")).distinct(), "stars")
    own, others = held.select(F.col("id").alias("a"), "token"), held.select(F.col("id").alias("b"), "token")
    counted = stars.join(own, "a").join(others, ["b", "token"]).groupBy("a", "b", "n", "m").count()
    links = stage(_compare(counted.where(_may_reach("count", "n", "m", percent)).select("a", "b"), docs, classes, percent), "links")
    groups = connected(links)
    placed = held.join(groups, "id", "left").select("token", "id", "n", F.col("hub.id").alias("hub"), F.coalesce("component", "id").alias("component"))
    ranges = F.min("component").alias("low"), F.max("component").alias("high")
    mixed = placed.where("id != hub").groupBy("token").agg(*ranges, F.count("*").alias("holders")).where("low < high")
    more = F.count_if(F.col("holders") > FEW).over(Window.partitionBy("id"))
    apart = stage(placed.where("id != hub").join(mixed.select("token", "holders"), "token").withColumn("more", more), "apart")
    few = apart.where(F.col("holders") <= FEW)
    other = few.select("token", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("with"), F.col("more").alias("more_b"))
    rest = few.join(other, "token").where((F.col("id") < F.col("b")) & (F.col("component") != F.col("with")) & close("n", "m"))
    rest = rest.groupBy(F.col("id").alias("a"), "b", "n", "m", F.least("more", "more_b").alias("more")).count()
    rest = rest.withColumn("most", F.col("count") + F.col("more")).where(_may_reach("most", "n", "m", percent)).select("a", "b")

    many = apart.where(F.col("holders") > FEW)
    differing = stage(_differences(many.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), docs, percent), "differing")
    keys = differing.groupBy("key").count().where("count > 1").select("key")
    shared = stage(differing.join(keys, "key").join(many.select("id", "n", "component").distinct(), "id"), "shared")
    other = shared.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("with"), F.col("near").alias("near_b"), F.col("deep").alias("deep_b"))
    alike = shared.join(other, "key").where((F.col("id") < F.col("b")) & (F.col("component") != F.col("with")) & close("n", "m"))
    alike = alike.where((~F.col("deep") | F.col("near_b")) & (~F.col("deep_b") | F.col("near"))).select(F.col("id").alias("a"), "b")
    rest = rest.union(alike).distinct()
    done = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = rest.join(done, ["a", "b"], "left_anti")
    links = stage(links.union(_compare(rest, docs, classes, percent)), "links")

    components = first.join(connected(links), "id", "left").select("set_hash", F.coalesce("component", "id").alias("component_id"))
    return sets.join(components, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    gone = near_duplicates(docs, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
