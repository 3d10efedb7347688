"""Mixing sources to target weights by Pareto order sampling.

Each row carries the number of copies it is expected to have in the mix.  The
whole part is certain.  For the rest, rows are ranked within their source by
random odds divided by inclusion odds, and the first ones are taken until
their words add up to what the certain copies left open, so the sample's size
is fixed while rows keep their unequal inclusion probabilities.

A source can hold any share of the rows: its ranking is cut with word sums
over ranges of the ranking, and only the rows of the one range that holds the
cut are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.llm.common import read_documents, stage, texts

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
RANGES = 1 << 14

_SPACE = r"[\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float = SHARE, cap: float = MAX_COPIES) -> DataFrame:
    """Words to take from each source: shares by weight, at most ``cap`` times a source's size.

    Takes ``source, source_size`` with one row per source.  Weights repeat
    over the sources in code point order, null last.  What a capped source
    cannot take is shared out again by weight until no source is above its
    cap: the shared level is the one at which the uncapped sources use up the
    rest, found by going through the sources in order of cap per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), rank + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(cap))
    everything = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(Window.partitionBy())
    target = F.coalesce(F.least(common * F.col("weight"), F.col("cap")), F.col("cap"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def pareto_copies(rows: DataFrame, seed: int = 1, ranges: int = RANGES) -> DataFrame:
    """Adds ``copies`` to rows of ``doc_id, source, size, expected``.

    ``expected`` is the expected number of copies, 0 or more.  Each source's
    taken words differ from its expected words by at most half of one
    document.  The random numbers come from ``doc_id`` and ``seed``, so
    reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ranked = (
        rows.withColumn("whole", F.floor("expected"))
        .withColumn("chance", F.col("expected") - F.col("whole"))
        .withColumn("uniform", uniform)
        .withColumn("odds", (F.col("uniform") / (1 - F.col("uniform"))) * (1 - F.col("chance")) / F.nullif(F.col("chance"), F.lit(0.0)))
        .withColumn("place", F.coalesce(F.col("odds") / (1 + F.col("odds")), F.lit(1.0)))
        .withColumn("range", F.floor(F.col("place") * ranges))
        .drop("uniform", "odds")
    )
    sums = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.sum(F.col("chance") * F.col("size")).alias("due"))
    by_source = Window.partitionBy("source")
    so_far = by_source.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        sums.withColumn("due", F.sum("due").over(by_source))
        .withColumn("upto", F.sum("words").over(so_far))
        .where((F.col("upto") > F.col("due")) & (F.col("upto") - F.col("words") <= F.col("due")))
        .select(F.col("source").alias("cut_source"), F.col("range").alias("cut"), (F.col("due") - F.col("upto") + F.col("words")).alias("left"))
    )
    joined = ranked.join(cuts, ranked["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source")
    beside = joined.where(F.col("cut").isNull() | (F.col("range") != F.col("cut")))
    within = joined.where(F.col("range") == F.col("cut"))
    previous = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("size").over(previous), F.lit(0)) + F.col("size") / 2 <= F.col("left")
    picked = beside.withColumn("picked", (F.col("chance") > 0) & (F.col("cut").isNull() | (F.col("range") < F.col("cut"))))
    picked = picked.unionByName(within.withColumn("picked", (F.col("chance") > 0) & taken))
    return picked.withColumn("copies", F.col("whole") + F.col("picked").cast("long")).drop("whole", "chance", "place", "range", "cut", "left", "picked")


def mix_sources(docs: DataFrame, share: float = SHARE, seed: int = 1) -> DataFrame:
    """How often each document of ``docs`` goes into the mix.

    Returns ``doc_id, source, size, source_size, target, copies``.  A null or
    empty text has size 0; documents without a source form a source of their
    own.  An empty table gives an empty result.
    """
    size = F.size(F.array_remove(F.split("text", _SPACE), "")).cast("long")
    sized = stage(texts(docs, "source").select("doc_id", F.col("source").cast("string"), size.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, share).withColumnRenamed("source", "of")
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["of"])).drop("of")
    return pareto_copies(rows.withColumn("expected", F.least(ratio, F.lit(float(MAX_COPIES)))), seed).drop("expected")


def mixed_documents(docs: DataFrame, share: float = SHARE, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs, share, seed).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("of"), F.col("copies").cast("int").alias("times"))
    joined = docs.join(copies.where("times > 0"), docs["doc_id"].eqNullSafe(copies["of"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: each one's size, its source's size and target, and the words taken."""
    return mix_sources(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
