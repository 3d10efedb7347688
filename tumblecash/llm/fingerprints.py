"""Document fingerprints that follow edit distance: order min-hash.

A text is read as a sequence of code points, so it needs no blanks between its
words.  The run of ``LENGTH`` code points from each place on is hashed together
with its occurrence number, so repeated runs count separately.  The
hash space is divided into ``SLOTS`` ranges.  For each range the two smallest
hashes from its start on are selected, put back in the order in which they
stand in the text, and hashed as a pair.  Two texts agree in a slot if the
same runs were selected and stand in the same order, so moving passages
lowers the likeness as well as changing them.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.llm.common import let, read_documents, stage, texts

LENGTH = 8
SLOTS = 64
GROUP = 256

_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RUNS = rf"(?s)(?=(.{{1,{LENGTH}}}))."
_HIGH, _LOW = ~0xFFFFFFFF, 0xFFFFFFFF


def _high(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_HIGH))


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_LOW))


def _apart(x: Column, y: Column) -> Column:
    """Whether two hashes fall into different ranges."""
    return F.shiftrightunsigned(x.bitwiseXOR(y), 64 - SLOTS.bit_length() + 1) != 0


def _slot(x: Column) -> Column:
    return (F.shiftright(x, 64 - SLOTS.bit_length() + 1) + SLOTS // 2).cast("int")


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the fingerprint of column ``text``, an array of ``SLOTS`` small integers.

    Null or empty texts, and texts of white space only, get an empty array.
    White space counts as one blank, and not at all at either end.  The last
    runs of a text are shorter.
    """
    runs, repeats, numbered, slots = (f"_{name}_{step}" for step in ("runs", "repeats", "numbered", "slots"))
    r, again, n, s = map(F.col, (runs, repeats, numbered, slots))
    # A hash in the upper half of a long and the position in the lower half sort as pairs do.
    packed = lambda run, i: _high(F.xxhash64(run)).bitwiseOR(i.cast("long"))
    # Arrays that can't hold nulls are sorted several times faster.
    at = lambda i: F.coalesce(F.get(r, i), F.lit(0).cast("long"))
    repeats_one = lambda i: F.shiftrightunsigned(F.get(r, i).bitwiseXOR(F.get(r, i - 1)), 32) == 0

    def renumbered(firsts: Column) -> Column:
        """The hashes for repeated runs: ``i - j`` different runs begin before one, the last of them is its own."""
        return F.transform(again, lambda i, j: _high(F.xxhash64(_high(at(i)), i - F.get(firsts, i - j - 1))).bitwiseOR(_low(at(i))))

    opens = lambda i: (i == 0) | _apart(F.get(n, i), F.get(n, i - 1))

    def repeated(i: Column, j: Column) -> Column:
        before = F.when(j == 0, -1).otherwise(_slot(F.get(n, F.get(s, j - 1))))
        return F.array_repeat(i, _slot(F.get(n, i)) - before)

    def pair(i: Column) -> Column:
        a, b = F.get(n, i), F.get(n, (i + 1) % F.size(n))
        inorder = F.when(_low(a) <= _low(b), F.xxhash64(_high(a), _high(b))).otherwise(F.xxhash64(_high(b), _high(a)))
        return inorder.bitwiseAND(F.lit(0xFFFF)).cast("int")

    def two_smallest(different: Column) -> Column:
        """The first two hashes of each range; a pair never needs another one."""
        return F.filter(different, lambda x, i: (i < 2) | _apart(x, F.get(different, i - 2)))

    indices = lambda values: F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(F.array().cast("array<int>"))
    chosen = F.flatten(F.transform(s, repeated))
    return (
        rows.withColumn(runs, F.sort_array(F.transform(F.regexp_extract_all(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, " ")), F.lit(_RUNS), 1), packed)))
        .withColumn(repeats, F.filter(indices(r), repeats_one))
        # ``let`` keeps what is used once, but within a lambda, from being computed for each element.
        .withColumn(numbered, F.sort_array(F.concat(let(F.array_except(r, F.transform(again, at)), two_smallest), let(F.array_except(indices(r), again), renumbered))))
        .withColumn(slots, F.filter(indices(n), opens))
        # Ranges after the last hash go on with the first one.
        .withColumn(name, F.when(F.size(n) > 0, F.transform(F.slice(F.concat(chosen, F.array_repeat(F.lit(0), SLOTS)), 1, SLOTS), pair)).otherwise(F.array().cast("array<int>")))
        .drop(runs, repeats, numbered, slots)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree; 1 for two empty ones, 0 for an empty and another one."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(same / float(SLOTS))


def as_text(fingerprint: Column) -> Column:
    """Four hexadecimal digits for each slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def preceding(keys: DataFrame, most: int = 1 << 16) -> DataFrame:
    """``key`` and ``previous``: the next smaller key, null for the smallest, for distinct long ``key``.

    Keys are ordered within groups of neighbours; between groups, the same is
    done for the groups.  No task sorts more than ``most`` rows or one group.
    """
    previous = lambda *by: F.lag("key").over(Window.partitionBy(*by).orderBy("key"))
    if keys.count() <= most:
        return keys.select("key", previous().alias("previous"))
    grouped = keys.withColumn("group", F.shiftright("key", 12))
    within = grouped.withColumn("previous", previous("group"))
    groups = grouped.groupBy("group").agg(F.max("key").alias("last"))
    chain = preceding(groups.select(F.col("group").alias("key")), most)
    lasts = chain.join(groups.withColumnRenamed("group", "previous"), "previous").select(F.col("key").alias("group"), "last")
    return within.join(lasts, "group", "left").select("key", F.coalesce("previous", "last").alias("previous"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next smaller ``doc_id``; the smallest gets the largest one's.

    Rows meet in groups of ``GROUP`` neighbouring ids.  Only each group's
    first and last rows travel further.
    """
    group = F.shiftright("doc_id", GROUP.bit_length() - 1)
    grouped = docs.withColumn("group", group)
    down, up = (Window.partitionBy("group").orderBy(order) for order in (F.col("doc_id").desc(), F.col("doc_id").asc()))
    near = grouped.select("*", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns], F.lead(F.lit(1)).over(down).alias("_has_next"))
    chain = preceding(docs.select(group.alias("key")).distinct())
    top = chain.agg(F.max("key")).first()[0]
    chain = chain.select(F.col("key").alias("group"), F.coalesce("previous", F.lit(top).cast("long")).alias("previous"))
    heads = grouped.withColumn("_place", F.row_number().over(down)).where("_place = 1")
    heads = heads.select(F.col("group").alias("previous"), *[F.col(c).alias(f"next_{c}") for c in columns])
    lasts = grouped.withColumn("_place", F.row_number().over(up)).where("_place = 1").drop("_place")
    edges = lasts.join(heads.join(chain, "previous").drop("previous"), "group")
    return near.where("_has_next is not null").drop("_has_next", "group").unionByName(edges.drop("group"))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fingerprint of every document takes an edit, and how it compares with another document's.

    The edit replaces the text's last third by as much of the next document's
    beginning.
    """
    rows = with_next(texts(read_documents(spark, tables_dir)), ["doc_id", "text"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - third).cast("int"))
    edited = rows.withColumn("n_chars", F.char_length("text").cast("long")).select(
        "doc_id", "n_chars", "next_doc_id", "text", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), third)).alias("edited")
    )
    both = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    done = stage(both.withColumn("edited_sha256", F.sha2("edited", 256)).drop("text", "edited"), "fingerprints")
    other = done.select(F.col("doc_id").alias("next_doc_id"), F.col("fingerprint").alias("next_fingerprint"))
    return done.join(other, "next_doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
