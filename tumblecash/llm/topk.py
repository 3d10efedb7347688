"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is split into 1, 2, 4, ... segments.  For each segment its mean and
its deviation are kept.  The distance of two vectors is at least what the
segments' means and deviations differ by, and so their inner product is at
most the sum over segments of (means' product + deviations' product) times
the segment's length.  Coarse bounds are cheap and rule out most candidates;
the others meet finer ones, and only the survivors are compared in full.

Queries and candidates are packed into blocks of bounded size.  Every block
of queries meets every block of candidates, spread over the cluster, and each
meeting returns its k best per query, from which the k best of all are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.llm.common import stage
from tumblecash.session import ship_package
from tumblecash.sources.tables import table_path

K = 5
SCALE = 256
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# With so many meetings there is work for all tasks, and blocks of queries grow instead: each needs a copy of all candidates.
MEETINGS = 64


def usable_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.

    Leaves out vectors that are null, empty, or hold a null or non-finite
    component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(finite(v), F.lit(False)))
    return rows.where(usable).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def _segments(x: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations and lengths of ``parts`` segments of each row of ``x``."""
    edges = np.linspace(0, x.shape[1], parts + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(x, edges[:-1], axis=1) / sizes
    squares = np.add.reduceat(x * x, edges[:-1], axis=1) / sizes
    return means, np.sqrt(np.maximum(squares - means**2, 0)), sizes


def best_in_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query: query ids, candidate ids and scores.

    Ties go to the smaller id.  A candidate with the query's own id is left
    out.
    """
    order = np.argsort(c_ids, kind="stable")
    c_ids, c = c_ids[order], c[order]
    levels = [p for p in (1, 2, 4, 8, 16, 32) if p <= c.shape[1] // 2] or [1]
    own, theirs = [_segments(q, p) for p in levels], [_segments(c, p) for p in levels]
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * c.shape[1] < 2**52
    whole_q, whole_c = (q, c) if exact else (q.astype(object), c.astype(object))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i in range(len(q)):
        left = np.flatnonzero(c_ids != q_ids[i])
        least = -np.inf
        for (m, s, size), (cm, cs, _) in zip(own, theirs, strict=True):
            bound = cm[left] @ (m[i] * size) + cs[left] @ (s[i] * size)
            if least == -np.inf and len(left) > k:
                # Exact scores of the candidates with the best coarse bounds give a first threshold.
                tried = left[np.argpartition(-bound, k - 1)[: 4 * k]]
                scores = np.sort((whole_c[tried] @ whole_q[i]).astype(float))
                least = scores[-k]
            slack = 1e-9 * (1 + np.abs(bound))
            left = left[bound + slack >= least]
        scores = whole_c[left] @ whole_q[i]
        top = np.argsort(-scores, kind="stable")[:k]
        out.append((np.full(len(top), q_ids[i]), c_ids[left[top]], scores[top].astype(np.int64)))
    return tuple(np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out, strict=True) if out else ((), (), ())))


def _blocks(rows: DataFrame, size: int, total: int, seed: int) -> DataFrame:
    """Rows packed into about ``total / size`` blocks: ``block, ids, vectors``."""
    count = max(1, -(-total // size))
    number = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
    return rows.groupBy(number.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` as from :func:`usable_vectors`;
    shorter vectors count as ending in zeros.  Returns ``query_id, rank,
    vec_id, score``; fewer than ``k`` rows where there are fewer other
    vectors.  An empty table gives an empty result.
    """
    import pyarrow as pa

    spark = vectors.sparkSession
    ship_package(spark)
    vectors = stage(vectors, "vectors")
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.count(F.when(is_query, 1)).alias("queries")).first()
    width = facts["width"] or 1
    met = max(1, -(-facts["n"] // CANDIDATE_BLOCK))
    query_block = min(CANDIDATE_BLOCK, max(QUERY_BLOCK, facts["queries"] * met // MEETINGS))
    queries = _blocks(vectors.where(is_query), query_block, facts["queries"], 1)
    candidates = _blocks(vectors, CANDIDATE_BLOCK, facts["n"], 2)
    every = lambda count, size: F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-count // size)) - 1)))
    # Both sides name the meeting by its two blocks, so each meeting can run anywhere.
    left = queries.select(F.col("rows").alias("queries"), F.col("block").alias("own"), every(facts["n"], CANDIDATE_BLOCK).alias("theirs"))
    right = candidates.select("rows", F.col("block").alias("theirs"), every(facts["queries"], query_block).alias("own"))
    # Blocks are far larger than Spark estimates from the files, so neither side may be broadcast.
    pairs = left.join(right.hint("merge"), ["own", "theirs"])

    def matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        rows = column.flatten()
        vector = rows.field("vector")
        sizes = np.diff(vector.offsets.to_numpy())
        out = np.zeros((len(rows), width))
        out[np.arange(width) < sizes[:, None]] = vector.flatten().to_numpy(zero_copy_only=False)
        return rows.field("vec_id").to_numpy(zero_copy_only=False), out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                found = best_in_block(*matrix(one.column("queries")), *matrix(one.column("rows")), k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    best = pairs.select("queries", "rows").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every vector whose id is divisible by 50, among all vectors."""
    vectors = usable_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
