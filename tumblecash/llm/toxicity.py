"""Toxicity of documents by compression distance.

Two zstandard dictionaries are made from labelled texts.  Both hold the same
stretch of ordinary text; the toxic one ends in the segments that stand in
toxic texts far more often than in ordinary ones, the ordinary one in as many
neutral bytes.  Each window of a text is compressed with both.  Where the
toxic dictionary gives a shorter result, the window resembles toxic text.  A
logistic curve, fitted to texts scored with dictionaries that have not seen them,
turns the differences of a text's windows into a probability.

Whole texts are scored.  Labels are used for fitting only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tumblecash.llm.common import read_documents, stage, texts
from tumblecash.session import ship_package
from tumblecash.sources.tables import table_path

WINDOW = 96
LEVEL = 9
FOLDS = 5


@dataclass(frozen=True)
class Model:
    """Both dictionaries, the bytes that neighbouring windows share, and the calibration of the window differences."""

    toxic: bytes
    ordinary: bytes
    overlap: int
    center: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float


def windows(data: bytes, overlap: int) -> list[bytes]:
    """Windows over all of ``data``, each sharing ``overlap`` bytes with the next; the last one ends where ``data`` ends."""
    last = max(0, len(data) - WINDOW)
    return [data[i : i + WINDOW] for i in (*range(0, last, WINDOW - overlap), last)]


def excerpt(text: str) -> tuple[str, str]:
    """All of a text that the dictionaries are made from: its opening, and its different words, each cut to 16 characters.

    The words have the same segments as the whole text.
    """
    return text[:400], " ".join(sorted({w[:16] for w in text.split() if len(w) >= 4}))


def _segments(text: str) -> set[str]:
    """Word beginnings of 4 to 16 characters."""
    return {w[:n] for w in set(text.split()) for n in range(4, min(len(w), 16) + 1)}


def _telling(own: list[str], other: list[str], ratio: float, enough: int = 3) -> list[str]:
    """Segments that stand ``ratio`` times as often in ``own`` as in ``other``, best first.

    A text that already holds ``enough`` chosen segments no longer speaks for
    further ones.  So groups of copies do not bring in whatever else they
    share.
    """
    holders: dict[str, list[int]] = {}
    for i, text in enumerate(own):
        for s in _segments(text):
            holders.setdefault(s, []).append(i)
    least = max(3, len(own) // 100)
    holders = {s: texts for s, texts in holders.items() if len(texts) >= least}
    beside = Counter(s for text in other for s in _segments(text) if s in holders)
    times = {s: (len(at) / len(own)) / ((beside[s] + 1) / max(1, len(other))) for s, at in holders.items()}
    worth = {s: len(holders[s]) * math.log(t) for s, t in times.items() if t >= ratio}
    out: list[str] = []
    held = [0] * len(own)
    for s in sorted(worth, key=lambda s: (-worth[s], -len(s), s)):
        open_texts = [i for i in holders[s] if held[i] < enough]
        if len(open_texts) >= least and not any(s in o or o in s for o in out):
            out.append(s)
            for i in holders[s]:
                held[i] += 1
    return out


class Scorer:
    def __init__(self, toxic: bytes, ordinary: bytes, overlap: int):
        import zstandard as z

        def compressor(content: bytes):
            entries = z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)
            entries.precompute_compress(level=LEVEL)
            return z.ZstdCompressor(level=LEVEL, dict_data=entries, write_content_size=False, write_checksum=False, write_dict_id=False)

        self.toxic, self.ordinary, self.overlap = compressor(toxic), compressor(ordinary), overlap

    def features(self, text: str) -> np.ndarray:
        """What the windows' length differences (ordinary less toxic) look like."""
        data = text.encode("utf-8", "replace")
        a, b = self.ordinary.compress, self.toxic.compress
        d = np.array([len(a(w)) - len(b(w)) for w in windows(data, self.overlap)], dtype=float)
        top = np.sort(d)[-3:]
        return np.array([top[-1], top.mean(), d.mean(), (d > 1).mean(), (d > 2).sum() / math.sqrt(len(d)), math.sqrt((np.maximum(d, 0) ** 2).mean())])


def dictionaries(sample: list[tuple[tuple[str, str], int]], base_bytes: int = 32_000, ratio: float = 12.0) -> tuple[bytes, bytes, int]:
    """Contents of the toxic and the ordinary dictionary from excerpts and labels, and the length of the longest telling segment."""
    toxic, ordinary = ([t for t, y in sample if bool(y) == kind] for kind in (True, False))
    marks = _telling([words for _, words in toxic], [words for _, words in ordinary], ratio) if toxic else []
    ending = (" " + " ".join(reversed(marks)) + " ").encode("utf-8", "replace")
    base = " ".join(opening for opening, _ in ordinary).encode("utf-8", "replace")[:base_bytes]
    return base + ending, base + b"\n" * len(ending), max((len(m.encode("utf-8", "replace")) for m in marks), default=0)


def calibrated(contents: tuple[bytes, bytes, int], x: list[np.ndarray], y: list[float]) -> Model:
    """The model with these dictionaries and a logistic curve through features ``x`` and labels ``y``."""
    x, y = np.array(x).reshape(-1, 6), np.array(y, dtype=float)
    center, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(6), np.ones(6))
    z = np.column_stack([(x - center) / scale, np.ones(len(x))])
    w = np.zeros(7)
    for _ in range(30):  # Newton's method, with a small ridge
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z.T * (p * (1 - p))) @ z + 0.1 * np.eye(7), z.T @ (y - p) - 0.1 * w)
    return Model(*contents, tuple(center), tuple(scale), tuple(w[:-1]), float(w[-1]))


def fit(sample: list[tuple[str, int]], base_bytes: int = 32_000, ratio: float = 12.0) -> Model:
    """Dictionaries from all of ``sample`` (text, label); calibration by halves.

    For the calibration, each half is scored with dictionaries made from the
    other, as new texts will be.  Without texts of both kinds every score is
    the share of toxic labels.
    """
    known = [(excerpt(t), y) for t, y in sample]
    x, y = [], []
    for half in (0, 1):
        scorer = Scorer(*dictionaries(known[1 - half :: 2], base_bytes, ratio))
        x += [scorer.features(t) for t, _ in sample[half::2]]
        y += [float(v) for _, v in sample[half::2]]
    return calibrated(dictionaries(known, base_bytes, ratio), x, y)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; their labels are never used for fitting."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def fit_from_labels(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> Model:
    """Fit as ``fit`` does, on at most ``2 * per_label`` labelled texts of any length.

    The texts are drawn by a hash of ``doc_id``; held-out documents, null
    labels and null texts take no part.  Both labels keep their true
    proportion in the calibration.  Tasks read the texts; only excerpts for
    the dictionaries and six features of each text reach the driver.
    """
    import pyarrow as pa

    ship_package(docs.sparkSession)
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    place = F.xxhash64("doc_id").alias("place")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(2 * per_label).select("doc_id", "toxic", place)
    sample = stage(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("place", "toxic", "text"), "labelled")

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [excerpt(t.as_py()) for t in batch.column("text")]
            columns = [batch.column("place"), batch.column("toxic"), *(pa.array([p[i] for p in parts], pa.string()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "toxic", "opening", "words"])

    rows = sorted(map(tuple, sample.mapInArrow(excerpts, "place long, toxic int, opening string, words string").collect()))
    halves = [[((opening, words), y) for at, y, opening, words in rows if at % 2 == half] for half in (0, 1)]
    contents = [dictionaries(halves[1 - half]) for half in (0, 1)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = [Scorer(*c) for c in contents]
        for batch in batches:
            x = [scorers[at.as_py() % 2].features(t.as_py()).tolist() for at, t in zip(batch.column("place"), batch.column("text"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("toxic"), pa.array(x, pa.list_(pa.float64()))], names=["place", "toxic", "x"])

    scored = sorted(map(tuple, sample.mapInArrow(features, "place long, toxic int, x array<double>").collect()))
    return calibrated(dictionaries([((opening, words), y) for _, y, opening, words in rows]), [x for _, _, x in scored], [y for _, y, _ in scored])


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``name``, the score (0 to 1) of column ``text``.

    A column called ``name`` is replaced.  A null text counts as empty; an
    empty text gets the score of a text without any toxic window.  Equal
    texts get equal scores.
    """
    import pyarrow as pa

    docs = docs.drop(name)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.toxic, model.ordinary, model.overlap)
        for batch in batches:
            x = np.array([scorer.features(t.as_py() or "") for t in batch.column("text")]).reshape(-1, len(model.center))
            odds = (x - np.array(model.center)) / np.array(model.scale) @ np.array(model.weights) + model.bias
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.5."""
    docs = read_documents(spark, tables_dir)
    model = fit_from_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = with_toxicity(texts(docs), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
