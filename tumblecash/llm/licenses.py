"""Licence notices in documents, as an exact set-similarity join with known notices.

Two things are found in each text:

* exact phrases (``PHRASES``), wherever their words stand consecutively;
* blocks of consecutive words that hold at least ``CONTAINMENT`` of a notice's
  words in any order (``NOTICES``), so reworded notices count as well.  A block
  is ``STRETCH`` times as long as the notice.  Line breaks play no part, so a
  notice may be wrapped over any number of lines.

The second is a similarity join of text blocks with the notices.  Words are
ordered by how many documents of the corpus hold them, rarest first.  A block
that contains enough of a notice must hold one of the notice's few rarest
words (prefix filter), and enough of its words must stand around that one.
Only the blocks that pass are compared in full, so the result is exact.

The notices are a fixed short list, so they travel inside the plan; nothing
is shuffled but the word counts.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.llm.common import let, read_documents, texts

# Phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Words of known notices and their labels.
NOTICES = {
    "this work is licensed under the gnu general public license version": "gpl",
    "gnu lesser general public license as published by the free software foundation": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

CONTAINMENT = 0.9
STRETCH = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def word_order(docs: DataFrame, notices: dict[str, str] = NOTICES) -> dict[str, int]:
    """The notices' words, ranked by the number of documents that hold them, rarest first.

    All documents are counted.  The result has one entry for each word of
    the notices.
    """
    vocabulary = sorted({w for notice in notices for w in notice.split()})
    held = F.explode(F.array_intersect(words_of(F.col("text")), _strings(vocabulary)))
    counts = {r["word"]: r["count"] for r in texts(docs).select(held.alias("word")).groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def _phrase_places(words: Column) -> Column:
    """One (start, label) for each place where a phrase's words stand consecutively."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def stands(i: Column) -> Column:
            same = [F.get(words, i - 1 + k) == F.lit(part) for k, part in enumerate(parts)]
            return F.coalesce(reduce(and_, same), F.lit(False))

        starts = F.filter(F.sequence(F.lit(1), F.size(words)), stands)
        found = F.transform(starts, lambda i: F.struct((i - 1).cast("long").alias("start"), F.lit(label).alias("label")))
        return F.when(F.array_contains(words, parts[-1]), found)

    found = [places(phrase, label) for phrase, label in PHRASES.items()]
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    return F.concat(*[F.coalesce(f, none) for f in found])


def _notice_matches(text: Column, words: Column, order: dict[str, int], notices: dict[str, str], containment: float) -> Column:
    """One (label, share) for each notice of which a block holds ``containment``; the share is the best block's."""
    own = {n: sorted(set(n.split()), key=order.__getitem__) for n in notices}
    need = {n: math.ceil(containment * len(own[n])) for n in notices}
    prefix = {n: own[n][: len(own[n]) - need[n] + 1] for n in notices}
    rarest = sorted({w for words in prefix.values() for w in words})
    may_match = r"(?i)(?<![a-z0-9])(?:" + "|".join(rarest) + r")(?![a-z0-9])"

    def most_shared(notice: str, hits: Column) -> Column:
        """The most words of ``notice`` in a block around one of ``hits``; null if too few stand near any."""
        length = STRETCH * len(notice.split())
        shared = lambda block: F.size(F.array_intersect(block, _strings(own[notice])))

        def best(near: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda k: shared(F.slice(near, k, length)))
            return F.when(shared(near) >= need[notice], F.array_max(blocks))

        around = lambda i: F.slice(words, F.greatest(i - length + 2, F.lit(1)), 2 * length - 1)
        of_notice = F.filter(hits, lambda i: F.get(words, i).isin(prefix[notice]))
        return F.array_max(F.transform(of_notice, lambda i: let(around(i), best)))

    def matches(hits: Column) -> Column:
        share = lambda n: most_shared(n, hits) / F.lit(float(len(own[n])))
        each = [F.struct(F.lit(label).alias("label"), share(n).alias("share"), F.lit(need[n] / len(own[n])).alias("least")) for n, label in notices.items()]
        met = F.filter(F.array(*each), lambda m: m["share"] >= m["least"])
        return F.transform(met, lambda m: F.struct(m["label"].alias("label"), m["share"].alias("share")))

    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rarest), i)), lambda i: i.isNotNull())
    none = F.array().cast("array<struct<label:string,share:double>>")
    return F.coalesce(F.when(text.rlike(may_match), let(hits, matches)), none)


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Licence phrases and notices of each document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (an array of start word and
    label) and ``notices`` (an array of label and share of the notice's words
    found in one block).  A null or empty text has no words and no matches.  Equal rows give equal results; columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    order = word_order(docs, notices)
    per_text = let(
        words_of(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _phrase_places(words).alias("phrases"),
            _notice_matches(F.col("text"), words, order, notices, containment).alias("notices"),
        ),
    )
    return texts(docs).select("doc_id", per_text.alias("found")).select("doc_id", "found.n_words", "found.phrases", "found.notices")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: word count, phrase places, labels and a score.

    ``score`` is 1 where a phrase stands, else the largest share of a
    notice's words that one block holds, else 0.
    """
    found = scan_licenses(read_documents(spark, tables_dir))
    starts = F.transform("phrases", lambda p: p["start"])
    labels = F.transform("phrases", lambda p: p["label"])
    more = F.transform("notices", lambda n: n["label"])
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, more)).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)))
        .alias("score"),
    )
