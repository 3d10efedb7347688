"""Encoding, token files and their digests on made-up texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tumblecash.llm import bpe, tokenfiles
from tumblecash.llm.common import shared_folder

SCHEMA = "doc_id long, text string, score double"


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(bpe.tokenizer_path())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: blanks of all kinds, contractions, long runs, a special token, repeated passages."""
    rng = random.Random(5)
    parts = [*" \n\t'.,!stremvl09éß漢🙂\xa0　\x85́", "  ", "'s", "'re", " \n", " word", "<|endoftext|>"]
    passage = " ".join(rng.choice(["one", "two", "three", "four's"]) for _ in range(2000))
    found = ["".join(rng.choice(parts) for _ in range(n)) for n in (3, 40, 900, 9000) for _ in range(8)]
    return [None, "", " ", "a" * 20000, "漢" * 9000, passage, "Before it. " + passage, *found]


def test_ids_and_text_match_the_library(library, texts):
    encoder = bpe.ChunkEncoder(bpe.tokenizer_path())
    for text in texts[1:]:
        want = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert ids.tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_long_batches_are_handed_on_in_parts():
    rows = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (10, 0, 90, 1, 500, 3, 0)]})
    parts = [p.column("text").to_pylist() for p in bpe.slices(rows, "text", most_bytes=100)]
    assert [[len(t) for t in p] for p in parts] == [[10, 0, 90], [1], [500], [3, 0]]


def test_cuts_follow_the_content():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 123, 60_000).astype(np.uint8)
    moved = np.concatenate([data[:777], data])
    assert set((bpe.chunk_ends(data)[3:] + 777).tolist()) <= set(bpe.chunk_ends(moved).tolist())


def test_documents_are_encoded(spark, library, texts):
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in bpe.encode_documents(rows, bpe.tokenizer_path()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
    assert bpe.encode_documents(rows.limit(0), bpe.tokenizer_path()).count() == 0


def test_token_files_give_back_every_document(spark, library, texts):
    rows = spark.createDataFrame([(i * 7, t, 0.5) for i, t in enumerate(texts)], SCHEMA)
    index = tokenfiles.write_token_files(rows, bpe.tokenizer_path(), shared_folder(spark, "test"), length=16)
    start = 0
    for r, text in zip(sorted(tokenfiles.read_token_files(index).collect()), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, tokenfiles.END_ID]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    empty = tokenfiles.write_token_files(rows.limit(0), bpe.tokenizer_path(), shared_folder(spark, "test"))
    assert tokenfiles.read_token_files(empty).count() == 0


def test_sequences_have_equal_length_and_a_mask(tmp_path):
    writer = tokenfiles.SequenceWriter(f"file://{tmp_path}/a.arrow", 8, "uint16")
    assert [writer.add(np.arange(n)) for n in (5, 0, 9)] == [0, 5, 5]
    writer.close()
    reader = tokenfiles.SequenceReader(f"file://{tmp_path}/a.arrow")
    batch = reader.file.get_batch(0)
    assert batch.num_rows == 2 and sum(batch.column("mask").flatten().to_pylist()) == 14
    assert reader.read(5, 9).tolist() == list(range(9))
