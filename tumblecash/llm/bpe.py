"""Byte-pair encoding and decoding with content-defined chunk reuse.

Texts are cut where a rolling hash of the last bytes says so, which puts the
cuts at the same places of a passage in whatever document it stands.  Each
distinct chunk is encoded once and reused for all documents a worker sees.
A chunk encoded on its own can differ from the same text within its document
near its ends, so each join is repaired: the text around it is encoded again,
over a growing stretch, until it agrees with both neighbours.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tumblecash.llm.common import read_documents, texts
from tumblecash.session import ship_package

if TYPE_CHECKING:
    import pyarrow as pa

TOKENIZER = "byte_bpe_50k.json"

# Unicode white space, as the tokenizer's split pattern sees it.
_WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# A blank that begins a word: the tokenizer always splits before it.
_WORD_START = re.compile(f" (?=[^{_WHITE}])")
_OTHER_BLANKS = tuple(" " + c for c in _WHITE)
_WORD_START_BYTES = re.compile(rb" (?=[!-~])")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of a text, as the tokenizers library gives them, with a memory of words.

    The tokenizer never joins text across a blank that begins a word, so
    text is encoded word by word and frequent words are looked up.  Texts
    that hold one of the vocabulary's special tokens are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self._ids([text])[0]
        if text.endswith(" ") or any(b in text for b in _OTHER_BLANKS):
            first, *rest = _WORD_START.split(text)
        else:
            first, *rest = text.split(" ")
        head = self._ids([first])[0] if first else b""
        found = list(map(self.words.get, rest))
        if None in found:
            new = list({w for w, ids in zip(rest, found, strict=True) if ids is None})
            known = dict(zip(new, self._ids([" " + w for w in new]), strict=True))
            found = [known[w] if ids is None else ids for w, ids in zip(rest, found, strict=True)]
            if len(self.words) + len(new) > self.remembered:
                self.words.clear()
            self.words.update(known)
        return head + b"".join(found)


def chunk_ends(data: np.ndarray, bits: int = 11, reach: int = 32) -> np.ndarray:
    """Ends of the chunks of ``data`` (bytes): cuts where a hash of the last ``reach`` bytes has ``bits`` zero bits.

    ``reach`` is a power of two.  Chunks have about 2**bits bytes.  A cut
    moves on to the next word if one begins within ``reach`` bytes, and never
    falls inside a character of UTF-8 text.
    """
    if len(data) <= reach:
        return np.array([len(data)])
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step, factor = 1, 0xD6E8FEB86659FD93
    while step < reach:
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor = factor * factor % (1 << 64)
        step *= 2
    at = np.flatnonzero((h >> np.uint64(64 - bits)) == 0) + reach
    words = np.flatnonzero((data[:-1] == 32) & (data[1:] > 32) & (data[1:] < 127))
    if len(words):
        following = words[np.minimum(np.searchsorted(words, at), len(words) - 1)]
        at = np.unique(np.where((following >= at) & (following < at + reach), following, at))
    at = at[(at > 0) & (at < len(data))]
    return np.append(at[(data[at] & 0xC0) != 0x80], len(data))


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once, and repairs the joins."""

    def __init__(self, path: str, kept_bytes: int = 32 << 20):
        self.words = WordEncoder(path)
        self.pieces = piece_table(path)
        self.sizes = np.array([len(p) for p in self.pieces])
        self.chunks: dict[bytes, np.ndarray] = {}
        self.kept, self.kept_bytes = 0, kept_bytes

    def _chunk(self, chunk: bytes) -> np.ndarray:
        found = self.chunks.get(chunk)
        if found is None:
            found = np.frombuffer(self.words.encode(chunk.decode("utf-8")), dtype="<u4")
            if self.kept > self.kept_bytes:
                self.chunks.clear()
                self.kept = 0
            self.chunks[chunk] = found
            self.kept += len(chunk) + found.nbytes
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; equal to encoding it in one piece."""
        data = text.encode("utf-8")
        if any(s in text for s in self.words.special):
            return np.frombuffer(self.words.encode(text), dtype="<u4")
        ends = chunk_ends(np.frombuffer(data, dtype=np.uint8)).tolist()
        out: list[np.ndarray] = []
        start = 0
        for end in ends:
            ids = self._chunk(data[start:end])
            if out:
                self._join(out, ids, data, start, end)
            else:
                out.append(ids)
            start = end
        return np.concatenate(out)

    def _join(self, out: list[np.ndarray], right: np.ndarray, data: bytes, cut: int, end: int) -> None:
        """Append ``right``, the ids of data[cut:end], to ``out``, the ids of data[:cut].

        Encodes again from a word start before the cut to one after it, both
        of which the tokenizer splits at in any context.  A stretch without
        such a place is widened until it has one or reaches the text's ends.
        """
        if _WORD_START_BYTES.match(data, cut, end):
            out.append(right)
            return
        reach = 64
        while True:
            low, high = max(0, cut - reach), min(end, cut + reach)
            before, after = _last_word_start(data, low, cut), _next_word_start(data, cut, high)
            before = 0 if before is None and low == 0 else before
            after = end if after is None and high == end else after
            if before is not None and after is not None:
                break
            reach *= 4
        gone = cut - before
        while gone > 0:
            last = out.pop()
            sizes = np.cumsum(self.sizes[last[::-1]])
            if len(last) and sizes[-1] > gone:
                out.append(last[: len(last) - int(np.searchsorted(sizes, gone)) - 1])
                break
            gone -= int(sizes[-1]) if len(last) else 0
        out.append(np.frombuffer(self.words.encode(data[before:after].decode("utf-8")), dtype="<u4"))
        out.append(right[int(np.searchsorted(np.cumsum(self.sizes[right]), after - cut)) + 1 :])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


def _next_word_start(data: bytes, low: int, high: int) -> int | None:
    found = _WORD_START_BYTES.search(data, low, high)
    return found.start() if found else None


def _last_word_start(data: bytes, low: int, high: int) -> int | None:
    found = None
    for found in _WORD_START_BYTES.finditer(data, low, high):
        pass
    return found.start() if found else None


def piece_table(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary file."""
    import json

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and
    # the others, in order, as the characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    pieces = {i: bytes([of[c] for c in piece]) for piece, i in spec["model"]["vocab"].items() if all(c in of for c in piece)}
    pieces |= {t["id"]: t["content"].encode("utf-8") for t in spec["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts in ``column`` have at most ``most_bytes`` together, or are one text.

    What is made of a part is handed on before the next one, so a worker's
    memory does not grow with the number of rows that Spark puts in a batch.
    """
    import pyarrow.compute as pc

    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if row > start and size + length > most_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode each text and decode it again.

    Returns ``doc_id``, ``n_tokens``, and the SHA-256 of the ids (as
    little-endian unsigned 32-bit integers) and of the decoded text; with
    ``keep_ids`` also the ids and the decoded text.  A null text counts as
    empty and has no ids.  Repeated rows are encoded like any others.
    """
    import pyarrow as pa

    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                rows: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "ids": [], "decoded": []}
                for text in part.column("text"):
                    ids = encoder.encode(text.as_py())
                    decoded = encoder.decode(ids)
                    rows["n_tokens"].append(len(ids))
                    rows["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                    rows["decoded_sha256"].append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
                    if keep_ids:
                        rows["ids"].append(ids.astype(np.int32))
                        rows["decoded"].append(decoded)
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(rows["n_tokens"], pa.int64())}
                columns |= {k: pa.array(rows[k], pa.string()) for k in ("ids_sha256", "decoded_sha256")}
                if keep_ids:
                    columns |= {"ids": pa.array(rows["ids"], pa.list_(pa.int32())), "decoded": pa.array(rows["decoded"], pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts(docs).mapInArrow(run, schema + (", ids array<int>, decoded string" if keep_ids else ""))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(read_documents(spark, tables_dir), tokenizer_path())
