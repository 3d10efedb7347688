"""Token files: documents as equal-length sequences of ids with masks, in Arrow's file format.

The ids of all documents, each followed by an end id, are laid out one after
the other in ascending ``doc_id`` and cut into sequences of equal length.  A
file holds record batches with two fixed-size-list columns, ``ids`` and
``mask`` (false for the padding at the file's end), so a memory-mapped reader
gets sequence *i* without parsing or copying.

Each Spark task writes the files of one range of documents.  File names are
new for every attempt, and only files named in the committed index table
count, so a repeated task never leaves half a file in the result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.llm.bpe import WordEncoder, tokenizer_path
from tumblecash.llm.common import read_documents, shared_folder, stage, texts
from tumblecash.session import ship_package

END_ID = 2
LENGTH = 2048
BATCH_ROWS = 256


class SequenceWriter:
    """Writes a run of ids to one file as sequences of equal length."""

    def __init__(self, uri: str, length: int, dtype: str):
        import pyarrow as pa
        from pyarrow import fs

        self.length, self.dtype = length, np.dtype(dtype)
        kind = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        store, path = fs.FileSystem.from_uri(uri)
        self.sink = store.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ``ids``; returns their position in the file."""
        at = self.written + self.size
        self.waiting.append(ids.astype(self.dtype))
        self.size += len(ids)
        full = self.length * BATCH_ROWS
        if self.size >= full:  # every batch but a file's last is full, so a position tells its batch
            self._write(self.size // full * full)
        return at

    def _write(self, count: int) -> None:
        import pyarrow as pa

        flat = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        now, later = flat[:count], flat[count:]
        mask = np.ones(-(-count // self.length) * self.length, dtype=bool)
        mask[len(now) :] = False
        ids = np.zeros(len(mask), self.dtype)
        ids[: len(now)] = now
        rows = self.length * BATCH_ROWS
        for at in range(0, len(ids), rows):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[at : at + rows]), self.length) for x in (ids, mask)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.waiting, self.size, self.written = [later], len(later), self.written + len(now)

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; local files are memory-mapped."""

    def __init__(self, uri: str):
        import pyarrow as pa
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.values = -1, np.zeros(0)

    def read(self, first: int, count: int) -> np.ndarray:
        rows = self.length * BATCH_ROWS
        parts = []
        while count > 0:
            if self.at != first // rows:
                self.at = first // rows
                self.values = self.file.get_batch(self.at).column("ids").flatten().to_numpy()
            part = self.values[first % rows : first % rows + count]
            parts.append(part)
            first, count = first + len(part), count - len(part)
        return np.concatenate(parts) if parts else self.values[:0]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into token files in ``folder``.

    Returns the index: ``doc_id, file, first, n_tokens, start``, where
    ``first`` counts ids within the file and ``start`` within the corpus.  A
    null or empty text has the end id alone.  Rows that repeat a ``doc_id``
    stand one after the other.  An empty table gives an empty index.
    """
    import pyarrow as pa

    ship_package(docs.sparkSession)
    base = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = WordEncoder(tokenizer), None
        top = max(encoder.tokenizer.get_vocab_size() - 1, end_id)
        part = TaskContext.get().partitionId()
        uri = f"{base}/tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            writer = writer or SequenceWriter(uri, length, "uint16" if top < 1 << 16 else "uint32")
            first, sizes = [], []
            for text in batch.column("text"):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), dtype="<u4"), np.uint32(end_id))
                first.append(writer.add(ids))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array([part] * len(first), pa.int32()),
                "file": pa.array([uri] * len(first), pa.string()), "first": pa.array(first, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
            })
        if writer:
            writer.close()

    from tumblecash.sources import fs

    fs.mkdirs(docs.sparkSession, base)
    ordered = texts(docs).repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id")
    index = stage(ordered.mapInArrow(run, "doc_id long, part int, file string, first long, n_tokens long"), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    starts = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "file").select("doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit
    integers.
    """
    import pyarrow as pa

    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, reader = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if file != uri:
                    uri, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.read(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64()),
            })

    ordered = index.repartition("file").sortWithinPartitions("file", "first")
    return ordered.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files in the shared folder and read each one's ids back."""
    index = write_token_files(read_documents(spark, tables_dir), tokenizer_path(), shared_folder(spark, "tokens"))
    return read_token_files(index)
