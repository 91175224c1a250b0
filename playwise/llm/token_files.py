"""Token-id files: a corpus as ids in Simple-8b coded shards, in doc_id order.

A shard holds one range of documents:

* blocks of up to BLOCK ids: the number of ids, words and escaped values (three
  64-bit integers), the words, the escaped values;
* the index: doc_id, "doc_id is null" and number of ids per document, then the byte
  offset of every block;
* the numbers of documents and blocks and the magic bytes.

Each task writes the shard of its range and streams through it, so memory does not
depend on the shard's size. A repeated task writes a new file; the manifest, written
by Spark when all tasks have ended, names the files that count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import documents, saved, tokenizer_file, whole
from .simple8b import decode, encode
from .tokenize import text_encoder

MAGIC = b"IDS8B\x00\x01\x00"
BLOCK = 1 << 18
END = 1


class ShardWriter:
    def __init__(self, path: str):
        files, name = arrow_fs.FileSystem.from_uri(path)
        self.out = files.open_output_stream(name)
        self.offsets: list[int] = []
        self.ids, self.lengths, self.pending = [], [], bytearray()
        self.position = self.total = 0

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.position += len(data)

    def _block(self, data: bytes) -> None:
        values = np.frombuffer(data, "<u4")
        words, escaped = encode(values)
        self.offsets.append(self.position)
        self._write(np.array([len(values), len(words), len(escaped)], "<i8").tobytes())
        self._write(words.tobytes())
        self._write(escaped.tobytes())

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.total += len(ids) // 4
        self.pending += ids
        while len(self.pending) >= 4 * BLOCK:
            self._block(bytes(self.pending[:4 * BLOCK]))
            del self.pending[:4 * BLOCK]

    def close(self) -> None:
        if self.pending:
            self._block(bytes(self.pending))
        self._write(np.array([i or 0 for i in self.ids], "<i8").tobytes())
        self._write(np.array([i is None for i in self.ids], "u1").tobytes())
        self._write(np.array(self.lengths, "<i8").tobytes())
        self._write(np.array(self.offsets, "<i8").tobytes())
        self._write(np.array([len(self.ids), len(self.offsets)], "<i8").tobytes() + MAGIC)
        self.out.close()


def read_shard(path: str) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before the document in this shard, its ids) in file order."""
    files, name = arrow_fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as data:
        tail = data.read_at(24, data.size() - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{path} is not a token-id shard")
        docs, blocks = np.frombuffer(tail[:16], "<i8").tolist()
        index = data.read_at(17 * docs + 8 * blocks, data.size() - 24 - 17 * docs - 8 * blocks)
        ids = np.frombuffer(index, "<i8", docs).tolist()
        null = np.frombuffer(index, "u1", docs, 8 * docs).tolist()
        lengths = np.frombuffer(index, "<i8", docs, 9 * docs).tolist()
        offsets = iter(np.frombuffer(index, "<i8", blocks, 17 * docs).tolist())
        buffer, start = bytearray(), 0
        for doc_id, is_null, n in zip(ids, null, lengths):
            while len(buffer) < 4 * n:
                at = next(offsets)
                values, words, escaped = np.frombuffer(data.read_at(24, at), "<i8").tolist()
                coded = np.frombuffer(data.read_at(8 * (words + escaped), at + 24), "<u8")
                buffer += decode(coded[:words], coded[words:], values).astype("<u4").tobytes()
            yield None if is_null else doc_id, start, bytes(buffer[:4 * n])
            del buffer[:4 * n]
            start += n


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with the vocabulary file ``tokenizer``, append END
    to every document and write the shards into the folder ``path``.

    Returns the manifest: file, start (ids in the shards before it), n_tokens, n_docs.
    A null text is empty; null doc_ids come first; rows that repeat a doc_id follow
    each other in text order. ``path`` must be a folder that all executors reach.
    """
    spark = docs.sparkSession

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part = text_encoder(tokenizer), None, TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and batch.num_rows:
                file = f"{path}/ids-{part:06d}-{uuid.uuid4().hex[:8]}.s8b"
                writer = ShardWriter(file)
            for begin in range(0, batch.num_rows, 500):
                some = batch.slice(begin, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.ids(some.column(1).to_pylist(), END)):
                    writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [file], "n_tokens": [writer.total],
                                              "n_docs": [len(writer.ids)]})

    create_folder(spark, path)
    order = ["doc_id", F.xxhash64("text"), "text"]
    rows = docs.select("doc_id", whole().alias("text"))
    written = saved(rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(
        shard, "part long, file string, n_tokens long, n_docs long"), "token-shards")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written.select("file", F.coalesce(before, F.lit(0)).alias("start"), "n_tokens", "n_docs")


def create_folder(spark: SparkSession, path: str) -> None:
    """Make the folder with Spark's own file access, before tasks write into it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of the shards in ``manifest``: doc_id, start (ids of all documents
    before it), n_tokens, ids (little-endian unsigned 32-bit integers)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                out, size = [], 0
                for doc_id, before, ids in read_shard(file):
                    out.append((doc_id, start + before, len(ids) // 4, ids))
                    size += len(ids)
                    if size > 1 << 24:
                        yield record(out)
                        out, size = [], 0
                if out:
                    yield record(out)

    def record(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                          ["doc_id", "start", "n_tokens", "ids"])

    files = manifest.select("file", "start")
    # A stated number: Spark would put the few rows of the manifest into one task.
    return files.repartition(max(files.count(), 1), "file").mapInArrow(rows, "doc_id long, start long, n_tokens long, ids binary")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all ``documents`` as token-id files and describe each document as read back."""
    path = scratch_path(spark, "token-files")
    manifest = write_token_files(documents(spark, folder), tokenizer or tokenizer_file("word_bpe_49k.json"), path)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
