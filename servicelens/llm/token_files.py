"""Token ids of documents in seekable Zstandard files.

A file is a row of independent Zstandard frames, one for each document, followed by two skippable frames that plain
Zstandard tools pass over:

- the directory: partition and file number, bytes an id takes (2 or 4), number of documents, their ids and
  whether an id is null;
- the seek table of Zstandard's seekable format: compressed size, decompressed size and checksum (lower 32 bits of
  the XXH64 of the decompressed bytes) of each frame, their number, and the format's closing mark.

A reader starts at the end, finds a document in the directory and decompresses its frame alone.

Spark's text writer stores each file as one row with the closing mark as its line separator.  Its committer thus
works on every file system Spark can write to, and retried tasks leave no partial files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.llm.encoding import text_encoder
from servicelens.session import checkpointed

CLOSING_MARK = b"\xb1\xea\x92\x8f"
_DIRECTORY, _SEEK_TABLE, _CHECKSUMS = 0x184D2A5D, 0x184D2A5E, 0x80


def write_token_files(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, file_bytes: int = 16 << 20, level: int = 3) -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, to files under ``path``.

    Documents stand in ascending order of their id, null ids first, rows with equal ids ordered by a hash of their
    text.  A null text counts as empty.  A file is closed once its frames have ``file_bytes``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        compressor = zstandard.ZstdCompressor(level=level)
        part, number, file = TaskContext.get().partitionId(), 0, _File(width)
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                file.add(doc_id, np.append(tokens, np.uint32(end_id)).astype(f"<u{width}").tobytes(), compressor)
                if file.size >= file_bytes:
                    yield file.closed(part, number)
                    number, file = number + 1, _File(width)
        if file.ids:
            yield file.closed(part, number)

    text = F.col(f"`{text_col}`")
    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text")).repartitionByRange(
        *order).sortWithinPartitions(*order)
    rows.mapInArrow(run, "file binary").select(F.col("file").cast("string").alias("value")).write.option(
        "maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option(
        "lineSep", CLOSING_MARK.decode("latin-1")).text(path)


class _File:
    def __init__(self, width: int):
        self.width, self.size = width, 0
        self.ids: list[int | None] = []
        self.frames: list[bytes] = []
        self.table: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, data: bytes, compressor: zstandard.ZstdCompressor) -> None:
        frame = compressor.compress(data)
        self.ids.append(doc_id)
        self.frames.append(frame)
        self.table.append((len(frame), len(data), _checksum(data)))
        self.size += len(frame)

    def closed(self, part: int, number: int) -> pa.RecordBatch:
        """The file up to its closing mark."""
        n = len(self.ids)
        directory = struct.pack("<IIII", part, number, self.width, n)
        directory += np.array([i or 0 for i in self.ids], dtype="<i8").tobytes()
        directory += bytes(i is None for i in self.ids)
        directory = struct.pack("<II", _DIRECTORY, len(directory)) + directory
        table = np.array([*self.table, (len(directory), 0, _checksum(b""))], dtype="<u4").tobytes()
        table += struct.pack("<IB", n + 1, _CHECKSUMS)
        head = struct.pack("<II", _SEEK_TABLE, len(table) + len(CLOSING_MARK))
        return pa.RecordBatch.from_arrays([pa.array([b"".join([*self.frames, directory, head, table])], pa.binary())],
                                          names=["file"])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


@dataclass
class TokenFile:
    """The directory and seek table of one file's content; frames are decompressed when asked for."""

    content: bytes | memoryview

    def __post_init__(self) -> None:
        content = self.content
        count, flags = struct.unpack_from("<IB", content, len(content) - 9)
        if bytes(content[-4:]) != CLOSING_MARK or flags != _CHECKSUMS:
            raise ValueError("not a seekable Zstandard file with checksums")
        table = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(-1, 3)
        self.sizes, self.checksums = table[:, 1], table[:, 2]
        self.offsets = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        at = int(self.offsets[count - 1]) + 8
        self.part, self.number, self.width, n = struct.unpack_from("<IIII", content, at)
        ids = np.frombuffer(content, "<i8", n, at + 16).tolist()
        null = content[at + 16 + 8 * n:at + 16 + 9 * n]
        self.ids = [None if x else i for i, x in zip(ids, null)]
        self.lengths = (self.sizes[:n] // self.width).astype(np.int64)

    def tokens(self, index: int) -> np.ndarray:
        """Ids of the document at ``index``, checked against the frame's checksum."""
        frame = self.content[self.offsets[index]:self.offsets[index + 1]]
        data = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self.sizes[index]))
        if _checksum(data) != self.checksums[index]:
            raise ValueError(f"document {self.ids[index]}: its frame doesn't match the checksum")
        return np.frombuffer(data, dtype=f"<u{self.width}").astype("<u4")


def _contents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, tokens) of all documents, or of those in ``doc_ids``; only their frames are decompressed."""
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _files(batches):
            for i, doc_id in enumerate(file.ids):
                if wanted is None or doc_id in wanted:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([file.tokens(i).tolist()], pa.list_(pa.int64()))],
                        names=["doc_id", "tokens"])

    return _contents(spark, path).mapInArrow(run, "doc_id long, tokens array<long>")


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFile]:
    for batch in batches:
        for value in batch.column(0):
            yield TokenFile(memoryview(value.as_buffer()))


def token_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files under ``path``.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _files(batches):
            n = len(file.ids)
            crc = [zlib.crc32(file.tokens(i).tobytes()) for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, file.part), pa.int64()), pa.array(np.full(n, file.number), pa.int64()),
                 pa.array(file.ids, pa.int64()), pa.array(np.cumsum(file.lengths) - file.lengths, pa.int64()),
                 pa.array(file.lengths, pa.int64()), pa.array(crc, pa.int64())],
                names=["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = checkpointed(_contents(spark, path).mapInArrow(
        run, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"))
    # One row for each file.
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part", "number")) - F.col("n")
    starts = files.select("part", "number", before.alias("before"))
    return rows.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
