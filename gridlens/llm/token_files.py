"""Corpora as files of token ids, with document boundaries in Elias-Fano code."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.storage import batch_of, open_file, qualified, stored, write_file
from gridlens.llm.tokens import encoder

MAGIC = b"TOKENS01"
#: magic, bytes per id, documents without an id, smallest doc_id, then the sizes in bytes of the ids and of both sequences.
HEADER = struct.Struct("<8sQQqQQQ")


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(range / length) bits per value, with constant-time access.

    Low bits are stored as they are; the rest as a bit array in which the i-th
    one stands at (value >> low) + i.  The place of every 64th one is kept, so
    ``self[i]`` scans a bounded stretch of bits.
    """

    STEP = 64
    SIZES = struct.Struct("<QQQ")

    def __init__(self, length: int, low: int, lows: np.ndarray, highs: np.ndarray, samples: np.ndarray):
        self.length, self.low, self.lows, self.highs, self.samples = length, low, lows, highs, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        low = max(0, (top // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low)) & 1
        ones = (values >> low) + np.arange(n)
        highs = np.zeros((top >> low) + n + 1, np.uint8)
        highs[ones] = 1
        return cls(n, low, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(highs, bitorder="little"), ones[:: cls.STEP].astype("<u8"))

    def to_bytes(self) -> bytes:
        return self.SIZES.pack(self.length, self.low, len(self.highs)) + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        length, low, high_bytes = cls.SIZES.unpack_from(data)
        at = cls.SIZES.size
        samples = np.frombuffer(data, "<u8", -(-length // cls.STEP), at)
        at += 8 * len(samples)
        return cls(length, low, np.frombuffer(data, np.uint8, offset=at + high_bytes), np.frombuffer(data, np.uint8, high_bytes, at), samples)

    def _low_parts(self, start: int, end: int) -> np.ndarray:
        first, last = start * self.low, end * self.low
        bits = np.unpackbits(self.lows[first // 8 : -(-last // 8)], bitorder="little")[first % 8 :][: last - first]
        return bits.reshape(-1, self.low).astype(np.int64) @ (1 << np.arange(self.low)) if self.low else np.zeros(end - start, np.int64)

    def __getitem__(self, i: int) -> int:
        place, left = int(self.samples[i // self.STEP]), i % self.STEP
        at = place // 8
        ones = np.zeros(0, np.int64)
        while len(ones) <= left:  # ones after the sample, a stretch at a time
            stretch = np.flatnonzero(np.unpackbits(self.highs[at : at + 64], bitorder="little")) + 8 * at
            ones = np.concatenate((ones, stretch[stretch >= place]))
            at += 64
        return int((int(ones[left]) - i) << self.low) | int(self._low_parts(i, i + 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))[: self.length]
        return ((ones - np.arange(self.length)) << self.low) | self._low_parts(0, self.length)


FILES = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])


def _write(folder: str, doc_ids: list[int | None], encoded: list[bytes], width: int) -> str:
    """One file: header, ids, boundaries of documents, and their doc_ids less the smallest."""
    bounds = EliasFano.of(np.cumsum([0, *(len(x) // 4 for x in encoded)])).to_bytes()
    known = np.array([i for i in doc_ids if i is not None], np.int64)
    base = int(known[0]) if len(known) else 0
    names = EliasFano.of(known - base).to_bytes()
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes()
    head = HEADER.pack(MAGIC, width, len(doc_ids) - len(known), base, len(ids), len(bounds), len(names))
    return write_file(folder, ".tokens", iter([head, ids, bounds, names]))[0]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, ids_per_file: int = 4_000_000) -> DataFrame:
    """Encode all documents and write their ids, in ascending doc_id order, below ``folder``.

    Each document ends with ``end_id``; null and empty texts are that id alone.
    Documents without a doc_id come first, and rows of one doc_id in the order of
    their texts.  Returns the table of files: ``part`` and ``number`` give their
    order, ``documents`` and ``ids`` their contents.
    """
    folder = qualified(documents.sparkSession, folder)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def flush() -> pa.RecordBatch:
            return batch_of(FILES, [[part], [number], [_write(folder, doc_ids, encoded, width)], [len(doc_ids)], [size]])

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encode.encode(rows.column(1)), strict=True):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= ids_per_file:
                        yield flush()
                        doc_ids, encoded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield flush()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(run, "part int, number int, file string, documents long, ids long"), "token-files")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        self.data = open_file(folder, name)
        magic, self.width, self.unnamed, self.base, self.size, bounds, names = HEADER.unpack(self.data.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.data.seek(HEADER.size + self.size)
        self.bounds = EliasFano.from_bytes(self.data.read(bounds))
        self.names = EliasFano.from_bytes(self.data.read(names))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self.names.values() + self.base).tolist()

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of the file."""
        self.data.seek(HEADER.size + self.width * first)
        return np.frombuffer(self.data.read(self.width * (last - first)), f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.bounds[i], self.bounds[i + 1])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    folder = qualified(files.sparkSession, folder)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                file = TokenFile(folder, name)
                bounds, doc_ids = file.bounds.values(), file.doc_ids()
                for at in range(0, len(doc_ids), 2000):
                    own = bounds[at : at + 2001]
                    data = file.ids(int(own[0]), int(own[-1])).tobytes()
                    cuts = ((own - own[0]) * 4).tolist()
                    yield batch_of(schema, [doc_ids[at : at + 2000], own[:-1] + start, np.diff(own), [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]])

    return placed.repartition(max(files.count(), 1), "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
