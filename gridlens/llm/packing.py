"""Fixed-length training sequences with little padding, by multiway number partitioning."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import batch_of
from gridlens.llm.tokens import encoder


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Partition pieces into ``windows`` groups of near-equal total length (Karmarkar-Karp differencing).

    Every piece starts as a partial partition.  The two partial partitions of
    the largest spread are merged again and again, the fullest group of one with
    the emptiest of the other, so their imbalances cancel.
    """
    heap = []
    for i, length in enumerate(lengths):
        # A partial partition lists the groups that hold pieces, fullest first; the others have total 0.
        heapq.heappush(heap, (-length, i, [(length, [i])]))
    number = len(lengths)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        # Groups of both are matched in opposite orders; groups beyond ``windows`` in all share one.
        free = windows - len(first)
        merged = first + second[:free]
        for k, (total, pieces) in enumerate(second[free:], 1):
            merged[len(first) - k] = (first[-k][0] + total, first[-k][1] + pieces)
        merged.sort(key=lambda group: -group[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, number, merged))
        number += 1
    return [pieces for _, pieces in heap[0][2]] if heap else []


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Groups of pieces of at most ``capacity`` in total: as few as fit, one more whenever one overflows."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = balanced_windows(lengths, windows)
        if all(sum(lengths[i] for i in group) <= capacity for group in groups):
            return groups
        windows += 1


PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Packer:
    """Collects the documents of one task and packs them a few hundred at a time."""

    def __init__(self, capacity: int, pieces_at_once: int, first_sequence: int):
        self.capacity, self.pieces_at_once, self.sequence = capacity, pieces_at_once, first_sequence
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.capacity):
            length = min(self.capacity, total - start)
            piece = doc_id, start, length, total, ids[4 * start : 4 * (start + length)]
            if length == self.capacity:
                self._place([piece])
            else:
                self.waiting.append(piece)
        if len(self.waiting) >= self.pieces_at_once:
            self.pack()

    def pack(self) -> None:
        for group in pack_lengths([piece[2] for piece in self.waiting], self.capacity) if self.waiting else []:
            self._place([self.waiting[i] for i in sorted(group)])
        self.waiting = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            self.rows.append((doc_id, start, length, total, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return batch_of(PIECES, list(zip(*rows, strict=True)) if rows else [[] for _ in PIECES])


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, pieces_at_once: int = 800) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` token ids.

    Every document is encoded with the tokenizer file ``tokenizer`` and ends with
    ``end_id``; null and empty texts are that id alone.  Documents longer than a
    sequence fill whole sequences first.  The remaining pieces are packed
    ``pieces_at_once`` at a time within the task that read them, so nothing is
    shuffled and a repeated task gives the same sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the
    sequence) and ``ids`` (little-endian unsigned 32-bit).
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = _Packer(capacity, pieces_at_once, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    packer.add(doc_id, ids + end)
                yield packer.batch()
        packer.pack()
        yield packer.batch()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES_DDL)
