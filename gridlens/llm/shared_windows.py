"""Removes word sequences that an earlier document holds, too.

Of every document, blocks of words that do not overlap are indexed, and every window of
a block's length is looked up.  A sequence that two documents share holds a whole
block of either, so each is hit.  Hits are then extended to both sides, word by word,
to all windows of full length around them, and these are compared.

Documents lie in pieces of a few megabytes.  A piece sends its distinct windows
to buckets by their hash, once however many of its documents hold them, so that a very
common line never gathers anywhere.  Only repeated windows take part in the second lookup.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.language_model import WHITE_SPACE
from gridlens.llm.storage import batch_of
from gridlens.llm.words import byte_table, mix, power_tables, runs, text_bytes, word_hashes

#: Stands for a missing id: such a document counts as later than all others.
LAST = np.iinfo(np.int64).max
_PROBES = "bucket int, piece int, windows binary, blocks binary, repeated binary"
PROBES = pa.schema([("bucket", pa.int32()), ("piece", pa.int32()), *((c, pa.binary()) for c in ("windows", "blocks", "repeated"))])
_HITS = "piece int, bucket int, hits binary"
HITS = pa.schema([("piece", pa.int32()), ("bucket", pa.int32()), ("hits", pa.binary())])
_CLAIMS = "bucket int, piece int, windows binary, first binary, last binary"
CLAIMS = pa.schema([("bucket", pa.int32()), ("piece", pa.int32()), *((c, pa.binary()) for c in ("windows", "first", "last"))])
_OWNERS = "piece int, windows binary, owners binary"
OWNERS = pa.schema([("piece", pa.int32()), ("windows", pa.binary()), ("owners", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def same_case(separators: bytes) -> np.ndarray:
    """Byte values with 0 for separators; letters keep their case."""
    table = byte_table(separators)
    table[65:91] -= 32
    return table


class Piece:
    """Hashes of the words of some documents."""

    def __init__(self, table: pa.Table):
        column = table.column("text").combine_chunks()
        values, bounds = text_bytes(column)
        case, words, sizes = same_case(WHITE_SPACE), [np.zeros(0, np.uint64)], []
        for start, end in runs(bounds):
            own = bounds[start : end + 1]
            hashes, first, _ = word_hashes(values[own[0] : own[-1]], own - own[0], case)
            words.append(hashes)
            sizes.append(np.diff(first))
        self.words, self.sizes = np.concatenate(words), np.concatenate(sizes)
        self.begins = np.cumsum(self.sizes) - self.sizes
        up, down = power_tables(len(self.words) + 1)
        self.down, self.sums = down, np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * up[: len(self.words)], out=self.sums[1:])
        self.ids = table.column("doc_id").to_numpy(zero_copy_only=False) if not table.column("doc_id").null_count else np.array([LAST if i is None else i for i in table.column("doc_id").to_pylist()])

    def windows(self, length: int) -> np.ndarray:
        """Where the windows of ``length`` words begin that lie within one document."""
        fits = np.ones(len(self.words) + 1, bool)
        ends = self.begins + self.sizes
        step = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(step, np.maximum(ends - length + 1, self.begins), 1)
        np.add.at(step, ends, -1)
        fits = np.cumsum(step) == 0
        return np.flatnonzero(fits[: len(self.words)])

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hash of each window of ``length`` words."""
        return mix((self.sums[at + length] - self.sums[at]) * self.down[at])

    def documents(self, at: np.ndarray) -> np.ndarray:
        """Row of the document that holds each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)[at]


def _split(hashes: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Stretches of ascending ``hashes`` that belong to one of ``buckets`` equal ranges each."""
    cuts = [*np.searchsorted(hashes, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)).tolist(), len(hashes)]
    return [(b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b] < cuts[b + 1]]


def _distinct(piece: Piece, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a block's length: their begins and hashes, the ascending distinct hashes, and how often each occurs."""
    at = piece.windows(block)
    hashes = piece.hashes(at, block)
    distinct, counts = np.unique(hashes, return_counts=True)
    return at, hashes, distinct, counts


def _probe(block: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct windows of a piece, whether they are blocks, and whether they repeat within the piece."""

    def run(table: pa.Table) -> pa.Table:
        piece, number = Piece(table), table.column("piece")[0].as_py()
        at, hashes, distinct, counts = _distinct(piece, block)
        indexed = np.zeros(len(distinct), bool)
        indexed[np.searchsorted(distinct, hashes[(at - piece.begins[piece.documents(at)]) % block == 0])] = True
        parts = _split(distinct, buckets)
        return pa.Table.from_batches([batch_of(PROBES, [
            [b for b, _ in parts], [number] * len(parts), [distinct[i].astype("<u4").tobytes() for _, i in parts],
            [np.packbits(indexed[i]).tobytes() for _, i in parts], [np.packbits(counts[i] > 1).tobytes() for _, i in parts],
        ])])

    return run


def _look_up(rows: pa.Table) -> pa.Table:
    """Which windows of each piece occur more than once, and at least once as an indexed block."""
    windows = [np.frombuffer(x, "<u4") for x in rows.column("windows").to_pylist()]
    bits = lambda name: np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(w)) for x, w in zip(rows.column(name).to_pylist(), windows, strict=True)])
    keys = np.concatenate(windows)
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    hit = ((sizes > 1) | np.maximum.reduceat(bits("repeated")[order], starts).astype(bool)) & np.maximum.reduceat(bits("blocks")[order], starts).astype(bool)
    hits = np.empty(len(keys), bool)
    hits[order] = np.repeat(hit, sizes)
    cuts = np.cumsum([len(w) for w in windows])[:-1]
    return pa.Table.from_batches([batch_of(HITS, [
        rows.column("piece").combine_chunks(), rows.column("bucket").combine_chunks(), [np.packbits(h).tobytes() for h in np.split(hits, cuts)],
    ])])


def _extend(length: int, block: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The full windows around the hits of a piece, each with the first and the last of its documents that hold it."""

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return CLAIMS.empty_table()
        piece, number = Piece(table), table.column("piece")[0].as_py()
        at, hashes, distinct, _ = _distinct(piece, block)
        hits = {r["bucket"]: r["hits"] for r in found.select(["bucket", "hits"]).to_pylist()}
        hit = np.concatenate([np.unpackbits(np.frombuffer(hits[b], np.uint8), count=i.stop - i.start) for b, i in _split(distinct, buckets)]).astype(bool)
        marks = np.zeros(len(piece.words) + 1, np.int64)
        marks[at + 1] = hit[np.searchsorted(distinct, hashes)]
        before = np.cumsum(marks)
        full = piece.windows(length)
        full = full[before[full + length - block + 1] > before[full]]
        hashes, owners = piece.hashes(full, length), piece.ids[piece.documents(full)]
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)
        if not len(starts):
            return CLAIMS.empty_table()
        distinct, first, last = hashes[starts], np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)
        parts = _split(distinct, buckets)
        return pa.Table.from_batches([batch_of(CLAIMS, [[b for b, _ in parts], [number] * len(parts), *([x[i].tobytes() for _, i in parts] for x in (distinct, first, last))])])

    return run


def _owners(rows: pa.Table) -> pa.Table:
    """For each piece, the windows that a later document of it repeats, with the first document of all that holds them."""
    parts = [np.frombuffer(x, "<u8") for x in rows.column("windows").to_pylist()]
    first, last = (np.frombuffer(b"".join(rows.column(c).to_pylist()), "<i8") for c in ("first", "last"))
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    owner = np.full(len(keys), LAST)
    np.minimum.at(owner, at, first)
    owner = owner[at]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    kept = [(p, o, o < l) for p, o, l in zip(parts, np.split(owner, cuts), np.split(last, cuts), strict=True)]
    return pa.Table.from_batches([batch_of(OWNERS, [rows.column("piece").combine_chunks(), [p[k].tobytes() for p, _, k in kept], [o[k].tobytes() for _, o, k in kept]])])


def _remove(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The documents of a piece without the words of windows that an earlier document holds."""

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return KEPT.empty_table()
        piece = Piece(table)
        removed = np.zeros(len(piece.words) + 1, np.int64)
        names, owners = (np.frombuffer(b"".join(found.column(c).to_pylist()), t) for c, t in (("windows", "<u8"), ("owners", "<i8")))
        if len(names):
            order = np.argsort(names)
            names, owners = names[order], owners[order]
            at = piece.windows(length)
            hashes = piece.hashes(at, length)
            place = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
            at, place = at[names[place] == hashes], place[names[place] == hashes]
            at = at[owners[place] < piece.ids[piece.documents(at)]]
            np.add.at(removed, at, 1)
            np.add.at(removed, at + length, -1)
        keep = np.cumsum(removed)[:-1] == 0
        sums = np.concatenate(([0], np.cumsum(keep)))
        left = sums[piece.begins + piece.sizes] - sums[piece.begins]
        texts = []
        for text, start, size, n in zip(table.column("text").to_pylist(), piece.begins.tolist(), piece.sizes.tolist(), left.tolist(), strict=True):
            words = (text or "").encode().split()  # between the same white space as above
            texts.append(b" ".join(words if n == size else compress(words, keep[start : start + size].tolist())).decode())
        return pa.Table.from_batches([batch_of(KEPT, [table.column("doc_id").combine_chunks(), piece.sizes, piece.sizes - left, texts])])

    return run


def remove_shared_windows(documents: DataFrame, length: int = 13, piece_bytes: int = 8 << 20, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Documents without the words that lie in a window of ``length`` words which a document of smaller ``doc_id`` holds, too.

    Words lie between white space and keep their case and marks.  Windows are judged on the
    texts as given.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces, one row per input row.  Null and empty texts have no words.  A row without
    an id counts as later than all others; rows of one id keep what only they share.
    ``piece_bytes`` and ``bucket_bytes`` bound what a task holds: so much text at a time, and
    the windows of so much text.  Windows are compared by 64-bit hashes.
    """
    block = (length + 1) // 2
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    pieces, buckets = size // piece_bytes + 1, size // bucket_bytes + 1
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(pieces)).cast("int").alias("piece"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).groupBy("piece")
    hits = texts.applyInArrow(_probe(block, buckets), _PROBES).groupBy("bucket").applyInArrow(_look_up, _HITS)
    claims = texts.cogroup(hits.groupBy("piece")).applyInArrow(_extend(length, block, buckets), _CLAIMS)
    owners = claims.groupBy("bucket").applyInArrow(_owners, _OWNERS)
    return texts.cogroup(owners.groupBy("piece")).applyInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept string")
