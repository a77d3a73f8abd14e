"""Long byte strings that occur more than once, found by merging Burrows-Wheeler transforms.

A string can only repeat where its fingerprint does.  Each window of ``length``
bytes is assigned to the place in it whose 64-byte gram has the smallest hash;
equal windows choose the same place.  Windows in a row that share a place form a
segment, and only segments whose gram occurs again are compared.  Equal segments
are counted, not compared; of each different one, a single copy is gathered with
those of its gram, and their transforms are merged.  Where a gram has too many
different segments for one task, the hashes of their windows are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import Mapper, batch_of, grouped, stored
from gridlens.llm.words import mix, power_tables, runs, text_bytes

GRAM = 64
#: The merge reads strings in steps of this many bytes; it divides the length of windows.
STEP = 50


def _gram_hashes(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``starts`` to ``ends``, from running sums of a polynomial."""
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return sums, down


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from minima of blocks to the left and right."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(values: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rows, first and last window starts (within the row), gram hashes and content hashes of all segments."""
    if len(values) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums, down = _running_sums(values)
    at = np.arange(len(values) - GRAM + 1)
    grams = _gram_hashes(sums, down, at, at + GRAM)
    chosen = _window_minima((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - GRAM + 1)
    place = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(bounds, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + length <= bounds[row + 1]
    place[~inside] = -1
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (row[1:] != row[:-1]))))
    last = np.concatenate((first[1:], [len(place)])) - 1
    keep = place[first] >= 0
    first, last = first[keep], last[keep]
    return row[first], first - bounds[row[first]], last - bounds[row[first]], grams[place[first]], _gram_hashes(sums, down, first, last + length)


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Stable sort order of 32-bit numbers, by two radix passes."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")]


def repeated_starts(texts: list[bytes], length: int, shards: int = 4) -> list[np.ndarray]:
    """For each text, the starts of ``length``-byte strings that start at another place, too.

    Texts are dealt to shards.  Each shard's suffixes are sorted and their
    Burrows-Wheeler transform taken, in symbols of ``STEP`` bytes.  The transforms
    are merged without sorting all suffixes together: an interleaving that is right
    for the first h symbols is turned into one for h + 1 by moving every entry to
    its preceding symbol's place, in order.  Entries that still share a block after
    ``length / STEP`` rounds begin with equal strings.
    """
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(joined)) - begin[owner]
    full = np.flatnonzero(offset + STEP < sizes[owner])
    sums, down = _running_sums(joined)
    symbol = np.zeros(len(joined), np.int64)  # 0 ends a text
    symbol[full] = np.unique(_gram_hashes(sums, down, full, full + STEP), return_inverse=True)[1] + 1
    before, shard, suffixes = [], [], []
    for number in range(shards):
        own = np.flatnonzero(owner % shards == number)
        rank = symbol[own]
        local = np.full(len(joined), -1)
        local[own] = np.arange(len(own))
        reach = STEP
        while reach < length:  # rank by twice as many symbols each time
            ahead = np.minimum(own + reach, len(joined) - 1)
            follows = np.where((offset[own] + reach < sizes[owner[own]]), rank[local[ahead]] + 1, 0)
            rank = np.unique(rank * (len(joined) + 2) + follows, return_inverse=True)[1]
            reach *= 2
        order = own[np.argsort(rank, kind="stable")]
        suffixes.append(order)
        before.append(np.where(offset[order] >= STEP, symbol[order - STEP], 0))
        shard.append(np.full(len(order), number, np.uint8))
    mixed, block = np.concatenate(shard), np.zeros(len(joined), np.int64)
    before = np.concatenate(before)
    for _ in range(length // STEP):
        preceding = np.empty(len(joined), np.int64)
        preceding[np.argsort(mixed, kind="stable")] = before  # each shard's transform, in the order of the interleaving
        order = _stable_order(preceding)
        mixed, preceding, block = mixed[order], preceding[order], block[order]
        new = (preceding[1:] != preceding[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate(([0], np.cumsum(new)))
    place = np.empty(len(joined), np.int64)
    place[np.argsort(mixed, kind="stable")] = np.concatenate(suffixes)
    whole = offset[place] + length < sizes[owner[place]]
    counts = np.bincount(block[whole], minlength=len(joined))
    found = np.sort(place[whole & (counts[block] > 1)])
    cuts = np.searchsorted(found, np.append(begin, len(joined)))
    return [found[a:b] - start for a, b, start in zip(cuts[:-1], cuts[1:], begin, strict=True)]


SEGMENTS = pa.schema([("row", pa.binary()), ("gram", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
COPIES = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("bytes", pa.binary())])
SPANS = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _find_segments(length: int) -> Mapper:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("row")
            values, bounds = text_bytes(batch.column("text"))
            for start, end in runs(bounds):
                own = bounds[start : end + 1]
                row, first, last, gram, content = segments(values[own[0] : own[-1]], own - own[0], length)
                yield batch_of(SEGMENTS, [names.take(pa.array(row + start)), gram.view(np.int64), content.view(np.int64), first.astype(np.int32), last.astype(np.int32)])

    return run


def _cut_out(length: int) -> Mapper:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                data = text.encode()
                for part in wanted:
                    out[0].append(part["gram"])
                    out[1].append(part["content"])
                    out[2].append(data[part["first"] : part["last"] + length])
            yield batch_of(COPIES, out)

    return run


def _merge(length: int, bytes_at_once: int) -> Mapper:
    """Repeated spans of the segments of each gram; many small groups are merged in one go."""

    def spans(waiting: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        out: list[list] = [[], [], [], []]
        for (gram, content, _), starts in zip(waiting, repeated_starts([w[2] for w in waiting], length), strict=True):
            if len(starts):
                cuts = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.concatenate(([0], cuts + 1))].tolist(), starts[np.concatenate((cuts, [-1]))].tolist(), strict=True):
                    for column, value in zip(out, (gram, content, a, b), strict=True):
                        column.append(value)
        return batch_of(SPANS, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for group in grouped(batches, "gram"):
            own = dict(zip(group.column("content").to_pylist(), group.column("bytes").to_pylist(), strict=True))
            gram = group.column("gram")[0].as_py()
            waiting += [(gram, content, data) for content, data in own.items()]
            size += sum(map(len, own.values()))
            if size >= bytes_at_once:
                yield spans(waiting)
                waiting, size = [], 0
        if waiting:
            yield spans(waiting)

    return run


WINDOWS = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("at", pa.int32()), ("window", pa.int64())])


def _hash_windows(length: int) -> Mapper:
    """Hash of every window of the wanted segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cut_out(length)(batches):
            values, bounds = np.frombuffer(b"".join(part.column("bytes").to_pylist()), np.uint8), np.cumsum([0, *map(len, part.column("bytes").to_pylist())])
            for start, end in runs(bounds):
                own = bounds[start : end + 1] - bounds[start]
                sums, down = _running_sums(values[bounds[start] : bounds[end]])
                counts = np.diff(own) - length + 1
                row = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
                first = own[row] + at
                yield batch_of(WINDOWS, [
                    part.column("gram").take(pa.array(row + start)), part.column("content").take(pa.array(row + start)),
                    at.astype(np.int32), _gram_hashes(sums, down, first, first + length).view(np.int64),
                ])

    return run


def _count_windows(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated spans of segments, from the windows that several of them hold; no task needs all segments of a gram."""
    windows = stored(
        texts.join(wanted, "row").select("text", "wanted").mapInArrow(_hash_windows(length), "gram long, content long, at int, window long"), "windows"
    )
    repeated = stored(windows.groupBy("window").agg(F.count("*").alias("uses")).where("uses > 1").select("window"), "repeated")
    starts = windows.join(repeated, "window").groupBy("gram", "content").agg(F.sort_array(F.collect_list("at")).alias("at"))
    begins = F.filter("at", lambda x, i: F.coalesce(F.get("at", i - 1) < x - 1, F.lit(True)))
    ends = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) > x + 1, F.lit(True)))
    return starts.select("gram", "content", F.inline(F.arrays_zip(begins.alias("start"), ends.alias("end"))).alias("start", "end"))


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _remove(length: int) -> Mapper:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found")), strict=True):
                data, spans = (text or "").encode(), []
                for part in sorted(found or [], key=lambda s: s["start"]):
                    start, end = part["start"], part["end"] + length
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                ends = [0, *(s["end"] for s in spans)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(data)], strict=True))
                for column, value in zip(out, (doc_id, len(data), spans, kept), strict=True):
                    column.append(value)
            yield batch_of(KEPT, out)

    return run


def remove_repeats(documents: DataFrame, length: int = 400, bytes_at_once: int = 1 << 21) -> DataFrame:
    """Texts without the bytes that lie in a ``length``-byte string occurring elsewhere in the corpus.

    Texts are UTF-8 bytes (null is empty) and strings never cross texts.  Another
    place in the same text, even an overlapping one, and repeated rows count as
    elsewhere.  All occurrences are removed.  Returns ``doc_id``, ``n_bytes``,
    ``spans`` (removed runs, end exclusive) and ``kept`` (remaining bytes), one
    row per input row.  ``length`` must be a multiple of ``STEP``, doubled some
    times, and at least two grams long.  At most about twice ``bytes_at_once`` are
    merged at once.
    """
    if length % STEP or length < 2 * GRAM or (length // STEP) & (length // STEP - 1):
        raise ValueError(f"length must be {STEP} times a power of two, and at least {2 * GRAM}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "row", F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))))
    )
    long_texts = texts.where(F.octet_length("text") >= length)
    found = stored(long_texts.select("row", "text").mapInArrow(_find_segments(length), "row binary, gram long, content long, first int, last int"), "segments")
    repeated = found.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1").select("gram")
    contents = stored(
        found.join(repeated, "gram").groupBy("gram", "content").agg(F.count("*").alias("copies"), F.first(F.struct("row", "first", "last")).alias("copy")), "contents"
    )
    mixed = stored(
        contents.groupBy("gram").agg(F.count("*").alias("contents"), F.min("copies").alias("fewest"), F.sum(F.col("copy.last") - F.col("copy.first") + length).alias("bytes"))
        .where("contents > 1 and fewest = 1").select("gram", "bytes"),
        "mixed",
    )

    def wanted(grams: DataFrame) -> DataFrame:
        parts = contents.join(grams.select("gram"), "gram").select("copy.row", F.struct("gram", "content", "copy.first", "copy.last").alias("part"))
        return parts.groupBy("row").agg(F.collect_list("part").alias("wanted"))

    compared = (
        long_texts.select("row", "text").join(wanted(mixed.where(F.col("bytes") <= bytes_at_once)), "row").select("text", "wanted").mapInArrow(_cut_out(length), "gram long, content long, bytes binary")
        .repartition("gram").sortWithinPartitions("gram").mapInArrow(_merge(length, bytes_at_once), "gram long, content long, start int, end int")
    )
    crowded = mixed.where(F.col("bytes") > bytes_at_once)
    if not crowded.isEmpty():
        compared = compared.unionByName(_count_windows(long_texts.select("row", "text"), wanted(crowded), length))
    whole = contents.where("copies > 1").select("gram", "content", F.lit(0).alias("start"), (F.col("copy.last") - F.col("copy.first")).alias("end"))
    verdicts = stored(whole.unionByName(compared), "verdicts")
    removed = found.join(verdicts, ["gram", "content"]).select("row", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")).alias("span"))
    removed = removed.groupBy("row").agg(F.collect_set("span").alias("found"))
    return texts.join(removed, "row", "left").select("doc_id", "text", "found").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
