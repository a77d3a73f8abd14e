"""Documents whose word n-gram sets are similar, found by MinHash banding and verified exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import components
from gridlens.llm.storage import Mapper, batch_of, grouped, stored
from gridlens.llm.words import byte_table, mix, ngram_hashes, runs, text_bytes, word_hashes


def band_shape(similarity: float, recall: float, rows: int = 4) -> tuple[int, int]:
    """Bands and rows per band so that a pair at ``similarity`` shares a band with at least ``recall``."""
    miss = 1 - similarity**rows
    return max(1, int(np.ceil(np.log(1 - recall) / np.log(miss)))), rows


def _ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The set of n-gram hashes of each text, sorted."""
    values, bounds = text_bytes(column)
    table = byte_table()
    for start, end in runs(bounds):
        own = bounds[start : end + 1]
        words, first, _ = word_hashes(values[own[0] : own[-1]], own - own[0], table)
        grams, begins = ngram_hashes(words, first, n)
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            yield np.unique(grams[a:b])


def _set_key(grams: np.ndarray) -> bytes:
    """128-bit name of an n-gram set; equal sets, and only they, share it."""
    return np.array([mix(grams).sum(dtype=np.uint64), (mix(grams ^ np.uint64(0xA5A5A5A5)) | np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(grams))], ">u8").tobytes()


SIGNED = pa.schema([("doc_id", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sign(n: int, bands: int, rows: int) -> Mapper:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(7)
        factor = (draw.integers(0, 2**32, bands * rows, np.uint32) | np.uint32(1))[:, None]
        shift = draw.integers(0, 2**32, bands * rows, np.uint32)[:, None]
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            keys, found = [], []
            for grams in _ngram_sets(batch.column(1), n):
                keys.append(_set_key(grams) if len(grams) else None)
                if not len(grams):
                    found.append(None)
                    continue
                low = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.full((bands * rows, 1), 2**32 - 1, np.uint32)
                for at in range(0, len(low), 512):
                    part = low[None, at : at + 512] * factor
                    part ^= part >> np.uint32(15)
                    part += shift
                    part *= np.uint32(0x2C1B3C6D)
                    np.minimum(least, part.min(axis=1, keepdims=True), out=least)
                signature = least.reshape(bands, rows).astype(np.uint64)
                name = salt.copy()
                for r in range(rows):
                    name = mix(name ^ signature[:, r])
                found.append(name.view(np.int64))
            yield batch_of(SIGNED, [batch.column(0), keys, found])

    return run


SETS = pa.schema([("cell", pa.int64()), ("own", pa.int32()), ("other", pa.int32()), ("set_key", pa.binary()), ("copies", pa.int64()), ("grams", pa.binary())])


def _gather_sets(n: int) -> Mapper:
    """n-gram sets of the texts that stand for their set, one row for each cell they are compared in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in SETS]
            columns = [batch.column(c).to_pylist() for c in ("set_key", "root", "copies", "chunk", "chunks")]
            for grams, key, root, copies, chunk, chunks in zip(_ngram_sets(batch.column("text"), n), *columns, strict=True):
                if not len(grams) or _set_key(grams) != key:
                    continue  # another text under a repeated id
                for other in range(chunks):
                    low, high = min(chunk, other), max(chunk, other)
                    cell = int(mix(np.frombuffer(root, np.uint64)[:1] + np.uint64(low * chunks + high)).view(np.int64)[0])
                    for column, value in zip(rows, (cell, chunk, other, key, copies, grams.tobytes()), strict=True):
                        column.append(value)
            yield batch_of(SETS, rows)

    return run


LINKS = pa.schema([("src", pa.binary()), ("dst", pa.binary()), ("links", pa.int64())])


def _compare(similarity: float) -> Mapper:
    """Within each cell, count every text's links and name one text of each linked group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, "cell"):
            if cell.num_rows < 2:
                continue
            keys = cell.column("set_key").to_pylist()
            if len(set(keys)) < len(keys):  # repeated rows of one document
                cell = cell.take([keys.index(k) for k in dict.fromkeys(keys)])
                keys = cell.column("set_key").to_pylist()
            copies = cell.column("copies").to_numpy()
            own, other = cell.column("own").to_numpy(), cell.column("other").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in cell.column("grams").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            near = _intersections(sets)
            near = near >= similarity * (sizes[:, None] + sizes[None, :] - near) - 1e-6
            np.fill_diagonal(near, False)
            if (own != other).any():  # texts of one chunk meet in the chunk's own cell
                near &= own[:, None] != own[None, :]
            links = near @ copies
            label = np.arange(len(keys))
            while True:  # smallest label over links, until none changes
                lower = np.minimum(label, np.where(near, label[None, :], len(keys)).min(axis=1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            at = np.flatnonzero(links)
            if len(at):
                yield batch_of(LINKS, [[keys[i] for i in at], [keys[label[i]] for i in at], links[at]])

    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections."""
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = np.bincount(column, minlength=len(grams)) > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.diag([float(len(x)) for x in sets]).astype(np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        block = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        total += block @ block.T
    np.fill_diagonal(total, 0)
    return total


def near_duplicate_classes(
    documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999, chunk_texts: int = 2048
) -> DataFrame:
    """Every document's class of near duplicates, and how many documents it is linked to.

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least ``similarity``; classes are the connected groups.  Texts
    with equal sets are collapsed first, so copies cost one comparison.  MinHash
    signatures are cut into bands (their number follows from ``recall``) and
    shuffled on band hashes; texts that meet in a band, directly or through
    others, are then compared on their full n-gram sets.  Groups of more than
    ``chunk_texts`` different texts are split into chunks that are compared two
    at a time, so no task holds an unbounded group and no link is lost.

    Returns ``doc_id``, ``class_id`` (smallest doc_id of the class), ``links``
    and ``set_key``, one row per input row.  Texts without words (null, empty,
    punctuation) are alone in their class.  Extra columns are ignored; repeated
    rows count as copies.
    """
    bands, rows = band_shape(similarity, recall)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign(n, bands, rows), "doc_id long, set_key binary, bands array<long>"), "signatures")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    sets = stored(sets, "sets")
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("set_key").alias("head"), F.count("*").alias("texts")).where("texts > 1")
    met = banded.join(heads, "band").select(F.col("set_key").alias("src"), F.col("head").alias("dst"))
    groups = components(met)
    groups = stored(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()), "groups")
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / chunk_texts).cast("int").alias("chunks"))
    placed = (
        groups.join(sizes, "root").withColumnRenamed("node", "set_key").join(sets.drop("bands"), "set_key")
        .withColumn("chunk", F.pmod(F.xxhash64("set_key"), F.col("chunks")).cast("int"))
        .withColumnRenamed("doc_id", "holder")
    )
    compared = (
        texts.join(placed, texts["doc_id"].eqNullSafe(placed["holder"]))
        .select("text", "set_key", "root", "copies", "chunk", "chunks")
        .mapInArrow(_gather_sets(n), "cell long, own int, other int, set_key binary, copies long, grams binary")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_compare(similarity), "src binary, dst binary, links long")
    )
    compared = stored(compared, "links")
    classes = components(compared.select("src", "dst"))
    counts = compared.groupBy(F.col("src").alias("set_key")).agg(F.sum("links").alias("links"))
    labelled = (
        sets.select("set_key", "doc_id", "copies").join(counts, "set_key", "left")
        .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    lowest = labelled.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    labelled = labelled.join(lowest, "root").select("set_key", "class_id", "links")
    return signed.select("doc_id", "set_key").join(labelled, "set_key", "left").select(
        "doc_id",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        "set_key",
    )
