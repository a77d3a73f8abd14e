"""Removal of shared word sequences against a search through all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gridlens.llm import jobs
from gridlens.llm.shared_windows import remove_shared_windows
from tests.llm.conftest import prose


def by_hand(rows: list[tuple], length: int = 13) -> list[tuple]:
    """doc_id, number of words, number removed and kept text of each row."""
    order = lambda i: float("inf") if i is None else i
    split = [(i, re.findall(r"[^ \t-\r]+", text or "")) for i, text in rows]
    first: dict[tuple, float] = {}
    for i, words in split:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, float("inf")), order(i))
    found = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < order(i):
                gone |= set(range(at, at + length))
        found.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return found


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[3]))


@pytest.mark.parametrize("piece_bytes", [2_000, 8 << 20])
def test_equals_a_search_through_all_windows(spark, documents, rows, piece_bytes):
    found = remove_shared_windows(documents, piece_bytes=piece_bytes, bucket_bytes=20_000).collect()
    assert in_order([tuple(r) for r in found]) == in_order(by_hand(rows))


def test_repeats_of_all_lengths_and_places(spark):
    draw = random.Random(4)
    shared = [prose(100 + i, n).split() for i, n in enumerate((12, 13, 14, 25, 60))]
    data = []
    for i in range(120):  # invented documents: passages cut anywhere, put anywhere, some more than once
        words = prose(i, draw.randint(0, 40)).split()
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(shared)
            start = draw.randint(0, 3)
            at = draw.randint(0, len(words))
            words[at:at] = passage[start : len(passage) - draw.randint(0, 3)]
        data.append((draw.randint(0, 100), draw.choice([" ", "\t", "\n\n"]).join(words)))
    data.append((7, "Same same " * 40))
    data.append((8, "same Same " * 40))
    data.append((9, "a b   c\x0bd\x1ce " * 20))  # only ASCII white space parts words
    table = spark.createDataFrame(data, "doc_id long, text string").repartition(7)
    for length in (13, 12, 1):
        found = remove_shared_windows(table, length, piece_bytes=3_000, bucket_bytes=5_000).collect()
        assert in_order([tuple(r) for r in found]) == in_order(by_hand(data, length))


def test_no_rows(spark, nothing):
    assert remove_shared_windows(nothing).count() == 0


def test_job_digests_kept_words(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.unshared_words(spark, odd).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_hand(rows)), key=str)
