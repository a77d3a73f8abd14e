"""Vectorised hashing of words and word n-grams over whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial word hash (arithmetic is modulo 2**64).
BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in runs of about this many bytes, to stay in the processor's cache.
RUN_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


def byte_table(separators: bytes | None = None) -> np.ndarray:
    """Lower-cased byte values with 0 for separators.

    Without ``separators`` a word is a run of ASCII letters, digits and non-ASCII characters.
    """
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    if separators is None:
        word = np.zeros(256, bool)
        word[48:58] = word[65:91] = word[97:123] = word[128:] = True
        table[~word] = 0
    else:
        table += 1
        table[list(separators)] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n``, at least."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        inverse = pow(BASE, -1, 1 << 64)
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column (null counts as empty) and each row's end-to-end offsets."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(bounds: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer text is a range of its own."""
    start, rows = 0, len(bounds) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, min(end, rows)
        start = min(end, rows)


def word_hashes(values: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, where each text's words begin (one more entry than texts), and every word's last byte."""
    coded = table[values]
    inside = np.empty(len(values) + 1, bool)
    inside[:-1] = coded != 0
    inside[-1] = False
    edge = np.zeros(len(values) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(values) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    up, down = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(coded * up[: len(values)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds), coded[ends - 1]


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram within a text, and where each text's n-grams begin.

    A text of fewer than ``n`` words, but not none, has one n-gram of all its words.
    """
    counts = np.diff(first)
    length = np.minimum(counts, n)
    grams = np.where(counts > 0, counts - length + 1, 0)
    begins = np.concatenate(([0], np.cumsum(grams)))
    row = np.repeat(np.arange(len(counts)), grams)
    at = np.arange(begins[-1]) - begins[row] + first[row]
    total = length[row].astype(np.uint64)
    last = max(len(words) - 1, 0)
    for j in range(n):
        term = mix(words[np.minimum(at + j, last)] + np.uint64(j * 0x51ED270B7F4A7C15 % 2**64))
        total = total + np.where(j < length[row], term, np.uint64(0))
    return mix(total), begins
