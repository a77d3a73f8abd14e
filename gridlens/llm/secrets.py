"""Secrets in text: named patterns, plus strings whose form follows automata learned from credentials."""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import Mapper, batch_of, stored

#: Characters that credentials are made of.
LETTERS = ascii_letters + digits + "+/_.=-"
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Strings that the automata score.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Kinds in the order in which spans of one start are listed; "form" marks strings found by the automata.
KINDS = ("assign", "access", "hex", "form")
#: Ordinary strings have automata of their own, one for words and one for numbers, addresses and the like.
ORDINARY = ("words", "numbers")
DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]


def named_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of assignments, access ids and long hexadecimal strings."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= 8]
    for run in STRING.finditer(text):
        if "AKIA" in run[0]:
            found += [(run.start() + m.start(), 1, run.start() + m.end()) for m in ACCESS.finditer(run[0]) if m.end() - m.start() >= 16]
        if len(run[0]) >= 32:
            found += [(run.start() + m.start(), 2, run.start() + m.end()) for m in HEX.finditer(run[0]) if m.end() - m.start() >= 32]
    return sorted(found)


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Strings of eight or more characters, without the parts that ``spans`` cover."""
    found = []
    for run in CANDIDATE.finditer(text):
        start, end = run.span()
        for a, _, b in spans:
            if a < end and b > start:
                if a - start >= 8:
                    found.append((start, a))
                start = b
        if end - start >= 8:
            found.append((start, end))
    return found


class Automaton:
    """A probabilistic automaton inferred by merging statistically compatible states of a prefix tree."""

    def __init__(self, strings: list[tuple[str, int]], confidence: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]
        self.ended = [0]
        self.spread = math.sqrt(0.5 * math.log(2 / confidence))
        for string, count in strings:
            node = 0
            for c in string:
                self.passed[node][c] = self.passed[node].get(c, 0) + count
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.passed.append({})
                    self.ended.append(0)
                node = self.next[node][c]
            self.ended[node] += count
        self._merge_states()
        self._tabulate()

    def _visits(self, node: int) -> int:
        return self.ended[node] + sum(self.passed[node].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding test of the two states' end and letter frequencies, and of the states that follow."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:
                continue
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for c in self.passed[a].keys() | self.passed[b].keys():
                if abs(self.passed[a].get(c, 0) / n - self.passed[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the automaton, making states where it has none."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.ended[a] += self.ended[b]
            for c, count in self.passed[b].items():
                self.passed[a][c] = self.passed[a].get(c, 0) + count
                if c in self.next[a]:
                    todo.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        kept, queue = [0], [(0, c) for c in sorted(self.next[0])]
        done = set()
        while queue:
            parent, c = queue.pop(0)
            node = self.next[parent][c]
            if node in done:
                continue
            for state in kept:
                if self._compatible(state, node):
                    self.next[parent][c] = state
                    before = {k: set(self.next[k]) for k in kept}
                    self._fold(state, node)
                    queue += [(k, x) for k in kept for x in sorted(self.next[k].keys() - before[k])]
                    break
            else:
                kept.append(node)
                done.add(node)
                queue += [(node, x) for x in sorted(self.next[node])]
        done.add(0)

    def _tabulate(self) -> None:
        """Turn the states still in use into tables of moves and log probabilities, smoothed so that unseen letters are possible."""
        states = [0]
        number = {0: 0}
        for node in states:
            for follower in self.next[node].values():
                if follower not in number:
                    number[follower] = len(states)
                    states.append(follower)
        self.moves = np.repeat(np.arange(len(states), dtype=np.int32)[:, None], len(LETTERS), axis=1)
        counts = np.full((len(states), len(LETTERS) + 1), 0.1)
        for i, node in enumerate(states):
            counts[i, -1] += self.ended[node]
            for c, count in self.passed[node].items():
                counts[i, LETTERS.index(c)] += count
                self.moves[i, LETTERS.index(c)] = number[self.next[node][c]]
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True))
        del self.next, self.passed, self.ended

    def likelihood(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probability of each string, given as numbers of its letters; ``sizes`` must fall."""
        state, total = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
        most = int(sizes[0]) if len(sizes) else 0
        live = np.searchsorted(-sizes, -np.arange(most), side="left")  # strings longer than each position
        for at, n in enumerate(live.tolist()):
            own = letters[starts[:n] + at]
            total[:n] += self.logs[state[:n], own]
            state[:n] = self.moves[state[:n], own]
        return total + self.logs[state, -1]


_NUMBERS = np.zeros(128, np.int32)
_NUMBERS[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


class Scanner:
    """Finds named spans, then strings that a credential automaton explains better than those of ordinary strings.

    The automaton must make a string ``odds`` times as likely as any ordinary
    one does, and about as likely a character as the credentials it was learned from.
    """

    def __init__(self, samples: dict[str, list[tuple[str, int]]], odds: float = 1e4):
        self.evidence = math.log(odds)
        self.formats = [Automaton(samples[kind]) for kind in KINDS[:3] if samples.get(kind)]
        self.floors = [0.0] * len(self.formats)
        for i, kind in enumerate(k for k in KINDS[:3] if samples.get(k)):
            known = [string for string, _ in samples[kind]]
            means = self._likelihoods([self.formats[i]], known)[0] / [len(s) + 1 for s in known]
            self.floors[i] = float(means.mean() - 3 * means.std())
        self.ordinary = [Automaton(samples.get(kind, [])) for kind in ORDINARY]
        # Credentials without a name lie among the ordinary strings: leave out those that look like one, and learn again.
        hidden = self.credentials([string for kind in ORDINARY for string, _ in samples.get(kind, [])], 0.0)
        if hidden:
            self.ordinary = [Automaton([s for s in samples.get(kind, []) if s[0] not in hidden]) for kind in ORDINARY]

    @staticmethod
    def _likelihoods(automata: list[Automaton], strings: list[str]) -> np.ndarray:
        """Log probability of each string under each automaton."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-sizes, kind="stable")
        letters = _NUMBERS[np.frombuffer("".join(strings).encode(), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        out = np.empty((len(automata), len(strings)))
        for i, automaton in enumerate(automata):
            out[i, order] = automaton.likelihood(letters, starts[order], sizes[order])
        return out

    def credentials(self, strings: list[str], evidence: float) -> set[str]:
        """Those of ``strings`` that a credential automaton explains better than any other, by ``evidence`` in log odds."""
        if not strings or not self.formats:
            return set()
        usual = self._likelihoods(self.ordinary, strings).max(axis=0) + evidence
        lengths = np.array([len(s) + 1 for s in strings])
        likely = self._likelihoods(self.formats, strings)
        found = ((likely > usual) & (likely >= np.array(self.floors)[:, None] * lengths)).any(axis=0)
        return {strings[i] for i in np.flatnonzero(found)}

    def spans(self, texts: list[str | None]) -> list[list[Span]]:
        """Spans of each text; every distinct string of the texts is scored once."""
        named = [named_spans(text) if text else [] for text in texts]
        placed = [[(a, b, text[a:b]) for a, b in candidates(text, spans)] if text else [] for text, spans in zip(texts, named, strict=True)]
        found = self.credentials(list({string for own in placed for _, _, string in own}), self.evidence)
        if not found:
            return named
        return [sorted(spans + [(a, 3, b) for a, b, string in own if string in found]) for spans, own in zip(named, placed, strict=True)]


def _pieces(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _credentials(most_strings: int, longest: int) -> Mapper:
    """Labelled strings: values of assignments, access ids, hexadecimal strings, and ordinary strings.

    Of each batch and kind, the distinct strings with the smallest checksums are enough to find those of all texts.
    """
    schema = pa.schema([("kind", pa.string()), ("checksum", pa.int64()), ("string", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings: dict[str, set[str]] = {kind: set() for kind in (*KINDS[:3], *ORDINARY)}
            for text in batch.column(0).to_pylist():
                if not text:
                    continue
                spans = named_spans(text)
                for start, kind, end in spans:
                    strings[KINDS[kind]].add(text[start:end] if kind else ASSIGNED.match(text, start)[1])
                for start, end in candidates(text, spans):
                    strings[ORDINARY[DIGIT.search(text, start, end) is not None]].add(text[start:end])
            for kind, own in strings.items():
                least = heapq.nsmallest(most_strings, ((zlib.crc32(s.encode()), s) for s in own if len(s) <= longest))
                yield batch_of(schema, [[kind] * len(least), [c for c, _ in least], [s for _, s in least]])

    return run


def fit_scanner(documents: DataFrame, most_strings: int = 2000, longest: int = 128) -> Scanner:
    """Learn one automaton per kind of credential from what the named patterns label in ``documents``.

    Per kind, the ``most_strings`` distinct strings of at most ``longest``
    characters with the smallest checksums are used, which bounds the fit.
    """
    text = documents.select(F.col("text").cast("string"))
    strings = stored(text.mapInArrow(_credentials(most_strings, longest), "kind string, checksum long, string string").distinct(), "credentials")
    samples: dict[str, list[tuple[str, int]]] = {}
    for kind in (*KINDS[:3], *ORDINARY):
        chosen = strings.where(F.col("kind") == kind).orderBy("checksum", "string").limit(most_strings)
        samples[kind] = [(r["string"], 1) for r in chosen.collect()]
    return Scanner(samples)


def find_secrets(documents: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive), one row per input row.

    Spans are listed by start, then kind.  Every string of eight or more
    characters outside the named spans is scored by the automata.  Null and empty
    texts have no spans, repeated rows have the same, and an empty table gives an empty one.
    """
    scanner = scanner or fit_scanner(documents)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                found = scanner.spans(part.column(1).to_pylist())
                yield batch_of(schema, [part.column(0), [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _redact(scanner: Scanner, mark: str) -> Mapper:
    def clean(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        parts, at = [], 0
        for start, _, end in spans:
            if end > at:
                if start >= at:
                    parts += [text[at:start], mark]
                at = end
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in _pieces(batch):
                texts = part.column(at).to_pylist()
                cleaned = pa.array(map(clean, texts, scanner.spans(texts)), batch.schema.field(at).type)
                yield part.set_column(at, batch.schema.field(at), cleaned)

    return run


def redact_secrets(documents: DataFrame, mark: str = "[secret]", scanner: Scanner | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; no row is dropped, other columns stay."""
    return documents.mapInArrow(_redact(scanner or fit_scanner(documents), mark), documents.schema)
