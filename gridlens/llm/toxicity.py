"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import Mapper, batch_of, stored

WORD = re.compile(r"\w+")
#: A quotation that ends on its line; apostrophes within words neither open nor close one.
QUOTED = re.compile(
    r'''"[^"\n]*"|«[^«»\n]*»|“[^“”\n]*”|„[^„“”\n]*[“”]|(?<!\w)'(?:[^'\n]|(?<=\w)'(?=\w))*'(?!\w)|‘(?:[^‘’\n]|(?<=\w)’(?=\w))*’(?!\w)'''
)
#: Words on each side of a term that are its context.
WINDOW = 3


class LexiconAutomaton:
    """Levenshtein automata of all lexicon terms intersected with the lexicon's trie.

    A state is a set of (trie node, edits so far).  States and transitions are
    made when first needed and kept, so looking up a word costs one dictionary
    access per character and most words end after two or three.
    """

    def __init__(self, terms: list[str], strict: set[str] = frozenset(), edits: int = 1, least_length: int = 5):
        """``strict`` terms, and those of fewer than ``least_length`` letters, must be spelled exactly."""
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.edits = edits
        self.exact_only = {t for t in terms if t in strict or len(t) < least_length}
        for term in terms:
            node = 0
            for c in term:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.term[node] = term
        self.letters = {c for term in terms for c in term}
        self.names: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.start = self._name({(0, 0)})

    def _name(self, pairs: set[tuple[int, int]]) -> int:
        """The state of ``pairs`` and all that skipped letters of a term reach from them; -1 if none."""
        todo = list(pairs)
        while todo:
            node, used = todo.pop()
            if used < self.edits:
                for child in self.children[node].values():
                    if (child, used + 1) not in pairs:
                        pairs.add((child, used + 1))
                        todo.append((child, used + 1))
        if not pairs:
            return -1
        key = frozenset(pairs)
        if key not in self.names:
            self.names[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(used, self.term[node]) for node, used in key if node in self.term and (not used or self.term[node] not in self.exact_only)]
            self.accepts.append((min(ends)[1], min(ends)[0]) if ends else None)
        return self.names[key]

    def _move(self, state: int, letter: str) -> int:
        pairs = set()
        for node, used in self.states[state]:
            if letter in self.children[node]:
                pairs.add((self.children[node][letter], used))
            if used < self.edits:
                pairs.add((node, used + 1))
                pairs.update((child, used + 1) for child in self.children[node].values())
        self.moves[state][letter] = self._name(pairs)
        return self.moves[state][letter]

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance, or None beyond the allowed edits."""
        state = self.start
        for c in word:
            c = c if c in self.letters else ""
            moves = self.moves[state]
            state = moves[c] if c in moves else self._move(state, c)
            if state < 0:
                return None
        return self.accepts[state]


def _significant(hits: float, misses: float, rate: float, trials: int) -> bool:
    """Whether ``hits`` of all occurrences exceed ``rate`` beyond chance among ``trials`` words (Chernoff bound)."""
    share = hits / (hits + misses)
    if share <= max(rate, 0.5):
        return False
    gain = share * math.log(share / rate) + (0 if share == 1 else (1 - share) * math.log((1 - share) / (1 - rate)))
    return (hits + misses) * gain > math.log(100 * max(trials, 1))


class Scorer:
    """Counts of matched terms by spelling and context, turned into a probability."""

    def __init__(self, terms: list[str], strict: set[str], context: dict[str, float], weights: list[float]):
        self.terms, self.strict, self.context, self.weights = terms, strict, context, weights
        self.automaton: LexiconAutomaton | None = None

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text: any term, number of terms (misspelled ones count half), terms in quotations, mean weight of the context, 1."""
        if self.automaton is None:
            self.automaton = LexiconAutomaton(self.terms, self.strict)
        lowered = [text.lower() for text in texts]
        words = [WORD.findall(text) for text in lowered]
        sets = [set(w) for w in words]
        match = {}
        for word in set().union(*sets):
            if found := self.automaton.match(word):
                match[word] = found
        out = np.zeros((len(texts), 5))
        out[:, 4] = 1
        for i, own in enumerate(sets):
            if match.keys().isdisjoint(own):
                continue
            exact = fuzzy = quoted = weight = 0.0
            quotations = QUOTED.finditer(lowered[i])
            quotation = next(quotations, None)
            for k, m in enumerate(WORD.finditer(lowered[i])):
                if m[0] not in match:
                    continue
                while quotation and quotation.end() <= m.start():
                    quotation = next(quotations, None)
                near = [*words[i][max(0, k - WINDOW) : k], *words[i][k + 1 : k + 1 + WINDOW]]
                weight += sum(self.context.get(w, 0.0) for w in near)
                if quotation and quotation.start() < m.start():
                    quoted += 1
                elif match[m[0]][1]:
                    fuzzy += 1
                else:
                    exact += 1
            out[i, :4] = exact + fuzzy > 0, math.log1p(exact + fuzzy / 2), math.log1p(quoted), weight / (exact + fuzzy + quoted)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _toxic_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of toxic texts with a checksum of its neighbours."""
    schema = pa.schema([("word", pa.string()), ("near", pa.int64())])
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            if toxic and (words := WORD.findall((text or "").lower())):
                near = [zlib.crc32(f"{a} {b}".encode()) for a, b in zip(["", *words[:-1]], [*words[1:], ""][: len(words)], strict=True)]
                yield batch_of(schema, [words, near])


def _clean_words(wanted: set[str]) -> Mapper:
    """How often clean texts use each wanted word, and all their words (named by the empty word)."""
    schema = pa.schema([("word", pa.string()), ("misses", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                if not toxic:
                    counts.update(WORD.findall((text or "").lower()))
            known = [w for w in counts if w in wanted]
            yield batch_of(schema, [["", *known], [counts.total(), *(counts[w] for w in known)]])

    return run


def _matches(terms: list[str]) -> Mapper:
    """Misspelled terms, and the neighbours of all terms, with the label of their texts."""
    schema = pa.schema([("kind", pa.string()), ("word", pa.string()), ("toxic", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            out: list[tuple[str, str, int]] = []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = WORD.findall((text or "").lower())
                match = {w: m for w in set(words) if (m := automaton.match(w))}
                for i, word in enumerate(words if match else []):
                    if word in match:
                        term, edits = match[word]
                        out += [("misspelled", term, toxic)] * (edits > 0)
                        out += [("near", w, toxic) for w in (*words[max(0, i - WINDOW) : i], *words[i + 1 : i + 1 + WINDOW]) if not edits]
            yield batch_of(schema, list(zip(*out, strict=True)) if out else [[], [], []])

    return run


def fit_scorer(labelled: DataFrame) -> Scorer:
    """Learn lexicon, context weights and classifier from columns ``doc_id``, ``text`` and ``toxic``.

    ``labelled`` is a bounded sample, so what it yields is bounded, too.  A word
    becomes a term when it occurs in toxic texts more often than chance allows,
    counting each pair of neighbouring words once, so copied texts do not make
    terms.  Terms whose misspellings are mostly ordinary words must be spelled
    exactly.
    """
    seen = labelled.mapInArrow(_toxic_words, "word string, near long").distinct().groupBy("word").agg(F.count("*").alias("hits"))
    hits = {r["word"]: r["hits"] for r in seen.collect()}
    wanted = {word for word, count in hits.items() if count >= 3 and len(word) > 2}
    used = labelled.mapInArrow(_clean_words(wanted), "word string, misses long").groupBy("word").agg(F.sum("misses").alias("misses"))
    misses = {r["word"]: r["misses"] for r in used.collect()}
    toxic, clean = sum(hits.values()), misses.get("", 0)
    if not toxic or not clean:
        return Scorer([], set(), {}, [0, 0, 0, 0, 4.0 if toxic else -4.0])
    terms = sorted(w for w in wanted if _significant(hits[w], misses.get(w, 0), toxic / (toxic + clean), len(hits)))
    found = labelled.mapInArrow(_matches(terms), "kind string, word string, toxic int").groupBy("kind", "word").agg(
        F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses")
    ).collect()
    strict = {r["word"] for r in found if r["kind"] == "misspelled" and r["misses"] >= r["hits"]}
    near = [r for r in found if r["kind"] == "near" and r["misses"] >= 3]
    total = sum(r["hits"] for r in near) + 1, sum(r["misses"] for r in near) + 1
    context = {r["word"]: math.log((r["hits"] + 1) / total[0]) - math.log((r["misses"] + 1) / total[1]) for r in near}
    rows = labelled.mapInArrow(_featured(Scorer(terms, strict, context, [])), "toxic int, features array<double>").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows])
    return Scorer(terms, strict, context, _logistic(x, y).tolist())


def _featured(scorer: Scorer) -> Mapper:
    schema = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield batch_of(schema, [batch.column("toxic"), list(scorer.features(texts))])

    return run


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Texts of at most ``most_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")


def score_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Probability that each document is toxic: ``doc_id`` and ``score``, one row per input row.

    ``labels`` (``doc_id``, ``toxic``) holds the rows to learn from, of which at
    most ``most_rows`` are used.  Scores depend on the text alone.  Null and
    empty texts get the score of a text without any term; without labels of both
    classes all documents get one score near the class present (low if none).
    """
    scorer = fit_scorer(labelled_sample(documents, labels, most_rows))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                yield batch_of(schema, [part.column(0), scorer.scores([t or "" for t in part.column(1).to_pylist()])])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
