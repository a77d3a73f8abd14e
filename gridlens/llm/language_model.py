"""A hierarchical Pitman-Yor language model, sampled and applied where its counts lie.

Every word is drawn in the restaurant of its context: the whole word before it, or the
start of the text.  All contexts share one parent restaurant, whose base is uniform over
the known words with a share for unknown ones.

Pairs of context and word are dealt to the cells of a square grid: ranges of the context's
hash are its rows, ranges of the word's hash its columns.  So neither a frequent context nor
a frequent word lies in one cell.  A cell holds its pairs' counts and seats their customers by Gibbs
sampling: each dish is seated again given all other seats.  Of other cells it needs to know
how many customers and tables its contexts and words have there.  These sums are kept in one
file per row and column.  A probability uses the sums of the very seating that it
is taken from, so those of all words after a context add up to one.

The task that reads some texts cuts them into blocks of some megabytes and keeps each in a file.
A block asks each cell for the probabilities of its distinct pairs, so only pairs are shuffled,
never texts.  No part of the model is held in one place.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import Mapper, batch_of, grouped, open_file, qualified, write_file
from gridlens.llm.words import byte_table, runs, text_bytes, word_hashes
from gridlens.session import fresh_folder, shuffled_once

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Tokens are known by so many bits of their hash.
BITS = 56
#: Hash of the token that ends every text; it is also the context of a text's first word.
END = np.uint64(0x5851F42D4C957F)
#: Discount and strength of all restaurants.
DISCOUNT, STRENGTH = 0.6, 1.0
#: Seatings thrown away before any is used, and seatings whose probabilities are averaged.
BURN_IN, SAMPLES = 2, 3


@dataclass
class Pairs:
    """Distinct pairs of context and word of some texts, cell by cell; both are places in ``names``."""

    names: np.ndarray
    context: np.ndarray
    word: np.ndarray
    cell: np.ndarray
    #: Each token's pair, and each text's number of tokens.
    at: np.ndarray
    sizes: np.ndarray

    def cells(self) -> Iterator[tuple[int, slice]]:
        cuts = [0, *(np.flatnonzero(np.diff(self.cell)) + 1).tolist(), len(self.cell)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(self.cell[start]), slice(start, end)


def token_pairs(column: pa.Array, side: int) -> Pairs:
    """Every token of the texts with the whole token before it, for a grid of ``side`` rows and columns."""
    values, bounds = text_bytes(column)
    table, tokens, sizes = byte_table(WHITE_SPACE), [], []
    for start, end in runs(bounds):
        own = bounds[start : end + 1]
        words, first, _ = word_hashes(values[own[0] : own[-1]], own - own[0], table)
        counts = np.diff(first)
        tokens.append(np.full(len(words) + len(counts), END, np.uint64))
        tokens[-1][np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words >> np.uint64(64 - BITS)
        sizes.append(counts + 1)
    names, token = np.unique(np.concatenate(tokens), return_inverse=True)
    before = np.roll(token, 1)  # the last token is an end
    pairs, at = np.unique(before * len(names) + token, return_inverse=True)
    context, word = np.divmod(pairs, len(names))
    line = ((names >> np.uint64(BITS - 32)) * np.uint64(side) >> np.uint64(32)).astype(np.int32)
    cell = line[context] * side + line[word]
    order = np.argsort(cell, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Pairs(names, context[order], word[order], cell[order], place[at], np.concatenate(sizes))


def seat(customers: np.ndarray, novelty: np.ndarray, draw: np.random.Generator, tries: int = 2) -> np.ndarray:
    """Tables that ``customers`` of one dish take in the Chinese restaurant process, given all other dishes.

    The next of i customers at t tables opens one with odds novelty : i - discount * t.
    Seating them in turn prefers some outcomes; of several ``tries`` one is chosen with the
    weights that undo this.  The first 32 are seated one by one, later ones in stretches that double.
    """
    several = np.flatnonzero(customers > 1)
    own, fresh = customers[several], novelty[several]
    chosen, total = np.ones(len(several), np.int64), np.full(len(several), -np.inf)
    for _ in range(tries):
        tables, weight = np.ones(len(several), np.int64), np.zeros(len(several))
        active, seated = np.arange(len(several)), 1
        while len(active):
            step = 1 if seated < 32 else seated
            more = np.minimum(step, own[active] - seated)
            new, all_odds = fresh[active], fresh[active] + seated - DISCOUNT * tables[active]
            if step == 1:
                opened = draw.random(len(active)) * all_odds < new
            else:
                opened = np.minimum(draw.poisson(new * np.log1p(more / all_odds)), more)
            weight[active] += more * np.log(all_odds + (more - 1) / 2)
            tables[active] += opened
            seated += step
            active = active[own[active] > seated]
        total = np.logaddexp(total, weight)
        chosen = np.where(np.log(draw.random(len(several))) < weight - total, tables, chosen)
    out = (customers > 0).astype(np.int64)
    out[several] = chosen
    return out


@dataclass
class Totals:
    """Sums over all cells, for one or more seatings, and the files that hold those of each row and column."""

    tokens: int
    words: int
    single: int
    guests: np.ndarray
    parent_tables: np.ndarray
    folder: str
    files: dict[int, str]

    @property
    def unknown(self) -> float:
        """Base probability of the unknown word: the share of known words that were seen once."""
        return (self.single + 1) / (self.words + 2)

    def new_table(self, parent_tables: float) -> float:
        """Weight of a new table for a known word in the parent restaurant."""
        return (STRENGTH + DISCOUNT * parent_tables) * (1 - self.unknown) / max(self.words, 1)

    def line(self, number: int, names: np.ndarray) -> np.ndarray:
        """The sums of some contexts of a row, or words of a column."""
        with open_file(self.folder, self.files[number]) as file:
            held = _table(file.read())
        return held[1:, np.searchsorted(held[0].view(np.uint64), names)]


class Cell:
    """Counts of one cell's pairs of context and word."""

    def __init__(self, asked: pa.Table, side: int):
        self.row, self.column = divmod(asked.column("cell")[0].as_py(), side)
        self.contexts, context = np.unique(np.concatenate([_names(x) for x in asked.column("contexts").to_pylist()]), return_inverse=True)
        self.words, self.word_at = np.unique(np.concatenate([_names(x) for x in asked.column("words").to_pylist()]), return_inverse=True)
        sizes = asked.column("n_words").to_numpy()
        word = _joined(asked.column("pairs"), "<u4") + np.repeat(np.cumsum(sizes) - sizes, asked.column("n_pairs").to_numpy())
        pairs, self.at = np.unique(np.repeat(context, _joined(asked.column("spread"), "<u4")) * len(self.words) + self.word_at[word], return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))
        self.counts = np.bincount(self.at, _joined(asked.column("counts"), "<u4"), len(pairs)).astype(np.int64)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts)).astype(np.int64)

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words)).astype(np.int64)

    def sums(self, side: int, values: list[np.ndarray]) -> pa.RecordBatch:
        """Sums of the pairs' ``values`` for the cell's row, by context, and for its column, by word."""
        contexts = _packed_table([self.contexts.view(np.int64), *map(self.by_context, values)])
        words = _packed_table([self.words.view(np.int64), *map(self.by_word, values)])
        return batch_of(SUMS, [[self.row, side + self.column], [contexts, words]])

    def seatings(self, first: Totals, side: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
        """Tables of every pair after each sweep that counts.

        ``first`` holds all cells' first seating, with one table per pair; this cell's changes since are added.
        """
        _, context_tables = first.line(self.row, self.contexts)
        word_counts, word_guests = first.line(side + self.column, self.words)
        start = tables = (self.counts > 0).astype(np.int64)
        known, parent_tables = max(int((word_counts > 0).sum()), 1), float(first.words)
        for i in range(BURN_IN + SAMPLES):
            moved = tables - start
            guests = word_guests + self.by_word(moved)
            parent = seat(guests, np.full(len(guests), first.new_table(parent_tables)), draw)
            parent_tables = first.words * parent.sum() / known  # other words are taken to be like those of this cell
            chance = parent_chance(first, word_counts, guests, parent, first.guests[0] + moved.sum(), parent_tables)
            tables = seat(self.counts, (STRENGTH + DISCOUNT * (context_tables + self.by_context(moved)))[self.context] * chance[self.word], draw)
            if i >= BURN_IN:
                yield tables


def parent_chance(totals: Totals, word_counts: np.ndarray, guests: np.ndarray, tables: np.ndarray, all_guests: int, all_tables: float) -> np.ndarray:
    """Each word's probability in the parent restaurant; unknown ones get that of the unknown word."""
    base = np.where(word_counts > 0, (1 - totals.unknown) / max(totals.words, 1), totals.unknown)
    return (guests - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * base) / (STRENGTH + all_guests)


_ASKED = "cell int, block long, file string, n_words long, n_pairs long, contexts binary, spread binary, words binary, pairs binary, counts binary"
QUESTIONS = pa.schema([("cell", pa.int32()), ("block", pa.int64()), ("file", pa.string()), ("n_words", pa.int64()), ("n_pairs", pa.int64()), *((c, pa.binary()) for c in ("contexts", "spread", "words", "pairs", "counts"))])
SUMS = pa.schema([("line", pa.int32()), ("sums", pa.binary())])
FILES = pa.schema([("line", pa.int32()), ("file", pa.string()), ("totals", pa.list_(pa.int64()))])
ANSWERS = pa.schema([("block", pa.int64()), ("file", pa.string()), ("cell", pa.int32()), ("counts", pa.binary()), ("scores", pa.binary())])
SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def packed(values: np.ndarray, dtype: str) -> bytes:
    """Compressed values: first the lowest byte of each, then the next, as high bytes are mostly equal."""
    values = np.ascontiguousarray(values, dtype)
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, len(planes) // size).T).view(dtype).ravel()


def _steps(names: np.ndarray) -> bytes:
    """Ascending names, packed as the steps between them."""
    return packed(np.diff(names, prepend=np.uint64(0)), "<u8")


def _names(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, "<u8"))


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([unpacked(data, dtype) for data in column.to_pylist()])


def _packed_table(rows: list[np.ndarray]) -> bytes:
    """Ascending names and rows of numbers for them."""
    return packed(np.concatenate([[len(rows)], np.diff(rows[0], prepend=0), *rows[1:]]), "<i8")


def _table(data: bytes) -> np.ndarray:
    """The rows given to :func:`_packed_table`."""
    values = unpacked(data, "<i8")
    rows = values[1:].reshape(values[0], -1)
    rows[0] = np.cumsum(rows[0])
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """All rows in their order, cut into tables of about ``most`` bytes of text; a longer text is not cut."""
    held, size = [], 0
    for batch in batches:
        _, bounds = text_bytes(batch.column("text"))
        for start, end in runs(bounds, max(most // 8, 1)):
            held.append(batch.slice(start, end - start))
            size += int(bounds[end] - bounds[start])
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _keep(folder: str, texts: pa.Table) -> str:
    """Write the texts of a block to a compressed file; returns its name."""
    data = pa.BufferOutputStream()
    with pa.ipc.new_stream(data, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(texts)
    return write_file(folder, ".texts", iter([data.getvalue().to_pybytes()]))[0]


def _ask(folder: str, side: int, block_bytes: int) -> Mapper:
    """Per block and cell: its distinct pairs, and how often each occurs in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32):
            file = _keep(folder, block.select(["doc_id", "text"]))
            pairs = token_pairs(block.column("text").combine_chunks(), side)
            train = np.repeat(np.array(block.column("train").to_pylist(), bool), pairs.sizes)
            counts = np.bincount(pairs.at[train], minlength=len(pairs.cell))
            for cell, own in pairs.cells():
                contexts, spread = np.unique(pairs.context[own], return_counts=True)
                words, word_at = np.unique(pairs.word[own], return_inverse=True)
                yield batch_of(QUESTIONS, [
                    [cell], [number], [file], [len(words)], [len(word_at)], [_steps(pairs.names[contexts])], [packed(spread, "<u4")],
                    [_steps(pairs.names[words])], [packed(word_at, "<u4")], [packed(counts[own], "<u4")],
                ])

    return run


def _per_cell(side: int, seed: int, found: Callable[[Cell, np.random.Generator, pa.Table], pa.RecordBatch]) -> Mapper:
    """Applies ``found`` to each cell, always with the same random numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "cell"):
            yield found(Cell(rows, side), np.random.default_rng([seed, rows.column("cell")[0].as_py()]), rows)

    return run


def _per_line(folder: str, side: int, finish: Callable[[int, list[np.ndarray]], tuple[list[np.ndarray], list[int]]]) -> Mapper:
    """Adds up the sums of each row's contexts and each column's words, and writes them to a file per line.

    Of a column, ``finish`` gives further sums to write and the totals over its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "line"):
            line = rows.column("line")[0].as_py()
            parts = np.concatenate([_table(s) for s in rows.column("sums").to_pylist()], axis=1)
            names, at = np.unique(parts[0].view(np.uint64), return_inverse=True)
            sums = [np.bincount(at, part, len(names)).astype(np.int64) for part in parts[1:]]
            more, totals = finish(line, sums) if line >= side else ([], [])
            name, _ = write_file(folder, ".sums", iter([_packed_table([names.view(np.int64), *sums, *more])]))
            yield batch_of(FILES, [[line], [name], [totals]])

    return run


def _counted(line: int, sums: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    counts, tables = sums
    return [], [int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum()), int(tables.sum())]


def _parent_seated(first: Totals, seed: int) -> Callable[[int, list[np.ndarray]], tuple[list[np.ndarray], list[int]]]:
    """Seats the tables of all contexts as customers of the parent restaurant, for every seating."""

    def run(line: int, sums: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
        draw, parents = np.random.default_rng([seed, line, 1]), []
        for guests in sums:
            tables, known = (guests > 0).astype(np.int64), max(int((guests > 0).sum()), 1)
            for _ in range(BURN_IN):
                tables = seat(guests, np.full(len(guests), first.new_table(first.words * tables.sum() / known)), draw)
            parents.append(tables)
        return parents, [int(x.sum()) for x in (*sums, *parents)]

    return run


def _answers(first: Totals, totals: Totals, side: int) -> Callable[[Cell, np.random.Generator, pa.Table], pa.RecordBatch]:
    """For every question: the words' training counts, and the pairs' log10 probabilities."""

    def run(cell: Cell, draw: np.random.Generator, rows: pa.Table) -> pa.RecordBatch:
        customers, _ = first.line(cell.row, cell.contexts)
        word_counts, _ = first.line(side + cell.column, cell.words)
        context_tables, words = totals.line(cell.row, cell.contexts), totals.line(side + cell.column, cell.words)
        found = np.zeros(len(cell.counts))
        for i, tables in enumerate(cell.seatings(first, side, draw)):
            chance = parent_chance(first, word_counts, words[i], words[SAMPLES + i], totals.guests[i], totals.parent_tables[i])
            found += (cell.counts - DISCOUNT * tables + (STRENGTH + DISCOUNT * context_tables[i])[cell.context] * chance[cell.word]) / (STRENGTH + customers)[cell.context]
        scores, counts = np.log10(found / SAMPLES)[cell.at], word_counts[cell.word_at]
        cuts = lambda column: np.cumsum(rows.column(column).to_numpy())[:-1]
        return batch_of(ANSWERS, [
            *(rows.column(name).combine_chunks() for name in ("block", "file", "cell")),
            [packed(x, "<u4") for x in np.split(counts, cuts("n_words"))], [packed(x, "<f4") for x in np.split(scores, cuts("n_pairs"))],
        ])

    return run


def _score(folder: str, totals: Totals, side: int) -> Mapper:
    """Sums over the tokens of each text of a block; the answers to it are in the order of its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for answers in grouped(batches, "block"):
            with open_file(folder, answers.column("file")[0].as_py()) as file:
                block = pa.ipc.open_stream(file).read_all()
            pairs = token_pairs(block.column("text").combine_chunks(), side)
            counts, scores = np.zeros(len(pairs.names)), _joined(answers.column("scores"), "<f4").astype(float)
            for (_, own), found in zip(pairs.cells(), answers.column("counts").to_pylist(), strict=True):
                counts[np.unique(pairs.word[own])] = unpacked(found, "<u4")
            first = np.cumsum(pairs.sizes) - pairs.sizes
            base = np.log10((counts + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
            word = pairs.word[pairs.at]
            yield batch_of(SCORES, [
                block.column("doc_id").combine_chunks(), pairs.sizes, np.add.reduceat((counts > 0)[word].astype(np.int64), first),
                np.add.reduceat(base[word], first), np.add.reduceat(scores[pairs.at], first),
            ])

    return run


def fit_totals(asked: DataFrame, side: int, seed: int) -> tuple[Totals, Totals]:
    """Sums of the first seating and of those that count, over questions grouped by cell."""
    folder = qualified(asked.sparkSession, fresh_folder(asked.sparkSession, "seatings"))

    def summed(found: Callable[[Cell, np.random.Generator, pa.Table], pa.RecordBatch], finish: Callable) -> tuple[dict[int, str], np.ndarray]:
        sums = asked.mapInArrow(_per_cell(side, seed, found), "line int, sums binary").repartition("line").sortWithinPartitions("line")
        lines = sums.mapInArrow(_per_line(folder, side, finish), "line int, file string, totals array<long>").collect()
        return {r["line"]: r["file"] for r in lines}, np.sum([r["totals"] for r in lines if r["totals"]] or [[0] * 4], axis=0)

    files, (tokens, words, single, guests) = summed(lambda cell, draw, rows: cell.sums(side, [cell.counts, cell.counts > 0]), _counted)
    first = Totals(int(tokens), int(words), int(single), np.array([guests]), np.array([words]), folder, files)
    files, totals = summed(lambda cell, draw, rows: cell.sums(side, list(cell.seatings(first, side, draw))), _parent_seated(first, seed))
    return first, Totals(first.tokens, first.words, first.single, totals[:SAMPLES], totals[SAMPLES:], folder, files)


def ask_and_answer(texts: DataFrame, side: int, seed: int, folder: str | None = None, block_bytes: int = 8 << 20) -> tuple[DataFrame, Totals]:
    """Log10 probabilities of the pairs of every block of ``texts``, by cell, and the totals of the model.

    The texts of each block are kept in a file below ``folder``.
    """
    folder = folder or qualified(texts.sparkSession, fresh_folder(texts.sparkSession, "texts"))
    asked = texts.select("doc_id", "text", "train").mapInArrow(_ask(folder, side, block_bytes), _ASKED)
    asked = shuffled_once(asked.repartition("cell").sortWithinPartitions("cell", "block"))  # for all passes
    first, totals = fit_totals(asked, side, seed)
    answers = asked.mapInArrow(_per_cell(side, seed, _answers(first, totals, side)), "block long, file string, cell int, counts binary, scores binary")
    return answers, totals


def score_documents(documents: DataFrame, seed: int = 1, block_bytes: int = 8 << 20, cell_bytes: int = 32 << 20) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows marked ``train``.

    ``documents`` has ``doc_id``, ``text`` and ``train``.  Tokens are words between
    white space, A-Z in lower case, and one end per text; null and empty texts
    are that end alone.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the model), one row per input row.  Perplexity is
    10 ** (-score / n_tokens).  Without training rows every word is unknown.
    ``block_bytes`` and ``cell_bytes`` bound what a task holds: so much text, and the pairs of so much text.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    side = math.isqrt(size // cell_bytes) + 1
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("train", F.lit(False)).alias("train")
    )
    folder = qualified(documents.sparkSession, fresh_folder(documents.sparkSession, "texts"))
    answers, totals = ask_and_answer(texts, side, seed, folder, block_bytes)
    scored = answers.repartition("block").sortWithinPartitions("block", "cell").mapInArrow(
        _score(folder, totals, side), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(totals.tokens).cast("long"))
