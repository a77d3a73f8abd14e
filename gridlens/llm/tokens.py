"""Token ids of whole texts, encoding every distinct piece of text once."""

from __future__ import annotations

import itertools
import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes that byte-level tokenizers write as themselves; the others become characters from 256 on.
_PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PLAIN_BYTES))}


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return values[at]


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer that never joins text across white space.

    Natural text repeats its words, so ids are kept per blank-separated chunk, and
    only new chunks are encoded.  Chunks are found and their ids put together for
    many texts at once.  Beyond ``most_kept`` chunks, those used longest ago are forgotten.
    Results equal ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str, most_kept: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        self.end = settings["model"]["end_of_word_suffix"]
        if settings["model"]["type"] != "BPE" or not split.get("invert") or split["behavior"] != "Removed" or not self.end:
            raise ValueError("the tokenizer must be a BPE tokenizer with word ends that drops white space")
        self.lines = regex.compile(split["pattern"]["Regex"] + r"|\n")
        self.added = [token["content"] for token in settings["added_tokens"]]
        #: The same model over pieces that are already normal, split and written as byte names.
        self.pieces = Tokenizer(self.tokenizer.model)
        self.pieces.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(self.end)]] = True
        self.lowers = self.tokenizer.normalizer.normalize_str(string.ascii_letters) == string.ascii_letters.lower()
        self.most_kept = most_kept
        #: Chunks, where the ids of each start in ``ids``, how many they are, and the call that last used it.
        self.known = pa.array([""], pa.large_string())
        self.starts, self.sizes, self.used = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids, self.calls = np.zeros(0, "<u4"), 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        last = np.cumsum(pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False))
        chunks = split.flatten().dictionary_encode()
        place = self._places(chunks.dictionary)[chunks.indices.to_numpy(zero_copy_only=False)]
        sizes = self.sizes[place]
        data = _taken(self.ids, self.starts[place], sizes).tobytes()
        cuts = (np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], last))] * 4).tolist()
        return [data[start:end] for start, end in zip(cuts[:-1], cuts[1:], strict=True)]

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Where different ``chunks`` stand among the known ones, after encoding those that are new."""
        self.calls += 1
        if len(self.known) > self.most_kept:
            self._forget()
        place = pc.index_in(chunks, value_set=self.known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(self.known) + np.arange(len(new))
            fresh = chunks.take(pa.array(new))
            names = fresh.to_pylist()
            found = list(map(self._learn(names).__getitem__, names))
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self._keep(pa.concat_arrays([self.known, fresh]), np.concatenate((self.sizes, sizes)), np.concatenate((self.ids, np.frombuffer(b"".join(found), "<u4"))))
            self.used = np.concatenate((self.used, np.zeros(len(new), np.int64)))
        self.used[place] = self.calls
        return place

    def _keep(self, known: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.known, self.sizes, self.ids, self.starts = known, sizes, ids, np.cumsum(sizes) - sizes

    def _forget(self) -> None:
        """Keep the half of the chunks that was used last."""
        half = max(self.most_kept // 2, 1)
        kept = np.flatnonzero(self.used >= np.partition(self.used, -half)[-half])
        self._keep(self.known.take(pa.array(kept)), self.sizes[kept], _taken(self.ids, self.starts[kept], self.sizes[kept]))
        self.used = self.used[kept]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of new chunks."""
        learned = {"": b""}
        special: set[str] = set()
        if any(token in "\n".join(chunks) for token in self.added):
            special = {chunk for chunk in chunks if any(token in chunk for token in self.added)}
            chunks = [chunk for chunk in chunks if chunk not in special]
        plain: list[str] = []
        others: list[str] = []
        for chunk in chunks:
            (plain if chunk.isascii() else others).append(chunk)
        if self.lowers:
            learned |= self._learn_normal(plain, "\n".join(plain).lower())
        else:
            others += plain
        normal = self.tokenizer.normalizer.normalize_str(" ".join(others))
        if normal.count(" ") == max(len(others) - 1, 0):
            learned |= self._learn_normal(others, normal.replace(" ", "\n"))
        else:  # other white space inside chunks
            special.update(others)
        for chunk in special:
            learned[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return learned

    def _learn_normal(self, chunks: list[str], normal: str) -> dict[str, bytes]:
        """Encode the pieces of all chunks, given as lines of normal text, in a few calls and cut the ids where words end."""
        if not chunks:
            return {}
        flat = self.lines.findall(normal + "\n")
        new = list(set(flat) - {"\n"})
        named = "\n".join(new).encode().decode("latin-1").translate(_BYTE_NAMES | {10: 10}).split("\n")
        lines = [" ".join(named[i : i + 500]) for i in range(0, len(named), 500)]
        encoded = self.pieces.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in encoded), "<u4")
        cuts, data = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), ids.tobytes()
        known = {piece: data[start:end] for piece, start, end in zip(new, [0, *cuts[:-1]], cuts, strict=True)} | {"\n": b""}
        parts = list(map(known.__getitem__, flat))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        cuts, data = np.cumsum(sizes)[sizes == 0].tolist(), b"".join(parts)  # only line ends have no ids
        return {chunk: data[start:end] for chunk, start, end in zip(chunks, [0, *cuts[:-1]], cuts, strict=True)}


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder of a tokenizer file, with what it has encoded so far."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
