"""Operators over documents against brute force, on small awkward tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.decontamination import contamination
from gridlens.llm.language_model import score_documents
from gridlens.llm.near_duplicates import near_duplicate_classes
from gridlens.llm.packing import pack_documents, pack_lengths
from gridlens.llm.repeats import remove_repeats
from gridlens.llm.secrets import find_secrets, redact_secrets
from gridlens.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from gridlens.llm.tokens import TextEncoder, tokenizer_path
from gridlens.llm.toxicity import LexiconAutomaton, score_toxicity
from tests.llm.conftest import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def ids_of(text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("chunk", [2048, 1])
def test_near_duplicates_equal_brute_force(documents, rows, chunk):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for _, t in rows]
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    found = near_duplicate_classes(documents, chunk_texts=chunk).collect()
    assert Counter((r["doc_id"], r["links"]) for r in found) == Counter(zip((i for i, _ in rows), links, strict=True))
    assert {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] in (1, 2, 3, 4)} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_contamination_equals_brute_force(spark, documents, rows):
    passage = " ".join(words(rows[3][1])[70:110])
    items = [(1, passage.upper().replace("É", "é")), (2, "word"), (3, None), (4, ""), (5, "never seen here"), (None, passage), (1, passage)]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w and item else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    result = contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in result.collect()) == Counter(expected)


def test_contamination_of_a_document_that_starts_inside_an_item(spark):
    item = [f"w{i}" for i in range(30)]
    # w12 is the rarest word, so it stands for all windows around it.
    texts = [(1, " ".join(item[5:19] + ["other"] * 9)), (2, " ".join(item[:5] + ["other"] * 9)), (3, " ".join(w for w in item if w != "w12"))]
    found = contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()} == {1: (14, ["7"]), 2: (0, []), 3: (29, ["7"])}


def test_repeats_equal_brute_force(documents, rows):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    expected = Counter()
    for (doc_id, _), b in zip(rows, data, strict=True):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected[doc_id, len(b), bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in remove_repeats(documents).collect()) == expected


def test_repeats_merge_a_bounded_number_of_bytes(spark, monkeypatch):
    from gridlens.llm import repeats

    merge = repeats._merge

    def watched(length, bytes_at_once):
        def run(batches):
            batches = list(batches)
            for group in repeats.grouped(iter(batches), "gram"):
                if sum(map(len, group.column("bytes").to_pylist())) > bytes_at_once:
                    raise MemoryError("too many bytes share a gram")
            yield from merge(length, bytes_at_once)(iter(batches))

        return run

    # Every text holds a passage too short to count; each third one has more of its surroundings in common with others.
    passage, longer = prose(1, 400)[:300], prose(2, 400)[:250]
    texts = [(i, f"{prose(100 + i, 90)}{passage}{longer if i % 3 == 0 else ''}{prose(500 + i, 90)}") for i in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    expected = {r["doc_id"]: (r["spans"], r["kept"]) for r in remove_repeats(documents).collect()}
    assert [len(expected[i][0]) for i in range(4)] == [1, 0, 0, 1]
    monkeypatch.setattr(repeats, "_merge", watched)
    assert {r["doc_id"]: (r["spans"], r["kept"]) for r in remove_repeats(documents, bytes_at_once=4000).collect()} == expected


def test_token_files_round_trip(documents, rows, work_dir):
    folder = f"{work_dir}/token-file-test"
    files = write_token_files(documents, folder, tokenizer_path("word_bpe_49k.json"), end_id=1, ids_per_file=5000)
    read = sorted(read_token_files(files, folder).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read] == [(i, ids_of(t, 1)) for i, t in ordered]
    assert [r["start"] for r in read] == np.cumsum([0, *(r["n_tokens"] for r in read[:-1])]).tolist()
    first = files.orderBy("part", "number").first()
    assert TokenFile(folder, first["file"]).document(0).tolist() == ids_of(ordered[0][1], 1)


def test_encoder_forgets_the_words_used_longest_ago(rows):
    encoder, learned = TextEncoder(tokenizer_path("word_bpe_49k.json"), most_kept=40), []
    learn = encoder._learn
    encoder._learn = lambda chunks: learn(learned.append(len(chunks)) or chunks)
    first, second, third = (pa.array([" ".join(f"{name}{i}" for i in range(size))]) for name, size in (("a", 30), ("b", 30), ("c", 5)))  # made-up words
    for texts in (first, second, third, second, first):
        assert encoder.encode(texts) == [np.array(ids_of(texts[0].as_py(), 0)[:-1], "<u4").tobytes()]
    assert learned == [30, 30, 5, 30]
    texts = [text for _, text in rows]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)) == [np.array(ids_of(text, 0)[:-1], "<u4").tobytes() for text in texts]


def test_elias_fano_gives_back_every_value():
    draw = np.random.default_rng(3)
    for values in ([], [0], [0, 0, 5, 5], np.sort(draw.integers(0, 10**9, 1000)), np.arange(500)):
        code = EliasFano.from_bytes(EliasFano.of(np.array(values, np.int64)).to_bytes())
        assert code.values().tolist() == list(values) == [code[i] for i in range(len(values))]


def test_packing_holds_every_id_once(documents, rows):
    pieces = pack_documents(documents.where("doc_id <> 12"), tokenizer_path("word_bpe_49k.json"), end_id=2).toPandas()
    for doc_id, text in rows:
        if doc_id not in (None, 12):
            own = pieces[pieces.doc_id == doc_id].sort_values("start")
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids_of(text, 2)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    groups = pack_lengths([3000, 3000, 3000, 1000, 1000, 90], 4096)
    assert len(groups) == 3 and sorted(i for g in groups for i in g) == list(range(6))


def test_secrets(spark):
    # Invented credentials.
    texts = [(i, f"the password = 'a{i:07d}bc' and AKIA{'QWERTZUIOPAS'}{i % 10}{i % 7} é {i:032x} end") for i in range(60)]
    texts += [(100, None), (101, ""), (102, "password: short"), (103, "no secret here 4929123412341234")]
    found = {r["doc_id"]: r["spans"] for r in find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [s["kind"] for s in found[7]] == ["assign", "access", "hex"]
    assert all(not found[i] for i in (100, 101, 102, 103))
    text = dict(texts)[7]
    assert [text[s["start"] : s["end"]] for s in found[7]][2] == f"{7:032x}"
    clean = redact_secrets(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id = 7").first()["text"]
    assert clean == "the [secret]' and [secret] é [secret] end"


def test_secrets_without_a_name_are_found_by_their_form(spark):
    # Invented credentials.
    draw = random.Random(4)
    value = lambda: "".join(draw.choices("0123456789abcdef", k=18))
    texts = [(i, f"{prose(i, 60)} password={value()} {prose(900 + i, 60)} {' '.join(f'192.168.{i + 10}.{j}' for j in range(10, 25))}") for i in range(60)]
    bare = {100 + i: value() for i in range(40)}
    texts += [(i, f"{prose(i, 9)} {v}") for i, v in bare.items()]
    found = {r["doc_id"]: r["spans"] for r in find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    strings = {i: [dict(texts)[i][s["start"] : s["end"]] for s in spans if s["kind"] == "form"] for i, spans in found.items()}
    assert sum(strings[i] == [v] for i, v in bare.items()) >= 0.9 * len(bare)
    assert not any(strings[i] for i in range(60))


def test_named_secrets_equal_plain_patterns(spark):
    # Made-up strings of fragments that form, break and overlap the patterns.
    draw = random.Random(5)
    parts = ["password", "PassWd", "api_key", "apikey", "Token", "=", ": ", ' = "', "'", "AKIA", "akia", "QWERTZ12", "0123456789abcdef", "ſecret", "K", "é", " ", "\n", "-._"]
    texts = [(i, "".join(draw.choices(parts, k=draw.randint(1, 40)))) for i in range(400)] + [(900, None), (901, ""), (0, "AKIA" * 9)]
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for i, text in texts:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        expected.append((i, tuple((("assign", "access", "hex")[k], a, b) for a, k, b in sorted(spans))))
    found = find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], tuple(tuple(s) for s in r["spans"] if s["kind"] != "form")) for r in found) == Counter(expected)


def test_toxicity_learns_terms_and_their_misspellings(spark):
    # Invented insults; every text has other neighbours for them.
    texts = [(i, f"{prose(i, 20)} {'grumblefink' if i % 4 == 0 else ''} {prose(1000 + i, 20)}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None), (903, 1), (904, 1)], "doc_id long, toxic int")
    asked = [(900, "you grumblefink"), (901, "you grumblfink"), (902, prose(5000, 9)), (903, None), (904, "")]
    asked += [(905, "\"you silly grumblefink\" isn't what we say"), (906, "don't you silly grumblefink can't"), (907, "„you grumblefink“ and 'silly grumblefink'")]
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(texts + asked, "doc_id long, text string"), labels).collect()}
    assert scores[900] > 0.5 and scores[901] > 0.5 and max(scores[i] for i in (902, 903, 904)) < 0.5
    assert max(scores[905], scores[907]) < 0.5 < scores[906]  # quoted, quoted, and meant
    automaton = LexiconAutomaton(["stone", "cat"])
    assert [automaton.match(w) for w in ("stone", "stne", "stonee", "stane", "stoen", "cat", "cut")] == [("stone", 0), *[("stone", 1)] * 3, None, ("cat", 0), None]


def test_language_model_counts_and_beats_word_frequencies(spark, documents, rows):
    marked = documents.withColumn("train", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)))
    token = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = [(i, [*token.findall((t or "").translate(LOWER)), None]) for i, t in rows]
    counts = Counter(w for i, own in tokens if i is None or i % 3 for w in own)
    n, v = counts.total(), len(counts)
    expected = sorted((len(own), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), 6)) for _, own in tokens)
    found = score_documents(marked).collect()
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {n}
    assert sum(r["score"] for r in found if r["doc_id"] == 3) > sum(r["base_score"] for r in found if r["doc_id"] == 3)


def test_language_model_learns_pairs_of_words(spark):
    # All words end in the same letter and are equally frequent; only the whole word before tells what follows.
    follows = {f"{c}a": f"{d}a" for c, d in zip("bcdfghjk", "lmnpqrst", strict=True)}
    texts = [(i, " ".join(f"{w} {follows[w]}" for w in random.Random(i).choices(sorted(follows), k=30)), True) for i in range(40)]
    texts += [(100, "ba la ca ma da na", False), (101, "ba ma ca na da la", False)]
    scores = {r["doc_id"]: r["score"] for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string, train boolean")).collect()}
    assert scores[100] > scores[101] + 3


def test_empty_tables(spark, nothing):
    path = tokenizer_path("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicate_classes(nothing), contamination(nothing, benchmark), remove_repeats(nothing), find_secrets(nothing), score_toxicity(nothing, labels),
        pack_documents(nothing, path, 2), score_documents(nothing.withColumn("train", F.lit(True))),
    ):
        assert result.count() == 0
    assert os.path.exists(path)
