"""The language model's probabilities and seatings, against sums and exact distributions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridlens.llm import jobs
from gridlens.llm.language_model import DISCOUNT, END, ask_and_answer, score_documents, seat, token_pairs, unpacked


def name_of(word: str) -> int:
    return next(int(n) for n in token_pairs(pa.array([word]), 1).names if n != END)


def test_probabilities_after_each_context_add_up_to_one(spark):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{int(x)}" for x in draw.exponential(40, 60)) for _ in range(200)]  # made-up words
    known = sorted({word for text in texts for word in text.split()})
    contexts = [*known[:60], "new"]
    texts += [" ".join(f"{context} {word}" for word in (*known, "unknown")) + f" {context}" for context in contexts]
    rows = [(0, i, text, i < 200) for i, text in enumerate(texts)]
    answers, _ = ask_and_answer(spark.createDataFrame(rows, "block int, doc_id long, text string, train boolean").coalesce(1), side=3, seed=5)
    found = answers.orderBy("cell").collect()
    chances = 10 ** np.concatenate([unpacked(r["scores"], "<f4") for r in found]).astype(float)
    pairs = token_pairs(pa.array(texts), 3)
    assert len(found) == 9 and len(chances) == len(pairs.cell) and (chances > 0).all()
    for context in contexts:  # all unknown words share one probability
        own = (pairs.names[pairs.context] == name_of(context)) & (pairs.names[pairs.word] != name_of("new"))
        assert own.sum() == len(known) + 2
        assert np.isclose(chances[own].sum(), 1, atol=1e-5)


def test_every_word_is_a_context_of_its_own(spark):
    pairs = [f"first{i} second{i}" for i in range(600)]  # made-up words
    rows = [(i, text, True) for i, text in enumerate(pairs * 20)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()
    assert len(found) == len(rows)
    assert min(r["score"] for r in found) > -np.log10(600) - 0.2  # only the first word is uncertain


def test_seating_follows_the_exact_distribution():
    size, novelty = 6, 0.4
    ways = np.zeros((size + 1, size + 1))  # weight of all partitions of i customers over t tables
    ways[1, 1] = 1
    for i in range(1, size):
        for t in range(1, i + 1):
            ways[i + 1, t] += ways[i, t] * (i - DISCOUNT * t)
            ways[i + 1, t + 1] += ways[i, t]
    exact = ways[size] * novelty ** np.arange(size + 1)
    exact /= exact.sum()
    n = 60_000
    found = np.bincount(seat(np.full(n, size), np.full(n, novelty), np.random.default_rng(2), tries=30), minlength=size + 1) / n
    assert np.abs(found - exact).max() < 0.02
    assert seat(np.array([0, 1]), np.ones(2), np.random.default_rng(0)).tolist() == [0, 1]


def test_result_does_not_depend_on_the_size_of_blocks(spark, documents, small):
    rows = documents.withColumn("train", documents["doc_id"] % 2 == 0)
    whole, cut = (sorted(score_documents(rows, **size).select("n_tokens", "n_known", "score").collect()) for size in ({}, {"block_bytes": 5_000}))
    assert np.allclose(np.array(whole, float), np.array(cut, float), rtol=1e-5)


def test_texts_are_never_shuffled(spark, documents):
    plan = score_documents(documents.withColumn("train", documents["doc_id"] % 2 == 0))._jdf.queryExecution().toString()
    assert "Exchange" in plan and "text#" not in plan


def test_held_out_documents_score_better_than_by_word_frequency(spark, medium):
    found = [r for r in jobs.language_model_scores(spark, medium).collect() if r["held_out"]]
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
