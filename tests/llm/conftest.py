"""Small tables with awkward rows, built here for the tests."""

from __future__ import annotations

import random

import pytest

from gridlens.session import ship_package


@pytest.fixture(scope="session", autouse=True)
def _package(spark):
    ship_package(spark)


def prose(seed: int, words: int) -> str:
    """Invented text of random letters."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéimnorst", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """doc_id, text: copies, near copies, a shared passage, and null, empty, blank, one-word and long texts."""
    base, shared = prose(1, 300), prose(2, 120)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, prose(3, 80) + " " + shared), (5, shared + "\n" + prose(4, 50)), (6, None), (7, ""),
        (8, " \n.,"), (9, "Word"), (10, prose(5, 20_000)), (11, "ab " * 900), (None, prose(6, 40)), (12, "ΑΣ İ don't <|endoftext|> x y"), (12, prose(7, 30)),
    ]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with further columns whose names clash with ones that operators use."""
    data = [(i, t, 0, "x", -1) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, links int, root string, start int")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
