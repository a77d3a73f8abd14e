"""The manifest of a dataset against trees built row by row."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from gridlens.llm import jobs
from gridlens.llm.manifest import digest, folded, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each node's siblings from the bottom up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 3 * 3 : a // 3 * 3 + 3]
            beside[i] += run[: a % 3] + run[a % 3 + 1 :]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0], beside


def expected(rows: list[tuple]) -> dict[str, tuple]:
    """Subroot, root and siblings of each leaf, for rows of source, doc_id and leaf."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, found = [], {}
    for source in sources:
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((own, *tree([r[2] for r in own])))
    root, above = tree([t[1] for t in trees])
    for (own, subroot, beside), higher in zip(trees, above, strict=True):
        for row, siblings in zip(own, beside, strict=True):
            found[row[1]] = (subroot, root, "".join(siblings + higher))
    return found


def test_manifest_equals_trees_built_by_hand(spark):
    sizes = {"big": 1000, "édge": 243, "more": 244, None: 7, "one": 1, "": 2, "Z": 3, "a": 9}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            rows.append((source, (number * 7919) % 100_003, sha(str(number)), "extra"))
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root_note string").repartition(5)
    found = manifest(table, "source", ["doc_id"]).withColumn("again", folded("leaf")).collect()
    want = expected([r[:3] for r in rows])
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], "".join(s["left"] + s["right"] for s in r["siblings"])) == want[r["doc_id"]]
        assert r["again"] == r["root"] and r["root_note"] == "extra"


def test_one_row_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(None, None, sha("a"))] * 2, "source string, doc_id long, leaf string")
    alone = manifest(table.limit(1), "source", ["doc_id"]).first()
    assert alone["root"] == alone["subroot"] == sha("a") and alone["siblings"] == []
    both = manifest(table, "source", ["doc_id"]).collect()
    assert [r["root"] for r in both] == [sha(sha("a") * 2)] * 2
    assert manifest(table.limit(0), "source", ["doc_id"]).count() == 0


def test_fields_cannot_run_together(spark):
    row = spark.sql("SELECT 'é' AS a, CAST(NULL AS string) AS b, '' AS c, 12 AS d")
    assert row.select(digest("a", "b", "c", "d")).first()[0] == sha("2:é-0:2:12")


def test_lost_line_breaks_are_noticed(spark, small):
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{small}/documents.parquet").withColumn("odd", F.crc32(F.col("doc_id").cast("string")) % 2).collect()}
    found = jobs.dataset_manifest(spark, small).collect()
    assert len(found) == len(texts)
    for r in found:
        row = texts[r["doc_id"]]
        assert r["verified"] == (row["odd"] == 1 or "\n" not in (row["text"] or ""))
