"""Every stage keeps clean documents and applies its decisions."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.conftest import prose


def test_stages_keep_columns_and_drop_only_what_they_reject(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    assert corpus_pipeline.near_duplicate_classes(docs).where("links > 0").isEmpty()
    assert corpus_pipeline.contamination(docs, corpus_pipeline.read(spark, folder, "benchmark")).where("n_hit > 0").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


COLUMNS = "doc_id long, text string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    """A function that stores made-up documents, and a benchmark and labels with them, as files."""

    def write(rows):
        docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in rows], COLUMNS)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        items = [(1, "hello"), (2, prose(50, 30)), (3, None), (None, prose(51, 30))]
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        insults = [(i, 1 if t and "grumblefink" in t else 0) for i, t in rows if i is not None]  # an invented term
        spark.createDataFrame(insults, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)

    return write


def texts(df) -> list:
    return sorted((r["text"] for r in df.collect()), key=str)


def test_near_duplicates_go_row_by_row(spark, corpus):
    near = prose(1, 200).split()
    near[100] = "changed"
    rows = [(1, prose(1, 200)), (7, " ".join(near)), (7, prose(2, 50)), (None, prose(1, 200)), (None, prose(3, 50)), (8, None), (8, None), (9, ""), (10, prose(2, 50))]
    docs, folder = corpus(rows)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    left = texts(kept)
    assert [t for t in left if not t] == ["", None, None]
    assert len(left) == 6 and prose(2, 50) in left and prose(3, 50) in left


def test_only_whole_passages_are_contamination(spark, corpus):
    rows = [(1, "hello " + prose(1, 40)), (2, prose(3, 20)), (2, prose(4, 9) + " " + prose(50, 30)), (None, prose(50, 30)), (None, prose(5, 30)), (3, None), (4, "")]
    docs, folder = corpus(rows)
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and texts(kept) == sorted([t for i, t in rows if not t or "hello" in t or t in (prose(3, 20), prose(5, 30))], key=str)


def test_toxic_documents_go_row_by_row(spark, corpus):
    clean = [(i, prose(i, 30)) for i in range(200)]
    toxic = [(i, prose(i, 15) + " you grumblefink " + prose(-i, 15)) for i in range(200, 240)]
    odd = [(None, prose(900, 10) + " you grumblefink " + prose(901, 10)), (None, prose(902, 20)), (5, prose(903, 10) + " you grumblefink"), (6, None), (7, "")]
    docs, folder = corpus([*clean, *toxic, *odd])
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and texts(kept) == sorted([t for _, t in clean] + [odd[1][1], None, ""], key=str)


def test_redaction_and_packing_keep_every_row(spark, corpus):
    rows = [(1, "password: hunter2hunter2"), (1, "password: hunter2hunter2"), (None, prose(1, 5000)), (2, None), (3, "")]  # made-up credential
    docs, folder = corpus(rows)
    clean = corpus_pipeline.redact(spark, docs, folder)
    assert clean.columns == docs.columns and clean.count() == 5 and clean.where("text like '%hunter2%'").isEmpty()
    assert clean.where("text is not null and n_chars <> char_length(text)").isEmpty()
    pieces = corpus_pipeline.pack(spark, clean, folder)
    assert pieces.where("start = 0").count() == 5


def test_stages_take_an_empty_table(spark, corpus):
    docs, folder = corpus([(1, "x")])
    docs = docs.where("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
