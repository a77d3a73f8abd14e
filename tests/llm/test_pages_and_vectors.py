"""Web archives and nearest neighbours, on small awkward tables."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import zstandard

from gridlens.llm.neighbours import in_cells, nearest
from gridlens.llm.storage import file_system, open_file, qualified
from gridlens.llm.token_files import read_token_files, write_token_files
from gridlens.llm.tokens import tokenizer_path
from gridlens.llm.warc import read_archives, write_archives


def test_archives_round_trip(spark, work_dir):
    pages = [(1, "http://a", "<p>é</p>\r\n\r\nx"), (2, "http://b", None), (3, None, ""), (4, "bad\nurl", "<p>é</p>\r\n\r\nx"), (None, "c", "z"), (5, "d", "y" * 300_000)]
    folder = f"{work_dir}/archive-test"
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, frame_bytes=1000)
    found = {r["page_id"]: r for r in read_archives(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), None: ("response", None), 5: ("response", None),
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page_id]["html"] in (html or "", None)
    with open_file(folder, index.first()["file"]) as file:  # any reader can unpack the whole file
        assert zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_nearest_finds_most_true_neighbours(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 8))
    vectors[100:160] = vectors[100]  # a much repeated vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0]), (9005, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=10, cell_rows=200).collect()
    assert {r["query_id"] for r in found} == set(range(0, 1500, 20)) and all(r["vec_id"] < 1500 for r in found)
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        own = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(own) & set(best))
        if query == 100:
            assert own == best  # ties go to the smaller id
    assert hits >= 0.9 * 750
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_no_cell_holds_many_queries_or_candidates_and_no_pair_is_missed(spark):
    index = spark.range(500).selectExpr("id AS vec_id", "array(1d) AS embedding", "if(id < 450, 0, 1) AS part")
    searches = spark.range(1000, 1400).selectExpr("id AS vec_id", "array(1d) AS embedding", "if(id < 1390, 0, 1) AS part")
    cells = in_cells(index, searches, cell_rows=50).toPandas()
    assert cells.groupby(["cell", "is_query"]).size().max() < 100
    pairs = cells[cells.is_query].merge(cells[~cells.is_query], on="cell")
    assert len(pairs) == len(pairs[["vec_id_x", "vec_id_y"]].drop_duplicates()) == 450 * 390 + 50 * 10


def test_a_folder_without_a_scheme_lies_on_the_default_file_system(spark, work_dir):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    assert file_system(qualified(spark, work_dir))[1] == work_dir
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "hdfs://localhost:9000")
    try:
        assert qualified(spark, "/shared/work") == "hdfs://localhost:9000/shared/work"
        assert qualified(spark, "file:///tmp/x") == "file:/tmp/x"
    finally:
        settings.set("fs.defaultFS", before)


def test_binary_files_of_empty_tables(spark, nothing, work_dir):
    files = write_token_files(nothing, f"{work_dir}/no-tokens", tokenizer_path("word_bpe_49k.json"), end_id=1)
    assert read_token_files(files, f"{work_dir}/no-tokens").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, f"{work_dir}/no-pages"), f"{work_dir}/no-pages").count() == 0
