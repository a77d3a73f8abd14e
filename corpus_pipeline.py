"""From raw documents to packed training sequences: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.decontamination import contamination, words_of
from gridlens.llm.jobs import TOKENIZER, read
from gridlens.llm.near_duplicates import near_duplicate_classes
from gridlens.llm.packing import pack_documents
from gridlens.llm.secrets import redact_secrets
from gridlens.llm.storage import stored
from gridlens.llm.tokens import tokenizer_path
from gridlens.llm.toxicity import score_toxicity
from gridlens.session import ship_package


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``doc_id``, and the given id as ``given_id``.

    Ids may be missing or repeated, so decisions go by row.  ``docs`` is read from files,
    whose rows have the same place in every scan, and so the same number.
    """
    return docs.withColumnRenamed("doc_id", "given_id").withColumn("doc_id", F.monotonically_increasing_id())


def _without(rows: DataFrame, rejected: DataFrame, columns: list[str]) -> DataFrame:
    """Numbered ``rows`` without the ``rejected`` ones, with their given ids."""
    kept = rows.join(rejected.select("doc_id"), "doc_id", "left_anti")
    return kept.drop("doc_id").withColumnRenamed("given_id", "doc_id").select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic.

    A label counts for all rows with its id.  Rows without text stay, and so do all rows where no label tells what is toxic.
    """
    ship_package(spark)
    rows = _numbered(docs)
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("given_id"), "toxic")
    labels = rows.select("given_id", "doc_id").join(labels, "given_id").select("doc_id", "toxic")
    return _without(rows, score_toxicity(rows, labels).where("score >= 0.5"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates: the first in the table.

    Copies of a row go, too.  Rows without words stay, as they are like no other.
    """
    ship_package(spark)
    rows = _numbered(docs)
    return _without(rows, near_duplicate_classes(rows).where("doc_id <> class_id"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str, window: int = 10) -> DataFrame:
    """Documents without a passage of ten words from the benchmark.

    Items of fewer words could occur anywhere and reject nothing.  Rows without text stay.
    """
    rows = _numbered(docs)
    benchmark = read(spark, sf_dir, "benchmark").where(F.size(words_of(F.col("text"))) >= window)
    return _without(rows, contamination(rows, benchmark, window).where("n_hit > 0"), docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date; rows without text stay as they are."""
    ship_package(spark)
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 4096 token ids.

    Every row is packed, copies too; a row without text is its end mark alone.
    """
    ship_package(spark)
    return pack_documents(docs, tokenizer_path(TOKENIZER), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; an empty table passes through all of them."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
