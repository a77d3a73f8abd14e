"""Passages of a benchmark inside documents, found by a prefix-filtered join on rare words."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.storage import broadcast_if_small, stored

#: A run of digits, letters and non-ASCII characters.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(1)), F.array().cast("array<string>"))


def _prefixes(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window of an item: one row per such position, with the windows it stands for.

    An occurrence of a window contains all its words, so one word is a
    sufficient prefix, and the rarest gives the fewest candidates.
    """
    placed = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("at", "word")).join(counts, "word", "left")
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    rarest = placed.withColumn("least", F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "word")).over(ahead))
    return (
        rarest.where(F.col("at") <= F.greatest(F.col("length") - window, F.lit(0)))
        .groupBy("item", F.col("least.at").alias("anchor"), F.col("least.word").alias("word"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of every document repeats passages of ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one.  Words of all documents are counted; each passage is looked up
    by its rarest word, windows that would begin before the document are left
    out, and the rest are compared word for word.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items`` (sorted distinct ids, as text, of items with occurrences), one row
    per input row.  Null and empty texts have no words; items without words never
    occur; rows without an item_id are ignored.  Other columns are not read.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    items = stored(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")),
        "items",
    )
    vocabulary = broadcast_if_small(items.select(F.explode("words").alias("word")).distinct())
    counts = texts.select(F.explode(words_of(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("uses"))
    prefixes = broadcast_if_small(stored(_prefixes(items, counts, window), "prefixes"))
    met = (
        texts.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "word")).join(prefixes, "word")
        .withColumn("shift", F.col("position") - F.col("anchor")).where("shift + last >= 0")
        .select("doc_id", F.struct("item", "shift", F.greatest("first", -F.col("shift")).alias("first"), "last").alias("candidate"))
        .groupBy("doc_id").agg(F.collect_set("candidate").alias("candidates")).withColumnRenamed("doc_id", "held_by")
    )
    # One row per input row: its words, then only the stretches of words that candidates point at.
    numbered = texts.join(met, texts["doc_id"].eqNullSafe(met["held_by"]), "left").select(
        "doc_id", words_of(F.col("text")).alias("words"), F.coalesce("candidates", F.array()).alias("candidates")
    )
    stretches = F.transform("candidates", lambda c: F.struct(
        c["item"].alias("item"), c["first"].alias("first"), (c["shift"] + c["first"]).alias("start"),
        F.slice("words", c["shift"] + c["first"] + 1, c["last"] - c["first"] + window).alias("words"),
    ))
    rows = stored(numbered.select(F.expr("uuid()").alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), stretches.alias("stretches")), "stretches")
    compared = rows.select("row", F.explode("stretches").alias("found")).join(
        broadcast_if_small(items.select("item", "item_id", F.col("words").alias("item_words")), 100_000), F.col("found.item") == F.col("item")
    )
    size = F.least(F.size("item_words"), F.lit(window))
    starts = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("found.words") - size, F.lit(0))),
        lambda j: F.slice("found.words", j + 1, size) == F.slice("item_words", F.col("found.first") + j + 1, size),
    )
    hits = (
        compared.select("row", "item_id", "found.start", size.alias("size"), F.explode(starts).alias("j"))
        .select("row", "item_id", F.explode(F.sequence(F.col("start") + F.col("j"), F.col("start") + F.col("j") + F.col("size") - 1)).alias("word_at"))
        .groupBy("row").agg(F.count_distinct("word_at").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return rows.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
