"""Jobs over whole corpora: ``job(spark, data_dir) -> DataFrame``, each applying one operator.

``data_dir`` holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, language_model, manifest, near_duplicates as similar, neighbours, packing, repeats, secrets, shared_windows, token_files as tokens_on_disk, toxicity, warc, whitening
from gridlens.llm.storage import stored
from gridlens.llm.tokens import tokenizer_path
from gridlens.session import fresh_folder

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _remainder(doc_id: Column, parts: int) -> Column:
    """Stable split of documents into ``parts``, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % parts


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as files of token ids, and what a reader finds in them."""
    folder = fresh_folder(spark, "tokens")
    files = tokens_on_disk.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_path(TOKENIZER), end_id=1)
    return tokens_on_disk.read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives, and the records that a reader finds in them."""
    folder = fresh_folder(spark, "archives")
    index = warc.write_archives(read(spark, data_dir, "pages"), folder)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of the documents."""
    documents = read(spark, data_dir, "documents")
    remainder = _remainder(F.col("doc_id"), 10)
    marked = documents.select("doc_id", "text", F.coalesce(remainder != 0, F.lit(False)).alias("train"))
    return language_model.score_documents(marked).select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a string of 400 bytes occurring elsewhere, too."""
    cleaned = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with a checksum of every piece."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of named kinds, a checksum of their places, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    named = F.filter("spans", lambda s: s["kind"] != "form")
    return secrets.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of the documents."""
    labels = read(spark, data_dir, "labels").where(_remainder(F.col("doc_id"), 5) != 0)
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels)
    held_out = F.coalesce(_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of each document: five-word shingles, similarity 0.8."""
    return similar.near_duplicate_classes(read(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of each document, and whether the proof notices that half of them lost their line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(_remainder(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = read(spark, data_dir, "documents").select(
        "doc_id", "source", manifest.digest(*fields, "text").alias("leaf"), manifest.digest(*fields, changed).alias("changed_leaf")
    )
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest.manifest(leaves, "source", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), manifest.folded("changed_leaf").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str, most_components: int = 32) -> DataFrame:
    """The main components of each embedding, uncorrelated and with variance 1, one row per vector and component.

    Entries are taken in steps of 1/64, as whole numbers, so ``deviation`` (the squared distance from the mean, times n squared) is exact.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = whitening.usable(read(spark, data_dir, "embeddings"), "embedding").select("vec_id", steps.alias("steps"))
    vectors = stored(vectors.withColumn("vector", F.col("steps").cast("array<double>")), "vectors")
    model = whitening.fit_whitening(vectors, most_components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with("steps", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
    return whitening.whiten(vectors.select("vec_id", "vector", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation")), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(e) for e in model.explained]), "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def unshared_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier document holds, too."""
    cleaned = shared_windows.remove_shared_windows(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
