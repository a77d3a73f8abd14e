"""Stored tables on a shared file system.

Two layouts are used:

* **append-only tables** - every load or micro-batch appends rows that carry
  their write order; readers resolve the current row of each key (see
  ``gridlens.operators.keyed``).  Appends are idempotent under that
  resolution: replaying a batch adds identical rows that resolve to the same
  winner.
* **versioned folders** - saved models go into a folder of their own, and a small
  marker file renamed into place makes it the current one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema; an absent folder reads as empty."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a table folder; with ``partition_by`` an empty frame writes no data folder."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: list[str], sort_by: list[str]) -> None:
    """Write ``rows`` to a table partitioned ``by`` columns, in place of the partitions that they fall in.

    Other partitions stay.  ``rows`` may be derived from the table itself: new files are
    moved into place when all are written.  Writing the same rows again changes nothing.
    Files are sorted, so that readers skip what their filter on the first columns excludes.
    """
    placed = rows.hint("rebalance", *by).sortWithinPartitions(*by, *sort_by)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def fragmented_partitions(spark: SparkSession, path: str, most_files: int, small_bytes: int = 16 << 20) -> list[str | None]:
    """Values of the first partition column whose folders hold over ``most_files`` files of less than ``small_bytes`` on average.

    Going by the average, a partition of large files is written again only when many small ones have joined it.
    """
    fs, root = hadoop_path(spark, path)
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        _, equals, value = status.getPath().getName().partition("=")
        if equals:
            held = fs.getContentSummary(status.getPath())
            if held.getFileCount() > most_files and held.getLength() < small_bytes * held.getFileCount():
                found.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return found


class VersionedTable:
    """Saved models, of which readers always see one complete, published version."""

    MARKERS = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> list[tuple[int, str]]:
        fs, p = hadoop_path(self.spark, f"{self.root}/{self.MARKERS}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.isdigit():
                out.append((int(name), name))
        return sorted(out)

    def current_path(self) -> str | None:
        """The folder of the latest published version, or None before the first one."""
        markers = self._markers()
        if not markers:
            return None
        fs, p = hadoop_path(self.spark, f"{self.root}/{self.MARKERS}/{markers[-1][1]}")
        stream = fs.open(p)
        try:
            name = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return f"{self.root}/{name}"

    def new_version_path(self) -> str:
        """A fresh folder for the next version; write into it, then publish it."""
        return f"{self.root}/v-{uuid.uuid4().hex[:16]}"

    def publish_folder(self, path: str) -> str:
        """Make a written folder the current version, by renaming a marker that names it into place."""
        markers = self._markers()
        fs, pending = hadoop_path(self.spark, f"{self.root}/{self.MARKERS}/.pending-{uuid.uuid4().hex}")
        out = fs.create(pending, False)
        try:
            out.write(bytearray(path.removeprefix(f"{self.root}/").encode("utf-8")))
        finally:
            out.close()
        number = markers[-1][0] + 1 if markers else 1
        # rename refuses an existing target, so of two publishers at once each takes its own number
        while not fs.rename(pending, hadoop_path(self.spark, f"{self.root}/{self.MARKERS}/{number:012d}")[1]):
            if not fs.exists(pending):
                raise RuntimeError(f"could not publish a version under {self.root}")
            number += 1
        return path
