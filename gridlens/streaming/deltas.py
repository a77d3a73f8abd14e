"""Tables that streaming jobs add to batch by batch, each batch exactly once.

A table is a Parquet folder with one partition per UTC day, so a filter on ``day``
prunes folders.  Micro-batches append; rows carry the number of their batch, so a
batch replayed after a failure adds copies that readers leave out.  Now and then days
held in many small files are written again as few large ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import utc_date
from gridlens.session import setting
from gridlens.sources import store

#: Small files are merged before every batch whose number is a multiple of this.
MERGE_EVERY = 50


def digest(value: Column | str = "value") -> Column:
    """SHA-256 of the payload bytes: the identity of a redelivered message."""
    value = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.sha2(value, 256))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Greatest ``order`` row per key."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_pos", F.row_number().over(w)).where("_pos = 1").drop("_pos")


@dataclass
class BatchTable:
    """Rows added by micro-batches.

    ``fold`` says which rows stand for those of several batches; it gets and returns the
    columns of ``schema`` and ``batch_id``, and must not mind copies of a row or being applied twice.
    ``time`` is the column that decides the day; without one, all rows lie in one partition.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    time: str | None = None

    def add(self, rows: DataFrame, batch_id: int, merge_every: int = MERGE_EVERY) -> None:
        """Append the rows of one batch; repeating a batch changes nothing that readers see."""
        # Spark turns adaptive plans off in stateful streams, and with them the hint that keeps a day in few files
        with setting(rows.sparkSession, "spark.sql.adaptive.enabled", "true"):
            if batch_id and batch_id % merge_every == 0:
                self.merge_small_files(batch_id, merge_every)
            placed = self._placed(rows.select(*self.schema.names, F.lit(batch_id).cast("long").alias("batch_id")))
            store.append(placed.hint("rebalance", "day"), self.path, partition_by="day")

    def merge_small_files(self, before_batch: int, most_files: int = MERGE_EVERY) -> None:
        """Write days of many small files again, keeping the rows of batches before ``before_batch`` that count.

        Nothing may be added meanwhile, which holds between two batches of the stream.  A reader
        that has listed a day's old files fails when they are replaced, and can be started again.
        """
        days = store.fragmented_partitions(self.spark, self.path, most_files)
        if days:
            is_null = F.col("day").isNull() if None in days else F.lit(False)
            rows = self._stored().where(F.col("day").isin([d for d in days if d]) | is_null)
            kept = self.fold(rows.where(F.col("batch_id") < before_batch).drop("day"))
            store.replace_partitions(self._placed(kept), self.path, ["day"], self.schema.names[:1])

    def read(self) -> DataFrame:
        """The rows that count, of all batches."""
        return self.fold(self._stored().drop("day")).drop("batch_id")

    def _stored(self) -> DataFrame:
        fields = [*self.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
        return store.read_parquet_or_empty(self.spark, self.path, T.StructType(fields))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", utc_date(self.time) if self.time else F.lit(None).cast("date"))


def keyed_results(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], time: str | None = None) -> BatchTable:
    """Table of an update-mode aggregate: of each key, the row of the latest batch counts."""
    return BatchTable(spark, path, schema, lambda rows: latest_per_key(rows, keys, ["batch_id"]), time)


def summed_changes(spark: SparkSession, path: str, schema: T.StructType, key: str) -> BatchTable:
    """Table of changes, one row per key and batch, that add up to each key's totals."""
    totals = [F.sum(c).alias(c) for c in schema.names if c != key]
    return BatchTable(
        spark, path, schema,
        lambda rows: rows.dropDuplicates([key, "batch_id"]).groupBy(key).agg(*totals, F.max("batch_id").alias("batch_id")),
    )
