"""History CSV exports: binding, typing and acceptance of lines.

Lines arrive as text with their file name and line number (``meter_csv``) or
as headered CSV files.  Fields bind by column name, never by position, and are
typed with ``try_`` casts so one bad field nulls only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.parsing import empty_to_null, parse_local_timestamp, parse_number
from gridlens.schemas import MEASURES, READING_FIELDS, TEXT_FIELDS

MISSING_REGION = "missing_region"
BAD_TIMESTAMP = "bad_timestamp"


def _cells(line: Column) -> Column:
    """Fields of a CSV line; quoted ones may hold commas and doubled quotes."""
    outside_quotes = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    unquoted = lambda c: F.when(F.startswith(c, F.lit('"')), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    return F.when(F.contains(line, F.lit('"')), F.transform(F.split(line, outside_quotes, -1), unquoted)).otherwise(F.split(line, ",", -1))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV export files as text lines, bound by each file's own header, with line numbers.

    Columns may come in any order and number, also from file to file.  ``source_file`` is the file name and ``line_no`` the line's
    number in its file (the header is line 1; blank lines count but give no row),
    exact even when Spark splits a large file across tasks: lines are numbered
    within each split in reading order, and each split is offset by the line
    counts of the earlier splits of its file - a frame of one row per split.
    Records are single lines (no quoted line breaks).
    """
    located = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value"),
    )
    within = Window.partitionBy("source_file", "_split").orderBy("_order")
    numbered = located.withColumn("_pos", F.row_number().over(within))
    splits = numbered.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    lines = numbered.join(offsets, ["source_file", "_split"]).select(
        "source_file", (F.col("_offset") + F.col("_pos")).cast("long").alias("line_no"), F.rtrim("value", F.lit("\r")).alias("value")
    ).withColumn("_cells", _cells(F.col("value")))
    names = F.transform("_cells", lambda c: F.trim(F.ltrim(c, F.lit("\ufeff"))))  # a file may begin with a byte order mark
    headers = lines.where("line_no = 1").select("source_file", names.alias("_header"))
    return lines.where((F.col("line_no") > 1) & (F.trim("value") != "")).join(headers, "source_file").select(
        "source_file", "line_no",
        *[F.get("_cells", (F.array_position("_header", f) - 1).cast("int")).alias(f) for f in READING_FIELDS],
    )


def refusal_reason(lines: DataFrame) -> Column:
    """Why a line is refused, or null when it is accepted."""
    region = F.col("region")
    missing = region.isNull() | (region == F.lit(""))
    return F.when(missing, F.lit(MISSING_REGION)).when(
        parse_local_timestamp("timestamp").isNull(), F.lit(BAD_TIMESTAMP)
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with typed reading fields, the refusal reason and the raw key text.

    Identical repeated lines (same file and line number) are kept; callers
    collapse them.
    """
    typed = [
        parse_local_timestamp("timestamp").alias("timestamp"),
        F.col("region"),
        *[empty_to_null(f).alias(f) for f in TEXT_FIELDS if f != "equipment_status"],
        *[parse_number(m).alias(m) for m in MEASURES],
        empty_to_null("equipment_status").alias("equipment_status"),
    ]
    return lines.select(
        "source_file",
        "line_no",
        *typed,
        refusal_reason(lines).alias("reason"),
        F.col("region").alias("raw_region"),
        F.col("timestamp").alias("raw_timestamp"),
    ).select(
        "source_file", "line_no", *READING_FIELDS, "reason", "raw_region", "raw_timestamp"
    )


def refused_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct refused (file, line), with its reason and raw key text."""
    return (
        typed_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason", "raw_region", "raw_timestamp")
        .dropDuplicates(["source_file", "line_no"])
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines, typed, with file and line number for write order."""
    return typed_lines(lines).where(F.col("reason").isNull()).select(
        "source_file", "line_no", *READING_FIELDS
    )
