"""Intermediate tables and binary files in the session's shared work folder.

Executors and the driver share only the folder named by ``spark.checkpoint.dir``.
Binary files are written there through PyArrow's file systems, so the folder may
lie on a local mount, HDFS or an object store.  Every task attempt writes a file
of its own name; a file counts only when the table of files that Spark commits
lists it, so repeated or lost attempts never show in results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_folder
from gridlens.sources.store import hadoop_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the work folder, and read from there."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme, so that tasks write where Spark itself would put a path without one."""
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The PyArrow file system of a path or URI, and the path within it; paths without a scheme are local."""
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def write_file(folder: str, suffix: str, parts: Iterator[bytes]) -> tuple[str, int]:
    """Write ``parts`` to a new file below ``folder``; returns its name and size."""
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    name, size = f"{uuid.uuid4().hex}{suffix}", 0
    with fs.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    return name, size


def open_file(folder: str, name: str) -> pa.NativeFile:
    """A seekable reader of a file written by :func:`write_file`."""
    fs, path = file_system(folder)
    return fs.open_input_file(f"{path}/{name}")


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split batches sorted by ``key`` into one table per key.

    Only one group (and one batch) is held at a time, so many small groups cost
    little and callers bound the size of a group through its key.
    """
    import numpy as np

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch from Python or NumPy columns."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema,
    )


Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most_rows`` rows; beyond, Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df
