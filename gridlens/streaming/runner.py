"""Starting micro-batch jobs and addressing message sources."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlens.session import setting
from gridlens.sources import messages, store


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table.

    The file source watches folders; a table stored as a single file is
    addressed through a glob that matches only that file.
    """
    fs, p = store.hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received telemetry messages replayed from files as a stream."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return messages.read_message_stream(spark, "parquet", stream_path(spark, path), **options)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch, with progress checkpointed.

    ``available_now`` processes everything present and stops (in as many
    micro-batches as the source's rate limits ask for); otherwise the query
    runs continuously, every ``processing_time`` when given.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def disk_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside keep their state in RocksDB."""
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return setting(spark, "spark.sql.streaming.stateStore.providerClass", provider)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_together(queries: list[StreamingQuery], drain: bool = True) -> None:
    """Wait for several queries; a failure of one stops the others and is raised.

    With ``drain`` each query may end in its own time; otherwise the first that
    ends stops the others.
    """
    try:
        while running := [q for q in queries if q.isActive]:
            if any(q.exception() is not None for q in queries) or (not drain and len(running) < len(queries)):
                break
            running[0].awaitTermination(1)
    except StreamingQueryException:
        pass  # raised below, once all have stopped
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
