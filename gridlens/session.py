"""Session settings and the shared work folder.

Jobs that persist state (stored tables, stream checkpoints, saved models,
exports) write below a *work root*.  On a cluster that is the shared folder the
cluster names in ``spark.checkpoint.dir``; it is read from the session and never
replaced by a machine-local folder.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on.  Calendar fields are computed from epoch
#: arithmetic and do not depend on the zone, but CSV and JSON text is rendered
#: in the session zone, so it is pinned to UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "gridlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC, the zone all stored times are stated in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for what starts inside; the session's own choice is put back after."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would; once per application."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), os.path.basename(package))
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session has none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def work_root(spark: SparkSession, work_dir: str | None = None) -> str:
    """Folder below which jobs keep their tables and checkpoints.

    An explicit ``work_dir`` wins; otherwise ``spark.checkpoint.dir`` is used.
    A session running in local mode without either gets a fresh scratch
    folder, recorded as its checkpoint folder; on a cluster the job refuses to
    run rather than write to one machine's disk.
    """
    root = work_dir or checkpoint_root(spark)
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError(
                "no work folder: pass work_dir or set spark.checkpoint.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str, work_dir: str | None = None) -> str:
    """A new, unique folder path below the work root for one run of a job."""
    return f"{work_root(spark, work_dir)}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A small aggregate, computed once, with a broadcast hint if it has at most ``most_rows`` rows.

    Joins then leave the large side where it is; beyond the bound Spark joins by a shuffle.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used before iterative or multi-pass work (model fitting, k-means) so the
    passes read a narrow stored copy instead of recomputing - and reshuffling -
    the whole lineage each time.  The copy lives in the shared checkpoint
    folder, so it survives the loss of any executor.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def shuffled_once(df: DataFrame) -> DataFrame:
    """Continue from the last shuffle of ``df``, which is run now and read again by every later pass.

    Unlike :func:`materialize` this needs no room for a second copy; rows lost
    with an executor are computed again.
    """
    session = df.sparkSession
    return DataFrame(session._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), session)
