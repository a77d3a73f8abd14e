"""The batch layer: CSV exports to stored readings, a fitted model and stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.models import linear
from gridlens.operators import ingest, keyed
from gridlens.schemas import READING_FIELDS
from gridlens.session import materialize
from gridlens.sources import catalog, history


def run_batch_layer(
    spark: SparkSession, files: str, database: str, location: str, load: int | None = None, refit: bool = False
) -> DataFrame:
    """Load a folder of headered CSV files, fit the consumption model and store a score for every reading.

    Tables ``readings``, ``anomalies``, ``forecasts`` and ``refused_lines`` are created in
    ``database`` if absent, with their files and the model under ``location``, and each step
    reads what the step before stored.  The model saved there is used again unless ``refit``.

    ``load`` numbers the run, by default by its start time.  Repeated under its number, a run that
    failed anywhere replaces its own rows; under a new one, it writes equal rows that win over the
    old ones, so either way readers see the same.  Files without lines write nothing.  With
    fewer than four complete readings in the table there is no model, and the run fails.

    Returns the current readings with ``forecasted_production`` and ``forecasted_consumption``.
    """
    load = catalog.next_write_seq() if load is None else load
    readings, _, forecasts, refused = catalog.create_tables(spark, database, location, [*catalog.KEYED, "refused_lines"])
    lines = history.read_csv_files(spark, files)
    new = not lines.isEmpty()
    if new:
        catalog.put_load(history.refused_lines(lines), refused, load)
        catalog.write_readings(ingest.resolve_lines(history.accepted_lines(lines)), readings, "history", load)

    stored = keyed.current_readings(spark.table(readings))
    inputs = materialize(stored.select("timestamp", "region", *linear.FEATURES, linear.LABEL))
    model, _ = linear.fit_or_load(linear.training_rows(inputs), f"{location.rstrip('/')}/consumption-model", refit)
    if new:
        catalog.write_forecasts(linear.score(model, inputs), forecasts, run_id=1, write_seq=load)

    scores = keyed.current_forecasts(spark.table(forecasts)).drop("run_id")
    return stored.select(*READING_FIELDS).join(scores, ["region", "timestamp"], "left").select(
        *READING_FIELDS, "forecasted_production", "forecasted_consumption"
    )
