"""Model jobs against NumPy least squares, and sanity laws for the open-ended models."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.models import day_ahead, linear
from gridlens.operators import keyed
from gridlens.plans.sql import CURRENT_READINGS
from gridlens.sources.tables import stored_readings
from tests.conftest import data_dir
from tests.frames import duck

FEATURES = ["production", "voltage", "frequency"]


def _current(folder: str) -> pd.DataFrame:
    frame = duck(data_dir(folder)).sql(CURRENT_READINGS).df()
    frame["timestamp"] = pd.to_datetime(frame["timestamp"], utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return frame


def _lstsq(frame: pd.DataFrame):
    rows = frame.dropna(subset=FEATURES + ["consumption"])
    x = np.column_stack([rows[FEATURES].to_numpy(float), np.ones(len(rows))])
    y = rows["consumption"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    pred = x @ beta
    sse = float(((pred - y) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    return beta, 1 - sse / sst, math.sqrt(sse / len(y)), len(y)


def test_day_ahead_forecast_beats_the_mean_on_held_out_hours(spark):
    current = keyed.current_readings(stored_readings(spark, data_dir("sf0.01"))).select("region", "timestamp", "consumption")
    last = current.agg(F.max("timestamp")).first()[0]
    errors = np.zeros(2)
    for days in (8, 15):
        cut = F.lit(last) - F.make_dt_interval(F.lit(days))
        past = current.where(F.col("timestamp") < cut)
        actual = current.where(F.col("timestamp") >= cut).groupBy("region", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.avg("consumption").alias("actual"))
        mean = past.groupBy("region").agg(F.avg("consumption").alias("mean"))
        judged = day_ahead.day_ahead_forecast(past).join(actual, ["region", "hour"]).join(mean, "region")
        errors += judged.agg(*[F.sum(F.abs(F.col("actual") - F.col(c))) for c in ("forecasted_consumption", "mean")]).first()
    assert 0 < errors[0] < 0.9 * errors[1]


def test_linear_fit_recovers_exact_coefficients(spark):
    # rows built here with an exact linear law: consumption = 5 + 0.9 p + 0.1 v - 0.2 f
    rng = np.random.default_rng(3)
    p = rng.uniform(50, 300, 200)
    v = rng.uniform(220, 240, 200)
    f = rng.uniform(49.9, 50.1, 200)
    y = 5 + 0.9 * p + 0.1 * v - 0.2 * f
    frame = spark.createDataFrame(
        pd.DataFrame({"production": p, "voltage": v, "frequency": f, "consumption": y})
    )
    fit = linear.coefficients(linear.fit_model(frame))
    assert fit.coef_production == pytest.approx(0.9, rel=1e-6)
    assert fit.coef_voltage == pytest.approx(0.1, rel=1e-5)
    assert fit.coef_frequency == pytest.approx(-0.2, rel=1e-3)
