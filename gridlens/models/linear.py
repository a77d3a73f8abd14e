"""Least-squares models of consumption on production, voltage and frequency.

The model is fitted by MLlib (``LinearRegression`` with the normal-equation
solver: executors aggregate the Gram matrix, the driver solves a 4x4 system)
and kept as a ``PipelineModel`` so any Spark job can load and apply it.

Scoring is in-sample: each existing reading is scored with its own
production, voltage and frequency, and ``forecasted_production`` is derived
from the reading's actual consumption.  There is no future horizon here (see
``gridlens.models.day_ahead`` for that).  Where readings come from a
simulator in which frequency is partly computed from consumption, the
frequency feature leaks the label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.session import broadcast_if_small
from gridlens.functions.measures import forecasted_production
from gridlens.sources import store

FEATURES = ("production", "voltage", "frequency")
LABEL = "consumption"
MIN_ROWS = 4


@dataclass
class LinearFit:
    coef_production: float
    coef_voltage: float
    coef_frequency: float
    intercept: float

    def predict(self) -> Column:
        """The model as a column expression; null when any feature is null."""
        return (
            F.lit(self.intercept)
            + F.lit(self.coef_production) * F.col("production")
            + F.lit(self.coef_voltage) * F.col("voltage")
            + F.lit(self.coef_frequency) * F.col("frequency")
        )


def training_rows(current: DataFrame) -> DataFrame:
    """Readings with every feature and the label present."""
    complete = F.col(LABEL).isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return current.where(complete)


def assembler() -> VectorAssembler:
    """Feature vector ``[production, voltage, frequency]``, in that order."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def fit_model(rows: DataFrame) -> PipelineModel:
    """One ordinary least-squares fit with intercept and no regularisation."""
    regression = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return Pipeline(stages=[assembler(), regression]).fit(rows)


def coefficients(model: PipelineModel) -> LinearFit:
    regression = model.stages[-1]
    c = [float(x) for x in regression.coefficients.toArray()]
    return LinearFit(c[0], c[1], c[2], float(regression.intercept))


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The current saved model under ``path``, or None when nothing there loads.

    ``path`` holds published model versions (see ``save_model``); a plain
    saved ``PipelineModel`` at ``path`` itself is read too.
    """
    versions = store.VersionedTable(spark, path)
    candidates = [versions.current_path(), path]
    for candidate in candidates:
        if candidate is None:
            continue
        try:
            return PipelineModel.load(candidate)
        except Exception:
            continue
    return None


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save ``model`` as the new current version under ``path``; earlier versions are kept.

    Readers switch to the new version at once (a marker rename), and nothing
    already in the folder is removed.
    """
    versions = store.VersionedTable(spark, path)
    folder = versions.new_version_path()
    model.write().save(folder)
    return versions.publish_folder(folder)


def fit_or_load(rows: DataFrame, path: str, refit: bool = False) -> tuple[PipelineModel, bool]:
    """Reuse the saved model when it loads; otherwise fit, save it as the current version and return it.

    Returns the model and whether it was fitted now.
    """
    spark = rows.sparkSession
    model = None if refit else load_model(spark, path)
    if model is not None:
        return model, False
    if rows.limit(MIN_ROWS).count() < MIN_ROWS:
        raise ValueError(f"fewer than {MIN_ROWS} complete readings to fit on")
    model = fit_model(rows)
    save_model(spark, model, path)
    return model, True


def fit_metrics(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """One row: r2 = 1 - SSE/SST and rmse = sqrt(SSE/n) of ``fit`` on ``rows``, and n."""
    err = fit.predict() - F.col(LABEL)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("n_rows"))).alias("rmse"),
        "n_rows",
    )


def model_report(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Coefficients, intercept and training fit of a model, as one row."""
    fit = coefficients(model)
    metrics = fit_metrics(rows, fit)
    row = metrics.first()
    if row is None or row["n_rows"] < MIN_ROWS:
        raise ValueError(f"fewer than {MIN_ROWS} complete readings")
    return metrics.select(
        F.lit(fit.coef_production).alias("coef_production"),
        F.lit(fit.coef_voltage).alias("coef_voltage"),
        F.lit(fit.coef_frequency).alias("coef_frequency"),
        F.lit(fit.intercept).alias("intercept"),
        "r2",
        "rmse",
        "n_rows",
    )


def score(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Score every reading: ``forecasted_consumption`` and derived ``forecasted_production``.

    Readings with a null feature are kept with null scores.
    ``forecasted_production = forecasted_consumption * (production / (consumption + 0.001))``,
    null when an operand is null or the denominator is 0; values are not clamped.
    """
    scored = model.transform(current)
    prediction = F.when(~F.isnan("prediction"), F.col("prediction"))
    return scored.select(
        "timestamp",
        "region",
        forecasted_production(prediction).alias("forecasted_production"),
        prediction.alias("forecasted_consumption"),
    )


def holdout_evaluation(current: DataFrame, cutoff) -> DataFrame:
    """Fit before ``cutoff`` and measure error from ``cutoff`` on; one row."""
    rows = training_rows(current)
    train = rows.where(F.col("timestamp") < cutoff)
    test = rows.where(F.col("timestamp") >= cutoff)
    model = fit_model(train)
    n_train = model.stages[-1].summary.numInstances
    if n_train < MIN_ROWS:
        raise ValueError(f"fewer than {MIN_ROWS} training readings before the cutoff")
    fit = coefficients(model)
    err = fit.predict() - F.col(LABEL)
    metrics = test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
        F.avg(F.abs(err)).alias("test_mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"),
    )
    return metrics.select(
        F.lit(int(n_train)).cast("long").alias("n_train"),
        "n_test",
        F.lit(fit.coef_production).alias("coef_production"),
        F.lit(fit.coef_voltage).alias("coef_voltage"),
        F.lit(fit.coef_frequency).alias("coef_frequency"),
        F.lit(fit.intercept).alias("intercept"),
        "test_rmse",
        "test_mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("test_r2"),
    )


_MOMENTS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("coef_production", T.DoubleType()),
        T.StructField("coef_voltage", T.DoubleType()),
        T.StructField("coef_frequency", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def _solve_region(moments: pd.DataFrame) -> pd.DataFrame:
    """Solve the centred normal equations of each region (one row per region in, one out)."""
    out = []
    for _, m in moments.iterrows():
        n = int(m["n"])
        coefs = [None, None, None]
        intercept = None
        if n >= MIN_ROWS:
            sxx = np.array(
                [
                    [m["c_pp"], m["c_pv"], m["c_pf"]],
                    [m["c_pv"], m["c_vv"], m["c_vf"]],
                    [m["c_pf"], m["c_vf"], m["c_ff"]],
                ],
                dtype=float,
            )
            sxy = np.array([m["c_py"], m["c_vy"], m["c_fy"]], dtype=float)
            scale = np.sqrt(np.diag(sxx))
            if np.all(scale > 0):
                corr = sxx / np.outer(scale, scale)
                if np.linalg.matrix_rank(corr, tol=1e-10) == 3:
                    beta = np.linalg.solve(sxx, sxy)
                    means = np.array([m["m_p"], m["m_v"], m["m_f"]], dtype=float)
                    coefs = [float(b) for b in beta]
                    intercept = float(m["m_y"] - means @ beta)
        out.append([m["region"], n, *coefs, intercept])
    return pd.DataFrame(out, columns=[f.name for f in _MOMENTS.fields])


def per_region_models(current: DataFrame) -> DataFrame:
    """One least-squares consumption model per region.

    Per-region means and centred co-moments are aggregated in one pass
    (partial aggregation, so a dominant region is no hotter than others);
    each region's 3x3 system is then solved on its single aggregated row.
    A second pass over the rows, joined to the per-region coefficients,
    measures the fit.  Coefficients are null for fewer than four rows or when
    the solution is not unique.
    """
    rows = training_rows(current)
    p, v, f, y = (F.col(c) for c in ("production", "voltage", "frequency", LABEL))
    moments = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("m_p"), F.avg(v).alias("m_v"), F.avg(f).alias("m_f"), F.avg(y).alias("m_y"),
        F.covar_pop(p, p).alias("c_pp"), F.covar_pop(p, v).alias("c_pv"), F.covar_pop(p, f).alias("c_pf"),
        F.covar_pop(v, v).alias("c_vv"), F.covar_pop(v, f).alias("c_vf"), F.covar_pop(f, f).alias("c_ff"),
        F.covar_pop(p, y).alias("c_py"), F.covar_pop(v, y).alias("c_vy"), F.covar_pop(f, y).alias("c_fy"),
    )
    solved = broadcast_if_small(moments.groupBy("region").applyInPandas(_solve_region, _MOMENTS))
    fitted = rows.join(solved, "region").where(F.col("intercept").isNotNull())
    pred = (
        F.col("intercept")
        + F.col("coef_production") * p
        + F.col("coef_voltage") * v
        + F.col("coef_frequency") * f
    )
    err = pred - y
    quality = fitted.groupBy("region").agg(
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.count(F.lit(1)).alias("_n"),
    )
    return solved.join(quality, "region", "left").select(
        "region",
        "n_rows",
        "coef_production",
        "coef_voltage",
        "coef_frequency",
        "intercept",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("_n"))).alias("rmse"),
    )
