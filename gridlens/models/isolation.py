"""Isolation-forest anomaly scores for readings (Liu, Ting and Zhou, 2008).

Training follows the method: each tree is grown on its own random subsample
of ``sample_size`` readings (256 by default), splitting on a random feature
at a random value between the node's minimum and maximum until a point is
isolated or the height limit ceil(log2(sample_size)) is reached.  The
subsample size is part of the algorithm, not a cap on the data: every
reading is scored.

* a hash of its key deals each reading to a tree and ranks it there, and a tree
  learns from the readings of lowest rank; Spark trims each task's rows to those
  before the shuffle, and the forest does not depend on the partitions;
* trees are grown in parallel, one ``applyInPandas`` group per tree;
* the forest (``n_trees`` x at most 2 * sample_size nodes, independent of the
  data volume) is broadcast and every reading is scored by an Arrow-batched
  pandas UDF that walks all trees with vectorised NumPy.

score = 2 ** (-E[h(x)] / c(sample_size)); values near 1 are anomalies, values
well below 0.5 are normal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.keyed import current_readings

FEATURES = ("production", "consumption", "voltage", "frequency")

_NODE = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow(points: np.ndarray, rng: np.random.Generator, height_limit: int, tree: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([tree, me, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= height_limit or len(idx) <= 1:
            return me
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            return me
        f = int(rng.choice(candidates))
        threshold = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < threshold
        nodes[me][2], nodes[me][3] = f, threshold
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me][4], nodes[me][5] = left, right
        return me

    build(np.arange(len(points)), 0)
    return [tuple(n) for n in nodes]


def _tree_grower(sample_size: int, seed: int):
    height_limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        tree = int(sample["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        points = sample.sort_values("_pos")[list(FEATURES)].to_numpy(dtype=float)
        return pd.DataFrame(_grow(points, rng, height_limit, tree), columns=[f.name for f in _NODE.fields])

    return grow


def complete_rows(readings: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return readings.where(cond)


def fit_forest(training: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 11) -> pd.DataFrame:
    """Grow the forest from ``training`` readings; returns its nodes.

    Each tree keeps the ``sample_size`` of its readings whose keys have the
    lowest hashes.  The result has at most ``n_trees * 2 * sample_size`` rows,
    whatever the data volume.
    """
    key = ("region", "timestamp")
    rows = complete_rows(training).select(
        *key, *FEATURES,
        F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(n_trees)).cast("int").alias("tree"),
        F.xxhash64(*key, F.lit(seed + 1)).alias("_rank"),
    )
    per_tree = Window.partitionBy("tree").orderBy("_rank", *key)
    samples = rows.withColumn("_pos", F.row_number().over(per_tree)).where(F.col("_pos") <= sample_size)
    nodes = samples.groupBy("tree").applyInPandas(_tree_grower(sample_size, seed), _NODE)
    forest = nodes.toPandas()
    if forest.empty:
        raise ValueError("no complete readings to learn from")
    return forest


def _forest_arrays(nodes: pd.DataFrame) -> dict:
    nodes = nodes.sort_values(["tree", "node"])
    trees = sorted(nodes["tree"].unique())
    offsets, pos = {}, 0
    for t in trees:
        offsets[t] = pos
        pos += int((nodes["tree"] == t).sum())
    base = nodes["tree"].map(offsets).to_numpy()
    left = nodes["left"].to_numpy()
    right = nodes["right"].to_numpy()
    size = nodes["size"].to_numpy()
    return {
        "roots": np.array([offsets[t] for t in trees], dtype=np.int64),
        "feature": nodes["feature"].to_numpy(dtype=np.int64),
        "threshold": nodes["threshold"].to_numpy(dtype=float),
        "left": np.where(left >= 0, left + base, -1).astype(np.int64),
        "right": np.where(right >= 0, right + base, -1).astype(np.int64),
        "leaf_extra": np.array([average_path(float(s)) for s in size], dtype=float),
    }


def score_readings(readings: DataFrame, nodes: pd.DataFrame, sample_size: int = 256) -> DataFrame:
    """Add ``anomaly_score`` to every reading (null when a feature is null)."""
    spark = readings.sparkSession
    forest = spark.sparkContext.broadcast(_forest_arrays(nodes))
    norm = average_path(float(sample_size))

    @F.pandas_udf(T.DoubleType())
    def isolation_score(p: pd.Series, c: pd.Series, v: pd.Series, f: pd.Series) -> pd.Series:
        arrays = forest.value
        x = np.column_stack([p.to_numpy(dtype=float), c.to_numpy(dtype=float),
                             v.to_numpy(dtype=float), f.to_numpy(dtype=float)])
        missing = np.isnan(x).any(axis=1)
        x = np.where(np.isnan(x), 0.0, x)
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for root in arrays["roots"]:
            node = np.full(len(x), root, dtype=np.int64)
            depth = np.zeros(len(x))
            active = arrays["feature"][node] >= 0
            while active.any():
                feat = arrays["feature"][node]
                go_left = x[rows, np.maximum(feat, 0)] < arrays["threshold"][node]
                nxt = np.where(go_left, arrays["left"][node], arrays["right"][node])
                node = np.where(active, nxt, node)
                depth += active
                active = arrays["feature"][node] >= 0
            total += depth + arrays["leaf_extra"][node]
        score = np.power(2.0, -(total / len(arrays["roots"])) / norm)
        score[missing] = np.nan
        return pd.Series(score)

    scored = readings.withColumn("_score", isolation_score(*[F.col(c) for c in FEATURES]))
    return scored.withColumn("anomaly_score", F.when(~F.isnan("_score"), F.col("_score"))).drop("_score")


def isolation_anomaly_scores(
    stored: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 11, threshold: float = 0.6
) -> DataFrame:
    """Learned multivariate anomaly scores for every current reading of a stored table.

    Each of the ``n_trees`` trees learns from ``sample_size`` current readings,
    as the method prescribes; every current reading is scored.
    """
    current = current_readings(stored)
    nodes = fit_forest(current, n_trees, sample_size, seed)
    scored = score_readings(current, nodes, sample_size)
    return scored.select(
        "timestamp",
        "region",
        *FEATURES,
        "anomaly_score",
        (F.col("anomaly_score") >= F.lit(threshold)).alias("is_anomaly"),
    )
