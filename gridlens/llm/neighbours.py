"""Nearest neighbours by learned partitions of a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.storage import Mapper, batch_of, grouped, stored


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of each vector's ``k`` others of largest inner product."""
    found = []
    for at in range(0, len(vectors), 500):
        near = vectors[at : at + 500] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k].copy())  # not a view of the whole block
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, levels: int, slack: float = 1.1, rounds: int = 8) -> np.ndarray:
    """Partition the graph into ``2**levels`` parts of near-equal size that cut few edges.

    Starts from median cuts along main directions, then moves nodes to the part
    that holds most of their neighbours while it has room.
    """
    parts = [np.arange(len(vectors))]
    for _ in range(levels):
        halves = []
        for own in parts:
            centred = vectors[own] - vectors[own].mean(axis=0)
            order = own[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        parts = halves
    label = np.empty(len(vectors), np.int64)
    for number, own in enumerate(parts):
        label[own] = number
    room = int(np.ceil(slack * len(vectors) / len(parts)))
    sizes = np.bincount(label, minlength=len(parts))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), len(parts)), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), label[graph.ravel()]), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), label]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)].tolist():
            if sizes[best[i]] < room:
                sizes[label[i]] -= 1
                sizes[best[i]] += 1
                label[i] = best[i]
                moved += 1
        if not moved:
            break
    return label


class Router:
    """Ranks partitions for a vector: a softmax classifier trained on the parts of the neighbour graph."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, probes: int = 1):
        self.mean, self.scale, self.weights, self.probes = mean, scale, weights, probes

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        features = np.hstack([(vectors - self.mean) @ self.scale, np.ones((len(vectors), 1))])
        return np.argsort(-(features @ self.weights), axis=1, kind="stable")


def fit_router(sample: np.ndarray, k: int = 20, levels: int = 5, recall: float = 0.98, steps: int = 400) -> Router:
    """Learn partitions from ``sample`` and how many of them must be searched.

    The number of probes is the smallest with which ``recall`` of the sample's
    true neighbours lie in the searched partitions.  Samples too small to
    partition get a single partition.
    """
    mean = sample.mean(axis=0)
    if len(sample) < 4 << levels:
        return Router(mean, np.eye(len(mean)), np.zeros((len(mean) + 1, 1)))
    values, axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(len(mean), len(mean)))
    scale = axes / np.sqrt(np.maximum(values, 1e-9 * max(values.max(), 1e-30)))
    graph = neighbour_graph(sample, min(k, len(sample) - 1))
    target = np.eye(1 << levels)[balanced_parts(sample, graph, levels)]
    x = np.hstack([(sample - mean) @ scale, np.ones((len(sample), 1))])
    weights, pace, size = (np.zeros((x.shape[1], 1 << levels)) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on minibatches
        rows = np.arange(step * 1024, (step + 1) * 1024) % len(x)
        logits = x[rows] @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x[rows].T @ (chance / chance.sum(axis=1, keepdims=True) - target[rows]) / len(rows) + 1e-4 * weights
        pace, size = 0.9 * pace + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.05 * (pace / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    router = Router(mean, scale, weights)
    order = router.ranked(sample)
    place = np.argsort(order, axis=1)  # rank of each partition for each vector
    needed = np.take_along_axis(place, order[:, 0][graph], axis=1)
    router.probes = int(np.quantile(needed, recall)) + 1
    return router


FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search(k: int) -> Mapper:
    """Each cell's queries against its candidates, in double precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, "cell"):
            ids = cell.column("vec_id").to_numpy()
            asks = np.array(cell.column("is_query").to_pylist())
            vectors = cell.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            queries, own = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(queries) or not len(own):
                continue
            own = own[np.argsort(ids[own], kind="stable")]
            candidates = vectors[own]
            for at in range(0, len(queries), 128):
                rows = queries[at : at + 128]
                near = vectors[rows] @ candidates.T
                near[ids[rows][:, None] == ids[own][None, :]] = -np.inf
                keep = min(k, len(own))
                least = -np.partition(-near, keep - 1, axis=1)[:, keep - 1]
                out: list[list] = [[], [], []]
                for i, row in enumerate(rows):
                    # Products of equal vectors may differ in the last bits: sum the finalists again, all in one order.
                    close = np.flatnonzero((near[i] >= least[i] - 1e-9 * abs(least[i])) & (near[i] > -np.inf) if least[i] > -np.inf else near[i] > -np.inf)
                    exact = (candidates[close] * vectors[row]).sum(axis=1)
                    best = np.lexsort((ids[own[close]], -exact))[:k]
                    out[0] += [ids[row]] * len(best)
                    out[1] += ids[own[close[best]]].tolist()
                    out[2] += exact[best].tolist()
                yield batch_of(FOUND, out)

    return run


PLACED = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64())), ("part", pa.int32())])
PLACED_DDL = "vec_id long, embedding array<double>, part int"


def _place(router: Router, probes: int) -> Mapper:
    """Each vector once for each of its ``probes`` most probable partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                order = router.ranked(vectors)[:, :probes]
                at = pa.array(np.repeat(np.arange(batch.num_rows), order.shape[1]))
                yield batch_of(PLACED, [batch.column("vec_id").take(at), pa.array(list(vectors[at.to_numpy()]), PLACED.field(1).type), order.ravel()])

    return run


def _usable(df: DataFrame) -> DataFrame:
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(value, lambda x: x != 0)
    return df.where(F.col("vec_id").isNotNull() & finite & some).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))


def in_cells(index: DataFrame, searches: DataFrame, cell_rows: int) -> DataFrame:
    """Candidates and queries of each partition, dealt to cells of about ``cell_rows`` of each.

    Every query of a partition meets every candidate of it in exactly one cell.
    """
    pieces = [df.groupBy("part").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias(name)) for df, name in ((index, "columns"), (searches, "rows"))]
    shape = F.broadcast(pieces[0].join(pieces[1], "part"))  # a row per partition
    own = F.xxhash64("vec_id")
    every = lambda pieces: F.explode(F.sequence(F.lit(0), F.col(pieces) - 1))
    candidates = index.join(shape, "part").withColumn("row", every("rows")).withColumn("column", F.pmod(own, F.col("columns")))
    queries = searches.join(shape, "part").withColumn("column", every("columns")).withColumn("row", F.pmod(own, F.col("rows")))
    cell = F.col("part").cast("long") * (1 << 32) + F.col("column") * F.col("rows") + F.col("row")
    return candidates.select(cell.alias("cell"), "vec_id", "embedding", F.lit(False).alias("is_query")).unionByName(
        queries.select(cell.alias("cell"), "vec_id", "embedding", F.lit(True).alias("is_query"))
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, most_fitted: int = 10_000, cell_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, by inner product.

    Both have ``vec_id`` and ``embedding``.  Partitions are learned from at most
    ``most_fitted`` vectors (those of smallest id hash); every row is indexed in
    its most probable partition and every query searches several.  Partitions with
    more than ``cell_rows`` rows or queries, such as those of a much repeated vector,
    are split into cells that are searched separately, so no task holds more.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller vec_id.  A row is no neighbour of its own id.  Rows without an id
    and vectors that are null, zero, of another length than most, or hold null
    or non-finite components take no part.  Repeated ids count once.
    """
    rows, asked = _usable(vectors), _usable(queries)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("embedding") == length["n"]).dropDuplicates(["vec_id"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_fitted).collect()
    router = fit_router(np.array([r["embedding"] for r in sample]), k)
    index = stored(rows.mapInArrow(_place(router, 1), PLACED_DDL), "index")
    searches = stored(asked.mapInArrow(_place(router, router.probes), PLACED_DDL), "searches")
    found = in_cells(index, searches, cell_rows).repartition("cell").sortWithinPartitions("cell").mapInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
