"""Whitening of embeddings: principal components with unit variance, learned without gathering the vectors.

Each task keeps the eigendecomposition of the scatter that it has seen, and changes it by
centred rank-one updates: the new eigenvalues are roots of a secular equation, solved
after deflation.  The tasks' spectra are combined by further rank-one updates, a few at a
time.  A last pass over all vectors projects them on the combined basis, sums the small
covariance there (Rayleigh-Ritz) and so removes what rounding and approximate roots left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.storage import batch_of, stored

#: Spectra merged by one task at a time.
MERGED_AT_ONCE = 16
_SPECTRUM = "lane long, n long, mean array<double>, values array<double>, basis array<double>"
SPECTRUM = pa.schema([("lane", pa.int64()), ("n", pa.int64()), *((c, pa.list_(pa.float64())) for c in ("mean", "values", "basis"))])


def secular_roots(poles: np.ndarray, weights: np.ndarray, most_steps: int = 40) -> np.ndarray:
    """Differences (root, pole) between the roots of 1 + sum(weights / (poles - x)) and its ascending ``poles``.

    There is one root above each pole.  Each is sought from its nearer pole, by a
    rational function with the two poles around it, and by bisection where that fails.
    """
    k = len(poles)
    width = np.append(poles[1:], poles[-1] + 2 * weights.sum()) - poles
    at = np.arange(k)
    in_lower_half = 1 + (1 / (poles - (poles + width / 2)[:, None])) @ weights >= 0
    from_below = in_lower_half | (at == k - 1)
    gaps = poles - poles[np.where(from_below, at, at + 1)][:, None]
    low = np.where(in_lower_half, 0.0, np.where(from_below, width / 2, -width / 2))
    high = np.where(in_lower_half, width / 2, np.where(from_below, width, 0.0))
    below = np.where(from_below, 0.0, -width)
    lower, x = np.tri(k) * weights, (low + high) / 2
    for _ in range(most_steps):
        inverse = 1 / (gaps - x[:, None])
        value = 1 + inverse @ weights
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        inverse *= inverse
        slope, slope_below = inverse @ weights, np.einsum("ij,ij->i", inverse, lower)
        left = below - x
        right = left + width
        product = left * right
        a, b = (left + right) * value - product * slope, product * value
        c = value - left * slope_below - right * (slope - slope_below)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        settled = np.abs(step) <= 1e-12 * np.abs(x)
        if settled.all():
            break
        new = x + step
        x = np.where(settled, x, np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2))
    return x[:, None] - gaps


class Spectrum:
    """Number, mean and scatter of vectors; the scatter as ascending eigenvalues with their eigenvectors as rows."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.basis = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def add(self, vectors: np.ndarray) -> None:
        """Take in vectors, one a row.

        More vectors than dimensions are first reduced to the triangular factor of their
        matrix: its few rows have the same scatter, and each is one update.
        """
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        self.merge(len(vectors), mean, np.linalg.qr(centred, mode="r") if len(vectors) > len(mean) else centred)

    def merge(self, n: int, mean: np.ndarray, scatter: np.ndarray) -> None:
        """Take in ``n`` vectors with a mean and, as rows, vectors whose outer products sum to their scatter."""
        for row in scatter:
            self.update(row)
        total, change = self.n + n, mean - self.mean
        self.update(change * np.sqrt(self.n * n / total))
        self.mean, self.n = self.mean + change * (n / total), total

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` to the scatter."""
        z = self.basis @ vector
        total = float(z @ z)
        tiny = 1e-15 * max(self.values[-1], total)
        if total <= tiny:
            return
        # Deflation: of eigenvectors with equal values, only one turned towards the vector needs to change.
        for i in np.flatnonzero(np.diff(self.values) <= tiny):
            length = np.hypot(z[i], z[i + 1])
            if z[i] and length:
                c, s = z[i + 1] / length, z[i] / length
                self.basis[[i, i + 1]] = np.array([[c, -s], [s, c]]) @ self.basis[[i, i + 1]]
                z[i], z[i + 1] = 0.0, length
        moving = np.flatnonzero(z * z > tiny * 1e-3)
        poles, z = self.values[moving], z[moving]
        with np.errstate(all="ignore"):
            from_poles = secular_roots(poles, z * z)
        # The vector that has exactly these roots; with it the new eigenvectors are orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(from_poles / between, axis=0))), z)
        turned = exact / from_poles
        turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
        self.basis[moving] = turned @ self.basis[moving]
        self.values[moving] = poles + np.diagonal(from_poles)
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[order]

    def row(self, lane: int) -> pa.RecordBatch:
        return batch_of(SPECTRUM, [[lane], [self.n], [self.mean.tolist()], [self.values.tolist()], [self.basis.ravel().tolist()]])


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _spectra(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = Spectrum(size)
        for batch in batches:
            if batch.num_rows:
                found.add(_matrix(batch.column("vector")))
        if found.n:
            yield found.row(TaskContext.get().partitionId())

    return run


def _merged(rows: pa.Table) -> pa.Table:
    """One spectrum for all those in ``rows``."""
    found = None
    for r in rows.sort_by("lane").to_pylist():
        mean, values = np.array(r["mean"]), np.array(r["values"])
        found = found or Spectrum(len(mean))
        found.merge(r["n"], mean, np.sqrt(np.maximum(values, 0))[:, None] * np.array(r["basis"]).reshape(len(mean), -1))
    return pa.Table.from_batches([found.row(r["lane"] // MERGED_AT_ONCE)])


def _summed_products(rows: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all rows of the outer product of (vector - centre) projected on the rows of ``basis``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(basis), len(basis)))
        for batch in batches:
            if batch.num_rows:
                projected = (_matrix(batch.column("vector")) - centre) @ basis.T
                total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"products": pa.array([total.ravel().tolist()], pa.list_(pa.float64()))})

    parts = rows.select("vector").mapInArrow(run, "products array<double>")
    sums = parts.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    total = np.zeros(len(basis) ** 2)
    for pos, value in sums:
        total[pos] = value
    return total.reshape(len(basis), len(basis))


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: their sums, and components (rows) by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance."""
        return (self.variances / self.total_variance).tolist()


def usable(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector has only finite entries and the most common number of them (of ties, the least)."""
    finite = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(
        F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    )
    sizes = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.where(F.size(vector) == (sizes["size"] if sizes else 0))


def fit_whitening(rows: DataFrame, most_components: int) -> Whitening | None:
    """Learn a whitening from the column ``vector`` (array of double) of :func:`usable` rows; None without rows.

    Components without variance are left out, so there may be fewer than
    ``most_components``.  Repeated vectors count as often as they occur.
    """
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])
    spectra = stored(rows.select("vector").mapInArrow(_spectra(len(sums)), _SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("lane") / MERGED_AT_ONCE).alias("together")).applyInArrow(_merged, _SPECTRUM), "spectra")
    basis = np.array(spectra.first()["basis"]).reshape(len(sums), len(sums))
    centre = total / n
    values, turns = np.linalg.eigh(_summed_products(rows, centre, basis) / n)
    kept = [i for i in np.argsort(-values)[:most_components] if values[i] > 1e-12 * max(values[-1], 1e-300)]
    components, variances = turns.T[kept] @ basis, values[kept]
    error = np.abs(_summed_products(rows, centre, components / np.sqrt(variances)[:, None]) / n - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, total, components, variances, float(values.sum()), float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Adds ``whitened``, the components of the column ``vector`` with mean 0, variance 1 and no correlation."""
    centre, scaled = model.sums / model.n, (model.components / np.sqrt(model.variances)[:, None]).T
    columns = [c for c in rows.columns if c != "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = ((_matrix(batch.column("vector")) - centre) @ scaled).ravel() if batch.num_rows else np.zeros(0)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=[*columns, "whitened"])

    plain = rows.select(*columns)
    return plain.mapInArrow(run, T.StructType([*plain.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
