"""Whitens vectors: turns them so that their components are uncorrelated and have unit variance.

The principal components come from the covariance by spectral divide and conquer.  The polar factor
of the covariance less a shift is 1 on directions of larger variance and -1 on the others,
so it splits the space in two; each part is split again until single directions are left.  Polar factors
are found by the dynamically weighted Halley iteration, which needs QR decompositions only (QDWH).

Vectors are whole numbers, such as fixed-point values, so that sums are exact in whatever order tasks add them.
Tasks add up what they read; a few numbers per pair of dimensions reach the Spark driver, where the
components are found.  They then travel with the tasks that whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps
FEW = 16  # tasks that add up the sums of all others


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: 1, -1 or 0 for its positive, negative and zero eigenvalues."""
    x = a / np.linalg.norm(a)
    size, least = len(a), EPSILON  # no smaller singular value of x matters
    while True:
        d = (4 * (1 - least**2) / least**4) ** (1 / 3)
        p = sqrt(1 + d) + sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([sqrt(r) * x, np.eye(size)]))
        new = q / r * x + (p - q / r) / sqrt(r) * both[:size] @ both[size:].T
        new = (new + new.T) / 2
        least = min(least * (p + q * least**2) / (1 + r * least**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if 1 - least < 10 * EPSILON and moved < EPSILON ** (1 / 3):
            return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """A basis whose first vectors span the directions of larger eigenvalues, and their number."""
    size, diagonal = len(a), np.diag(a)
    middle, width = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(size)) / size
    start = np.random.default_rng(size).standard_normal((size, size))
    for shift in (np.median(diagonal), middle, middle + width / 3, middle - width / 3, middle + width / 7, middle - width / 7):
        shifted = a - shift * np.eye(size)
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(size)) / 2
        larger = round(np.trace(projector))
        if 0 < larger < size and np.linalg.norm(projector @ projector - projector) < size * 1e-12:
            basis, _ = np.linalg.qr(projector @ start[:, :larger])
            return np.linalg.qr(projector @ basis, mode="complete")[0], larger
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, from the largest, and its unit eigenvectors as columns."""
    small = EPSILON * np.linalg.norm(covariance)

    def directions(a: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        alike = np.linalg.norm(a - a.diagonal().mean() * np.eye(len(a))) <= small
        parts = None if len(a) == 1 or alike else _split(a)
        if parts is None:  # equal eigenvalues: any directions will do
            return list(basis.T)
        turn, larger = parts
        turned = turn.T @ a @ turn
        turned = (turned + turned.T) / 2
        return directions(turned[:larger, :larger], basis @ turn[:, :larger]) + directions(turned[larger:, larger:], basis @ turn[:, larger:])

    vectors = np.array(directions(covariance, np.eye(len(covariance)))).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(vectors: pa.Array) -> np.ndarray:
    if pc.count_distinct(pc.list_value_length(vectors)).as_py() > 1:
        raise ValueError("vectors of different lengths cannot be whitened together")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(block)`` over blocks of all vectors; empty without vectors."""

    def adding(part: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
            total = next(parts, None)
            if total is not None:
                for more in parts:
                    total = total + more
                yield pa.RecordBatch.from_pydict({"total": [total]})

        return of_batches

    schema = f"total array<{kind}>"
    totals = vectors.mapInArrow(adding(part), schema).repartition(FEW).mapInArrow(adding(lambda block: block.sum(0)), schema).collect()
    return np.sum([row["total"] for row in totals], axis=0) if totals else np.array([])


@dataclass(frozen=True)
class Whitening:
    """The components of a set of vectors; ``scales`` is infinite where they do not vary."""

    count: int
    sums: np.ndarray  # of the vectors, per dimension
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers until the last division, so large means cost no precision."""
        near = self.sums // self.count
        return (self.count * (block - near) - (self.sums - self.count * near)) / self.count

    def whiten(self, block: np.ndarray) -> np.ndarray:
        varied = self.values > len(self.values) * EPSILON * self.values.max(initial=0)
        scales = np.where(varied, np.sqrt(np.where(varied, self.values, 1)), np.nan)
        return self.deviations(block) @ self.vectors / scales


def fit(vectors: DataFrame, column: str, most_components: int) -> Whitening:
    """The leading components of the vectors (arrays of longs) in ``column``."""
    vectors = vectors.select(column)
    totals = _summed(vectors, lambda block: np.r_[len(block), block.sum(0)], "long")
    if not totals.size:
        return Whitening(0, np.array([], np.int64), np.array([]), np.empty((0, 0)), 0.0)
    model = Whitening(int(totals[0]), totals[1:], np.array([]), np.empty((0, 0)), 0.0)

    def products(block: np.ndarray) -> np.ndarray:
        centred = model.deviations(block)
        return (centred.T @ centred).ravel()

    size = len(model.sums)
    covariance = _summed(vectors, products, "double").reshape(size, size) / model.count
    values, axes = principal_components((covariance + covariance.T) / 2)
    return Whitening(model.count, model.sums, values[:most_components], axes[:, :most_components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, over the components that vary."""

    def products(block: np.ndarray) -> np.ndarray:
        white = model.whiten(block)
        return (white.T @ white).ravel()

    total = _summed(vectors.select(column), products, "double") / max(model.count, 1)
    size = len(model.values)
    return float(np.nanmax(np.abs(total.reshape(size, size) - np.eye(size)), initial=0)) if total.size else 0.0


def usable(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor infinite entries nor entries that are no number."""
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))


def in_steps(vector: Column, steps: int = 64, zero: int = 1_000_000) -> Column:
    """Entries as whole numbers: how many ``steps`` a unit they are above the point that ``zero`` steps lead back from."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + zero)


def whitened(rows: DataFrame, column: str, most_components: int = 32) -> DataFrame:
    """``rows`` with ``whitening``, a struct on the vector of longs in ``column`` (a column of that name is replaced).

    ``n`` is the number of vectors and ``deviation`` the sum over dimensions of ``(n * entry - total)^2``, exactly.
    ``components`` has the ``whitened`` value and the ``explained`` share of variance for each leading component, and
    ``identity_error`` tells how well whitening worked.  A component along which the vectors do not vary has
    no whitened value (null) and does not count for the error.  Repeated vectors count each time.  An empty
    table stays empty; vectors of different lengths end the job.  ``rows`` is read four times.
    """
    model = fit(rows, column, most_components)
    error = identity_error(rows, column, model)

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        white = model.whiten(_matrix(vectors))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))

    whiten = whiten.asNondeterministic()  # so that Spark does not work it out again where components are exploded
    exact, total = "decimal(38,0)", F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with(column, total, lambda x, s: x.cast(exact) * model.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda sum_, d: (sum_ + d * d).cast(exact))
    shares = F.array(*[F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.values]).cast("array<double>")
    components = F.zip_with(whiten(column), shares, lambda w, e: F.struct(w.alias("whitened"), e.alias("explained")))
    return rows.withColumn(
        "whitening",
        F.struct(F.lit(model.count).cast("long").alias("n"), deviation.alias("deviation"), components.alias("components"), F.lit(error).alias("identity_error")),
    )
