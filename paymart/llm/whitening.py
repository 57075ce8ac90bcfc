"""Whitened embeddings: uncorrelated components of equal variance, largest first.

Entries are put on a grid first, so that counts, sums and deviations are exact and vectors
that fall on the same point count once.  The leading eigenvalues are found one at a time:
counts of the positive pivots of LDL' of the shifted covariance say how many eigenvalues lie above
a shift and so enclose each one, Rayleigh quotient iteration gives its vector, and
the counts on both sides of the result prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch

#: Entries beyond this are taken as not finite: their grid points would leave the range of exact sums.
LIMIT = 1e12


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _above(diagonal: np.ndarray, beside: np.ndarray, shift: float, tiny: float) -> int:
    """How many eigenvalues lie above the shift: the positive pivots of LDL' of the shifted matrix."""
    count, pivot, square = 0, 1.0, 0.0
    for d, b in zip(diagonal, (*beside, 0.0)):
        pivot = d - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
        square = b * b
    return count


def _nearest(matrix: np.ndarray, shift: float, found: list[np.ndarray]) -> tuple[float, np.ndarray, float]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors found: value, vector, error."""
    known = np.array(found).reshape(-1, len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    best = (shift, vector, np.inf)
    size = np.abs(matrix).max()
    for step in range(12):
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error < best[2]:
            best = (value, vector, error)
        elif step > 3:
            break
        # The first two solves stay at the shift, so that the iteration settles on its neighbour.
        near = (shift if step < 2 else value) + size * 1e-15
        try:
            vector = np.linalg.solve(matrix - near * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            break
    return best


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero within rounding are left out.
    """
    scale = float(np.abs(covariance).sum(axis=1).max()) if covariance.size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / scale
    rounding = len(matrix) * 2.0 ** -50
    diagonal, beside = _tridiagonal(matrix)
    count = lambda shift: _above(diagonal, beside, shift, 1e-290 + 2.0 ** -60 * rounding)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(k, count(rounding)) + 1):
        low, high = rounding, 1.0 + rounding
        while True:
            # Alone between the bounds, or in a cluster narrower than rounding.
            while count(low) - count(high) > 1 and high - low > rounding:
                middle = (low + high) / 2
                low, high = (middle, high) if count(middle) >= number else (low, middle)
            value, vector, error = _nearest(matrix, (low + high) / 2, vectors)
            margin = rounding + 2 * error
            if error < rounding and count(value + margin) < number <= count(value - margin) or high - low <= rounding / 4:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
    order = np.argsort(values)[::-1]
    return np.array(values)[order] * scale, np.array(vectors).reshape(-1, len(matrix))[order].T


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a matrix that `part` makes from a batch of vectors.

    Each task sends one partial sum, a row at a time; rows are added up in tasks of their own, and only
    the finished matrix, whose size the vectors' length fixes, reaches the driver.
    """
    schema = f"row int, part array<{kind}>"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "part"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "part": pa.array([np.sum(np.stack(rows["part"].to_numpy()), axis=0)])})

    rows = df.select("x").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r.part for r in sorted(rows, key=lambda r: r.row)])


def grid(vector: Column, scale: int, offset: int) -> Column:
    """Each entry's grid point, floor(scale * entry) + offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum of squares of n * x - sums, exact."""
    largest = max(int(np.abs(x).max(initial=0)) * n, int(np.abs(sums).max(initial=0))) * 2
    if largest >= 1 << 62:
        x, sums = x.astype(object), sums.astype(object)
    apart = n * x - sums
    if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
        apart = apart.astype(object)
    return [int(v) for v in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, scratch: Scratch, k: int = 16, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Up to k whitened components of each vector.

    Returns id_col, n (distinct vectors fitted), deviation (squared distance from the mean,
    times n squared), whitened and explained (arrays, one entry for each component) and
    identity_error (how far the whitened vectors' covariance is from the identity).

    Left out are vectors that are null or empty, hold null or non-finite entries, or are not of the most
    common length.  Repeated vectors are fitted once and all returned.  Without
    any spread, for instance with one distinct vector, there are no components and the arrays are empty.
    """
    entry = F.col("v")
    valid = vectors.select(F.col(id_col).alias("own"), F.col(vector_col).alias("v")).where(
        (F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < LIMIT)))
    lengths = valid.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths.length if lengths else 0
    points = scratch.write(valid.where(F.size(entry) == length).select("own", grid(entry, scale, offset).alias("x")), "points")
    fitted = scratch.write(points.select("x").distinct(), "fitted")
    n = fitted.count()
    sums = _added(fitted, lambda x: x.sum(axis=0, keepdims=True), "long").reshape(-1)
    mean = sums / max(n, 1)

    def spread(x: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
        centred = x - mean if basis is None else (x - mean) @ basis
        return centred.T @ centred

    covariance = _added(fitted, spread, "double").reshape(length, length) / max(n, 1)
    values, components = leading_components(covariance, k)
    basis = components / np.sqrt(values)
    error = float(np.abs(_added(fitted, lambda x: spread(x, basis), "double") / n - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("own"), pa.array([str(v) for v in _deviations(x, n, sums)]), pa.array(list((x - mean) @ basis), pa.list_(pa.float64()))],
                    names=["own", "deviation", "whitened"])

    schema = f"own {points.schema['own'].dataType.simpleString()}, deviation string, whitened array<double>"
    explained = [float(v) for v in values / np.trace(covariance)] if len(values) else []
    return points.mapInArrow(project, schema).select(
        F.col("own").alias(id_col), F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.array(*[F.lit(v) for v in explained]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
