"""Embedding whitening: the largest components of all distinct vectors, each scaled to variance 1.

Vectors are taken in steps of 1/256.  Spark gathers the covariance of the distinct ones,
a matrix as small as a vector is long, and contour integration finds its largest
eigenvalues: solves with complex shifts around an interval project random vectors onto
the eigenvectors inside it, a Rayleigh-Ritz step extracts them, and the inertia of the
shifted matrix tells how many there are, so that none is missed.

Vectors that are null, empty or hold a null or non-finite entry are left out, and so are
those of another length than most distinct ones have.  Components without variance are
not returned: equal vectors, a single one or an empty table give no rows.  Rows that
repeat an id are whitened each.  Entries beyond 2**62/256 count as that.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.operators.components import settled

STEPS = 256.0
COMPONENTS = 4
# Nodes on the upper half of a contour.
NODES = 8
# Eigenvalues whose distance is a smaller part of their size share an interval.
CLOSE = 1e-4
_PIVOT = (1 + 17 ** 0.5) / 8


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as whole numbers of steps: 16-bit ones if all fit, else 64-bit ones."""
    for b in batches:
        column = b.column("embedding")
        values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
        fine = np.append(0, np.cumsum(np.isfinite(values)))
        offsets = column.offsets.to_numpy()
        low, high = offsets[:-1], offsets[1:]
        usable = (high > low) & (fine[high] - fine[low] == high - low) & column.is_valid().to_numpy(zero_copy_only=False)
        steps = np.clip(np.floor(np.nan_to_num(values) * STEPS), -2.0 ** 62, 2.0 ** 62).astype(np.int64)
        rows = np.flatnonzero(usable)
        packed = []
        for i in rows:
            x = steps[low[i]:high[i]]
            packed.append((x.astype("<i2") if np.abs(x).max() < 1 << 15 else x.astype("<i8")).tobytes())
        yield pa.RecordBatch.from_arrays(
            [b.column("vec_id").take(pa.array(rows)), pa.array((high - low)[rows].astype(np.int32)), pa.array(packed, pa.binary())],
            names=["vec_id", "size", "x"])


def coded(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, x)`` of all usable vectors, ``x`` as bytes."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(_coded, "vec_id long, size int, x binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.array([np.frombuffer(x, "<i2" if len(x) == 2 * size else "<i8") for x in column.to_pylist()],
                    np.int64).reshape(-1, size)


def column_sums(fit: DataFrame, size: int) -> list[int]:
    """The exact sum of each entry over all vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for b in batches:
            x = _matrix(b.column("x"), size)
            total = total + (x if np.abs(x).max(initial=0) < 1 << 40 else x.astype(object)).sum(0).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], names=["i", "s"])

    found = fit.select("x").mapInArrow(add, "i int, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s"))
    return [int(r.s) for r in sorted(found.collect())]


def covariance(fit: DataFrame, mean: np.ndarray, n: int, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all vectors, or of what they are along ``axes``; each is centred first."""
    size, width = len(mean), len(mean) if axes is None else axes.shape[1]
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            y = _matrix(b.column("x"), size) - mean
            y = y if axes is None else y @ axes
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "v"])

    cells = fit.select("x").mapInArrow(multiply, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((width, width))
    out[upper] = cells.sort_values("cell").v.to_numpy() / n
    return out + np.triu(out, 1).T


def count_above(a: np.ndarray, edge: float) -> int:
    """Number of eigenvalues above ``edge``: the positive pivots of the shifted symmetric matrix."""
    a, above = a - edge * np.eye(len(a)), 0
    while len(a):
        diagonal, off = np.abs(a.diagonal()), np.abs(np.triu(a, 1))
        i = int(diagonal.argmax())
        if diagonal[i] == 0 and off.max() == 0:
            break
        if diagonal[i] >= _PIVOT * off.max():
            block = [i]
            above += bool(a[i, i] > 0)
        else:  # a pair of pivots with one positive and one negative
            block = list(np.unravel_index(off.argmax(), off.shape))
            above += 1
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(block, block)], side.T)
    return above


def eigenpairs_between(a: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues in an interval, rising, with their unit eigenvectors."""
    inside = count_above(a, low) - count_above(a, high)
    wide = min(len(a), inside + max(inside // 2, 4))
    basis = np.random.default_rng(0).standard_normal((len(a), wide))
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    scale = np.abs(a).sum(1).max()
    for _ in range(50):
        found = np.zeros_like(basis)
        for w, turn in zip(weights, turns):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(len(a)) - a, basis.astype(complex))
            found += w / 2 * (radius * turn * solved).real
        q, _ = np.linalg.qr(found)
        values, small = np.linalg.eigh(q.T @ a @ q)
        basis = q @ small
        held = (values > low) & (values <= high)
        error = np.abs(a @ basis[:, held] - basis[:, held] * values[held]).max(initial=0)
        if held.sum() == inside and error <= 1e-14 * len(a) * scale:
            return values[held], basis[:, held]
    raise ArithmeticError(f"found {held.sum()} of {inside} eigenvalues, error {error}")


def eigenvalue_intervals(a: np.ndarray, k: int, least: float, top: float) -> list[tuple[float, float]]:
    """Intervals that hold the ``k`` largest eigenvalues above ``least``, each with free room around it.

    Inertia counts close in on one eigenvalue after the other; those that nearly meet share an interval.
    """
    known = {least: count_above(a, least), top: 0}
    every = known[least]

    def near(n: int) -> tuple[float, float]:
        """Bounds of the n-th largest eigenvalue."""
        low = max(edge for edge, above in known.items() if above >= n)
        high = min(edge for edge, above in known.items() if above < n)
        while high - low > CLOSE * high / 10:
            edge = (low + high) / 2
            known[edge] = count_above(a, edge)
            low, high = (edge, high) if known[edge] >= n else (low, edge)
        return low, high

    groups, n, enough = [], 1, False
    # One group more than needed tells how much room there is below.
    while n <= every and not enough:
        enough = n > k
        low, high = near(n)
        while known[low] < every and low - near(known[low] + 1)[1] <= CLOSE * high:
            low = near(known[low] + 1)[0]
        groups.append((low, high, known[low]))
        n = known[low] + 1
    out, above = [], float("inf")
    for g, (low, high, held) in enumerate(groups):
        below = low - (groups[g + 1][1] if g + 1 < len(groups) else least)
        room = min(above, below) / 2
        out.append((low - room, high + room))
        above = below
        if held >= k:
            break
    return out


def largest_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, or fewer if the rest are 0."""
    top = np.abs(a).sum(1).max(initial=0) * 1.01
    least = top * len(a) * 1e-14
    k = min(k, count_above(a, least)) if top > 0 else 0
    if not k:
        return np.zeros(0), np.zeros((len(a), 0))
    found = [eigenpairs_between(a, *edges)[1] for edges in eigenvalue_intervals(a, k, least, top)]
    q, _ = np.linalg.qr(np.concatenate(found, 1))
    values, small = np.linalg.eigh(q.T @ a @ q)
    return values[::-1][:k], (q @ small)[:, ::-1][:, :k]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``vectors(vec_id, embedding)`` along the largest components.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (sum over entries of
    (n * x - sum)**2, exact; null beyond 64 bits), whitened, explained (the component's share of
    all variance) and identity_error (how far the covariance of the result is from the identity).
    """
    rows = coded(vectors)
    fit = settled(rows.select("size", "x").distinct(), "distinct_vectors")
    most = fit.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, component int, deviation long, whitened double"
    if most is None:
        n, size, explained, identity_error = 0, 1, [], 0.0
        sums, mean, axes = [0], np.zeros(1), np.zeros((1, 0))
    else:
        size, n = most
        fit = fit.filter(F.col("size") == size)
        sums = column_sums(fit, size)
        mean = np.array([s / n for s in sums])
        cov = covariance(fit, mean, n)
        values, axes = largest_eigenpairs(cov, components)
        axes, explained = axes / np.sqrt(values), (values / max(cov.trace(), 1e-300)).tolist()
        identity_error = float(np.abs(covariance(fit, mean, n, axes) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, exact = axes.shape[1], np.array(sums, object)
        for b in batches:
            x = _matrix(b.column("x"), size)
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
            if largest ** 2 * size < 1 << 63:
                deviation = ((n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
            else:
                deviation = [int(d) if d < 1 << 63 else None for d in ((n * x.astype(object) - exact) ** 2).sum(1)]
            order = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id").take(pa.array(order)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(deviation, pa.int64()).take(pa.array(order)), pa.array(((x - mean) @ axes).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (rows.filter(F.col("size") == size).select("vec_id", "x").mapInArrow(project, schema)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("component") - 1).alias("explained"), F.lit(identity_error).alias("identity_error")))
