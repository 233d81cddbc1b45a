"""Whitened leading components of embeddings, their eigenvalues found by spectrum slicing.

The covariance of all vectors is summed on the cluster; only that matrix, whose size depends
on the vectors' length alone, reaches Spark's driver. There the number of positive pivots in
an LDL' factorisation of the matrix less a shift tells how many eigenvalues lie above the
shift. Bisecting with such counts isolates one eigenvalue after another, Rayleigh quotient
iteration then finds it and its vector within a few steps, and two more counts certify that
it is the one of that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 20
COUNT_ROUNDING = 1e-13
PIVOT_BOUND = (1 + 17 ** 0.5) / 8


class Whitening(NamedTuple):
    """What whitens a vector: the number and sums of the fitted vectors, the components as
    columns, their eigenvalues, and the trace of the covariance."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


# ---- the spectrum of one matrix -------------------------------------------------


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of
    its LDL' factorisation, with one- and two-row pivots chosen for stability."""
    a = matrix - shift * np.eye(len(matrix))
    positive = at = 0
    while at < len(a):
        own, below = abs(a[at, at]), np.abs(a[at + 1:, at])
        rows, most = 1, below.max(initial=0.0)
        if own < PIVOT_BOUND * most:
            other = at + 1 + int(below.argmax())
            line = np.abs(a[other, at:])
            line[other - at] = 0
            if own * line.max() < PIVOT_BOUND * most ** 2:
                rows = 1 if abs(a[other, other]) >= PIVOT_BOUND * line.max() else 2
                swap = [at + rows - 1, other]
                a[swap] = a[swap[::-1]]
                a[:, swap] = a[:, swap[::-1]]
        end = at + rows
        pivot, rest = a[at:end, at:end], a[end:, at:end]
        # A pivot of two rows has one eigenvalue of either sign.
        positive += rows == 2 or pivot[0, 0] > 0
        if pivot.any():
            a[end:, end:] -= rest @ np.linalg.solve(pivot, rest.T)
        at = end
    return positive


def _converged(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """The eigenvalue and vector that Rayleigh quotient iteration reaches from ``shift``,
    at right angles to the vectors ``found``."""
    size = np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    best = (np.inf, shift, vector)
    for step in range(60):
        nudge = 0.0
        while True:
            try:
                vector = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
                break
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                nudge = 2 * nudge or np.finfo(float).eps * size
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if error < best[0]:
            best = (error, quotient, vector)
        elif step > 3 and best[0] <= 1e-12 * size:
            break
        # Two steps with the given shift settle which eigenvalue is meant.
        shift = quotient if step else shift
    return best[1], best[2]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix in falling order and their unit
    vectors as columns: at most ``most``, and only those that differ from 0."""
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    rounding = COUNT_ROUNDING * size * bound
    values, vectors = [], np.zeros((size, 0))
    while len(values) < min(most, size):
        number = len(values) + 1
        if eigenvalues_above(matrix, rounding) < number:
            break
        low, high = rounding, (values[-1] if values else bound) + 2 * rounding
        while True:
            # Halve until no other eigenvalue lies between, or only its equals do.
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if above >= number else (low, middle)
            alone = eigenvalues_above(matrix, low) == number and eigenvalues_above(matrix, high) == number - 1
            if not alone and high - low > rounding:
                continue
            value, vector = _converged(matrix, (low + high) / 2, vectors, number)
            certain = (eigenvalues_above(matrix, value - rounding) >= number
                       and eigenvalues_above(matrix, value + rounding) < number)
            if certain or high - low <= rounding:
                break
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


# ---- vectors of a table ----------------------------------------------------------


def _whole_numbers(column: pa.Array, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and entries, as whole numbers, of the vectors that have ``length`` finite
    entries (by default: as many as the first vector that has any)."""
    lengths = np.array(column.value_lengths().fill_null(0))
    if length is None:
        length = next((int(x) for x in lengths if x), 0)
    rows = np.flatnonzero(lengths == length) if length else np.zeros(0, np.int64)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(SCALE * values[finite].clip(-LARGEST, LARGEST)).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors of the most frequent length."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for length in set(batch.column(0).value_lengths().drop_null().to_pylist()) - {0}:
                _, numbers = _whole_numbers(batch.column(0), length)
                own = np.concatenate(([len(numbers)], numbers.sum(axis=0)))
                totals[length] = totals.get(length, 0) + own
        for length, own in totals.items():
            yield pa.RecordBatch.from_pydict({"length": pa.array([length] * len(own), pa.int32()),
                                              "at": pa.array(range(len(own)), pa.int32()), "total": pa.array(own)})

    totals = vectors.mapInArrow(summed, "length int, at int, total long").groupBy("length", "at").agg(F.sum("total").alias("total"))
    most = totals.where("at = 0 and total > 0").orderBy(F.desc("total"), F.desc("length")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    rows = totals.where(F.col("length") == most.length).orderBy("at").collect()
    return most.total, np.array([r.total for r in rows[1:]], np.int64)


def _products(vectors: DataFrame, n: int, sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The covariance of all centred vectors times ``weights``. Each task sends one matrix."""
    size = weights.shape[1]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            _, numbers = _whole_numbers(batch.column(0), len(sums))
            centred = (n * numbers - sums) / n @ weights
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(size * size), pa.int32()), "total": pa.array(total.ravel() / n)})

    rows = vectors.mapInArrow(multiplied, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size * size)
    for row in rows:
        out[row["at"]] = row.total
    return (out.reshape(size, size) + out.reshape(size, size).T) / 2


def fit(vectors: DataFrame, *, vector: str = "embedding", components: int = 8) -> Whitening:
    """Learn the whitening of all usable vectors in the column ``vector``."""
    own = vectors.select(vector)
    n, sums = _sums(own)
    covariance = _products(own, n, sums, np.eye(len(sums))) if n else np.zeros((0, 0))
    values, found = leading_components(covariance, components)
    return Whitening(n, sums, found, values, float(np.trace(covariance)))


def whiten(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each usable vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    Entries become whole numbers, floor(1024 * entry) + 100000, so that sums are exact;
    entries beyond 2^20 count as that.
    ``deviation`` is the exact squared distance of n times the vector from the sum of all,
    ``whitened`` the centred vector's share in the component in standard deviations,
    ``explained`` the component's share of the variance. ``identity_error`` tells how far
    the covariance of all ``whitened`` values is from the identity.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do
    those of another length than most. Components without variance are left out, so equal
    vectors or a single one give no rows. Rows with a null or repeated id count like others.
    """
    fitted = fit(vectors, vector=vector, components=components)
    n, sums, count = fitted.n, fitted.sums, len(fitted.eigenvalues)
    weights = fitted.components / np.sqrt(fitted.eigenvalues)
    error = float(np.abs(_products(vectors.select(vector), n, sums, weights) - np.eye(count)).max()) if count else 0.0
    explained = fitted.eigenvalues / fitted.trace if count else np.zeros(0)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if count else ():
            rows, numbers = _whole_numbers(batch.column(1), len(sums))
            from_mean = n * numbers - sums
            # Python's own integers where squares might pass 64 bits.
            wide = from_mean if np.abs(from_mean).max(initial=0) < 2 ** 31 / len(sums) ** 0.5 else from_mean.astype(object)
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)),
                pa.array([int(x) for x in (wide * wide).sum(axis=1)], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array((from_mean / n @ weights).ravel()), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[vec_id].dataType.simpleString()
    return vectors.select(F.col(vec_id).alias("vec_id"), vector).mapInArrow(
        whitened, f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
