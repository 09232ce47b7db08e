"""Whiten vectors: turn and scale them so that their leading components are uncorrelated and of variance 1.

Tasks add up the products of centred vectors, one matrix each, and these sums meet in steps. What reaches the driver is
one covariance matrix, whose size depends on the vectors' length alone. There, Householder reflections make it
tridiagonal, bisection by Sturm counts finds its leading eigenvalues, and inverse iteration their vectors. The projection
is broadcast and applied to every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.texts import schema_with
from alertlake.llm.vectors import matrix

MEET = 64  # partial sums that meet in one task at most, but for the last step
CLOSE = 1e-3  # eigenvalues closer than this share of the largest count as one cluster


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors: ``n`` vectors with these ``sums`` by dimension had the covariance from which the axes come."""

    n: int
    sums: list
    values: np.ndarray  # the leading eigenvalues, falling
    axes: np.ndarray  # their unit eigenvectors as columns
    trace: float  # the sum of all eigenvalues

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def column_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """The number of vectors and their sum by dimension, exact for whole numbers."""
    by_place = vectors.select(F.posexplode(column)).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum"))
    found = by_place.orderBy("pos").collect()
    return (found[0]["n"] if found else 0), [row["sum"] for row in found]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor n) of n vectors, which are centred before they are multiplied."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            x = matrix(batch.column(0)) - mean
            total += x.T @ x
        part = np.full(len(mean), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(part), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["line", "part", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(sums=[np.sum(np.stack(rows["sums"].to_numpy()), axis=0)])

    shape = "line long, part long, sums array<double>"
    parts = vectors.select(column).mapInArrow(products, shape)
    for groups in (MEET, 1):
        parts = parts.withColumn("part", F.col("part") % groups).groupBy("line", "part").applyInPandas(add, shape)
    return np.array([row["sums"] for row in sorted(parts.collect(), key=lambda r: r["line"])]) / n


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reflections that make a symmetric matrix tridiagonal: its diagonal, the one beside it, and their normals."""
    a, normals = a.copy(), []
    for k in range(len(a) - 2):
        normal = a[k + 1:, k].copy()
        end = -np.copysign(np.linalg.norm(normal), normal[0])
        normal[0] -= end
        if length := np.linalg.norm(normal):
            normal /= length
            rest = a[k + 1:, k + 1:]
            half = rest @ normal
            half -= (normal @ half) * normal
            rest -= 2 * (np.outer(normal, half) + np.outer(half, normal))
            a[k + 1, k] = end
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of a tridiagonal matrix lie below each bound."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = np.zeros(len(bounds), int), np.ones(len(bounds))
    for d, e in zip(diagonal, [0.0, *beside]):
        pivot = d - bounds - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve by elimination with row swaps. A pivot of zero becomes ``least``, so a singular matrix gives a very long solution."""
    beside, done = [*beside.tolist(), 0.0], []
    row = (diagonal[0], beside[0], 0.0, right[0])
    for k in range(1, len(diagonal)):
        below = (beside[k - 1], diagonal[k], beside[k], right[k])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
        done.append((row[0] or least, *row[1:]))
        times = below[0] / done[-1][0]
        row = (below[1] - times * row[1], below[2] - times * row[2], 0.0, below[3] - times * row[3])
    x = [0.0, 0.0]
    for pivot, one, two, b in reversed([*done, (row[0] or least, *row[1:])]):
        x.append((b - one * x[-1] - two * x[-2]) / pivot)
    return np.array(x[:1:-1])


def leading_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, count = len(a), min(count, len(a))
    diagonal, beside, normals = tridiagonal(a)
    reach = (np.abs(diagonal) + np.abs([0.0, *beside]) + np.abs([*beside, 0.0])).max()
    low, high = np.full(count, -reach), np.full(count, reach * (1 + 1e-12) + np.finfo(float).tiny)
    while True:  # until no number lies between the bounds
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = eigenvalues_below(diagonal, beside, middle) <= size - 1 - np.arange(count)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    vectors, rng, first = np.zeros((size, count)), np.random.default_rng(0), 0
    for k, value in enumerate(low):
        if k and low[k - 1] - value > CLOSE * reach:
            first = k
        x = rng.standard_normal(size)
        for _ in range(4):
            x = solve_tridiagonal(diagonal - value, beside, x / np.linalg.norm(x), np.finfo(float).eps * (reach or 1))
            for _ in range(2):  # once more against what rounding left
                x /= np.linalg.norm(x)
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k, normal in reversed(list(enumerate(normals))):
        vectors[k + 1:] -= 2 * np.outer(normal, normal @ vectors[k + 1:])
    return low, vectors


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Find up to so many leading components of all vectors, which are sound and of one length. Directions in which they do
    not vary beyond rounding are left out, as nothing can scale them to variance 1. Without vectors there is no fit."""
    n, sums = column_sums(vectors, column)
    if not n:
        return None
    found = covariance(vectors, column, np.array([s / n for s in sums]), n)
    values, axes = leading_eigenpairs(found, components)
    real = values > len(found) * np.finfo(float).eps * max(np.abs(found).max() * len(found), np.finfo(float).tiny)
    return Whitening(n, sums, values[real], axes[:, real], float(np.trace(found)))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, each vector's components at variance 1, in place of any column of that name."""
    shared = vectors.sparkSession.sparkContext.broadcast((model.mean, model.axes / np.sqrt(model.values)))
    rest = vectors.select(*[F.col(f"`{c}`") for c in vectors.columns if c != "whitened"])
    at = rest.columns.index(column)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            found = (matrix(batch.column(at)) - mean) @ axes if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

    return rest.mapInArrow(project, schema_with(rest, whitened="array<double>"))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry."""
    n, sums = column_sums(whitened, "whitened")
    if not n:
        return 0.0
    found = covariance(whitened, "whitened", np.array(sums) / n, n)
    return float(np.abs(found - np.eye(len(found))).max())
