"""Whitening of embeddings by a covariance made of squares alone.

The variance of the sum of two dimensions is the sum of their variances and twice their
covariance. So it is enough to add up squares, of every dimension and of every sum of two.
Entries are whole numbers, centred before they are squared, and all sums are exact: neither the
order of the rows nor the number of tasks changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps per unit of an entry, and what is added to keep usual entries positive.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Rows whose sums of dimensions are held at once.
ROWS = 1024
#: A component with less than this share of the variance is rounding error.
LEAST_SHARE = 1e-12

_EXACT = pa.decimal128(38, 0)
_LARGEST = (1 << 63) - 1


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries in whole steps of the complete vectors of a batch, by their length."""
    vectors = batch.column("embedding")
    sizes = np.asarray(vectors.value_lengths().fill_null(0))
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        entries = values[first[rows][:, None] + np.arange(size)]
        complete = np.isfinite(entries).all(axis=1)
        steps = np.floor(entries[complete] * STEPS)
        yield batch.column("vec_id").take(pa.array(rows[complete])), steps.astype(np.int64) + OFFSET


def exact_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the first axis as Python integers, which don't overflow."""
    if values.dtype == object:
        return values.sum(axis=0)
    high, low = values >> 32, values & 0xFFFFFFFF
    return high.sum(axis=0).astype(object) * (1 << 32) + low.sum(axis=0).astype(object)


def _squares(values: np.ndarray) -> np.ndarray:
    if values.size and max(int(values.max()), -int(values.min())) >= 1 << 31:
        values = values.astype(object)
    return values * values


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each dimension, by length."""
    total: dict[int, np.ndarray] = {}
    count: dict[int, int] = {}
    for batch in batches:
        for _, x in whole_vectors(batch):
            size = x.shape[1]
            total[size] = total.get(size, 0) + exact_sums(x)
            count[size] = count.get(size, 0) + len(x)
    for size, sums in total.items():
        yield pa.record_batch({"size": pa.array([size] * size), "at": pa.array(range(size)), "n": pa.array([count[size]] * size), "total": pa.array(sums.tolist(), _EXACT)})


@dataclass(frozen=True)
class Centre:
    """n vectors and the sums of their dimensions."""

    n: int
    total: tuple[int, ...]

    @property
    def whole(self) -> np.ndarray:
        return np.array([s // self.n for s in self.total], np.int64)

    @property
    def rest(self) -> list[int]:
        """What n times the whole part leaves of each sum."""
        return [s % self.n for s in self.total]


def _pair_squares(centre: Centre) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of squares of each dimension (first = second) and of each sum of two."""
    whole = centre.whole
    size = len(whole)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.array([0] * (size - i), object) for i in range(size)]
        for batch in batches:
            for _, x in whole_vectors(batch):
                if x.shape[1] != size:
                    continue
                for at in range(0, len(x), ROWS):
                    u = x[at : at + ROWS] - whole
                    for i in range(size):
                        both = u[:, i:] + u[:, i : i + 1]
                        both[:, 0] = u[:, i]
                        total[i] += exact_sums(_squares(both))
        for i, sums in enumerate(total):
            if sums.any():
                yield pa.record_batch({"first": pa.array([i] * (size - i)), "second": pa.array(range(i, size)), "squares": pa.array(sums.tolist(), _EXACT)})

    return add


def covariance(centre: Centre, squares: dict[tuple[int, int], int]) -> np.ndarray:
    """All covariances, each rounded once, from the exact sums of squares."""
    n, rest = centre.n, centre.rest

    def variance(first: int, second: int) -> int:
        """n * n times the variance of a dimension or of the sum of two."""
        shift = rest[first] + (rest[second] if first != second else 0)
        return n * squares.get((first, second), 0) - shift * shift

    size = len(rest)
    own = [variance(i, i) for i in range(size)]
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = own[i] / (n * n)
        for j in range(i + 1, size):
            out[i, j] = out[j, i] = (variance(i, j) - own[i] - own[j]) / (2 * n * n)
    return out


@dataclass(frozen=True)
class Whitening:
    """The strongest components: directions (one a column) over the root of their variance, and
    their shares of all variance."""

    centre: Centre
    directions: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * entry - sum)^2; null beyond 64 bits."""
        n, u = self.centre.n, x - self.centre.whole
        rest = np.array(self.centre.rest, object)
        bound = (int(np.abs(u).max(initial=0)) + 1) * n
        if bound * bound * max(1, x.shape[1]) <= _LARGEST:
            y = u * n - rest.astype(np.int64)
            return (y * y).sum(axis=1).tolist()
        y = u.astype(object) * n - rest
        return [v if v <= _LARGEST else None for v in (y * y).sum(axis=1).tolist()]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        u = (x - self.centre.whole) - np.array([r / self.centre.n for r in self.centre.rest])
        return u @ self.directions


def find_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all complete vectors; None if there are none.

    The table should hold vectors of one length. If it holds several, the most frequent
    counts (of equally frequent ones the longest). Components that hold no variance are left out.
    """
    sums = vectors.mapInArrow(_sums, "size long, at long, n long, total decimal(38,0)")
    rows = sums.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if not rows:
        return None
    n, size = max((r["n"], r["size"]) for r in rows)
    centre = Centre(n, tuple(int(r["total"]) for r in sorted(rows, key=lambda r: r["at"]) if r["size"] == size))
    added = vectors.mapInArrow(_pair_squares(centre), "first long, second long, squares decimal(38,0)")
    squares = {(r["first"], r["second"]): int(r["squares"]) for r in added.groupBy("first", "second").agg(F.sum("squares").alias("squares")).collect()}
    values, directions = np.linalg.eigh(covariance(centre, squares))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(values.sum(), 0)]
    return Whitening(centre, directions[:, order] / np.sqrt(values[order]), values[order] / values.sum() if len(order) else values[order])


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (a number per component) of each complete vector.

    Vectors that are null, hold null or entries that aren't finite, or have another length are
    left out; repeated rows stay repeated.
    """
    size = len(whitening.centre.total)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in whole_vectors(batch):
                if x.shape[1] == size:
                    yield pa.record_batch({"vec_id": ids, "deviation": pa.array(whitening.deviations(x), pa.int64()), "whitened": pa.array(list(whitening.whitened(x)), pa.list_(pa.float64()))})

    return vectors.select("vec_id", "embedding").mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity,
    measured on the vectors themselves."""
    width = whitening.directions.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for _, x in whole_vectors(batch):
                if x.shape[1] == len(whitening.directions):
                    w = whitening.whitened(x)
                    total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.record_batch({"at": pa.array(range(total.size)), "total": pa.array(total.ravel())})

    rows = vectors.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    total = np.array([r["total"] for r in rows]).reshape(width + 1, width) / whitening.centre.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max(initial=0))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each complete vector's place on the strongest components, scaled to variance 1."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = find_whitening(vectors)
    if found is None:
        found = Whitening(Centre(1, ()), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(vectors, found)
    explained = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    rows = whiten(vectors, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
