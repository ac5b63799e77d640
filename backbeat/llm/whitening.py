"""Whitening of embeddings: decorrelated components of unit variance.

Tasks gather means and centred products of their vectors, which merge in a tree, so
the driver sees one matrix of the vectors' size. It finds the leading eigenvectors there,
and tasks project all vectors on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path

COMPONENTS = 32

#: Vectors are measured in steps of one part of this, counted from SHIFT.
STEPS = 64
SHIFT = 1_000_000

#: Tasks' sums that one task merges.
MERGED = 64

#: Components with less than this share of the variance hold rounding errors only.
LEAST_SHARE = 1e-11

#: Eigenvalues closer than this, in parts of the matrix's norm, form a cluster.
CLUSTER_GAP = 1e-3


# --- Eigenvectors of a symmetric matrix ----------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder mirrors that lead there."""
    rest, mirrors = np.array(matrix, float), []
    size = len(rest)
    for k in range(size - 2):
        mirror = rest[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        target = -math.copysign(length, mirror[0])
        mirror[0] -= target
        norm = np.linalg.norm(mirror)
        if norm:
            mirror /= norm
            inner = rest[k + 1 :, k + 1 :]
            moved = inner @ mirror
            moved -= mirror * (mirror @ moved)
            inner -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
            rest[k + 1, k] = target
        mirrors.append(mirror)
    return rest.diagonal().copy(), rest.diagonal(-1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The negative terms of the Sturm sequence count the eigenvalues below a point.
    """
    size = len(diagonal)
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(many, (diagonal - reach).min())
    high = np.full(many, (diagonal + reach).max())
    scale = max(abs(low[0]), abs(high[0]), np.finfo(float).tiny)
    below = size - np.arange(many)  # counted up to and with the wanted eigenvalue
    squares = np.concatenate([[0], off**2])
    least = np.finfo(float).eps ** 2 * scale
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 1e-16 * scale)):
            return middle
        count, term = np.zeros(many, int), np.ones(many)
        for value, square in zip(diagonal, squares):
            term = value - middle - square / term
            term = np.where(np.abs(term) < least, -least, term)
            count += term < 0
        high = np.where(count >= below, middle, high)
        low = np.where(count < below, middle, low)


def _solver(diagonal: np.ndarray, off: np.ndarray, shift: float, least: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves (T - shift) x = b for a tridiagonal T by elimination with row swaps."""
    size = len(diagonal)
    main = (diagonal - shift).tolist()
    upper, second = [*off.tolist(), 0.0], [0.0] * size
    factors, swaps = [0.0] * size, [False] * size
    for i in range(size - 1):
        under, right, beyond = float(off[i]), main[i + 1], upper[i + 1]
        if abs(main[i]) < abs(under):
            swaps[i] = True
            factor = main[i] / under
            main[i], upper[i], second[i], right, beyond = under, right, beyond, upper[i], 0.0
            main[i + 1], upper[i + 1] = right - factor * upper[i], beyond - factor * second[i]
        else:
            factor = under / main[i] if main[i] else 0.0
            main[i + 1] = right - factor * upper[i]
        factors[i] = factor
    main = [value if abs(value) > least else math.copysign(least, value) for value in main]

    def solve(known: np.ndarray) -> np.ndarray:
        x = known.tolist()
        for i in range(size - 1):
            if swaps[i]:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factors[i] * x[i]
        for i in range(size - 1, -1, -1):
            if i + 1 < size:
                x[i] -= upper[i] * x[i + 1]
            if i + 2 < size:
                x[i] -= second[i] * x[i + 2]
            x[i] /= main[i]
        return np.array(x)

    return solve


def leading_eigenpairs(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as rows.

    Householder mirrors make the matrix tridiagonal, bisection finds its eigenvalues and
    inverse iteration its eigenvectors. Those of eigenvalues close to each other are
    made orthogonal as they are found.
    """
    size = len(matrix)
    many = min(many, size)
    scale = np.abs(matrix).max(initial=0)
    if not many or not scale:
        return np.zeros(many), np.eye(size)[:many]
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, many)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    random = np.random.default_rng(1)
    vectors = np.zeros((many, size))
    first = 0  # of the cluster
    shift = math.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        # equal eigenvalues are told apart a little, or all would give one vector
        shift = min(value, shift - 4 * np.finfo(float).eps * norm)
        solve = _solver(diagonal, off, shift, np.finfo(float).eps * norm * 1e-3)
        vector = random.standard_normal(size)
        for _ in range(5):
            vector = solve(vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= vectors[first:k].T @ (vectors[first:k] @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirrors[k], mirrors[k])
    return values * scale, vectors


# --- Means and covariances over all tasks ----------------------------------------------


@dataclass
class Moments:
    """Number of vectors, their exact sums where they are whole numbers, their mean and
    the sum of their centred products."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        centred = rows - mean
        return cls(len(rows), rows.sum(axis=0), mean, centred.T @ centred)

    def plus(self, other: Moments) -> Moments:
        """Of both sets together, without going back to uncentred products."""
        n = self.n + other.n
        gap = other.mean - self.mean
        return Moments(
            n,
            self.sums + other.sums,
            self.mean + gap * (other.n / n),
            self.products + other.products + np.outer(gap, gap) * (self.n * other.n / n),
        )

    def row(self) -> pa.RecordBatch:
        parts = [self.sums, self.mean, self.products]
        kinds = pa.struct([("n", pa.int64()), ("whole", pa.bool_()), *((k, pa.binary()) for k in MOMENT_PARTS)])
        values = {"n": self.n, "whole": self.sums.dtype.kind == "i"}
        values |= {k: p.tobytes() for k, p in zip(MOMENT_PARTS, parts)}
        return pa.RecordBatch.from_struct_array(pa.array([values], kinds))

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        sums = np.frombuffer(row["sums"], np.int64 if row["whole"] else float)
        mean, products = np.frombuffer(row["mean"]), np.frombuffer(row["products"])
        return cls(row["n"], sums, mean, products.reshape(len(mean), len(mean)))


MOMENT_PARTS = ("sums", "mean", "products")
MOMENT_SCHEMA = "n long, whole boolean, sums binary, mean binary, products binary"


def moments(table: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> Moments | None:
    """Moments of all rows that ``rows_of`` reads from the table's batches, or None if
    there are none. Each task sends one row; these are merged in a tree."""

    def total(found: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        whole = None
        for part in found:
            whole = part if whole is None else whole.plus(part)
        if whole is not None:
            yield whole.row()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (rows_of(batch) for batch in batches)
        yield from total(Moments.of(rows) for rows in read if len(rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(Moments.from_row(row) for batch in batches for row in batch.to_pylist())

    spark = table.sparkSession
    folder, step = new_scratch_dir(spark, "moments"), 0
    parts = table.mapInArrow(gather, MOMENT_SCHEMA)
    while True:
        parts.write.parquet(f"{folder}/{step}")
        parts = spark.read.parquet(f"{folder}/{step}")
        many = parts.count()
        if many <= 1:
            row = parts.first()
            return None if row is None else Moments.from_row(row.asDict())
        parts = parts.repartition(-(-many // MERGED)).mapInArrow(merge, MOMENT_SCHEMA)
        step += 1


# --- Whitening -------------------------------------------------------------------------


def _steps(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite numbers, and these in whole steps from SHIFT."""
    fits = pc.equal(pc.list_value_length(column), size).fill_null(False)
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    steps = np.floor(STEPS * values[finite])
    if np.abs(steps).max(initial=0) > 1 << 50:
        raise OverflowError("a vector holds a number too large to be counted in steps")
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite]
    return rows, steps.astype(np.int64) + SHIFT


def _square_sums(values: np.ndarray) -> list[int]:
    """Exact sums of squares of every row, however large."""
    high, low = values >> 24, values & ((1 << 24) - 1)
    parts = zip(*((a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low))))
    return [(a << 48) + (b << 25) + c for a, b, c in parts]


def vector_size(vectors: DataFrame, column: str) -> int:
    """Length of most vectors; of equally frequent lengths the largest. 0 if none."""
    sizes = vectors.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n")).where("size > 0")
    found = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return found.size if found else 0


@dataclass
class Whitening:
    """Whitened vectors, and what holds for all of them."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whiten(vectors: DataFrame, id_column: str, column: str, components: int = COMPONENTS) -> Whitening:
    """Whiten the vectors of ``column``, an array of numbers.

    ``rows`` holds the id, ``deviation`` (the exact sum of squares of n times the vector
    less the vectors' sum, in steps) and ``whitened``, one number for every component,
    largest variance first. Vectors are counted in whole steps of 1/64. ``explained``
    holds the components' shares of the variance, and ``identity_error`` the largest
    entry by which the covariance of ``whitened`` differs from the identity.

    Vectors that are null, hold a null or a number that isn't finite, or have another
    length than most, are left out. Repeated rows count as often as they stand there.
    Components without variance are left out, so equal vectors have none at all. An
    empty table gives no rows. Numbers beyond 2^44 are an error.
    """
    spark = vectors.sparkSession
    table = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    size = vector_size(table, "vector")
    total = moments(table, lambda batch: _steps(batch.column("vector"), size)[1]) if size else None
    kind = table.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    if total is None:
        empty = spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
        return Whitening(empty, 0, [], 0.0)

    covariance = total.products / total.n
    variance = covariance.trace()
    values, axes = leading_eigenpairs(covariance, components)
    kept = values > LEAST_SHARE * variance
    values, axes = values[kept], axes[kept]
    n, sums = total.n, total.sums
    # whole and remaining part of the mean apart, so that no digit is lost
    whole, part = sums // n, (sums % n) / n
    shared = spark.sparkContext.broadcast((axes / np.sqrt(values)[:, None]).T)

    def project(steps: np.ndarray) -> np.ndarray:
        return ((steps - whole) - part) @ shared.value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = _steps(batch.column("vector"), size)
            found = project(steps)
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)),
                    pa.array(_square_sums(n * (steps - whole) - sums % n), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, pa.array(found.ravel())),
                ],
                ["id", "deviation", "whitened"],
            )

    error = 0.0
    if len(values):
        after = moments(table, lambda batch: project(_steps(batch.column("vector"), size)[1]))
        error = float(np.abs(after.products / n - np.eye(len(values))).max())
    rows = table.mapInArrow(run, schema).withColumnRenamed("id", id_column)
    return Whitening(rows, n, (values / variance).tolist() if len(values) else [], error)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whiten the whole ``embeddings`` table; one row for every vector and component."""
    found = whiten(spark.read.parquet(table_path(spark, root, "embeddings")), "vec_id", "embedding")
    shares = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
