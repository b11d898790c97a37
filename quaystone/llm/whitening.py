"""Whitening of embeddings with the leading principal components.

The components come from a Jacobi-Davidson method that never forms the covariance
matrix.  All it asks of the vectors is the product of their covariance with a few
columns, which their tasks compute from centred rows and add up.

1. Rayleigh-Ritz: the covariance, seen from a small search space, gives estimates.
2. An estimate is locked when its residual is down to rounding error.
3. For each other one, a few MINRES steps on the correction equation, projected
   away from the estimate and all locked components, give a new direction for the search.

All estimates share each product, so a round costs a fixed number of passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.words import text_block, text_pieces
from quaystone.sources.tables import read_table

Product = Callable[[np.ndarray], np.ndarray]

STEPS_PER_UNIT, SHIFT = 64, 1_000_000
LARGEST_ENTRY = 2.0 ** 40


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    for _ in range(2):  # once more, since the first pass leaves rounding error
        columns = columns - against @ (against.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > 1e-8]
    return np.linalg.qr(basis - against @ (against.T @ basis))[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, that share each product."""
    beta = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / np.maximum(beta, 1e-300)
    direction = older = solution = np.zeros_like(right)
    # Rotations turn the tridiagonal system of the Lanczos vectors into a triangular one, column by column.
    cosine, sine = -np.ones(len(beta)), np.zeros(len(beta))
    rest, last_beta, delta_bar, epsilon = beta, np.zeros(len(beta)), np.zeros(len(beta)), np.zeros(len(beta))
    for _ in range(steps):
        image = product(now) - last_beta * before
        alpha = np.sum(now * image, axis=0)
        image = image - alpha * now
        next_beta = np.linalg.norm(image, axis=0)
        delta, gamma_bar = cosine * delta_bar + sine * alpha, sine * delta_bar - cosine * alpha
        older_part, epsilon, delta_bar = epsilon, sine * next_beta, -cosine * next_beta
        gamma = np.maximum(np.hypot(gamma_bar, next_beta), 1e-300)
        cosine, sine = gamma_bar / gamma, next_beta / gamma
        step, rest = cosine * rest, sine * rest
        direction, older = (now - older_part * older - delta * direction) / gamma, direction
        solution = solution + step * direction
        before, now, last_beta = now, image / np.maximum(next_beta, 1e-300), next_beta
    return solution


def leading_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 4, most_rounds: int = 100,
                       seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit vectors of a symmetric positive operator, largest first.

    A pair counts as exact when its residual is within the rounding error of a product.  An operator that does not
    get there within ``most_rounds`` raises an error.
    """
    count = min(count, size)
    largest_space = min(size, max(4 * count, count + 32))
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, 2 * count))))[0]
    image = product(space)
    for _ in range(most_rounds):
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residual = image - space * theta
        scale = max(theta[0], values.max(initial=0.0), 1e-300)
        wanted = min(count - len(values), len(theta))
        exact = np.linalg.norm(residual[:, :wanted], axis=0) <= 16 * np.sqrt(size) * np.finfo(float).eps * scale
        done = wanted if exact.all() else int(np.argmin(exact))  # in order, so that none is left out
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, theta, residual = space[:, done:], image[:, done:], theta[done:], residual[:, done:]
        open_now = min(count - len(values), space.shape[1])
        if locked.shape[1] + space.shape[1] + open_now > largest_space:
            keep = max(2 * open_now, 1)
            space, image = space[:, :keep], image[:, :keep]
        ritz, shift = space[:, :open_now], theta[:open_now]

        def projected(x: np.ndarray) -> np.ndarray:
            return x - locked @ (locked.T @ x) - ritz * np.sum(ritz * x, axis=0)

        correction = minres(lambda x: projected(product(projected(x)) - shift * projected(x)),
                            -projected(residual[:, :open_now]), inner_steps)
        new = _orthonormal(correction, np.hstack([locked, space]))
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(seed).standard_normal((size, open_now)), np.hstack([locked, space]))
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"only {len(values)} of {count} components reached double precision")


def _entries(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` usable entries, and those entries."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    rows = np.flatnonzero(lengths == size)
    if not len(rows):
        return rows, np.empty((0, size))
    values = flat[(ends[rows] - size)[:, None] + np.arange(size)]
    fine = (np.abs(values) < LARGEST_ENTRY).all(axis=1)  # false for NaN, which also stands for NULL
    return rows[fine], values[fine]


def _grid(values: np.ndarray) -> np.ndarray:
    return np.floor(STEPS_PER_UNIT * values).astype(np.int64) + SHIFT


class Fit:
    """The distinct vectors, packed in blocks in the session's checkpoint folder, and sums over them."""

    def __init__(self, vectors: DataFrame, size: int):
        def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _grid(_entries(batch.column("embedding"), size)[1])
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["vector"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in text_pieces(batches, "vector"):
                rows = text_block(piece.column("vector"))[0].view(np.int64).reshape(-1, size)
                sums = rows.sum(axis=0)
                small = rows.astype(np.int32) if np.abs(rows).max() < 2 ** 31 else rows
                yield pa.RecordBatch.from_pylist([{"n": len(rows), "sums": sums.tolist(), "block": small.tobytes()}])

        self.size = size
        self.blocks = (vectors.mapInArrow(grid, "vector binary").distinct()
                       .mapInArrow(pack, "n long, sums array<long>, block binary").checkpoint())
        totals = self.blocks.agg(F.sum("n").alias("n"), *[
            F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(size)]).first()
        self.n = totals["n"] or 0
        self.sums = [int(s or 0) for s in totals[1:]]
        self.mean = np.array([s / max(self.n, 1) for s in self.sums])

    def total(self, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of what ``work`` makes of a block's centred rows."""
        size, mean = self.size, self.mean

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for n, block in ((n, b) for batch in batches for n, b in zip(*(batch.column(c).to_pylist() for c in ("n", "block")))):
                rows = np.frombuffer(block, np.int32 if len(block) == 4 * n * size else np.int64).reshape(n, size)
                total = total + work(rows - mean)
            if not isinstance(total, float):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        # Tasks add up in a tree, so the number of parts that meet in one place stays small.
        parts = self.blocks.select("n", "block").mapInArrow(run, "part binary").rdd
        return parts.map(lambda row: np.frombuffer(row["part"])).treeReduce(np.add)

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        shared = np.ascontiguousarray(columns)
        return self.total(lambda rows: (rows.T @ (rows @ shared)).ravel()).reshape(columns.shape) / self.n


def _deviation(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of ``(n * x - S) ** 2``; None where 64 bits don't hold it."""
    largest = float(np.abs(rows * float(n) - np.array(sums, float)).max(initial=0.0))
    if largest ** 2 * rows.shape[1] < 2 ** 62 and np.abs(rows).max(initial=0) * float(n) < 2 ** 62:
        return ((rows * n - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((rows.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(v) if v < 2 ** 63 else None for v in exact]


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's coordinates in the leading components, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Entries are put on a grid of 64 steps per unit, ``x = floor(64 *
    entry) + 1000000``.  Mean and covariance are those of the distinct grid vectors, so copies do not weigh more.
    Returns ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times ``n * n``, exact; NULL if 64 bits don't hold it), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (how far the covariance of all ``whitened`` is from the identity).

    Rows without a usable vector are left out: NULL, empty, with a NULL, infinite or NaN entry or one beyond 2^40, or of
    another length than most.  Repeated rows and ids each get their rows.  Directions without variance have no component,
    so an empty table and one whose vectors are all equal give an empty result.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.size("embedding") > 0)
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]
    fit = Fit(vectors.select("embedding"), size)
    trace = float(fit.total(lambda rows: (rows ** 2).sum(keepdims=True)[0])[0]) / fit.n if fit.n > 1 else 0.0
    if trace == 0.0:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(fit.covariance_times, size, min(components, fit.n - 1))
    real = values > 1e-10 * trace
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    count = len(values)
    covariance = fit.total(lambda rows: ((rows @ axes).T @ (rows @ axes)).ravel()).reshape(count, count) / fit.n
    error = float(np.abs(covariance - np.eye(count)).max())
    n, sums, mean, explained = fit.n, fit.sums, fit.mean, values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, entries = _entries(batch.column("embedding"), size)
            rows = _grid(entries)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(at, count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                pa.array(np.full(len(at) * count, n, np.int64)),
                pa.array(_deviation(rows, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), count))),
                pa.array(((rows - mean) @ axes).ravel()), pa.array(np.tile(explained, len(at))),
                pa.array(np.full(len(at) * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def run_whitening(spark: SparkSession, base: str) -> DataFrame:
    """The 16 leading whitened coordinates of every row of the table ``embeddings``."""
    return whiten(read_table(spark, base, "embeddings"))
