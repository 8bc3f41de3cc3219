"""Whiten vectors with the strongest components of their covariance, which are found by contour integration (FEAST).

Spark adds up the covariance. The eigenvalue problem that is left is as small as the vectors are long, and is solved on the
driver: a contour is drawn around the eigenvalues wanted, solves of the covariance shifted to points of the contour project
onto their components, and Rayleigh-Ritz extracts these. How many there must be is known from inertia counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_workspace
from .tables import bound_batches, written

#: Quadrature points on the upper half of the contour, and the most times that the projection is repeated.
POINTS = 8
MOST_TURNS = 60
#: Eigenvalues below this share of the largest possible one are taken for zero.
LEAST_SHARE = 1e-10
#: Each interval of eigenvalues ends at this fraction of its beginning.
INTERVAL = 8
#: Entries are held to this size, so that their sums are exact integers.
LARGEST = 1e9


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``.

    By Sylvester's law that is the number of positive pivots when the shifted matrix is eliminated. A pivot is the largest
    entry on the diagonal, or a block of two rows around a much larger one beside it, which has one positive eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(left) and (size := np.abs(left)).any():
        i, j = divmod(int(size.argmax()), len(left))
        k = int(size.diagonal().argmax())
        pivots = [k] if i == j or size[k, k] >= 0.64 * size[i, j] else [i, j]
        count += int(left[k, k] > 0) if len(pivots) == 1 else 1
        rest = np.delete(np.arange(len(left)), pivots)
        side = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivots, pivots)], side.T)
        left = (left + left.T) / 2
    return count


def _border(matrix: np.ndarray, low: float, high: float, wanted: int) -> tuple[float, int]:
    """A place with ``wanted`` eigenvalues above it, and their number, which is larger if several are as good as equal."""
    above = eigenvalues_above(matrix, low)
    while above > wanted and high - low > 1e-13 * abs(high):
        middle = (low + high) / 2
        found = eigenvalues_above(matrix, middle)
        low, high, above = (middle, high, found) if found >= wanted else (low, middle, above)
    return low, above


def _within(covariance: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``.

    Components of eigenvalues outside the contour fade with every projection. Spare columns take up those next to it, which
    fade slowly.
    """
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 - nodes))
    middle, radius, identity = (low + high) / 2, (high - low) / 2, np.eye(len(covariance))
    basis = np.random.default_rng(11).standard_normal((len(covariance), min(len(covariance), count + max(8, count // 2))))
    enough = 1e-14 * np.abs(covariance).sum(axis=1).max() * len(covariance) ** 0.5
    for _ in range(MOST_TURNS):
        # The lower half of the contour gives the complex conjugate, so the real part is enough.
        projected = sum(weight / 2 * (radius * z * np.linalg.solve((middle + radius * z) * identity - covariance, basis)).real
                        for z, weight in zip(turn, weights))
        frame, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(frame.T @ covariance @ frame)
        basis = frame @ inner
        inside = np.argsort(np.abs(values - middle))[:count]
        if np.abs(covariance @ basis[:, inside] - basis[:, inside] * values[inside]).max() <= enough:
            if np.abs(values[inside] - middle).max() > radius + enough:
                break
            return basis[:, inside]
    raise ArithmeticError(f"there are {count} eigenvalues between {low} and {high}, but not all were found")


def strongest_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, falling, at most ``most``, and their unit eigenvectors as columns.

    They are sought in intervals that each end at a fraction of where they begin, since a contour can't tell apart what is
    small against its size. A last Rayleigh-Ritz step over all that was found makes the components orthogonal.
    """
    high = np.abs(covariance).sum(axis=1).max(initial=0)
    least = LEAST_SHARE * high
    positive = eigenvalues_above(covariance, least) if high else 0
    if not positive:
        return np.zeros(0), np.zeros((len(covariance), 0))
    last, expected = _border(covariance, least, high, min(most, positive))
    found, above, high = [], 0, high * (1 + 1e-9)
    while above < expected:
        low = max(last, high / INTERVAL)
        upto = eigenvalues_above(covariance, low)
        if upto > above:
            found.append(_within(covariance, low, high, upto - above))
        above, high = upto, low
    frame, _ = np.linalg.qr(np.hstack(found))
    values, inner = np.linalg.eigh(frame.T @ covariance @ frame)
    return values[::-1][:most], (frame @ inner)[:, ::-1][:, :most]


def _added_up(vectors: DataFrame, matrix_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of a matrix over all batches of vectors: first within tasks, then row by row. None without vectors."""
    def rows_of(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["row", "cells"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = matrix_of(batch.column("x").flatten().to_numpy().reshape(len(batch), -1))
                total = part if total is None else total + part
        if total is not None:
            yield rows_of(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column("row").to_pylist(), batch.column("cells")):
                sums[row] = sums.get(row, 0) + cells.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()))], ["row", "cells"])

    shape = f"row int, cells array<{kind}>"
    found = vectors.select("x").mapInArrow(partial, shape).repartition("row").mapInArrow(merged, shape).collect()
    return np.array([row["cells"] for row in sorted(found, key=lambda row: row["row"])]) if found else None


def on_grid(vectors: DataFrame, id_column: str, vector_column: str, steps: int, origin: int) -> DataFrame:
    """``id`` and ``x``: each entry as a whole number of steps of 1/``steps``, rounded down, counted from ``-origin``.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those of another length than
    most have (of two lengths as common, the larger counts)."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where("size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND abs(c) < double('Infinity'))")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.where(F.size("vector") == (usual["length"] if usual else 0)).select(
        "id", F.expr(f"transform(vector, c -> CAST(greatest(-{LARGEST}D, least({LARGEST}D, floor({steps} * c))) AS BIGINT) + {origin}L)")
        .alias("x")))


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
             steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """Project vectors onto the strongest components of their covariance and give each unit variance.

    Entries are first put on a grid (see ``on_grid``, which also says which rows are left out). Mean and covariance are those
    of the distinct vectors, so copies don't count more. Returns a row per vector and component: the id, ``component`` (from 1,
    by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (sum of the squares of n * x - sum, exact),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error`` (how far the covariance of the result is
    from the identity at most). Components without variance are left out, so equal vectors give no rows; an empty table
    doesn't either. Rows that share an id are projected one by one.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    grid = on_grid(vectors, id_column, vector_column, steps, origin)
    fit = written(grid.select("x").distinct(), fresh_workspace(spark, "whitening"), "distinct")
    kind = grid.schema["id"].dataType.simpleString()
    shape = (f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")

    sums = _added_up(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], "bigint")
    n, total = (int(sums[0, 0]), [int(s) for s in sums[0, 1:]]) if sums is not None else (0, [])
    # The mean as a whole number and a remainder: what is left of x - mean then keeps all its digits.
    whole, rest = np.array([s // n for s in total], np.int64), np.array([s % n for s in total], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def product(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    covariance = _added_up(fit, product, "double") / n if n else np.zeros((0, 0))
    values, vectors_of = strongest_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], shape).withColumnRenamed("id", id_column)
    scaled = vectors_of / np.sqrt(values)

    def product_after(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return z.T @ z

    error = float(np.abs(_added_up(fit, product_after, "double") / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
            y = x - whole
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 pa.array((y * y).sum(axis=1)[each]), pa.array((y * rest).sum(axis=1)[each]),
                 pa.array((centred(x) @ scaled).reshape(-1)), pa.array(np.tile(explained, len(batch)))],
                ["id", "component", "squares", "cross", "whitened", "explained"])

    found = grid.mapInArrow(project, f"id {kind}, component int, squares long, cross long, whitened double, explained double")
    # n * x - sum is n * y - rest, whose square is too large for 64 bits once there are many vectors.
    number = F.lit(n).cast("decimal(19,0)")
    deviation = (number * (number * F.col("squares") - 2 * F.col("cross")) + F.lit(str(sum(int(r) ** 2 for r in rest))).cast("decimal(38,0)"))
    return found.select(F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"),
                        deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
                        F.lit(error).alias("identity_error"))
