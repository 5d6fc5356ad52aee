"""Whitening of embeddings along their main directions, found by a Jacobi-Davidson method.

The covariance matrix is never built.  Spark only multiplies it by a few
vectors at a time: every task centres its rows, projects them on the vectors and
adds up what they contribute.  The search space grows by corrections of the
current eigenvectors, each of which solves a projected equation by a few MINRES
steps.  All corrections take their steps together, so a step is one pass over the
data.  Converged eigenvectors are locked and kept out of the search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.common import stored

#: Entries become whole numbers of 1/SCALE, moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: MINRES steps for each correction.
INNER_STEPS = 5
#: The search space holds at most so many vectors for each one wanted.
SPACE = 4
#: A residual of so many rounding errors of the largest eigenvalue is as good as none.
ROUNDING = 64
#: Values of the rows that a task centres at once.
BLOCK_VALUES = 4 << 20

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``others``."""
    known = np.hstack(others)
    for column in new.T:
        before = np.linalg.norm(column)
        for _ in range(3):
            column = column - known @ (known.T @ column)
        size = np.linalg.norm(column)
        if size > 1e-10 * before:
            column = column / size
            known = np.column_stack([known, column - known @ (known.T @ column)])
    return known[:, sum(o.shape[1] for o in others):]


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, fixed: np.ndarray,
                steps: int = INNER_STEPS) -> np.ndarray:
    """Solve (I - FF')(A - value)(I - FF') t = -residual for each column by MINRES steps."""
    def project(v: np.ndarray) -> np.ndarray:
        return v - fixed @ (fixed.T @ v)

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v, left = over(v, np.broadcast_to(beta, v.shape)), beta.copy()
    found = v_old = w = w_old = np.zeros_like(v)
    beta, (c, c_old), (s, s_old) = np.zeros_like(left), np.ones((2, len(left))), np.zeros((2, len(left)))
    for _ in range(steps):
        p = project(product(v) - v * values)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        size = np.hypot(delta, beta_new)
        w, w_old = over(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, np.broadcast_to(size, v.shape)), w
        c, c_old, s, s_old = over(delta, size), c, over(beta_new, size), s
        found = found + c * left * w
        left = -s * left
        v, v_old, beta = over(p, np.broadcast_to(beta_new, p.shape)), v, beta_new
    return found


def largest_eigenpairs(product: Product, size: int, wanted: int, max_passes: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) of the ``wanted`` largest eigenvalues of a symmetric matrix given by its products.

    Ends when every residual is down to rounding errors, and fails if that
    takes more than ``max_passes`` products.
    """
    wanted, passes = min(wanted, size), 0

    def counted(v: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1
        if passes > max_passes:
            raise ArithmeticError("the eigenvectors did not converge")
        return product(v)

    locked, values = np.zeros((size, 0)), []
    space = _orthonormal(np.random.default_rng(7).normal(size=(size, min(size, wanted + 4))), locked)
    image = counted(space)
    while True:
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        active = wanted - len(values)
        residuals = image[:, :active] - space[:, :active] * theta[:active]
        residuals -= locked @ (locked.T @ residuals)
        largest = max([*values, *np.abs(theta)])
        sizes = np.linalg.norm(residuals, axis=0)
        whole = space.shape[1] + len(values) == size
        # Once the search space is whole, what is left of a residual is rounding.
        done = active if whole else int(np.argmin(np.append(sizes <= ROUNDING * np.finfo(float).eps * largest, False)))
        if done:
            values += theta[:done].tolist()
            locked = np.hstack([locked, space[:, :done]])
            space, image, theta = space[:, done:], image[:, done:], theta[done:]
            residuals, active = residuals[:, done:], active - done
        if not active:
            return np.array(values), locked
        if space.shape[1] + active > max(SPACE * wanted, active + 1):
            space, image = space[:, :2 * active], image[:, :2 * active]
        fixed = np.hstack([locked, space[:, :active]])
        more = _orthonormal(corrections(counted, theta[:active], residuals, fixed), locked, space)
        if not more.shape[1]:
            more = _orthonormal(np.random.default_rng(passes).normal(size=(size, active)), locked, space)
        space, image = np.hstack([space, more]), np.hstack([image, counted(more)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """``measure`` of the rows' vectors, added up over blocks, tasks and then by Spark; only the sum reaches the driver."""
    def run(batches):
        total = None
        for batch in batches:
            x = _matrix(batch.column(0), width)
            for at in range(0, len(x), step := max(1, BLOCK_VALUES // width)):
                part = measure(x[at:at + step]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = rows.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every row and component.

    Entries are first rounded down to whole numbers of 1/64.  The directions are fitted
    on the distinct vectors, of which there are ``n``, and applied to every row.
    ``deviation`` is the exact squared distance from the mean, times n squared;
    ``explained`` the component's share of the variance; ``identity_error`` the largest
    difference between the whitened covariance and the identity matrix.

    Rows take no part if their vector is NULL, empty, holds NULL or non-finite entries
    or has another length than most.  Repeated rows and NULL ids stay rows of their own.
    Directions without variance are left out, so equal vectors, a single one or an
    empty table give no rows.  Other columns of ``vectors`` are ignored.
    """
    v = F.col(vector_col)
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(v) > 0)
    rows = vectors.filter(sound).select(F.transform(v, lambda c: (
        F.floor(c.cast("double") * SCALE) + OFFSET).cast("long")).alias("x"), F.col(id_col).alias("id"))
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    rows = rows.filter(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, width, lambda x: x.sum(axis=0), "long") if n else np.zeros(width, np.int64)
    # Whole part and rest of the mean are taken off one after the other, which loses no digits.
    whole = np.array([int(s) // max(n, 1) for s in sums])
    rest = np.array([int(s) % max(n, 1) / max(n, 1) for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def product(block: np.ndarray) -> np.ndarray:
        def one(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return _summed(fit, width, one).reshape(width, -1) / n

    trace = float(_summed(fit, width, lambda x: (centred(x) ** 2).sum(axis=0)).sum() / n) if n else 0.0
    values, directions = largest_eigenpairs(product, width, components) if trace else (np.zeros(0), np.zeros((width, 0)))
    varied = values > 1e-12 * trace
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([centred(x) @ scaled, np.ones(len(x))])
        return y.T @ y

    error = 0.0
    if len(values):
        both = _summed(fit, width, moments).reshape(len(values) + 1, -1) / n
        error = float(np.abs(both[:-1, :-1] - np.outer(both[-1, :-1], both[-1, :-1]) - np.eye(len(values))).max())

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(0), width)
            # Python's integers, since squares of n times a distance can pass 64 bits.
            far = (x - whole) * n - np.array([int(s) % max(n, 1) for s in sums])
            small = float(np.abs(far).max(initial=0)) ** 2 * width < 2**62
            squares = ((far if small else far.astype(object)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array([str(int(s)) for s in squares], pa.string()),
                pa.array(list(centred(x) @ scaled), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    projected = rows.mapInArrow(run, f"id {id_type}, deviation string, whitened array<double>")
    explained = F.array(*[F.lit(float(e / trace)) for e in values]).cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))
