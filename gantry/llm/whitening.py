"""Whitening embeddings: uncorrelated components of equal variance, the strongest first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm.store import saved
from gantry.tables import read_table

COMPONENTS = 32
#: Entries become whole numbers of this many steps a unit, moved up by SHIFT, so that sums don't depend on their order.
STEPS, SHIFT = 64, 1_000_000
#: Singular values below this share of the largest count as zero.
RANK = 1e-12
#: Stands for a zero that is divided by.
_TINY = 1e-150


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reflect a square matrix to ``U B V'``: the diagonal of B, the one above it, and V."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        return x / (np.linalg.norm(x) or 1.0)

    for k in range(size):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < size - 2:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One differential quotient-difference step: new q and e, the last pivot, and whether all before it are positive."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, between in enumerate(e):
        if d < 0:
            return q, e, d, False
        new_q.append(d + between or _TINY)
        ratio = q[k + 1] / new_q[k]
        new_e.append(between * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d, True


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, each to high relative accuracy (dqds)."""
    largest = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    if not largest:
        return np.zeros(len(diagonal))
    # A pivot of zero would stop the steps; this much smaller than any value that counts, it does no harm.
    floor = (largest * 1e-30) ** 2
    found, open_blocks = [], [(np.maximum(diagonal**2, floor).tolist(), (above**2).tolist(), 0.0)]
    while open_blocks:
        q, e, moved = open_blocks.pop()
        while len(q) > 1:
            cut = next((k for k in reversed(range(len(e))) if e[k] <= 1e-30 * (moved + q[k + 1])), None)
            if cut is not None:
                open_blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The smaller eigenvalue of the last two rows is hardly above the smallest of all.
            one, two, cross = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            half = (one + two) / 2
            shift = max(0.0, (one * two - cross) / (half + np.sqrt(((one - two) / 2) ** 2 + cross)))
            for _ in range(4):
                new_q, new_e, last, sound = _qd_step(q, e, shift)
                if sound and last >= 0:
                    break
                shift = max(0.0, shift + last) if sound else shift / 4
            else:
                shift = 0.0
                new_q, new_e, *_ = _qd_step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
        found.append(moved + q[0])
    return np.sort(np.maximum(found, 0.0))[::-1]


class Twisted:
    """Factorisations of ``B'B - value`` from both ends, which may meet at any row."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        size = len(diagonal)
        pivots = np.where(diagonal == 0, _TINY, diagonal**2)
        steps = above / np.where(diagonal == 0, np.sqrt(_TINY), diagonal)[:-1]
        self.down, self.up = np.zeros(size), np.zeros(size)
        s, p = np.full(size, -value), np.full(size, pivots[-1] - value or _TINY)
        for k in range(size - 1):
            self.down[k] = pivots[k] * steps[k] / (pivots[k] + s[k] or _TINY)
            s[k + 1] = self.down[k] * steps[k] * s[k] - value or _TINY
        for k in reversed(range(size - 1)):
            ratio = pivots[k] / (pivots[k] * steps[k] ** 2 + p[k + 1] or _TINY)
            self.up[k] = steps[k] * ratio
            p[k] = p[k + 1] * ratio - value or _TINY
        #: The rows by what is left where both ends meet; the least gives the best vector.
        self.order = np.argsort(np.abs(s + p + value))

    def vector(self, row: int) -> np.ndarray:
        """The unit solution that is exact but for ``row``."""
        z = np.zeros(len(self.down))
        z[row] = 1.0
        for k in reversed(range(row)):
            z[k] = -self.down[k] * z[k + 1]
        for k in range(row, len(z) - 1):
            z[k + 1] = -self.up[k] * z[k]
        return z / np.linalg.norm(z)


def _apart(z: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """What is left of ``z`` without its parts along ``others``."""
    for other in others:
        z = z - other * (other @ z)
    return z


def directions(factor: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The strongest right singular vectors of ``factor`` as columns, and their squared singular values.

    Vectors whose values nearly agree are told apart by letting the
    factorisations meet at different rows.
    """
    scale = np.abs(factor).max(initial=0.0) or 1.0
    diagonal, above, right = bidiagonal(factor / scale)
    values = squared_singular_values(diagonal, above)
    values = values[: min(most, np.count_nonzero(values > RANK**2 * values.max(initial=0.0)))]
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [z for z, other in zip(found, values) if other - value <= 1e-6 * value]
        twisted = Twisted(diagonal, above, value)
        best, most_left = None, 0.0
        for row in twisted.order:
            z = _apart(twisted.vector(row), near)
            left = np.linalg.norm(z)
            if left > most_left:
                best, most_left = _apart(z / left, near), left
            if left > 0.1:
                break
        found.append(best / np.linalg.norm(best))
    vectors = right @ np.array(found).T if found else np.zeros((len(factor), 0))
    return vectors, values * scale**2


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, in blocks of bounded size."""
    rows = max(1, (1 << 20) // max(1, size))
    for batch in batches:
        for at in range(0, len(batch), rows):
            ids, vectors = batch.slice(at, rows).columns
            yield ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _row(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"numbers": [values.ravel().tolist()]}, pa.schema([("numbers", pa.list_(pa.float64()))]))


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray, fan_in: int = 64) -> np.ndarray:
    """The triangular factor of all centred rows: each partition's block is reduced alone, then ``fan_in`` factors at a time."""
    size = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for _, x in _blocks(batches, size):
            factor = np.linalg.qr(np.vstack([factor, (n * x - sums) / n]), "r")
        if len(factor):
            yield _row(factor)

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for batch in batches:
            for numbers in batch.column(0):
                factor = np.linalg.qr(np.vstack([factor, np.array(numbers.as_py()).reshape(-1, size)]), "r")
        if len(factor):
            yield _row(factor)

    factors = saved(vectors.mapInArrow(reduce_rows, "numbers array<double>"), "factors")
    while (count := factors.count()) > fan_in:
        factors = saved(factors.repartition(-(-count // fan_in)).mapInArrow(reduce_factors, "numbers array<double>"), "factors")
    parts = [np.array(row.numbers).reshape(-1, size) for row in factors.toLocalIterator()]
    factor = np.linalg.qr(np.vstack([*parts, np.zeros((size, size))]), "r")
    return factor


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Each embedding's coordinates along the ``most`` strongest components, scaled to variance 1.

    Returns, per row and component: ``vec_id``, ``component`` from 1, ``n`` rows in
    all, ``deviation`` (the squared distance from the mean, times n squared; null
    if it exceeds a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``, how far the covariance of all whitened rows is
    from the identity at most.

    Entries are rounded down to whole steps, which times the number of rows must
    fit a long.  Vectors that are null or hold null or non-finite entries are left
    out, and so are those of another length than most have.  Repeated rows count
    each time.  Directions without variance are no components, so equal rows, or
    a single one, have none.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c * STEPS).cast("long") + SHIFT)
    rows = embeddings.select("vec_id", F.when(sound, steps).alias("x")).where("x IS NOT NULL")
    size, n = rows.groupBy(F.size("x")).count().orderBy(F.desc("count"), F.desc("size(x)")).first() or (0, 0)
    rows = rows.where(F.size("x") == size)
    # One number per dimension.
    totals = dict(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    sums = np.array([totals[k] for k in range(size)], np.int64) if n else np.zeros(0, np.int64)
    factor = triangular_factor(rows, n, sums)
    vectors, values = directions(factor, most)
    count, scaled = len(values), vectors * np.sqrt(n / values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count))
        for _, x in _blocks(batches, size):
            found = (n * x - sums) / n @ scaled
            total += np.vstack([found.T @ found, found.sum(axis=0)])
        yield _row(total)

    error = 0.0
    if count:
        parts = rows.mapInArrow(products, "numbers array<double>").select(F.posexplode("numbers"))
        total = np.zeros((count + 1) * count)
        for at, value in parts.groupBy("pos").agg(F.sum("col")).collect():  # one number per two components
            total[at] = value
        total = total.reshape(count + 1, count) / n
        error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(count)).max())
    explained = values / (factor**2).sum() if count else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches, size):
            off = n * x - sums
            if float(np.abs(off).max(initial=0)) ** 2 * size < 2**62:
                deviation = (off * off).sum(axis=1).tolist()
            else:
                deviation = [sum(int(v) ** 2 for v in row) for row in off]
                deviation = [v if v < 2**63 else None for v in deviation]
            found, repeats = off / n @ scaled, np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(repeats)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(repeats), n)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(repeats)),
                "whitened": pa.array(found.ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(repeats), error)),
            })

    kind = dict(embeddings.dtypes)["vec_id"]
    numbers = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, f"vec_id {kind}, {numbers}")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 strongest components, uncorrelated and of variance 1."""
    return whiten(read_table(spark, folder, "embeddings"))
