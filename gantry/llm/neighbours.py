"""Nearest neighbours by largest inner product, through multiprobe p-stable hashing."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.llm.store import saved
from gantry.tables import read_table

#: Chosen for a recall above 0.95 on random vectors of 64 dimensions, the hardest case; widths are in standard deviations.
TABLES = 8
PROJECTIONS = 8
WIDTH = 2.2
PROBES = 150
#: Candidates in one index, and queries that visit it at a time.
BLOCK_ROWS = 16_000
QUERY_ROWS = 16_000


@cache
def perturbations(projections: int, probes: int) -> np.ndarray:
    """The likeliest ``probes`` sets of bucket moves, by the expected distance to the sides that they cross.

    Sides are numbered from the nearest to the farthest; of a projection's two
    sides, ``k`` and ``2 * projections - 1 - k``, one can be crossed.  Each row
    marks the sides of a set; the first set is empty.
    """
    sides = 2 * projections
    rank = np.arange(1, projections + 1)
    near = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    far = 1 - rank[::-1] / (projections + 1) + near[::-1]
    cost = np.concatenate([near, far])
    sets = [()]
    for size in range(1, min(projections, 5) + 1):
        sets += [s for s in combinations(range(sides), size) if not any(sides - 1 - k in s for k in s)]
    sets.sort(key=lambda s: (sum(cost[k] for k in s), s))
    marks = np.zeros((min(probes, len(sets)), sides), np.int64)
    for row, chosen in enumerate(sets[: len(marks)]):
        marks[row, list(chosen)] = 1
    return marks


class HashTables:
    """Buckets of ``points``: each table floors ``PROJECTIONS`` random projections to cells of one width."""

    def __init__(self, points: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.points = points
        spread = max(float(np.sqrt((points**2).sum(axis=1).mean() / points.shape[1])), 1e-12) if len(points) else 1.0
        # Gaussian directions made orthogonal as far as the dimensions go, so that tables complement each other.
        size, drawn = points.shape[1], []
        while sum(lines.shape[1] for lines in drawn) < TABLES * PROJECTIONS:
            drawn.append(np.linalg.qr(random.normal(size=(size, size)))[0])
        lines = np.concatenate(drawn, axis=1)[:, : TABLES * PROJECTIONS]
        self.lines = lines.reshape(size, TABLES, PROJECTIONS).transpose(1, 0, 2)
        self.width = WIDTH * spread
        self.shift = random.uniform(0, self.width, (TABLES, PROJECTIONS))
        self.code = random.integers(1, 2**62, PROJECTIONS, dtype=np.int64) | 1
        self.order, self.keys = [], []
        for lines, shift in zip(self.lines, self.shift):
            keys = np.floor((points @ lines + shift) / self.width).astype(np.int64) @ self.code
            self.order.append(np.argsort(keys, kind="stable"))
            self.keys.append(keys[self.order[-1]])

    def candidates(self, queries: np.ndarray, probes: int = PROBES) -> list[np.ndarray]:
        """The points in each query's buckets, merged over all tables; buckets are visited in estimated success order."""
        found: list[list[np.ndarray]] = [[] for _ in queries]
        moves = perturbations(PROJECTIONS, probes)
        for lines, shift, order, keys in zip(self.lines, self.shift, self.order, self.keys):
            at = (queries @ lines + shift) / self.width
            cell = np.floor(at)
            below = at - cell
            sides = np.argsort(np.concatenate([below, 1 - below], axis=1), axis=1)
            step = np.concatenate([-self.code, self.code])[sides]
            probed = (cell.astype(np.int64) @ self.code)[:, None] + step @ moves.T
            first, last = np.searchsorted(keys, probed), np.searchsorted(keys, probed, "right")
            for query in range(len(queries)):
                full = np.flatnonzero(last[query] > first[query])
                found[query] += [order[a:b] for a, b in zip(first[query, full], last[query, full])]
        return [np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64) for parts in found]


def _lifted(points: np.ndarray) -> np.ndarray:
    """Points with a coordinate more that gives all the same length; then the nearest has the largest inner product."""
    squares = (points**2).sum(axis=1)
    return np.column_stack([points, np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))])


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query among ``points``, best first, equal scores by id.

    Candidates with the query's own id are left out.  A query whose buckets hold
    too few looks at all points.
    """
    lifted = _lifted(points)
    lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
    reach = np.sqrt((lifted**2).sum(axis=1).max(initial=0.0))
    tables = HashTables(lifted)
    found = []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        aimed = np.column_stack([part * (reach / lengths[at : at + 256]), np.zeros(len(part))])
        scores = part @ points.T
        for row, near in enumerate(tables.candidates(aimed)):
            near = near[ids[near] != query_ids[at + row]]
            if len(near) < k:
                near = np.flatnonzero(ids != query_ids[at + row])
            if len(near) > k:  # keep what may tie with the last place; rounding differs between equal vectors here
                rough = scores[row, near]
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * reach * lengths[at + row]]
            exact = (points[near] * part[row]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[at + row], "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision; equal scores rank by id.  Vectors that are null, zero, or hold null
    or non-finite components take no part, nor do those of another length than
    most have.  Of rows with the same id, only the one with the least vector counts.  Rows are dealt into blocks, each with an index of its own, and
    the queries visit every block.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = sound.select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = saved(rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size, n, asking = usual or (0, 0, 0)
    blocks, groups = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asking // QUERY_ROWS))
    rows = rows.where(F.size("vector") == size).withColumn("at", F.monotonically_increasing_id())

    def deal(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
        part = F.pmod(F.col("at") + F.shiftright("at", 33), F.lit(own_parts)).cast("int").alias(own)
        return frame.select("vec_id", "vector", part, every)

    points = deal(rows, "block", blocks, "group", groups).withColumn("asks", F.lit(False))
    queries = deal(rows.where("asks"), "group", groups, "block", blocks).withColumn("asks", F.lit(True))

    def visit(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy(bool)
        ids, values = part["vec_id"].to_numpy(np.int64), np.stack(part["vector"].to_numpy())
        return search(ids[~asks], values[~asks], ids[asks], values[asks], k)

    found = points.unionByName(queries).groupBy("block", "group").applyInPandas(visit, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
