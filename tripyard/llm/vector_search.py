"""Exact top-k search by inner product in M-trees.

One more coordinate gives all candidates the same length, which turns the largest inner
product into the smallest Euclidean distance. A task holds a bounded share of the candidates and a bounded block
of the queries. It puts its candidates into one tree after the other and carries the best products on between them.
A tree has nodes with pivots, covering radii and the distances of all entries to their node's pivot; queries go down it
together and skip nodes and entries whose stored distances already rule them out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import held

TREE_ROWS = 65_536
# Bytes of vectors that one task holds of the candidates and of the queries, in the type they are sent as.
SHARE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
# Shares are not made smaller than this for the sake of more tasks.
_LEAST_SHARE = 16_384
_PAGE = 4_096
_FANOUT = 16
_DEPTH = 8
_HEAD = 256
_SLICE = 512


class Best:
    """The k largest inner products of each query so far, by falling score and rising id; a query's own id is left out."""

    def __init__(self, own: np.ndarray, k: int):
        self.own = own
        self.scores = np.full((len(own), k), -np.inf)
        self.ids = np.full((len(own), k), np.iinfo(np.int64).max)

    def take(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores``, with a row for each of the queries ``rows`` and a column for each of ``ids``."""
        worst, k = self.scores[rows, -1], self.scores.shape[1]
        near = np.flatnonzero(scores >= worst[:, None].astype(scores.dtype))
        at, column = np.divmod(near, len(ids))
        score, other = scores.ravel()[near].astype(np.float64), ids[column]
        better = ((score > worst[at]) | (other < self.ids[rows[at], -1])) & (other != self.own[rows[at]])
        if not better.any():
            return
        at, score, other = at[better], score[better], other[better]
        changed = np.unique(at)
        score = np.concatenate((score, self.scores[rows[changed]].ravel()))
        other = np.concatenate((other, self.ids[rows[changed]].ravel()))
        at = np.concatenate((at, np.repeat(changed, k)))
        order = np.lexsort((other, -score, at))
        kept = order[np.searchsorted(at[order], changed)[:, None] + np.arange(k)]
        self.scores[rows[changed]], self.ids[rows[changed]] = score[kept], other[kept]


class MTree:
    """A metric tree over the rows of ``points``, whole numbers of a squared length up to ``norm``; results are exact."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, norm: float, page: int = _PAGE):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points, self.norm, self.page = ids[order], points[order], norm, page
        self.scored = 0
        self.nodes: list[tuple] = []
        exact = self.points.astype(np.float64)
        space = np.column_stack((exact, np.sqrt(np.maximum(norm - np.einsum("ij,ij->i", exact, exact), 0))))
        self._pivot = space.mean(axis=0)
        self._root = self._grow(np.arange(len(ids)), space, self._pivot, 0)

    def _away(self, space: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.norm + pivot @ pivot - 2 * (space @ pivot), 0))

    def _grow(self, rows: np.ndarray, space: np.ndarray, pivot: np.ndarray, depth: int) -> int:
        away = self._away(space, pivot)
        # Different points are at least 1 apart, so these are copies of one if all are this near to their mean.
        if len(rows) <= self.page or depth == _DEPTH or away.max() < 0.5:
            self.nodes.append((True, away, self.points[rows], self.ids[rows]))
            return len(self.nodes) - 1
        nearest, owner = self._away(space, space[away.argmax()]), np.zeros(len(rows), dtype=np.int64)
        for k in range(1, _FANOUT):
            closer = self._away(space, space[nearest.argmax()])
            owner[closer < nearest] = k
            nearest = np.minimum(nearest, closer)
        children, pivots, radii = [], [], []
        for k in np.unique(owner):
            inside = np.flatnonzero(owner == k)
            part = space[inside]
            pivots.append(part.mean(axis=0))
            radii.append(self._away(part, pivots[-1]).max())
            children.append(self._grow(rows[inside], part, pivots[-1], depth + 1))
        self.nodes.append((False, children, np.array(pivots), np.array(radii)))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, best: Best) -> None:
        """Put into ``best`` what the tree holds for ``queries``, one row for each of its queries."""
        lengths = np.einsum("ij,ij->i", queries, queries, dtype=np.float64)
        self._visit(self._root, np.arange(len(queries)), self._reach(queries, lengths, self._pivot[None])[:, 0], queries, lengths, best)

    def _reach(self, queries: np.ndarray, lengths: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", pivots, pivots)
        return np.sqrt(np.maximum(lengths[:, None] + squares - 2 * (queries.astype(np.float64) @ pivots[:, :-1].T), 0))

    def _limit(self, rows: np.ndarray, lengths: np.ndarray, best: Best) -> np.ndarray:
        """The distance beyond which nothing can be among a query's best."""
        both = lengths[rows] + self.norm
        return np.sqrt(np.maximum(both - 2 * best.scores[rows, -1], 0)) + 1e-6 * (1 + np.sqrt(both))

    def _visit(self, node: int, rows: np.ndarray, away: np.ndarray, queries: np.ndarray, lengths: np.ndarray, best: Best) -> None:
        if self.nodes[node][0]:
            for start in range(0, len(rows), _SLICE):
                self._score(node, rows[start : start + _SLICE], away[start : start + _SLICE], queries, lengths, best)
            return
        _, children, pivots, radii = self.nodes[node]
        reach = self._reach(queries[rows], lengths[rows], pivots)
        home = reach.argmin(axis=1)
        # Each query starts in its nearest child; what it finds there rules others out.
        for k, child in enumerate(children):
            if len(near := np.flatnonzero(home == k)):
                self._visit(child, rows[near], reach[near, k], queries, lengths, best)
        for k, child in enumerate(children):
            if len(near := np.flatnonzero((home != k) & (reach[:, k] - radii[k] <= self._limit(rows, lengths, best)))):
                self._visit(child, rows[near], reach[near, k], queries, lengths, best)

    def _score(self, node: int, rows: np.ndarray, away: np.ndarray, queries: np.ndarray, lengths: np.ndarray, best: Best) -> None:
        _, to_pivot, points, ids = self.nodes[node]
        limit, asked = self._limit(rows, lengths, best), queries[rows]
        hopeful = (to_pivot >= (away - limit).min()) & (to_pivot <= (away + limit).max())
        if not hopeful.all():
            points, ids = points[hopeful], ids[hopeful]
        # Ids rise within a page: after a short head, copies of one vector no longer displace each other.
        for start, end in zip(cuts := [0, *range(_HEAD, len(ids), _PAGE)], [*cuts[1:], len(ids)]):
            if end > start:
                self.scored += len(rows) * (end - start)
                best.take(rows, asked @ points[start:end].T, ids[start:end])


def _matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks], dtype=kind, casting="unsafe").reshape(-1, width)


def _search(k: int, norm: float, kind: type):
    def run(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        meet = queries.num_rows > 0 and candidates.num_rows > 0
        asked = queries.column("vec_id").to_numpy() if meet else np.empty(0, dtype=np.int64)
        best = Best(asked, k)
        if meet:
            width = key[0].as_py()
            points = _matrix(queries.column("vector"), width, kind)
            for start in range(0, candidates.num_rows, TREE_ROWS):
                part = candidates.slice(start, TREE_ROWS)
                MTree(part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width, kind), norm).search(points, best)
        found = best.scores > -np.inf
        columns = np.repeat(asked, found.sum(axis=1)), best.ids[found], best.scores[found]
        return pa.table({n: pa.array(c).cast(pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return run


def _narrowest(largest: float) -> tuple[str, int]:
    """The smallest type, with its bytes, for whole numbers up to ``largest``."""
    return next(((name, size) for name, size in (("tinyint", 1), ("smallint", 2), ("int", 4)) if largest < 1 << (8 * size - 1)), ("double", 8))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k largest inner products, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (array<double> of whole numbers). A query
    is compared with the vectors of its own length, but for the one with its vec_id. Vectors that are null
    or empty, or hold null or non-finite components, take no part; nor do rows without vec_id.

    Every query meets every share of the candidates in some task. A task's memory does not grow with the tables.
    """
    spark = candidates.sparkSession
    sound = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    shaped = lambda df: df.where(sound).select("vec_id", "vector", F.size("vector").alias("width"))
    candidates, queries = held(shaped(candidates), "vectors"), held(shaped(queries), "queries")
    largest = F.max(F.expr("aggregate(vector, 0D, (s, x) -> greatest(s, abs(x)))"))
    squares = F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))
    measure = lambda df: [x or 0 for x in df.agg(F.count("*"), F.max("width"), largest, squares).first()]
    (rows, width, high, norm), (asked, _, asked_high, asked_norm) = measure(candidates), measure(queries)
    component, size = _narrowest(max(high, asked_high))
    # Products of whole numbers and their sums are exact in single precision up to 2^24.
    kind = np.float32 if norm * asked_norm < 2.0**48 else np.float64
    blocks = asked * width * size // BLOCK_BYTES + 1
    tasks = 3 * spark.sparkContext.defaultParallelism
    shares = max(rows * width * size // SHARE_BYTES, min(rows // _LEAST_SHARE, tasks // blocks)) + 1
    dealt = lambda df, own, count, other, others: df.select(
        "vec_id", F.col("vector").cast(f"array<{component}>").alias("vector"), "width",
        F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other),
    ).repartition(max(tasks, shares * blocks), "width", "share", "block").groupBy("width", "share", "block")
    found = dealt(queries, "block", blocks, "share", shares).cogroup(dealt(candidates, "share", shares, "block", blocks))
    found = found.applyInArrow(_search(k, float(norm), kind), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, on components in steps of 1/64."""
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> double(floor(64 * double(x))))").alias("vector")
    )
    return top_inner_products(table.where("vec_id % 20 = 0"), table, k=20)
