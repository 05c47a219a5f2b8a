"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import held

_EDGE = "a long, b long"
#: Edges that a task joins at a time: 32 MB of them.
AT_ONCE = 1 << 21


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that edges a-b link to a smaller one, and the smallest node each of them reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while (apart := low[one] != low[other]).any():
        left, right = low[one[apart]], low[other[apart]]
        np.minimum.at(low, np.maximum(left, right), np.minimum(left, right))
        while (low[low] != low).any():
            low = low[low]
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same components with one edge per node, from it to the smallest one that this task's edges reach."""
    waiting, rows = [], 0

    def flush() -> pa.RecordBatch:
        ends = joined(*(np.concatenate([np.asarray(b.column(i)) for b in waiting]) for i in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])

    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= AT_ONCE:
            yield flush()
            waiting, rows = [], 0
    if rows:
        yield flush()


def connected_components(edges: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long); component is its smallest node.

    Tasks first join the edges they hold. If at most ``at_once`` edges are left, one task joins
    those. While there are more, every round hangs the larger neighbours of a node on the smallest
    node it knows, and what a node hangs on together, until each hangs on one node that hangs on
    none. A node has at most one edge up per task, and its neighbours below meet it only as a
    minimum and in a join, so one with very many neighbours stays cheap.
    A null end or a self-loop adds nothing.
    """
    # Edges mostly come out of Python workers: written first, they do not keep those beside the ones that join them.
    current = held(held(edges.where("a <> b"), "found-edges").mapInArrow(_stars, _EDGE), "edges")
    while (left := current.count()) > at_once and _unsettled(current):
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = both.join(low, both.a == low.node).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = large.mapInArrow(_stars, _EDGE).groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("above"))
        hung = F.concat(F.array("a"), F.slice("above", 2, F.size("above")))
        current = held(above.select(F.explode(hung).alias("a"), F.col("above")[0].alias("b")), "edges")
    current = held(current.coalesce(1).mapInArrow(_stars, _EDGE), "edges") if left <= at_once else current.distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node hangs on two others, or on one that hangs on another itself."""
    ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.lit(None).cast("long").alias("b")))).alias("e")).select("e.*")
    roles = ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.count_if(F.col("b").isNull()).alias("below"))
    return roles.where("low <> high or (low is not null and below > 0)").count() > 0
