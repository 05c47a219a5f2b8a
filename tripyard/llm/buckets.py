"""Meeting points for hashed keys: tasks send packed keys to buckets, and a bucket links the holders of equal keys.

Also cuts groups of candidates into tiles of bounded size for exact comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024
PACKED = "bucket long, keys binary, nodes binary"


def pack_keys(keys: list[np.ndarray], nodes: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket with the keys (uint64) that fall in it and the nodes (64-bit) that hold them."""
    key, node = np.concatenate(keys), np.concatenate(nodes)
    bucket = ((key >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    key, node, bucket = key[order], node[order], bucket[order]
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    ends = np.append(starts[1:], len(key))
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts], pa.int64()), cut(key), cut(node)], names=["bucket", "keys", "nodes"])


def link_holders(table: pa.Table) -> pa.Table:
    """Edges from the smallest node of every key to its other nodes.

    Keys are equal without their lowest bit; a key held only with that bit set links nobody.
    """
    key = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64)
    node = np.frombuffer(b"".join(table.column("nodes").to_pylist()), dtype=np.int64)
    order = np.argsort(key, kind="stable")
    key, node = key[order], node[order]
    same = key >> np.uint64(1)
    starts = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    lengths = np.diff(np.append(starts, len(key)))
    low = np.repeat(np.minimum.reduceat(node, starts), lengths)
    indexed = np.repeat(key[starts] & np.uint64(1) == 0, lengths)
    pairs = np.stack((low, node), axis=1)[(low != node) & indexed]
    if len(pairs):
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(axis=1)))]
    return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def band_of(size: Column, starts: list[int]) -> Column:
    """The number of the last band that starts at or below ``size``."""
    return sum(((size >= F.lit(s)).cast("int") for s in starts[1:]), F.lit(0))


def in_tiles(members: DataFrame) -> DataFrame:
    """``members`` (component, node, band) with the ``tile`` of every comparison they take part in.

    Members are compared within their band and with neighbouring bands. A component of up to
    TILE_ROWS is one tile; in a larger one bands are cut into blocks, and every two blocks meet in a tile.
    """
    blocks = members.groupBy("component", "band").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"), F.count("*").alias("rows"))
    shape = blocks.groupBy("component").agg(F.sum("rows").alias("rows"), F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("band")])

    def met(step: int) -> Column:
        there = F.col("blocks")[F.col("band") + step]
        return F.when(there.isNotNull(), F.sequence(F.lit(0).cast("long"), there - 1)).otherwise(F.array().cast("array<long>"))

    def tile(band: Column, low: Column, high: Column, step: str) -> Column:
        return F.concat_ws("/", band.cast("string"), low.cast("string"), high.cast("string"), F.lit(step))

    band = F.col("band")
    tiles = F.when(F.col("rows") <= TILE_ROWS, F.array(F.lit("all"))).otherwise(
        F.concat(
            F.transform(met(0), lambda k: tile(band, F.least(own, k), F.greatest(own, k), "same")),
            F.transform(met(1), lambda k: tile(band, own, k, "next")),
            F.transform(met(-1), lambda k: tile(band - 1, k, own, "next")),
        )
    )
    return members.join(shape, "component").select(*members.columns, F.explode(tiles).alias("tile"))
