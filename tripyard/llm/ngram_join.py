"""Similarity join of texts on their word n-grams (Jaccard), and the groups of near copies it links.

Two texts link when ``100 * |intersection| >= percent * |union|`` of their shingle sets. The join is exact:

1. Equal sets are collapsed to one class.
2. Linked sets have at least ``percent`` of each one's shingles in common. So if all shingles are put in one order,
   by how many sets hold them, the rarest one that both hold has that many behind it in either set, itself
   included. Sets meet by such shingles only, in hashed buckets; frequent phrases bring hardly any together.
3. Sets that meet form candidate groups. A large group is cut into tiles by size band.
   Hashed bitmaps of the sets meet in the tiles first and bound every overlap from above; that leaves much
   smaller groups, and only their texts are sent to tiles, where sorted arrays are intersected.
4. Connected components of the links give every document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.buckets import PACKED, band_of, in_tiles, link_holders, pack_keys
from tripyard.llm.components import connected_components
from tripyard.llm.tables import documents, held, shuffle_partitions
from tripyard.llm.words import mix, pieces, shingle_sets

_BAND = np.uint64(0x632BE59BD9B4E019)
_SEGMENT = np.uint64(0xD6E8FEB86659FD93)
_BITMAP_BITS = 2048
#: Bits of a shingle's hash that make room for how common it is, and for the lowest bit that buckets read.
_SPARE_BITS = np.uint64(7)
#: Shingles that meet in a bucket, about 10 MB.
_BUCKET_SHINGLES = 500_000
#: A shingle that more texts hold is not counted in one bucket: its sets take it for the most common without meeting there.
FREQUENT = 1 << 20
_MOST_COMMON = np.uint64(62)
_COMMON_SHIFT = np.uint64(64) - _SPARE_BITS
#: Shingles among which a task looks for frequent ones at a time, and how often it must see one to report it.
_REPORT_SHINGLES = 1 << 20
_REPORT_TIMES = 4
_KEYS = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("nodes", pa.binary())])
_OFTEN = pa.struct([("shingle", pa.int64()), ("times", pa.int64())])
_FEATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.int64()), ("check", pa.int64()), ("bitmap", pa.binary()), ("often", pa.list_(_OFTEN))])
_SHINGLES = "bucket long, shingles binary, nodes binary, sizes binary"
#: Bytes of text that a task works on at a time.
_SLICE = 1 << 19


def size_bands(percent: int) -> np.ndarray:
    """First set size of every band; sets that can link lie in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts, dtype=np.int64)


def _set_digests(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ _SEGMENT), dtype=np.uint64)))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64) * _BAND)


def set_bitmaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of 64-bit words per set: the bits that its members hash to."""
    found = np.zeros((len(offsets) - 1, _BITMAP_BITS // 8), dtype=np.uint8)
    for low in range(0, len(found), 1024):
        bounds = offsets[low : low + 1025]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        bits = np.zeros((len(bounds) - 1, _BITMAP_BITS), dtype=bool)
        bits[row, values[bounds[0] : bounds[-1]] % np.uint64(_BITMAP_BITS)] = True
        found[low : low + 1024] = np.packbits(bits, axis=1)
    return found.view(np.uint64)


def _hopeful(i: int, sizes: np.ndarray, bitmaps: np.ndarray, group: np.ndarray, percent: int) -> np.ndarray:
    """Sets after ``i`` (by size), in other groups, whose overlap with it may be large enough as far as the bitmaps tell."""
    others = np.arange(i + 1, np.searchsorted(sizes, 100 * sizes[i] // percent, side="right"))
    others = others[group[others] != group[i]]
    missing = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(axis=1, dtype=np.int64)
    extra = np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(axis=1, dtype=np.int64)
    bound = np.minimum(sizes[i] - missing, sizes[others] - extra)
    return others[100 * bound >= percent * (sizes[i] + sizes[others] - bound)]


def _maybe_linked(percent: int):
    """Sets of a tile that their bitmaps do not tell apart, as edges from each to one of its group."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("n_shingles").to_numpy()
        order = np.argsort(sizes, kind="stable")
        sizes, node = sizes[order], table.column("node").to_numpy()[order]
        bitmaps = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), dtype=np.uint64).reshape(len(order), -1)[order]
        group = np.arange(len(order))
        for i in range(len(order)):
            near = _hopeful(i, sizes, bitmaps, group, percent)
            if len(near):
                group[np.isin(group, group[near])] = group[i]
        return pa.table({"a": pa.array(node[group], pa.int64()), "b": pa.array(node, pa.int64())})

    return run


def _report(waiting: list[np.ndarray]) -> pa.RecordBatch:
    """A row without a document: the shingles that several of the last texts hold, and how many do."""
    shingle, times = np.unique(np.concatenate(waiting) >> _SPARE_BITS, return_counts=True)
    often = times >= _REPORT_TIMES
    report = pa.array([{"shingle": a, "times": b} for a, b in zip(shingle[often].view(np.int64).tolist(), times[often].tolist(), strict=True)], _OFTEN)
    columns = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())]
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays([0, len(report)], report)], names=_FEATURES.names)


def _features(size: int):
    """Size, digests and bitmap of every text's set, and reports of frequent shingles in rows of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in pieces(batch, limit=_SLICE):
                values, offsets = shingle_sets(part.column("text"), size)
                waiting.append(values)
                if sum(map(len, waiting)) >= _REPORT_SHINGLES:
                    yield _report(waiting)
                    waiting = []
                second = _set_digests(mix(values), offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        pa.array(_set_digests(values, offsets).view(np.int64)),
                        pa.array(second.view(np.int64)),
                        pa.array([b.tobytes() for b in set_bitmaps(values, offsets)], pa.binary()),
                        pa.nulls(part.num_rows, _FEATURES.field("often").type),
                    ],
                    names=_FEATURES.names,
                )
        if waiting:
            yield _report(waiting)

    return run


def _packed(buckets: int, by: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that values of ``by`` fall in, with the part of every column that goes there."""
    bucket = (by.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    parts = [pa.array([part.tobytes() for part in np.split(c[order], cuts[1:])][: len(cuts)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts], pa.int64()), *parts], names=["bucket", "shingles", "nodes", "sizes"])


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    types = {"shingles": np.uint64, "nodes": np.int64, "sizes": np.int32}
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in types.items()]


def frequent_shingles(features: DataFrame, total: int, least: int) -> np.ndarray:
    """The shingles reported for over ``least`` texts, sorted; ``least`` rises with ``total``, so there are at most 2 ** 18, 2 MB."""
    often = features.select(F.explode("often").alias("o")).groupBy("o.shingle").agg(F.sum("o.times").alias("times"))
    found = often.where(F.col("times") > max(least, total >> 18)).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _dealt_shingles(size: int, buckets: int, frequent: np.ndarray, flush: int = 1 << 18):
    """Every shingle of every set, with the set's digest and size, in the bucket of the shingle; frequent ones in that of the set."""

    def packed(waiting: list[list[np.ndarray]]) -> pa.RecordBatch:
        shingle, node, sizes = (np.concatenate(c) for c in zip(*waiting, strict=True))
        often = np.isin(shingle, frequent)
        return _packed(buckets, np.where(often, node.view(np.uint64), shingle), shingle | often * (_MOST_COMMON << _COMMON_SHIFT), node, sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            for part in pieces(batch, limit=_SLICE):
                values, offsets = shingle_sets(part.column("text"), size)
                digest, sizes = _set_digests(values, offsets).view(np.int64), np.diff(offsets).astype(np.int32)
                fresh = np.zeros(len(digest), dtype=bool)
                for i, d in enumerate(digest.tolist()):
                    if d not in seen:
                        seen.add(d)
                        fresh[i] = True
                use = np.repeat(fresh, sizes)
                waiting.append([values[use] >> _SPARE_BITS, np.repeat(digest[fresh], sizes[fresh]), np.repeat(sizes[fresh], sizes[fresh])])
                if sum(len(w[0]) for w in waiting) >= flush:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    return run


def _shared_shingles(buckets: int):
    """Shingles that several sets hold, led by how common they are (a power of two), in the bucket of the set."""

    def run(table: pa.Table) -> pa.Table:
        shingle, node, sizes = _unpacked(table)
        order = np.argsort(shingle)
        again = np.diff(shingle[order]) == 0
        often = shingle[order] >> _COMMON_SHIFT > 0
        order = order[np.append(again, False) | np.insert(again, 0, False) | often] if len(order) else order
        order = order[np.lexsort((node[order], shingle[order]))]
        shingle, node, sizes = shingle[order], node[order], sizes[order]
        fresh = (np.diff(shingle, prepend=~shingle[:1]) != 0) | (np.diff(node, prepend=~node[:1]) != 0)
        shingle, node, sizes = shingle[fresh], node[fresh], sizes[fresh]
        _, place, holders = np.unique(shingle, return_inverse=True, return_counts=True)
        common = np.floor(np.log2(holders)).astype(np.uint64)[place]
        often = shingle >> _COMMON_SHIFT > 0
        shared = often | (common > 0)
        ranked = np.where(often, shingle, shingle | common << _COMMON_SHIFT)
        return pa.Table.from_batches([_packed(buckets, node[shared], ranked[shared], node[shared], sizes[shared])])

    return run


def _rarest_shingles(percent: int, buckets: int):
    """The shared shingles that a set meets others by: all but its most common ones, too few to make a link alone."""

    def run(table: pa.Table) -> pa.Table:
        ranked, node, sizes = _unpacked(table)
        order = np.lexsort((ranked, node))
        ranked, node, sizes = ranked[order], node[order], sizes[order]
        left = np.searchsorted(node, node, side="right") - np.arange(len(node))
        meets = left >= (percent * sizes.astype(np.int64) + 99) // 100
        if not meets.any():
            return pa.Table.from_batches([], schema=_KEYS)
        return pa.Table.from_batches([pack_keys([ranked[meets] << np.uint64(1)], [node[meets]], buckets)])

    return run


def _linked(size: int, percent: int):
    """Links within a tile, as edges from every linked document to one of its group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        text = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
        values, offsets = shingle_sets(text, size)
        right = _set_digests(values, offsets).view(np.int64) == table.column("node").to_numpy()
        ids = table.column("doc_id").to_numpy()
        sizes = np.diff(offsets)
        order = np.flatnonzero(right & (sizes > 0))
        order = order[np.argsort(sizes[order], kind="stable")]
        sizes = sizes[order]
        sets = [values[offsets[i] : offsets[i + 1]] for i in order]
        bitmaps = set_bitmaps(values, offsets)[order]
        group = np.arange(len(order))
        for i in range(len(order)):
            for j in _hopeful(i, sizes, bitmaps, group, percent):
                if group[j] == group[i]:
                    continue
                common = int(np.isin(sets[i], sets[j], assume_unique=True, kind="sort").sum())
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]
        own = ids[order]
        return pa.table({"a": pa.array(own[group], pa.int64()), "b": pa.array(own, pa.int64())})

    return run


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text string): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id reachable over links, the document's own
    included. A null or wordless text has no shingle and links with nothing. A row
    without doc_id gets the group of equal texts, or null if it has none. Other
    columns of ``docs`` are ignored. Shingles of more than ``frequent`` texts are
    spread over the buckets of their sets; the groups are the same for any value.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    kinds = "doc_id long, n_shingles long, digest long, check long, bitmap binary, often array<struct<shingle: long, times: long>>"
    reported = held(docs.mapInArrow(_features(size), kinds), "shingle-counts")
    features = reported.where("often is null").drop("often")
    classes = held(features.where("n_shingles > 0").groupBy("digest", "check").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")), "equal-sets")

    total = features.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(shuffle_partitions(spark), total // _BUCKET_SHINGLES + 1)
    dealt = docs.mapInArrow(_dealt_shingles(size, buckets, frequent_shingles(reported, total, frequent)), _SHINGLES)
    shared = dealt.groupBy("bucket").applyInArrow(_shared_shingles(buckets), _SHINGLES)
    keys = shared.groupBy("bucket").applyInArrow(_rarest_shingles(percent, buckets), PACKED)
    groups = connected_components(keys.groupBy("bucket").applyInArrow(link_holders, "a long, b long"))

    member = classes.where("first_id is not null").join(groups, classes.digest == groups.node)
    band = band_of(F.col("n_shingles"), size_bands(percent).tolist())
    member = held(member.select(F.col("first_id").alias("doc_id"), "node", "component", band.alias("band"), "n_shingles", "bitmap"), "candidates")
    # Comparing takes much longer than the few bytes of a tile suggest, so tiles are dealt to a set number of tasks.
    tiles = in_tiles(member).select("component", "tile", "node", "n_shingles", "bitmap").repartition(4 * shuffle_partitions(spark), "component", "tile")
    maybe = tiles.groupBy("component", "tile").applyInArrow(_maybe_linked(percent), "a long, b long")
    member = held(member.select("doc_id", "node", "band").join(connected_components(maybe), "node"), "likely-copies")
    texts = docs.hint("merge").join(held(in_tiles(member), "tiles"), "doc_id").select("doc_id", "node", "component", "tile", "text")
    links = texts.groupBy("component", "tile").applyInArrow(_linked(size, percent), "a long, b long")
    linked = connected_components(links)

    named = classes.join(linked, classes.first_id == linked.node, "left").select("digest", "check", F.coalesce("component", "first_id").alias("component_id"))
    return features.drop("bitmap").join(named, ["digest", "check"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents alike in at least 85 of 100 four-word shingles, links followed through."""
    return near_copy_groups(documents(spark, root, "doc_id", "text"), size=4, percent=85)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of every group alike in 80 of 100 five-word shingles.

    Rows that share a doc_id stay or go together; rows without doc_id stay.
    """
    copies = near_copy_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
