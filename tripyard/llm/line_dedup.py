"""Removes lines that repeat across a corpus exactly or within a few edits.

A segment-partition join: a line is cut into one segment more than the edits allowed, so a
line within that distance holds one segment unchanged, near its old place. Segments are
indexed by line length and position and probed with the few substrings that can match;
what meets is verified with a banded bit-parallel edit distance. Edits count bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.buckets import PACKED, in_tiles, link_holders, pack_keys
from tripyard.llm.components import connected_components
from tripyard.llm.lines import ROW_KEY, Lines, keyed_texts, repeated_lines, without_lines
from tripyard.llm.tables import documents, held, shuffle_partitions
from tripyard.llm.words import mix, pieces

#: Edits between near lines, by the bytes that the shorter line has at least. In shorter ones an edit makes other words.
EDITS = {20: 1, 40: 2}
#: Bytes of text that a task works on at a time; its arrays take about 25 times as much.
_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_LENGTH, _PLACE = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD6E8FEB86659FD93)
_LINE = "doc_id long, text_key long, line long, low long, high long, digest long"


class _Substrings:
    """Hashes of any byte ranges of a buffer, from running sums."""

    def __init__(self, raw: np.ndarray):
        powers = np.full(len(raw) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        letters = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters[raw] * np.cumprod(powers)[:-1], dtype=np.uint64)))
        powers[1:] = pow(_BASE, -1, 1 << 64)
        self._back = np.cumprod(powers)

    def __call__(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix((self._sums[start + length] - self._sums[start]) * self._back[start] + length.astype(np.uint64) * _PLACE)


def _segment(length: np.ndarray, number: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of one of ``count`` near-equal segments; the later ones are the longer."""
    base, longer = length // count, count - length % count
    return number * base + np.maximum(number - longer, 0), base + (number >= longer)


def segment_keys(substrings, starts: np.ndarray, lengths: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys (lowest bit 0) and probe keys (1) of the lines, and the line of each."""
    keys, lines = [], []
    for shorter in range(edits + 1):
        target = lengths - shorter
        for number in range(edits + 1):
            start, size = _segment(target, number, edits + 1)
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                at = start + shift
                fits = np.flatnonzero((at >= 0) & (at + size <= lengths))
                key = mix(substrings(starts[fits] + at[fits], size[fits]) + target[fits].astype(np.uint64) * _LENGTH + np.full(1, number, np.uint64) * _PLACE)
                probe = np.uint64(shorter > 0 or shift != 0)
                keys.append(key & ~np.uint64(1) | probe)
                lines.append(fits)
    return np.concatenate(keys), np.concatenate(lines)


def _near_keys(substrings, starts: np.ndarray, lengths: np.ndarray, edits: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Segment keys of the lines for every number of edits they may be apart, and the line of each."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for (least, most), longer in zip(sorted(edits.items()), [*sorted(edits)[1:], None]):
        # A line just above the next bound can be near a shorter one below it.
        inside = np.flatnonzero((lengths >= least) & (True if longer is None else lengths < longer + most))
        key, line = segment_keys(substrings, starts[inside], lengths[inside], most)
        found.append((key, inside[line]))
    return tuple(map(np.concatenate, zip(*found)))


def within_edits(one: bytes, other: bytes, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``; bit b of a state stands for the diagonal b - edits."""
    if abs(len(one) - len(other)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    matches: dict[int, int] = {}
    for i, letter in enumerate(one):
        matches[letter] = matches.get(letter, 0) | 1 << (i + edits)
    states = [1 << edits]
    for _ in range(edits):
        states.append(states[-1] | states[-1] << 1)
    for j, letter in enumerate(other):
        same = matches.get(letter, 0) >> j
        following = [states[0] & same]
        for before, now in zip(states, states[1:]):
            following.append((now & same | before | before >> 1 | following[-1] << 1) & band)
        states = following
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(one) - len(other) + edits) & 1)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, limit=_SLICE):
            lines = Lines(part.column("text"))
            used = np.flatnonzero(lines.ends > lines.starts)
            digest = _Substrings(lines.raw)(lines.starts[used], (lines.ends - lines.starts)[used])
            keys = [part.column(c).take(pa.array(lines.row[used])) for c in ROW_KEY]
            numbers = [lines.number[used], lines.from_letter[used], lines.to_letter[used], digest.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*keys, *(pa.array(n, pa.int64()) for n in numbers)], names=[f.split()[0] for f in _LINE.split(", ")])


def _bucketed_segments(edits: dict[int, int], buckets: int, flush: int = 1 << 19):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, waiting = [], [], 0
        for batch in batches:
            for part in pieces(batch, limit=_SLICE):
                lines = Lines(part.column("text"))
                lengths = lines.ends - lines.starts
                used = np.flatnonzero(lengths >= min(edits))
                substrings = _Substrings(lines.raw)
                digest, first = np.unique(substrings(lines.starts[used], lengths[used]), return_index=True)
                used = used[first]
                key, line = _near_keys(substrings, lines.starts[used], lengths[used], edits)
                keys.append(key)
                nodes.append(digest[line])
                waiting += len(key)
                if waiting >= flush:
                    yield pack_keys(keys, nodes, buckets)
                    keys, nodes, waiting = [], [], 0
        if waiting:
            yield pack_keys(keys, nodes, buckets)

    return run


def _line_texts(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, limit=_SLICE):
                lines = Lines(part.column("text"))
                lengths = lines.ends - lines.starts
                used = np.flatnonzero(lengths >= least)
                digest, first = np.unique(_Substrings(lines.raw)(lines.starts[used], lengths[used]), return_index=True)
                raw = lines.raw.tobytes()
                texts = [raw[a:b] for a, b in zip(lines.starts[used[first]].tolist(), lines.ends[used[first]].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), pa.array(texts, pa.binary())], names=["node", "content"])

    return run


def _alike(edits: dict[int, int]):
    def run(table: pa.Table) -> pa.Table:
        lines = dict(zip(table.column("node").to_pylist(), table.column("content").to_pylist()))
        nodes = sorted(lines, key=lambda n: (len(lines[n]), n))
        group = np.arange(len(nodes))
        lengths = np.array([len(lines[n]) for n in nodes])
        letters = np.stack([np.bincount(np.frombuffer(lines[n], dtype=np.uint8) & 63, minlength=64) for n in nodes]).astype(np.int32)
        for i, node in enumerate(nodes):
            most = max(edits[least] for least in edits if least <= lengths[i])
            others = np.arange(i + 1, np.searchsorted(lengths, lengths[i] + most, side="right"))
            others = others[group[others] != group[i]]
            # An edit changes at most two letter counts by one.
            for j in others[np.abs(letters[others] - letters[i]).sum(axis=1) <= 2 * most].tolist():
                if group[i] != group[j] and within_edits(lines[node], lines[nodes[j]], most):
                    group[group == group[j]] = group[i]
        own = np.array(nodes, dtype=np.int64)
        return pa.table({"a": pa.array(own[group], pa.int64()), "b": pa.array(own, pa.int64())})

    return run


def near_lines(texts: DataFrame, edits: dict[int, int] = EDITS) -> DataFrame:
    """node, component: lines of ``texts`` (doc_id, text_key, text) that others are near to, by digest, and their group."""
    spark = texts.sparkSession
    buckets = 4 * shuffle_partitions(spark)
    keys = texts.mapInArrow(_bucketed_segments(edits, buckets), PACKED)
    groups = held(connected_components(keys.groupBy("bucket").applyInArrow(link_holders, "a long, b long")), "near-lines")
    lines = texts.mapInArrow(_line_texts(min(edits)), "node long, content binary").hint("merge").join(groups, "node").dropDuplicates(["node"])
    lines = held(lines, "near-line-texts")
    tiles = in_tiles(lines.select("component", "node", F.expr(f"length(content) div {max(edits.values()) + 1}").cast("int").alias("band")))
    links = lines.drop("component").join(tiles, "node").groupBy("component", "tile").applyInArrow(_alike(edits), "a long, b long")
    return connected_components(links)


def repeated_near_lines(docs: DataFrame, edits: dict[int, int] = EDITS) -> DataFrame:
    """Lines of ``docs`` that are not the earliest of their group: doc_id, text_key, line, low, high (character range).

    A group is lines joined by equality or by as many edits as ``edits`` allows for the shorter one's bytes. Empty
    lines stay. Rows without doc_id or text take no part.
    """
    texts = keyed_texts(docs)
    lines = held(texts.mapInArrow(_line_rows, _LINE), "lines")
    near = near_lines(texts, edits)
    grouped = lines.join(near, lines.digest == near.node, "left").withColumn("line_group", F.coalesce("component", "digest"))
    return repeated_lines(grouped.drop("node", "component", "digest"), "line_group").select(*ROW_KEY, "line", "low", "high")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the numbers of its lines that an earlier line repeats or nearly repeats, and its text without them."""
    docs = documents(spark, root, "doc_id", "text")
    found = held(repeated_near_lines(docs), "repeated-lines")
    numbers = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    return without_lines(docs, found).join(numbers, "doc_id", "left")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the lines that an earlier line repeats or nearly repeats."""
    return without_lines(docs, held(repeated_near_lines(docs), "repeated-lines"))
