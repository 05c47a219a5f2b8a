"""Near copies by SimHash: fingerprints that differ in few bits, and the groups they link.

Two fingerprints within distance 2h have a variant in common that lies within h of both. So every
distinct fingerprint emits all its variants within h, variants meet by value, and what meets is
verified. Variants travel compactly: a fingerprint is sent once to each region (the leading bits of
variants) that holds some of its variants, and the region writes these out, in steps of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tripyard.llm.components import connected_components, joined
from tripyard.llm.parts import text_parts
from tripyard.llm.tables import documents, held

BITS = 64
_SEED = 42
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Variants that a task writes out at a time, and that a region holds on average.
_AT_ONCE = 1 << 21


def _shingle_digests(words: list[bytes], size: int) -> list[bytes]:
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    return [xxh64_digest(line[low : high - 1], _SEED) for low, high in zip([0, *ends], ends[size - 1 :])]


def fingerprint(text: str | None, size: int) -> bytes:
    """Eight bytes, highest bit first: a bit is 1 if it is 1 in over half of the hashes of the text's ``size``-word shingles.

    Repeated shingles count each time. A text with fewer words is one shingle; without words all bits are 0.
    """
    ones, total, words = np.zeros(BITS, dtype=np.int64), 0, []
    for part, _ in text_parts((text or "").encode(), _WORD, overlap=size - 1):
        words = part.lower().split()
        digests = _shingle_digests(words, size)
        if digests:
            ones += np.add.reduce(np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, BITS), dtype=np.int64)
            total += len(digests)
    if words and not total:
        return xxh64_digest(b" ".join(words), _SEED)
    return np.packbits(2 * ones > total).tobytes()


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join([fingerprint(text.as_py(), size) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], names=["doc_id", "fingerprint"])

    return run


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks that flip up to ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)], dtype=np.uint64)


def meeting_pairs(found: np.ndarray, spare: np.ndarray, free: int, at_once: int = _AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints with a variant in common, as pairs of one holder of each variant and every other holder.

    Only the lowest ``free`` bits still tell variants apart; each fingerprint may flip ``spare`` of them.
    While there are more variants than ``at_once``, the next bit deals them out to two halves.
    """
    counts = [sum(comb(free, k) for k in range(s + 1)) for s in range(int(spare.max(initial=0)) + 1)]
    if free and len(found) > 1 and np.array(counts)[spare].sum() > at_once:
        side = found >> np.uint64(free - 1) & np.uint64(1)
        for half in (0, 1):
            left = spare - (side != half)
            yield from meeting_pairs(found[left >= 0], left[left >= 0], free - 1, at_once)
        return
    variants, holders = [], []
    low = found & np.uint64((1 << free) - 1)
    for s in range(len(counts)):
        rows = np.flatnonzero(spare == s)
        variants.append((low[rows, None] ^ _flips(free, s)).ravel())
        holders.append(np.repeat(rows, counts[s]))
    variant, holder = np.concatenate(variants), np.concatenate(holders)
    order = np.argsort(variant)
    variant, holder = variant[order], holder[order]
    fresh = np.ones(len(variant), dtype=bool)
    fresh[1:] = variant[1:] != variant[:-1]
    first = holder[fresh][np.cumsum(fresh) - 1]
    yield found[first[~fresh]], found[holder[~fresh]]


def _linked(region_bits: int, half: int):
    def run(table: pa.Table) -> pa.Table:
        found = table.column("fingerprint").to_numpy().view(np.uint64)
        region = np.uint64(table.column("region")[0].as_py())
        free = BITS - region_bits
        spare = half - np.bitwise_count(found >> np.uint64(free) ^ region).astype(np.int64)
        edges = [(np.zeros(0, np.int64),) * 2]
        for one, other in meeting_pairs(found, spare, free):
            near = np.bitwise_count(one ^ other) <= 2 * half
            edges.append(joined(one[near].view(np.int64), other[near].view(np.int64)))
        ends = joined(*(np.concatenate(e) for e in zip(*edges)))
        return pa.table({"a": pa.array(ends[0], pa.int64()), "b": pa.array(ends[1], pa.int64())})

    return run


def near_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """node, component: the fingerprints (long) of ``distinct`` that others differ from in at most ``radius`` bits, and their group."""
    if radius % 2:
        raise ValueError("radius must be even")
    half = radius // 2
    variants = distinct.count() * sum(comb(BITS, k) for k in range(half + 1))
    region_bits = max(4, (variants // _AT_ONCE).bit_length())
    flips = F.array(*(F.lit(int(m)) for m in _flips(region_bits, half)))
    regions = F.transform(flips, lambda m: F.shiftrightunsigned("fingerprint", BITS - region_bits).bitwiseXOR(m))
    sent = distinct.select("fingerprint", F.explode(regions).alias("region"))
    return connected_components(sent.groupBy("region").applyInArrow(_linked(region_bits, half), "a long, b long"))


def simhash_groups(docs: DataFrame, size: int = 5, radius: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text string): doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over fingerprints that differ in at most ``radius``
    bits (an even number), the document's own included. A null text has no words; texts without words have
    fingerprint zero and are linked like any others. A row without doc_id gets the group of its
    fingerprint, or null if only such rows are in it. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = held(rows.mapInArrow(_fingerprints(size), "doc_id long, fingerprint long"), "fingerprints")
    distinct = held(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = near_fingerprints(distinct, radius)
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = held(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(labels, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents over four-word shingles, and groups within four bits."""
    return simhash_groups(documents(spark, root, "doc_id", "text"), size=4, radius=4)
