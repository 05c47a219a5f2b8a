"""Draws documents whose words are spread like those of a target corpus.

Words and runs of words are hashed to buckets. A bucket's gain is the log of how much more of the
target's features fall in it than of the corpus's; a document weighs the sum of its features' gains.
Documents are then drawn in proportion to their weights without replacement, by adding a
repeatable Gumbel noise and taking the highest sums.

Buckets are CRC-32 values taken from all features of a block of text at once. CRC-32 is linear: a byte
adds a value that depends on itself and its distance from the end alone, and the length
adds a constant. Long features are summed in blocks, which are then folded in pairs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.parts import PART_BYTES, text_parts
from tripyard.llm.tables import documents, held, shuffle_partitions

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 2024
_BLOCK = 64
#: Words are runs of digits, letters a-z (A-Z count as these) and bytes beyond ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IN_WORD = np.array([_WORD.match(bytes([b])) is not None for b in range(256)])
#: What a byte adds to the checksum when so many bytes follow it, and what a length adds.
_ADDED = np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(_BLOCK)], dtype=np.uint32)
_OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(_BLOCK + 1)], dtype=np.uint32)


def _followed(sums: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Checksum parts after more bytes have followed; ``moves`` has what each of their four bytes becomes."""
    return moves[0][sums & 255] ^ moves[1][sums >> 8 & 255] ^ moves[2][sums >> 16 & 255] ^ moves[3][sums >> 24]


def span_checksums(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte range of ``text``; ranges may overlap but hold a byte at least."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // _BLOCK)
    span = np.repeat(np.arange(len(starts)), blocks)
    later = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(span))
    high = ends[span] - later * _BLOCK
    sizes = np.minimum(high - starts[span], _BLOCK)
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1])
    to_end = np.repeat(first + sizes - 1, sizes) - place
    sums = np.bitwise_xor.reduceat(_ADDED[to_end, text[place + np.repeat(high - sizes - first, sizes)]], first)

    moves = _ADDED[: -5 : -1]
    while later.any():
        odd = later % 2 == 1
        sums[odd] = _followed(sums[odd], moves)
        moves = _followed(moves, moves)
        later //= 2
        first = np.flatnonzero(np.concatenate(([True], (span[1:] != span[:-1]) | (later[1:] != later[:-1]))))
        sums, span, later = np.bitwise_xor.reduceat(sums, first), span[first], later[first]
    constants = _OF_LENGTH[np.minimum(lengths, _BLOCK)]
    for i in np.flatnonzero(lengths > _BLOCK):
        constants[i] = zlib.crc32(bytes(int(lengths[i])))
    return sums ^ constants


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[list[int], list[bytes], list[int]]]:
    """Texts in blocks of bounded size: for each part of a text its row (counted over all batches), bytes and repeated words."""
    rows, parts, repeated, size, row = [], [], [], 0, 0
    for batch in batches:
        for text in batch.column("text"):
            for part, before in text_parts((text.as_py() or "").encode(), _WORD, overlap=longest - 1):
                rows.append(row)
                parts.append(part)
                repeated.append(before)
                size += len(part)
                if size >= PART_BYTES:
                    yield rows, parts, repeated
                    rows, parts, repeated, size = [], [], [], 0
            row += 1
    if rows:
        yield rows, parts, repeated


def block_features(parts: list[bytes], repeated: list[int], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature of ``parts``, the part it is in, and the words of each part. Features within the ``repeated`` first words don't count."""
    raw = np.frombuffer((b"\n".join(parts) + b"\n").lower(), dtype=np.uint8)
    ends_of_parts = np.cumsum([len(p) + 1 for p in parts])
    inside = _IN_WORD[raw]
    before = np.concatenate(([False], inside[:-1]))
    begins = np.flatnonzero(inside & ~before)
    # Words with one space after each, so a run of words is a range of bytes.
    text = np.where(inside, raw, np.uint8(32))[inside | before]
    lengths = np.flatnonzero(~inside & before) - begins
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    part = np.searchsorted(ends_of_parts, begins, side="right")
    words = np.bincount(part, minlength=len(parts))
    first = np.cumsum(words) - words
    place = np.arange(len(part)) - first[part]
    found, owners = [], []
    for size in range(1, longest + 1):
        last = np.flatnonzero((place >= size - 1) & (place >= np.array(repeated)[part]))
        found.append(span_checksums(text, starts[last - size + 1], ends[last]) % np.uint32(buckets))
        owners.append(part[last])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), words - np.array(repeated)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` (text) fall in each bucket. A task sends on one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, parts, repeated in _blocks(batches, longest):
            total += np.bincount(block_features(parts, repeated, longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the two smoothed shares of each bucket, rounded down."""
    ratio = (target + 1) * (corpus.sum() + float(len(corpus))) / ((corpus + 1) * (target.sum() + float(len(corpus))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def feature_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((3, batch.num_rows), dtype=np.int64)
            for rows, parts, repeated in _blocks([batch], longest):
                found, owner, words = block_features(parts, repeated, longest, len(gains))
                order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
                summed = np.concatenate(([0], np.cumsum(gains[found[order]])))
                features = np.bincount(owner, minlength=len(parts))
                ends = np.cumsum(features)
                for total, value in zip(totals, (words, features, summed[ends] - summed[ends - features])):
                    np.add.at(total, rows, value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, totals)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text), drawn towards ``target`` (text).

    Features are runs of up to ``longest`` words. Of the documents with ``least_words`` words or more, ``percent``
    in 100 are drawn, rounded down: those with the highest scores, ties to the smaller doc_id. rank counts these from 1 and is
    null for the others. A null text has no words and weight 0. Rows that share a doc_id share its noise; a row
    without one comes after equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    scored = feature_weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel).withColumn("short", F.col("n_words") < least_words)

    order = [F.asc("short"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    sorted_rows = held(scored, "weights").repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    placed = held(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "by-score")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row per partition of the sorted table.
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long_enough"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"), F.sum("long_enough").over(Window.partitionBy(F.lit(0))).alias("eligible"))
    rank = F.col("earlier") + within + 1
    drawn = rank <= F.floor(F.col("eligible") * percent / 100)
    return placed.join(F.broadcast(parts), part == F.col("part")).select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts; a tenth of those with twenty words are drawn."""
    return resampled(documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"), percent=10, longest=1)
