"""Removes passages that repeat across a corpus, by hashing sentences and lines.

A unit is a sentence, or what a line has of one. Units are normalised to their lower-case words,
equal digests are grouped over the whole corpus, and all but the earliest occurrence are marked.
Runs of marked units that are long enough go; their original character offsets are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lines import ROW_KEY, Lines, keyed_texts
from tripyard.llm.tables import documents, shuffle_partitions
from tripyard.llm.words import hash_words, mix, pieces

#: Shorter repeats are stock phrases and stay. A longer passage can have few whole sentences in common, so this is low.
PASSAGE_WORDS = 15
_UNIT_END = re.compile(r"(?<=[.!?]) |\n")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Where a unit lies, in the order that decides which occurrence is the earliest.
_UNIT = np.dtype([("digest", "<u8"), ("doc_id", "<i8"), ("text_key", "<i8"), ("number", "<i4")])
_PLACE = ["doc_id", "text_key", "number"]


def _hashed_units(part: pa.RecordBatch) -> np.ndarray:
    lines = Lines(part.column("text"), sentences=True)
    hashes, bounds = hash_words(lines.raw, np.append(lines.starts, len(lines.raw)))
    counts = np.diff(bounds)
    used = np.flatnonzero(counts)
    units = np.zeros(len(used), dtype=_UNIT)
    if len(used):
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
        units["digest"] = np.add.reduceat(mix(hashes ^ mix(place.astype(np.uint64))), bounds[used])
    for name in ROW_KEY:
        units[name] = part.column(name).to_numpy()[lines.row[used]]
    units["number"] = lines.number[used]
    return units


def _split_repeats(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest unit of every digest, and the units elsewhere that repeat it."""
    units = units[np.lexsort([units[name] for name in reversed(_UNIT.names)])]
    fresh = np.ones(len(units), dtype=bool)
    fresh[1:] = units["digest"][1:] != units["digest"][:-1]
    first = units[fresh][np.cumsum(fresh) - 1]
    return units[fresh], units[np.any([units[name] != first[name] for name in _PLACE], axis=0)]


def _to_buckets(buckets: int, at_once: int = 1 << 20):
    """Sends the earliest unit of every digest that a task has to the digest's bucket, and known repeats to any."""

    def packed(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for settled, units in enumerate(_split_repeats(np.concatenate(waiting))):
            spread = units["digest"] ^ mix(units["doc_id"].astype(np.uint64)) if settled else units["digest"]
            bucket = (spread % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            rows = [u.tobytes() for u in np.split(units[order], starts[1:])] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([bool(settled)] * len(found), pa.bool_()), pa.array(rows, pa.binary())], names=["bucket", "settled", "units"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in pieces(batch):
                waiting.append(_hashed_units(part))
                size += len(waiting[-1])
                if size >= at_once:
                    yield from packed(waiting)
                    waiting, size = [], 0
        if size:
            yield from packed(waiting)

    return run


def _repeats(table: pa.Table) -> pa.Table:
    rows = list(zip(table.column("settled").to_pylist(), table.column("units").to_pylist()))
    settled, others = (np.frombuffer(b"".join(u for s, u in rows if s == kind), dtype=_UNIT) for kind in (True, False))
    units = np.concatenate((settled, _split_repeats(others)[1]))
    return pa.table({name: np.ascontiguousarray(units[name]) for name in _PLACE})


def repeated_units(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, numbers: the units of each text that an earlier place also has, by doc_id and place.

    A task sends on one unit of every digest at a time, so a very frequent one stays cheap.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    packed = keyed_texts(docs).mapInArrow(_to_buckets(buckets), "bucket long, settled boolean, units binary")
    repeats = packed.groupBy("bucket").applyInArrow(_repeats, "doc_id long, text_key long, number int")
    return repeats.groupBy(*ROW_KEY).agg(F.collect_set("number").alias("numbers"))


def passages(text: str, numbers: set[int], least_words: int) -> list[tuple[int, int]]:
    """Character ranges of the runs of the numbered units that have ``least_words`` words; wordless units do not end a run."""
    edges = [0, *(m.end() for m in _UNIT_END.finditer(text)), len(text) + 1]
    found, low, high, words = [], 0, 0, 0
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        if number in numbers:
            low = low if words else start
            high = end - 1
            words += len(_WORD.findall(text, start, high))
        elif words and _WORD.search(text, start, end - 1):
            found.append((low, high, words))
            words = 0
    return [(a, b) for a, b, n in [*found, (low, high, words)] if n >= least_words]


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans`` and one separator beside each; other lines stay apart."""
    parts, at = [], 0
    for low, high in spans:
        ends_line = high == len(text) or text[high] == "\n" != text[low - 1]
        if low and ends_line:
            parts.append(text[at : low - 1])
            at = high
        else:
            parts.append(text[at:low])
            at = high + 1
    return "".join([*parts, text[at:]])


def _cut(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), []
            for i, numbers in enumerate(batch.column("__numbers").to_pylist()):
                spans = passages(texts[i], set(numbers), least_words) if numbers else []
                texts[i] = without(texts[i], spans) if spans else texts[i]
                removed.append([{"start": a, "end": b} for a, b in spans] or None)
            new = {"text": pa.array(texts, pa.string()), "__numbers": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
            names = ["__removed" if n == "__numbers" else n for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], names=names)

    return run


def cut_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier place has, and ``__removed``: their character ranges, or null.

    Units are alike if their words are, without regard to A-Z case and spacing. Neighbouring repeated
    units are one passage; passages under ``least_words`` words stay. All rows and columns stay; a text
    that loses all becomes empty, and n_chars, where there is one, follows the text. Rows without
    doc_id or text take no part.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    found = repeated_units(docs).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("numbers").alias("__numbers"))
    same = (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    joined = docs.hint("merge").join(found, same, "left").drop("__id", "__key")
    result = joined.mapInArrow(_cut(least_words), docs.withColumn("__removed", F.lit(None).cast("array<struct<start: long, end: long>>")).schema)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place has, and the character ranges of these in its text."""
    return cut_passages(documents(spark, root, "doc_id", "text")).withColumnRenamed("__removed", "removed")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the passages that an earlier place has."""
    return cut_passages(docs).drop("__removed")
