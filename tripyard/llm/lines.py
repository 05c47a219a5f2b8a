"""Lines of documents: where they lie, which of them repeat, and documents without the repeated ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import held
from tripyard.llm.words import string_buffer

#: A document is told by its id and text together, so rows that share an id do not mix.
ROW_KEY = ("doc_id", "text_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and text of the rows that have an id and a text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")


class Lines:
    """The newline-separated lines of all rows of a string column, as byte and character ranges.

    With ``sentences``, a space after a full stop, question or exclamation mark ends a line too.
    """

    def __init__(self, column: pa.Array, sentences: bool = False):
        self.raw, bounds = string_buffer(column)
        ends = self.raw == 10
        if sentences:
            after_mark = np.zeros(len(self.raw), dtype=bool)
            after_mark[1:] = np.isin(self.raw[:-1], np.frombuffer(b".!?", dtype=np.uint8))
            after_mark[bounds[bounds < len(self.raw)]] = False
            ends |= (self.raw == 32) & after_mark
        breaks = np.flatnonzero(ends)
        self.starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
        self.ends = np.sort(np.concatenate((breaks, bounds[1:])), kind="stable")
        counts = np.searchsorted(breaks, bounds[1:]) - np.searchsorted(breaks, bounds[:-1]) + 1
        first = np.concatenate(([0], np.cumsum(counts)))
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.number = np.arange(len(self.row)) - np.repeat(first[:-1], counts)
        letters = np.concatenate(([0], np.cumsum((self.raw & 0xC0) != 0x80)))
        begin = letters[bounds[:-1]][self.row]
        self.from_letter, self.to_letter = letters[self.starts] - begin, letters[self.ends] - begin


def repeated_lines(lines: DataFrame, group: str) -> DataFrame:
    """The rows of ``lines`` (doc_id, text_key, line, ...) that are not the earliest of their ``group``, by doc_id and line.

    The earliest places are written first: adaptive execution can then split a very frequent line's share of the join.
    """
    place = F.struct("doc_id", "text_key", "line")
    first = lines.groupBy(group).agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest <> latest").drop("latest")
    return lines.join(held(first, "earliest-lines"), group).where(place != F.col("earliest")).drop("earliest")


def _cut(spans: str, text: str):
    def kept(value: str | None, cuts: list | None) -> str | None:
        if not cuts:
            return value
        parts, at = [], 0
        for low, high in sorted({(c["low"], c["high"]) for c in cuts}):
            parts.append(value[at:low])
            at = high + 1
        left = "".join([*parts, value[at:]])
        return left[:-1] if at > len(value) and left.endswith("\n") else left

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept(t.as_py(), c.as_py()) for t, c in zip(batch.column(text), batch.column(spans))]
            names = [n for n in batch.schema.names if n != spans]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names], names=names)

    return run


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``dropped`` (doc_id, text_key, low, high: character range) cut out of their texts.

    All rows and columns stay; a text that loses every line becomes empty. n_chars, where there is one, follows the text.
    """
    spans = dropped.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("low", "high")).alias("__spans"))
    spans = spans.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "__spans")
    text = F.col("text").cast("string")
    joined = docs.withColumn("text", text).join(spans, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left").drop("__id", "__key")
    plain = docs.withColumn("text", text).schema
    result = joined.mapInArrow(_cut("__spans", "text"), plain)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result
