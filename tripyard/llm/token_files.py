"""Token ids of a corpus as Parquet files that can be read selectively.

Rows lie in ascending doc_id order over all files. The ids are a list column in
delta encoding, the metadata columns are dictionary-coded; row groups and pages are kept
small enough that page indexes let a reader fetch a few documents, or the metadata alone.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm.bpe import read_definition, tokenizer_path
from tripyard.llm.tables import documents, shuffle_partitions
from tripyard.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
_REMEMBERED = 1_000_000
_SIMPLE = regex.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
FILE_LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#ids.list.element": "false",
    "compression": "zstd",
}


class WordEncoder:
    """Encodes with the tokenizers library, each distinct word once.

    The vocabulary drops white space and never joins over it, so the ids of a text are
    those of its space-separated parts; a plain word does not depend on case or on the mark after it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _library_ids(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<i4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._library_ids(word)
            if len(self._words) < _REMEMBERED and len(word) < 64:
                self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, found = self._parts, []
        for part in text.replace("\n", " ").split(" "):
            ids = known.get(part)
            if ids is None:
                simple = _SIMPLE.fullmatch(part)
                ids = self._word(simple[1].lower()) + (self._word(simple[2]) if simple[2] else b"") if simple else self._library_ids(part)
                if len(known) < _REMEMBERED and len(part) < 64:
                    known[part] = ids
            found.append(ids)
        return b"".join(found)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encoded(definition: str):
    end = np.array([END_ID], dtype="<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(definition), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                packed = [encoder.encode(text.as_py() or "") + end for text in part.column("text")]
                ends = np.cumsum([len(p) // 4 for p in packed])
                offsets = np.concatenate(([0], ends))
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(offsets[:-1] + before), pa.array(np.diff(offsets)), ids], names=["doc_id", "place", "n_tokens", "ids"]
                )
                before += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Writes ``docs`` (doc_id, text) as token files under ``path``, which must not exist yet.

    Columns: doc_id, file_number, place (ids before the document in its file), n_tokens and ids,
    which end in END_ID. A null text is empty; a row without doc_id comes first.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = ordered.mapInArrow(_encoded(read_definition(tokenizer)), "doc_id long, place long, n_tokens long, ids array<int>")
    encoded.select("doc_id", F.spark_partition_id().alias("file_number"), "place", "n_tokens", "ids").write.options(**FILE_LAYOUT).parquet(path)


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of the token files under ``path``."""
    rows = spark.read.parquet(path)
    files = rows.groupBy("file_number").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier"))
    # One row per file.
    return rows.join(F.broadcast(files), "file_number").select("doc_id", (F.col("earlier") + F.col("place")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        bounds = np.asarray(ids.offsets)
        packed = memoryview(np.ascontiguousarray(np.asarray(ids.values), dtype="<u4")).cast("B")
        sums = [zlib.crc32(packed[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each one's ids."""
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, root, "doc_id", "text"), tokenizer_path(TOKENIZER_FILE), path)
    return token_starts(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
