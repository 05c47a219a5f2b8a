"""Byte-level BPE encoding by forced boundaries, and decoding.

A byte pair that occurs inside no vocabulary token can never be merged, so a text may
be cut between the two bytes: the fragments are encoded on their own and their ids
joined. Fragments repeat far more often than words, and each is encoded once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import documents

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split pattern of byte-level vocabularies: contractions, words, numbers, other marks, white space.
_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_CHUNKS = regex.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = regex.compile(r"[^\S \n]")
_REMEMBERED = 1_200_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or 256 and on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ForcedBoundaryBpe:
    """Encodes as the vocabulary file's own merges do; ids are packed little-endian 32-bit integers."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in self.special.values()}
        self._merges = tiktoken.Encoding("fragments", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.tokens: dict[int, bytes] = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in self.special.items()}
        self._joined = {pair for token in ranks for pair in zip(token, token[1:])}
        self._marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._fragments: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut at every character boundary whose two bytes no token holds side by side."""
        cuts = [0]
        last = piece[0].encode()[-1]
        for i, letter in enumerate(piece[1:], 1):
            code = letter.encode()
            if (last, code[0]) not in self._joined:
                cuts.append(i)
            last = code[-1]
        return [piece[a:b] for a, b in zip(cuts, [*cuts[1:], len(piece)])]

    def _encode_part(self, text: str) -> bytes:
        found = []
        for piece in _PIECES.findall(text):
            for fragment in self.fragments(piece):
                ids = self._fragments.get(fragment)
                if ids is None:
                    ids = np.array(self._merges.encode_ordinary(fragment), dtype="<u4").tobytes()
                    if len(self._fragments) < _REMEMBERED and len(fragment) < 64:
                        self._fragments[fragment] = ids
                found.append(ids)
        return b"".join(found)

    def _encode_plain(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return self._encode_part(text)
        known, found = self._chunks, []
        for chunk in _CHUNKS.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_part(chunk)
                if len(known) < _REMEMBERED and len(chunk) < 64:
                    known[chunk] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The text's ids; the strings of special tokens become those tokens."""
        if not self._marks or not self._marks.search(text):
            return self._encode_plain(text)
        found, start = [], 0
        for mark in self._marks.finditer(text):
            found += [self._encode_plain(text[start : mark.start()]), np.array([self.special[mark[0]]], dtype="<u4").tobytes()]
            start = mark.end()
        return b"".join([*found, self._encode_plain(text[start:])])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> ForcedBoundaryBpe:
    """One encoder per worker process and vocabulary, with what it has learnt about fragments."""
    return ForcedBoundaryBpe(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _round_trip(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        digits = {i: str(i) for i in bpe.tokens}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts, ids_hash, text_hash = [], [], []
                for text in part.column("text"):
                    ids = np.frombuffer(bpe.encode(text.as_py() or ""), dtype="<u4").tolist()
                    counts.append(len(ids))
                    ids_hash.append(hashlib.sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                    text_hash.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token count, and SHA-256 of the ids (decimal, joined by commas) and of the decoded text.

    A null text counts as empty. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_round_trip(read_definition(path)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to ids and decoded again, as digests that prove both."""
    return encode_and_decode(documents(spark, root, "doc_id", "text"), tokenizer_path(TOKENIZER_FILE))
