"""Packs token sequences of documents into as few fixed-length training sequences as it can.

A grouping genetic algorithm: a solution is a set of bins; crossover injects the well-filled
bins of one parent into the other, removes the bins that hold their documents a second
time, exchanges displaced documents for smaller ones of the remaining bins, and puts
those left over where they fit best. The pieces are dealt out to
slices of bounded size; several islands evolve each slice and send their best solution
to the next island between epochs.
"""

from __future__ import annotations

import functools
import itertools
import json
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.bpe import TOKENIZER_FILE, byte_letters, read_definition, tokenizer_path
from tripyard.llm.tables import documents, held, shuffle_partitions

END_ID = 0
#: How byte-level vocabularies split texts: contractions, words, numbers, other marks, white space.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> tiktoken.Encoding:
    """Encodes whole texts with a byte-level vocabulary file's tokens and keeps nothing of them."""
    spec = json.loads(definition)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("texts", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def _token_pieces(definition: str, capacity: int):
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = text_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array(encoding.encode(text.as_py() or "", allowed_special="all"), dtype="<u4").tobytes() + end
                count = len(ids) // 4
                starts = [0] if count <= capacity else [*([0] if count % capacity else []), *range(count % capacity, count, capacity)]
                for number, (low, high) in enumerate(zip(starts, [*starts[1:], count])):
                    rows.append((doc_id.as_py(), number, low, high - low, zlib.crc32(ids[4 * low : 4 * high])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class _Bins:
    """Bins found by their free space, the tightest fit first."""

    def __init__(self, capacity: int, bins: list[list[int]], sizes: list[int]):
        self.capacity, self.sizes, self.bins = capacity, sizes, [b.copy() for b in bins]
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0
        for i, members in enumerate(self.bins):
            self._file(i, capacity - sum(sizes[m] for m in members))

    def _file(self, i: int, space: int) -> None:
        self.free[space].append(i)
        self.open |= 1 << space

    def put(self, item: int) -> None:
        size = self.sizes[item]
        fitting = self.open >> size
        if not fitting:
            self.bins.append([item])
            self._file(len(self.bins) - 1, self.capacity - size)
            return
        space = size + (fitting & -fitting).bit_length() - 1
        i = self.free[space].pop()
        if not self.free[space]:
            self.open ^= 1 << space
        self.bins[i].append(item)
        self._file(i, space - size)


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: list[list[int]] = ()) -> list[list[int]]:
    """``bins`` with ``items`` added, largest first, each where it leaves the least space."""
    packed = _Bins(capacity, list(bins), sizes)
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        packed.put(item)
    return packed.bins


class _Loose:
    """Pieces without a bin, found by size: the fullest one or two of them that fit a given room."""

    def __init__(self, capacity: int, items: list[int], sizes: list[int]):
        self.capacity, self.sizes = capacity, sizes
        self.of_size: list[list[int]] = [[] for _ in range(capacity + 1)]
        #: Sizes that there are: bit s, and for sums of two, bit capacity - s.
        self.there = self.mirrored = 0
        for item in items:
            self.add(item)

    def add(self, item: int) -> None:
        size = self.sizes[item]
        self.of_size[size].append(item)
        self.there |= 1 << size
        self.mirrored |= 1 << (self.capacity - size)

    def take(self, size: int) -> int:
        item = self.of_size[size].pop()
        if not self.of_size[size]:
            self.there ^= 1 << size
            self.mirrored ^= 1 << (self.capacity - size)
        return item

    def fullest(self, room: int, above: int) -> tuple[int, ...]:
        """Sizes of one or two pieces whose sum is as large as it can be, over ``above`` and up to ``room``; or none."""
        one = (self.there & ((2 << room) - 1)).bit_length() - 1
        for total in range(room, max(one, above), -1):
            firsts = self.there & (self.mirrored >> (self.capacity - total)) & ((2 << total) - 1)
            if total % 2 == 0 and len(self.of_size[total // 2]) == 1:
                firsts &= ~(1 << total // 2)
            if firsts:
                first = firsts.bit_length() - 1
                return first, total - first
        return (one,) if one > above else ()


def exchange(bins: list[list[int]], displaced: list[int], sizes: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """``bins`` and ``displaced`` after each bin gave up to two pieces for one or two displaced ones that fill it better."""
    loose = _Loose(capacity, displaced, sizes)
    better = []
    for members in bins:
        free = capacity - sum(sizes[i] for i in members)
        gain, leaving, coming = 0, (), ()
        for out in itertools.chain.from_iterable(itertools.combinations(members[:8], n) for n in range(3)):
            if gain == free:
                break
            room = sum(sizes[i] for i in out)
            found = loose.fullest(room + free, room + gain)
            if found:
                gain, leaving, coming = sum(found) - room, out, found
        if gain:
            members = [*(i for i in members if i not in leaving), *(loose.take(size) for size in coming)]
            for item in leaving:
                loose.add(item)
        better.append(members)
    return better, [item for items in loose.of_size for item in items]


def cross(giver: list[list[int]], taker: list[list[int]], sizes: list[int], capacity: int, share: float) -> list[list[int]]:
    """The child of two solutions: the giver's best-filled bins whole, the taker's bins around them."""
    ranked = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))
    injected = ranked[: max(1, int(share * len(ranked)))]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for members in taker:
        if taken.isdisjoint(members):
            kept.append(members)
        else:
            displaced += [i for i in members if i not in taken]
    kept, displaced = exchange(kept, displaced, sizes, capacity)
    return best_fit(displaced, sizes, capacity, [*injected, *kept])


def evolve(sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int, population: int = 4, generations: int = 6) -> list[list[int]]:
    """The best solution found from the given elites and fresh best-fit packings; fewest bins first, then fullest."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)

    def worth(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum(sum(sizes[i] for i in b) ** 2 for b in bins)

    def fresh() -> list[list[int]]:
        order = list(range(len(sizes)))
        rng.shuffle(order)
        cut = rng.randrange(len(order) // 4 + 1)
        return best_fit(order[cut:], sizes, capacity, best_fit(order[:cut], sizes, capacity))

    pool = list(elites) or [best_fit(list(range(len(sizes))), sizes, capacity)]
    pool = sorted(pool, key=worth)
    for _ in range(generations):
        if len(pool[0]) <= least:
            break
        while len(pool) < population:
            pool.append(fresh())
        giver, taker = rng.sample(pool, 2)
        pool = sorted([*pool, cross(giver, taker, sizes, capacity, rng.uniform(0.2, 0.8))], key=worth)[:population]
    return pool[0]


def _epoch(capacity: int, seed: int):
    def run(table: pa.Table) -> pa.Table:
        origin, rows, bins = (table.column(c).to_numpy() for c in ("origin", "row", "bin"))
        order = np.lexsort((rows, origin))
        table, origin, bins = table.take(pa.array(order)), origin[order], bins[order]
        starts = np.flatnonzero(np.concatenate(([True], origin[1:] != origin[:-1])))
        count = len(origin) // len(starts)
        table = table.slice(0, count)
        sizes = table.column("length").to_pylist()
        elites = []
        for low in starts if bins[0] >= 0 else ():
            elite: dict[int, list[int]] = {}
            for item, b in enumerate(bins[low : low + count].tolist()):
                elite.setdefault(b, []).append(item)
            elites.append(list(elite.values()))
        island = table.column("island")[0].as_py()
        best = evolve(sizes, capacity, elites, seed + island)
        placed, offsets = [0] * count, [0] * count
        for b, members in enumerate(best):
            offset = 0
            for item in members:
                placed[item], offsets[item] = b, offset
                offset += sizes[item]
        table = table.set_column(table.column_names.index("bin"), "bin", pa.array(placed, pa.int64()))
        table = table.set_column(table.column_names.index("offset"), "offset", pa.array(offsets, pa.int64()))
        return table.set_column(table.column_names.index("origin"), "origin", pa.array([island] * count, pa.int32()))

    return run


def pack(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2, slice_rows: int = 8192, seed: int = 7) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) with sequence_id and offset, the place in the sequence, gapless from 0.

    Rows are dealt to slices of about ``slice_rows``, so no task holds more than that however large the table is.
    """
    columns = pieces.columns
    numbered = held(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    slices = numbered.count() // slice_rows + 1
    slices = max(slices, min(shuffle_partitions(pieces.sparkSession), slices * 4))
    state = numbered.select(
        "*",
        F.pmod(F.xxhash64("row"), F.lit(slices)).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.lit(0).alias("origin"),
        F.lit(-1).cast("long").alias("bin"),
        F.lit(0).cast("long").alias("offset"),
    )
    schema = state.schema
    for epoch in range(epochs):
        if epoch:
            state = state.withColumn("island", F.explode(F.array("origin", F.pmod(F.col("origin") + 1, F.lit(islands)))))
        state = held(state.select(schema.names).groupBy("slice", "island").applyInArrow(_epoch(capacity, seed + 100 * epoch), schema), "islands")
    best = state.groupBy("slice", "island").agg(F.max("bin").alias("bins")).groupBy("slice").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    chosen = state.join(best, ["slice", "island"], "left_semi")
    return chosen.select(*columns, (F.col("slice") * (1 << 24) + F.col("bin")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) as token pieces with their places in sequences of ``capacity`` tokens.

    A document is its ids and one end id; a null text is empty. Only a longer one is cut: full pieces, the first one shorter.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return pack(rows.mapInArrow(_token_pieces(read_definition(path), capacity), _PIECES), capacity)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(documents(spark, root, "doc_id", "text"), tokenizer_path(TOKENIZER_FILE))


def pack_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The last stage of a corpus run: ``docs`` as packed token pieces."""
    return packed_documents(docs, tokenizer_path(TOKENIZER_FILE))
